"""The comparison of sources against a plain version, odd rows included. All texts are made up."""

import re
from collections import Counter, defaultdict

from hexagone.llm import divergence

SCHEMA = "doc_id long, text string, lang string, source string, n long"


def plain_audit(documents, fewest, top):
    found, held, whole = defaultdict(Counter), defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in documents:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower)
        found[lang or ""].update(set(terms))
        held[lang or "", source or ""].update(terms)
        whole[lang or ""].update(terms)
    rows = []
    for lang, source in held:
        kept = [t for t, n in found[lang].items() if n >= fewest]

        def shares(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 5) // (total + 5 * len(kept)) for t in kept}

        own, all_ = shares(held[lang, source]), shares(whole[lang])
        others = {s: shares(held[lang, s]) for x, s in held if x == lang and s != source}
        pairs = [(s, sum(abs(own[t] - other[t]) for t in kept)) for s, other in others.items()]
        terms = [(t, own[t] - all_[t]) for t in kept if held[lang, source][t] and own[t] > all_[t]]
        for part, values, most in (("pair", pairs, None), ("term", terms, top)):
            values.sort(key=lambda x: (-x[1], x[0].encode()))
            rows += [(lang, source, part, item, value, i + 1) for i, (item, value) in enumerate(values[:most])]
    return sorted(rows)


def test_audit_equals_plain_version(spark):
    vocabulary = ["Apple", "pear", "ÉTÉ", "été", "plum-tree", "fig2fig", "日本", "nut", "oat", "rye", "hay"]
    rows = [(" ".join(vocabulary[(i * k) % (3 + i % 9)] for k in range(1 + i % 25)), ["en", "fr", None][i % 3], f"s{i % 5}")
            for i in range(240)]
    rows += [("same text of many copies", "en", "s1")] * 50 + [("same text of many copies", "en", None)] * 3
    rows += [(None, "en", "silent"), ("", "de", "a"), ("12 34", "de", "b"), ("oat " * 2000, "fr", "s0")]
    documents = spark.createDataFrame([(i, *row, 7) for i, row in enumerate(rows)], SCHEMA).repartition(4)
    for fewest, top in ((10, 3), (1, 50)):
        result = divergence.audit_sources(documents, fewest, top)
        assert result.columns == ["lang", "source", "part", "item", "value", "rank"]
        assert sorted(map(tuple, result.collect())) == plain_audit(rows, fewest, top)


def test_totals_handed_on_early_add_up(spark, monkeypatch):
    rows = [(" ".join(f"w{chr(97 + (i * k) % 26)}" for k in range(20)), "en", f"s{i % 2}") for i in range(60)]
    documents = spark.createDataFrame([(i, *row, 7) for i, row in enumerate(rows)], SCHEMA).coalesce(1)
    totals = divergence._Totals()
    monkeypatch.setattr(divergence, "MOST_TOTALS", 8)
    for _ in range(5):
        terms, n = divergence._text_terms("a b b c", totals.terms)
        totals.add(terms * 0 + totals.groups["en", "s"], terms, n, n * 0 + 1)
    assert totals.full() is False
    assert [r for b in totals.rows() for r in zip(*(b[c].to_pylist() for c in ("term", "n", "docs")))] == [
        ("a", 5, 5), ("b", 10, 5), ("c", 5, 5)]
    assert sorted(map(tuple, divergence.audit_sources(documents, 5, 9).collect())) == plain_audit(rows, 5, 9)


def test_no_documents(spark):
    assert divergence.audit_sources(spark.createDataFrame([], SCHEMA)).collect() == []
