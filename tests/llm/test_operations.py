"""Each text-corpus operation against a plain version on small rows, odd ones included. All texts are made up."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hexagone.llm import decontamination, hashing, licenses, near_duplicates, packing, personal_data, quality
from hexagone.llm import repeated_lines, repeated_passages, sharding, token_counts

SCHEMA = "doc_id long, text string, lang string, source string, row string"
WORDS = [a + b for a in "bcdfglmnprstv" for b in ("a", "en", "io", "ou", "ur", "é")]


def prose(seed, n, start=0):
    pick = random.Random(seed)
    return [pick.choice(WORDS) + str(start or "") for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    """Plain texts with copies, near copies, shared passages, repeated lines, nothing, and one very long text."""
    base = {i: " ".join(prose(i, 120)) for i in range(20)}
    base[20] = base[3]
    base[21] = base[3].replace(base[3].split()[60], "changed", 1)
    base[22] = " ".join(prose(22, 40) + base[5].split()[10:80] + prose(23, 30))
    base[23], base[24], base[25] = None, "", " \n\t "
    base[26] = "\n".join([" ".join(prose(1, 9)), " ".join(prose(2, 9)), " ".join(prose(1, 9)), "x", "x"])
    base[27] = " ".join(prose(2, 9)[:4] + ["other"] + prose(2, 9)[5:])
    base[28] = " ".join(prose(28, 60_000))
    base[29] = "Well! ! and!so !!on, <|endoftext|> x İstanbul ǅ \u0301a 日本 it's don't 42a"
    return base


@pytest.fixture(scope="module")
def documents(spark, texts):
    """``row`` is a column of the caller's own whose name an operation might use too."""
    rows = [(i, t, None if i == 7 else "en", "a" if i % 3 else None, "own") for i, t in texts.items()]
    return spark.createDataFrame([*rows, (None, texts[4], "en", "a", "own"), rows[9]], SCHEMA).repartition(3).checkpoint()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def words_of(text):
    return re.findall("[^ \t-\r]+", text or "")


def test_word_hashes_agree_with_splitting(texts):
    column = pa.array([*texts.values(), "É a\x0bb  É"])
    hashes, firsts = hashing.word_hashes(column)
    words = [w for t in column.to_pylist() for w in words_of(t)]
    assert len(hashes) == len(words) and len(set(zip(words, hashes.tolist()))) == len(set(words)) == len(set(hashes.tolist()))
    assert np.diff(firsts).tolist() == [len(words_of(t)) for t in column.to_pylist()]


def test_windows_equal_where_words_do():
    words = hashing.word_hashes(pa.array(["a b c a b d"]))[0]
    windows = hashing.window_hashes(words, 2)
    assert windows[0] == windows[3] and len(set(windows.tolist())) == 4
    start, at, end = (np.array([x]) for x in (1, 2, 6))
    without, around = hashing.hashes_around(words, start, at, end)
    assert without[0] == hashing.window_hashes(words[[1, 3, 4, 5]], 4)[0]
    assert around[0] == hashing.window_hashes(words[[3, 4, 5, 1]], 4)[0]
    assert hashing.run_hashes(words, np.array([3]), np.array([5]))[0] == windows[0]


def test_repeated_passages_against_brute_force(documents, texts, empty):
    seen, expected = {}, {}
    for i, text in sorted(texts.items()):
        words = words_of(text)
        windows = [tuple(words[p : p + 50]) for p in range(len(words) - 49)]
        gone = {q for p, w in enumerate(windows) if seen.get(w, i) < i for q in range(p, p + 50)}
        for w in windows:
            seen.setdefault(w, i)
        expected[i] = (len(words), len(gone), " ".join(w for q, w in enumerate(words) if q not in gone))
    rows = repeated_passages.cut_repeated_passages(documents).collect()
    assert {r.doc_id: tuple(r)[1:] for r in rows if r.doc_id is not None} == expected
    assert [r.n_removed for r in rows if r.doc_id is None] == [0] and len(rows) == len(texts) + 2
    assert repeated_passages.cut_repeated_passages(empty).count() == 0


def test_near_duplicates_against_brute_force(documents, texts, empty):
    sets = {}
    for i, text in texts.items():
        w = words_of(text)
        sets[i] = {tuple(w[p : p + 3]) for p in range(len(w) - 2)} if len(w) > 2 else {tuple(w)} - {()}
    component = {i: i for i in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
    rows = near_duplicates.group_near_duplicates(documents, 3, 85).where("doc_id is not null").collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {
        i: (len(sets[i]), component[i], component[i] == i) for i in texts}
    assert component[20] == component[21] == 3
    assert near_duplicates.group_near_duplicates(empty).count() == 0


def test_near_copies_made_of_common_passages_are_linked(spark):
    pick = random.Random(5)
    passages = [prose(1000 + i, 60, i + 1) for i in range(60)]
    rows = [[w for p in pick.sample(passages, pick.randint(3, 8)) for w in p] for _ in range(600)]
    copies = [[*r[:90], "changed", *r[91:]] for r in rows[:60]]
    table = spark.createDataFrame([(i, " ".join(r)) for i, r in enumerate(rows + copies)], "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_duplicates.group_near_duplicates(table, 3, 85).collect()}
    assert [i for i in range(60) if found[i] != found[600 + i]] == []


def test_members_that_miss_the_pivot_are_linked_to_each_other():
    pivot = set(range(100))
    members = [pivot - set(range(10)), pivot - set(range(12)) | {200}, pivot - set(range(50, 60)) | {201}]
    table = pa.table({"node": [b"a", b"b", b"c"], "linked": [False, False, False], "pivot_size": [100] * 3,
                      "lacks": [sorted(pivot - m) for m in members], "adds": pa.array(
                          [sorted(m - pivot) for m in members], pa.list_(pa.int64()))})
    assert near_duplicates.link_members(table, 95) == [(0, 1)]


def test_repeated_lines(documents, texts, empty):
    cut = {r.doc_id: r for r in repeated_lines.remove_repeated_lines(documents).collect() if r.doc_id is not None}
    assert cut[26].text == "\n".join([*texts[26].split("\n")[:2], "x"]) and cut[26].n_removed == 2
    assert cut[27].text == "" and cut[20].text == "" and cut[21].text == ""
    assert cut[23].text is None and cut[25].text == texts[25] and cut[3].text == texts[3] and cut[3].row == "own"
    assert repeated_lines.remove_repeated_lines(empty).count() == 0


@pytest.mark.parametrize("a, b, near", [("a b c", "a b c", True), ("a b c", "a x c", True), ("a b c", "a c", True),
                                        ("a b", "a b c", True), ("x a b", "a b y", False), ("a b c", "x b y", False)])
def test_word_edits(a, b, near):
    assert repeated_lines.within_one_edit(a.split(), b.split()) is near


def test_packing_round_trip(documents, texts, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encode = Tokenizer.from_file(path).encode
    pieces = packing.pack_documents(documents, path).collect()
    joined = {}
    for p in sorted((p for p in pieces if p.doc_id not in (None, 9)), key=lambda p: (p.doc_id, p.start)):
        assert p.start == len(joined.get(p.doc_id, b"")) // 4 and p.length == len(p.token_ids) // 4
        joined[p.doc_id] = joined.get(p.doc_id, b"") + bytes(p.token_ids)
    for i in set(texts) - {9}:
        ids = [*encode(texts[i] or "", add_special_tokens=False).ids, 1]
        assert zlib.crc32(joined[i]) == zlib.crc32(np.array(ids, "<u4").tobytes())
    windows = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == windows.get(p.sequence_id, 0)
        windows[p.sequence_id] = p.offset + p.length
    assert sum(n not in packing.TIERS for n in windows.values()) <= 3
    assert packing.pack_documents(empty, path).count() == 0


def test_quality_counts_and_verdicts(documents, texts, empty):
    rows = {r.doc_id: r for r in quality.judge_documents(documents).collect()}
    for i, text in texts.items():
        words = words_of(text)
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {q for p in range(len(words) - 2) if windows[tuple(words[p : p + 3])] > 1 for q in range(p, p + 3)}
        assert (rows[i].n_words, rows[i].word_chars, rows[i].n_repeat_words) == (
            len(words), sum(map(len, words)), len(repeated))
        assert rows[i].base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
    assert rows[26].n_dup_lines == 2 and not rows[23].kept and rows[0].kept
    assert quality.judge_documents(empty).count() == 0


def test_quality_verdicts_agree_with_labels(spark):
    """Of the labelled documents that pass the plain rules, junk goes and good text stays."""
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    judged = quality.judge_documents(spark.read.parquet(f"{folder}/documents.parquet")).where("not base_failed")
    rows = judged.join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").groupBy("quality").agg(
        F.avg(F.col("kept").cast("int")).alias("kept")).collect()
    kept = {r.quality: r.kept for r in rows}
    assert kept[0] < 0.2 and kept[1] > 0.95


def test_language_model_sums_to_one(documents):
    languages = quality.number_languages(documents)
    levels = [level.toPandas() for level in quality.fit_model(documents, languages)]
    chances = [dict(zip(level.ngram, level.chance)) for level in levels]
    spare = [dict(zip(level.ngram // 256, level.spare)) for level in levels]
    language = languages["en"] << quality.LANGUAGE_AT

    def chance(ngram, order):
        """The probability of an n-gram's last byte, met in this context or not."""
        if order == 0:
            return 1 / 256
        ngram = language | ngram % 256 ** order
        if ngram in chances[order - 1]:
            return chances[order - 1][ngram]
        return spare[order - 1].get(ngram // 256, 1.0) * chance(ngram, order - 1)

    contexts = [c for c in sorted(spare[-1]) if c * 256 >> quality.LANGUAGE_AT == languages["en"]]
    for context in contexts[::200]:
        assert sum(chance(context * 256 + last, quality.ORDER) for last in range(256)) == pytest.approx(1)


def test_quality_tells_capital_letters_apart(spark):
    """Scrambled capitals stand out among capital prose."""
    pick = random.Random(5)
    good = [" ".join(prose(700 + i, 120)).upper() for i in range(60)]
    junk = " ".join("".join(pick.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZ", k=len(w))) for w in good[0].split())
    rows = spark.createDataFrame([*enumerate([*good, junk])], "doc_id long, text string").withColumn("lang", F.lit("en"))
    kept = {r.doc_id: r.kept for r in quality.judge_documents(rows).collect()}
    assert not kept.pop(60) and sum(kept.values()) >= 58


def test_quality_model_in_parts_judges_alike(documents, monkeypatch):
    judge = lambda: {r.doc_id: (r.kept, r.log_perplexity and round(r.log_perplexity, 6))
                     for r in quality.judge_documents(documents).collect()}
    whole = judge()
    monkeypatch.setattr(quality, "MOST_HELD", 2_000)
    assert judge() == whole


def test_benchmark_passages_with_a_changed_word(spark, documents, texts, empty):
    passage = texts[8].split()[30:50]
    changed = [*passage[:9], "changed", *passage[10:]]
    items = spark.createDataFrame([(1, " ".join(passage)), (2, " ".join(changed)), (3, " ".join(prose(99, 20, 5))),
                                   (4, None), (5, "too short")], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.find_benchmark_passages(documents, items).collect()}
    assert found == {(8, 1), (8, 2)}
    left = decontamination.remove_contaminated(documents, items)
    assert left.columns == documents.columns and left.count() == len(texts) + 1
    assert decontamination.find_benchmark_passages(empty, items).count() == 0


def test_a_passage_of_many_items_is_found_once(spark):
    """Sixty documents and sixty items around one sentence; an item's own words still count for it."""
    sentence, own = prose(70, 20), {i: prose(7000 + i, 30, i + 1) for i in range(60)}
    items = spark.createDataFrame([(i, " ".join(own[i][:15] + sentence + own[i][15:])) for i in own] + [(90, "Only four words here")],
                                  "item_id long, text string")
    rows = [(i, " ".join(prose(8000 + i, 20, 900) + sentence + prose(9000 + i, 20, 901))) for i in range(60)]
    rows += [(100, " ".join(own[7][15:])), (101, "only four  words here"), (102, "and only four words here")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.find_benchmark_passages(documents, items).collect()}
    assert found == {(i, 0) for i in range(60)} | {(100, 7), (101, 90)}
    assert {tuple(r) for r in decontamination.shared_passages(items).collect()} == {(i, 0) for i in range(1, 60)}


CLASHING = ["_version", "_id", "_of", "_open", "_removed", "_passing", "_kept", "id", "row", "key", "version", "n_words"]


def test_stages_take_any_column_names_and_documents_without_ids(spark):
    """Each filter judges documents without an id one by one and returns the columns it was given."""
    good, leaked = [" ".join(prose(500 + i, 80)) for i in range(4)], " ".join(prose(600, 80))
    texts = [(1, good[0]), (None, good[1]), (None, good[2]), (None, "too short"), (None, leaked), (None, good[0] + " end"), (2, None)]
    table = spark.createDataFrame([(i, t, "en", *["own"] * len(CLASHING)) for i, t in texts],
                                  ", ".join(["doc_id long, text string, lang string", *(f"`{c}` string" for c in CLASHING)]))
    items = spark.createDataFrame([(1, " ".join(leaked.split()[20:50]))], "item_id long, text string")
    left = lambda rows: sorted((r.text or "" for r in rows.collect()))
    stages = [(quality.keep_good_documents(table), {"too short", None}),
              (near_duplicates.drop_near_duplicates(table), {good[0] + " end"}),
              (decontamination.remove_contaminated(table, items), {leaked}), (repeated_lines.drop_repeated_lines(table), set())]
    for rows, gone in stages:
        assert rows.columns == table.columns and {r._kept for r in rows.collect()} == {"own"}
        assert left(rows) == sorted(t or "" for _, t in texts if t not in gone)


def test_personal_data_positions(spark, empty):
    text = "é 10.0.0.1.300.1.2.3 a@b.c_d@e.f +1 (555) 010-9999, 4111 1111-1111 1111 and 4111111111111112"
    rows = spark.createDataFrame([(1, text), (2, None), (3, ""), (4, "1" * 50_000 + "@" * 9)], "doc_id long, text string")
    found = {r.doc_id: r for r in personal_data.find_personal_data(rows).collect()}
    spans = [(s.kind, text[s.start : s.end]) for s in found[1].base]
    assert spans == [("ip", "10.0.0.1"), ("email", "a@b.c"), ("email", "_d@e.f"), ("phone", "+1 (555) 010-9999"),
                     ("card", "4111 1111-1111 1111")]
    assert not found[2].base and not found[3].base and not found[4].base
    assert personal_data.find_personal_data(empty).count() == 0


def test_ordinary_numbers_are_no_personal_data(spark):
    # Addresses, phone numbers and tokens are made up for the test.
    pick = random.Random(3)
    token = lambda: "".join(pick.choice("abcdefXYZ0123456789") for _ in range(24))
    people = [f"call +1 (555) 01{i % 10}-{1000 + i} or write to anna{i}@example.org token = {token()} "
              f"unquestionablywordlike{'abcdefghij'[i % 10]}" for i in range(400)]
    ordinary = "In 2019-2020 and on 2024-01-15 10:30 see annual-report-2024-final and 978-3-16-148410-0 now."
    rows = spark.createDataFrame([*enumerate(people), (1000, ordinary)], "doc_id long, text string")
    found = {r.doc_id: r.added for r in personal_data.find_personal_data(rows).collect()}
    assert [ordinary[s.start : s.end] for s in found[1000]] == []
    assert sum(any(s.kind == "secret" for s in found[i]) for i in range(400)) > 390


def test_personal_data_is_learnt_from_every_labelled_span(spark):
    # Words and tokens are made up for the test.
    texts = spark.range(30_000).selectExpr(
        "id doc_id", "concat('unquestionably', translate(id, '0123456789', 'abcdefghij'), ' token = x1y2z3', 10000000000 + id) text")
    spans = personal_data.describe(personal_data.find_spans(texts))
    counted = personal_data.merge_examples(spans).groupBy("label").agg(F.sum("n").alias("n")).collect()
    assert sum(r.n for r in counted) == spans.where("label is not null").count() > 30_000


def test_shard_table_is_even_and_stable(documents, empty):
    shards = [f"s{i}" for i in range(10)]
    table = sharding.fill_table(shards, 1009)
    assert {100, 101} == set(np.bincount(table))
    assert (sharding.fill_table(shards[:-1], 1009) != table).mean() < 0.2
    placed = sharding.place_documents(documents, shards, 1009)
    assert placed.count() == documents.count() and placed.where("shard is null").isEmpty()
    assert sharding.place_documents(empty, shards, 1009).count() == 0
    with pytest.raises(ValueError):
        sharding.fill_table(shards, 1000)


def test_token_ledger(spark, documents, scratch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    ledger = token_counts.TokenLedger(spark, scratch, {"v1": path})
    totals = lambda: ledger.totals().agg(F.sum("docs"), F.sum("tokens")).first()
    assert totals()[0] is None
    assert ledger.commit("first", documents) and not ledger.commit("first", documents)
    docs, tokens = totals()
    assert docs == 31
    encode = token_counts.byte_tokenizer(path).encode_ordinary
    new = documents.where("doc_id = 1").withColumn("text", F.lit("one two"))
    assert ledger.commit("second", new, documents.where("doc_id = 2"))
    text = {r.doc_id: r.text for r in documents.where("doc_id in (1, 2)").collect()}
    assert tuple(totals()) == (30, tokens - len(encode(text[1])) - len(encode(text[2])) + len(encode("one two")))


def test_long_white_space_counts_as_short_does(monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encoding = token_counts.byte_tokenizer(path)
    spaces = [" " * 7, " \n\t" * 3, "\u3000\xa0  ", "\r\n" * 4, " " * 6 + "\t"]
    texts = [before + space + after for space in spaces for before in ("", "a", "1 .") for after in ("", "b", "2", "'s", "é")]
    whole = [len(encoding.encode_ordinary(x)) for x in texts]
    monkeypatch.setattr(token_counts, "LONG_SPACE", re.compile(token_counts.LONG_SPACE.pattern.replace("500", "3")))
    assert [token_counts.text_tokens(encoding, x) for x in texts] == whole
    assert token_counts.text_tokens(encoding, "a" + " " * 1_000_000 + "b") > 2


def test_license_notices(spark, empty):
    rows = spark.createDataFrame([(1, "é x\nReleased under the MIT License.\ny"), (2, "Licensed under CC BY-NC 4.0."),
                                  (3, "under the licence of words"), (4, None)], "doc_id long, text string")
    found = licenses.scan_licenses(rows).collect()
    assert [(r.doc_id, r.license, r.start, r.end) for r in sorted(found)] == [(1, "MIT", 4, 35), (2, "CC-BY-NC-4.0", 0, 28)]
    assert licenses.scan_licenses(empty).count() == 0


@pytest.mark.parametrize("text, license", [
    ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
     "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any "
     "later version.", "GPL-3.0"),
    ("This work is licensed under the GNU Lesser General Public License, version 3.", "LGPL-3.0"),
    ("This work is licensed under the GNU Affero General Public License, version 3.", "AGPL-3.0"),
    ("This work is licensed under the GNU Affero General Public License, version 1.", None),
    ("Licensed under CC BY-ND 4.0.", "CC-BY-ND-4.0"), ("Licensed under CC BY-SA 3.0.", None),
    (licenses.NOTICES["BSD-2-Clause"][1].replace("1.", "*").replace("2.", "*"), "BSD-2-Clause"),
    (licenses.NOTICES["BSD-3-Clause"][2].replace("1.", "*").replace("2.", "*"), "BSD-3-Clause")])
def test_licences_with_similar_wording(spark, text, license):
    rows = spark.createDataFrame([(1, f"Some words before. {text} And some after.")], "doc_id long, text string")
    assert [r.license for r in licenses.scan_licenses(rows).collect()] == [license] * (license is not None)


def test_every_notice_is_found_as_its_own_licence(spark):
    notices = [(name, text) for name, texts in licenses.NOTICES.items() for text in texts]
    rows = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(notices)], "doc_id long, text string")
    found = {r.doc_id: r.license for r in licenses.scan_licenses(rows).collect()}
    assert found == {i: name for i, (name, _) in enumerate(notices)}
