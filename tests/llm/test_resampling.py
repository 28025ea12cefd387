"""The weighted draw and its sort against plain versions, odd rows included. All texts are made up."""

import math
import re
import zlib
from collections import Counter

from hexagone.llm import resampling

SCHEMA = "doc_id long, text string, score string"


def words_of(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [w.encode() for w in re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)]


def plain_draw(documents, target, percent, fewest, seed):
    size = resampling.BUCKETS
    runs = [(i, [zlib.crc32(w) % size for w in words_of(t)]) for i, t in documents]
    s = Counter(b for _, found in runs for b in found)
    t = Counter(zlib.crc32(w) % size for x in target for w in words_of(x))
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + size) / ((s[b] + 1) * (t.total() + size)))) for b in s}
    rows = []
    for i, found in runs:
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        rows.append([i, len(found), weight, None if i is None else weight + resampling.gumbel_noise(i, seed), None])
    able = sorted((r for r in rows if r[0] is not None and r[1] >= fewest), key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(able[: len(able) * percent // 100]):
        row[4] = rank + 1
    return rows


def bag(rows):
    return sorted((tuple(r) for r in rows), key=str)


def test_draw_equals_plain_version(spark):
    vocabulary = ["Apple", "pear", "ÉTÉ", "x1", "2024", "plum-tree", "fig", "日本", "nut", "oat"]
    documents = [(i, " ".join(vocabulary[(i * k + k // 3) % 10] for k in range(15 + i % 20))) for i in range(300)]
    documents += [(None, "pear " * 40), (400, None), (401, ""), (402, " .,-\x00 "), (403, "fig " * 30), (403, "fig " * 30)]
    target = ["pear fig pear", None, "Oat"]
    result = resampling.draw_like_target(
        spark.createDataFrame([(*d, "own") for d in documents], SCHEMA).repartition(5),
        spark.createDataFrame([(t,) for t in target], "text string"), percent=30)
    assert result.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert bag(result.collect()) == bag(plain_draw(documents, target, 30, 20, resampling.SEED))


def test_no_documents_and_no_target(spark):
    empty = spark.createDataFrame([], SCHEMA)
    some = spark.createDataFrame([(1, "a " * 30, "own")], SCHEMA)
    assert resampling.draw_like_target(empty, some).collect() == []
    assert [r["rank"] for r in resampling.draw_like_target(some, empty, percent=100).collect()] == [1]


def test_long_texts_are_read_in_stretches(monkeypatch):
    monkeypatch.setattr("hexagone.llm.terms.CHUNK_BYTES", 7)
    known, text = resampling._Buckets(), "one two three  fourandmore five, six"
    words = text.replace(",", "").encode().split()
    for longest in (1, 2, 3):
        found = [b for _, buckets in resampling._run_buckets(text, known, longest) for b in buckets.tolist()]
        runs = [b" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
        assert sorted(found) == sorted(zlib.crc32(r) % resampling.BUCKETS for r in runs)


def test_radix_sort_orders_by_all_keys(spark, monkeypatch):
    monkeypatch.setattr(resampling, "BLOCK", 16)
    keys = [(i * 7919 % 5 - 2, (i * 104729) % 1000 - 500) for i in range(400)] + [(0, -(1 << 63)), (0, (1 << 63) - 1), (0, 3)]
    rows = resampling.radix_sort(spark.createDataFrame(keys, "a long, b long").repartition(4), ["a", "b"]).collect()
    assert sorted(r["position"] for r in rows) == list(range(len(keys)))
    assert [(r["a"], r["b"]) for r in sorted(rows, key=lambda r: r["position"])] == sorted(keys)
