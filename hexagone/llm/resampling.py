"""Draw the documents that look most like a target text set, by importance resampling.

Word runs of both sides are counted in hashed buckets.  A bucket's gain is the log
ratio of its smoothed shares, and a document weighs the mean gain of its runs,
looked up in one array.  Gumbel noise derived from the document's id makes the
highest scores a weighted draw without replacement.

The highest scores are found by a radix sort over the cluster, least significant
digit first.  Each pass counts the digits of every block of rows, adds the counts up
to where each block's rows of a digit begin, and so knows every row's new place.
No task ever holds more than a block of one digit, and nothing is compared globally.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from hexagone.llm.hashing import slices
from hexagone.llm.terms import split_terms, term_bytes
from hexagone.sources.storage import new_run_folder

BUCKETS = 10_000
LONGEST_RUN = 1
FEWEST_WORDS = 20
PERCENT = 10
SEED = 2024

BLOCK = 8192
"""Rows whose digits are counted together."""
DIGIT_BITS = 8

_WORD_BYTES = term_bytes(letters_only=False)
_MOST_KNOWN = 1_000_000


class _Buckets(dict):
    """The bucket of each word run, remembered for the runs met lately."""

    def __missing__(self, run: bytes) -> int:
        if len(self) >= _MOST_KNOWN:
            self.clear()
        bucket = self[run] = zlib.crc32(run) % BUCKETS
        return bucket


def _run_buckets(text: str | None, known: _Buckets, longest: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each stretch of a text: how many words it has, and the buckets of the runs that end in it."""
    before: list[bytes] = []
    for words in split_terms(text or "", _WORD_BYTES):
        runs = words
        if longest > 1:
            joined = before + words
            runs = words + [b" ".join(joined[end - size : end]) for size in range(2, longest + 1)
                            for end in range(max(len(before) + 1, size), len(joined) + 1)]
            before = joined[1 - longest :]
        yield len(words), np.fromiter(map(known.__getitem__, runs), np.int64, len(runs))


def bucket_totals(texts: DataFrame, longest: int = LONGEST_RUN) -> np.ndarray:
    """How many word runs of all texts fall into each bucket; one array of fixed size a task is added up."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, known = np.zeros(BUCKETS, np.int64), _Buckets()
        for batch in batches:
            for part in slices(batch, "text"):
                for text in part["text"].to_pylist():
                    for _, buckets in _run_buckets(text, known, longest):
                        totals += np.bincount(buckets, minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(totals)], ["bucket", "n"])

    found = texts.select(F.col("text").cast("string")).mapInArrow(count, "bucket long, n long").groupBy(
        "bucket").agg(F.sum("n").alias("n")).toArrow()
    totals = np.zeros(BUCKETS, np.int64)
    totals[found["bucket"].to_numpy()] = found["n"].to_numpy()
    return totals


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousandfold log ratio of the target's smoothed share of each bucket to the corpus's, rounded down."""
    s, t = int(corpus.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((b + 1) * (s + BUCKETS) / ((a + 1) * (t + BUCKETS))))
                     for a, b in zip(corpus.tolist(), target.tolist())], np.int64)


def gumbel_noise(doc_id: int, seed: int) -> int:
    """A thousandfold Gumbel variate, rounded down, that depends on the id and the seed alone."""
    drawn = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 4294967296)))


def score_documents(documents: DataFrame, gains: np.ndarray, longest: int = LONGEST_RUN, seed: int = SEED) -> DataFrame:
    """(doc_id, n_words, n_features, weight, score) of every document; no id, no score."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Buckets()
        for batch in batches:
            for part in slices(batch, "text"):
                rows = []
                for doc_id, text in zip(part["doc_id"].to_pylist(), part["text"].to_pylist()):
                    n_words = n_runs = gain = 0
                    for words, buckets in _run_buckets(text, known, longest):
                        n_words, n_runs, gain = n_words + words, n_runs + len(buckets), gain + int(gains[buckets].sum())
                    weight = gain // n_runs if n_runs else 0
                    rows.append((doc_id, n_words, n_runs, weight,
                                 None if doc_id is None else weight + gumbel_noise(doc_id, seed)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int64()) for c in zip(*rows)], ["doc_id", "n_words", "n_features", "weight", "score"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        score, "doc_id long, n_words long, n_features long, weight long, score long")


def _stored(rows: DataFrame) -> DataFrame:
    """Write rows to the shared folder and read them back, so that a lost executor repeats one step at most."""
    folder = new_run_folder(rows.sparkSession, "resampling")
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def _digits(key: str, low: int, high: int) -> list[Column]:
    """The digits of a long column, least significant first, as many as its range needs."""
    if high - low < 1 << 63:
        value, bits = F.col(key) - F.lit(low), (high - low).bit_length()
    else:
        value, bits = F.col(key).bitwiseXOR(F.lit(-1 << 63)), 64
    return [F.shiftrightunsigned(value, shift).bitwiseAND((1 << DIGIT_BITS) - 1).cast("int")
            for shift in range(0, bits, DIGIT_BITS)]


def radix_sort(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The rows with their ``position``, from 0, in ascending order of long ``keys``, none of them NULL.

    Rows equal in all keys get positions next to each other in some order.
    """
    ends = rows.agg(F.count("*"), *(f(k) for k in keys for f in (F.min, F.max))).first()
    if not ends[0]:
        return rows.withColumn("position", F.lit(0).cast("long"))
    digits = [d for i in reversed(range(len(keys))) for d in _digits(keys[i], *ends[2 * i + 1 : 2 * i + 3])]
    kept = rows.columns
    blocks = -(-ends[0] // BLOCK)
    # Before the first pass any order will do, so rows are dealt into blocks by their keys' hash.
    placed = rows.select("*", F.pmod(F.xxhash64(*keys), F.lit(blocks)).alias("block"), F.lit(0).cast("long").alias("position"))
    for digit in digits or [F.lit(0)]:
        group = Window.partitionBy("block", "digit").orderBy("position")
        passed = _stored(placed.withColumn("digit", digit).withColumn("slot", F.row_number().over(group) - 1).drop("position"))
        counts = passed.groupBy("block", "digit").agg(F.count("*").alias("n"))
        blocks_before = Window.partitionBy("digit").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
        # At most one row a digit value, so one task and a broadcast hold them.
        digits_before = Window.orderBy("digit").rowsBetween(Window.unboundedPreceding, -1)
        begins = counts.groupBy("digit").agg(F.sum("n").alias("n")).select(
            "digit", F.coalesce(F.sum("n").over(digits_before), F.lit(0)).alias("begin"))
        offsets = counts.withColumn("before", F.coalesce(F.sum("n").over(blocks_before), F.lit(0))).join(
            F.broadcast(begins), "digit").select("block", "digit", (F.col("begin") + F.col("before")).alias("offset"))
        placed = passed.join(offsets, ["block", "digit"]).select(*kept, (F.col("offset") + F.col("slot")).alias("position"))
        placed = placed.select(*kept, F.expr(f"position div {BLOCK}").alias("block"), "position")
    return placed.drop("block")


def draw_like_target(documents: DataFrame, target: DataFrame, percent: int = PERCENT, fewest_words: int = FEWEST_WORDS,
                     longest: int = LONGEST_RUN, seed: int = SEED) -> DataFrame:
    """(doc_id, n_features, weight, score, rank) of every document; ``rank`` is NULL where it is not drawn.

    Drawn are the ``percent`` highest scores, rounded down, of documents with an id and at
    least ``fewest_words`` words; ties go to the smaller id.  NULL and empty texts weigh
    0.  Repeated rows are documents of their own.  An empty target makes every
    word a slight minus; without documents the result is empty.
    """
    gains = bucket_gains(bucket_totals(documents, longest), bucket_totals(target, longest))
    scored = _stored(score_documents(documents, gains, longest, seed).withColumn("order", -F.col("score")))
    eligible = F.col("doc_id").isNotNull() & (F.col("n_words") >= fewest_words)
    ranked = radix_sort(scored.where(eligible), ["order", "doc_id"])
    drawn = scored.where(eligible).count() * percent // 100
    rank = F.when(F.col("position") < drawn, F.col("position") + 1)
    columns = ["doc_id", "n_features", "weight", "score"]
    return ranked.select(*columns, rank.alias("rank")).unionByName(
        scored.where(~eligible).select(*columns, F.lit(None).cast("long").alias("rank")))
