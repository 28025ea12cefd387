"""Cut passages that an earlier document already holds, by level-wise doubling.

The search for repeated windows of ``2 * n`` words starts at half that length.
Of every window, the smallest hash of the ``n``-word windows inside it stands for
it, so two equal windows always share that hash while only about one hash in
``n / 2`` words is compared.  Where a short window repeats across documents, and there
alone, the stretch of full windows that it stands for is compared as a whole: most
repeated passages are settled by that.  Only where one short window lies in
different stretches are the full windows themselves compared, and only those of each
stretch's earliest document.  The doubling ends there: longer windows would cover no
further words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from hexagone.llm.hashing import WINDOW_BASES, run_hashes, slices, text_bytes, window_hashes, word_bounds, word_hashes
from hexagone.sources.storage import new_run_folder

WINDOW = 50


def _row_windows(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each full window of a text: its smallest half-length hash, its own hash, and a second one."""
    half = window // 2
    if len(words) < window:
        return (np.zeros(0, np.int64),) * 3
    short = window_hashes(words, half)
    least, span, wanted = short, 1, window - half + 1
    while span < wanted:
        step = min(span, wanted - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    return tuple(x.view(np.int64) for x in (least, window_hashes(words, window),
                                            window_hashes(words, window, WINDOW_BASES[1])))


def _per_document(part: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
    words, firsts = word_hashes(part["text"])
    for i in range(part.num_rows):
        yield i, words[firsts[i] : firsts[i + 1]]


def _short_windows(documents: DataFrame, window: int) -> DataFrame:
    """(doc_id, short): the half-length windows that stand for a document's full windows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = [np.unique(_row_windows(words, window)[0]) for _, words in _per_document(part)]
                ids = part["doc_id"].take(pa.array(np.repeat(np.arange(len(found)), list(map(len, found)))))
                yield pa.RecordBatch.from_arrays([ids, pa.array(np.concatenate(found))], ["doc_id", "short"])

    return documents.where("doc_id is not null").mapInArrow(run, "doc_id long, short long")


def _stretches(words: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Of each run of full windows with one short window: its first window and the one after it, that short, and two hashes."""
    short, full, second = _row_windows(words, window)
    if not len(short):
        return (np.zeros(0, np.int64),) * 5 + (full,)
    begin = np.flatnonzero(np.concatenate([[True], short[1:] != short[:-1]]))
    end = np.append(begin[1:], len(short))
    spans = run_hashes(words, begin, end + window - 1).view(np.int64)
    return begin, end, short[begin], spans, np.add.reduceat(second, begin), full


def _repeated_stretches(documents: DataFrame, window: int) -> DataFrame:
    """(doc_id, short, a, b): hashes of the stretches around a document's ``repeated`` short windows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                for i, words in _per_document(part):
                    if part["repeated"][i].is_valid:
                        _, _, short, a, b, _ = _stretches(words, window)
                        at = np.flatnonzero(np.isin(short, part["repeated"][i].values.to_numpy()))
                        at = at[np.unique(a[at], return_index=True)[1]]
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([part["doc_id"][i].as_py()] * len(at), pa.int64()), pa.array(short[at]), pa.array(a[at]),
                             pa.array((b[at] >> 32).astype(np.int32))], ["doc_id", "short", "a", "b"])

    return documents.mapInArrow(run, "doc_id long, short long, a long, b int")


def _full_windows(documents: DataFrame, window: int) -> DataFrame:
    """(doc_id, a, b): hashes of the full windows in a document's ``open`` stretches."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                for i, words in _per_document(part):
                    begin, end, _, spans, _, a = _stretches(words, window)
                    inside = np.repeat(np.isin(spans, part["open"][i].values.to_numpy()), end - begin)
                    at = np.flatnonzero(inside)
                    at = at[np.unique(a[at], return_index=True)[1]]
                    b = _row_windows(words, window)[2]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([part["doc_id"][i].as_py()] * len(at), pa.int64()), pa.array(a[at]),
                         pa.array((b[at] >> 32).astype(np.int32))], ["doc_id", "a", "b"])

    return documents.mapInArrow(run, "doc_id long, a long, b int")


def _cut(documents: DataFrame, window: int) -> DataFrame:
    """(doc_id, n_words, n_removed, kept_text) without the words of the stretches and windows in ``repeated``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                data, rows = text_bytes(part["text"])
                starts, ends = word_bounds(data, rows)
                raw, at, out = data.tobytes(), 0, []
                for i, words in _per_document(part):
                    removed = np.zeros(len(words) + 1, np.int64)
                    if part["repeated"][i].is_valid:
                        repeated = part["repeated"][i].values.to_numpy()
                        begin, end, _, spans, _, full = _stretches(words, window)
                        hit = np.flatnonzero(np.repeat(np.isin(spans, repeated), end - begin) | np.isin(full, repeated))
                        removed[hit] += 1
                        removed[hit + window] -= 1
                    kept = at + np.flatnonzero(np.cumsum(removed[:-1]) == 0)
                    text = b" ".join([raw[a:b] for a, b in zip(starts[kept].tolist(), ends[kept].tolist())])
                    out.append((len(words), len(words) - len(kept), text.decode()))
                    at += len(words)
                n_words, n_removed, texts = zip(*out)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
                     pa.array(texts, pa.string())], ["doc_id", "n_words", "n_removed", "kept_text"])

    return documents.mapInArrow(run, "doc_id long, n_words long, n_removed long, kept_text string")


def _stored(rows: DataFrame) -> DataFrame:
    folder = new_run_folder(rows.sparkSession, "repeated-passages")
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def _repeats(found: DataFrame, origins: DataFrame) -> DataFrame:
    """(doc_id, a) of what an earlier document holds too."""
    keyed = origins.select(F.bitwise_not("a").alias("key"), "b", "origin")
    return found.select("doc_id", "a", F.bitwise_not("a").alias("key"), "b").join(keyed, ["key", "b"]).where(
        "doc_id > origin").select("doc_id", "a")


def cut_repeated_passages(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """Remove each word inside a ``window`` of words that also starts in a document with a smaller id.

    Windows are judged on the documents as given.  Kept words are joined by one
    space.  NULL and short texts lose nothing; neither do documents without an
    id, which are no one's origin either.  Rows that share an id never cut each other.
    """
    if window < 2 or window % 2:
        raise ValueError("window must be an even number of words")
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))

    # Joins use the complement of a hash, so both sides are dealt anew and Spark can split a passage that
    # many documents share.
    short = _short_windows(texts, window)
    shared = short.groupBy("short").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where(
        "low < high").select(F.bitwise_not("short").alias("key"))
    candidates = short.select("doc_id", "short", F.bitwise_not("short").alias("key")).join(shared, "key").groupBy(
        "doc_id").agg(F.collect_list("short").alias("repeated"))

    found = _stored(_repeated_stretches(texts.join(candidates, "doc_id"), window))
    firsts = found.groupBy("a", "b").agg(F.min("doc_id").alias("origin"), F.max("doc_id").alias("last"),
                                         F.any_value("short").alias("short"))
    firsts = _stored(firsts)
    covered = _repeats(found, firsts.where("origin < last"))

    # Where stretches around one short window differ, they may still have full windows in common.
    several = firsts.groupBy("short").agg(F.min("a").alias("low"), F.max("a").alias("high")).where("low < high").select(
        F.bitwise_not("short").alias("key"))
    open_stretches = firsts.select(F.col("origin").alias("doc_id"), "a", F.bitwise_not("short").alias("key")).join(
        several, "key").groupBy("doc_id").agg(F.collect_list("a").alias("open"))
    windows = _stored(_full_windows(texts.join(open_stretches, "doc_id"), window))
    origins = windows.groupBy("a", "b").agg(F.min("doc_id").alias("origin"), F.max("doc_id").alias("last"))
    repeats = covered.unionByName(_repeats(windows, origins.where("origin < last"))).groupBy("doc_id").agg(
        F.collect_list("a").alias("repeated"))
    return _cut(texts.join(repeats, "doc_id", "left"), window)
