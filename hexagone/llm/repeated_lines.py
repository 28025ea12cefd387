"""Remove lines that an earlier line repeats exactly or with one word changed.

Two lines are within one edit if leaving out at most one word from each makes them
equal.  So each line emits all such variants as hashed keys, lines with equal keys
are joined, the edit distance of the texts is verified, and the earliest line stays.

Equal lines are first reduced to their earliest.  One edit leaves about the first or
the last half of a line whole, so only lines that share an end with another line emit
variants, and only those with a word open outside that end.  Keys are met by
aggregation: each line learns of the earliest other line under a key, never of all of
them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import BooleanType

from hexagone.sources.storage import shared_root
from hexagone.llm.hashing import (
    hashes_around, mix, row_of_words, run_hashes, slices, text_bytes, word_bounds, word_hashes,
)

FEWEST_WORDS = 5
"""Words from which a line may differ by one word; shorter lines must be equal."""

LINE, SHORTER, CHANGED = 0, 1, 2
"""What a key stands for: a whole line, one without a word, and one with the word at a given place open."""

FIRST_END, LAST_END = 1, 2
"""Which of a line's ends another line shares, as bits."""

PLACE = ["doc_id", "version", "line_no"]
PLACE_DDL = "doc_id long, version int, line_no int"


def _salted(hashes: np.ndarray, *salts: np.ndarray | int) -> np.ndarray:
    for salt in salts:
        hashes = mix(hashes + np.asarray(salt).astype(np.uint64) * np.uint64(0xD1342543DE82EF95))
    return hashes.view(np.int64)


def _split_lines(part: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """All word hashes of a batch, and per line: its row, its number there, its first word and the word after it."""
    words, _ = word_hashes(part["text"])
    data, rows = text_bytes(part["text"])
    first_bytes, _ = word_bounds(data, rows)
    breaks = np.flatnonzero(data == 10)
    row = np.concatenate([np.arange(part.num_rows), np.searchsorted(rows, breaks, side="right") - 1])
    begin = np.concatenate([rows[:-1], breaks + 1])
    order = np.lexsort((begin, row))
    row, begin = row[order], begin[order]
    number = np.arange(len(row)) - np.searchsorted(row, row)
    bounds = np.searchsorted(first_bytes, np.append(begin, len(data)))
    return words, row, number, bounds[:-1], bounds[1:]


def _end_widths(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words in the ends that lines of these sizes share with lines of as many words, and of one word fewer.

    Just under half a line.  Wide ends grow in steps of four words, so that most lines have one width for both.
    """
    halves = [(np.maximum(n, FEWEST_WORDS) - 1) // 2 for n in (sizes, sizes - 1)]
    same, fewer = (np.where(half < 8, half, half - half % 4) for half in halves)
    return same, fewer


def _lines(documents: DataFrame, ends: bool) -> DataFrame:
    """(place, line, ends) of every line with words; ``ends`` are hashes of its first words (even) and last (odd)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words, *lines = _split_lines(part)
                row, number, start, end = (x[lines[3] > lines[2]] for x in lines)
                size = end - start
                near = (size >= FEWEST_WORDS) & ends
                widths, keys = _end_widths(size[near]), []
                for width in widths:
                    keys.append(_salted(run_hashes(words, start[near], start[near] + width), width) & -2)
                    keys.append(_salted(run_hashes(words, end[near] - width, end[near]), width) | 1)
                differ = widths[0] != widths[1]  # else the second pair of ends is the first
                wanted = np.stack([differ | True, differ | True, differ, differ], 1)
                n_ends = np.zeros(len(size), np.int64)
                n_ends[near] = wanted.sum(1)
                offsets = np.concatenate([[0], np.cumsum(n_ends)]).astype(np.int32)
                at = pa.array(row)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"].take(at), part["version"].take(at), pa.array(number.astype(np.int32)),
                     pa.array(run_hashes(words, start, end).view(np.int64)),
                     pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.stack(keys, 1)[wanted]))],
                    [*PLACE, "line", "ends"])

    return documents.mapInArrow(run, f"{PLACE_DDL}, line long, ends array<long>")


def _variants(words: np.ndarray, firsts: np.ndarray, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each word open outside the ``shared`` ends of its line: the line, its key without the word, and with it changed."""
    sizes = np.diff(firsts)
    line = row_of_words(firsts)
    size, at = sizes[line], np.arange(len(words)) - firsts[line]
    width = _end_widths(sizes)[1][line]
    outside_first = (at >= width) & (shared[line] & FIRST_END > 0)
    open_words = np.flatnonzero(outside_first | (at < size - width) & (shared[line] & LAST_END > 0))
    line, size, at = line[open_words], size[open_words], at[open_words]
    shorter, around = hashes_around(words, firsts[line], open_words, firsts[line + 1])
    return line, shorter.view(np.int64), _salted(around, at + 1, size)


def _opened(rows: DataFrame, variants: bool) -> DataFrame:
    """(place, kind, key, words) of the lines listed in ``_open``: each whole, or with its variants but no words.

    Takes all columns, used or not: so the rows are dealt out as for the final cut, and only once for both.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                part = part.filter(pc.is_valid(part["_open"]))
                opened = []
                for i, (text, found) in enumerate(zip(part["text"].to_pylist(), part["_open"].to_pylist())):
                    lines = text.split("\n")
                    opened += [(i, x["line_no"], x["shared"], lines[x["line_no"]]) for x in found]
                if not opened:
                    continue
                row, number, shared, texts = zip(*opened)
                words, firsts = word_hashes(pa.array(texts, pa.large_string()))
                keys = [run_hashes(words, firsts[:-1], firsts[1:]).view(np.int64)]
                kinds, which = [np.full(len(texts), LINE)], [np.arange(len(texts))]
                if variants:
                    line, shorter, changed = _variants(words, firsts, np.array(shared))
                    keys += [shorter, changed]
                    kinds.append(np.repeat([SHORTER, CHANGED], len(line)))
                    which += [line, line]
                which = np.concatenate(which)
                at = pa.array(np.array(row)[which])
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"].cast(pa.int64()).take(at), part["_version"].take(at),
                     pa.array(np.array(number, np.int32)[which]), pa.array(np.concatenate(kinds).astype(np.int32)),
                     pa.array(np.concatenate(keys)),
                     pa.nulls(len(which), pa.string()) if variants else pa.array(texts, pa.string())],
                    [*PLACE, "kind", "key", "words"])

    return rows.mapInArrow(run, f"{PLACE_DDL}, kind int, key long, words string").withColumn("place", F.struct(*PLACE))


def within_one_edit(a: list[str], b: list[str]) -> bool:
    """Whether inserting, deleting or replacing at most one word makes two lines equal."""
    if abs(len(a) - len(b)) > 1:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[same + (len(a) >= len(b)) :] == b[same + (len(b) >= len(a)) :]


@F.pandas_udf(BooleanType())
def _verified(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([within_one_edit(x.encode().split(), y.encode().split()) for x, y in zip(a, b)], dtype=bool)


def _with_lines(rows: DataFrame, lines: DataFrame, value: str | Column, name: str) -> DataFrame:
    """The rows with the ``value`` of each of their ``lines`` (place), or NULL."""
    numbers = lines.groupBy(F.col("place.doc_id").alias("_id"), F.col("place.version").alias("_of")).agg(
        F.collect_set(value).alias(name))
    return rows.join(numbers, (F.col("doc_id") == F.col("_id")) & (F.col("_version") == F.col("_of")), "left")


def _near_repeats(rows: DataFrame, texts: DataFrame, distinct: DataFrame) -> DataFrame:
    """(line): the distinct lines that an earlier one equals but for one word."""
    ends = _lines(texts, ends=True).select("line", F.explode("ends").alias("end"))
    met = ends.groupBy("end").agg(F.min("line").alias("low"), F.max("line").alias("high")).where(
        "low < high").select(F.bitwise_not("end").alias("key"))
    side = F.when(F.col("key").bitwiseAND(1) == 1, FIRST_END).otherwise(LAST_END)
    opened = ends.select("line", F.bitwise_not("end").alias("key")).join(met, "key", "left_semi").groupBy("line").agg(
        F.bit_or(side).alias("shared")).join(distinct, "line").select(F.col("first").alias("place"), "shared")
    rows = _with_lines(rows, opened, F.struct("place.line_no", "shared"), "_open")
    variants = _opened(rows, variants=True)

    whole = F.col("kind") == LINE
    met = variants.groupBy("key").agg(
        F.count("*").alias("n"), F.min(F.when(whole, F.col("place"))).alias("whole"),
        F.min(F.when(~whole, F.col("place"))).alias("open")).where("n > 1").withColumn(
        "other_key", F.bitwise_not("key")).drop("key", "n")
    partner = F.when(F.col("kind") == SHORTER, F.col("whole")).otherwise(F.col("open"))
    pairs = variants.select("place", "kind", F.bitwise_not("key").alias("other_key")).join(met, "other_key").select(
        "place", partner.alias("earlier")).where("earlier < place").distinct()
    lines = _opened(rows, variants=False).select("place", F.col("key").alias("line"), "words").distinct()
    compared = pairs.join(lines, "place").join(
        lines.select(F.col("place").alias("earlier"), F.col("words").alias("earlier_words")), "earlier")
    return compared.where(_verified("words", "earlier_words")).select("line", F.lit(True).alias("near")).distinct()


def remove_repeated_lines(documents: DataFrame) -> DataFrame:
    """The documents with repeated lines taken out of ``text``, and ``n_removed`` lines of each.

    Lines are ordered by ``doc_id``, then by their place in the text, and judged on
    the texts as given.  White space within a line is disregarded; lines without
    words stay.  NULL texts stay NULL.  Documents without an id are neither cut nor
    anyone's origin; equal rows count as one document, so all of them keep the
    lines that are first there.
    """
    shared_root(documents.sparkSession)
    kept = [c for c in documents.columns if c != "n_removed"]
    # Columns that only pass through are numbered, so that no name of theirs meets one used here.
    passing = {c: f"passing_{i}" for i, c in enumerate(kept) if c not in ("doc_id", "text")}
    rows = documents.select("doc_id", "text", F.hash("text").alias("_version"),
                            *(F.col(f"`{c}`").alias(name) for c, name in passing.items()))
    texts = rows.where("doc_id is not null").select(
        F.col("doc_id").cast("long"), F.col("_version").alias("version"), F.col("text").cast("string"))
    places = _lines(texts, ends=False).select("line", F.struct(*PLACE).alias("place"))
    distinct = places.groupBy("line").agg(F.min("place").alias("first"), F.count("*").alias("n")).checkpoint()
    repeats = distinct.join(_near_repeats(rows, texts, distinct), "line", "left").where("n > 1 or near").select(
        F.bitwise_not("line").alias("key"), "first", F.coalesce("near", F.lit(False)).alias("near"))
    removed = places.select("place", F.bitwise_not("line").alias("key")).join(repeats, "key").where(
        "near or place > first")
    joined = _with_lines(rows, removed, "place.line_no", "_removed")
    numbered = joined.withColumn("_lines", F.when(F.col("_removed").isNotNull(), F.split("text", "\n")))
    left = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), "_removed")
    cut = F.array_join(F.transform(left, lambda n: F.get("_lines", n)), "\n")
    return numbered.withColumn("text", F.when(F.col("_removed").isNull(), F.col("text")).otherwise(cut)).select(
        *(F.col(passing.get(c, c)).alias(c) for c in kept),
        F.when(F.col("_removed").isNull(), 0).otherwise(F.size("_removed")).cast("long").alias("n_removed"))


def drop_repeated_lines(documents: DataFrame) -> DataFrame:
    """The documents without repeated lines; those of which no word is left go altogether."""
    cut = remove_repeated_lines(documents)
    left = F.col("text").rlike(r"[^ \t-\r]") | (F.col("n_removed") == 0)
    return cut.where(left).drop("n_removed")
