"""Quality rules: plain text counts and an n-gram perplexity band per language.

The language model is an interpolated modified Kneser-Ney model over the bytes of all
texts, each byte with up to four before it, so it grows with what the corpus holds.
Spark counts the n-grams and smooths them with joins and windows; the model stays a
distributed table.  Scoring sends it to the workers in parts of at most ``MOST_HELD``
n-grams and adds up what each part says of a text.

A text's surprise is summed over all its bytes but shared out over its letters
and digits alone.  So marks strewn between words raise it, however regular they
are.  A document is rejected where its log-perplexity leaves the band that its
language's documents set.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from hexagone.sources.storage import shared_root
from hexagone.llm.hashing import WINDOW_BASES, row_of_words, slices, text_bytes, window_hashes, word_hashes
from hexagone.llm.selection import identified, select_documents

ORDER = 5
BITS = 8
LANGUAGE_AT = ORDER * BITS
"""An n-gram's key holds its bytes, the last one lowest, and from this bit on the number of its language."""

MOST_HELD = 8_000_000
"""N-grams that a worker holds at once, 12 bytes each."""

BAND_WIDTH = 5.0
"""Half-width of a language's band, in robust standard deviations of log-perplexity."""

FEWEST_WORDS = 50
MOST_REPEATED_PERCENT = 50
SYMBOLS = b"#*$%&|<>"


LETTERS = np.array([byte >= 128 or chr(byte).isalnum() for byte in range(256)])
"""Bytes of letters and digits; outside ASCII, all bytes."""


def number_languages(documents: DataFrame) -> dict[str | None, int]:
    """A number for each language; documents without one form a language of their own."""
    langs = [r["lang"] for r in documents.select("lang").distinct().collect()]
    return {lang: number for number, lang in enumerate(sorted(langs, key=lambda x: (x is not None, x)))}


def letter_ngrams(part: pa.RecordBatch, languages: dict[str | None, int]) -> tuple[np.ndarray, np.ndarray]:
    """The key of the ``ORDER`` bytes that end at each byte, and where each row starts.

    Zeros stand before a text's first byte.
    """
    data, rows = text_bytes(part["text"])
    keys = data.astype(np.int64)
    for back in range(1, ORDER):
        keys[back:] |= data[:-back].astype(np.int64) << BITS * back
    for earlier in range(ORDER - 1):
        short = rows[:-1][np.diff(rows) > earlier] + earlier
        keys[short] &= (1 << BITS * (earlier + 1)) - 1
    numbers = np.array([languages[x] for x in part["lang"].to_pylist()], np.int64)
    return keys | np.repeat(numbers << LANGUAGE_AT, np.diff(rows)), rows


def _added_up(counted: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Several (keys, counts) as one."""
    keys, which = np.unique(np.concatenate([k for k, _ in counted]), return_inverse=True)
    return keys, np.bincount(which, np.concatenate([n for _, n in counted]), len(keys)).astype(np.int64)


def count_ngrams(documents: DataFrame, languages: dict[str | None, int]) -> DataFrame:
    """(ngram, n) over all whole texts; each task adds up its own counts first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [(np.empty(0, np.int64), np.empty(0, np.int64))]
        waiting = 0
        for batch in batches:
            for part in slices(batch, "text"):
                held.append(np.unique(letter_ngrams(part, languages)[0], return_counts=True))
                waiting += len(held[-1][0])
                if waiting > max(1 << 20, len(held[0][0])):  # Merging seldom keeps the work in proportion to the texts.
                    held, waiting = [_added_up(held)], 0
                    if len(held[0][0]) > MOST_HELD:
                        yield pa.RecordBatch.from_arrays([*map(pa.array, held[0])], ["ngram", "n"])
                        held = [(np.empty(0, np.int64), np.empty(0, np.int64))]
        yield pa.RecordBatch.from_arrays([*map(pa.array, _added_up(held))], ["ngram", "n"])

    return documents.select("text", "lang").mapInArrow(count, "ngram long, n long").groupBy("ngram").agg(
        F.sum("n").alias("n"))


def _ending(order: int) -> Column:
    """The last ``order`` bytes of an n-gram, with its language."""
    return F.col("ngram").bitwiseAND(F.lit(-1 << LANGUAGE_AT | (1 << BITS * order) - 1))


def _smoothed(counted: DataFrame, order: int, shorter: DataFrame | None) -> DataFrame:
    """(ngram, chance, spare) of one order: the last byte's probability, and the weight its context leaves to the shorter order."""
    language = F.shiftright("ngram", LANGUAGE_AT)
    rare = counted.groupBy(language.alias("language")).agg(
        *(F.greatest(F.count_if(F.col("n") == c), F.lit(1)).alias(f"n{c}") for c in (1, 2, 3, 4)))
    y = F.col("n1") / (F.col("n1") + 2 * F.col("n2"))
    steps = [F.greatest(F.lit(0.1), F.least(F.lit(c - 0.1), c - (c + 1) * y * F.col(f"n{c + 1}") / F.col(f"n{c}")))
             for c in (1, 2, 3)]
    discount = F.when(F.col("n") == 1, steps[0]).when(F.col("n") == 2, steps[1]).otherwise(steps[2])
    context = Window.partitionBy(F.shiftright("ngram", BITS))
    total = F.sum("n").over(context)
    rows = counted.withColumn("language", language).join(F.broadcast(rare), "language").select(
        "ngram", "n", discount.alias("discount")).select(
        "ngram", ((F.col("n") - F.col("discount")) / total).alias("own"),
        (F.sum("discount").over(context) / total).alias("spare"))
    if shorter is None:
        rows = rows.withColumn("lower", F.lit(1 / (1 << BITS)))
    else:
        rows = rows.withColumn("ending", _ending(order - 1)).join(
            shorter.select(F.col("ngram").alias("ending"), F.col("chance").alias("lower")), "ending")
    return rows.select("ngram", (F.col("own") + F.col("spare") * F.col("lower")).alias("chance"), "spare")


def fit_model(documents: DataFrame, languages: dict[str | None, int]) -> list[DataFrame]:
    """The smoothed n-grams of each order, shortest first, from all documents.

    Shorter orders count the different n-grams that end in theirs.
    """
    counted = [count_ngrams(documents, languages).checkpoint()]
    for order in range(ORDER - 1, 0, -1):
        counted.insert(0, counted[0].groupBy(_ending(order).alias("ngram")).agg(F.count("*").alias("n")).checkpoint())
    levels: list[DataFrame] = []
    for order, rows in enumerate(counted, 1):
        levels.append(_smoothed(rows, order, levels[-1] if levels else None))
    return levels


MEASURES = {"n_words": pa.int64(), "word_chars": pa.int64(), "n_symbols": pa.int64(), "n_dup_lines": pa.int64(),
            "n_repeat_words": pa.int64(), "log_perplexity": pa.float64()}


def _row_sums(flags: np.ndarray, rows: np.ndarray) -> np.ndarray:
    sums = np.concatenate([[0], np.cumsum(flags)])
    return sums[rows[1:]] - sums[rows[:-1]]


def _repeated_words(words: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Per row, the words that lie in a three-word window found twice or more in the row."""
    row = row_of_words(firsts)
    covered = np.zeros(len(words) + 2, bool)
    if len(words) >= 3:
        whole = np.flatnonzero(row[:-2] == row[2:])
        windows = window_hashes(words, 3)[whole] + row[whole].astype(np.uint64) * np.uint64(WINDOW_BASES[1])
        order = np.argsort(windows)
        same = np.flatnonzero(windows[order][1:] == windows[order][:-1])
        at = whole[np.concatenate([order[same], order[same + 1]])]
        for k in range(3):
            covered[at + k] = True
    return _row_sums(covered[: len(words)], firsts)


def _repeated_lines(text: str | None) -> int:
    lines = [x for x in (text or "").split("\n") if x.strip(" \t\n\v\f\r")]
    return len(lines) - len(set(lines))


def _surprise(part: pa.RecordBatch, languages: dict[str | None, int], model: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Per row the negated log-probabilities of those of its n-grams that this part of the model holds."""
    keys, rows = letter_ngrams(part, languages)
    known, chances = model
    if not len(keys) or not len(known):
        return np.zeros(len(rows) - 1)
    found, which = np.unique(keys, return_inverse=True)
    at = np.minimum(np.searchsorted(known, found), len(known) - 1)
    return -_row_sums(np.where(known[at] == found, chances[at].astype(np.float64), 0.0)[which], rows)


def measure(documents: DataFrame, languages: dict[str | None, int], model: DataFrame) -> DataFrame:
    """Every column but ``text``, with the text's counts and its log-perplexity per letter.

    ``model`` gives the probability of every n-gram of the documents.
    """
    context = documents.sparkSession.sparkContext
    chances = model.select("ngram", F.log("chance").cast("float").alias("chance")).checkpoint()
    parts = max(1, -(-chances.count() // MOST_HELD))

    def share(number: int):
        held = chances.where(F.pmod(F.xxhash64("ngram"), F.lit(parts)) == number).toArrow().sort_by("ngram")
        return context.broadcast((held["ngram"].to_numpy(), held["chance"].to_numpy()))

    shared = share(0)
    if parts > 1:
        documents = documents.withColumn("_same", F.md5(F.to_json(F.struct("lang", "text"))))
    kept = [c for c in documents.columns if c != "text" and c not in MEASURES]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        symbol = np.zeros(256, bool)
        symbol[list(SYMBOLS)] = True
        for batch in batches:
            for part in slices(batch, "text"):
                texts = part["text"]
                data, rows = text_bytes(texts)
                words, firsts = word_hashes(texts)
                in_word = (data != 32) & ((data < 9) | (data > 13)) & ((data & 0xC0) != 0x80)
                counts = [np.diff(firsts), _row_sums(in_word, rows), _row_sums(symbol[data], rows),
                          np.array([_repeated_lines(x) for x in texts.to_pylist()], np.int64),
                          _repeated_words(words, firsts)]
                arrays = [part[c] for c in kept] + [pa.array(x, pa.int64()) for x in counts]
                letters = np.maximum(_row_sums(LETTERS[data], rows), 1)
                surprise = _surprise(part, languages, shared.value) / letters
                arrays += [pa.array(surprise, pa.float64(), mask=np.diff(rows) == 0), pa.array(letters, pa.int64())]
                yield pa.RecordBatch.from_arrays(arrays, [*kept, *MEASURES, "_letters"])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema if f.name in kept]
    ddl = ", ".join([*fields, *(f"{k} {'double' if t == pa.float64() else 'long'}" for k, t in MEASURES.items())])
    measured = documents.select(*(F.col(f"`{c}`") for c in [*kept, "text"])).mapInArrow(score, ddl + ", _letters long")
    if parts > 1:
        further = reduce(DataFrame.unionByName, (
            _further_surprise(documents, languages, share(number), number) for number in range(1, parts)))
        # Equal texts surprise equally, so one of them speaks for all.
        sums = further.groupBy("_same", "_part").agg(F.max("surprise").alias("surprise")).groupBy("_same").agg(
            F.sum("surprise").alias("_more"))
        measured = measured.join(sums, "_same").withColumn(
            "log_perplexity", F.col("log_perplexity") + F.col("_more") / F.col("_letters")).drop("_same", "_more")
    return measured.drop("_letters")


def _further_surprise(documents: DataFrame, languages: dict[str | None, int], shared, number: int) -> DataFrame:
    """(_same, _part, surprise) of each text under one more part of the model."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield pa.RecordBatch.from_arrays(
                    [part["_same"], pa.array(_surprise(part, languages, shared.value), pa.float64())], ["_same", "surprise"])

    return documents.select("_same", "lang", "text").mapInArrow(score, "_same string, surprise double").withColumn(
        "_part", F.lit(number))


def judge_documents(documents: DataFrame) -> DataFrame:
    """One row per document: its counts, ``base_failed`` and whether it is ``kept``.

    A document fails the plain rules with fewer than 50 words, or with over half
    of them in repeated three-word windows.  Of the others, those whose
    log-perplexity lies further than ``BAND_WIDTH`` robust deviations from their
    language's median are rejected.  NULL text has no words and fails; documents
    without a language form a language of their own.
    """
    shared_root(documents.sparkSession)
    rows = documents.selectExpr("doc_id", "cast(lang as string) lang", "cast(text as string) text")
    languages = number_languages(rows)
    measured = measure(rows, languages, fit_model(rows, languages)[-1]).withColumn(
        "base_failed", (F.col("n_words") < FEWEST_WORDS)
        | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))).checkpoint()
    quartiles = F.percentile_approx("log_perplexity", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), 10000)
    bands = measured.where("not base_failed").groupBy(F.col("lang").alias("band_lang")).agg(quartiles.alias("q"))
    half = BAND_WIDTH * F.greatest((F.col("q")[2] - F.col("q")[0]) / 1.349, F.lit(0.01))
    inside = F.abs(F.col("log_perplexity") - F.col("q")[1]) <= half
    return measured.join(F.broadcast(bands), F.col("lang").eqNullSafe(F.col("band_lang")), "left").select(
        "doc_id", "lang", *MEASURES, "base_failed",
        (~F.col("base_failed") & F.coalesce(inside, F.lit(True))).alias("kept"))


def keep_good_documents(documents: DataFrame) -> DataFrame:
    """The documents that the rules keep; rows that share an id stay if one of them is kept.

    Documents without an id are judged by their texts.
    """
    return select_documents(documents, judge_documents(identified(documents, "lang")).where("kept"), keep=True)
