"""How far the sources of each language differ in the words they use.

Identical texts of a language are collapsed first: each is read once and counts as
often as each source holds it.  The terms found in enough of a language's documents
then get a smoothed share in every source and in the language as a whole.

Two sources are compared by the sum of their differences over all kept terms.  A
term that a source lacks has that source's background share, so the sum is made of
the background's difference for every term, a correction for the terms that one side
holds, and one for those that both hold; no source's full term list is ever filled in.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from hexagone.llm.hashing import slices
from hexagone.llm.terms import split_terms, term_bytes
from hexagone.sources.storage import new_run_folder

FEWEST_DOCUMENTS = 30
SMOOTHING = 5
SHARE_UNIT = 1_000_000_000
TOP_TERMS = 50

MOST_TOTALS = 2_000_000
"""Sums that a task holds before it hands them on."""

_LETTERS = term_bytes(letters_only=True)
_TOTALS_DDL = "lang string, source string, term string, n long, docs long"


def _stored(rows: DataFrame) -> DataFrame:
    folder = new_run_folder(rows.sparkSession, "source-divergence")
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def distinct_texts(documents: DataFrame) -> DataFrame:
    """(lang, text, copies): each text of a language once, with how often each source holds it.

    Copies are counted by digest, apart from the texts, so that neither a text with very
    many copies nor one in very many documents of a source gathers in one task.
    """
    digested = documents.withColumn("digest", F.unhex(F.sha2("text", 256)))
    copies = digested.groupBy("lang", "digest", "source").agg(F.count("*").alias("n")).groupBy("lang", "digest").agg(
        F.collect_list(F.struct("source", "n")).alias("copies"))
    texts = digested.groupBy("lang", "digest").agg(F.any_value("text").alias("text"))
    return texts.join(copies, ["lang", "digest"]).select("lang", "text", "copies")


class _Totals:
    """Occurrences and documents by group and term, as sorted arrays over numbered groups and terms."""

    def __init__(self) -> None:
        self.terms = defaultdict(count().__next__)
        self.groups = defaultdict(count().__next__)
        self.parts: list[tuple[np.ndarray, ...]] = []
        self.size = 0

    def add(self, groups: np.ndarray, terms: np.ndarray, n: np.ndarray, docs: np.ndarray) -> None:
        self.parts.append((groups << 32 | terms, n, docs))
        self.size += len(groups)
        if self.size > MOST_TOTALS:
            self._merge()

    def _merge(self) -> None:
        keys, n, docs = (np.concatenate(x) for x in zip(*self.parts))
        order = np.argsort(keys)
        keys = keys[order]
        first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        self.parts = [(keys[first], np.add.reduceat(n[order], first), np.add.reduceat(docs[order], first))]
        self.size = len(first)

    def full(self) -> bool:
        return self.size > MOST_TOTALS // 2 or len(self.terms) > MOST_TOTALS // 2

    def rows(self) -> Iterator[pa.RecordBatch]:
        if not self.size:
            return
        self._merge()
        keys, n, docs = self.parts[0]
        langs, sources = (pa.array(x, pa.string()) for x in zip(*self.groups))
        terms = pa.array([x.decode() for x in self.terms], pa.string())
        for at in range(0, len(keys), 1 << 16):
            group, term = (pa.array(x) for x in (keys[at : at + (1 << 16)] >> 32, keys[at : at + (1 << 16)] & 0xFFFFFFFF))
            yield pa.RecordBatch.from_arrays(
                [langs.take(group), sources.take(group), terms.take(term), pa.array(n[at : at + (1 << 16)]),
                 pa.array(docs[at : at + (1 << 16)])], ["lang", "source", "term", "n", "docs"])


def _text_terms(text: str, terms: defaultdict) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of a text's terms and how often each occurs."""
    parts = [np.fromiter(map(terms.__getitem__, words), np.int64, len(words)) for words in split_terms(text, _LETTERS)]
    return np.unique(np.concatenate([np.zeros(0, np.int64), *parts]), return_counts=True)


def term_totals(texts: DataFrame) -> DataFrame:
    """(lang, source, term, n, docs): occurrences of each term in a source's texts and documents with it.

    ``texts`` are those of ``distinct_texts``; each is split once and weighs as often as it is held.
    """

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = _Totals()
        for batch in batches:
            for part in slices(batch, "text"):
                for lang, text, copies in zip(*(part[c].to_pylist() for c in ("lang", "text", "copies"))):
                    terms, n = _text_terms(text, totals.terms)
                    for held in copies:
                        group = np.full(len(terms), totals.groups[lang, held["source"]])
                        totals.add(group, terms, n * held["n"], np.full(len(terms), held["n"]))
                if totals.full():
                    yield from totals.rows()
                    totals = _Totals()
        yield from totals.rows()

    # Dealt by term, the totals of one term lie together for all later steps, whatever its sources.
    return texts.mapInArrow(total, _TOTALS_DDL).repartition("lang", "term").groupBy("lang", "source", "term").agg(
        F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def kept_terms(totals: DataFrame, fewest_documents: int) -> DataFrame:
    """(lang, source, term, n, lang_n) of the terms that enough of a language's documents hold."""
    term = Window.partitionBy("lang", "term")
    return totals.select("lang", "source", "term", "n", F.sum("n").over(term).alias("lang_n"),
                         F.sum("docs").over(term).alias("docs")).where(F.col("docs") >= fewest_documents).drop("docs")


def _share(n: str, total: str) -> Column:
    """A term's smoothed share in whole billionths, one at least; NULL where the language keeps no terms."""
    return F.expr(f"if(kept_terms = 0, null, 1 + (cast({SHARE_UNIT} as decimal(10, 0)) * cast({n} + {SMOOTHING} as "
                  f"decimal(20, 0))) div cast({total} + {SMOOTHING} * kept_terms as decimal(20, 0)))")


def _apart(a: str, b: str) -> Column:
    return F.abs(F.col(a) - F.col(b))


def _pair_values(shares: DataFrame, groups: DataFrame) -> DataFrame:
    """(lang, source, item, value) for every ordered pair of a language's sources."""
    other = groups.select("lang", F.col("source").alias("item"), F.col("rest").alias("other_rest"))
    pairs = groups.select("lang", "source", "rest", "kept_terms").join(other, "lang").where("source != item")
    background = pairs.select("lang", "source", "item",
                              F.coalesce(F.col("kept_terms") * _apart("rest", "other_rest"), F.lit(0)).alias("value"))

    # Many terms of a source share one count, so each share is met once with its number of terms.
    held = shares.groupBy("lang", "source", "share", "rest").agg(F.count("*").alias("terms"))
    alone = held.join(other, "lang").where("source != item").groupBy("lang", "source", "item").agg(
        F.sum(F.col("terms") * (_apart("share", "other_rest") - _apart("rest", "other_rest"))).alias("value"))
    mirrored = alone.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value")

    theirs = shares.select("lang", "term", F.col("source").alias("item"), F.col("share").alias("other_share"),
                           F.col("rest").alias("other_rest"))
    both = shares.join(theirs, ["lang", "term"]).where("source < item").groupBy("lang", "source", "item").agg(
        F.sum(_apart("share", "other_share") - _apart("share", "other_rest") - _apart("rest", "other_share")
              + _apart("rest", "other_rest")).alias("value"))
    flipped = both.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value")
    every = background.unionByName(alone).unionByName(mirrored).unionByName(both).unionByName(flipped)
    return every.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def audit_sources(documents: DataFrame, fewest_documents: int = FEWEST_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """(lang, source, part, item, value, rank): what sets each source of a language apart.

    Part ``pair`` ranks the language's other sources by how far their term shares
    differ, the farthest first.  Part ``term`` ranks the ``top_terms`` terms that the source
    uses more than the language does, by how much more.  Ties are in byte order of the item.

    NULL text, language or source is read as empty text.  A repeated row counts as a document
    of its own.  A source without terms, or in a language that keeps none, still has its
    pairs; without documents the result is empty.
    """
    rows = documents.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counts = _stored(kept_terms(term_totals(distinct_texts(rows)), fewest_documents))

    terms = counts.select("lang", "term", "lang_n").distinct()
    langs = terms.groupBy("lang").agg(F.count("*").alias("kept_terms"), F.sum("lang_n").alias("lang_total"))
    sources = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = rows.select("lang", "source").distinct().join(langs, "lang", "left").join(
        sources, ["lang", "source"], "left").na.fill(0, ["kept_terms", "lang_total", "total"])
    groups = _stored(groups.withColumn("rest", _share("0", "total")))

    shares = counts.join(groups, ["lang", "source"]).withColumn("share", _share("n", "total"))
    ranked = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = _pair_values(shares.select("lang", "source", "term", "share", "rest"), groups).select(
        "lang", "source", F.lit("pair").alias("part"), "item", "value", F.row_number().over(ranked).alias("rank"))
    above = shares.select("lang", "source", F.col("term").alias("item"),
                          (F.col("share") - _share("lang_n", "lang_total")).alias("value")).where("value > 0")
    top = above.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= top_terms)
    return pairs.unionByName(top.select("lang", "source", F.lit("term").alias("part"), "item", "value", "rank"))
