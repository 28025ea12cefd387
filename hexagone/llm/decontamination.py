"""Find benchmark passages in training documents by spaced-seed hashing.

A seed is two pairs of neighbouring words with a fixed gap between them; the
words in the gap are not hashed, so a changed word there does not hide a passage.
The seeds of all benchmark items are joined with the seeds at every word of
every document.  Around each hit, up to ``OVERLAP`` aligned words are compared;
the hit counts if at least 80 in 100 of them are equal.  Texts too short for a seed
are compared whole.

A passage that several items share is searched once, under the item with the
smallest id; ``shared_passages`` tells which items those are.

Built of DataFrame functions alone, so no Python runs on the executors.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window, functions as F

from hexagone.llm.selection import identified, select_documents
from hexagone.sources.storage import shared_root

MASKS = ("11011", "1100011")
"""Which words of a run are hashed (1) and which are ignored (0)."""

SPAN = max(map(len, MASKS))
OVERLAP = 13
LEAST_EQUAL = 0.8
EDGE = 2
"""Words by which compared words may stick out of a shared passage and still match it alone."""

MOST_SEEDS = 500_000
"""Seeds broadcast at once (about 100 MB); a larger benchmark is searched in several blocks."""


def _with_pairs(table: DataFrame, key: str) -> DataFrame:
    """(key, words, pairs): hashes of a text's lower-cased words, and of each two neighbours."""
    text = F.translate(F.lower(F.col("text").cast("string")), "\t\n\x0b\x0c\r", " " * 5)
    hashes = F.transform(F.split(text, " "), lambda w: F.xxhash64(w))
    words = table.select(key, F.array_remove(hashes, F.xxhash64(F.lit(""))).alias("words"))
    n = F.size("words") - 1
    pairs = F.zip_with(F.slice("words", 1, n), F.slice("words", 2, n), lambda a, b: F.xxhash64(a, b))
    return words.select(key, "words", F.when(n >= SPAN - 1, pairs).alias("pairs"))


def _with_seeds(table: DataFrame, key: str) -> DataFrame:
    """(key, words, at, seed): the hash under each mask at each word; one of all words below ``SPAN`` words."""

    def under(mask: str) -> Column:
        gap = len(mask) - 2
        n = F.size("pairs") - gap
        return F.zip_with(F.slice("pairs", 1, n), F.slice("pairs", gap + 1, n), lambda a, b: F.xxhash64(F.lit(gap), a, b))

    whole = F.when(F.size("words").between(1, SPAN - 1), F.array(F.xxhash64("words")))
    seeds = _with_pairs(table, key).select(key, "words", F.coalesce(F.concat(*map(under, MASKS)), whole).alias("seeds"))
    # The outer form, as Spark would otherwise first filter on the size of seeds computed anew for every word.
    found = seeds.select(key, "words", F.posexplode_outer("seeds").alias("at", "seed"))
    first_mask = F.greatest(F.size("words") - len(MASKS[0]) + 1, F.lit(1))
    return found.select(key, "words", "seed", F.when(F.col("at") < first_mask, F.col("at")).otherwise(
        F.col("at") - first_mask).alias("at"))


def benchmark_seeds(benchmark: DataFrame) -> DataFrame:
    """(seed, item_id, holder, shift, item_words): the words to compare and how far before the seed they begin.

    ``holder`` is the smallest item that has the same words to compare, here or up to ``EDGE`` words away.
    """
    first = F.greatest(F.lit(0), F.least(F.col("at") - (OVERLAP - SPAN) // 2, F.size("words") - OVERLAP))
    found = _with_seeds(benchmark, "item_id").where("seed is not null").select(
        "seed", "item_id", first.alias("first"), (F.col("at") - first).alias("shift"),
        F.slice("words", first + 1, OVERLAP).alias("item_words"))
    holders = found.groupBy("item_words").agg(F.min("item_id").alias("holder"))
    nearby = Window.partitionBy("item_id").orderBy("first").rangeBetween(-EDGE, EDGE)
    return found.join(holders, "item_words").select(
        "seed", "item_id", F.min("holder").over(nearby).alias("holder"), "shift", "item_words")


def shared_passages(benchmark: DataFrame) -> DataFrame:
    """(item_id, same_as): items with a passage that is searched under the smaller item ``same_as``."""
    return benchmark_seeds(benchmark).where("holder != item_id").select("item_id", F.col("holder").alias("same_as")).distinct()


def find_benchmark_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, equal_words, compared_words, first_word, last_word) per document and item.

    The word positions span all confirmed overlaps of the pair; ``equal_words``
    is the best single overlap.  Words are compared in lower case.  A passage of
    several items counts for the smallest of them (see ``shared_passages``).  Items
    of fewer than ``SPAN`` words match documents of just these words.  Texts without
    words (or NULL) match nothing; rows that share an id are reported as one.
    """
    shared_root(documents.sparkSession)
    seeds = benchmark_seeds(benchmark).select(
        "seed", F.col("holder").alias("item_id"), "shift", "item_words").distinct().checkpoint()
    n_blocks = max(1, -(-seeds.count() // MOST_SEEDS))
    at_words = _with_seeds(documents, "doc_id")

    def hits(block: int) -> DataFrame:
        part = seeds.where(F.pmod(F.xxhash64(*seeds.columns), F.lit(n_blocks)) == block)
        return at_words.join(F.broadcast(part), "seed")

    found = reduce(DataFrame.unionByName, map(hits, range(n_blocks)))
    compared = found.select("doc_id", "item_id", "words", "item_words", (F.col("at") - F.col("shift")).alias("first"))
    equal = F.size(F.filter(F.transform("item_words", lambda w, i: w == F.get("words", F.col("first") + i)), lambda x: x))
    checked = compared.select("doc_id", "item_id", "first", equal.alias("equal"), F.size("item_words").alias("compared"))
    # Confirmed within the sums: as a filter, the comparison would move into the join and run for every word.
    confirmed = lambda value: F.when(F.col("equal") >= LEAST_EQUAL * F.col("compared"), value).cast("long")
    return checked.groupBy("doc_id", "item_id").agg(
        F.max(confirmed(F.col("equal"))).alias("equal_words"),
        F.max(confirmed(F.col("compared"))).alias("compared_words"),
        F.min(confirmed(F.greatest("first", F.lit(0)))).alias("first_word"),
        F.max(confirmed(F.col("first") + F.col("compared") - 1)).alias("last_word")).where("equal_words is not null")


def remove_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without those that hold a benchmark passage, whether they have an id or not."""
    return select_documents(documents, find_benchmark_passages(identified(documents), benchmark), keep=False)
