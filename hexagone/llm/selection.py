"""Keep or drop whole documents by what an operation found, whatever their columns are called."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def _own_id() -> Column:
    """A document's id; without one, a number above all usual ids that follows from its text."""
    return F.coalesce(F.col("doc_id").cast("long"), F.shiftrightunsigned(F.xxhash64(F.col("text").cast("string")), 2) + (1 << 62))


def identified(documents: DataFrame, *others: str) -> DataFrame:
    """(doc_id, text, others) with an id for every document, so that those without one are judged each."""
    return documents.select(_own_id().alias("doc_id"), F.col("text").cast("string").alias("text"), *others)


def select_documents(documents: DataFrame, found: DataFrame, keep: bool) -> DataFrame:
    """Keep, or else drop, the documents whose ids, as ``identified`` gives them, are in ``found``."""
    key = "_".join(["id", *documents.columns])  # longer than any column's name, so none of them
    ids = found.select(F.col("doc_id").alias(key)).distinct()
    return documents.withColumn(key, _own_id()).join(ids, key, "left_semi" if keep else "left_anti").drop(key)
