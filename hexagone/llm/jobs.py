"""Each operation applied to the tables of a folder, as ``(spark, source_dir)`` -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from hexagone.llm import decontamination, divergence, licenses, near_duplicates, packing, page_text, personal_data, quality
from hexagone.llm import repeated_lines, repeated_passages, resampling, sharding
from hexagone.sources.tables import SourceTables

SHARDS = [f"shard-{number:03d}" for number in range(256)]


def _documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return SourceTables(spark, source_dir).table("documents")


def _vocabulary(name: str) -> str:
    """A vocabulary file of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def personal_data_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: counts of e-mail and IP addresses, cards and phones, their digest, and all spans found."""
    found = personal_data.find_personal_data(_documents(spark, source_dir))
    kinds = F.col("base")["kind"]
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
              for kind in personal_data.BASE_KINDS]
    every = F.sort_array(F.concat("base", "added"))
    return found.select("doc_id", *counts, F.sha2(personal_data.span_text(F.col("base")), 256).alias("base_sha256"),
                        personal_data.span_text(every).alias("spans"))


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """The shard of every document, of 256."""
    return sharding.place_documents(_documents(spark, source_dir), SHARDS).select(
        "doc_id", "lang", "source", "n_chars", "slot", "shard")


def passages_cut(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: words, words cut as part of an earlier document's passage, and a digest of the rest."""
    cut = repeated_passages.cut_repeated_passages(_documents(spark, source_dir))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with a checksum of its ids."""
    pieces = packing.pack_documents(_documents(spark, source_dir), _vocabulary("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset", "window", "step_group")


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Benchmark items found in documents, with where and how well they match.

    Passages that several items share are found under the smallest of them; further
    rows, without a document, name the others and that item as ``same_as``.
    """
    benchmark = SourceTables(spark, source_dir).table("benchmark")
    found = decontamination.find_benchmark_passages(_documents(spark, source_dir), benchmark)
    return found.unionByName(decontamination.shared_passages(benchmark), allowMissingColumns=True)


def license_notices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licence notices found in documents, with coverage and span."""
    return licenses.scan_licenses(_documents(spark, source_dir))


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: text counts, perplexity and whether the quality rules keep it."""
    return quality.judge_documents(_documents(spark, source_dir))


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: the smallest document that links of 85 % common three-word shingles lead to."""
    return near_duplicates.group_near_duplicates(_documents(spark, source_dir), shingle=3, similarity=85)


def documents_without_repeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents with only the earliest of equal and nearly equal lines."""
    return repeated_lines.remove_repeated_lines(_documents(spark, source_dir))


def source_differences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per language and source: how far the other sources' words differ, and the words it favours most."""
    return divergence.audit_sources(_documents(spark, source_dir))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every web page."""
    return page_text.extract_text(SourceTables(spark, source_dir).table("pages"))


def documents_like_benchmark(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's likeness to the benchmark's texts, and its rank if it is among the tenth drawn."""
    return resampling.draw_like_target(_documents(spark, source_dir), SourceTables(spark, source_dir).table("benchmark"))
