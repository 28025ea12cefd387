"""Token totals by source, language and tokenizer, kept up to date by signed changes.

A ledger is a folder of batches.  Each batch stores signed rows: +1 document and
its tokens for an insert, the same negated for a delete, both for a revision.
Beside them lies the batch's own small sum, so totals add up one small table a
batch and never read documents again.  A batch counts once its sum is written;
committing a batch of the same name again changes nothing, and one that broke
off half-way is written anew.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from hexagone.llm.hashing import slices

SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
"""How the byte-level vocabularies split a text before merging."""

LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{500,}")
"""White space too long for the split pattern, which would overflow its stack on it."""

KEYS = ["source", "lang", "tokenizer"]
ROWS_DDL = "doc_id long, source string, lang string, tokenizer string, docs long, tokens long"


@lru_cache(maxsize=2)
def byte_tokenizer(path: str) -> tiktoken.Encoding:
    """A tokenizer from a file of base64 tokens and their ranks."""
    lines = Path(path).read_bytes().splitlines()
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(Path(path).stem, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def text_tokens(encoding: tiktoken.Encoding, text: str) -> int:
    """The number of tokens of a text.

    The split pattern takes white space before a word as one piece, up to its last character,
    which begins the word's piece.  Very long white space is cut out by that same
    rule and goes past the pattern, so the count is that of the whole text.
    """
    n = at = 0
    for space in LONG_SPACE.finditer(text):
        end = space.end() - (space.end() < len(text))
        n += len(encoding.encode_ordinary(text[at : space.start()]))
        n += len(encoding._encode_single_piece(text[space.start() : end]))
        at = end
    return n + len(encoding.encode_ordinary(text[at:]))


def count_tokens(documents: DataFrame, vocabularies: dict[str, str]) -> DataFrame:
    """One row (docs = 1) per document and tokenizer; NULL text has no tokens.

    ``vocabularies`` maps the name of a tokenizer version to its rank file.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                texts = [x or "" for x in part["text"].to_pylist()]
                for name, path in vocabularies.items():
                    encoding = byte_tokenizer(path)
                    n = [text_tokens(encoding, x) for x in texts]
                    yield pa.RecordBatch.from_arrays(
                        [part["doc_id"], part["source"], part["lang"], pa.array([name] * len(n), pa.string()),
                         pa.array([1] * len(n), pa.int64()), pa.array(n, pa.int64())],
                        ["doc_id", *KEYS, "docs", "tokens"])

    return documents.selectExpr(
        "cast(doc_id as long) doc_id", "cast(source as string) source", "cast(lang as string) lang", "text"
    ).mapInArrow(count, ROWS_DDL)


def _sum(rows: DataFrame, *keys: str | Column) -> DataFrame:
    return rows.groupBy(*keys).agg(F.sum("docs").alias("docs"), F.sum("tokens").alias("tokens"))


class TokenLedger:
    """The batches under ``folder``, which must be on storage that all executors share."""

    def __init__(self, spark: SparkSession, folder: str, vocabularies: dict[str, str]):
        self.spark, self.folder, self.vocabularies = spark, folder.rstrip("/"), vocabularies

    def _batches(self, kind: str) -> list[str]:
        """Folders of one kind whose write was completed."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{kind}/*/_SUCCESS")
        found = path.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(path)
        return sorted(x.getPath().getParent().toString() for x in found or [])

    def is_committed(self, batch: str) -> bool:
        return any(x.rsplit("/", 1)[1] == batch for x in self._batches("sums"))

    def commit(self, batch: str, upserts: DataFrame | None = None, deletes: DataFrame | None = None) -> bool:
        """Apply one batch; False if it was applied before.

        ``upserts`` are whole documents, new or revised; ``deletes`` has the ids
        to take out.  Several rows with one id in a batch count as one document,
        the one with the most tokens.  Rows without an id can't be revised or
        deleted later; each counts as a document.
        """
        if self.is_committed(batch):
            return False
        earlier = [x.replace("/sums/", "/changes/") for x in self._batches("sums")]
        changes, touched = [], []
        if upserts is not None:
            counted = count_tokens(upserts, self.vocabularies)
            unnamed = F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id())
            new = counted.groupBy("doc_id", "tokenizer", unnamed.alias("unnamed")).agg(
                F.max(F.struct("tokens", "source", "lang")).alias("row")).select(
                "doc_id", "row.source", "row.lang", "tokenizer", F.lit(1).cast("long").alias("docs"), "row.tokens")
            changes.append(new)
            touched.append(upserts.select(F.col("doc_id").cast("long")))
        if deletes is not None:
            touched.append(deletes.select(F.col("doc_id").cast("long")))
        if earlier and touched:
            ids = touched[0] if len(touched) == 1 else touched[0].union(touched[1])
            stored = self.spark.read.schema(ROWS_DDL).parquet(*earlier).join(ids.distinct(), "doc_id", "left_semi")
            old = _sum(stored, "doc_id", *KEYS).where("docs > 0")
            changes.append(old.withColumns({"docs": -F.col("docs"), "tokens": -F.col("tokens")}))
        if not changes:
            changes = [self.spark.createDataFrame([], ROWS_DDL)]
        rows = changes[0] if len(changes) == 1 else changes[0].unionByName(changes[1])
        written = f"{self.folder}/changes/{batch}"
        rows.write.mode("overwrite").parquet(written)
        _sum(self.spark.read.schema(ROWS_DDL).parquet(written), *KEYS).write.mode("overwrite").parquet(
            f"{self.folder}/sums/{batch}")
        return True

    def totals(self) -> DataFrame:
        """Documents and tokens by source, language and tokenizer, over all batches."""
        sums = self._batches("sums")
        schema = "source string, lang string, tokenizer string, docs long, tokens long"
        rows = self.spark.read.schema(schema).parquet(*sums) if sums else self.spark.createDataFrame([], schema)
        return _sum(rows, *KEYS).where("docs != 0")
