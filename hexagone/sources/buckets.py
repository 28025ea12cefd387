"""Stored tables in key buckets, of which a load rewrites only those it touches.

A row's bucket follows from the hash of its key, and each bucket of a table is
stored and published by itself.  A load reads and rewrites the buckets that hold a
key of its rows; all others keep their files.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hexagone.sources.lake import Lake

BUCKETS = 16
"""Buckets of a table unless the caller asks for others; large tables want hundreds."""

_BUCKET = "_bucket"
_PIECE = "_piece"
PIECES = 64
"""Pieces of a bucket that different tasks can merge."""

DEALT = [_BUCKET, _PIECE]
"""Columns that tell a dealt row's place; rows with the same key have the same place."""


def _number(key: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int").alias(_BUCKET)


@dataclass
class TouchedBuckets:
    """The buckets of a table that hold a key of some rows, with the paths of their stored versions."""

    lake: Lake
    name: str
    key: str
    buckets: int
    numbers: dict[str, int]
    paths: list[str]

    def stored(self) -> DataFrame | None:
        """What the buckets hold now; None if that is nothing."""
        return self.lake.read(self.paths) if self.paths else None

    def write(self, rows: DataFrame, run: str) -> dict[str, str]:
        """Store ``rows`` as the buckets' new content, and return the paths to publish under ``run``.

        The rows must hold every key that the buckets held, and those that touched them.
        """
        if not self.numbers:
            return {}
        # Rebalancing puts a bucket's rows into few files, and splits a bucket too large for one task.
        return self._store(rows.withColumn(_BUCKET, _number(self.key, self.buckets)).hint("rebalance", F.col(_BUCKET)), run)

    def deal(self, rows: DataFrame) -> DataFrame:
        """Rows with the columns ``DEALT``, by which they can be merged and stored in one shuffle."""
        piece = F.pmod(F.xxhash64(self.key, F.lit(1)), F.lit(PIECES)).cast("int").alias(_PIECE)
        return rows.select("*", _number(self.key, self.buckets), piece)

    def write_dealt(self, rows: DataFrame, run: str) -> dict[str, str]:
        """Like ``write``, for dealt rows that already lie together by ``DEALT``."""
        return self._store(rows.drop(_PIECE), run) if self.numbers else {}

    def _store(self, rows: DataFrame, run: str) -> dict[str, str]:
        folder = self.lake.write_version(self.name, rows, run, partition_by=[_BUCKET])
        return {part: f"{folder}/{_BUCKET}={number}" for part, number in self.numbers.items()}


def touched_buckets(lake: Lake, name: str, rows: DataFrame, key: str, buckets: int = BUCKETS) -> TouchedBuckets:
    """The buckets of table ``name`` that ``rows`` touch.

    A table that is stored whole, or in another number of buckets, is touched
    everywhere once, and lies in ``buckets`` buckets from then on.
    """
    parts = lake.parts(name)
    in_place = all(part is not None and part.endswith(f"/{buckets}") for part in parts)
    numbers = rows.select(_number(key, buckets))
    if not in_place:
        numbers = numbers.unionByName(lake.read(parts.values()).select(_number(key, buckets)))
    touched = {f"{r[0]}/{buckets}": r[0] for r in numbers.distinct().collect()}  # at most one row a bucket
    paths = [path for part, path in parts.items() if not in_place or part in touched]
    return TouchedBuckets(lake, name, key, buckets, touched, paths)
