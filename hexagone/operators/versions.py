"""Current versions and duplicates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_version(df: DataFrame, key: str, version: str) -> DataFrame:
    """One row per ``key``: its row with the greatest ``version``.

    Rows tied on both key and version must be identical (the sources promise
    it), so any of them may be kept.  Each column is taken with its own
    ``max_by(column, version)``: the aggregation combines map-side before the
    shuffle, so a key with very many versions never lands whole in one task,
    no global sort or window is needed, and a column no query reads is
    pruned from the aggregation and from the scan.  A NULL value of the
    winning row is kept as NULL.
    """
    others = [c for c in df.columns if c not in (key, version)]
    merged = df.groupBy(key).agg(
        F.max(version).alias(version), *[F.max_by(c, version).alias(c) for c in others]
    )
    return merged.select(*df.columns)


def distinct_rows(df: DataFrame) -> DataFrame:
    """Whole-row duplicates removed (a hash aggregate with map-side combine)."""
    return df.distinct()
