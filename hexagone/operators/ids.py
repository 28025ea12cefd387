"""Gapless surrogate ids without moving all rows to one partition."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hexagone.sources.storage import new_run_folder

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the record number in the low 33 bits


def gapless_ids(df: DataFrame, order_cols, start: int, name: str, ordered: bool = True,
                partitions: int | None = None) -> DataFrame:
    """Number rows ``start + 1, start + 2, ...`` without a global window.

    A global ``row_number()`` would move every row to a single task.  Instead
    rows are numbered within partitions, sorted by ``order_cols``, and each
    partition is offset by the running sum of the row counts of the
    partitions before it; that table has one row per partition, so
    broadcasting it is bounded.

    With ``ordered`` the ids follow ``order_cols`` globally: rows are first
    range-partitioned on the full ordering (sampled bounds, so a hot leading
    value is still split by the later columns).  Without it the ids follow
    the existing partitions, which saves that shuffle when any deterministic
    order will do.

    The numbered rows are written once as a table in the shared checkpoint
    folder and read back, so the counts and the rows come from a single
    computation of the input, and an executor lost later cannot renumber
    anything.  When ordering globally, the input is stored first too, so the
    range sampling reads stored rows instead of recomputing the input.
    ``order_cols`` should be a total order over distinct rows; rows that tie
    on all of them must be interchangeable.
    """
    spark = df.sparkSession
    order = [F.col(c) if isinstance(c, str) else c for c in order_cols]
    sort_keys = [o.asc_nulls_first() for o in order]
    if ordered:
        n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
        df = _stored(df, "numbering-input").repartitionByRange(n, *sort_keys)
    mid = F.monotonically_increasing_id()
    numbered = _stored(
        df.sortWithinPartitions(*sort_keys).select("*", mid.alias("_mid")).select(
            *df.columns,
            F.shiftright("_mid", _LOCAL_BITS).alias("_part"),
            F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)).alias("_local"),
        ),
        "numbered",
    )
    counts = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    running = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_offset"))
    return numbered.join(F.broadcast(offsets), "_part").select(
        *df.columns, (F.lit(start) + F.col("_offset") + F.col("_local") + 1).cast("long").alias(name)
    )


def _stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared root and read it back."""
    path = new_run_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
