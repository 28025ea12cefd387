"""Relational building blocks used by several builds and reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def child_count(parent: DataFrame, child: DataFrame, key: str, name: str) -> DataFrame:
    """Parent rows with the number of child rows sharing ``key`` (0 when none).

    The children are counted first (map-side partial counts), so the join is
    one-to-one and never multiplies parent rows.
    """
    counts = child.groupBy(key).agg(F.count(F.lit(1)).alias(name))
    return parent.join(counts, key, "left").withColumn(
        name, F.coalesce(F.col(name), F.lit(0)).cast("int")
    )


def lookup(rows: DataFrame, table: DataFrame, key: str, spread_by: str) -> DataFrame:
    """Left join of ``rows`` with a table on ``key``, however many rows lack the key.

    A NULL key matches nothing, yet all such rows would meet in one task; they are
    dealt out by ``spread_by`` instead.
    """
    salt = F.when(F.col(key).isNull(), F.xxhash64(spread_by)).otherwise(0)
    return rows.withColumn("_salt", salt).join(
        table.withColumn("_salt", F.lit(0).cast("long")), [key, "_salt"], "left").drop("_salt")


def deal_out(df: DataFrame, key: str) -> DataFrame:
    """Rows dealt out by ``key`` into as many partitions as the session's shuffle has.

    The number is given, so that the partitions stay apart: adaptive execution would
    merge millions of narrow rows into one task.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), key)


def greatest_per_key(df: DataFrame, key: str, *value_cols: str) -> DataFrame:
    """One row per key with the greatest value of each column, independently."""
    return df.groupBy(key).agg(*[F.max(c).alias(c) for c in value_cols])


def top_k(df: DataFrame, k: int, *order: Column) -> DataFrame:
    """The first ``k`` rows in ``order`` (planned as a bounded top-k, not a sort)."""
    return df.orderBy(*order).limit(k)


def with_share(df: DataFrame, measure: str, name: str = "pourcentage") -> DataFrame:
    """Add each row's unrounded percentage of the measure summed over ``df``.

    Meant for small report outputs (a top-k or a few groups); the total is a
    window over the whole, already aggregated, result.
    """
    total = F.sum(measure).over(Window.partitionBy())
    return df.withColumn(name, (F.col(measure) * 100.0 / total).cast("double"))

