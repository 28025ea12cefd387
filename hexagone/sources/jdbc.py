"""Relational sources read over JDBC, in parallel ranges."""

from pyspark.sql import DataFrame, SparkSession


def scan_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None,
              partition_column: str | None = None, lower_bound: int | None = None,
              upper_bound: int | None = None, num_partitions: int | None = None,
              fetch_size: int = 10_000) -> DataFrame:
    """Read a whole table (or a ``(SELECT ...) t`` query) over JDBC.

    With a numeric ``partition_column`` and bounds, executors read
    ``num_partitions`` ranges concurrently; without it the table is read by
    one task.  Credentials go in ``properties`` and are never logged.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).option("fetchsize", fetch_size)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", lower_bound)
            .option("upperBound", upper_bound)
            .option("numPartitions", num_partitions or spark.sparkContext.defaultParallelism)
        )
    return reader.load()


def jdbc_reader(spark: SparkSession, url: str, properties: dict | None = None, partitioning: dict | None = None,
                schema: str = "public"):
    """A ``read_table(name)`` callable for :func:`snapshot_tables` over one database.

    ``partitioning`` maps a table to ``(column, lower, upper, partitions)``.
    """
    partitioning = partitioning or {}

    def read_table(name: str) -> DataFrame:
        if name in partitioning:
            column, lower, upper, parts = partitioning[name]
            return scan_jdbc(spark, url, f"{schema}.{name}", properties, column, lower, upper, parts)
        return scan_jdbc(spark, url, f"{schema}.{name}", properties)

    return read_table
