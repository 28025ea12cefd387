"""Merging extracts into a current table that keeps the latest version per key.

Each micro-batch is merged with the buckets of the stored current table that hold
its keys (latest version per key wins).  These are written anew and published through the
lake's pointer rows under a run name that ends with the stream's and the batch's id.  Merging is idempotent:
a batch replayed after a stop either finds its version already published and
is skipped, or recomputes the same result.  Arrival order and batch split do
not matter because the greatest version always wins.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hexagone.operators import latest_version
from hexagone.sources.buckets import touched_buckets
from hexagone.sources.lake import Lake


def merge_latest(current: DataFrame | None, batch: DataFrame, key: str, version: str) -> DataFrame:
    """Latest version per key of the current rows and the new batch."""
    rows = batch if current is None else current.unionByName(batch)
    return latest_version(rows, key, version)


def _batch_name(lake: Lake, batch_id: int) -> str:
    """A batch's name: its number within its stream.

    Spark keeps a stream's id in its checkpoint, so a replayed batch has its old
    name, and a stream started anew in the same lake has names of its own.
    """
    stream = lake.spark.sparkContext.getLocalProperty("sql.streaming.queryId") or "direct"
    return f"{stream}-{batch_id:012d}"


def _batch_run(batch_id: int, lake: Lake) -> str:
    """The time comes first, as the greatest run name is the current version whoever wrote it."""
    return f"{lake.new_run()}-{_batch_name(lake, batch_id)}"


def _already_published(lake: Lake, table: str, batch_id: int) -> bool:
    """Whether a version of ``table`` was published for this batch of this stream."""
    mine = lake.pointers().where((F.col("table_name") == table) & F.col("run").endswith(f"-{_batch_name(lake, batch_id)}"))
    return bool(mine.limit(1).count())


def merge_batch(lake: Lake, table: str, batch: DataFrame, batch_id: int, key: str, version: str) -> None:
    """Merge one batch into ``table`` unless this batch id was already merged."""
    if _already_published(lake, table, batch_id):
        return
    touched = touched_buckets(lake, table, batch, key)
    run = _batch_run(batch_id, lake)
    lake.publish(run, {table: touched.write(merge_latest(touched.stored(), batch, key, version), run)})


def _arrived(spark: SparkSession, folder: str, file_glob: str | None) -> DataFrame:
    """The files that are in ``folder`` already."""
    return (spark.read.option("pathGlobFilter", file_glob) if file_glob else spark.read).parquet(folder)


def add_to_stored(lake: Lake, table: str, moves: DataFrame, cell: list[str], measure: str) -> DataFrame:
    """Stored counts per ``cell`` with ``delta`` of the moves added; cells left with nothing go."""
    paths = lake.current_paths()
    if table in paths:
        moves = moves.unionByName(lake.read([paths[table]]).select(*cell, F.col(measure).alias("delta")))
    return moves.groupBy(*cell).agg(F.sum("delta").cast("long").alias(measure)).where(F.col(measure) != 0)


def file_stream(spark: SparkSession, folder: str, file_glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files arriving in ``folder`` (optionally only names matching a glob).

    The schema is taken from the files already there, since a stream cannot
    infer it; each new file is read once, in arrival order.
    """
    reader = spark.readStream.schema(_arrived(spark, folder, file_glob).schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def upsert_stream(spark: SparkSession, folder: str, lake: Lake, table: str, key: str, version: str,
                  file_glob: str | None = None, max_files_per_trigger: int | None = None):
    """Start a stream merging new extract files under ``folder`` into ``table``.

    Progress is checkpointed under the lake, so a restarted query resumes
    after the last committed batch.  Returns the started query.
    """
    stream = file_stream(spark, folder, file_glob, max_files_per_trigger)
    return (
        stream.writeStream.foreachBatch(lambda df, batch_id: merge_batch(lake, table, df, batch_id, key, version))
        .option("checkpointLocation", f"{lake.root}/_checkpoints/{table}")
        .trigger(availableNow=True)
        .start()
    )


def upsert(spark: SparkSession, folder: str, lake: Lake, table: str, key: str, version: str,
           file_glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the upsert stream over everything available and return the current table."""
    query = upsert_stream(spark, folder, lake, table, key, version, file_glob, max_files_per_trigger)
    query.awaitTermination()
    if not lake.parts(table):  # nothing has arrived yet
        return spark.createDataFrame([], _arrived(spark, folder, file_glob).schema)
    return lake.table(table)
