"""Running consultation counts per day and diagnosis category.

Consultations arrive as a stream in which a number may be resent unchanged or
corrected later (another diagnosis, another day).  The stream keeps, as a
stored table, the version of each consultation number counted so far: its
version time, day and category.  Each micro-batch takes its newest version
per number, joins it with the buckets of that state that hold its numbers, and turns every newer version into a
-1 for the (day, category) it leaves and a +1 for the one it joins; resent
copies produce nothing.  The moves are summed into the stored counts, and the
new state and counts are published together under the batch id, so a batch
replayed after a restart is applied once.  All of it runs as DataFrame
operations in the JVM.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hexagone.functions import code_prefix
from hexagone.operators import latest_version
from hexagone.sources.buckets import touched_buckets
from hexagone.sources.lake import Lake
from hexagone.streaming.upserts import _already_published, _batch_run, add_to_stored, file_stream

COUNTS_TABLE = "consultations_par_jour"
STATE_TABLE = "consultations_comptees"
_STATE_SCHEMA = "Num_consultation bigint, Date_maj timestamp_ntz, Date date, categorie_diagnostic string"
_CELL = ["Date", "categorie_diagnostic"]


def counted_versions(rows: DataFrame) -> DataFrame:
    """Newest version per consultation number, reduced to what the counts need."""
    cells = rows.select(
        "Num_consultation", F.col("Date_maj").cast("timestamp_ntz").alias("Date_maj"), "Date",
        code_prefix("Code_diag", 3).alias("categorie_diagnostic"),
    )
    return latest_version(cells, "Num_consultation", "Date_maj")


def changed_versions(newest: DataFrame, state: DataFrame) -> DataFrame:
    """Batch versions newer than the counted ones, beside the cell they replace.

    ``newest`` holds one row per number in the batch; ``state`` the versions
    counted so far.  Only the state rows of numbers in the batch take part.
    """
    old = state.join(newest.select("Num_consultation"), "Num_consultation", "left_semi").select(
        "Num_consultation", F.col("Date_maj").alias("_old_version"), F.col("Date").alias("_old_date"),
        F.col("categorie_diagnostic").alias("_old_category"),
    )
    paired = newest.join(old, "Num_consultation", "left")
    return paired.where(F.col("_old_version").isNull() | (F.col("Date_maj") > F.col("_old_version")))


def count_moves(changed: DataFrame) -> DataFrame:
    """+1 for the (day, category) each changed version joins, -1 for the one it leaves."""
    joins = changed.select(*_CELL, F.lit(1).alias("delta"))
    leaves = changed.where(F.col("_old_version").isNotNull()).select(
        F.col("_old_date").alias("Date"), F.col("_old_category").alias("categorie_diagnostic"),
        F.lit(-1).alias("delta"),
    )
    return joins.unionByName(leaves)


def apply_batch(lake: Lake, batch: DataFrame, batch_id: int) -> None:
    """Fold one micro-batch of consultation rows into the stored counts (once per batch id)."""
    if _already_published(lake, COUNTS_TABLE, batch_id):
        return
    newest = counted_versions(batch)
    touched = touched_buckets(lake, STATE_TABLE, newest, "Num_consultation")
    stored = touched.stored()
    state = batch.sparkSession.createDataFrame([], _STATE_SCHEMA) if stored is None else stored
    # Both writes below read the changed versions; keep them for the length of the batch.
    changed = changed_versions(newest, state).persist()
    winners = changed.select(*newest.columns)
    new_state = state.join(winners.select("Num_consultation"), "Num_consultation", "left_anti").unionByName(winners)
    counts = add_to_stored(lake, COUNTS_TABLE, count_moves(changed), _CELL, "consultations")
    run = _batch_run(batch_id, lake)
    try:
        lake.publish(run, {
            STATE_TABLE: touched.write(new_state, run),
            COUNTS_TABLE: lake.write_version(COUNTS_TABLE, counts, run),
        })
    finally:
        changed.unpersist()


def start(spark: SparkSession, folder: str, lake: Lake, file_glob: str | None = None,
          max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the counting stream over consultation files under ``folder``."""
    source = file_stream(spark, folder, file_glob, max_files_per_trigger)
    writer = (
        source.writeStream.foreachBatch(lambda df, batch_id: apply_batch(lake, df, batch_id))
        .option("checkpointLocation", f"{lake.root}/_checkpoints/{COUNTS_TABLE}")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def daily_consultations(spark: SparkSession, folder: str, lake: Lake, file_glob: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every available file and return the counts per day and category."""
    query = start(spark, folder, lake, file_glob, max_files_per_trigger)
    query.awaitTermination()
    paths = lake.current_paths()
    if COUNTS_TABLE not in paths:
        return spark.createDataFrame([], "Date date, categorie_diagnostic string, consultations bigint")
    return spark.read.parquet(paths[COUNTS_TABLE])
