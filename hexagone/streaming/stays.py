"""Running admissions per day from the stay feed.

Stays may be resent in a later file or filed long after their admission, so every stay
counted is remembered for good.  The ids lie in a stored table in key buckets, of
which a micro-batch reads and rewrites only those that hold its stays; nothing is
kept in the stream's own state.  Ids and day totals are published
together under the batch id, so a batch replayed after a restart is applied once.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hexagone.functions import parse_iso_date
from hexagone.sources.buckets import touched_buckets
from hexagone.sources.lake import Lake
from hexagone.streaming.upserts import _already_published, _batch_run, add_to_stored, file_stream

ADMISSIONS_TABLE = "admissions_par_jour"
STATE_TABLE = "sejours_comptes"


def admissions(stays: DataFrame) -> DataFrame:
    """(Id_hospitalisation, date_entree) of stays with a readable admission date, each once."""
    return stays.select("Id_hospitalisation", parse_iso_date("date_entree").alias("date_entree")).where(
        F.col("date_entree").isNotNull()).distinct()


def apply_batch(lake: Lake, batch: DataFrame, batch_id: int) -> None:
    """Add one micro-batch's new stays to the stored day totals (once per batch id)."""
    if _already_published(lake, ADMISSIONS_TABLE, batch_id):
        return
    arrived = admissions(batch)
    touched = touched_buckets(lake, STATE_TABLE, arrived, "Id_hospitalisation")
    counted = touched.stored()
    new = arrived if counted is None else arrived.join(counted, "Id_hospitalisation", "left_anti")
    totals = add_to_stored(lake, ADMISSIONS_TABLE, new.select("date_entree", F.lit(1).alias("delta")), ["date_entree"],
                           "admissions")
    run = _batch_run(batch_id, lake)
    lake.publish(run, {
        STATE_TABLE: touched.write(new if counted is None else counted.unionByName(new), run),
        ADMISSIONS_TABLE: lake.write_version(ADMISSIONS_TABLE, totals, run),
    })


def start(spark: SparkSession, folder: str, lake: Lake, file_glob: str | None = None,
          max_files_per_trigger: int | None = None, available_now: bool = True):
    source = file_stream(spark, folder, file_glob, max_files_per_trigger)
    writer = (
        source.writeStream.foreachBatch(lambda df, batch_id: apply_batch(lake, df, batch_id))
        .option("checkpointLocation", f"{lake.root}/_checkpoints/{ADMISSIONS_TABLE}")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def stay_admissions(spark: SparkSession, folder: str, lake: Lake, file_glob: str | None = None,
        max_files_per_trigger: int | None = None) -> DataFrame:
    query = start(spark, folder, lake, file_glob, max_files_per_trigger)
    query.awaitTermination()
    paths = lake.current_paths()
    if ADMISSIONS_TABLE not in paths:
        return spark.createDataFrame([], "date_entree date, admissions bigint")
    return spark.read.parquet(paths[ADMISSIONS_TABLE]).select(
        "date_entree", F.col("admissions").cast("long")
    )
