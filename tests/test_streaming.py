"""Streams and upserts give the batch result whatever the split, order or restarts."""

import datetime
import os

from pyspark.sql import functions as F

from hexagone.functions import code_prefix
from hexagone.operators import latest_version
from hexagone.plans.events import readable_stays
from hexagone.sources.lake import Lake
from hexagone.streaming import consultations as stream_consultations
from hexagone.streaming import stays as stream_stays
from hexagone.streaming import upserts


def bag(rows):
    return sorted((tuple(r) for r in rows), key=lambda r: tuple((x is None, str(x)) for x in r))


def write_extracts(df, folder, parts):
    """Split ``df`` into ``parts`` files, one extract file per write."""
    os.makedirs(folder, exist_ok=True)
    for i, piece in enumerate(df.randomSplit([1.0] * parts, seed=7)):
        piece.coalesce(1).write.parquet(os.path.join(folder, f"extract-{i:03d}"))


def corrections(df):
    # Invented late corrections for the test: a new diagnosis and day, entered a year later.
    return df.limit(25).withColumn("Code_diag", F.lit("Z99")).withColumn(
        "Date", F.date_add("Date", 3)
    ).withColumn("Date_maj", F.col("Date_maj") + F.expr("INTERVAL 365 DAYS"))


def expected_daily(consultation):
    current = latest_version(consultation, "Num_consultation", "Date_maj")
    return bag(current.groupBy("Date", code_prefix("Code_diag", 3).alias("c")).count().collect())


def test_daily_consultations_stream_with_copies_corrections_and_restart(spark, small_dir, scratch):
    consultation = spark.read.parquet(f"{small_dir}/consultation.parquet")
    folder = os.path.join(scratch, "consultation")
    write_extracts(consultation, folder, 3)
    consultation.limit(40).coalesce(1).write.parquet(os.path.join(folder, "resent"))
    lake = Lake(spark, os.path.join(scratch, "lake"))

    stream_consultations.daily_consultations(spark, os.path.join(folder, "*"), lake, max_files_per_trigger=1)
    fixes = corrections(consultation)
    fixes.coalesce(1).write.parquet(os.path.join(folder, "late"))
    # Restart on the same checkpoint: only the new file is read.
    got = stream_consultations.daily_consultations(spark, os.path.join(folder, "*"), lake, max_files_per_trigger=1)

    assert bag(got.collect()) == expected_daily(consultation.unionByName(fixes))


def test_replayed_batch_is_applied_once(spark, small_dir, scratch):
    lake = Lake(spark, os.path.join(scratch, "lake"))
    batch = spark.read.parquet(f"{small_dir}/consultation.parquet").limit(50)
    stream_consultations.apply_batch(lake, batch, 0)
    once = bag(lake.table(stream_consultations.COUNTS_TABLE).collect())
    stream_consultations.apply_batch(lake, batch, 0)
    assert bag(lake.table(stream_consultations.COUNTS_TABLE).collect()) == once
    # The same rows again under a new batch id are resent copies: nothing moves.
    stream_consultations.apply_batch(lake, batch, 1)
    assert bag(lake.table(stream_consultations.COUNTS_TABLE).collect()) == once
    assert once == expected_daily(batch)


def test_upsert_is_independent_of_split_and_replay(spark, small_dir, scratch):
    patient = spark.read.parquet(f"{small_dir}/patient.parquet")
    folder = os.path.join(scratch, "patient")
    write_extracts(patient, folder, 4)
    lake = Lake(spark, os.path.join(scratch, "lake"))
    got = upserts.upsert(spark, os.path.join(folder, "*"), lake, "patient", "Id_patient", "Date_maj", max_files_per_trigger=1)
    want = latest_version(patient, "Id_patient", "Date_maj")
    assert bag(got.collect()) == bag(want.collect())
    # Merging a batch that was already merged changes nothing.
    upserts.merge_batch(lake, "patient", patient.limit(10), 0, "Id_patient", "Date_maj")
    upserts.merge_batch(lake, "patient", patient.limit(10), 99, "Id_patient", "Date_maj")
    assert bag(lake.table("patient").collect()) == bag(want.collect())


def test_stay_admissions_count_each_stay_once(spark, small_dir, scratch):
    hosp = spark.read.parquet(f"{small_dir}/hospitalisation.parquet")
    folder = os.path.join(scratch, "hospitalisation")
    write_extracts(hosp, folder, 3)
    hosp.limit(30).coalesce(1).write.parquet(os.path.join(folder, "resent"))
    lake = Lake(spark, os.path.join(scratch, "lake"))
    got = stream_stays.stay_admissions(spark, os.path.join(folder, "*"), lake, max_files_per_trigger=1)
    want = readable_stays(hosp).groupBy(F.col("_date").alias("date_entree")).count()
    assert bag(got.collect()) == bag(want.collect())


def test_counts_survive_a_stop_and_resume(spark, small_dir, scratch):
    import time

    consultation = spark.read.parquet(f"{small_dir}/consultation.parquet")
    folder = os.path.join(scratch, "consultation")
    write_extracts(consultation, folder, 4)
    lake = Lake(spark, os.path.join(scratch, "lake"))
    query = stream_consultations.start(spark, os.path.join(folder, "*"), lake, max_files_per_trigger=1,
                                       available_now=False)
    deadline = time.time() + 120
    while time.time() < deadline and not any(p["numInputRows"] for p in query.recentProgress):
        time.sleep(0.5)
    query.stop()
    got = stream_consultations.daily_consultations(spark, os.path.join(folder, "*"), lake, max_files_per_trigger=1)
    assert bag(got.collect()) == expected_daily(consultation)
