"""Loads from tables in part files, versions that follow each other, exact means, and hand-worked stay reports."""

import datetime
import os
import shutil

from pyspark.sql import functions as F

from hexagone import jobs
from hexagone.functions import duration_minutes, mean_rounded, parse_double
from hexagone.plans import analytics
from hexagone.sources import export
from hexagone.sources.lake import Lake
from hexagone.streaming import upserts


def test_stream_jobs_read_tables_in_part_files(spark, small_dir, scratch):
    loads = {"patient": [jobs.upsert_patients], "hospitalisation": [jobs.streaming_stay_admissions],
             "consultation": [jobs.upsert_consultations, jobs.streaming_daily_consultations]}
    for name, functions in loads.items():
        spark.read.parquet(f"{small_dir}/{name}.parquet").repartition(3).write.parquet(f"{scratch}/{name}.parquet")
        for load in functions:
            parts, whole = load(spark, scratch), load(spark, small_dir)
            assert parts.count() == whole.count() and parts.exceptAll(whole).isEmpty()


def patients(spark, *rows):
    return spark.createDataFrame(rows, "id long, version int")


def test_newest_version_wins_across_snapshots_upserts_and_streams(spark, scratch):
    lake = Lake(spark, os.path.join(scratch, "lake"))
    current = lambda: {tuple(r) for r in lake.table("t").collect()}

    def snapshot(*rows):
        run = lake.new_run()
        lake.publish(run, {"t": lake.write_version("t", patients(spark, *rows), run)})

    def stream(number, *rows):
        folder = os.path.join(scratch, f"in{number}")
        patients(spark, *rows).coalesce(1).write.parquet(folder)
        upserts.upsert(spark, folder, lake, "t", "id", "version")

    snapshot((1, 1))
    stream(1, (2, 1))
    assert current() == {(1, 1), (2, 1)}
    snapshot((3, 1))
    assert current() == {(3, 1)}
    shutil.move(os.path.join(scratch, "lake", "_checkpoints"), os.path.join(scratch, "old_checkpoints"))
    stream(2, (3, 2))
    assert current() == {(3, 2)}


def test_means_are_rounded_once(spark):
    scores = spark.createDataFrame([("72.49",), ("72.50",)], "s string").select(F.col("s").cast("decimal(5,2)").alias("s"))
    many = scores.withColumn("n", F.when(F.col("s") == F.lit("72.50").cast("decimal(5,2)"), 1_249_999).otherwise(1_250_001))
    rows = many.select("s", F.explode(F.sequence(F.lit(1), "n")))
    assert rows.agg(mean_rounded("s")).first()[0] == 72.49
    assert spark.createDataFrame([(-1.125,), (-1.125,)], "s double").agg(mean_rounded("s")).first()[0] == -1.13


def test_only_plain_decimal_text_is_a_number(spark):
    rows = spark.createDataFrame([(x,) for x in ("72.5", " 3 ", "72.5d", "0x1p3", "NaN", "1e3", "")], "s string")
    assert [r[0] for r in rows.select(parse_double("s")).collect()] == [72.5, 3.0, None, None, None, None, None]


def test_durations_from_timestamps(spark):
    at = lambda h, m: datetime.datetime(1970, 1, 1, h, m)
    rows = spark.createDataFrame([(at(8, 30), at(9, 15))], "a timestamp_ntz, b timestamp_ntz")
    assert rows.select(duration_minutes("a", "b")).first()[0] == 45


def test_profile_survives_a_damaged_file(spark, small_dir, scratch):
    source = f"{small_dir}/specialites.parquet"
    good = spark.read.parquet(source)
    good.coalesce(1).write.parquet(f"{scratch}/bad")
    part = next(x for x in os.listdir(f"{scratch}/bad") if x.startswith("part"))
    os.truncate(f"{scratch}/bad/{part}", 40)
    read = lambda name: good if name == "good" else spark.read.schema(good.schema).parquet(f"{scratch}/bad")
    rows = {r.table_name: r for r in export.profile_tables(spark, read, ["bad", "good"]).collect()}
    assert rows["good"].row_count == good.count() and rows["bad"].row_count is None and rows["bad"].error


STAYS = "Id_hospitalisation long, Id_patient long, Code_diagnostic string, date_entree string, " \
        "Jour_Hospitalisation string, etablissement_id string"


def test_readmissions_by_hand(spark):
    stays = spark.createDataFrame([
        (1, 1, "A001", "2019-01-01", "5", "s1"),    # first stay, ends on the 6th
        (2, 1, "A002", "2019-02-05", "0", "s1"),    # 30 days later: a readmission
        (3, 1, "B01", "2019-02-05", "1", "s1"),     # the same day: after stay 1 as well
        (4, 1, "B01", "2019-03-09", "1", "s1"),     # 31 days after stay 3 ends
        (5, 2, "B01", "2019-01-01", "40", "s2"),
        (6, 2, "B01", "2019-01-20", "3", "s2"),     # within stay 5, which ends later
        (7, 2, None, "2019-01-23", None, "s2"),     # on the day that stay 6 ends
        (8, None, "C1", "2019-01-01", "1", "s2"),
        (9, None, "C1", "2019-01-03", "1", None),   # unknown patients are not one patient
        (9, None, "C1", "2019-01-03", "1", None),
        (10, 3, "C1", "2019-02-30", "1", "s2"),     # no such date
    ], STAYS)
    assert {tuple(r) for r in analytics.readmissions(stays).collect()} == {
        ("A00", 2, 1, 50.0), ("B01", 4, 1, 25.0), (None, 1, 1, 100.0), ("C1", 2, 0, 0.0)}
    sites = spark.createDataFrame([("s1", "One"), ("s2", None)], "identifiant_organisation string, raison_sociale string")
    assert {tuple(r) for r in analytics.stays_by_site_and_month(stays, sites).collect()} == {
        ("s1", "One", 2019, 1, 1, 5.0), ("s1", "One", 2019, 2, 2, 0.5), ("s1", "One", 2019, 3, 1, 1.0),
        ("s2", None, 2019, 1, 4, 44 / 3)}
