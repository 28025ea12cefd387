"""Sketch accuracy, integrity checks, refresh, landing and plan shape."""

import os

from pyspark.sql import functions as F

from hexagone import jobs
from hexagone.functions import code_prefix, parse_int
from hexagone.plans import analytics, refresh
from hexagone.sources import export, files, undeclared
from hexagone.sources.lake import Lake
from hexagone.sources.tables import SourceTables


def test_distinct_patient_estimates_within_five_percent(spark, small_dir):
    w = jobs.warehouse(spark, small_dir)
    current = w.current_consultations("Code_diag", "Id_patient")
    exact = {
        r[0]: r[1] for r in current.where(F.col("Code_diag").isNotNull() & F.col("Id_patient").isNotNull())
        .groupBy(code_prefix("Code_diag", 3)).agg(F.count_distinct("Id_patient")).collect()
    }
    got = {r[0]: r[1] for r in analytics.approx_distinct_patients_by_category(current).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_frequent_diagnoses_meet_the_bounds(spark, small_dir):
    current = jobs.warehouse(spark, small_dir).current_consultations("Code_diag")
    coded = current.where(F.col("Code_diag").isNotNull())
    n = coded.count()
    exact = {r[0]: r[1] for r in coded.groupBy(code_prefix("Code_diag", 3)).count().collect()}
    got = {r[0]: r[1] for r in analytics.approx_frequent_diagnoses(current).collect()}
    assert all(k in got for k, c in exact.items() if c >= 0.015 * n)
    assert all(exact[k] >= 0.005 * n and abs(v - exact[k]) <= 0.005 * n for k, v in got.items())


def test_stay_length_quantiles_within_rank_bound(spark, small_dir):
    hosp = SourceTables(spark, small_dir).hospitalisation
    got = {r.categorie_diagnostic: r for r in analytics.approx_stay_length_quantiles(hosp).collect()}
    stays = (hosp.distinct().withColumn("d", parse_int("Jour_Hospitalisation"))
             .where(F.col("d").isNotNull() & F.col("Code_diagnostic").isNotNull()))
    lengths = {}
    for r in stays.select(code_prefix("Code_diagnostic", 3).alias("c"), "d").collect():
        lengths.setdefault(r.c, []).append(r.d)
    assert set(got) == set(lengths)
    for cat, values in lengths.items():
        values.sort()
        n = len(values)
        assert got[cat].sejours == n
        for q, v in ((0.5, got[cat].mediane), (0.9, got[cat].p90)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - q * n) for r in ranks) <= max(0.01 * n, 1)


def test_refresh_publishes_clean_tables_and_is_repeatable(spark, small_dir, scratch):
    lake = Lake(spark, os.path.join(scratch, "warehouse"))
    w = jobs.warehouse(spark, small_dir)
    first = {r.table_name: tuple(r) for r in refresh.refresh_warehouse(w, lake).collect()}
    published_first = lake.current_paths()
    second = {r.table_name: tuple(r) for r in refresh.refresh_warehouse(w, lake).collect()}
    assert first == second
    assert first["dim_temps"][3] == "success" and "dim_temps" in published_first
    for name, (_, _, violations, status) in first.items():
        assert (status == "success") == (violations == 0) == (name in published_first)
    if "dim_patient" in published_first:
        assert sorted(lake.table("dim_patient").collect()) == sorted(w.dim_patient.collect())


def test_failed_table_keeps_previous_version(spark, scratch):
    lake = Lake(spark, os.path.join(scratch, "lake"))
    good = spark.createDataFrame([(1,)], "k int")
    run = lake.new_run()
    lake.publish(run, {"t": lake.write_version("t", good, run)})
    run2 = lake.new_run()
    lake.write_version("t", spark.createDataFrame([(2,)], "k int"), run2)  # staged, never published
    assert [r.k for r in lake.table("t").collect()] == [1]


def test_csv_dialects_land_unchanged(spark, small_dir, scratch):
    from hexagone.sources import landing

    feed = SourceTables(spark, small_dir).deces
    want = sorted(map(tuple, feed.collect()), key=str)
    for sep, encoding in ((",", "UTF-8"), (";", "windows-1252"), ("；", "UTF-8")):
        path = os.path.join(scratch, f"deces-{ord(sep)}-{encoding}")
        os.makedirs(path)
        text = "".join(
            sep.join("" if v is None else v for v in row) + "\n" for row in want
        )
        with open(os.path.join(path, "deces.csv"), "wb") as fh:
            fh.write(text.encode("cp1252" if encoding == "windows-1252" else "utf-8"))
        lake = Lake(spark, os.path.join(scratch, f"lake-{ord(sep)}"))
        report = landing.land_feeds(spark, {"deces": path}, lake, fmt="csv", sep=sep, encoding=encoding)
        assert report.rows == [("deces", len(want), 6)]
        got = sorted(map(tuple, lake.table("deces").collect()), key=str)
        assert got == want
    assert spark.conf.get("spark.sql.legacy.javaCharsets", "false") == "false"


def test_inferred_csv_keeps_codes_as_text(spark, scratch):
    path = os.path.join(scratch, "codes")
    spark.createDataFrame([("01000", 3)], "code string, n int").write.option("header", True).csv(path)
    df = undeclared.read_csv_inferred(spark, path, keep_text=("code",))
    assert df.first().code == "01000" and dict(df.dtypes)["n"] == "int"


def test_json_export_keeps_nulls_and_microseconds(spark, small_dir):
    import json

    row = export.rows_to_json(SourceTables(spark, small_dir).consultation, key="Num_consultation").first()
    doc = json.loads(row.json)
    assert len(doc) == 11 and "Note_satisfaction" in doc
    assert len(doc["Date_maj"].split(".")[1]) == 6


def test_profile_reports_unreadable_tables(spark, small_dir):
    tables = SourceTables(spark, small_dir)
    out = {r.table_name: r for r in export.profile_tables(spark, tables.table, ["patient", "missing_table"]).collect()}
    assert out["patient"].column_count == 11 and out["patient"].error is None
    assert out["missing_table"].row_count is None and out["missing_table"].error


def test_reports_plan_without_python_or_cartesian_products(spark, small_dir):
    names = ["hospitalisations_by_category", "consultations_by_category", "deaths_by_region",
             "facility_performance", "consultations_by_profession", "health_event_fact"]
    for name in names:
        plan = getattr(jobs, name)(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, name


def test_death_intensity_classes(spark):
    from hexagone.plans import reports

    class Fake:
        pass

    counts = spark.createDataFrame([("Bretagne", 10), ("Normandie", 30), ("Corse", 110)],
                                   "region string, nombre_deces long")
    w = Fake()
    w.spark = spark
    original = reports.deaths_by_region
    reports.deaths_by_region = lambda _w, _y: counts
    try:
        got = {r.region: (r.nombre_deces, r.classe) for r in reports.death_intensity(w).collect()}
    finally:
        reports.deaths_by_region = original
    assert got["Bretagne"] == (10, 1) and got["Normandie"] == (30, 2) and got["Corse"] == (110, 5)
    assert got["Occitanie"] == (0, 0) and len(got) == 13


def test_json_export_round_trips_exactly(spark, odd_dir):
    source = SourceTables(spark, odd_dir).consultation
    exported = jobs.consultations_as_json(spark, odd_dir)
    parsed = exported.select(F.from_json("json", source.schema, {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"})
                             .alias("r")).select("r.*")
    assert exported.count() == source.count()
    assert parsed.exceptAll(source).count() == 0 and source.exceptAll(parsed).count() == 0
