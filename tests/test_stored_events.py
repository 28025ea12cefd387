"""Loads that touch only some buckets, the star stored by year, and the dashboard run on it."""

import os

import pytest
from pyspark.sql import functions as F

from hexagone import jobs
from hexagone.__main__ import main
from hexagone.plans import cube, dashboard, incremental, insurers, refresh, reports
from hexagone.plans.events import FACT_COLUMNS, HOSPITALISATION, hospitalisation_events
from hexagone.sources.buckets import touched_buckets
from hexagone.sources.lake import Lake


def bag(rows):
    return sorted((tuple(r) for r in rows), key=str)


@pytest.fixture(scope="module")
def star(spark, small_dir, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("star"))
    return refresh.store_star(jobs.warehouse(spark, small_dir), Lake(spark, folder))


def test_a_load_rewrites_only_the_buckets_it_touches(spark, scratch):
    lake = Lake(spark, scratch)

    def load(rows, buckets=8):
        frame = spark.createDataFrame(rows, "id long, v int")
        touched = touched_buckets(lake, "t", frame, "id", buckets)
        old = touched.stored()
        kept = frame if old is None else old.join(frame, "id", "left_anti").unionByName(frame)
        run = lake.new_run()
        lake.publish(run, {"t": touched.write(kept, run)})
        return lake.parts("t")

    first = load([(i, 0) for i in range(200)])
    assert len(first) == 8
    second = load([(7, 1)])
    assert sum(first[part] != second[part] for part in first) == 1
    assert load([]) == second
    expected = [(i, int(i == 7)) for i in range(200)]
    assert bag(lake.table("t").collect()) == bag(expected)
    assert len(load([(8, 0)], buckets=3)) == 3 and bag(lake.table("t").collect()) == bag(expected)


def test_an_extract_brings_the_stored_events_up_to_date(spark, small_dir, scratch):
    w, lake = jobs.warehouse(spark, small_dir), Lake(spark, scratch)
    rows, day = w.sources.consultation, F.lit("2020-01-01").cast("timestamp_ntz")

    def apply(name, extract):
        incremental.apply_extract(lake, name, extract, w.sources.prescription, w.patients("code_postal"))
        return bag(incremental.stored_events(lake).collect()), bag(incremental.changes_by_year(lake, name).collect())

    apply("first", rows.where(F.col("Date_maj") < day))
    events, changes = apply("second", rows.where(F.col("Date_maj") >= day))
    assert events == bag(jobs.consultation_events(spark, small_dir).collect())
    assert apply("second", rows.where(F.col("Date_maj") >= day)) == (events, changes)
    before = lake.parts(incremental.EVENTS_TABLE)
    one = rows.orderBy(F.desc("Date_maj")).limit(1).withColumns({
        "Code_diag": F.lit("Z99"), "Date_maj": F.col("Date_maj") + F.expr("INTERVAL 1 DAY")})
    _, corrected = apply("third", one)
    after = lake.parts(incremental.EVENTS_TABLE)
    assert sum(before[part] != after[part] for part in before) == 1
    assert [sum(x[i] for x in corrected) for i in (1, 2)] == [0, 1]


def test_a_report_opens_only_the_files_of_its_years(spark, star):
    two_years = reports.events_in(star, HOSPITALISATION, ("2019-01-01", "2020-12-31"))
    opened = {r[0] for r in two_years.select(F.input_file_name()).distinct().collect()}
    assert opened and all("annee=2019" in path or "annee=2020" in path for path in opened)
    plan = two_years._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "annee" in plan[plan.index("PartitionFilters"):].split("]")[0]


@pytest.mark.parametrize("period, region, year", [
    (reports.DEFAULT_PERIOD, "Toutes", 2019), (("2021-01-01", "2022-12-31"), "Occitanie", 2021),
    (("2021-03-01", "2021-04-30"), "Bretagne", 2021), (("2030-01-01", "2030-12-31"), "Corse", 2030)])
def test_dashboard_run_gives_each_reports_own_values(spark, small_dir, star, period, region, year):
    got = dashboard.dashboard_run(star, period, region, year).collect()
    assert len({(r.rapport, r.libelle, r.mesure) for r in got}) == len(got)
    w, expected = jobs.warehouse(spark, small_dir), []
    for chosen, choice in ((dashboard.BY_PERIOD, {"period": period, "region": region}), (dashboard.BY_YEAR, {"year": year})):
        for report, key in chosen.items():
            for row in report(w, **choice).collect():
                label = None if key is None or row[key] is None else str(row[key])
                expected += [(report.__name__, label, c, float(row[c])) for c in row.asDict() if c != key]
    assert bag(got) == bag(expected)


def test_command_line_takes_period_region_and_year(spark, small_dir, scratch):
    out, folder = os.path.join(scratch, "out"), os.path.join(scratch, "star")
    options = ["--star", folder, "--period", "2019-01-01", "2019-06-30", "--region", "Bretagne"]
    assert main(["total_hospitalisations", small_dir, *options, "--output", out]) == 0
    expected = reports.total_hospitalisations(jobs.warehouse(spark, small_dir), ("2019-01-01", "2019-06-30"), "Bretagne")
    assert spark.read.parquet(out).collect() == expected.collect()
    stored = Lake(spark, folder).current_paths()
    assert main(["deaths_by_region", small_dir, "--star", folder, "--year", "2018"]) == 0
    assert Lake(spark, folder).current_paths() == stored
    with pytest.raises(SystemExit):
        main(["deaths_by_region", small_dir, "--region", "Bretagne"])


def test_cube_by_hand(spark):
    rows = [("A", 1, 10, "01000", "A001", 2), ("A", 2, 10, "01999", "A002", None), ("A", 366, 11, "35000", "A001", 1),
            ("A", None, None, None, None, None), ("B", 1, 10, "01000", None, None)]
    fact = spark.createDataFrame(rows, "type_evenement string, id_temps int, id_patient long, code_lieu string, "
                                       "code_diag string, duree_hospitalisation_jours int")
    ara = "Auvergne-Rhône-Alpes"
    found = bag(cube.health_event_cube(fact).collect())
    assert len({r[:5] for r in found}) == len(found) and {r[1] for r in found} == {
        "total", "annee", "region", "categorie_diagnostic", "annee+region", "annee+categorie_diagnostic",
        "region+categorie_diagnostic", "annee+region+categorie_diagnostic"}
    of = lambda kind, level: [r[2:] for r in found if r[:2] == (kind, level)]
    assert of("A", "total") == [(None, None, None, 4, 2, 3)] and of("B", "total") == [(None, None, None, 1, 1, 0)]
    assert of("A", "annee") == bag([(2015, None, None, 2, 1, 2), (2016, None, None, 1, 1, 1), (None, None, None, 1, 0, 0)])
    assert of("A", "categorie_diagnostic") == bag([(None, None, "A00", 3, 2, 3), (None, None, None, 1, 0, 0)])
    assert of("A", "annee+region+categorie_diagnostic") == bag([
        (2015, ara, "A00", 2, 1, 2), (2016, "Bretagne", "A00", 1, 1, 1), (None, None, None, 1, 0, 0)])
    assert all(sum(r[5] for r in found if r[:2] == ("A", level)) == 4 for level in {r[1] for r in found})


def test_insurers_in_conflict_stay_unpublished(spark, scratch):
    lake, schema = Lake(spark, scratch), "Id_mut long, Nom string, Adresse string"
    fact = spark.createDataFrame([(1,), (1,), (3,), (None,)], "id_mutuelle long")
    good = spark.createDataFrame([(1, "Un", None), (1, "Un", None), (2, "Deux", "x"), (None, "?", None)], schema)
    assert bag(insurers.refresh_insurers(good, fact, lake).collect()) == [(1, 1, 2, "ok"), (2, 1, 0, "ok"), (3, 0, 1, "missing")]
    stored = bag(lake.table(insurers.INSURER_TABLE).collect())
    assert stored == [(1, "Un", None), (2, "Deux", "x")]
    bad = good.unionByName(spark.createDataFrame([(2, "deux", "x")], schema))
    assert (2, 2, 0, "conflict") in bag(insurers.refresh_insurers(bad, fact, lake).collect())
    assert bag(lake.table(insurers.INSURER_TABLE).collect()) == stored


def test_stored_fact_keeps_its_columns(spark, small_dir):
    assert jobs.health_event_fact(spark, small_dir).columns == FACT_COLUMNS


def test_an_extract_is_stored_once(spark, small_dir, scratch):
    """Events go straight to their buckets, without a copy of the extract beside them."""
    w, lake = jobs.warehouse(spark, small_dir), Lake(spark, scratch)
    for name in ("first", "second"):
        incremental.apply_extract(lake, name, w.sources.consultation, w.sources.prescription, w.patients("code_postal"))
    assert {x for x in os.listdir(scratch) if not x.startswith(".")} == {"_pointers", incremental.EVENTS_TABLE}
    stored = incremental.stored_events(lake)
    assert stored.count() == w.sources.consultation.select("Num_consultation").distinct().count()


def test_insured_stays_are_spread_over_all_partitions(spark):
    """Narrow patient and membership rows are not merged into one task."""
    stays = spark.createDataFrame(
        [(1, 10, "A00", "2020-01-01", "2", "x"), (2, 11, "A00", "2020-01-01", "2", "x"), (3, 99, "A00", "2020-01-01", "2", "x"),
         (4, None, "A00", "2020-01-01", "2", "x")],
        "Id_hospitalisation long, Id_patient long, Code_diagnostic string, date_entree string, Jour_Hospitalisation string, "
        "etablissement_id string")
    patients = spark.createDataFrame([(10, "01000"), (11, "35000")], "id_patient long, code_postal string")
    adher = spark.createDataFrame([(10, 1), (10, 1), (10, 2), (99, 3)], "Id_patient long, Id_mut long")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = hospitalisation_events(stays, patients, adher, numbered=False).select("id_patient", "id_mutuelle", "code_lieu")
        assert bag(found.collect()) == bag([(10, 1, "01000"), (10, 2, "01000"), (11, None, "35000"),
                                            (None, None, None), (None, None, None)])
        insured = found.where("id_mutuelle is not null").select("id_mutuelle")
        assert insured.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_current_consultations_are_spread_over_all_partitions(spark, small_dir):
    """Neither narrow nor whole consultations are merged into one task."""
    w = jobs.warehouse(spark, small_dir)
    for current in (w.current_consultations("Id_mut"), w.consultations):
        assert current.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
