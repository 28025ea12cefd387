"""Invariants between reports, and of the event ids."""

import os

import pytest
from pyspark.sql import functions as F

from hexagone import jobs
from hexagone.plans import reports
from hexagone.plans.events import DECES, HOSPITALISATION, ID_BASE, SATISFACTION
from hexagone.plans.refresh import stage_tables
from hexagone.plans.warehouse import StoredWarehouse
from hexagone.sources.lake import Lake


def test_daily_stays_sum_to_the_headline(spark, small_dir):
    w = jobs.warehouse(spark, small_dir)
    daily = reports.daily_hospitalisations(w).agg(F.sum("hospitalisations")).first()[0] or 0
    assert daily == reports.total_hospitalisations(w).first().total


def test_sex_and_age_breakdowns_have_equal_totals(spark, odd_dir):
    w = jobs.warehouse(spark, odd_dir)
    by_sex = reports.hospitalisations_by_sex(w).agg(F.sum("total_hospitalisations")).first()[0]
    by_age = reports.hospitalisations_by_age(w).agg(F.sum("total_hospitalisations")).first()[0]
    assert by_sex == by_age


def test_event_ids_are_unique_and_gapless(spark, odd_dir):
    w = jobs.warehouse(spark, odd_dir)
    for kind in (HOSPITALISATION, DECES, SATISFACTION):
        stats = w.events(kind).agg(F.count("*").alias("n"), F.count_distinct("id_evenement").alias("d"),
                                   F.min("id_evenement").alias("lo"), F.max("id_evenement").alias("hi")).first()
        assert stats.n == stats.d
        if stats.n:
            assert (stats.lo, stats.hi) == (ID_BASE[kind] + 1, ID_BASE[kind] + stats.n)


@pytest.mark.parametrize("kind", [HOSPITALISATION, DECES, SATISFACTION])
def test_event_ids_do_not_depend_on_partitioning(spark, small_dir, kind):
    def events(partitions):
        settings = {"spark.sql.shuffle.partitions": str(partitions), "spark.sql.adaptive.enabled": "false"}
        previous = {name: spark.conf.get(name) for name in settings}
        for name, value in settings.items():
            spark.conf.set(name, value)
        try:
            rows = jobs.warehouse(spark, small_dir).events(kind).collect()
        finally:
            for name, value in previous.items():
                spark.conf.set(name, value)
        return sorted(rows, key=lambda row: row.id_evenement)

    assert events(3) == events(11)


def test_reports_on_the_stored_star_equal_the_lazy_ones(spark, small_dir, scratch):
    w = jobs.warehouse(spark, small_dir)
    lake = Lake(spark, os.path.join(scratch, "star"))
    paths, _ = stage_tables(w, lake, lake.new_run())
    stored = StoredWarehouse(spark, paths)
    for report in (reports.total_hospitalisations, reports.hospitalisation_summary, reports.hospitalisations_by_sex,
                   reports.hospitalisations_by_category, reports.consultations_by_category,
                   reports.deaths_by_region, reports.deaths_by_commune, reports.satisfaction_stats,
                   reports.daily_hospitalisations):
        assert report(stored).collect() == report(w).collect(), report.__name__
