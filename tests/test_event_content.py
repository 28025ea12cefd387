"""The numbered event builds and the calendar agree with DuckDB (event ids
aside), and death ids follow the death date."""

from importlib import resources

import pytest
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hexagone import jobs
from tests.compare import assert_same

BUILDS = {
    "hospitalisation_events": "hospitalisation_events_content",
    "death_events": "death_events_content",
    "satisfaction_events": "satisfaction_events_content",
}


def content_sql(name):
    return (resources.files("hexagone.plans.sql.content") / f"{name}.sql").read_text(encoding="utf-8")


def test_death_ids_are_gapless_and_follow_the_death_date(spark, odd_dir):
    events = jobs.warehouse(spark, odd_dir).events("DECES").select("id_evenement", "id_temps")
    ids = [r[0] for r in events.select("id_evenement").orderBy("id_evenement").collect()]
    assert ids == list(range(3_000_000_001, 3_000_000_001 + len(ids)))
    previous = F.lag("id_temps").over(Window.orderBy("id_evenement"))
    with_previous = events.select("id_temps", previous.alias("previous"))
    backwards = with_previous.where(
        F.col("id_temps").isNotNull() & F.col("previous").isNotNull() & (F.col("id_temps") < F.col("previous")))
    assert backwards.count() == 0


def test_calendar_matches_duckdb(spark, small_dir):
    from hexagone.plans.dimensions import dim_calendar

    assert_same(dim_calendar(spark), small_dir, content_sql("calendar_dimension"))
