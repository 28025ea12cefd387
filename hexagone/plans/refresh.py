"""Refresh of the warehouse: build, stage, check, publish.

The dimensions are built from the sources and staged first; the fact is then
built against the staged dimensions, so the ids it carries are exactly those
the published dimensions hold.  Every staged table is checked (primary keys,
foreign keys, required columns) and only clean tables are published, in one
pointer commit.  A table that fails keeps its previous published version.
A rerun after a stop starts again from the sources in a new staging folder.
"""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexagone.functions import calendar_date
from hexagone.plans import quality
from hexagone.plans.events import FACT_COLUMNS
from hexagone.plans.warehouse import DIMENSIONS, FACT, StoredWarehouse, Warehouse
from hexagone.sources.lake import Lake


class _StagedWarehouse(Warehouse):
    """A warehouse whose dimensions are read back from their staged copies."""

    def __init__(self, base: Warehouse, staged: dict):
        super().__init__(base.sources, base.calendar_start, base.calendar_days)
        self._staged = staged

    @cached_property
    def dim_patient(self) -> DataFrame:
        return self.spark.read.parquet(self._staged["dim_patient"])

    def patients(self, *cols) -> DataFrame:
        return self.dim_patient.select("id_patient", *cols)

    @cached_property
    def dim_localisation(self) -> DataFrame:
        return self.spark.read.parquet(self._staged["dim_localisation"])


def refresh_warehouse(w: Warehouse, lake: Lake) -> DataFrame:
    """Rebuild every table, publish the clean ones and report per table.

    Returns ``table_name, row_count, violations, status`` with status
    ``success`` for a published table and ``failed`` otherwise.
    """
    spark = w.spark
    run = lake.new_run()
    staged, counts = stage_tables(w, lake, run)
    tables = {name: spark.read.parquet(path) for name, path in staged.items()}
    violations = {r["table_name"]: r["violations"] for r in quality.violations_per_table(tables).collect()}
    clean = {name: path for name, path in staged.items() if violations.get(name, 0) == 0}
    lake.publish(run, clean)
    rows = [
        (name, counts[name], int(violations.get(name, 0)), "success" if name in clean else "failed")
        for name in staged
    ]
    return spark.createDataFrame(rows, "table_name string, row_count bigint, violations bigint, status string")


def stage_tables(w: Warehouse, lake: Lake, run: str):
    """Write every table of the star as an unpublished version of ``run``.

    Returns ``(paths, row counts)`` per table.  The fact is built against the
    staged dimensions.
    """
    staged, counts = {}, {}
    for name in DIMENSIONS:
        staged[name], counts[name] = lake.write_counted(name, getattr(w, name), run)
    fact = _with_year(_StagedWarehouse(w, staged))
    staged[FACT], counts[FACT] = lake.write_counted(FACT, fact, run, **FACT_LAYOUT)
    return staged, counts


# A report opens only the files of its event type and years.  Each task writes its rows
# sorted by date, so that row groups can be skipped too, without a global sort
# whose sampling pass would recompute the events.
FACT_LAYOUT = {"partition_by": ["type_evenement", "annee"], "sort_by": ["type_evenement", "id_temps", "id_evenement"]}


def _with_year(w: Warehouse) -> DataFrame:
    """The fact with the calendar year of each event, NULL where it has no date.

    Rows are dealt out by type and year before they are written: else every task would
    write a small file for each of them.  Large years are split over several tasks.
    """
    dated = w.fact.withColumn("annee", F.year(calendar_date("id_temps", w.calendar_start)))
    return dated.hint("rebalance", F.col("type_evenement"), F.col("annee"))


def store_fact(w: Warehouse, lake: Lake) -> DataFrame:
    """Write the fact as a new version partitioned by event type and year, and publish it.

    A rerun publishes a new version that replaces the previous one for
    readers; nothing is appended to an existing version.  Returns the stored
    table.
    """
    run = lake.new_run()
    path = lake.write_version(FACT, _with_year(w), run, **FACT_LAYOUT)
    lake.publish(run, {FACT: path})
    return lake.table(FACT).select(*FACT_COLUMNS)


def store_star(w: Warehouse, lake: Lake) -> StoredWarehouse:
    """Store and publish every table as built, unchecked, for reports to read."""
    run = lake.new_run()
    paths, _ = stage_tables(w, lake, run)
    lake.publish(run, paths)
    return StoredWarehouse(w.spark, paths, w.calendar_start, w.calendar_days)


def stored_tables(w: Warehouse, lake: Lake) -> dict:
    """All tables of the star, stored once without publishing them, so that checks read what was built."""
    paths, _ = stage_tables(w, lake, lake.new_run())
    return {name: w.spark.read.parquet(path) for name, path in paths.items()}
