"""All dashboard reports for one period, region and year, over the stored star.

The reports share one selection: the events that any of them needs are read from
the stored fact once and kept as a small table, which each report then filters.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexagone.functions import in_region
from hexagone.geography import ALL_REGIONS
from hexagone.plans import reports
from hexagone.plans.events import CONSULTATION, DECES, HOSPITALISATION
from hexagone.plans.warehouse import FACT, StoredWarehouse
from hexagone.sources.storage import new_run_folder

# Reports of a period and region, then those of a year; each with the column that names its rows.
BY_PERIOD = {
    reports.total_hospitalisations: None,
    reports.total_deaths: None,
    reports.hospitalisation_summary: None,
    reports.daily_hospitalisations: "Date",
    reports.hospitalisations_by_sex: "sexe",
    reports.hospitalisations_by_age: "tranche_age",
    reports.hospitalisations_by_category: "categorie_diagnostic",
    reports.consultations_by_category: "categorie_diagnostic",
}
BY_YEAR = {
    reports.deaths_by_region: "region",
    reports.deaths_by_commune: "commune",
    reports.death_intensity: "region",
}


def select_events(star: StoredWarehouse, period, region, year: int) -> StoredWarehouse:
    """The star with its fact cut down to the events that the dashboard needs, stored anew."""
    place = in_region("code_lieu", region)
    dated = star.fact.where(F.col("type_evenement").isin(CONSULTATION, HOSPITALISATION, DECES))
    chosen = reports.in_period(star, dated if place is None else dated.where(place), period)
    deaths = reports.in_period(star, star.fact_of(DECES), (f"{year}-01-01", f"{year}-12-31"))
    # Deaths of the year are told apart from those of the period by their dates, so none may be kept twice.
    lo, hi = reports.calendar_range(star, period)
    elsewhere = ~F.col("id_temps").between(lo, hi)
    if place is not None:
        elsewhere = elsewhere | ~F.coalesce(place, F.lit(False))
    folder = new_run_folder(star.spark, "dashboard")
    chosen.unionByName(deaths.where(elsewhere)).write.parquet(folder)
    return StoredWarehouse(star.spark, {**star.paths, FACT: folder}, star.calendar_start, star.calendar_days)


def _long(rows: DataFrame, name: str, key: str | None) -> DataFrame:
    """A report as ``rapport, libelle, mesure, valeur``, one row per measure."""
    measures = [c for c in rows.columns if c != key]
    label = F.col(key) if key else F.lit(None)
    wide = rows.select(F.lit(name).alias("rapport"), label.cast("string").alias("libelle"),
                       *(F.col(c).cast("double").alias(c) for c in measures))
    return wide.unpivot(["rapport", "libelle"], measures, "mesure", "valeur")


def dashboard_run(star: StoredWarehouse, period=reports.DEFAULT_PERIOD, region: str = ALL_REGIONS,
                  year: int = reports.DEFAULT_DEATH_YEAR) -> DataFrame:
    """Every dashboard report for a period, region and year as ``rapport, libelle, mesure, valeur``.

    The yearly death reports cover all regions.  ``libelle`` names a report's rows; it is
    NULL in reports of a single row.
    """
    chosen = select_events(star, period, region, year)
    parts = [_long(report(chosen, period=period, region=region), report.__name__, key) for report, key in BY_PERIOD.items()]
    parts += [_long(report(chosen, year=year), report.__name__, key) for report, key in BY_YEAR.items()]
    return reduce(DataFrame.unionByName, parts)
