"""Dashboard reports on the star schema.

Each report takes a warehouse (built lazily from the sources, or read from
storage) and returns a small DataFrame; the caller collects it.  A period is
inclusive and is applied to the calendar id of each event: ids follow dates,
so the filter is a plain range on ``id_temps`` that prunes stored row groups.
A region keeps places whose first two characters are one of its
départements; ``Toutes`` applies no place filter.
"""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hexagone.functions import (
    age_band,
    age_band_rank,
    calendar_date,
    code_prefix,
    in_region,
    mean_rounded,
    postal_region,
)
from hexagone.functions.calendar import as_date
from hexagone.geography import ALL_REGIONS, REGIONS
from hexagone.operators import top_k, with_share
from hexagone.plans.dimensions import diagnosis_codes
from hexagone.plans.events import CONSULTATION, DECES, HOSPITALISATION, SATISFACTION

DEFAULT_PERIOD = (datetime.date(2019, 1, 1), datetime.date(2020, 12, 31))
DEFAULT_DEATH_YEAR = 2019
ILE_DE_FRANCE = "Île-de-France"


def calendar_range(w, period):
    """Calendar ids covering an inclusive period, clipped to the calendar."""
    start, end = (as_date(p) for p in period)
    lo = (start - w.calendar_start).days + 1
    hi = (end - w.calendar_start).days + 1
    return max(lo, 1), min(hi, w.calendar_days)


def in_period(w, rows: DataFrame, period) -> DataFrame:
    """Fact rows dated in the period; of a stored fact, only the files of its years are opened."""
    dated = rows.where(F.col("id_temps").between(*calendar_range(w, period)))
    if "annee" not in rows.columns:
        return dated
    return dated.where(F.col("annee").between(*(as_date(day).year for day in period)))


def events_in(w, event_type: str, period=DEFAULT_PERIOD, region=ALL_REGIONS) -> DataFrame:
    """Fact rows of one type whose calendar date is in the period and region."""
    rows = in_period(w, w.fact_of(event_type), period)
    place = in_region("code_lieu", region)
    return rows if place is None else rows.where(place)


def _year(year: int):
    return datetime.date(year, 1, 1), datetime.date(year, 12, 31)


def total_hospitalisations(w, period=DEFAULT_PERIOD, region=ALL_REGIONS) -> DataFrame:
    """Headline: stays in a period and region (0 when none)."""
    rows = events_in(w, HOSPITALISATION, period, region)
    return rows.agg(F.coalesce(F.sum("nombre_hospitalisation"), F.lit(0)).cast("long").alias("total"))


def total_deaths(w, period=DEFAULT_PERIOD, region=ALL_REGIONS) -> DataFrame:
    """Headline: deaths in a period and region (0 when none)."""
    rows = events_in(w, DECES, period, region)
    return rows.agg(F.coalesce(F.sum("nombre_deces"), F.lit(0)).cast("long").alias("total"))


def mean_satisfaction(w) -> DataFrame:
    """Plain mean of the satisfaction score over survey events, not rounded."""
    s = w.fact_of(SATISFACTION)
    return s.agg((F.sum("score_satisfaction") / F.count("score_satisfaction")).cast("double").alias("score_moyen"))


def facility_count(w) -> DataFrame:
    """Rows of the facility dimension, whatever period is chosen."""
    return w.dim_etablissement.agg(F.count(F.lit(1)).cast("long").alias("total"))


def daily_hospitalisations(w, period=DEFAULT_PERIOD, region=ALL_REGIONS) -> DataFrame:
    """Stays per calendar day, ascending; days without stays are absent."""
    rows = events_in(w, HOSPITALISATION, period, region)
    daily = rows.groupBy("id_temps").agg(F.sum("nombre_hospitalisation").cast("long").alias("hospitalisations"))
    return daily.select(
        calendar_date("id_temps", w.calendar_start).alias("Date"), "hospitalisations"
    ).orderBy("Date")


def hospitalisation_summary(w, period=DEFAULT_PERIOD, region=ALL_REGIONS) -> DataFrame:
    """Stays, mean length of stay and distinct patients; NULLs become 0."""
    rows = events_in(w, HOSPITALISATION, period, region)
    return rows.agg(
        F.coalesce(F.sum("nombre_hospitalisation"), F.lit(0)).cast("long").alias("total_hospitalisations"),
        F.coalesce(F.avg("duree_hospitalisation_jours"), F.lit(0.0)).cast("double").alias("duree_moyenne"),
        F.count_distinct("id_patient").cast("long").alias("patients_uniques"),
    )


def _with_patients(w, rows: DataFrame, *cols) -> DataFrame:
    patients = w.patients(*cols)
    return rows.join(patients, "id_patient", "inner")


def hospitalisations_by_sex(w, period=DEFAULT_PERIOD, region=ALL_REGIONS) -> DataFrame:
    """Stays of known patients per recorded sex, descending."""
    rows = _with_patients(w, events_in(w, HOSPITALISATION, period, region), "sexe")
    return (
        rows.groupBy("sexe")
        .agg(F.sum("nombre_hospitalisation").cast("long").alias("total_hospitalisations"))
        .orderBy(F.desc("total_hospitalisations"), F.asc_nulls_last("sexe"))
    )


def hospitalisations_by_age(w, period=DEFAULT_PERIOD, region=ALL_REGIONS) -> DataFrame:
    """Stays of known patients per band of stored age, in band order."""
    rows = _with_patients(w, events_in(w, HOSPITALISATION, period, region), "age")
    return (
        rows.groupBy(age_band("age").alias("tranche_age"))
        .agg(F.sum("nombre_hospitalisation").cast("long").alias("total_hospitalisations"))
        .orderBy(age_band_rank("tranche_age"))
    )


def _by_category(w, event_type, measure, name, k, period, region, positive_only):
    rows = events_in(w, event_type, period, region)
    coded = rows.join(diagnosis_codes(w.dim_diagnostic), "code_diag", "left_semi")
    out = coded.groupBy(code_prefix("code_diag", 3).alias("categorie_diagnostic")).agg(
        F.sum(measure).cast("long").alias(name),
        F.count_distinct("id_patient").cast("long").alias("patients_uniques"),
    )
    if positive_only:
        out = out.where(F.col(name) > 0)
    return top_k(out, k, F.desc(name), F.asc("categorie_diagnostic"))


def hospitalisations_by_category(w, period=DEFAULT_PERIOD, region=ALL_REGIONS) -> DataFrame:
    """Top 20 diagnosis categories of stays, with distinct patients."""
    return _by_category(w, HOSPITALISATION, "nombre_hospitalisation", "total_hospitalisations",
                        20, period, region, True)


def consultations_by_category(w, period=DEFAULT_PERIOD, region=ALL_REGIONS) -> DataFrame:
    """Top 15 diagnosis categories of consultations, with distinct patients."""
    return _by_category(w, CONSULTATION, "nombre_consultation", "total_consultations",
                        15, period, region, False)


def consultations_by_specialty(consultations: DataFrame, staff: DataFrame, specialites: DataFrame) -> DataFrame:
    """Consultations and distinct patients per staff specialty label.

    Reads the current consultations and the operational staff tables, with no
    period or region filter.  The label is output as ``profession``.
    """
    labels = staff.select(F.col("Identifiant").alias("Id_prof_sante"), "Code_specialite").join(
        specialites, "Code_specialite", "inner"
    ).where(F.col("Specialite").isNotNull())
    rows = consultations.select("Id_prof_sante", "Id_patient").join(labels, "Id_prof_sante", "inner")
    return (
        rows.groupBy(F.col("Specialite").alias("profession"))
        .agg(
            F.count(F.lit(1)).alias("total_consultations"),
            F.count_distinct("Id_patient").alias("patients_uniques"),
        )
        .orderBy(F.desc("total_consultations"), F.asc("profession"))
    )


def deaths_by_region(w, year: int = DEFAULT_DEATH_YEAR) -> DataFrame:
    """Deaths at known places per region for one year, descending."""
    rows = events_in(w, DECES, _year(year)).where(F.col("code_lieu").isNotNull())
    return (
        rows.select(postal_region("code_lieu").alias("region"), "nombre_deces")
        .where(F.col("region").isNotNull())
        .groupBy("region")
        .agg(F.sum("nombre_deces").cast("long").alias("nombre_deces"))
        .orderBy(F.desc("nombre_deces"), F.asc("region"))
    )


def deaths_by_commune(w, year: int = DEFAULT_DEATH_YEAR, region=ALL_REGIONS) -> DataFrame:
    """Top 20 communes by deaths for one year; namesake communes merge."""
    rows = events_in(w, DECES, _year(year), region)
    places = w.dim_localisation.select("code_lieu", "commune")
    per_commune = (
        rows.join(places, "code_lieu", "inner")
        .groupBy("commune")
        .agg(F.sum("nombre_deces").cast("long").alias("nombre_deces"))
    )
    return top_k(per_commune, 20, F.desc("nombre_deces"), F.asc("commune"))


def satisfaction_stats(w) -> DataFrame:
    """Count, mean, minimum, maximum and sample deviation of scores, 2 decimals."""
    s = w.fact_of(SATISFACTION).where(F.col("score_satisfaction").isNotNull())
    score = F.col("score_satisfaction")
    return s.agg(
        F.count(F.lit(1)).cast("long").alias("nombre_reponses"),
        mean_rounded(score).alias("score_moyen"),
        F.round(F.min(score), 2).cast("double").alias("score_min"),
        F.round(F.max(score), 2).cast("double").alias("score_max"),
        F.round(F.stddev_samp(score.cast("double")), 2).cast("double").alias("score_ecart_type"),
    )


def death_intensity(w, year: int = DEFAULT_DEATH_YEAR) -> DataFrame:
    """Shade the 13 regions into classes 1 to 5 of their death counts.

    Counts are min-max scaled over the regions that have deaths; a region
    without deaths gets count 0 and class 0.  All regions with deaths get
    class 1 when the minimum equals the maximum.
    """
    spark = w.spark
    regions = spark.createDataFrame([(r,) for r in REGIONS], "region string")
    counts = deaths_by_region(w, year)
    joined = regions.join(counts, "region", "left")
    everything = Window.partitionBy()
    lo = F.min("nombre_deces").over(everything)
    hi = F.max("nombre_deces").over(everything)
    v = (F.col("nombre_deces") - lo) / (hi - lo)
    classe = (
        F.when(F.col("nombre_deces").isNull(), 0)
        .when(hi == lo, 1)
        .when(v < 0.2, 1).when(v < 0.4, 2).when(v < 0.6, 3).when(v < 0.8, 4)
        .otherwise(5)
    )
    return joined.select(
        "region",
        F.coalesce("nombre_deces", F.lit(0)).cast("long").alias("nombre_deces"),
        classe.cast("int").alias("classe"),
    ).orderBy(F.desc("nombre_deces"), "region")


def hospitalisation_sex_shares(w, period=DEFAULT_PERIOD, region=ALL_REGIONS) -> DataFrame:
    """Stays per sex with each sex's share of the rows shown (pie slices)."""
    return with_share(hospitalisations_by_sex(w, period, region), "total_hospitalisations").orderBy(
        F.desc("total_hospitalisations"), F.asc_nulls_last("sexe")
    )


def death_commune_shares(w, year: int = DEFAULT_DEATH_YEAR) -> DataFrame:
    """Top 20 death communes with each one's share of those twenty."""
    return with_share(deaths_by_commune(w, year), "nombre_deces").orderBy(
        F.desc("nombre_deces"), F.asc("commune")
    )


def consultations_by_insurer(w, period=DEFAULT_PERIOD, region=ALL_REGIONS) -> DataFrame:
    """Consultations, distinct patients, prescription lines and mean length per insurer.

    Reads the consultation events of the fact; consultations without an
    insurer form the NULL group.  Sorted by consultations, descending.
    """
    rows = events_in(w, CONSULTATION, period, region)
    return (
        rows.groupBy("id_mutuelle")
        .agg(
            F.sum("nombre_consultation").cast("long").alias("consultations"),
            F.count_distinct("id_patient").cast("long").alias("patients_uniques"),
            F.sum("nombre_prescriptions").cast("long").alias("prescriptions"),
            F.avg("duree_consultation_minutes").cast("double").alias("duree_moyenne"),
        )
        .orderBy(F.desc("consultations"), F.asc_nulls_last("id_mutuelle"))
    )
