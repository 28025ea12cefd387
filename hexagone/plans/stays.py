"""Hospital stays day by day, and stays released without identities."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hexagone.functions import age_band, code_prefix, parse_int
from hexagone.functions.calendar import as_date
from hexagone.plans.events import readable_stays
from hexagone.plans.reports import DEFAULT_PERIOD

SMALLEST_GROUP = 5
"""Distinct patients that a group must have for its stays to be released."""


def daily_bed_census(hospitalisation: DataFrame, period=DEFAULT_PERIOD) -> DataFrame:
    """Occupied beds per facility site and day of the period, days without any left out.

    A stay of n days takes a bed on n days from its admission on.  It is counted by
    its two ends alone, +1 and -1; a site's running sum of these is its
    occupancy, so the work grows with stays and not with the days they last.
    """
    first, last = (F.lit(as_date(day)) for day in period)
    after = F.date_add(last, 1)
    stays = readable_stays(hospitalisation.select(
        "Id_hospitalisation", "date_entree", "Jour_Hospitalisation", "etablissement_id"))
    length = parse_int("Jour_Hospitalisation")
    days = F.least(length, F.datediff(after, "_date"))  # so that no date overflows
    bounds = stays.where((length > 0) & (F.col("_date") <= last)).select(
        "etablissement_id", F.greatest("_date", first).alias("begin"), F.date_add("_date", days).alias("end"))
    moves = bounds.where("begin < end").select("etablissement_id", F.explode(F.array(
        F.struct(F.col("begin").alias("day"), F.lit(1).alias("beds")),
        F.struct(F.col("end").alias("day"), F.lit(-1).alias("beds")))).alias("move"))
    per_day = moves.groupBy("etablissement_id", F.col("move.day").alias("day")).agg(F.sum("move.beds").alias("beds"))
    in_order = Window.partitionBy("etablissement_id").orderBy("day")
    spans = per_day.select("etablissement_id", "day", F.sum("beds").over(in_order).alias("lits_occupes"),
                           F.lead("day").over(in_order).alias("next_day")).where("lits_occupes > 0")
    return spans.select("etablissement_id", F.explode(F.sequence("day", F.date_sub("next_day", 1))).alias("jour"),
                        "lits_occupes")


def anonymous_stays(hospitalisation: DataFrame, patients: DataFrame, smallest_group: int = SMALLEST_GROUP) -> DataFrame:
    """Stays by year, sex and age band of their patients, without anything that names one.

    Stays are withheld where fewer than ``smallest_group`` different patients share year, sex
    and age band; many stays of one patient make no group larger.  Stays of
    unknown patients are left out.
    """
    group = ["annee", "sexe", "tranche_age"]
    known = patients.select(F.col("id_patient").alias("Id_patient"), "sexe", age_band("age").alias("tranche_age"))
    stays = readable_stays(hospitalisation).where("Id_patient is not null").join(known, "Id_patient").select(
        F.year("_date").alias("annee"), "sexe", "tranche_age", "Id_patient",
        code_prefix("Code_diagnostic", 3).alias("categorie_diagnostic"), parse_int("Jour_Hospitalisation").alias("duree_jours"))
    large = stays.groupBy(*group).agg(F.count_distinct("Id_patient").alias("patients")).where(
        F.col("patients") >= smallest_group).select(*(F.col(c).alias(f"large_{c}") for c in group))
    same = [F.col(c).eqNullSafe(F.col(f"large_{c}")) for c in group]
    return stays.join(large, same, "left_semi").select(*group, "categorie_diagnostic", "duree_jours")
