"""The event fact summed by year, region and diagnosis category at every level of detail."""

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexagone.functions import CALENDAR_START, calendar_date, code_prefix, postal_region

AXES = ["annee", "region", "categorie_diagnostic"]
CUBE_TABLE = "cube_evenements"


def health_event_cube(fact: DataFrame, calendar_start=CALENDAR_START) -> DataFrame:
    """Events, distinct patients and days in hospital per event type and subset of the axes.

    ``niveau`` names the axes of a row's level; the others are NULL, as is an axis that the
    events lack.  The fact is read once and first summed per patient and finest
    cell, so what is spread over the eight levels is that sum and not the events.
    """
    cells = fact.select(
        "type_evenement", F.year(calendar_date("id_temps", calendar_start)).alias("annee"),
        postal_region("code_lieu").alias("region"), code_prefix("code_diag", 3).alias("categorie_diagnostic"),
        "id_patient", F.col("duree_hospitalisation_jours").cast("long").alias("jours"),
    ).groupBy("type_evenement", *AXES, "id_patient").agg(F.count(F.lit(1)).alias("n"), F.sum("jours").alias("jours"))

    levels = [list(axes) for size in range(len(AXES) + 1) for axes in combinations(AXES, size)]
    # Spark numbers a level by the bits of the columns it leaves out, the last column lowest.
    number = {sum(1 << i for i, axis in enumerate(reversed(AXES)) if axis not in axes): "+".join(axes) or "total"
              for axes in levels}
    names = F.array(*(F.lit(number[i]) for i in range(len(levels))))
    cube = cells.groupingSets([["type_evenement", *axes] for axes in levels], "type_evenement", *AXES).agg(
        F.grouping_id("type_evenement", *AXES).cast("int").alias("level"), F.sum("n").alias("evenements"),
        F.count_distinct("id_patient").alias("patients_uniques"),
        F.coalesce(F.sum("jours"), F.lit(0)).cast("long").alias("jours_hospitalisation"))
    return cube.select("type_evenement", F.get(names, F.col("level")).alias("niveau"), *AXES, "evenements",
                       "patients_uniques", "jours_hospitalisation")
