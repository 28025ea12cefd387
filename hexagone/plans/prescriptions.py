"""Medicines prescribed in the same consultation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def medicines_together(prescription: DataFrame) -> DataFrame:
    """Per pair of medicines: consultations that have both, and those that have each.

    Consultations with the same medicines are counted first, so their pairs are formed
    once.  Pairs are summed where they arise, and only the sums are
    shuffled: neither a very common medicine nor a very long prescription
    gathers its pairs in one task.
    """
    per_consultation = prescription.where("Code_medicament is not null").groupBy("Num_consultation").agg(
        F.sort_array(F.collect_set("Code_medicament")).alias("medicines"))
    alike = per_consultation.groupBy("medicines").agg(F.count(F.lit(1)).alias("n"))
    each = alike.select(F.explode("medicines").alias("medicine"), "n").groupBy("medicine").agg(F.sum("n").alias("n"))

    # The medicines are in order, so those that follow one are its partners.
    first = alike.where(F.size("medicines") > 1).select(F.posexplode("medicines").alias("at", "medicament_a"), "medicines", "n")
    pairs = first.select("medicament_a", F.explode(F.slice(
        "medicines", F.col("at") + 2, F.size("medicines"))).alias("medicament_b"), "n").groupBy(
        "medicament_a", "medicament_b").agg(F.sum("n").alias("consultations"))
    with_a = pairs.join(each.select(F.col("medicine").alias("medicament_a"), F.col("n").alias("consultations_a")), "medicament_a")
    with_b = with_a.join(each.select(F.col("medicine").alias("medicament_b"), F.col("n").alias("consultations_b")), "medicament_b")
    return with_b.select("medicament_a", "medicament_b", "consultations", "consultations_a", "consultations_b")
