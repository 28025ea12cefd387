"""Every version of each patient with the time during which it was valid."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def patient_history(patient: DataFrame) -> DataFrame:
    """One row per version of a patient, valid from ``valide_du`` until before ``valide_au``.

    A version ends where the patient's next one begins; the last has no end and is
    ``courant``.  Copies of a version are dropped before patients are gathered,
    so a row resent very often weighs no more than one.
    """
    versions = patient.dropDuplicates(["Id_patient", "Date_maj"])
    following = F.lead("Date_maj").over(Window.partitionBy("Id_patient").orderBy("Date_maj"))
    dated = versions.withColumn("valide_au", following)
    values = [c for c in patient.columns if c != "Date_maj"]
    return dated.select(*values, F.col("Date_maj").alias("valide_du"), "valide_au",
                        F.col("valide_au").isNull().alias("courant"))


def patients_at(history: DataFrame, moment) -> DataFrame:
    """The patients as they were at a moment, in the columns of the history."""
    at = F.lit(moment)
    return history.where((F.col("valide_du") <= at) & (F.col("courant") | (F.col("valide_au") > at)))
