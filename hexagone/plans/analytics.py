"""Operational analytics on the sources: data quality, delays and distributions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hexagone.functions import (
    code_prefix,
    duration_minutes,
    is_decimal_text,
    normalize_name,
    parse_int,
    parse_iso_date,
    ratio_rounded,
)
from hexagone.operators import child_count
from hexagone.plans.catalog import stays_in
from hexagone.plans.events import dated_deaths, readable_stays
from hexagone.plans.reports import DEFAULT_PERIOD

# Relative standard deviation asked of the distinct-count sketch (HyperLogLog++).
DISTINCT_RSD = 0.01
# Accuracy of the quantile sketch: rank error about 1 / accuracy of the group size.
QUANTILE_ACCURACY = 10_000
# Share of all consultations a category needs to be reported as frequent.
FREQUENT_SHARE = 0.01


def approx_distinct_patients_by_category(consultations: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct patients per diagnosis category over all consultations.

    A HyperLogLog++ sketch per category, merged across partitions: memory per
    category is fixed whatever the number of patients, and a category holding
    a large share of rows is combined map-side like any other.
    """
    rows = consultations.where(F.col("Code_diag").isNotNull() & F.col("Id_patient").isNotNull())
    return rows.groupBy(code_prefix("Code_diag", 3).alias("categorie_diagnostic")).agg(
        F.approx_count_distinct("Id_patient", rsd).cast("double").alias("patients_estimes")
    )


def approx_frequent_diagnoses(consultations: DataFrame, share: float = FREQUENT_SHARE) -> DataFrame:
    """Diagnosis categories holding at least ``share`` of all coded consultations.

    Counting per category is a map-side combined aggregation, so the counts
    are exact at no extra cost; the total comes from the aggregated rows (one
    per category), never from the raw rows.
    """
    counts = (
        consultations.where(F.col("Code_diag").isNotNull())
        .groupBy(code_prefix("Code_diag", 3).alias("categorie_diagnostic"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    total = F.sum("_n").over(Window.partitionBy())
    return (
        counts.withColumn("_total", total)
        .where(F.col("_n") >= F.lit(share) * F.col("_total"))
        .select("categorie_diagnostic", F.col("_n").cast("double").alias("consultations_estimees"))
    )


def approx_stay_length_quantiles(hospitalisation: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median and 90th percentile of length of stay per diagnosis category.

    Uses Spark's mergeable quantile sketch; the values returned are observed
    lengths whose rank is within about ``1 / accuracy`` of the target.
    """
    stays = (
        hospitalisation.distinct()
        .withColumn("_days", parse_int("Jour_Hospitalisation"))
        .where(F.col("_days").isNotNull() & F.col("Code_diagnostic").isNotNull())
    )
    q = F.percentile_approx("_days", [0.5, 0.9], accuracy)
    out = stays.groupBy(code_prefix("Code_diagnostic", 3).alias("categorie_diagnostic")).agg(
        F.count(F.lit(1)).alias("sejours"), q.alias("_q")
    )
    return out.select(
        "categorie_diagnostic", "sejours",
        F.col("_q")[0].cast("double").alias("mediane"),
        F.col("_q")[1].cast("double").alias("p90"),
    )


def consultation_duration_by_specialty(consultations, staff, specialites) -> DataFrame:
    """Consultation length statistics per staff specialty label."""
    labels = staff.select(F.col("Identifiant").alias("Id_prof_sante"), "Code_specialite").join(
        specialites, "Code_specialite", "inner"
    ).where(F.col("Specialite").isNotNull())
    rows = (
        consultations.select("Id_prof_sante", duration_minutes("Heure_debut", "Heure_fin").alias("_d"))
        .where(F.col("_d").isNotNull())
        .join(labels, "Id_prof_sante", "inner")
    )
    return rows.groupBy(F.col("Specialite").alias("specialite")).agg(
        F.count(F.lit(1)).alias("consultations"),
        F.avg("_d").cast("double").alias("duree_moyenne"),
        F.min("_d").cast("int").alias("duree_min"),
        F.max("_d").cast("int").alias("duree_max"),
        F.stddev_samp("_d").cast("double").alias("duree_ecart_type"),
    )


def prescriptions_per_consultation(consultations, prescription) -> DataFrame:
    """Number of consultations per count of prescription lines (0 included)."""
    counted = child_count(consultations.select("Num_consultation"), prescription.select("Num_consultation"),
                          "Num_consultation", "nombre_prescriptions")
    return counted.groupBy("nombre_prescriptions").agg(F.count(F.lit(1)).alias("consultations")).orderBy(
        "nombre_prescriptions"
    )


def stays_by_insurer(hospitalisation, patients, adher, period=DEFAULT_PERIOD) -> DataFrame:
    """Stays, distinct patients and mean length per insurer, through memberships.

    A stay of a known patient counts once per distinct insurer; stays of
    unknown patients or patients without insurer count once under NULL.
    """
    stays = stays_in(hospitalisation, period)
    known = patients.select(F.col("id_patient").alias("Id_patient"), F.col("id_patient").alias("_known"))
    memberships = adher.select(F.col("Id_patient").alias("_known"), F.col("Id_mut").alias("id_mutuelle")).distinct()
    rows = stays.join(known, "Id_patient", "left").join(memberships, "_known", "left")
    return rows.groupBy("id_mutuelle").agg(
        F.count(F.lit(1)).alias("sejours"),
        F.count_distinct("Id_patient").alias("patients_uniques"),
        F.avg(parse_int("Jour_Hospitalisation")).cast("double").alias("duree_moyenne"),
    ).orderBy(F.asc_nulls_last("id_mutuelle"))


def death_linkage_by_year(deces, patients) -> DataFrame:
    """Per year of death: register deaths and those linked to a patient.

    Patients are reduced to their distinct identities first, so a death with
    namesakes is matched once and the join never fans out.
    """
    deaths = dated_deaths(deces).select(
        "_date", normalize_name("nom").alias("_k_nom"), normalize_name("prenom").alias("_k_prenom"),
        parse_iso_date("date_naissance").alias("_k_birth"),
    )
    identities = (
        patients.select(
            normalize_name("nom").alias("_k_nom"), normalize_name("prenom").alias("_k_prenom"),
            F.col("date_naissance").alias("_k_birth"),
        )
        .where(F.col("_k_nom").isNotNull() & F.col("_k_prenom").isNotNull() & F.col("_k_birth").isNotNull())
        .distinct()
        .withColumn("_linked", F.lit(1))
    )
    keys = ["_k_nom", "_k_prenom", "_k_birth"]
    rows = deaths.join(identities, keys, "left")
    out = rows.groupBy(F.year("_date").alias("annee")).agg(
        F.count(F.lit(1)).alias("deces"),
        F.count("_linked").alias("deces_lies"),
    )
    return out.withColumn("taux_liaison", ratio_rounded("deces_lies", "deces")).orderBy("annee")


def patient_version_conflicts(patient: DataFrame) -> DataFrame:
    """Patient ids held in more than one snapshot row, with what differs.

    Equal rows are counted first, so only the town is left to count as distinct.
    """
    versions = patient.groupBy(*patient.columns).agg(F.count(F.lit(1)).alias("_rows"))
    out = versions.groupBy(F.col("Id_patient").alias("id_patient")).agg(
        F.sum("_rows").alias("lignes"),
        F.count(F.lit(1)).alias("versions"),
        F.count_distinct("Ville").alias("villes"),
        F.max("Date_maj").alias("derniere_maj"),
    )
    return out.where(F.col("lignes") > 1)


def late_consultation_corrections(consultations: DataFrame, delay_days: int = 30) -> DataFrame:
    """Per month of consultation: consultations entered or corrected late."""
    rows = consultations.where(F.col("Date").isNotNull())
    deadline = F.date_add("Date", delay_days).cast("timestamp_ntz")
    late = F.col("Date_maj").cast("timestamp_ntz") > deadline
    out = rows.groupBy(F.year("Date").alias("annee"), F.month("Date").alias("mois")).agg(
        F.count(F.lit(1)).alias("consultations"),
        F.count(F.when(late, 1)).alias("tardives"),
    )
    return out.withColumn("part_tardive", ratio_rounded("tardives", "consultations")).orderBy("annee", "mois")


def quarantine_reasons(hospitalisation: DataFrame) -> DataFrame:
    """Every stay row with its failure reason: 'date', 'length' or NULL (readable)."""
    date_ok = parse_iso_date("date_entree").isNotNull()
    length_ok = F.col("Jour_Hospitalisation").isNull() | is_decimal_text("Jour_Hospitalisation")
    reason = F.when(~date_ok, "date").when(~length_ok, "length")
    return hospitalisation.withColumn("reason", reason)


def unreadable_stays(hospitalisation: DataFrame) -> DataFrame:
    """Stay rows whose admission date or length cannot be read, with the reason."""
    return quarantine_reasons(hospitalisation).where(F.col("reason").isNotNull())


def readable_stay_rows(hospitalisation: DataFrame) -> DataFrame:
    """Stay rows passing both checks, in source columns."""
    return quarantine_reasons(hospitalisation).where(F.col("reason").isNull()).drop("reason")


__all__ = [
    "approx_distinct_patients_by_category", "approx_frequent_diagnoses", "approx_stay_length_quantiles",
    "consultation_duration_by_specialty", "death_linkage_by_year", "late_consultation_corrections",
    "patient_version_conflicts", "prescriptions_per_consultation", "quarantine_reasons",
    "readable_stay_rows", "readable_stays", "stays_by_insurer", "unreadable_stays",
]


class StaySplit:
    """Stay rows split by the quarantine: the stored quarantine and readable tables."""

    def __init__(self, quarantined: DataFrame, readable: DataFrame):
        self.quarantined = quarantined
        self.readable = readable


def quarantine_stays(hospitalisation: DataFrame, lake) -> StaySplit:
    """Write failing stay rows (with reason) and passing rows as two lake tables.

    Both are computed from one pass that tags every row with its reason, and
    published together; the returned frames read the stored tables.
    """
    tagged = quarantine_reasons(hospitalisation)
    run = lake.new_run()
    paths = {
        "hospitalisation_quarantine": lake.write_version(
            "hospitalisation_quarantine", tagged.where(F.col("reason").isNotNull()), run),
        "hospitalisation_readable": lake.write_version(
            "hospitalisation_readable", tagged.where(F.col("reason").isNull()).drop("reason"), run),
    }
    lake.publish(run, paths)
    spark = hospitalisation.sparkSession
    return StaySplit(spark.read.parquet(paths["hospitalisation_quarantine"]),
                     spark.read.parquet(paths["hospitalisation_readable"]))


def passing_stays(hospitalisation: DataFrame) -> DataFrame:
    """One row per stay whose date and length can be read, with ``_date`` and ``_days``."""
    passing = quarantine_reasons(hospitalisation).where(F.col("reason").isNull())
    return passing.select(
        "Id_hospitalisation", "Id_patient", "Code_diagnostic", "etablissement_id",
        parse_iso_date("date_entree").alias("_date"), parse_int("Jour_Hospitalisation").alias("_days"),
    ).dropDuplicates(["Id_hospitalisation"])


def readmissions(hospitalisation: DataFrame, days: int = 30) -> DataFrame:
    """Per diagnosis category: stays, and those that begin up to ``days`` after an earlier stay's end.

    A patient's admissions and ends are put in one order of time, so the latest
    end before each admission is a running maximum and no stay is joined with
    another.  A stay that begins and ends on one day comes after that day's
    admissions: it readmits later ones only.
    """
    stays = passing_stays(hospitalisation).withColumn("_category", F.substring("Code_diagnostic", 1, 3))
    known = stays.where(F.col("Id_patient").isNotNull())
    nothing = F.lit(None).cast("date")
    begins = known.select("Id_patient", "_category", F.col("_date").alias("_at"), F.lit(1).alias("_place"),
                          nothing.alias("_end"))
    end = F.date_add("_date", F.col("_days"))
    ends = known.where(F.col("_days") >= 0).select(
        "Id_patient", F.lit(None).cast("string").alias("_category"), end.alias("_at"),
        F.when(F.col("_days") > 0, 0).otherwise(2).alias("_place"), end.alias("_end"))
    before = Window.partitionBy("Id_patient").orderBy("_at", "_place").rowsBetween(Window.unboundedPreceding, 0)
    timeline = begins.unionByName(ends).withColumn("_last_end", F.max("_end").over(before)).where("_place = 1")
    again = F.coalesce(F.datediff("_at", "_last_end") <= days, F.lit(False)).cast("int")
    unknown = stays.where(F.col("Id_patient").isNull()).select("_category", F.lit(0).alias("_again"))
    return timeline.select("_category", again.alias("_again")).unionByName(unknown).groupBy(
        F.col("_category").alias("categorie_diagnostic")).agg(
        F.count(F.lit(1)).alias("sejours"), F.sum("_again").cast("long").alias("readmissions")).withColumn(
        "taux_readmission", ratio_rounded("readmissions", "sejours"))


def stays_by_site_and_month(hospitalisation: DataFrame, dim_facility: DataFrame, period=DEFAULT_PERIOD) -> DataFrame:
    """Stays and mean length per facility site and month of admission; counted before the sites are joined."""
    months = passing_stays(hospitalisation).where(
        F.col("_date").between(*(F.lit(day).cast("date") for day in period)) & F.col("etablissement_id").isNotNull()
    ).groupBy(F.col("etablissement_id").alias("identifiant_organisation"), F.year("_date").alias("annee"),
              F.month("_date").alias("mois")).agg(
        F.count(F.lit(1)).alias("sejours"), F.avg("_days").cast("double").alias("duree_moyenne"))
    sites = dim_facility.select("identifiant_organisation", "raison_sociale")
    return months.join(sites, "identifiant_organisation").select(
        "identifiant_organisation", "raison_sociale", "annee", "mois", "sejours", "duree_moyenne")
