"""Catalog reports: questions answered from the cleaned sources directly.

Unlike the dashboard reports they count source rows (stays, register lines,
survey rows), not fact rows, and they use source columns the fact does not
carry, such as the stay's facility or the survey's region.  Shares and rates
are rounded half away from zero from the exact ratio of the two counts.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hexagone.functions import (
    age_band,
    age_band_rank,
    completed_years,
    mean_rounded,
    quotient_rounded,
    parse_iso_date,
    postal_region,
    ratio_rounded,
)
from hexagone.functions.calendar import as_date
from hexagone.plans.cleaning import SURVEY_CRITERIA
from hexagone.plans.dimensions import diagnosis_labels
from hexagone.plans.events import dated_deaths, readable_stays
from hexagone.plans.reports import DEFAULT_PERIOD

DEFAULT_SURVEY_YEAR = 2020

# Display label of each survey criterion.
CRITERION_LABELS = {
    "accueil": "Accueil",
    "PECinf": "Soins infirmiers",
    "PECmed": "Soins médicaux",
    "chambre": "Chambre",
    "repas": "Repas",
    "sortie": "Sortie",
}


def _between(col, period):
    start, end = (as_date(p) for p in period)
    return F.col(col).between(F.lit(start), F.lit(end))


def _year(year):
    return (f"{year}-01-01", f"{year}-12-31")


def stays_in(hospitalisation: DataFrame, period=DEFAULT_PERIOD) -> DataFrame:
    """One row per stay with a valid admission date (``_date``) in the period."""
    return readable_stays(hospitalisation).where(_between("_date", period))


def deaths_in(deces: DataFrame, period=DEFAULT_PERIOD) -> DataFrame:
    """Distinct register lines whose repaired death date (``_date``) is in the period."""
    return dated_deaths(deces).where(_between("_date", period))


def consultations_in(consultations: DataFrame, period=DEFAULT_PERIOD) -> DataFrame:
    """Current consultations dated in the period."""
    return consultations.where(_between("Date", period))


def surveys_dated(survey_clean: DataFrame) -> DataFrame:
    """Distinct cleaned survey rows with their evaluation date ``_date``."""
    return survey_clean.distinct().withColumn("_date", parse_iso_date("date_evaluation"))


def _share_of_all(df: DataFrame, count_col: str) -> DataFrame:
    total = F.sum(count_col).over(Window.partitionBy())
    return df.withColumn("pourcentage", ratio_rounded(F.col(count_col), total))


def hospitalisation_rate_by_year(hospitalisation, period=DEFAULT_PERIOD) -> DataFrame:
    """Stays, distinct patients and stays per 100 patients per year."""
    stays = stays_in(hospitalisation, period)
    out = stays.groupBy(F.year("_date").alias("annee")).agg(
        F.count(F.lit(1)).alias("total_hospitalisations"),
        F.count_distinct("Id_patient").alias("patients_uniques"),
    )
    return out.withColumn(
        "taux_hospitalisation", ratio_rounded("total_hospitalisations", "patients_uniques")
    ).orderBy("annee")


def hospitalisation_share_by_sex(hospitalisation, patients, period=DEFAULT_PERIOD) -> DataFrame:
    """Stays per patient sex with their share of all stays in the period."""
    stays = stays_in(hospitalisation, period).join(
        patients.select(F.col("id_patient").alias("Id_patient"), "sexe"), "Id_patient", "left"
    )
    out = stays.groupBy("sexe").agg(F.count(F.lit(1)).alias("nombre_hospitalisations"))
    return _share_of_all(out, "nombre_hospitalisations").orderBy(
        F.desc("nombre_hospitalisations"), F.asc_nulls_last("sexe")
    )


def hospitalisation_age_profile(hospitalisation, patients, period=DEFAULT_PERIOD) -> DataFrame:
    """Stays per band of the patient's stored age, in band order."""
    stays = stays_in(hospitalisation, period).join(
        patients.select(F.col("id_patient").alias("Id_patient"), "age"), "Id_patient", "left"
    )
    return (
        stays.groupBy(age_band("age").alias("tranche_age"))
        .agg(F.count(F.lit(1)).alias("nombre_hospitalisations"))
        .orderBy(age_band_rank("tranche_age"))
    )


def _top_labels(rows: DataFrame, code_col: str, dim_diagnostic: DataFrame, name: str) -> DataFrame:
    labels = diagnosis_labels(dim_diagnostic).withColumnRenamed("code_diag", code_col)
    counted = rows.select(code_col).join(labels, code_col, "left").groupBy("diagnostic").agg(
        F.count(F.lit(1)).alias(name)
    )
    return (
        _share_of_all(counted, name)
        .orderBy(F.desc(name), F.asc_nulls_last("diagnostic"))
        .limit(10)
    )


def top_hospitalisation_diagnoses(hospitalisation, dim_diagnostic, period=DEFAULT_PERIOD) -> DataFrame:
    """Ten most frequent diagnosis labels of stays, with their share of all stays."""
    return _top_labels(stays_in(hospitalisation, period), "Code_diagnostic", dim_diagnostic,
                       "nombre_hospitalisations")


def top_consultation_diagnoses(consultations, dim_diagnostic, period=DEFAULT_PERIOD) -> DataFrame:
    """Ten most frequent diagnosis labels of consultations, with their share."""
    return _top_labels(consultations_in(consultations, period), "Code_diag", dim_diagnostic,
                       "nombre_consultations")


def consultation_rate_by_facility(consultations, dim_facility, period=DEFAULT_PERIOD) -> DataFrame:
    """Consultations, distinct patients and consultations per 100 patients per facility name."""
    sites = dim_facility.select(F.col("identifiant_organisation").alias("Id_etablissement"),
                                F.col("raison_sociale").alias("nom_etablissement"))
    rows = consultations_in(consultations, period).select("Id_etablissement", "Id_patient").join(
        sites, "Id_etablissement", "inner"
    )
    out = rows.groupBy("nom_etablissement").agg(
        F.count(F.lit(1)).alias("nombre_consultations"),
        F.count_distinct("Id_patient").alias("patients_uniques"),
    )
    return out.withColumn(
        "taux_consultation", ratio_rounded("nombre_consultations", "patients_uniques")
    ).orderBy(F.desc("nombre_consultations"), F.asc_nulls_last("nom_etablissement"))


def _consultations_per_professional(consultations, period) -> DataFrame:
    """Per professional id: consultations, sum and count of non-NULL ratings.

    Aggregating consultations before meeting the registry keeps the join
    one row per professional instead of one per consultation and registry row.
    """
    return (
        consultations_in(consultations, period)
        .where(F.col("Id_prof_sante").isNotNull())
        .groupBy(F.col("Id_prof_sante").alias("identifiant"))
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.sum("Note_satisfaction").alias("_sum"),
            F.count("Note_satisfaction").alias("_rated"),
        )
    )


def consultations_by_profession(consultations, registry, period=DEFAULT_PERIOD) -> DataFrame:
    """Consultations and mean rating per registry profession and specialty.

    A consultation pairs with every registry row of its professional, so a
    person with k rows counts k times.
    """
    per_prof = _consultations_per_professional(consultations, period)
    rows = registry.select("identifiant", "profession", "specialite").join(per_prof, "identifiant", "inner")
    out = rows.groupBy("profession", "specialite").agg(
        F.sum("_n").alias("nombre_consultations"),
        F.sum("_sum").alias("_sum"),
        F.sum("_rated").alias("_rated"),
    )
    return out.select(
        "profession", "specialite", "nombre_consultations",
        ratio_rounded("_sum", "_rated", scale=1).alias("score_satisfaction_moyen"),
    ).orderBy(F.desc("nombre_consultations"), F.asc_nulls_last("profession"), F.asc_nulls_last("specialite"))


def top_professionals(consultations, registry, period=DEFAULT_PERIOD) -> DataFrame:
    """Twenty registry professionals with the most consultations in the period."""
    keys = ["identifiant", "nom", "prenom", "profession", "specialite"]
    groups = registry.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    per_prof = _consultations_per_professional(consultations, period)
    rows = groups.join(per_prof, "identifiant", "inner")
    return (
        rows.select(
            *keys,
            (F.col("_rows") * F.col("_n")).alias("nombre_consultations"),
            ratio_rounded("_sum", "_rated", scale=1).alias("score_satisfaction_moyen"),
        )
        .orderBy(F.desc("nombre_consultations"), *[F.asc_nulls_first(k) for k in keys])
        .limit(20)
        .select("nom", "prenom", "profession", "specialite", "nombre_consultations", "score_satisfaction_moyen")
    )


def registered_deaths_by_region(deces, year=2019) -> DataFrame:
    """Register deaths of one year per region of the place; NULL region kept."""
    deaths = deaths_in(deces, _year(year))
    return (
        deaths.groupBy(postal_region("code_lieu_deces").alias("region"))
        .agg(F.count(F.lit(1)).alias("nombre_deces"))
        .orderBy(F.desc("nombre_deces"), F.asc_nulls_last("region"))
    )


def deaths_by_sex_and_age(deces, period=DEFAULT_PERIOD) -> DataFrame:
    """Register deaths per recorded sex and band of completed years at death."""
    deaths = deaths_in(deces, period)
    age = completed_years(parse_iso_date("date_naissance"), F.col("_date"))
    return (
        deaths.groupBy("sexe", age_band(age).alias("tranche_age"))
        .agg(F.count(F.lit(1)).alias("nombre_deces"))
        .orderBy(F.asc_nulls_last("sexe"), "tranche_age")
    )


def monthly_deaths(deces, period=DEFAULT_PERIOD) -> DataFrame:
    """Register deaths per calendar month, in time order."""
    deaths = deaths_in(deces, period)
    return (
        deaths.groupBy(F.year("_date").alias("annee"), F.month("_date").alias("mois"))
        .agg(F.count(F.lit(1)).alias("nombre_deces"))
        .orderBy("annee", "mois")
    )


def monthly_hospitalisations(hospitalisation, period=DEFAULT_PERIOD) -> DataFrame:
    """Stays per calendar month of their admission date, in time order."""
    stays = stays_in(hospitalisation, period)
    return (
        stays.groupBy(F.year("_date").alias("annee"), F.month("_date").alias("mois"))
        .agg(F.count(F.lit(1)).alias("hospitalisations"))
        .orderBy("annee", "mois")
    )


def satisfaction_by_region(survey_clean, year=DEFAULT_SURVEY_YEAR) -> DataFrame:
    """Mean overall score and summed respondents per survey region for one year."""
    rows = surveys_dated(survey_clean).where(_between("_date", _year(year)))
    return (
        rows.groupBy("region")
        .agg(
            mean_rounded("score_all_rea_ajust").alias("score_moyen"),
            F.sum("nb_rep_score_all_rea_ajust").cast("long").alias("nombre_reponses"),
        )
        .orderBy(F.desc_nulls_last("score_moyen"), F.asc_nulls_last("region"))
    )


def satisfaction_by_criterion(survey_clean, period=DEFAULT_PERIOD) -> DataFrame:
    """Mean score of each of the six care criteria; always six rows.

    One aggregation computes the six means in a single scan, then an unpivot
    turns them into rows, so an empty period still gives six NULL scores.
    """
    rows = surveys_dated(survey_clean).where(_between("_date", period))
    means = rows.agg(
        *[mean_rounded(f"score_{c}_rea_ajust").alias(CRITERION_LABELS[c]) for c in SURVEY_CRITERIA]
    )
    long = means.unpivot([], [CRITERION_LABELS[c] for c in SURVEY_CRITERIA], "critere", "score_moyen")
    return long.orderBy(F.desc_nulls_last("score_moyen"), "critere")


def yearly_satisfaction(survey_clean, period=DEFAULT_PERIOD) -> DataFrame:
    """Mean overall survey score per evaluation year."""
    rows = surveys_dated(survey_clean).where(_between("_date", period))
    return (
        rows.groupBy(F.year("_date").alias("annee"))
        .agg(mean_rounded("score_all_rea_ajust").alias("score_moyen_global"))
        .orderBy("annee")
    )


def _survey_per_entity(survey_clean) -> DataFrame:
    """Per legal entity: survey rows, sum and count of non-NULL overall scores."""
    return survey_clean.distinct().groupBy("finess").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sum(F.col("score_all_rea_ajust").try_cast("decimal(24,8)")).alias("_score_sum"),
        F.count("score_all_rea_ajust").alias("_scored"),
    )


def _weighted_mean(total, count):
    return quotient_rounded(total, count)


def facility_performance(hospitalisation, dim_facility, survey_clean, registry,
                         period=DEFAULT_PERIOD) -> DataFrame:
    """Per facility name and region: stays, weighted mean survey score, distinct staff.

    Only sites with a stay in the period count.  Each child table is
    aggregated per site before the joins, so stays are never multiplied by
    survey rows and staff rows; the mean weights each site by its stays times
    max(its registry rows, 1), which is what the row-level join would weigh.
    """
    stays = stays_in(hospitalisation, period).groupBy(
        F.col("etablissement_id").alias("identifiant_organisation")
    ).agg(F.count(F.lit(1)).alias("_stays"))
    staff_rows = registry.groupBy(F.col("etablissement_id").alias("identifiant_organisation")).agg(
        F.count(F.lit(1)).alias("_staff_rows")
    )
    sites = (
        dim_facility.select("identifiant_organisation", "raison_sociale", "finess",
                            postal_region("code_postal").alias("region"))
        .join(stays, "identifiant_organisation", "inner")
        .join(staff_rows, "identifiant_organisation", "left")
        .join(_survey_per_entity(survey_clean), "finess", "left")
        .withColumn("_w", F.col("_stays") * F.greatest(F.coalesce("_staff_rows", F.lit(0)), F.lit(1)))
    )
    per_group = sites.groupBy("raison_sociale", "region").agg(
        F.sum("_stays").alias("total_hospitalisations"),
        F.sum(F.col("_w") * F.col("_score_sum")).alias("_num"),
        F.sum(F.col("_w") * F.col("_scored")).alias("_den"),
    )
    staff = (
        registry.select(F.col("etablissement_id").alias("identifiant_organisation"), "identifiant")
        .join(sites.select("identifiant_organisation", "raison_sociale", "region"), "identifiant_organisation")
        .groupBy("raison_sociale", "region")
        .agg(F.count_distinct("identifiant").alias("nombre_professionnels"))
    )
    same_group = per_group["raison_sociale"].eqNullSafe(staff["raison_sociale"]) & per_group["region"].eqNullSafe(
        staff["region"]
    )
    joined = per_group.join(staff, same_group, "left")
    return joined.select(
        per_group["raison_sociale"].alias("nom_etablissement"),
        per_group["region"],
        F.col("total_hospitalisations").cast("long"),
        F.when(F.col("_den") > 0, _weighted_mean(F.col("_num"), F.col("_den"))).alias("score_satisfaction_moyen"),
        F.coalesce("nombre_professionnels", F.lit(0)).cast("long").alias("nombre_professionnels"),
    ).orderBy(F.desc("total_hospitalisations"), F.asc_nulls_last("nom_etablissement"), F.asc_nulls_last("region"))


def facilities_by_type(etablissement_sante, survey_clean) -> DataFrame:
    """Facility counts per type with the mean overall score of their entities.

    A site counts once per survey row of its legal entity, or once if there
    is none; per-entity survey totals are joined instead of survey rows.
    """
    sites = etablissement_sante.distinct().select(
        "type_etablissement", F.col("finess_etablissement_juridique").alias("finess")
    )
    rows = sites.join(_survey_per_entity(survey_clean), "finess", "left")
    out = rows.groupBy("type_etablissement").agg(
        F.sum(F.greatest(F.coalesce("_rows", F.lit(0)), F.lit(1))).alias("nombre_etablissements"),
        F.sum("_score_sum").alias("_num"),
        F.sum("_scored").alias("_den"),
    )
    return out.select(
        "type_etablissement",
        F.col("nombre_etablissements").cast("long"),
        F.when(F.col("_den") > 0, _weighted_mean(F.col("_num"), F.col("_den"))).alias("score_satisfaction_moyen"),
    ).orderBy(F.desc("nombre_etablissements"), F.asc_nulls_last("type_etablissement"))


def workforce_by_profession(registry) -> DataFrame:
    """Registry rows and distinct communes per profession and specialty."""
    return (
        registry.groupBy("profession", "specialite")
        .agg(
            F.count(F.lit(1)).alias("nombre_professionnels"),
            F.count_distinct("commune").alias("nombre_communes"),
        )
        .orderBy(F.desc("nombre_professionnels"), F.asc_nulls_last("profession"), F.asc_nulls_last("specialite"))
    )


def overview_metrics(hospitalisation, deces, etablissement_sante, professionnel_sante,
                     period=DEFAULT_PERIOD) -> DataFrame:
    """Four headline counts as (metrique, valeur) rows."""
    def metric(df, label, value):
        return df.agg(value.cast("long").alias("valeur")).select(F.lit(label).alias("metrique"), "valeur")

    one = F.count(F.lit(1))
    return (
        metric(stays_in(hospitalisation, period), "Hospitalisations", one)
        .unionByName(metric(deaths_in(deces, period), "Décès", one))
        .unionByName(metric(etablissement_sante, "Établissements", F.count_distinct("identifiant_organisation")))
        .unionByName(metric(professionnel_sante, "Professionnels", one))
    )
