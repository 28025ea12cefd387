"""The seven dimensions of the star schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hexagone.functions import (
    CALENDAR_DAYS,
    CALENDAR_START,
    code_prefix,
    month_name_fr,
    parse_iso_date,
    weekday_name_fr,
)
from hexagone.functions.calendar import as_date
from hexagone.operators import greatest_per_key, latest_version


def dim_calendar(spark: SparkSession, start=CALENDAR_START, days: int = CALENDAR_DAYS) -> DataFrame:
    """One row per day from ``start``, ids from 1 in date order.

    Built from ``spark.range`` so the id is the range index plus one: no
    window and no shuffle.  Weekdays and months carry French labels; the week
    is the ISO week.
    """
    start = as_date(start)
    d = F.date_add(F.lit(start), F.col("id").cast("int"))
    return spark.range(days).select(
        (F.col("id") + 1).cast("int").alias("id_temps"),
        d.alias("date_complete"),
        F.year(d).alias("annee"),
        F.month(d).alias("mois"),
        F.quarter(d).alias("trimestre"),
        F.dayofmonth(d).alias("jour"),
        month_name_fr(d).alias("nom_mois"),
        weekday_name_fr(d).alias("jour_semaine"),
        F.weekofyear(d).alias("semaine_annee"),
    )


# Source column of each patient dimension column (after the key).
PATIENT_COLUMNS = {
    "nom": "Nom",
    "prenom": "Prenom",
    "sexe": "Sexe",
    "age": "Age",
    "groupe_sanguin": "Groupe_sanguin",
    "ville": "Ville",
    "code_postal": "Code_postal",
    "pays": "Pays",
    "date_naissance": "Date",
}


def dim_patient(patient: DataFrame, columns=None) -> DataFrame:
    """Current row per patient id (greatest ``Date_maj``), birth date parsed.

    Values are copied unchanged; ``date_naissance`` is the ``Date`` text read
    as a strict ``yyyy-MM-dd`` date, NULL otherwise.  ``columns`` limits the
    output to the key plus those dimension columns: rows tied on id and
    version are identical, so choosing the current version over fewer
    columns gives the same values while scanning only what is needed.
    """
    columns = list(PATIENT_COLUMNS) if columns is None else list(columns)
    sources = [PATIENT_COLUMNS[c] for c in columns]
    current = latest_version(patient.select("Id_patient", "Date_maj", *sources), "Id_patient", "Date_maj")
    out = [F.col("Id_patient").alias("id_patient")]
    for c in columns:
        if c == "date_naissance":
            out.append(parse_iso_date("Date").alias(c))
        else:
            out.append(F.col(PATIENT_COLUMNS[c]).alias(c))
    return current.select(*out)


def dim_diagnosis(diagnostic: DataFrame) -> DataFrame:
    """Distinct (code, label) pairs with a code; category = first 3 characters."""
    return (
        diagnostic.where(F.col("Code_diag").isNotNull())
        .select(F.col("Code_diag").alias("code_diag"), F.col("Diagnostic").alias("diagnostic"))
        .distinct()
        .withColumn("categorie_diagnostic", code_prefix("code_diag", 3))
    )


def diagnosis_labels(dim_diagnostic: DataFrame) -> DataFrame:
    """One label per code: the greatest when a code has several."""
    return dim_diagnostic.groupBy("code_diag").agg(F.max("diagnostic").alias("diagnostic"))


def diagnosis_codes(dim_diagnostic: DataFrame) -> DataFrame:
    """The distinct codes of the diagnosis dimension."""
    return dim_diagnostic.select("code_diag").distinct()


def dim_professional(staff: DataFrame, registry: DataFrame, specialites: DataFrame) -> DataFrame:
    """Merge the operational staff table with the folded public registry.

    A full outer match on the id: each field takes the operational value unless
    NULL, else the registry's.  The specialty label comes from the code list
    for the operational specialty code, else from the registry.  A person with
    k registry rows gives k matches; the distinct rows with an id are kept.
    """
    o = staff.join(specialites, "Code_specialite", "left").select(
        F.col("Identifiant").alias("o_id"), F.col("Nom").alias("o_nom"),
        F.col("Prenom").alias("o_prenom"), F.col("Civilite").alias("o_civilite"),
        F.col("Profession").alias("o_profession"), F.col("Specialite").alias("o_specialite"),
        F.col("Code_specialite").alias("o_code"),
        F.col("Categorie_professionnelle").alias("o_categorie"),
    )
    r = registry.select(
        F.col("identifiant").alias("r_id"), F.col("nom").alias("r_nom"),
        F.col("prenom").alias("r_prenom"), F.col("civilite").alias("r_civilite"),
        F.col("profession").alias("r_profession"), F.col("specialite").alias("r_specialite"),
        F.col("categorie_professionnelle").alias("r_categorie"),
    )
    merged = o.join(r, o["o_id"] == r["r_id"], "full")
    return (
        merged.select(
            F.coalesce("o_id", "r_id").alias("identifiant"),
            F.coalesce("o_nom", "r_nom").alias("nom"),
            F.coalesce("o_prenom", "r_prenom").alias("prenom"),
            F.coalesce("o_civilite", "r_civilite").alias("civilite"),
            F.coalesce("o_profession", "r_profession").alias("profession"),
            F.coalesce("o_specialite", "r_specialite").alias("specialite"),
            F.col("o_code").alias("code_specialite"),
            F.coalesce("o_categorie", "r_categorie").alias("categorie_professionnelle"),
        )
        .where(F.col("identifiant").isNotNull())
        .distinct()
    )


def dim_facility(etablissement_sante: DataFrame) -> DataFrame:
    """Distinct facility sites with an id, renamed; the type is not carried."""
    return (
        etablissement_sante.where(F.col("identifiant_organisation").isNotNull())
        .select(
            "identifiant_organisation",
            F.col("raison_sociale_site").alias("raison_sociale"),
            "adresse", "commune", "code_postal", "pays",
            F.col("finess_etablissement_juridique").alias("finess"),
        )
        .distinct()
    )


def dim_insurer(mutuelle: DataFrame) -> DataFrame:
    """Distinct insurers with an id: ``id_mut``, ``nom``, ``adresse``."""
    return (
        mutuelle.where(F.col("Id_mut").isNotNull())
        .select(F.col("Id_mut").cast("long").alias("id_mut"), F.col("Nom").alias("nom"),
                F.col("Adresse").alias("adresse"))
        .distinct()
    )


def dim_location(patient: DataFrame, etablissement_sante: DataFrame, registry: DataFrame) -> DataFrame:
    """Places from patient towns, facility towns and registry communes.

    Candidates are (code, place, commune, country); ``code_lieu`` therefore mixes
    postal codes and commune names.  One row per code, each other column
    being independently the greatest non-NULL candidate value.  One union and
    one aggregation (combined map-side), whatever the number of candidates.
    """
    from_patients = patient.where(F.col("Code_postal").isNotNull() & F.col("Ville").isNotNull()).select(
        F.col("Code_postal").alias("code_lieu"), F.col("Ville").alias("lieu"),
        F.col("Ville").alias("commune"), F.col("Pays").alias("pays"),
    )
    from_sites = etablissement_sante.where(
        F.col("code_postal").isNotNull() & F.col("commune").isNotNull()
    ).select(
        F.col("code_postal").alias("code_lieu"), F.col("commune").alias("lieu"),
        F.col("commune").alias("commune"), F.col("pays").alias("pays"),
    )
    from_registry = registry.where(F.col("commune").isNotNull()).select(
        F.col("commune").alias("code_lieu"), F.col("commune").alias("lieu"),
        F.col("commune").alias("commune"), F.lit("FR").alias("pays"),
    )
    candidates = from_patients.unionByName(from_sites).unionByName(from_registry)
    return greatest_per_key(candidates, "code_lieu", "lieu", "commune", "pays")
