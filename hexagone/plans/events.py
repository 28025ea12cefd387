"""The four event builds and the health-event fact.

Each build turns one source into rows of the 16-column fact.  Ids of stays,
deaths and survey rows are gapless from a per-type base, numbered in a
deterministic order so a rebuild reproduces them.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexagone.functions import (
    CALENDAR_DAYS,
    CALENDAR_START,
    calendar_id,
    duration_minutes,
    normalize_name,
    parse_int,
    parse_iso_date,
    repair_year_date,
)
from hexagone.operators import child_count, deal_out, gapless_ids, lookup

# Column names and types of the fact, in order.
FACT_SCHEMA = [
    ("id_evenement", "bigint"),
    ("type_evenement", "string"),
    ("id_temps", "int"),
    ("id_patient", "bigint"),
    ("code_diag", "string"),
    ("id_professionnel", "string"),
    ("id_etablissement", "string"),
    ("id_mutuelle", "bigint"),
    ("code_lieu", "string"),
    ("nombre_consultation", "int"),
    ("nombre_hospitalisation", "int"),
    ("nombre_deces", "int"),
    ("duree_hospitalisation_jours", "int"),
    ("score_satisfaction", "decimal(5,2)"),
    ("nombre_prescriptions", "int"),
    ("duree_consultation_minutes", "int"),
]
FACT_COLUMNS = [name for name, _ in FACT_SCHEMA]

CONSULTATION = "CONSULTATION"
HOSPITALISATION = "HOSPITALISATION"
DECES = "DECES"
SATISFACTION = "SATISFACTION"
EVENT_TYPES = [CONSULTATION, HOSPITALISATION, DECES, SATISFACTION]

# First id of each numbered event type (ids start at base + 1).
ID_BASE = {HOSPITALISATION: 2_000_000_000, DECES: 3_000_000_000, SATISFACTION: 4_000_000_000}

_COUNTERS = [
    "nombre_consultation", "nombre_hospitalisation", "nombre_deces",
    "duree_hospitalisation_jours", "nombre_prescriptions", "duree_consultation_minutes",
]


def conform(df: DataFrame, event_type: str, carry=(), **values) -> DataFrame:
    """Project ``df`` onto the fact's 16 columns, and those in ``carry`` after them.

    ``values`` gives an expression per fact column; counters default to 0 and
    keys and the score to NULL, all cast to the fact's types.
    """
    cols = []
    for name, dtype in FACT_SCHEMA:
        if name == "type_evenement":
            expr = F.lit(event_type)
        elif name in values:
            expr = values[name]
            expr = F.col(expr) if isinstance(expr, str) else expr
        elif name in _COUNTERS:
            expr = F.lit(0)
        else:
            expr = F.lit(None)
        cols.append(expr.cast(dtype).alias(name))
    return df.select(*cols, *carry)


def consultation_events(consultations: DataFrame, prescription: DataFrame, patients: DataFrame,
                        start=CALENDAR_START, days: int = CALENDAR_DAYS, carry=()) -> DataFrame:
    """One event per current consultation.

    Adds the calendar id of its date, the patient's postal code as place, its
    number of prescription lines (0 when none) and its length in minutes.
    The prescription count is aggregated before the join, on the same key the
    current-version step already shuffled on.  ``carry`` names columns of the
    consultations to keep beside the event's own.
    """
    with_rx = child_count(consultations, prescription.select("Num_consultation"),
                          "Num_consultation", "_rx")
    places = patients.select(F.col("id_patient").alias("Id_patient"), F.col("code_postal").alias("_place"))
    joined = lookup(with_rx, places, "Id_patient", "Num_consultation")
    return conform(
        joined, CONSULTATION, carry,
        id_evenement="Num_consultation",
        id_temps=calendar_id("Date", start, days),
        id_patient="Id_patient",
        code_diag="Code_diag",
        id_professionnel="Id_prof_sante",
        id_mutuelle="Id_mut",
        code_lieu="_place",
        nombre_consultation=F.lit(1),
        nombre_prescriptions="_rx",
        duree_consultation_minutes=duration_minutes("Heure_debut", "Heure_fin"),
    )


def readable_stays(hospitalisation: DataFrame) -> DataFrame:
    """One row per stay (copies removed) with a valid ``yyyy-MM-dd`` admission date."""
    return (
        hospitalisation.distinct()
        .select("*", parse_iso_date("date_entree").alias("_date"))
        .where(F.col("_date").isNotNull())
    )


def _numbered(rows: DataFrame, order, event_type: str, numbered: bool) -> DataFrame:
    """Rows with gapless ids in ``_id``, or a NULL ``_id`` when ids are not needed.

    Ids follow ``order``, a total order, so a rerun gives the same ids however
    the rows are partitioned.

    Reports never read the event id, so the lazily built fact they use skips
    the numbering; the stored fact and the event builds always number.
    """
    if not numbered:
        return rows.select("*", F.lit(None).cast("long").alias("_id"))
    return gapless_ids(rows, order, ID_BASE[event_type], "_id")


def _insured_patients(patients: DataFrame, adher: DataFrame) -> DataFrame:
    """One row per patient and distinct insurer, ``_mut`` being NULL for a patient without one."""
    memberships = adher.select("Id_patient", F.col("Id_mut").alias("_mut")).distinct()
    known = patients.select(F.col("id_patient").alias("Id_patient"), "code_postal", F.col("id_patient").alias("_known"))
    return known.join(deal_out(memberships, "Id_patient"), "Id_patient", "left")


def hospitalisation_events(hospitalisation: DataFrame, patients: DataFrame, adher: DataFrame,
                           start=CALENDAR_START, days: int = CALENDAR_DAYS, numbered: bool = True) -> DataFrame:
    """One event per readable stay and distinct insurer of its known patient.

    A stay whose patient is unknown or has no insurer gives one row with a
    NULL insurer.  Length of stay is the trimmed text read as an integer.
    Ids are gapless from 2,000,000,001 and follow stay id, then insurer, the
    remaining columns breaking ties.
    """
    stays = readable_stays(hospitalisation)
    known = _insured_patients(patients, adher)
    rows = lookup(stays, known, "Id_patient", "Id_hospitalisation")
    rows = rows.select(
        "Id_hospitalisation", "_known", "Code_diagnostic", "_date", "code_postal", "_mut",
        parse_int("Jour_Hospitalisation").alias("_days"),
    )
    order = ["Id_hospitalisation", "_mut", "_date", "Code_diagnostic", "_known", "code_postal", "_days"]
    rows = _numbered(rows, order, HOSPITALISATION, numbered)
    return conform(
        rows, HOSPITALISATION,
        id_evenement="_id",
        id_temps=calendar_id("_date", start, days),
        id_patient="_known",
        code_diag="Code_diagnostic",
        id_mutuelle="_mut",
        code_lieu="code_postal",
        nombre_hospitalisation=F.lit(1),
        duree_hospitalisation_jours="_days",
    )


def dated_deaths(deces: DataFrame) -> DataFrame:
    """Distinct register lines whose death date can be repaired, with ``_date``."""
    return (
        deces.distinct()
        .select("*", repair_year_date("date_deces").alias("_date"))
        .where(F.col("_date").isNotNull())
    )


def _identity_keys(df: DataFrame, nom: str, prenom: str, birth) -> DataFrame:
    return df.select(
        "*", normalize_name(nom).alias("_k_nom"), normalize_name(prenom).alias("_k_prenom"), birth.alias("_k_birth")
    )


_KEYS = ["_k_nom", "_k_prenom", "_k_birth"]


def link_deaths(deaths: DataFrame, patients: DataFrame, keep_unmatched: bool) -> DataFrame:
    """Pair death-register lines with patients of the same identity.

    Identity is the trimmed, upper-cased surname and first name plus the
    birth date read as ``yyyy-MM-dd``.  NULL or unreadable values never match.
    Lines with an incomplete identity bypass the join, so they never pile up
    in the one task that would receive every NULL key.  Adds ``id_patient``.
    """
    d = _identity_keys(deaths, "nom", "prenom", parse_iso_date("date_naissance"))
    p = _identity_keys(patients, "nom", "prenom", F.col("date_naissance")).select(
        *_KEYS, F.col("id_patient")
    ).where(F.col("_k_nom").isNotNull() & F.col("_k_prenom").isNotNull() & F.col("_k_birth").isNotNull())
    complete = F.col("_k_nom").isNotNull() & F.col("_k_prenom").isNotNull() & F.col("_k_birth").isNotNull()
    if not keep_unmatched:
        return d.where(complete).join(p, _KEYS, "inner").select(*deaths.columns, "id_patient")
    keyed = d.where(complete).join(p, _KEYS, "left")
    unkeyed = d.where(~complete).select("*", F.lit(None).cast("bigint").alias("id_patient"))
    out = deaths.columns + ["id_patient"]
    return keyed.select(*out).unionByName(unkeyed.select(*out))


def death_events(deces: DataFrame, patients: DataFrame, locations: DataFrame,
                 start=CALENDAR_START, days: int = CALENDAR_DAYS, numbered: bool = True) -> DataFrame:
    """One event per dated death and matching patient (or one unlinked row).

    The place is the place of death when the place dimension knows it.  Ids
    are gapless from 3,000,000,001 ordered by death date, surname and first
    name as written, the remaining columns breaking ties.
    """
    linked = link_deaths(dated_deaths(deces), patients, keep_unmatched=True)
    codes = locations.select(F.col("code_lieu").alias("code_lieu_deces"), F.col("code_lieu").alias("_place"))
    placed = lookup(linked, codes, "code_lieu_deces", "nom")
    order = ["_date", "nom", "prenom", "date_naissance", "date_deces", "code_lieu_deces", "sexe", "id_patient"]
    rows = _numbered(placed, order, DECES, numbered)
    return conform(
        rows, DECES,
        id_evenement="_id",
        id_temps=calendar_id("_date", start, days),
        id_patient="id_patient",
        code_lieu="_place",
        nombre_deces=F.lit(1),
    )


def satisfaction_events(survey_clean: DataFrame, numbered: bool = True) -> DataFrame:
    """One event per distinct cleaned survey row with an overall score.

    The score is rounded half away from zero to 2 decimals; the event has no
    date, place or other key.  Ids are gapless from 4,000,000,001 and follow
    the survey's columns from first to last.
    """
    rows = survey_clean.distinct().where(F.col("score_all_rea_ajust").isNotNull())
    rows = _numbered(rows, rows.columns, SATISFACTION, numbered)
    return conform(
        rows, SATISFACTION,
        id_evenement="_id",
        score_satisfaction=F.round("score_all_rea_ajust", 2).try_cast("decimal(5,2)"),
    )
