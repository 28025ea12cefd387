"""Cleaning of the file feeds that arrive partly in full-width characters."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexagone.functions import fold_fullwidth, parse_double, parse_int

# The six care criteria of the satisfaction survey, in column order.
SURVEY_CRITERIA = ["accueil", "PECinf", "PECmed", "chambre", "repas", "sortie"]

SURVEY_TEXT_COLUMNS = [
    "finess", "rs_finess", "finess_geo", "rs_finess_geo", "region", "participation", "Depot",
]

REGISTRY_COLUMNS = [
    "identifiant", "civilite", "categorie_professionnelle", "nom", "prenom", "commune",
    "profession", "specialite", "type_identifiant", "etablissement_id",
]


def survey_columns():
    """Column order of the survey: identity and text, overall score, then criteria."""
    cols = SURVEY_TEXT_COLUMNS + ["nb_rep_score_all_rea_ajust", "score_all_rea_ajust", "classement", "evolution"]
    for c in SURVEY_CRITERIA:
        cols += [f"nb_rep_score_{c}_rea_ajust", f"score_{c}_rea_ajust"]
    return cols + ["date_evaluation"]


def clean_survey(raw: DataFrame) -> DataFrame:
    """Fold the survey's full-width text and parse its counts and scores.

    One output row per input row.  Text columns fold digits, Latin letters and
    '－'; ``classement`` folds digits and A to J only; respondent counts are
    read as integers (decimals round half away from zero) and scores as
    doubles, NULL when empty or unreadable (a decimal comma included).
    """
    out = []
    for c in survey_columns():
        if c.startswith("nb_rep_"):
            out.append(parse_int(fold_fullwidth(c, "number")).alias(c))
        elif c.startswith("score_"):
            out.append(parse_double(fold_fullwidth(c, "number")).alias(c))
        elif c == "classement":
            out.append(fold_fullwidth(c, "grade").alias(c))
        elif c == "date_evaluation":
            out.append(F.col(c))
        else:
            out.append(fold_fullwidth(c, "text").alias(c))
    return raw.select(*out)


def clean_staff_registry(raw: DataFrame) -> DataFrame:
    """Fold the public staff registry to ASCII so its ids and names join.

    ``identifiant`` folds digits only; the other columns fold digits, Latin
    letters and '－'.  Rows, order and everything else are unchanged.
    """
    return raw.select(
        *[
            fold_fullwidth(c, "digits" if c == "identifiant" else "text").alias(c)
            for c in REGISTRY_COLUMNS
        ]
    )


def clean_lexicon(raw: DataFrame) -> DataFrame:
    """Fold the survey's data dictionary (column ``name`` and ``label``)."""
    return raw.select(
        fold_fullwidth("name", "name").alias("name"),
        fold_fullwidth("label", "name").alias("label"),
    )


def labelled_scores(survey_clean: DataFrame, lexicon_clean: DataFrame) -> DataFrame:
    """One row per survey line and score, with the label that the data dictionary gives the score's column.

    Of several labels for a column the smallest is taken, so a repeated dictionary line
    never adds rows.  Lines that are equal once cleaned count once; scores that are
    missing keep their row.
    """
    scores = F.array(*(F.struct(
        F.lit(c).alias("critere"), F.lit(f"score_{c}_rea_ajust").alias("name"), F.col(f"score_{c}_rea_ajust").alias("score"),
        F.col(f"nb_rep_score_{c}_rea_ajust").alias("reponses")) for c in ["all", *SURVEY_CRITERIA]))
    long = survey_clean.distinct().select("finess_geo", "region", "date_evaluation", F.explode(scores).alias("s")).select(
        "finess_geo", "region", "date_evaluation", "s.*")
    labels = lexicon_clean.groupBy("name").agg(F.min("label").alias("libelle"))
    return long.join(labels, "name", "left").select(
        "finess_geo", "region", "date_evaluation", "critere", "libelle", "score", "reponses")
