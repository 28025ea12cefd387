"""File feeds: declared schemas, CSV readers and landing into the lake.

Schemas are declared, never inferred: inference reads ``01000`` as the
integer 1000 (moving it to another region) and costs an extra pass over the
data.  Codes and dates stay text; only id columns are integers.
"""

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from hexagone.plans.cleaning import REGISTRY_COLUMNS, survey_columns


def _strings(names, longs=()):
    return StructType([StructField(n, LongType() if n in longs else StringType()) for n in names])


# Declared schema of each file feed: column names in file order.
FEED_SCHEMAS = {
    "hospitalisation": _strings(
        ["Id_hospitalisation", "Id_patient", "Code_diagnostic", "date_entree", "Jour_Hospitalisation",
         "etablissement_id"],
        longs=("Id_hospitalisation", "Id_patient"),
    ),
    "deces": _strings(["nom", "prenom", "date_naissance", "date_deces", "code_lieu_deces", "sexe"]),
    "etablissement_sante": _strings(
        ["identifiant_organisation", "raison_sociale_site", "adresse", "commune", "code_postal", "pays",
         "finess_etablissement_juridique", "type_etablissement"]
    ),
    "professionnel_sante": _strings(REGISTRY_COLUMNS),
    "recueil": _strings(survey_columns()),
    "lexique": _strings(["name", "label"]),
}


# Charsets Spark reads without enabling the wider Java charset list.
STANDARD_CHARSETS = {"iso-8859-1", "us-ascii", "utf-16", "utf-16be", "utf-16le", "utf-32", "utf-8"}


@contextmanager
def charset_enabled(spark: SparkSession, encoding: str):
    """Allow a non-standard charset (such as windows-1252) for the enclosed reads.

    The setting is needed while the file is actually read, so wrap the action
    (the landing write), not just the ``read`` call.  The previous value is
    restored afterwards.
    """
    key = "spark.sql.legacy.javaCharsets"
    if encoding.lower() in STANDARD_CHARSETS:
        yield
        return
    previous = spark.conf.get(key, None)
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)


def read_csv_declared(spark: SparkSession, path: str, schema: StructType, sep: str = ";",
                      encoding: str = "UTF-8", header: bool = False) -> DataFrame:
    """Read CSV columns by position with a declared schema.

    ``sep`` may be a multi-character or full-width separator such as '；'.
    Leading and trailing spaces are kept, since padded names are data.
    Malformed lines keep their readable fields (PERMISSIVE mode) instead of
    failing the load.  A code page such as ``windows-1252`` must be read
    inside :func:`charset_enabled`.
    """
    return (
        spark.read.schema(schema)
        .option("sep", sep)
        .option("encoding", encoding)
        .option("header", header)
        .option("mode", "PERMISSIVE")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_feed(spark: SparkSession, path: str, name: str, fmt: str = "parquet", **csv_options) -> DataFrame:
    """Read one feed with its declared schema, from Parquet or CSV."""
    schema = FEED_SCHEMAS[name]
    if fmt == "csv":
        return read_csv_declared(spark, path, schema, **csv_options)
    df = spark.read.parquet(path)
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
