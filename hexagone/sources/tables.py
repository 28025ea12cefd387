"""The source tables of the warehouse, read from one folder."""

from pyspark.sql import DataFrame, SparkSession

# Operational snapshots copied from the hospital group's database.
OPERATIONAL_TABLES = [
    "patient",
    "consultation",
    "prescription",
    "adher",
    "professionnel_de_sante",
    "specialites",
    "diagnostic",
]

# Files received from public or partner feeds.
FILE_FEEDS = [
    "hospitalisation",
    "deces",
    "etablissement_sante",
    "professionnel_sante",
    "recueil",
]

SOURCE_TABLES = OPERATIONAL_TABLES + FILE_FEEDS

# Registers and feeds that only single builds read.
OTHER_TABLES = [
    "mutuelle",
    "lexique",
    "activite_professionnel_sante",
]


class SourceTables:
    """Lazy access to the source tables stored under one folder.

    ``layout`` names the path of a table; by default ``<folder>/<name>.parquet``.
    Reading is lazy: nothing is scanned until a report runs, and Catalyst
    prunes columns and pushes filters into each scan.
    """

    def __init__(self, spark: SparkSession, folder: str, layout: str = "{folder}/{name}.parquet",
                 fmt: str = "parquet"):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.layout = layout
        self.fmt = fmt

    def path(self, name: str) -> str:
        return self.layout.format(folder=self.folder, name=name)

    def table(self, name: str) -> DataFrame:
        return self.spark.read.format(self.fmt).load(self.path(name))

    def __getattr__(self, name: str) -> DataFrame:
        if name in SOURCE_TABLES + OTHER_TABLES:
            return self.table(name)
        raise AttributeError(name)
