"""Types of feeds whose columns nobody declared, found from all their values.

Sampling would miss the one postal code with a leading zero that makes a
column text, so every value is tested, all columns in one aggregation.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hexagone.functions import parse_iso_date
from hexagone.sources.lake import Lake

# Numbers without a leading zero, which would be lost in a number column.
WHOLE_NUMBER = r"^-?(0|[1-9][0-9]*)\z"
NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?\z"

TYPES = {
    "bigint": lambda text: text.rlike(WHOLE_NUMBER) & text.try_cast("bigint").isNotNull(),
    "double": lambda text: text.rlike(NUMBER),
    "date": lambda text: parse_iso_date(text).isNotNull(),
}
"""Which values fit a type, the narrowest type first; text takes whatever fits none."""


def _filled(name: str) -> Column:
    """A text column with empty text as NULL."""
    return F.nullif(F.col(f"`{name}`").cast("string"), F.lit(""))


SMALL_TYPES = {"int": lambda text: text.rlike(WHOLE_NUMBER) & text.try_cast("int").isNotNull(), **TYPES}
"""The same for readers that want small numbers in four bytes."""


def found_types(feed: DataFrame, keep_text=(), types=TYPES) -> list[tuple[str, str, int]]:
    """Each column's name, the first type that all its values fit, and how many values it has.

    Columns without values, and those in ``keep_text``, are text.
    """
    counts = []
    for i, name in enumerate(feed.columns):
        text = _filled(name)
        counts.append(F.count(text).alias(f"filled_{i}"))
        counts += [F.count_if(text.isNotNull() & ~fits(text)).alias(f"{kind}_{i}") for kind, fits in types.items()]
    found = feed.agg(*counts).first()
    columns = []
    for i, name in enumerate(feed.columns):
        candidates = [] if name in keep_text or not found[f"filled_{i}"] else types
        kind = next((kind for kind in candidates if not found[f"{kind}_{i}"]), "string")
        columns.append((name, kind, found[f"filled_{i}"]))
    return columns


def typed(feed: DataFrame, types: list[tuple[str, str, int]]) -> DataFrame:
    """The feed's rows with its columns in the types found; empty text is NULL."""
    return feed.select(*(_filled(name).cast(kind).alias(name) for name, kind, _ in types))


def read_csv_inferred(spark: SparkSession, path: str, sep: str = ",", keep_text=()) -> DataFrame:
    """Read a CSV file with a header line, in the types that all its values fit.

    Codes such as ``01000`` stay text by themselves; ``keep_text`` names further
    columns to keep as they are written.
    """
    feed = spark.read.option("header", True).option("sep", sep).csv(path)
    return typed(feed, found_types(feed, keep_text, SMALL_TYPES))


def land_undeclared(spark: SparkSession, name: str, feed: DataFrame, lake: Lake) -> DataFrame:
    """Store a text feed as table ``name`` in the types found, replacing the previous one.

    Returns ``position, column_name, column_type, filled_values`` of each column.
    """
    types = found_types(feed)
    run = lake.new_run()
    lake.publish(run, {name: lake.write_version(name, typed(feed, types), run)})
    rows = [(i + 1, *column) for i, column in enumerate(types)]
    return spark.createDataFrame(rows, "position int, column_name string, column_type string, filled_values bigint")
