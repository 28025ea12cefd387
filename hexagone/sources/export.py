"""Export and description of tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# JSON writing options: keep NULL fields and write timestamps to the microsecond.
JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def rows_to_json(df: DataFrame, key: str | None = None) -> DataFrame:
    """Each row as a JSON object of all its columns, NULLs written as null.

    Dates are ISO ``yyyy-MM-dd`` and timestamps ISO local date-times to the
    microsecond; floating NaN is written as null.  Keeps ``key`` beside the
    JSON text when given.
    """
    cleaned = [
        F.nanvl(F.col(f.name), F.lit(None)).alias(f.name) if f.dataType.typeName() in ("double", "float")
        else F.col(f.name)
        for f in df.schema.fields
    ]
    body = F.to_json(F.struct(*cleaned), JSON_OPTIONS).alias("json")
    return df.select(F.col(key), body) if key else df.select(body)


def profile_tables(spark: SparkSession, read_table, names) -> DataFrame:
    """Per table: row count, column count, first three column names, or the error.

    A table that cannot be read still gives a row, with its error message;
    the others are profiled.  Tables are counted one by one, so a damaged data
    file is that table's error alone; nothing but counts reaches the driver.
    """
    schema = "table_name string, row_count bigint, column_count int, first_columns string, error string"
    rows = []
    for name in names:
        try:
            df = read_table(name)
            cols = df.columns
            row = (name, df.count(), len(cols), ", ".join(cols[:3]), None)
        except Exception as exc:
            row = (name, None, None, None, str(exc).strip() or type(exc).__name__)
        rows.append(row)
    return spark.createDataFrame(rows, schema)
