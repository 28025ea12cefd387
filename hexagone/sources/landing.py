"""Landing of sources into the lake: snapshots and file feeds."""

import json
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hexagone.sources.files import FEED_SCHEMAS, charset_enabled, read_feed
from hexagone.sources.lake import Lake


SUMMARY_TABLE = "snapshot_summary"
SUMMARY_SCHEMA = "table_name string, status string, row_count bigint, sample_rows array<string>, error string"


@dataclass
class LoadReport:
    """Per-table outcome of a load, a few sample rows for the log, and why tables failed."""

    rows: list = field(default_factory=list)
    samples: dict = field(default_factory=dict)
    errors: dict = field(default_factory=dict)

    def to_frame(self, spark: SparkSession, schema: str) -> DataFrame:
        return spark.createDataFrame(self.rows, schema)


def _copy(lake: Lake, name: str, df: DataFrame, run: str):
    """Write ``df`` as a new version, counting rows as they are written."""
    return lake.write_counted(name, df, run)


def snapshot_tables(spark: SparkSession, read_table, tables, lake: Lake, sample_rows: int = 5) -> LoadReport:
    """Copy each table in full into the lake and publish the copies together.

    ``read_table(name)`` returns the source DataFrame (a JDBC read, for
    instance); rows stream from executors straight to storage and never pass
    through the driver.  A table that cannot be read or written is reported
    as ``failed`` with a NULL count and the others are still copied.  The
    copies replace the previous ones only through the final publish, so a
    stopped run leaves the previous snapshot readable and a rerun makes a
    fresh, complete copy.  The report itself, sample rows as JSON included, is
    stored beside the copies as table ``snapshot_summary``.
    """
    run = lake.new_run()
    report, published = LoadReport(), {}
    for name in tables:
        try:
            path, n = _copy(lake, name, read_table(name), run)
        except Exception as exc:
            report.errors[name.lower()] = str(exc).strip() or type(exc).__name__
            report.rows.append((name.lower(), "failed", None))
            continue
        published[name.lower()] = path
        report.rows.append((name.lower(), "success", n))
        sample = spark.read.parquet(path).limit(sample_rows)
        report.samples[name.lower()] = [
            json.loads(r["j"]) for r in sample.select(F.to_json(F.struct("*")).alias("j")).collect()
        ]
    summary = [(name, status, n, [json.dumps(row, ensure_ascii=False) for row in report.samples.get(name, [])],
                report.errors.get(name)) for name, status, n in report.rows]
    published[SUMMARY_TABLE] = lake.write_version(
        SUMMARY_TABLE, spark.createDataFrame(summary, SUMMARY_SCHEMA).coalesce(1), run)
    lake.publish(run, published)
    return report


def land_feeds(spark: SparkSession, feed_paths: dict, lake: Lake, fmt: str = "parquet",
               register_views: bool = True, **csv_options) -> LoadReport:
    """Read each file feed with its declared schema, land it and name a view.

    Returns one row per feed: source, rows read and column count.
    """
    run = lake.new_run()
    report, published = LoadReport(), {}
    for name, path in feed_paths.items():
        with charset_enabled(spark, csv_options.get("encoding", "UTF-8")):
            df = read_feed(spark, path, name, fmt, **csv_options)
            landed, n = _copy(lake, name, df, run)
        published[name] = landed
        report.rows.append((name, n, len(FEED_SCHEMAS[name].fields)))
    lake.publish(run, published)
    if register_views:
        for name, path in published.items():
            spark.read.parquet(path).createOrReplaceTempView(name)
    return report
