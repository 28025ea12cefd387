"""Consultation events kept up to date from new extracts, without a full rebuild.

The stored events lie in key buckets, so an extract costs what it touches.  Beside
the fact's columns each event keeps the version and date of its consultation,
and the extracts that brought it first and last; from these the changes that an
extract made can be reported at any time.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexagone.functions import CALENDAR_DAYS, CALENDAR_START
from hexagone.operators import latest_version
from hexagone.plans.events import FACT_COLUMNS, consultation_events
from hexagone.sources.buckets import BUCKETS, DEALT, touched_buckets
from hexagone.sources.lake import Lake

EVENTS_TABLE = "evenements_consultation"


def _newest(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Per event the newest version, a stored one before its copy, with the extract that brought it first.

    Both sides come dealt to buckets, and are merged where they lie.
    """
    rows = fresh.withColumn("_fresh", F.lit(1)).unionByName(stored.withColumn("_fresh", F.lit(0)))
    keys = ["id_evenement", *DEALT]
    kept = [c for c in fresh.columns if c not in (*keys, "premier_lot")]
    newest = rows.repartition(*DEALT).groupBy(*keys).agg(
        F.max_by(F.struct(*kept), F.struct("Date_maj", -F.col("_fresh"))).alias("row"),
        F.min_by("premier_lot", "_fresh").alias("premier_lot"))
    return newest.select(*keys, "row.*", "premier_lot").select(*fresh.columns)


def apply_extract(lake: Lake, extract_name: str, extract: DataFrame, prescription: DataFrame, patients: DataFrame,
                  start=CALENDAR_START, days: int = CALENDAR_DAYS, buckets: int = BUCKETS) -> None:
    """Bring the stored events up to date from consultation rows, new, corrected or resent.

    Events of consultations that the extract doesn't hold stay as they are, files
    included, unless they share a bucket with one that it holds.  All changes
    become visible together, so a stopped run leaves the events as they were and can be
    repeated; an extract applied again changes nothing.  The extract is read twice, so it
    must give the same rows each time, as stored files do.
    """
    current = latest_version(extract, "Num_consultation", "Date_maj")
    events = consultation_events(current, prescription, patients, start, days, carry=["Date", "Date_maj"])
    named = events.withColumns({"premier_lot": F.lit(extract_name), "dernier_lot": F.lit(extract_name)})
    run = lake.new_run()
    # Each consultation gives one event, so its numbers tell the buckets before any event is built.
    numbers = extract.select(F.col("Num_consultation").cast("long").alias("id_evenement"))
    touched = touched_buckets(lake, EVENTS_TABLE, numbers, "id_evenement", buckets)
    stored = touched.stored()
    if stored is None:
        paths = touched.write(named, run)
    else:
        paths = touched.write_dealt(_newest(touched.deal(stored), touched.deal(named)), run)
    lake.publish(run, {EVENTS_TABLE: paths})


def stored_events(lake: Lake) -> DataFrame:
    """The consultation events as of the last extract applied, in the fact's columns."""
    return lake.table(EVENTS_TABLE).select(*FACT_COLUMNS)


def changes_by_year(lake: Lake, extract_name: str) -> DataFrame:
    """Per year of consultation: events that an extract added, corrected, and left alone.

    Holds for the extract applied last.  Consultations without a date form the NULL year.
    """
    added = F.col("premier_lot") == extract_name
    corrected = ~added & (F.col("dernier_lot") == extract_name)
    return lake.table(EVENTS_TABLE).groupBy(F.year("Date").alias("annee")).agg(
        F.count_if(added).alias("nouvelles"), F.count_if(corrected).alias("corrigees"),
        F.count_if(~added & ~corrected).alias("inchangees"))
