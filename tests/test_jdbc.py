"""Snapshots over JDBC, against an in-memory embedded database (no server)."""

import os
import uuid

from hexagone.sources.jdbc import jdbc_reader
from hexagone.sources.lake import Lake
from hexagone.sources.landing import snapshot_tables
from hexagone.sources.tables import SourceTables


def test_snapshot_copies_every_row_and_reports_failures(spark, small_dir, scratch):
    url = f"jdbc:derby:memory:snap{uuid.uuid4().hex[:8]};create=true"
    source = SourceTables(spark, small_dir)
    for name in ("patient", "adher"):
        source.table(name).write.jdbc(url, f"APP.{name}", mode="overwrite",
                                      properties={"driver": "org.apache.derby.jdbc.EmbeddedDriver"})
    read = jdbc_reader(spark, url, {"driver": "org.apache.derby.jdbc.EmbeddedDriver"},
                       partitioning={"patient": ("Id_patient", 1000000, 1002000, 4)}, schema="APP")
    lake = Lake(spark, os.path.join(scratch, "lake"))
    report = snapshot_tables(spark, read, ["patient", "adher", "no_such_table"], lake)
    assert report.rows == [
        ("patient", "success", source.patient.count()),
        ("adher", "success", source.adher.count()),
        ("no_such_table", "failed", None),
    ]
    assert len(report.samples["patient"]) == 5
    copied = lake.table("patient")
    assert copied.count() == source.patient.count()
    assert sorted(map(str, copied.select("Id_patient", "Ville").collect())) == sorted(
        map(str, source.patient.select("Id_patient", "Ville").collect()))
    # A rerun replaces the copy instead of appending to it.
    snapshot_tables(spark, read, ["adher"], lake)
    assert lake.table("adher").count() == source.adher.count()
