"""Rules that hold across loads: new files are seen, nothing is capped, times ignore the session zone."""

from __future__ import annotations

import os

from helpers import rows, zone_of
from pyspark.sql import functions as F

from dosetrail.functions.parse import parse_datetime, start_of_hour
from dosetrail.operators.graph import connected_components
from dosetrail.plans.ingest import LoadTargets, write_quality_reports
from dosetrail.plans.zone import LogZone

HEADER = ";n;d;x;t;m;u;"


def _log(*numbers: int) -> str:
    return "\n".join([HEADER, *(f";{n};01.01.2024 00:00:00;1;Fault;text;u;" for n in numbers)])


def test_files_that_land_later_are_seen_in_the_same_session(spark, tmp_path):
    folder = str(tmp_path)
    for files in ({"d/Line0001/BALogFile.txt": _log(1)}, {"d/Line0002/BALogFile.txt": _log(2, 3)}):
        zone = zone_of(spark, files)
        zone.lines.write.mode("append").parquet(f"{folder}/log_lines.parquet")
        zone.files.write.mode("append").parquet(f"{folder}/landing_files.parquet")
        count = LogZone.from_tables(spark, folder).malfunction_table().count()
    assert count == 3
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()


def test_reports_are_written_for_run_ids_with_underscores(spark, tmp_path):
    zone = zone_of(spark, {"d/Line0001/BALogFile.txt": HEADER + "\n;;;;;;;"})
    write_quality_reports(zone, LoadTargets.under(str(tmp_path)), "2024_01")
    assert os.listdir(tmp_path / "reports/malfunction/run_id=2024_01")


def test_long_chains_become_one_component(spark):
    edges = spark.range(300).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    edges = edges.unionByName(spark.createDataFrame([(900, 900), (None, 7)], "src long, dst long"))
    found = dict(rows(connected_components(edges)))
    assert found == {**dict.fromkeys(range(301), 0), 900: 900}


def test_times_ignore_the_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        times = spark.createDataFrame([("31.03.2024 02:30:15",), ("31.03.2024 02:30:60",)], "t string")
        got = times.select(start_of_hour(parse_datetime("t")).cast("string").alias("h")).collect()
        assert [r["h"] for r in got] == ["2024-03-31 02:00:00", None]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
