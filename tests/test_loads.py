"""Loads write each run once, sinks round-trip exactly, archiving is idempotent."""

from __future__ import annotations

import os
import tempfile
from collections import Counter
from datetime import datetime

from pyspark.sql import functions as F

from dosetrail.plans import ingest, quality
from dosetrail.plans.archive import archive_consumed_files
from dosetrail.plans.sinks import read_delimited
from dosetrail.plans.zone import LogZone
from dosetrail.sources import tables
from helpers import zone_of
from test_fixtures import TREE


def _targets() -> ingest.LoadTargets:
    return ingest.LoadTargets.under(tempfile.mkdtemp(prefix="dosetrail-load-"))


def test_export_round_trip(spark, odd):
    zone = LogZone.from_tables(spark, odd)
    got = ingest.export_tables(zone, _targets(), "7")
    for kind in ("malfunction", "configuration", "production"):
        src = ingest.table_rows(LogZone.from_tables(spark, odd), kind)
        want = Counter(tuple(r) for r in src.collect())
        back = Counter(tuple(r.fields) for r in got.where(F.col("table") == kind).collect())
        assert back == want


def test_rerun_replaces_run(spark):
    targets = _targets()
    for _ in range(2):
        summary = ingest.ingest_zone(zone_of(spark, TREE), targets, "5")
    back = read_delimited(spark, targets.table("malfunction")).count()
    assert back == 5
    by_path = {r.path: r for r in summary.collect()}
    assert by_path["2017-01-01/Line0001/MasterPrgLog3.txt"].empty_programs == 4
    assert by_path["2017-01-01/Line0001/BALogFile.txt"].blank_blocks == 2


def test_report_folders_keep_total_last(spark):
    targets = _targets()
    ingest.write_quality_reports(zone_of(spark, TREE), targets, "9")
    folder = os.path.join(targets.seam_reports, "run_id=9")
    names = [d for d in os.listdir(folder) if d.startswith("report_name=")]
    assert names == ["report_name=2017-01-01_Line0001_MasterPrgLog3.txt_seamLog9"]
    parts = [f for f in os.listdir(os.path.join(folder, names[0])) if f.startswith("part-")]
    text = "".join(open(os.path.join(folder, names[0], p)).read() for p in sorted(parts))
    lines = text.rstrip("\n").split("\n")
    assert lines[-1] == "Number of Empty Programs:\t4"
    assert all(line.startswith("Program Details:::") for line in lines[:-1]) and len(lines) == 3


def test_restart_skips_committed(spark, sf001):
    journal = tables.load_journal(spark, sf001)
    root = tempfile.mkdtemp(prefix="dosetrail-restart-")
    summary = ingest.ingest_restart_after_stop(
        spark, tables.log_lines(spark, sf001), tables.landing_files(spark, sf001), journal,
        ingest.LoadTargets.under(root), f"{root}/journal", 2000,
    )
    done = {r.path for r in journal.where(F.col("committed_at").isNotNull()).collect()}
    loaded = {r.path for r in summary.collect()}
    assert loaded and not (loaded & done)
    recorded = {r.path for r in spark.read.parquet(f"{root}/journal").collect()}
    assert recorded == loaded


def test_archive_moves_once(spark):
    landing = tempfile.mkdtemp(prefix="dosetrail-landing-")
    archive = tempfile.mkdtemp(prefix="dosetrail-archive-")
    paths = ["2024-01-01/Line0001/BALogFile.txt", "2024-01-01/Line0001/DosKonfigLog.txt"]
    for p in paths:
        os.makedirs(os.path.dirname(os.path.join(landing, p)), exist_ok=True)
        with open(os.path.join(landing, p), "w") as f:
            f.write(";a;\n")
    t = datetime(2024, 1, 2)
    files = spark.createDataFrame([(p, 4, t) for p in paths], "path string, size_bytes bigint, modified_at timestamp_ntz")
    journal = spark.createDataFrame(
        [(paths[0], 3, t, t), (paths[0], 2, t, t), (paths[1], 1, t, None)],
        "path string, run_id bigint, started_at timestamp_ntz, committed_at timestamp_ntz",
    )
    first = archive_consumed_files(files, journal, archive, landing).collect()
    assert [(r.path, r.run_id) for r in first] == [(paths[0], 2)]
    assert os.path.exists(os.path.join(archive, paths[0]))
    assert not os.path.exists(os.path.join(landing, paths[0]))
    assert os.path.exists(os.path.join(landing, paths[1]))
    second = archive_consumed_files(files, journal, archive, landing).collect()
    assert [tuple(r) for r in second] == [tuple(r) for r in first]
    assert os.path.exists(os.path.join(archive, paths[0]))


def test_summary_counts_match_tables(spark, odd):
    zone = LogZone.from_tables(spark, odd)
    s = quality.file_summary(zone).groupBy("kind").agg(F.sum("rows").alias("rows")).collect()
    counts = {r.kind: r.rows for r in s}
    assert counts["malfunction"] == zone.malfunction_table().count()
    assert counts["configuration"] == zone.config_change_table().count()
    assert counts["production"] == zone.seam_table().count()
