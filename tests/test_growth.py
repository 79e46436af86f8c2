"""What a task has to hold does not grow with the tables, and logs are read no more often than needed."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import pytest
from helpers import zone_of
from pyspark.sql import functions as F

from dosetrail.operators.sessions import SLICE, with_lookback
from dosetrail.plans import storage
from dosetrail.plans.sinks import unsorted_writes, write_reports
from dosetrail.plans.table_lines import table_lines
from dosetrail.plans.zone import LogZone
from dosetrail.sources.tables import landing_files
from dosetrail.streaming.reports import daily_records
from test_values import DAY

HEAD = "Program number;a;b;c;d;Seam number;a;b;c;d;e;f;g;"


def _runs(spark, n: int) -> LogZone:
    lines = [f"{i};5;5;OK;{DAY} 00:00:{i % 60:02d};1;{'NOK' if i % 3 else 'OK'};5;{5 + i % 7};90;80;10;;" for i in range(n)]
    return zone_of(spark, {"2024-01-01/Line0001/MasterPrgLog1.txt": "\n".join([HEAD, *lines])})


def test_slices_stay_small_in_a_large_table(spark, monkeypatch):
    monkeypatch.setattr(storage, "ROWS_PER_TASK", 10)
    rows = spark.range(1000).select(F.lit("a").alias("k"), F.col("id").alias("t"))
    sizes = with_lookback(rows, ["k"], ["t"], 1).groupBy(SLICE).count().agg(F.max("count"), F.count("*")).first()
    assert sizes[0] <= 40 and sizes[1] >= 50


def test_daily_records_are_dealt_by_the_number_of_lines(spark, monkeypatch):
    zone = _runs(spark, 100)
    monkeypatch.setattr(storage, "ROWS_PER_TASK", 2)
    assert daily_records(zone).rdd.getNumPartitions() >= 50


def test_unsorted_writes_last_only_as_long_as_the_write(spark):
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    with pytest.raises(ValueError), unsorted_writes(spark, 4):
        assert spark.conf.get(name) == "4"
        raise ValueError
    assert spark.conf.get(name) == before


def test_a_seam_carries_its_own_cells_only(spark):
    seams = _runs(spark, 2).seam_blocks()
    assert "cells" not in seams.columns
    assert [len(r["seam"]) for r in seams.collect()] == [8, 8]


def test_short_reports_are_written_by_several_tasks(spark, tmp_path):
    lines = spark.range(40).select(F.concat(F.lit("r"), "id").alias("report_name"), F.lit(0).alias("section"), F.lit("x").alias("value"))
    written = Path(write_reports(lines, str(tmp_path), "1"))
    files = [file.name.split("-")[1] for file in written.glob("report_name=*/part-*")]
    assert len(files) == 40 and len(set(files)) > 4


def test_counts_of_blank_and_cut_programs(spark):
    head = HEAD + "Program number;a;b;c;d;Seam number;a;b;c;d;e;f;g;"
    whole, no_seam, no_program = "1;5;5;OK;t;1;OK;5;5;9;8;1;1;", "1;5;5;OK;t;" + ";" * 8, ";" * 13
    lines = [whole + whole, whole + no_seam, no_program + whole, whole + "1;5;5;OK;t;1;OK;", whole]
    zone = zone_of(spark, {"2024-01-01/Line0001/MasterPrgLog1.txt": "\n".join([head, *lines])})
    counts = zone.program_file_counts().first()
    assert counts.asDict() == {
        "path": "2024-01-01/Line0001/MasterPrgLog1.txt", "lines": 5, "rows": 6, "blank_seams": 1, "empty_programs": 2, "short_records": 1
    }
    assert Counter(r["output"] for r in table_lines(zone).collect()) == {"production": 6, "unusual": 4}
