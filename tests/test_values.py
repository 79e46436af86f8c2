"""Every analysis on a small hand-made landing zone, with the expected rows written out.

The logs are made up. They hold repeated records, ties in time, an unreadable time and empty cells.
"""

from __future__ import annotations

import os
import random
from datetime import date, datetime

import pytest
from helpers import rows, zone_of
from pyspark.sql import Window
from pyspark.sql import functions as F

from dosetrail.operators.sessions import BEFORE, SLICE, with_largest_so_far, with_lookback
from dosetrail.plans import ingest, production, typed
from dosetrail.plans.sinks import read_delimited

DAY = "01.01.2024"
FAULTS = f"""\
;n;d;x;t;m;u;
;1;{DAY} 00:00:00;1;Fault;A;u1;
;2;{DAY} 00:05:00;1; fault ;a;u2;
;3;{DAY} 00:20:01;1;Warning;a;;
;4;{DAY} 00:08:00;1;Fault;B;u1;
;4;{DAY} 00:08:00;1;Fault;B;u1;
;5;soon;2;Info;x;u1;"""
CHANGES = f"""\
;n;d;x;p;q;o;w;u;c;
;1;{DAY} 00:00:00;1;Pump;P;1;2;u1;;
;2;{DAY} 00:00:00;1;Pump;P;2,0;3;u1;;
;3;{DAY} 01:00:00;1;Pump;P;5;4;u3;;
;4;;1;Pump;P;4;9;u3;;"""
PROGRAMS = f"""\
Program number;a;b;c;d;Seam number;a;b;c;d;e;f;g;
10;5;5;OK;{DAY} 00:00:30;1;OK;2;2;90;80;10;12;
10;5;4;NOK;{DAY} 00:10:00;1;NOK;2;1;90;95;10;9;
10;5;4;NOK;{DAY} 00:10:00;1;NOK;2;1;90;95;10;9;
11;4;4;NOK;{DAY} 02:00:00;2;OK;4;4;90;90;10;10;"""
FILES = {
    "2024-01-01/Line0001/BALogFile.txt": FAULTS,
    "2024-01-01/Line0001/DosKonfigLog.txt": CHANGES,
    "2024-01-01/Line0001/MasterPrgLog1.txt": PROGRAMS,
}
L, D = "0001", date(2024, 1, 1)
P = (L, "1", "Pump", "P")


def at(hour: int, minute: int = 0, second: int = 0) -> datetime:
    return datetime(2024, 1, 1, hour, minute, second)


R1, R2, R3 = (L, "1", 10, at(0, 0, 30)), (L, "1", 10, at(0, 10)), (L, "1", 11, at(2))


@pytest.fixture(scope="module")
def zone(spark):
    return zone_of(spark, FILES)


def _rounded(found: list[tuple]) -> list[tuple]:
    return [tuple(round(x, 9) if isinstance(x, float) else x for x in r) for r in found]


def test_worst_lines(zone):
    assert rows(production.worst_lines_per_day(zone, min_runs=3)) == [(D, 1, L, 3, 2, pytest.approx(2 / 3))]
    assert rows(production.worst_lines_per_day(zone)) == []


def test_typed_events(zone):
    got = {r["message_number"]: r for r in typed.typed_malfunction_events(zone).collect()}
    assert (got[2]["message_type"], got[3]["user_name"], got[5]["event_time"]) == ("fault", None, None)


def test_load_archives_its_files(spark, tmp_path):
    for path, text in FILES.items():
        file = tmp_path / "landing" / path
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_text(text)
    targets = ingest.LoadTargets.under(str(tmp_path / "out"))
    summary = ingest.ingest_zone(zone_of(spark, FILES), targets, 1, landing_root=str(tmp_path / "landing"))
    assert {r["path"] for r in summary.collect()} == set(FILES)
    for path in FILES:
        assert os.path.exists(os.path.join(targets.archive, path)) and not (tmp_path / "landing" / path).exists()


def test_table_load_appends_runs_and_rejects_malformed_files(spark, tmp_path):
    files = FILES | {"2024-01-01/Line0001/BALogFile2.txt": ";a;b;\n;1;2;"}
    targets = ingest.LoadTargets.under(str(tmp_path))
    for run in (1, 2, 2):
        got = ingest.load_table(zone_of(spark, files), "malfunction", targets, run)
    assert rows(got) == rows(zone_of(spark, files).malfunction_table())
    assert read_delimited(spark, targets.table("malfunction")).count() == 2 * got.count()
    rejects = spark.read.parquet(f"{targets.quarantine}_malfunction/run_id=2")
    assert rows(rejects) == [("2024-01-01/Line0001/BALogFile2.txt", "width")]


def test_slices_give_the_same_as_windows_over_whole_keys(spark):
    rng = random.Random(5)
    data = [("hot" if i % 4 else rng.choice("abc"), rng.randrange(10**6), i, rng.choice([None, i % 97])) for i in range(800)]
    df = spark.createDataFrame([*data, (None, 1, 900, 5), (None, None, 901, 6)], "k string, t long, id long, v long")
    for descending in (False, True):
        up = [F.desc(c) if descending else F.asc(c) for c in ("t", "id")]
        seen = with_lookback(df, ["k"], ["t", "id"], 19, descending, slices=60)
        assert seen.where(BEFORE).count() > 500
        frames = [Window.partitionBy(*keys).orderBy(*up).rowsBetween(-19, 0) for keys in (["k"], ["k", SLICE])]
        whole, sliced = (F.array_join(F.collect_list("id").over(w), " ").alias("ids") for w in frames)
        assert sorted(r["ids"] for r in seen.select(BEFORE, sliced).where(~F.col(BEFORE)).collect()) == sorted(
            r["ids"] for r in df.select(whole).collect()
        )
    so_far = F.max("v").over(Window.partitionBy("k").orderBy("t", "id").rowsBetween(Window.unboundedPreceding, 0))
    got = with_largest_so_far(df, ["k"], ["t", "id"], "v", "top", slices=60).select("id", "top")
    assert {tuple(r) for r in got.collect()} == {tuple(r) for r in df.select("id", so_far).collect()}
