"""Analyses of outcomes, deliveries and published tables on small made-up logs, with expected rows."""

from __future__ import annotations

import hashlib
import hmac
from datetime import date, datetime

import pytest
from helpers import rows, zone_of

from dosetrail.plans import deliveries, ingest, outcomes, publish
from dosetrail.plans.sinks import read_delimited
from test_values import CHANGES, DAY, FAULTS, FILES, PROGRAMS, L, at

SHORT = "Program number;a;b;c;d;Seam number;a;b;c;d;e;f;g;\n10;5;5;OK;01.01.2024 00:00:30;1;OK;2;"
BA = "2024-01-0{}/Line0001/BALogFile.txt"


@pytest.fixture(scope="module")
def zone(spark):
    return zone_of(spark, FILES)


def test_control_chart(spark, zone):
    # Deviations 0, -0.5, -0.5 and 0: mean -0.25, sample standard deviation sqrt(1/12).
    reach = [3 * (1 / 12) ** 0.5 / n**0.5 for n in (3, 1)]
    want = [(L, "1", at(0), 3, -1 / 3, -0.25 - reach[0], -0.25 + reach[0], False),
            (L, "1", at(2), 1, 0.0, -0.25 - reach[1], -0.25 + reach[1], False)]
    for got, expected in zip(rows(outcomes.doser_volume_control_chart(zone)), want, strict=True):
        assert got[:4] == expected[:4] and got[4:] == pytest.approx(expected[4:])
    lone = zone_of(spark, {"2024-01-01/Line0001/MasterPrgLog1.txt": "\n".join(PROGRAMS.split("\n")[:2])})
    assert rows(outcomes.doser_volume_control_chart(lone)) == [(L, "1", at(0), 1, 0.0, None, None, False)]
    head = PROGRAMS.split("\n")[0]
    steady = [f"10;5;5;OK;{DAY} 00:{m:02}:00;1;OK;2;2;9;8;1;2;" for m in range(30)]
    off = f"10;5;5;OK;{DAY} 01:00:00;1;OK;2;4;9;8;1;2;"
    drift = zone_of(spark, {"2024-01-01/Line0001/MasterPrgLog1.txt": "\n".join([head, *steady, off])})
    assert [r[7] for r in rows(outcomes.doser_volume_control_chart(drift))] == [False, True]


def test_reject_rate_by_setting(zone):
    # The run at 00:00:30 and the one at 00:10 meet the value '3' set at midnight, the last one '4'.
    assert rows(outcomes.nok_rate_by_setting(zone)) == [("Pump", "P", "3", 1, 2, 1, 0.5), ("Pump", "P", "4", 1, 1, 1, 1.0)]


def test_reject_rate_after_faults(spark):
    faults = FAULTS + f"\n;6;{DAY} 01:50:00;1;Fault;C  detail: x;u1;\n;7;{DAY} 01:49:59;1;Fault;D;u1;\n;8;{DAY} 02:00:01;1;Fault;E;u1;"
    zone = zone_of(spark, FILES | {"2024-01-01/Line0001/BALogFile.txt": faults})
    assert rows(outcomes.nok_rate_after_faults(zone)) == [
        ("a", 2, 1, 0.5, 0.75), ("b", 1, 1, 1.0, 1.5), ("c", 1, 1, 1.0, 1.5),
    ]


def test_missing_deliveries(spark):
    files = {BA.format(2): FAULTS, BA.format(3): None, BA.format(5): ";n;d;x;t;m;u;", "2024-01-01/notes.txt": "x",
             "2024-01-01/Line0002/notes.txt": "x", "2024-01-04/Line0001/notes.txt": "x", BA.format(6): FAULTS}
    log = (L, "malfunction", None)
    got = deliveries.missing_log_deliveries(zone_of(spark, files)).orderBy("date_name").collect()
    assert [tuple(r) for r in got] == [
        (*log, f"2024-01-0{d}", status, "2024-01-02") for d, status in ((3, "empty"), (4, "missing"), (5, "no_rows"))
    ]


def test_strict_load_refuses_whole_files(spark, tmp_path):
    bad, empty = "2024-01-01/Line0001/MasterPrgLog2.txt", "2024-01-01/Line0002/BALogFile.txt"
    files = FILES | {bad: PROGRAMS + "\n" + SHORT.split("\n")[1], empty: None}
    for path, text in files.items():
        file = tmp_path / "landing" / path
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_text(text or "")
    with pytest.raises(ValueError, match="MasterPrgLog2"):
        deliveries.strict_file_load(zone_of(spark, files), ingest.LoadTargets.under(str(tmp_path / "no")), 1, "fail")
    assert not (tmp_path / "no").exists()
    targets = ingest.LoadTargets.under(str(tmp_path / "out"))
    got = {r["path"]: tuple(r)[2:] for r in deliveries.strict_file_load(
        zone_of(spark, files), targets, 1, landing_root=str(tmp_path / "landing")).collect()}
    assert got[bad] == ("refused", 0, 1, "short_block", 5)
    assert got[empty] == ("empty", 0, 0, None, None)
    assert got["2024-01-01/Line0001/MasterPrgLog1.txt"] == ("loaded", 4, 0, None, None)
    assert read_delimited(spark, targets.table("production")).count() == 4
    assert (tmp_path / "landing" / bad).exists()
    assert not (tmp_path / "landing/2024-01-01/Line0001/MasterPrgLog1.txt").exists()


def test_double_count_repair(spark, tmp_path):
    again = "2024-01-02/Line0001/BALogFile.txt.resend"
    zone = zone_of(spark, FILES | {again: FAULTS, "2024-01-02/Line0002/BALogFile.txt": FAULTS})
    t, first, changes = datetime(2024, 1, 2), BA.format(1), "2024-01-01/Line0001/DosKonfigLog.txt"
    runs = [(first, 1, t), (first, 1, t), (first, 2, t), (first, 3, None), (again, 2, t), (changes, 1, t),
            ("2024-01-02/Line0002/BALogFile.txt", 1, t)]
    journal = spark.createDataFrame([(p, r, t, c) for p, r, c in runs],
                                    "path string, run_id long, started_at timestamp_ntz, committed_at timestamp_ntz")
    targets = ingest.LoadTargets.under(str(tmp_path))
    for _ in range(2):
        assert rows(deliveries.double_count_repair(zone, journal, targets, 1)) == [
            (first, 6, 2, None, 6), (again, 6, 1, first, 6),
        ]
        assert read_delimited(spark, targets.table("malfunction")).count() == 12
        assert read_delimited(spark, targets.table("configuration")).count() == 4


def test_published_days_are_replaced_whole(spark, zone, tmp_path):
    out, d = str(tmp_path), date(2024, 1, 1)
    first = rows(publish.analytics_tables_by_day(zone, out, 1).where("day is not null"))
    assert first == [("configuration", d, L, 3, at(0), at(1)), ("malfunction", d, L, 5, at(0), at(0, 20, 1)),
                     ("production", d, L, 4, at(0, 0, 30), at(2))]
    undated = publish.analytics_tables_by_day(zone, out, 2).where("day is null").orderBy("table").collect()
    assert [tuple(r) for r in undated] == [("configuration", None, L, 1, None, None), ("malfunction", None, L, 1, None, None)]
    other = {"2024-01-02/Line0002/DosKonfigLog.txt": CHANGES.replace(DAY, "02.01.2024").replace(";4;;1;Pump;P;4;9;u3;;", "")}
    later = publish.analytics_tables_by_day(zone_of(spark, FILES | other), out, 3).where("table = 'configuration'")
    assert later.count() == 3
    day_one = {"2024-01-01/Line0003/DosKonfigLog.txt": CHANGES}
    last = publish.analytics_tables_by_day(zone_of(spark, day_one), out, 4).where("table = 'configuration' and day is not null")
    assert sorted((r["day"], r["line_number"]) for r in last.collect()) == [(d, "0003"), (date(2024, 1, 2), "0002")]


def test_pseudonyms(zone, tmp_path):
    def export(key: str, run: int):
        return publish.pseudonymised_operator_export(zone, key, str(tmp_path), run).collect()

    got = export("k", 1)
    secret = hashlib.sha256(b"k").digest()
    names = {hmac.new(secret, u.encode(), "sha256").hexdigest(): u for u in ("u1", "u2", "u3")}
    assert len(got) == 10 and {names.get(r["operator"]) for r in got} == {"u1", "u2", "u3", None}
    assert all(r["fields"][6 if r["table"] == "malfunction" else 8] == "" for r in got)
    assert sorted(map(str, export("k", 2))) == sorted(map(str, got))
    assert not {r["operator"] for r in export("other", 3) if r["operator"]} & set(names)
