"""Real landing trees: complete listings, loads with archiving, and line tables stored by file."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from dosetrail.plans import ingest, quality
from dosetrail.plans.table_lines import table_lines
from dosetrail.plans.tree_load import load_and_archive_tree
from dosetrail.plans.zone import LogZone
from dosetrail.sources import line_table
from dosetrail.sources.line_table import store_lines
from helpers import rows
from test_fixtures import TREE

LOG = TREE["2017-01-01/Line0001/BALogFile.txt"]
FILES = TREE | {
    "2017-01-01/Line0001/_BALogFile.txt": LOG,
    "2017-01-01/Line0002/.hidden": "x\n",
    "2017-01-02/Line0002/BALogFile.txt": None,
    "2017-01-02/_old/BALogFile a+b%20.txt": LOG,
    "2017-01-02/BALogFile.txt": LOG,
    "2017-01-02/Line0002/deep/er/notes.txt": "",
}


@pytest.fixture
def tree(tmp_path):
    for path, text in FILES.items():
        (tmp_path / "landing" / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "landing" / path).write_bytes((text or "").encode())
    return tmp_path / "landing"


def _contents(root) -> dict[str, bytes]:
    return {str(p.relative_to(root)): p.read_bytes() for p in root.rglob("*") if p.is_file()}


def test_tree_load_moves_date_folders_and_accounts_for_every_file(spark, tree, tmp_path):
    landed = _contents(tree)
    targets = ingest.LoadTargets.under(str(tmp_path / "out"))
    first = {r["path"]: r for r in load_and_archive_tree(spark, str(tree), targets, 1).collect()}
    assert set(first) == set(landed) and not any(tree.iterdir())
    assert _contents(tmp_path / "out" / "archive") == landed
    assert all(first[p]["size_bytes"] == len(content) for p, content in landed.items())
    assert first["2017-01-02/Line0002/BALogFile.txt"]["status"] == "empty"
    assert first["2017-01-02/_old/BALogFile a+b%20.txt"]["status"] == "malformed"
    assert first["2017-01-01/Line0001/_BALogFile.txt"]["rows"] == first["2017-01-01/Line0001/BALogFile.txt"]["rows"] == 5
    assert {first[p]["status"] for p in ("2017-01-02/BALogFile.txt", "2017-01-01/Line0002/.hidden")} == {"skipped"}
    again = {r["path"]: r for r in load_and_archive_tree(spark, str(tree), targets, 2).collect()}
    assert again == first and _contents(tmp_path / "out" / "archive") == landed

    # A late log of an archived day joins that day's folder; one that the archive holds already stays.
    for name in ("BALogFile.txt.1", "BALogFile.txt"):
        (tree / "2017-01-01/Line0001").mkdir(parents=True, exist_ok=True)
        (tree / "2017-01-01/Line0001" / name).write_text(LOG)
    late = {r["path"]: r for r in load_and_archive_tree(spark, str(tree), targets, 3).collect()}
    assert late.pop("2017-01-01/Line0001/BALogFile.txt.1")["rows"] == 5 and late == first
    assert list(_contents(tree)) == ["2017-01-01/Line0001/BALogFile.txt"]


def test_one_pass_gives_all_tables_and_counts(spark, odd, tmp_path):
    zone = LogZone.from_tables(spark, odd)
    targets = ingest.LoadTargets.under(str(tmp_path))
    unusual = ingest.write_tables(zone, targets, 1)
    written = Counter((r["output"], r["value"]) for r in table_lines(zone).collect())
    for kind in ingest.KINDS:
        want = Counter(";".join(r) for r in ingest.table_rows(zone, kind).collect())
        assert Counter({value: n for (output, value), n in written.items() if output == kind}) == want
    assert 0 < unusual.lines.count() < zone.lines.count() / 2
    assert rows(ingest.loaded_summary(zone, unusual)) == rows(quality.file_summary(zone).select(*quality.SUMMARY_COLUMNS))
    assert rows(quality.report_lines(unusual, "1")) == rows(quality.report_lines(zone, "1"))
    assert rows(quality.malformed_record_quarantine(unusual)) == rows(quality.malformed_record_quarantine(zone))


def test_rerun_without_rows_leaves_none(spark, tmp_path):
    targets = ingest.LoadTargets.under(str(tmp_path))
    from helpers import zone_of

    for files in (TREE, {"2017-01-01/Line0001/BALogFile.txt": None}):
        ingest.ingest_zone(zone_of(spark, files), targets, 1)
    assert [spark.read.text(targets.table(kind)).count() for kind in ingest.KINDS] == [0, 0, 0]


def test_stored_lines_stay_where_they_are(spark, odd, monkeypatch):
    """Layouts too large to be sent to every task move to the lines, also for files of many slices."""
    monkeypatch.setattr(line_table, "SLICE_LINES", 50)
    plain = LogZone.from_tables(spark, odd)
    table = "lines_by_file_test"
    store_lines(plain.lines, table, buckets=16)
    try:
        zone = LogZone.from_stored_lines(spark, table, plain.files, max_broadcast_bytes=0)
        assert not zone.layouts_are_small and zone.lines.agg(F.max("slice")).first()[0] > 3
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
        plan = zone.seam_table()._jdf.queryExecution().executedPlan().toString()
        # The layouts are the only side of the join that is moved.
        assert plan.count("SortMergeJoin") == plan.count("Bucketed: true") == plan.count("Exchange") == 1
        moved = plan[plan.index("Exchange") :]
        assert "layouts-" in moved and "Bucketed: true" not in moved
        for kind in ingest.KINDS:
            assert rows(ingest.table_rows(zone, kind)) == rows(ingest.table_rows(plain, kind))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.sql(f"DROP TABLE {table}")


def test_listing_order_of_parts_is_kept_in_reports(spark, tmp_path):
    from helpers import zone_of

    targets = ingest.LoadTargets.under(str(tmp_path))
    zone = zone_of(spark, TREE)
    got = ingest.write_quality_reports(zone, targets, "2024_01")
    assert rows(got) == rows(quality.report_lines(zone, "2024_01").drop("kind"))
    assert os.path.isdir(f"{targets.seam_reports}/run_id=2024_01")
