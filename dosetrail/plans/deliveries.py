"""Deliveries of logs over time: logs that stay away, logs refused whole, and rows loaded too often."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dosetrail.plans import quality
from dosetrail.plans.archive import archive_paths, move_files
from dosetrail.plans.ingest import LoadTargets, loaded_summary, write_tables
from dosetrail.plans.sinks import write_rejects
from dosetrail.plans.storage import materialize
from dosetrail.plans.zone import LogZone

LOG = ["line_number", "kind", "doser_number"]


def missing_log_deliveries(zone: LogZone) -> DataFrame:
    """Dates on which a log that had data before is missing, empty or without table rows.

    A log is what a line and doser write of one kind; its rotated and re-sent files count as one.
    """
    rows = quality.file_summary(zone).select("path", "rows")
    files = zone.routed.where("malformed_reason is null").join(rows, "path")
    delivered = materialize(files.groupBy(*LOG, "date_name").agg(
        F.count("*").alias("files"), F.count_if(~F.col("is_empty")).alias("filled"), F.sum("rows").alias("rows")
    ), "deliveries")
    # Date folders are few, one for each day of the zone.
    dates = sorted(r[0] for r in zone.manifest.select("date_name").distinct().collect())
    none = [F.lit(0).cast("long").alias(c) for c in ("files", "filled", "rows")]
    due = delivered.select(*LOG).distinct().select(*LOG, F.explode(F.lit(dates)).alias("date_name"), *none)
    daily = delivered.unionByName(due).groupBy(*LOG, "date_name").agg(*[F.sum(c).alias(c) for c in ("files", "filled", "rows")])
    before = Window.partitionBy(*LOG).orderBy("date_name").rowsBetween(Window.unboundedPreceding, -1)
    status = F.when(F.col("files") == 0, "missing").when(F.col("filled") == 0, "empty").otherwise("no_rows")
    return daily.withColumn("last_data", F.max(F.when(F.col("rows") > 0, F.col("date_name"))).over(before)).where(
        "rows = 0 and last_data is not null"
    ).select(*LOG, "date_name", status.alias("status"), "last_data")


def strict_file_load(
    zone: LogZone, targets: LoadTargets, run_id: str | int, on_malformed: str = "refuse", landing_root: str | None = None
) -> DataFrame:
    """Load each log whole or not at all; returns one row per routed file with what became of it.

    A log with any malformed record is refused: it adds no rows, its bad records go to the quarantine, and
    it stays in the landing tree. Loaded logs are archived when the tree's ``landing_root`` is given. With
    ``on_malformed='fail'`` any refused log ends the run before anything is written or moved; the error names all.
    """
    if on_malformed not in ("refuse", "fail"):
        raise ValueError(f"on_malformed must be 'refuse' or 'fail', not {on_malformed!r}")
    bad = materialize(quality.malformed_record_quarantine(zone), "bad-records")
    refused = bad.groupBy("path").agg(
        F.count("*").alias("bad_records"), F.min("reason").alias("reason"), F.min("line_no").alias("first_bad_line")
    )
    if on_malformed == "fail" and not bad.isEmpty():
        raise ValueError("malformed logs: " + ", ".join(r["path"] for r in refused.select("path").orderBy("path").toLocalIterator()))
    good = LogZone(zone.lines, zone.files.join(refused, "path", "left_anti"))
    unusual = write_tables(good, targets, run_id)
    write_rejects(bad, targets.quarantine, run_id)
    loaded = loaded_summary(good, unusual).select("path", "status", "rows")
    status = F.when(F.col("bad_records").isNotNull(), "refused").otherwise(F.col("status"))
    summary = materialize(zone.routed.select("path", "kind").join(loaded, "path", "left").join(refused, "path", "left").select(
        "path", "kind", status.alias("status"),
        F.coalesce("rows", F.lit(0)).alias("rows"), F.coalesce("bad_records", F.lit(0)).alias("bad_records"),
        "reason", "first_bad_line",
    ), "strict-load")
    if landing_root is not None:
        done = summary.where("status = 'loaded'")
        move_files(archive_paths(done, targets.archive), landing_root).agg(F.count_if("moved")).collect()
    return summary


def surplus_rows(zone: LogZone, journal: DataFrame) -> DataFrame:
    """Every committed file with its table rows, loads, kept copy and surplus rows.

    Copies are files with the same content, kind, line and doser. Of those, the committed one with the
    smallest path is kept; copy_of is null there.
    """
    loads = journal.where("committed_at is not null").groupBy("path").agg(F.count_distinct("run_id").alias("loads"))
    rows = quality.file_summary(zone).select("path", "rows")
    same = F.to_json(F.struct("lines", "h1", "h2", *LOG))
    content = quality.file_fingerprints(zone).join(zone.routing.select("path", *LOG), "path").select("path", same.alias("content"))
    files = materialize(loads.join(rows, "path").join(content, "path"), "committed-files")
    kept = files.groupBy("content").agg(F.min("path").alias("kept"))
    surplus = F.col("rows") * F.when(F.col("path") == F.col("kept"), F.col("loads") - 1).otherwise(F.col("loads"))
    return files.join(kept, "content").select(
        "path", "rows", "loads", F.expr("nullif(kept, path)").alias("copy_of"), surplus.alias("surplus_rows")
    )


def double_count_repair(zone: LogZone, journal: DataFrame, targets: LoadTargets, run_id: str | int) -> DataFrame:
    """Rebuild the tables with the rows of each committed log once; returns the files with surplus rows.

    The rebuilt tables come from the logs themselves, so a second repair leaves them the same.
    """
    found = materialize(surplus_rows(zone, journal), "surplus")
    once = found.where("copy_of is null")
    write_tables(LogZone(zone.lines, zone.files.join(once, "path", "left_semi")), targets, run_id)
    return found.where("surplus_rows > 0")
