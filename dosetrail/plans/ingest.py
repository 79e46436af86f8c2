"""Loads: a whole landing zone in one run, a restart after a stopped run, table export,
report folders and archiving of consumed files.

A load plans one set of Spark jobs for all files at once and reads the lines once: the rows of all three
tables are written in that pass, with the few unusual lines beside them. Quarantine, report folders and the
per-file summary need only those (``dosetrail.plans.table_lines``).
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from dosetrail.operators.routing import CONFIGURATION, MALFUNCTION, PRODUCTION
from dosetrail.plans import quality
from dosetrail.plans.archive import archive_paths, move_files
from dosetrail.plans.sinks import (
    read_delimited,
    read_partials,
    run_folder,
    unsorted_writes,
    write_delimited,
    write_rejects,
    write_reports,
)
from dosetrail.plans.storage import broadcast_if_small, materialize
from dosetrail.plans.table_lines import UNUSUAL, table_lines, unusual_zone, usual_line_rows
from dosetrail.plans.zone import TABLE_COLUMNS, LogZone

KINDS = (MALFUNCTION, CONFIGURATION, PRODUCTION)


@dataclass(frozen=True)
class LoadTargets:
    """Output folders of a load. Each gets one ``run_id=<id>`` subfolder per run.

    The tables lie side by side below ``tables``, so that one pass can write them all.
    """

    tables: str
    malfunction_reports: str
    config_reports: str
    seam_reports: str
    quarantine: str
    summary: str
    archive: str

    @classmethod
    def under(cls, root: str) -> "LoadTargets":
        r = root.rstrip("/")
        return cls(
            f"{r}/tables", f"{r}/reports/malfunction", f"{r}/reports/configuration", f"{r}/reports/production",
            f"{r}/quarantine", f"{r}/summary", f"{r}/archive",
        )

    def table(self, kind: str) -> str:
        return f"{self.tables}/output={kind}"

    def reports(self, kind: str) -> str:
        return {MALFUNCTION: self.malfunction_reports, CONFIGURATION: self.config_reports, PRODUCTION: self.seam_reports}[kind]


def table_rows(zone: LogZone, kind: str) -> DataFrame:
    return {
        MALFUNCTION: zone.malfunction_table,
        CONFIGURATION: zone.config_change_table,
        PRODUCTION: zone.seam_table,
    }[kind]()


def load_table(zone: LogZone, kind: str, targets: LoadTargets, run_id: str | int) -> DataFrame:
    """Append the rows of one table as a run of its own and return them as written.

    Malformed files of this kind go to a folder of their own beside the quarantine, with path and reason.
    """
    rejects = quality.malformed_files(zone).where(F.col("kind") == kind).select("path", "reason")
    write_rejects(rejects, f"{targets.quarantine}_{kind}", run_id)
    path = write_delimited(table_rows(zone, kind), targets.table(kind), run_id)
    cells = [F.get("fields", i).alias(c) for i, c in enumerate(TABLE_COLUMNS[kind])]
    return read_delimited(zone.spark, path).select(*cells)


def write_tables(zone: LogZone, targets: LoadTargets, run_id: str | int) -> LogZone:
    """Write the rows of all three tables in one pass; returns the zone of the lines that call for a closer look."""
    outputs = (*KINDS, UNUSUAL)
    written = Observation()
    lines = table_lines(zone).observe(written, *[F.count_if(F.col("output") == o).alias(o) for o in outputs])
    by_run = lines.withColumn("run_id", F.lit(str(run_id))).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    with unsorted_writes(zone.spark, len(outputs)):
        by_run.option("lineSep", "\n").partitionBy("output", "run_id").text(targets.tables)
    for output in outputs:
        if not written.get[output]:  # an earlier attempt of this run may have left rows
            nothing = zone.spark.createDataFrame([], "value string")
            nothing.write.mode("overwrite").text(run_folder(targets.table(output), run_id))
    unusual = zone.spark.read.option("lineSep", "\n").text(run_folder(targets.table(UNUSUAL), run_id))
    return unusual_zone(zone, unusual)


def loaded_summary(zone: LogZone, unusual: LogZone) -> DataFrame:
    """``quality.file_summary`` of ``zone``, worked out from its unusual lines."""
    usual = F.when(F.col("status") == "loaded", F.coalesce("usual", F.lit(0))).otherwise(0)
    summary = quality.file_summary(unusual).join(usual_line_rows(zone, unusual), "path", "left")
    return summary.withColumn("rows", F.col("rows") + usual).select(*quality.SUMMARY_COLUMNS)


def save_quality_reports(zone: LogZone, targets: LoadTargets, run_id: str | int) -> None:
    """Write the three report sets."""
    lines = materialize(quality.report_lines(zone, str(run_id)), "report-lines")
    for kind in KINDS:
        write_reports(lines.where(F.col("kind") == kind).drop("kind"), targets.reports(kind), run_id)


def write_quality_reports(zone: LogZone, targets: LoadTargets, run_id: str | int) -> DataFrame:
    """Write the three report sets and return them as read back (report_name, section, value)."""
    save_quality_reports(zone, targets, run_id)
    found = [quality.read_report_lines(zone.spark, run_folder(targets.reports(kind), run_id), kind) for kind in KINDS]
    return reduce(DataFrame.unionByName, found)


def ingest_zone(zone: LogZone, targets: LoadTargets, run_id: str | int, landing_root: str | None = None) -> DataFrame:
    """Load every routed file of ``zone``: tables, reports, quarantine; return the summary.

    Re-running with the same ``run_id`` overwrites that run's folders, so table rows of a file
    are written exactly once per run. When the files lie in a tree at ``landing_root``, all routed ones
    are moved to the archive once everything is written.
    """
    unusual = write_tables(zone, targets, run_id)
    save_quality_reports(unusual, targets, run_id)
    write_rejects(quality.malformed_record_quarantine(unusual), targets.quarantine, run_id)
    # The summary is written last: a file listed in it has been loaded completely.
    path = run_folder(targets.summary, run_id)
    loaded_summary(zone, unusual).write.mode("overwrite").parquet(path)
    done = zone.spark.read.parquet(path)
    if landing_root is not None:
        move_files(archive_paths(done, targets.archive), landing_root).agg(F.count_if("moved")).collect()
    return done


def loaded_files(spark: SparkSession, targets: LoadTargets) -> DataFrame:
    """(path, status, rows) of every file that a finished run loaded."""
    runs = read_partials(spark, targets.summary, "path string, status string, rows long")
    return runs.groupBy("path").agg(F.max(F.struct("status", "rows")).alias("load")).select("path", "load.*")


def ingest_landing_zone(
    spark: SparkSession, lines: DataFrame, files: DataFrame, targets: LoadTargets, run_id: str | int
) -> DataFrame:
    return ingest_zone(LogZone(lines, files), targets, run_id)


def committed_paths(journal: DataFrame) -> DataFrame:
    """Paths with at least one committed journal row (duplicates change nothing)."""
    return journal.where(F.col("committed_at").isNotNull()).select("path").distinct()


def ingest_restart_after_stop(
    spark: SparkSession,
    lines: DataFrame,
    files: DataFrame,
    journal: DataFrame,
    targets: LoadTargets,
    journal_out: str,
    run_id: int,
) -> DataFrame:
    """Load only files that no earlier run committed and record them as committed."""
    done = broadcast_if_small(committed_paths(journal))
    todo_files = files.join(done, "path", "left_anti")
    todo_lines = lines.join(done, "path", "left_anti")
    started = _utc_now()
    summary = ingest_zone(LogZone(todo_lines, todo_files), targets, run_id)
    (
        summary.select(
            "path",
            F.lit(run_id).cast("long").alias("run_id"),
            started.alias("started_at"),
            _utc_now().alias("committed_at"),
        )
        .write.mode("overwrite")
        .parquet(f"{journal_out.rstrip('/')}/run_id={run_id}")
    )
    return summary


def _utc_now() -> Column:
    """The present moment as a UTC wall-clock literal, whatever the session's time zone."""
    return F.lit(datetime.now(UTC).strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def export_tables(zone: LogZone, targets: LoadTargets, run_id: str | int) -> DataFrame:
    """Write the three tables and read them back as (table, fields)."""
    write_tables(zone, targets, run_id)
    tables = [(kind, read_delimited(zone.spark, run_folder(targets.table(kind), run_id))) for kind in KINDS]
    return reduce(DataFrame.unionByName, [rows.select(F.lit(kind).alias("table"), "fields") for kind, rows in tables])
