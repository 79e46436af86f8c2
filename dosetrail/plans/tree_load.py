"""Load a landing tree of real files and move its finished date folders to the archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dosetrail.plans.archive import move_folders
from dosetrail.plans.ingest import LoadTargets, ingest_zone, loaded_files
from dosetrail.plans.storage import materialize
from dosetrail.plans.zone import LogZone
from dosetrail.sources.landing import read_landing_lines
from dosetrail.sources.tree import list_landing_tree


def load_and_archive_tree(spark: SparkSession, landing_root: str, targets: LoadTargets, run_id: str | int) -> DataFrame:
    """Load every log below ``landing_root``, then archive its date folders; returns the archive's files.

    One row per archived file: path, size_bytes, the status and table rows of its load, or 'skipped' and 0
    for files that are no logs. A date folder moves whole, with all that lies in it, once everything is
    written; one to which files were added since the listing stays for the next run. Files that an earlier run
    loaded but did not get to archive are moved without being loaded again.
    """
    listed = materialize(list_landing_tree(spark, landing_root), "listing")
    todo = listed.join(loaded_files(spark, targets).select("path"), "path", "left_anti")
    if not todo.isEmpty():
        lines = read_landing_lines(spark, landing_root, hidden=todo)
        ingest_zone(LogZone(lines, materialize(todo, "files-to-load")), targets, run_id)
    dated = listed.where(F.contains("path", F.lit("/")))
    folders = dated.groupBy(F.substring_index("path", "/", 1).alias("path")).agg(
        F.count("*").alias("files"), F.sum("size_bytes").alias("size_bytes")
    )
    move_folders(folders, landing_root, targets.archive).agg(F.count_if("moved")).collect()
    loads = loaded_files(spark, targets)
    return list_landing_tree(spark, targets.archive).join(loads, "path", "left").select(
        "path", "size_bytes", F.coalesce("status", F.lit("skipped")).alias("status"), F.coalesce("rows", F.lit(0)).alias("rows")
    )
