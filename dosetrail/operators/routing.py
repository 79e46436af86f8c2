"""Landing-tree manifest and routing of files to log kinds.

The landing tree is ``<date folder>/<line folder>/<file name>``; only files exactly three levels
deep are logs. A file's kind comes from a case-sensitive marker anywhere in its path, the first
match winning, so a marker in a parent folder routes every file below it. The production line
number is characters 5-8 of the line folder, the doser number of a program log is its file name
from character 13 up to the first '.'.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Path markers of the three log kinds, in matching order, with the kind they route to.
KIND_MARKERS: tuple[tuple[str, str], ...] = (
    ("BALogFile", "malfunction"),
    ("DosKonfigLog", "configuration"),
    ("MasterPrgLog", "production"),
)

MALFUNCTION = "malfunction"
CONFIGURATION = "configuration"
PRODUCTION = "production"
FLAT_KINDS = (MALFUNCTION, CONFIGURATION)

# Block width each flat kind requires.
FLAT_WIDTH = {MALFUNCTION: 7, CONFIGURATION: 10}

# First character of the doser number in a program log's file name (1-based).
DOSER_START = 13


def path_parts(path: Column | str = "path") -> Column:
    p = F.col(path) if isinstance(path, str) else path
    return F.split(p, "/", -1)


def landing_manifest(files: DataFrame) -> DataFrame:
    """Files exactly three levels deep, with their date folder, line folder and file name."""
    parts = path_parts()
    return files.where(F.size(parts) == 3).select(
        "path",
        parts[0].alias("date_name"),
        parts[1].alias("folder_name"),
        parts[2].alias("file_name"),
        "size_bytes",
        "modified_at",
    )


def kind_of(path: Column | str = "path", markers=KIND_MARKERS) -> Column:
    """Log kind by the first marker the path contains, else null."""
    p = F.col(path) if isinstance(path, str) else path
    expr = None
    for marker, kind in markers:
        cond = p.contains(marker)
        expr = F.when(cond, F.lit(kind)) if expr is None else expr.when(cond, F.lit(kind))
    return expr.otherwise(F.lit(None).cast("string"))


def route(manifest: DataFrame, markers=KIND_MARKERS) -> DataFrame:
    """Add kind, line_number, doser_number, malformed_reason and is_empty to manifest rows.

    Unrouted files keep a null kind; callers filter them out or report them.
    """
    kind = kind_of("path", markers)
    folder_ok = F.length("folder_name") >= 8
    tail = F.substring("file_name", DOSER_START, 1 << 30)
    name_ok = F.instr(tail, ".") > 0
    is_production = kind == F.lit(PRODUCTION)
    return manifest.select(
        "*",
        kind.alias("kind"),
        F.when(folder_ok, F.substring("folder_name", 5, 4)).alias("line_number"),
        F.when(is_production & name_ok, F.substring_index(tail, ".", 1)).alias("doser_number"),
        F.when(~folder_ok, F.lit("line_folder"))
        .when(is_production & ~name_ok, F.lit("file_name"))
        .alias("malformed_reason"),
        (F.col("size_bytes") == 0).alias("is_empty"),
    )


def log_kind_routing(files: DataFrame) -> DataFrame:
    """One row per routed file of the manifest: kind, line and doser numbers, malformed reason."""
    return (
        route(landing_manifest(files))
        .where(F.col("kind").isNotNull())
        .select("path", "kind", "line_number", "doser_number", "malformed_reason", "is_empty")
    )
