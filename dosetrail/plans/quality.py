"""Data-quality views of a landing zone: blank counts, reports, rejects and file anomalies.

Every view is one DataFrame over all files at once. File-level facts (one row per file) are
small; line-level work runs on the line scan with the file layout broadcast to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dosetrail.functions.parse import parse_datetime
from dosetrail.operators.layout import flat_block_widths as _flat_widths
from dosetrail.operators.layout import program_seam_layouts as _program_layouts
from dosetrail.operators.reshape import program_line_gaps
from dosetrail.operators.routing import (
    CONFIGURATION,
    FLAT_KINDS,
    MALFUNCTION,
    PRODUCTION,
    kind_of,
    route,
)
from dosetrail.plans.zone import CONFIG_COLUMNS, MALFUNCTION_COLUMNS, LogZone
from dosetrail.sources.landing import decoded

TAB = "\t"

# Report texts, as the project has always written them.
MALFUNCTION_GAP_TEXT = "Number of Malfunction details missing:"
CONFIG_GAP_TEXT = "Number of Doser configuration details missing:"
PROGRAM_DETAILS_TEXT = "Program Details:::"
EMPTY_SEAMS_TEXT = "empty seams detected"
EMPTY_PROGRAMS_TEXT = "Number of Empty Programs:"

# Report-name suffix of each kind.
REPORT_SUFFIX = {MALFUNCTION: "BALog", CONFIGURATION: "DosLog", PRODUCTION: "seamLog"}


def _long0(c: str) -> F.Column:
    return F.coalesce(F.col(c), F.lit(0).cast("long"))


# ---- layouts ------------------------------------------------------------------------------
def file_headers(zone: LogZone) -> DataFrame:
    return zone.headers


def flat_block_widths(zone: LogZone) -> DataFrame:
    return _flat_widths(zone.headers)


def program_seam_layouts(zone: LogZone) -> DataFrame:
    return _program_layouts(zone.headers)


# ---- blank counts -------------------------------------------------------------------------
def blank_block_counts(zone: LogZone) -> DataFrame:
    """Blocks and blank blocks of every well-formed flat file; zero when it has none."""
    files = zone.layouts.where(F.col("ok") & F.col("kind").isin(*FLAT_KINDS)).select("path", "kind")
    counts = zone.flat_file_counts()
    return files.join(counts, "path", "left").select(
        "path", "kind", _long0("blocks").alias("blocks"), _long0("blank").alias("blank")
    )


def empty_seam_counts(zone: LogZone) -> DataFrame:
    """Blank seams of non-blank programs per file and program values."""
    return (
        zone.seam_blocks()
        .where(F.col("seam_blank"))
        .groupBy("path", "program")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def empty_program_counts(zone: LogZone) -> DataFrame:
    """Data lines and blank program blocks of every well-formed program log."""
    files = zone.layouts.where(F.col("ok") & (F.col("kind") == PRODUCTION)).select("path")
    counts = zone.program_file_counts()
    return files.join(counts, "path", "left").select(
        "path", _long0("lines").alias("lines"), _long0("empty_programs").alias("empty_programs")
    )


# ---- reports ------------------------------------------------------------------------------
def gap_report(zone: LogZone, kind: str) -> DataFrame:
    """(path, n, value) for well-formed flat files of ``kind`` with n > 0 blank blocks."""
    text = MALFUNCTION_GAP_TEXT if kind == MALFUNCTION else CONFIG_GAP_TEXT
    counts = blank_block_counts(zone).where((F.col("kind") == kind) & (F.col("blank") > 0))
    return counts.select(
        "path",
        F.col("blank").alias("n"),
        F.concat(F.lit(text + TAB), F.col("blank").cast("string"), F.lit("\n\n")).alias("value"),
    )


def malfunction_gap_report(zone: LogZone) -> DataFrame:
    return gap_report(zone, MALFUNCTION)


def config_gap_report(zone: LogZone) -> DataFrame:
    return gap_report(zone, CONFIGURATION)


def seam_quality_report(zone: LogZone) -> DataFrame:
    """Program lines (section 0) and the blank-program total (section 1) of every program log.

    Each line gives its gaps: the program of every blank seam, and null for every blank program. Counting
    them per file gives both sections in one aggregation.
    """
    lines = zone.data_lines((PRODUCTION,)).select("path", F.explode(program_line_gaps()).alias("program"))
    gaps = lines.select("path", F.array_join("program", ";").alias("program"), F.lit(1).alias("n"))
    files = zone.layouts.where(F.col("ok") & (F.col("kind") == PRODUCTION))
    none = files.select("path", F.lit(None).cast("string").alias("program"), F.lit(0).alias("n"))
    counted = gaps.unionByName(none).groupBy("path", "program").agg(F.sum("n").alias("n"))
    n = F.col("n").cast("string")
    detail = F.concat(F.lit(PROGRAM_DETAILS_TEXT + TAB), "program", F.lit(TAB + ":::---"), n, F.lit(TAB + EMPTY_SEAMS_TEXT))
    total = F.concat(F.lit(EMPTY_PROGRAMS_TEXT + TAB), n)
    is_total = F.col("program").isNull()
    return counted.select(
        "path", is_total.cast("int").alias("section"), "program", "n", F.when(is_total, total).otherwise(detail).alias("value")
    )


def report_lines(zone: LogZone, run_id: str) -> DataFrame:
    """All report lines with their log kind and report name: date_folder_file_suffix + run_id."""
    mal = malfunction_gap_report(zone).select("path", F.lit(0).alias("section"), "value")
    cfg = config_gap_report(zone).select("path", F.lit(0).alias("section"), "value")
    seam = seam_quality_report(zone).select("path", "section", "value")
    names = zone.routed.select("path", "date_name", "folder_name", "file_name", "kind")
    suffix = F.lit(None).cast("string")
    for kind, sfx in REPORT_SUFFIX.items():
        suffix = F.when(F.col("kind") == kind, F.lit(sfx)).otherwise(suffix)
    name = F.concat_ws("_", "date_name", "folder_name", "file_name", F.concat(suffix, F.lit(str(run_id))))
    return (
        mal.unionByName(cfg).unionByName(seam)
        .join(names, "path")
        .select("kind", name.alias("report_name"), "section", "value")
    )


def read_report_lines(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    """The reports of one log kind as written by a run: (report_name, section, value), lines in their order."""
    lines = spark.read.option("lineSep", "\n").text(folder).where("value != ''")
    # The folder's name is escaped once by the writer and once as part of a URI.
    name = decoded(decoded(F.regexp_extract("_metadata.file_path", r"report_name=([^/]*)/[^/]*$", 1)))
    is_total = F.startswith("value", F.lit(EMPTY_PROGRAMS_TEXT + TAB))
    value = F.col("value") if kind == PRODUCTION else F.concat("value", F.lit("\n\n"))
    return lines.select(name.alias("report_name"), is_total.cast("int").alias("section"), value.alias("value"))


# ---- rejects and skipped files ------------------------------------------------------------
def malformed_files(zone: LogZone) -> DataFrame:
    """(path, kind, reason) of routed files that cannot be loaded: line_folder, file_name or width."""
    by_routing = zone.routing.where(F.col("malformed_reason").isNotNull())
    by_width = zone.layouts.where(F.col("malformed_reason") == "width")
    columns = ["path", "kind", F.col("malformed_reason").alias("reason")]
    return by_routing.select(*columns).unionByName(by_width.select(*columns))


def malformed_record_quarantine(zone: LogZone) -> DataFrame:
    """Malformed routed files (line_folder, file_name, width) and short seam records."""
    files = malformed_files(zone).select(
        "path",
        "reason",
        F.lit(None).cast("long").alias("line_no"),
        F.lit(None).cast("int").alias("block_offset"),
        F.lit(None).cast("string").alias("raw_line"),
    )
    records = zone.short_seam_records().select(
        "path", F.lit("short_block").alias("reason"), "line_no", "block_offset", "raw_line"
    )
    return files.unionByName(records)


def unrouted_files(zone: LogZone) -> DataFrame:
    """Every landed file that yields no table rows, with the first reason that applies."""
    depth_ok = F.size(F.split("path", "/", -1)) == 3
    listed = zone.files.select("path", "size_bytes")
    routed = route(zone.manifest).select("path", "kind", "malformed_reason", "is_empty")
    width_bad = zone.layouts.where(F.col("malformed_reason") == "width").select(
        "path", F.lit(True).alias("width_bad")
    )
    has_body = zone.lines.where(F.col("line_no") == 1).select("path", F.lit(True).alias("has_body"))
    j = (
        listed.join(routed, "path", "left")
        .join(width_bad, "path", "left")
        .join(has_body, "path", "left")
    )
    reason = (
        F.when(~depth_ok, F.lit("depth"))
        .when(kind_of("path").isNull(), F.lit("no_kind"))
        .when(F.col("size_bytes") == 0, F.lit("empty"))
        .when(F.col("malformed_reason").isNotNull() | F.col("width_bad").isNotNull(), F.lit("malformed"))
        .when(F.col("has_body").isNull(), F.lit("header_only"))
    )
    return j.select("path", reason.alias("reason"), "size_bytes").where(F.col("reason").isNotNull())


# ---- per-file load summary ----------------------------------------------------------------
def file_summary(zone: LogZone) -> DataFrame:
    """One row per routed file: status, table rows, blank blocks/seams and blank programs.

    Also carries date_name, line_number, malformed and short_records for scorecards.
    """
    routed = zone.routed.select("path", "kind", "date_name", "line_number", "malformed_reason", "is_empty")
    width_bad = zone.layouts.where(F.col("malformed_reason") == "width").select(
        "path", F.lit(True).alias("width_bad")
    )
    flat = zone.flat_file_counts().select(
        "path", F.col("rows").alias("flat_rows"), F.col("blank").alias("flat_blank")
    )
    prog = zone.program_file_counts().select(
        "path",
        F.col("rows").alias("seam_rows"),
        F.col("blank_seams"),
        F.col("empty_programs").alias("prog_empty"),
        F.col("short_records"),
    )
    j = routed.join(width_bad, "path", "left").join(flat, "path", "left").join(prog, "path", "left")
    malformed = F.col("malformed_reason").isNotNull() | F.col("width_bad").isNotNull()
    status = F.when(F.col("is_empty"), F.lit("empty")).when(malformed, F.lit("malformed")).otherwise(F.lit("loaded"))
    loaded = status == "loaded"
    is_prod = F.col("kind") == PRODUCTION
    zero = F.lit(0).cast("long")

    def when_loaded(c: F.Column) -> F.Column:
        return F.when(loaded, F.coalesce(c, zero)).otherwise(zero)

    return j.select(
        "path",
        "kind",
        status.alias("status"),
        when_loaded(F.when(is_prod, F.col("seam_rows")).otherwise(F.col("flat_rows"))).alias("rows"),
        when_loaded(F.when(is_prod, F.col("blank_seams")).otherwise(F.col("flat_blank"))).alias("blank_blocks"),
        F.when(is_prod, when_loaded(F.col("prog_empty"))).alias("empty_programs"),
        "date_name",
        "line_number",
        (malformed & ~F.col("is_empty")).alias("malformed"),
        when_loaded(F.col("short_records")).alias("short_records"),
    )


SUMMARY_COLUMNS = ["path", "kind", "status", "rows", "blank_blocks", "empty_programs"]


def line_daily_scorecard(zone: LogZone) -> DataFrame:
    """Quality scorecard per production line and date folder over all three log kinds."""
    s = file_summary(zone).where(F.col("line_number").isNotNull())

    def is_kind(k: str) -> F.Column:
        return F.col("kind") == k

    return s.groupBy("line_number", "date_name").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(F.col("status") == "empty").cast("long").alias("empty_files"),
        F.count_if(F.col("status") == "malformed").cast("long").alias("malformed_files"),
        F.sum(F.when(is_kind(MALFUNCTION), F.col("rows")).otherwise(0)).cast("long").alias("malfunction_rows"),
        F.sum(F.when(is_kind(CONFIGURATION), F.col("rows")).otherwise(0)).cast("long").alias("config_rows"),
        F.sum(F.when(is_kind(PRODUCTION), F.col("rows")).otherwise(0)).cast("long").alias("seam_rows"),
        F.sum(F.when(~is_kind(PRODUCTION), F.col("blank_blocks")).otherwise(0)).cast("long").alias("blank_blocks"),
        F.sum(F.when(is_kind(PRODUCTION), F.col("blank_blocks")).otherwise(0)).cast("long").alias("blank_seams"),
        F.sum(F.coalesce(F.col("empty_programs"), F.lit(0))).cast("long").alias("empty_programs"),
        F.sum("short_records").cast("long").alias("short_records"),
    )


# ---- file anomalies -----------------------------------------------------------------------
def repeated_header_lines(zone: LogZone) -> DataFrame:
    """Files with lines after line 0 that repeat the header exactly."""
    return (
        zone.with_layout(zone.body(), ["path", "header"])
        .where(F.col("value") == F.col("header"))
        .groupBy("path")
        .agg(F.count(F.lit(1)).alias("repeats"), F.min("line_no").alias("first_line_no"))
    )


def truncated_lines(zone: LogZone) -> DataFrame:
    """Data lines whose last cell lacks its terminator, with the text a load loses."""
    return (
        zone.with_layout(zone.body(), ["path", "kind", "header"])
        .where(
            (F.col("value") != "")
            & ~F.col("value").endswith(";")
            & (F.col("value") != F.col("header"))
        )
        .select("path", "line_no", F.substring_index("value", ";", -1).alias("lost"), "kind")
    )


def header_layout_drift(zone: LogZone) -> DataFrame:
    """Files whose header differs from the usual header of their line, kind and doser."""
    files = zone.layouts.select("path", "line_number", "kind", "doser_number", "header")
    group = ["line_number", "kind", "doser_number"]
    per_header = files.groupBy(*group, "header").agg(F.count(F.lit(1)).alias("uses"))
    w = Window.partitionBy(*group).orderBy(F.desc("uses"), F.asc("header"))
    usual = (
        per_header.withColumn("rk", F.row_number().over(w))
        .withColumn("files_in_group", F.sum("uses").over(Window.partitionBy(*group)))
        .where(F.col("rk") == 1)
        .select(*[F.col(c).alias("g_" + c) for c in group], F.col("header").alias("usual_header"), "files_in_group")
    )
    cond = [F.col(c).eqNullSafe(F.col("g_" + c)) for c in group]
    return (
        files.join(usual, cond)
        .where((F.col("files_in_group") > 1) & (F.col("header") != F.col("usual_header")))
        .select(*["path"], *group, "header", "usual_header", F.col("files_in_group").cast("long"))
    )


def file_fingerprints(zone: LogZone) -> DataFrame:
    """(path, lines, h1, h2) of routed, non-empty files.

    A file's fingerprint is its line count plus two independent 64-bit XOR-folded hashes of
    (line_no, text) pairs, so comparing fingerprints is comparing content up to a 2^-128 chance.
    """
    return zone.with_layout(zone.lines, ["path"]).groupBy("path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.bit_xor(F.xxhash64("line_no", "value")).alias("h1"),
        F.bit_xor(F.xxhash64(F.lit("dosetrail"), "value", "line_no")).alias("h2"),
    )


def duplicate_file_deliveries(zone: LogZone) -> DataFrame:
    """Groups of routed files with identical content under different paths."""
    files = zone.layouts.select("path", "kind")
    prints = file_fingerprints(zone)
    groups = prints.join(files, "path").groupBy("lines", "h1", "h2").agg(
        F.sort_array(F.collect_list("path")).alias("paths"),
        F.min_by("kind", "path").alias("kind"),
    )
    return groups.where(F.size("paths") >= 2).select(
        F.col("paths")[0].alias("first_path"), "kind", "paths", "lines"
    )


def repeated_records(zone: LogZone) -> DataFrame:
    """Malfunction and configuration records that occur more than once in their table."""
    parts = []
    for kind, cols, table in (
        (MALFUNCTION, MALFUNCTION_COLUMNS, zone.malfunction_table()),
        (CONFIGURATION, CONFIG_COLUMNS, zone.config_change_table()),
    ):
        counted = table.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
        parts.append(
            counted.select(
                F.lit(kind).alias("kind"),
                F.col(cols[0]).alias("line_number"),
                F.col(cols[1]).alias("message_number"),
                F.col(cols[2]).alias("date_time"),
                F.concat_ws(";", *cols).alias("record"),
                "copies",
            )
        )
    return parts[0].unionByName(parts[1])


def folder_date(date_name: F.Column | str = "date_name") -> F.Column:
    """The date folder as a midnight TIMESTAMP_NTZ when it is a valid yyyy-MM-dd date."""
    d = F.col(date_name) if isinstance(date_name, str) else date_name
    pat = r"^(\d{4})-(\d{2})-(\d{2})$"
    return F.when(
        d.rlike(pat),
        F.try_make_timestamp_ntz(
            F.regexp_extract(d, pat, 1).cast("int"),
            F.regexp_extract(d, pat, 2).cast("int"),
            F.regexp_extract(d, pat, 3).cast("int"),
            F.lit(0), F.lit(0), F.lit(0),
        ),
    )


def hours_between(start: F.Column, end: F.Column) -> F.Column:
    return F.timestamp_diff("MICROSECOND", start, end).cast("double") / F.lit(3600.0 * 1e6)


def late_file_arrivals(zone: LogZone) -> DataFrame:
    """Files that landed at or after midnight two days after their date folder's day."""
    m = zone.manifest.withColumn("day", folder_date("date_name")).where(F.col("day").isNotNull())
    due = F.col("day") + F.expr("INTERVAL 2 DAYS")
    return m.where(F.col("modified_at") >= due).select(
        "path", "date_name", "modified_at", hours_between(due, F.col("modified_at")).alias("hours_late")
    )


def off_date_records(zone: LogZone) -> DataFrame:
    """Per flat file: table rows, rows dated on another day than the folder, unreadable dates."""
    parts = []
    for kind, cols, table in (
        (MALFUNCTION, MALFUNCTION_COLUMNS, zone.malfunction_table(with_file=True)),
        (CONFIGURATION, CONFIG_COLUMNS, zone.config_change_table(with_file=True)),
    ):
        parts.append(table.select("path", parse_datetime(cols[2]).alias("t")))
    rows = parts[0].unionByName(parts[1])
    days = zone.manifest.select("path", F.to_date(folder_date("date_name")).alias("day"))
    return (
        rows.join(days, "path")
        .groupBy("path")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_if(F.col("t").isNotNull() & (F.to_date("t") != F.col("day"))).cast("long").alias("off_date"),
            F.count_if(F.col("t").isNull()).cast("long").alias("unreadable"),
        )
    )
