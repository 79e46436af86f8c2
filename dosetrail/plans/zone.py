"""The landing-zone model: one object that builds every shared intermediate lazily.

``LogZone`` wraps the line table and the file listing. From them it derives the routing of
files, the per-file layout (header, flat width, program spans) and the data lines with their
layout attached. The layout table has one row per file; it is worked out once per zone, written to
the shared checkpoint folder, and broadcast to the line scan only when its measured size is within a
bound. Beyond it, lines stored by file (``dosetrail.sources.line_table``) still stay where they are, and only
plain line tables are shuffled. Nothing stays cached in the session: a zone opened later sees the files that
have landed since.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dosetrail.functions.cells import terminated_cells
from dosetrail.operators import layout as L
from dosetrail.operators import reshape as R
from dosetrail.operators.routing import (
    CONFIGURATION,
    FLAT_KINDS,
    MALFUNCTION,
    PRODUCTION,
    kind_of,
    landing_manifest,
    route,
)
from dosetrail.plans.storage import DEFAULT_MAX_BROADCAST_BYTES, materialize_measured
from dosetrail.sources import tables
from dosetrail.sources.line_table import BUCKET_KEYS, for_each_slice

MALFUNCTION_COLUMNS = [
    "PROD_DOSER_LINE_NUMBER",
    "PROD_DOSER_MALF_MESG_NUM",
    "PROD_DOSER_MALF_DT",
    "PROD_DOSER_NUMBER",
    "PROD_DOSER_MALF_MESG_TYP",
    "PROD_DOSER_MALF_MESG_TXT",
    "PROD_DOSER_MALF_USR",
]
CONFIG_COLUMNS = [
    "PROD_DOSER_LINE_NUMBER",
    "PROD_DOSER_MESG_NUM",
    "PROD_DOSER_CONFIG_DT",
    "PROD_DOSER_NUMBER",
    "PROD_DOSER_PART",
    "PROD_DOSER_PARAMT_TYPE",
    "PROD_DOSER_ORG_VAL",
    "PROD_DOSER_MOD_VAL",
    "PROD_DOSER_USER",
    "PROD_DOSER_COMMT",
]
SEAM_COLUMNS = [
    "PROD_LINE_NUMBER",
    "PROD_DOSER_ID",
    "PROD_SEAM_PROGM_NUM",
    "PROD_SEAM_PROGM_SP_VOL",
    "PROD_SEAM_PROGM_ACT_VOL",
    "PROD_SEAM_PROGM_STAT",
    "PROD_SEAM_DT",
    "PROD_SEAM_NUM",
    "PROD_SEAM_STAT",
    "PROD_SEAM_SP_VOL",
    "PROD_SEAM_ACT_VOL",
    "PROD_SEAM_PRESU_MAX_SP",
    "PROD_SEAM_PRESU_MAX_ACT",
    "PROD_SEAM_PRESU_MIN_SP",
    "PROD_SEAM_PRESU_MIN_ACT",
]
TABLE_COLUMNS = {MALFUNCTION: MALFUNCTION_COLUMNS, CONFIGURATION: CONFIG_COLUMNS, PRODUCTION: SEAM_COLUMNS}

FILE_KEYS = ["path", "kind", "line_number", "doser_number"]


class LogZone:
    """Lazily built views of one landing zone given as a line table and a file listing."""

    def __init__(
        self,
        lines: DataFrame,
        files: DataFrame,
        max_broadcast_bytes: int = DEFAULT_MAX_BROADCAST_BYTES,
    ) -> None:
        self.lines = lines
        self.files = files
        self.max_broadcast_bytes = max_broadcast_bytes

    @classmethod
    def from_tables(cls, spark: SparkSession, folder: str, **kw) -> "LogZone":
        return cls(tables.log_lines(spark, folder), tables.landing_files(spark, folder), **kw)

    @classmethod
    def from_stored_lines(cls, spark: SparkSession, table: str, files: DataFrame, **kw) -> "LogZone":
        """A zone over lines stored by ``dosetrail.sources.line_table``, which are never shuffled to their layouts."""
        return cls(spark.table(table), files, **kw)

    @property
    def spark(self) -> SparkSession:
        return self.lines.sparkSession

    # ---- files -------------------------------------------------------------------------
    @cached_property
    def manifest(self) -> DataFrame:
        return landing_manifest(self.files)

    @cached_property
    def routed(self) -> DataFrame:
        """Routed files of the manifest with their path parts and routing columns."""
        return route(self.manifest).where(F.col("kind").isNotNull())

    @cached_property
    def routing(self) -> DataFrame:
        return self.routed.select(
            "path", "kind", "line_number", "doser_number", "malformed_reason", "is_empty"
        )

    @cached_property
    def headers(self) -> DataFrame:
        return L.file_headers(self.lines, self.routing)

    @cached_property
    def _measured_layouts(self) -> tuple[DataFrame, int]:
        hdr = L.header_lines(self.lines)
        routed = self.routed.where(~F.col("is_empty")).drop("is_empty", "modified_at")
        joined = hdr.join(routed, "path")
        is_flat = F.col("kind").isin(*FLAT_KINDS)
        width = F.when(is_flat, L.block_width("header"))
        reason = F.coalesce(
            F.col("malformed_reason"),
            F.when(is_flat & ~L.width_is_valid("kind", width), F.lit("width")),
        )
        out = joined.select(
            "path",
            "size_bytes",
            "date_name",
            "folder_name",
            "file_name",
            "kind",
            "line_number",
            "doser_number",
            "header",
            width.alias("width"),
            F.when(F.col("kind") == PRODUCTION, L.program_spans("header")).alias("programs"),
            reason.alias("malformed_reason"),
        ).withColumn("ok", F.col("malformed_reason").isNull())
        out = out.withColumns({"usual_rows": R.usual_rows(), "places": R.seam_places(), "least_cells": R.least_cells()})
        return materialize_measured(out, "layouts")

    @property
    def layouts(self) -> DataFrame:
        """One row per routed, non-empty file: routing, header, width, programs and status.

        ``malformed_reason`` adds 'width' for flat files whose width their kind does not allow;
        ``ok`` marks files whose lines may become table rows. ``usual_rows`` is the number of table rows of
        a line that fills every block of the header, ``places`` and ``least_cells`` say where the seams of a
        program log begin and how many cells a line needs to hold them all. Written once per zone.
        """
        return self._measured_layouts[0]

    @property
    def layouts_are_small(self) -> bool:
        """Whether the whole layout table is within the broadcast bound (any projection or filter of it is
        smaller still)."""
        return self._measured_layouts[1] <= self.max_broadcast_bytes

    def with_layout(self, lines: DataFrame, columns: list[str], only_ok: bool = False) -> DataFrame:
        """``lines`` of this zone with the layout ``columns`` of their routed, non-empty files.

        Small layouts are sent to every task. Otherwise lines and layouts meet by path: where the lines are
        stored by file, only the layouts move.
        """
        layouts = self.layouts.where("ok") if only_ok else self.layouts
        if self.layouts_are_small:
            return lines.join(F.broadcast(layouts.select(*columns)), "path")
        if "slice" not in lines.columns:
            return lines.join(layouts.select(*columns), "path")
        return lines.join(for_each_slice(layouts).select("slice", *columns), BUCKET_KEYS)

    def body(self) -> DataFrame:
        """Lines after line 0 of every file."""
        return self.lines.where(F.col("line_no") > 0)

    def data_lines(self, kinds: tuple[str, ...], only_ok: bool = True) -> DataFrame:
        """Lines after line 0 of the given kinds, minus header repeats, with cells and layout."""
        body = self.body().where(kind_of("path").isin(*kinds))
        joined = self.with_layout(body, [*FILE_KEYS, "date_name", "header", "width", "programs"], only_ok)
        return joined.where(F.col("value") != F.col("header")).select(
            *FILE_KEYS,
            "date_name",
            "line_no",
            "value",
            terminated_cells("value").alias("cells"),
            "width",
            "programs",
        )

    # ---- flat logs ---------------------------------------------------------------------
    def flat_blocks(self, kind: str) -> DataFrame:
        keep = [*FILE_KEYS, "line_no", "width"]
        return R.flat_blocks(self.data_lines((kind,)), keep)

    def flat_table(self, kind: str, with_file: bool = False) -> DataFrame:
        """Rows of the malfunction or configuration table: one per non-blank block."""
        cols = TABLE_COLUMNS[kind]
        blk = F.col("block")
        fields = [F.concat(F.col("line_number"), F.get(blk, 0)).alias(cols[0])]
        fields += [F.get(blk, i).alias(cols[i]) for i in range(1, len(cols))]
        extra = [F.col("path"), F.col("line_no"), F.col("block_pos")] if with_file else []
        return self.flat_blocks(kind).where(~F.col("is_blank")).select(*extra, *fields)

    def malfunction_table(self, with_file: bool = False) -> DataFrame:
        return self.flat_table(MALFUNCTION, with_file)

    def config_change_table(self, with_file: bool = False) -> DataFrame:
        return self.flat_table(CONFIGURATION, with_file)

    # ---- program logs ------------------------------------------------------------------
    def program_blocks(self) -> DataFrame:
        keep = [*FILE_KEYS, "line_no", "value"]
        return R.program_blocks(self.data_lines((PRODUCTION,)), keep)

    def seam_blocks(self) -> DataFrame:
        keep = [*FILE_KEYS, "line_no", "value"]
        return R.seam_blocks(self.program_blocks(), keep)

    def seam_table(self, with_file: bool = False) -> DataFrame:
        """Rows of the seam table: one per full, non-blank seam of a non-blank program."""
        seams = self.seam_blocks().where(
            ~F.col("seam_blank")
            & (F.size("seam") == L.SEAM_WIDTH)
            & (F.size("program") == L.PROGRAM_WIDTH)
        )
        p, s = F.col("program"), F.col("seam")
        fields = [F.col("line_number").alias(SEAM_COLUMNS[0]), F.col("doser_number").alias(SEAM_COLUMNS[1])]
        fields += [F.get(p, i).alias(SEAM_COLUMNS[2 + i]) for i in range(L.PROGRAM_WIDTH)]
        fields += [F.get(s, i).alias(SEAM_COLUMNS[7 + i]) for i in range(L.SEAM_WIDTH)]
        extra = [F.col("path"), F.col("line_no"), F.col("seam_offset")] if with_file else []
        return seams.select(*extra, *fields)

    def short_seam_records(self) -> DataFrame:
        """Non-blank seams of non-blank programs cut short: (path, line_no, block_offset, raw_line)."""
        return self.seam_blocks().where(
            ~F.col("seam_blank")
            & ((F.size("seam") < L.SEAM_WIDTH) | (F.size("program") < L.PROGRAM_WIDTH))
        ).select(
            "path",
            "line_no",
            F.col("seam_offset").cast("int").alias("block_offset"),
            F.col("value").alias("raw_line"),
        )

    # ---- per-file counts ---------------------------------------------------------------
    def flat_file_counts(self) -> DataFrame:
        """(path, kind, blocks, blank, rows) for well-formed flat files with data lines."""
        blocks, blank = R.flat_line_counts()
        per_line = self.data_lines(FLAT_KINDS).select("path", blocks.alias("blocks"), blank.alias("blank"))
        return per_line.groupBy("path").agg(
            F.sum("blocks").alias("blocks"), F.sum("blank").alias("blank")
        ).withColumn("rows", F.col("blocks") - F.col("blank"))

    def program_file_counts(self) -> DataFrame:
        """(path, lines, rows, blank_seams, empty_programs, short_records) for program logs."""
        return R.program_counts(self.data_lines((PRODUCTION,)))
