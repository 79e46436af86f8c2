"""Header-driven layout inference: every file is read by the layout of its own header.

Flat logs (malfunction, configuration) repeat one block across the line; the block width is the
number of header cells before the first ';;'. Program logs hold a 5-cell program block at each
'Program number' header cell and an 8-cell seam block at each 'Seam number' cell; a seam belongs
to the program whose span strictly contains its offset. All layouts are computed per header row
with array expressions, so no shuffle or driver round trip is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dosetrail.functions.cells import header_cells
from dosetrail.operators.routing import FLAT_KINDS, FLAT_WIDTH, PRODUCTION

PROGRAM_MARKER = "Program number"
SEAM_MARKER = "Seam number"
PROGRAM_WIDTH = 5
SEAM_WIDTH = 8


def header_lines(lines: DataFrame) -> DataFrame:
    """(path, header): line 0 of every file. The filter reaches the Parquet scan."""
    return lines.where(F.col("line_no") == 0).select("path", F.col("value").alias("header"))


def file_headers(lines: DataFrame, routing: DataFrame) -> DataFrame:
    """Header line of every routed, non-empty file, exactly as stored."""
    routed = routing.where(~F.col("is_empty")).select("path", "kind")
    return header_lines(lines).join(routed, "path").select("path", "kind", "header")


def block_width(header: Column | str = "header") -> Column:
    """Header cells before the first ';;' (or in the whole header), trailing empties excluded."""
    h = F.col(header) if isinstance(header, str) else header
    return F.size(header_cells(F.substring_index(h, ";;", 1))).cast("int")


def width_is_valid(kind: Column | str = "kind", width: Column | str = "width") -> Column:
    k = F.col(kind) if isinstance(kind, str) else kind
    w = F.col(width) if isinstance(width, str) else width
    expected = F.when(k == F.lit(FLAT_KINDS[0]), F.lit(FLAT_WIDTH[FLAT_KINDS[0]]))
    for kind_name in FLAT_KINDS[1:]:
        expected = expected.when(k == F.lit(kind_name), F.lit(FLAT_WIDTH[kind_name]))
    return F.coalesce(w == expected, F.lit(False))


def flat_block_widths(headers: DataFrame) -> DataFrame:
    """Width and validity of every flat log from its header."""
    return headers.where(F.col("kind").isin(*FLAT_KINDS)).select(
        "path", "kind", block_width("header").alias("width")
    ).withColumn("valid", width_is_valid())


def marker_offsets(cells: Column, marker: str) -> Column:
    """Ascending offsets of the cells equal to ``marker``, in one pass over the array."""
    return F.array_compact(F.transform(cells, lambda x, i: F.when(x == F.lit(marker), i)))


def program_spans(header: Column | str = "header") -> Column:
    """ARRAY<STRUCT<lo INT, hi INT, seams ARRAY<INT>>> of a program-log header.

    lo is a 'Program number' offset, hi the next one or the last header offset, and seams the
    ascending 'Seam number' offsets s with lo < s < hi. The header is split once per marker
    search; only the (few) program offsets are iterated afterwards.
    """
    h = header_cells(header)
    last = F.size(h) - 1
    prog = marker_offsets(h, PROGRAM_MARKER)
    seam = marker_offsets(h, SEAM_MARKER)

    def span(lo: Column, k: Column) -> Column:
        hi = F.coalesce(F.get(prog, k + 1), last)
        return F.struct(
            lo.cast("int").alias("lo"),
            hi.cast("int").alias("hi"),
            F.filter(seam, lambda s: (s > lo) & (s < hi)).cast("array<int>").alias("seams"),
        )

    return F.transform(prog, span)


def program_seam_layouts(headers: DataFrame) -> DataFrame:
    """One row per program of each program log: lo, hi and its seam offsets."""
    return (
        headers.where(F.col("kind") == F.lit(PRODUCTION))
        .select("path", F.inline(program_spans("header")))
        .select("path", "lo", "hi", "seams")
    )
