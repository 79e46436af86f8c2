"""All table rows of a zone as text, made in one pass over its lines.

Most lines fill every block that their file's header announces, and there is nothing more to say about them.
The others (blank or cut blocks, a block more or less, a repeated header) are passed on whole beside the rows.
Reports, quarantine and blank counts look at those lines only, and the rows of a file are those of its
unusual lines plus a fixed number for each other line.
"""

from __future__ import annotations

from copy import copy

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dosetrail.functions.cells import terminated_cells
from dosetrail.operators.layout import PROGRAM_WIDTH, SEAM_WIDTH
from dosetrail.operators.reshape import block_text, is_filled
from dosetrail.operators.routing import PRODUCTION, kind_of
from dosetrail.plans.zone import FILE_KEYS, LogZone

#: Output that takes the unusual lines, beside one output for each log kind.
UNUSUAL = "unusual"
LINE = "path string, line_no long, value string"
PLACES = "array<struct<lo:int,at:int>>"


#: Five empty cells in a row; a line without them has no blank block.
EMPTY_CELLS = ";" * PROGRAM_WIDTH


def table_lines(zone: LogZone) -> DataFrame:
    """(output, value): table rows under their log kind, and unusual lines as JSON under 'unusual'.

    A line becomes one row for each place where a block can begin, and one more, at -1, when it is unusual.
    """
    lines = zone.with_layout(
        zone.body().where(kind_of("path").isNotNull()), [*FILE_KEYS, "header", "width", "places", "least_cells", "usual_rows"], only_ok=True
    )
    lines = lines.withColumn("cells", terminated_cells("value"))
    is_program, cells, at = F.col("kind") == PRODUCTION, F.col("cells"), F.col("at")
    blocks = F.floor(F.size("cells") / F.col("width")).cast("int")
    flat_places = F.transform(F.array_repeat(F.lit(0), blocks), lambda _, i: _place(F.lit(0), i * F.col("width")))
    is_header = F.col("value") == F.col("header")
    places = F.when(is_header, F.array().cast(PLACES)).when(is_program, F.col("places")).otherwise(flat_places)
    whole = F.when(is_program, (F.col("usual_rows") >= 0) & (F.size("cells") >= F.col("least_cells"))).otherwise(blocks == F.col("usual_rows"))
    usual = whole & ~is_header & ~F.contains("value", F.lit(EMPTY_CELLS))
    places = F.when(usual, places).otherwise(F.array_append(places, _place(F.lit(0), F.lit(-1))))
    found = lines.select("path", "line_no", "value", "kind", "line_number", "doser_number", "width", "cells", F.inline(places))

    width = F.coalesce("width", F.lit(SEAM_WIDTH))
    filled = is_filled(cells, at, width) & (~is_program | is_filled(cells, F.col("lo"), PROGRAM_WIDTH))
    block, program = block_text(cells, at, width), block_text(cells, F.col("lo"), PROGRAM_WIDTH)
    start = F.when(is_program, F.concat_ws(";", "line_number", "doser_number", program, F.lit(""))).otherwise(F.col("line_number"))
    is_line = at < 0
    return found.where(is_line | filled).select(
        F.when(is_line, UNUSUAL).otherwise(F.col("kind")).alias("output"),
        F.when(is_line, F.to_json(F.struct("path", "line_no", "value"))).otherwise(F.concat(start, block)).alias("value"),
    )


def _place(program: Column, block: Column) -> Column:
    return F.struct(program.cast("int").alias("lo"), block.cast("int").alias("at"))


def unusual_zone(zone: LogZone, written: DataFrame) -> LogZone:
    """``zone`` with only its unusual lines, read from the text that ``table_lines`` gave."""
    part = copy(zone)
    part.lines = written.select(F.inline(F.array(F.from_json("value", LINE))))
    return part


def usual_line_rows(zone: LogZone, unusual: LogZone) -> DataFrame:
    """(path, usual): the table rows that each file's usual lines gave.

    Only the paths of the lines are read for it.
    """
    seen = unusual.lines.groupBy("path").agg(F.count("*").alias("unusual_lines"))
    lines = zone.body().groupBy("path").agg(F.count("*").alias("lines"))
    files = zone.layouts.where("ok").select("path", "usual_rows")
    counted = files.join(lines, "path").join(seen, "path", "left")
    others = F.col("lines") - F.coalesce("unusual_lines", F.lit(0))
    return counted.select("path", (others * F.greatest("usual_rows", F.lit(0))).alias("usual"))
