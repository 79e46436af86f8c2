"""Wide to long: unpivot flat blocks, program blocks and seam blocks of data lines.

Input rows are data lines with their file's layout attached: ``cells`` (the line's terminated
cells), ``width`` for flat logs and ``programs`` (ARRAY<STRUCT<lo, hi, seams>>) for program logs.
Offsets are 0-based; Spark's ``slice`` is 1-based. A slice past the end of a line is shorter or
empty, and an empty block is blank.

Besides the generators, each family has counters for the quality of its lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dosetrail.functions.cells import is_blank, terminated_cells
from dosetrail.operators.layout import PROGRAM_WIDTH, SEAM_WIDTH
from dosetrail.operators.routing import FLAT_WIDTH


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def block_text(cells: Column, start: Column, width: Column | int) -> Column:
    """Up to ``width`` cells from the 0-based ``start`` on, joined as they were logged."""
    return F.array_join(F.slice(cells, start + 1, width), ";")


def is_blank_at(cells: Column, start: Column, width: Column | int) -> Column:
    """Whether the line has nothing in the ``width`` cells from ``start`` on; most blocks show it in the first two."""
    first, second = (F.coalesce(F.get(cells, start + i), F.lit("")) == "" for i in range(2))
    return first & second & (F.ltrim(block_text(cells, start, width), F.lit(";")) == "")


def is_filled(cells: Column, start: Column, width: Column | int) -> Column:
    """Whether the line has all ``width`` cells from ``start`` on and one of them holds something."""
    return (start + width <= F.size(cells)) & ~is_blank_at(cells, start, width)


def _block(cells: Column, start: Column, width: int) -> Column:
    """Up to ``width`` cells from the 0-based ``start`` on.

    Whole blocks are taken cell by cell, as ``slice`` copies the whole line for each block that it cuts out.
    """
    whole = F.array(*[F.get(cells, start + i) for i in range(width)])
    return F.when(start + width <= F.size(cells), whole).otherwise(F.slice(cells, start + 1, width))


def flat_block_array(cells: Column | str = "cells", width: Column | str = "width") -> Column:
    """The complete consecutive blocks of ``width`` cells of a line; a shorter rest is dropped."""
    c, w = _c(cells), _c(width)
    n = F.floor(F.size(c) / w).cast("int")

    def block(i: Column) -> Column:
        found = F.slice(c, i * w + 1, w)
        for usual in FLAT_WIDTH.values():
            found = F.when(w == usual, _block(c, i * usual, usual)).otherwise(found)
        return found

    return F.transform(F.array_repeat(F.lit(0), n), lambda _, i: block(i))


def seam_places() -> Column:
    """ARRAY<STRUCT<lo, at>>: where each seam of a program log's header begins, and its program."""
    return F.flatten(F.transform("programs", lambda p: F.transform(p["seams"], lambda s: F.struct(p["lo"].alias("lo"), s.alias("at")))))


def least_cells() -> Column:
    """Cells that a program log's line needs to reach the end of all programs and seams of the header."""
    ends = F.transform("programs", lambda p: F.greatest(p["lo"] + PROGRAM_WIDTH, F.coalesce(F.array_max(p["seams"]), F.lit(0)) + SEAM_WIDTH))
    return F.coalesce(F.array_max(ends), F.lit(0))


def usual_rows(header: Column | str = "header") -> Column:
    """Table rows of a line that fills every block of its file's header; -1 where a program has no seams,
    as such a program can be blank without a row missing."""
    programs = F.col("programs")
    seams = F.aggregate(programs, F.lit(0), lambda n, program: n + F.size(program["seams"]))
    bare = F.exists(programs, lambda program: F.size(program["seams"]) == 0)
    blocks = F.floor(F.size(terminated_cells(header)) / F.col("width")).cast("int")
    return F.when(programs.isNull(), blocks).when(bare, -1).otherwise(seams)


def flat_blocks(data: DataFrame, keep: list[str]) -> DataFrame:
    """One row per complete block: ``keep`` columns plus block_pos, block and is_blank."""
    return data.select(
        *keep, F.posexplode(flat_block_array()).alias("block_pos", "block")
    ).withColumn("is_blank", is_blank("block"))


def flat_line_counts(cells: Column | str = "cells", width: Column | str = "width") -> tuple[Column, Column]:
    """(complete blocks, blank blocks) of one line, without exploding it."""
    c, w = _c(cells), _c(width)
    blocks = F.floor(F.size(c) / w).cast("long")
    blank = F.size(F.filter(flat_block_array(c, w), lambda b: is_blank(b))).cast("long")
    return blocks, blank


def program_block(cells: Column, lo: Column) -> Column:
    return _block(cells, lo, PROGRAM_WIDTH)


def seam_block(cells: Column, s: Column) -> Column:
    return _block(cells, s, SEAM_WIDTH)


def program_blocks(data: DataFrame, keep: list[str]) -> DataFrame:
    """One row per (line, header program), even when the line ends before the program.

    Adds lo, seams, program (up to 5 cells) and program_blank.
    """
    return (
        data.select(*keep, "cells", F.inline("programs"))
        .withColumn("program", program_block(F.col("cells"), F.col("lo")))
        .withColumn("program_blank", is_blank("program"))
    )


def seam_blocks(programs: DataFrame, keep: list[str]) -> DataFrame:
    """One row per seam of every non-blank program: adds seam_offset, seam and seam_blank.

    Seams of a blank program are neither emitted nor counted.
    """
    blocks = F.transform(
        "seams", lambda s: F.struct(s.alias("seam_offset"), seam_block(F.col("cells"), s).alias("seam"))
    )
    # Cut before the explode, so that a seam's row carries its own cells and not those of the whole line.
    return (
        programs.where(~F.col("program_blank"))
        .select(*keep, "lo", "program", F.inline(blocks))
        .withColumn("seam_blank", is_blank("seam"))
    )


def program_counts(data: DataFrame) -> DataFrame:
    """Counts of program log lines by path.

    lines: data lines; rows: non-blank seams of non-blank programs that form table rows; blank_seams: blank seams of
    non-blank programs; empty_programs: blank program blocks; short_records: non-blank seams
    of non-blank programs that are cut short (seam under 8 or program under 5 cells).
    """
    cells, lo, at = F.col("cells"), F.col("program.lo"), F.col("at")
    programs = data.select("path", "cells", F.posexplode_outer("programs").alias("nth", "program"))
    programs = programs.select("path", "cells", "nth", "program", is_blank_at(cells, lo, PROGRAM_WIDTH).alias("empty"))
    seams = programs.select("path", "cells", "nth", "program", "empty", F.posexplode_outer("program.seams").alias("seam", "at"))
    seams = seams.withColumn("blank", is_blank_at(cells, at, SEAM_WIDTH))
    # A program is counted at its first seam, and a line at its first program.
    is_first = F.coalesce("seam", F.lit(0)) == 0
    is_seam = F.col("at").isNotNull() & ~F.col("empty")
    whole = F.greatest(lo + PROGRAM_WIDTH, at + SEAM_WIDTH) <= F.size("cells")
    return seams.groupBy("path").agg(
        F.count_if(is_first & (F.coalesce("nth", F.lit(0)) == 0)).alias("lines"),
        F.count_if(is_seam & ~F.col("blank") & whole).alias("rows"),
        F.count_if(is_seam & F.col("blank")).alias("blank_seams"),
        F.count_if(is_first & F.col("program").isNotNull() & F.col("empty")).alias("empty_programs"),
        F.count_if(is_seam & ~F.col("blank") & ~whole).alias("short_records"),
    )


def program_line_gaps(cells: Column | str = "cells", programs: Column | str = "programs") -> Column:
    """The gaps of a program log's line: the program cells of every blank seam, null for a blank program."""
    c, p = _c(cells), _c(programs)

    def gaps(program: Column) -> Column:
        block = program_block(c, program["lo"])
        seams = F.filter(program["seams"], lambda s: is_blank(seam_block(c, s)))
        return F.when(is_blank(block), F.array(F.lit(None).cast("array<string>"))).otherwise(F.transform(seams, lambda _: block))

    return F.flatten(F.transform(p, gaps))
