"""Cell-level expressions for ';'-terminated log lines.

A ';' terminates a cell: there is no quoting, escaping or trimming, empty cells are kept, and
whatever follows the last ';' of a line is not a cell. Headers are read differently: they are
split at ';' and trailing empty cells are dropped.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATOR = ";"


def terminated_cells(value: Column | str, sep: str = SEPARATOR) -> Column:
    """Cells of a line: the pieces before each terminator; text after the last one is dropped."""
    parts = F.split(F.col(value) if isinstance(value, str) else value, _regex(sep), -1)
    return F.slice(parts, 1, F.size(parts) - 1)


def header_cells(header: Column | str, sep: str = SEPARATOR) -> Column:
    """Header cells: split at the separator with trailing empty cells removed."""
    h = F.col(header) if isinstance(header, str) else header
    trimmed = F.regexp_replace(h, _regex(sep) + "+$", "")
    return F.split(trimmed, _regex(sep), -1)


def is_blank(block: Column | str) -> Column:
    """True when every cell of the block is the empty string, or the block has no cells.

    A cell holding only white space is not blank.
    """
    b = F.col(block) if isinstance(block, str) else block
    return F.forall(b, lambda c: c == F.lit(""))


def _regex(sep: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in sep)
