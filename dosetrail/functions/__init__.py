"""Column expressions shared by the operators: cell splitting, blank tests and value parsing."""

from dosetrail.functions.cells import header_cells, is_blank, terminated_cells
from dosetrail.functions.parse import (
    clean_text,
    digits_to_bigint,
    digits_to_int,
    parse_datetime,
    parse_number,
)

__all__ = [
    "clean_text",
    "digits_to_bigint",
    "digits_to_int",
    "header_cells",
    "is_blank",
    "parse_datetime",
    "parse_number",
    "terminated_cells",
]
