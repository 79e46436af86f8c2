"""Inputs: the landing zone as tables (line table + file listing) or as a real directory tree."""

from dosetrail.sources.tables import landing_files, load_journal, log_lines, read_table

__all__ = ["landing_files", "load_journal", "log_lines", "read_table"]
