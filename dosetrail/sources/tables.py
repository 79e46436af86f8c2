"""Readers for the landing zone stored as Parquet tables.

* ``log_lines`` (path, line_no, value): one row per text line of every landed file, line 0 being
  the file's header.
* ``landing_files`` (path, size_bytes, modified_at): the listing of the landing tree.
* ``load_journal`` (path, run_id, started_at, committed_at): files earlier load runs took.
* ``message_glossary`` (entry_id, language, term, concept): words of message texts and what they mean.

Paths are relative to the landing root, ``<date folder>/<line folder>/<file name>``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def log_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "log_lines").select("path", "line_no", "value")


def landing_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "landing_files").select("path", "size_bytes", "modified_at")


def load_journal(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "load_journal").select(
        "path", "run_id", "started_at", "committed_at"
    )


def message_glossary(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "message_glossary").select("entry_id", "language", "term", "concept")
