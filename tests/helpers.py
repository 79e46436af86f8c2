"""Build a small landing zone from literal file contents."""

from __future__ import annotations

from datetime import datetime

from dosetrail.plans.zone import LogZone

LANDED = datetime(2017, 1, 2, 1, 0, 0)


def zone_of(spark, files: dict[str, str | None], landed: datetime = LANDED) -> LogZone:
    """``files`` maps a relative path to its text (None for a zero-byte file)."""
    line_rows, file_rows = [], []
    for path, text in files.items():
        if not text:
            file_rows.append((path, 0, landed))
            continue
        lines = text.split("\n")
        if lines and lines[-1] == "":
            lines = lines[:-1]
        for i, v in enumerate(lines):
            line_rows.append((path, i, v))
        file_rows.append((path, sum(len(v.encode()) + 1 for v in lines), landed))
    lines_df = spark.createDataFrame(line_rows, "path string, line_no bigint, value string")
    files_df = spark.createDataFrame(file_rows, "path string, size_bytes bigint, modified_at timestamp_ntz")
    return LogZone(lines_df, files_df)


def rows(df) -> list[tuple]:
    return sorted(tuple(r) for r in df.collect())
