"""DuckDB reference SQL for queries whose result SQL can state, read from ``sql/<query>.sql``.

The statements run over views named after the Parquet tables (``log_lines``, ``landing_files``,
``load_journal``) and are used by the tests to check the Spark plans.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
