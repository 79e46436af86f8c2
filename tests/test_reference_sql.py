"""Each query with reference SQL returns the same multiset of rows as DuckDB does."""

from __future__ import annotations

import math
from collections import Counter

import duckdb
import pytest

from dosetrail.plans import jobs
from dosetrail.plans.reference_sql import reference_sql

from conftest import data_dir

SQL = reference_sql()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def duck_rows(folder: str, sql: str) -> Counter:
    con = duckdb.connect()
    for name in ("log_lines", "landing_files", "load_journal"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    rel = con.sql(sql)
    return Counter(tuple(_norm(v) for v in row) for row in rel.fetchall()), rel.columns


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_reference_sql(spark, name, dataset):
    folder = data_dir(dataset)
    df = getattr(jobs, name)(spark, folder)
    expected, cols = duck_rows(folder, SQL[name])
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    got = Counter(tuple(_norm(v) for v in row) for row in df.collect())
    missing = expected - got
    extra = got - expected
    assert not missing and not extra, f"missing {list(missing.items())[:3]} extra {list(extra.items())[:3]}"
