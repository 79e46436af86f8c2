"""Ranked search against the same ranking in SQL. All texts are made up."""

from __future__ import annotations

import random
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from conftest import data_dir
from dosetrail.llm import lexical_search
from dosetrail.llm.lexical_search import RANKED_DOCUMENTS, rank_documents


def _expected(folder: str) -> Counter:
    con = duckdb.connect()
    for name in ("documents", "benchmark"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return Counter(con.sql(RANKED_DOCUMENTS).fetchall())


@pytest.mark.parametrize("block_terms", [1_000_000, 300])
def test_ranking_matches_sql(spark, block_terms):
    folder = data_dir("odd")
    docs, items = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "benchmark"))
    got = Counter(tuple(r) for r in rank_documents(docs, items, block_terms=block_terms).collect())
    assert got == _expected(folder) and len(got) > 1000


def test_odd_rows_and_ties(spark, tmp_path):
    """Equal scores, repeated rows, a very long text and clashing columns."""
    rng = random.Random(2)
    words = ["Éa", "éa", "ba", "BA", "k9", "_", "-", "日本", "x\x00y", " ", "zu"]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 12))) for _ in range(400)]
    texts += [None, "", " ;", texts[0], texts[0], "ba " * 20_000, "ba"] + ["zu ba"] * 80
    docs = spark.createDataFrame([(i, t, 1, "s") for i, t in enumerate(texts)], "doc_id long, text string, score long, terms string")
    items = [(1, "ba zu"), (2, "BA"), (3, "nothing"), (4, None), (5, ""), (6, "日本 éa k9"), (7, "ba"), (7, "k9")]
    asked = spark.createDataFrame([(*row, 0) for row in items], "item_id long, text string, rank int")
    docs.select("doc_id", "text").coalesce(1).write.parquet(f"{tmp_path}/documents.parquet")
    asked.select("item_id", "text").coalesce(1).write.parquet(f"{tmp_path}/benchmark.parquet")
    con = duckdb.connect()
    for name in ("documents", "benchmark"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tmp_path}/{name}.parquet/*.parquet')")
    got = Counter(tuple(r) for r in rank_documents(docs.repartition(7), asked).collect())
    assert got == Counter(con.sql(RANKED_DOCUMENTS).fetchall())
    assert {item for item, *_ in got} == {1, 2, 6, 7}


def test_strips_of_few_terms_give_the_same_sums(monkeypatch):
    rng = np.random.default_rng(4)
    n, terms = 5000, 90
    held = [np.flatnonzero(rng.random(terms) < 0.2).astype(np.int32) for _ in range(n)]
    columns = {
        "doc_id": rng.permutation(n), "n_terms": np.full(n, 100), "terms": held, "counts": [rng.integers(1, 3, len(x), np.int32) for x in held]
    }
    batches = pa.table(columns).to_batches(3000)
    bounds = np.arange(0, terms * 50 + 1, terms // 2)
    asked = np.concatenate([rng.permutation(terms) for _ in range(50)])
    search = lexical_search._Search(pa.array(range(100)), bounds, asked, rng.integers(1, 40, terms), n, 100 * n, 20)
    whole = pa.Table.from_batches(list(search.best(iter(batches))))
    monkeypatch.setattr(lexical_search, "MAX_IMPACT", 2**46)
    assert whole.num_rows == 2000 and pa.Table.from_batches(list(search.best(iter(batches)))) == whole


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "ba")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "ba")], "item_id long, text string")
    assert rank_documents(docs.limit(0), items).count() == 0
    assert rank_documents(docs, items.limit(0)).count() == 0
    assert [tuple(r)[:3] for r in rank_documents(docs, items).collect()] == [(1, 1, 1)]
