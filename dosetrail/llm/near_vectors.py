"""Near-duplicate vectors by collision counting on sorted random projections.

Each of many *tables* sorts the vectors along one random line. Two vectors collide in a table when
their values lie within a window of each other and a few random planes put both on the same sides;
the planes split the line into more cells as the data grows, so that a window keeps holding about
as many vectors. Vectors that are similar enough collide in many tables, others in few: pairs are
verified by cosine in double precision once they collide in ``min_collisions`` tables. The number
of tables is worked out so that a pair exactly at the threshold reaches that count with
probability ``recall``; closer pairs reach it more surely.

A pair is counted where it collides first, so links are never gathered or sent as pairs: each cell
gives back per vector its number of links and one edge towards the cell's component.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from dosetrail.llm.arrays import local_components, runs, whole_groups
from dosetrail.llm.blocks import pair_cells
from dosetrail.operators.graph import connected_components
from dosetrail.plans.storage import materialize

#: Vectors that one side of all planes should hold, on average.
CELL_ROWS = 500


@dataclass(frozen=True)
class Projections:
    """How vectors are projected; ``calibrated`` works the numbers out."""

    tables: int
    planes: int
    window: float
    min_collisions: int
    min_cosine: float
    seed: int = 17

    @classmethod
    def calibrated(cls, n_vectors: int, min_cosine: float, recall: float = 0.999, min_collisions: int = 2) -> Projections:
        planes = max(0, math.ceil(math.log2(max(1, n_vectors) / CELL_ROWS)))
        spread = math.sqrt(max(2 - 2 * min_cosine, 1e-12))  # of two unit vectors at the threshold
        window = 1.7 * spread
        same_side = 1 - math.acos(min(1.0, min_cosine)) / math.pi
        p = same_side**planes * math.erf(1.7 / math.sqrt(2))
        tables = min_collisions
        while sum(math.comb(tables, k) * p**k * (1 - p) ** (tables - k) for k in range(min_collisions)) > 1 - recall:
            tables += 1
        return cls(tables, planes, window, min_collisions, min_cosine)

    def of(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per unit vector and table: the sides of the planes as one number, and the place on the line."""
        rng = np.random.default_rng([self.seed, units.shape[1]])
        lines = rng.standard_normal((units.shape[1], self.tables))
        codes = np.full((len(units), self.tables), units.shape[1], np.int64)
        for _ in range(self.planes):
            codes = codes * 2 + (units @ rng.standard_normal((units.shape[1], self.tables)) > 0)
        return codes * self.tables + np.arange(self.tables), units @ lines


def near_duplicate_vectors(vectors: DataFrame, id_col: str, vector_col: str, min_cosine: float = 0.95) -> DataFrame:
    """One row per vector: ``id_col``, n_links, component_id, kept.

    n_links counts the other vectors with a cosine of at least ``min_cosine``; component_id is the
    smallest id reachable over such links, the vector's own included; kept marks that vector.
    A vector that is null, empty, all zero, or holds a null or non-finite component links with
    nothing, and so do vectors of different length. Equal vectors link with each other and are
    compared once. Rows whose id is null are left out; ids are expected to be unique integers.
    """
    spark = vectors.sparkSession
    given = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")).where("id is not null")
    sound = (
        "size(vector) > 0 and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('inf'))"
        " and exists(vector, x -> x != 0)"
    )
    keyed = given.where(sound).withColumns(
        {"k1": F.xxhash64(F.lit(1), "vector"), "k2": F.xxhash64(F.lit(2), "vector")}
    )
    distinct = materialize(
        keyed.groupBy("k1", "k2").agg(F.min_by("vector", "id").alias("vector"), F.min("id").alias("rep"), F.count("*").alias("copies")),
        "vectors",
    )
    how = Projections.calibrated(distinct.count(), min_cosine)

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = np.zeros((batch.num_rows, how.tables), np.int64)
            for rows, units in _units(batch.column("vector")):
                out[rows] = how.of(units)[0]
            flat = pa.ListArray.from_arrays(np.arange(0, out.size + 1, how.tables, dtype=np.int32), out.ravel())
            yield pa.RecordBatch.from_arrays([*batch.columns, flat], names=[*batch.schema.names, "keys"])

    given_rows = distinct.select("rep", "copies", "vector")
    with_keys = StructType([*given_rows.schema.fields, StructField("keys", ArrayType(LongType()))])
    rows = given_rows.mapInArrow(keys, with_keys).select(
        "rep", "copies", "vector", F.posexplode("keys").alias("line", "key")
    )
    cells = pair_cells(rows, "key", "rep")
    found = materialize(
        cells.select("cell", "line", "rep", "copies", "vector", "block", "mixed").mapInArrow(
            lambda batches: _count_links(batches, how), "rep long, links long, root long"
        ),
        "vector-links",
    )
    links = found.groupBy("rep").agg(F.sum("links").alias("links"))
    roots = connected_components(found.where("rep != root"), "rep", "root").toDF("rep", "root")
    classes = distinct.select("k1", "k2", "rep", "copies").join(links, "rep", "left").join(roots, "rep", "left")
    counted = keyed.select("id", "k1", "k2").join(classes, ["k1", "k2"]).select(
        "id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("root", "rep").alias("component_id")
    )
    out = given.select("id").join(counted, "id", "left").select(
        "id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "id").alias("component_id")
    )
    return out.withColumn("kept", F.col("id") == F.col("component_id")).withColumnRenamed("id", id_col)


def _units(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Vectors of equal length as rows of a matrix scaled to length one, with their positions."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    lengths = np.diff(column.offsets.to_numpy())
    starts = np.concatenate([[0], np.cumsum(lengths)[:-1]]) if len(lengths) else lengths
    for n in np.unique(lengths):
        rows = np.flatnonzero(lengths == n)
        matrix = flat[starts[rows][:, None] + np.arange(n)]
        matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
        yield rows, matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _count_links(batches: Iterator[pa.RecordBatch], how: Projections) -> Iterator[pa.RecordBatch]:
    """Per cell and vector that links there: copies linked with, and the smallest vector reached."""
    for table in whole_groups(batches, "cell"):
        bounds = runs(table.column("cell").to_numpy())
        for at, to in zip(bounds[:-1], bounds[1:], strict=True):
            cell = table.slice(at, to - at)
            rep, copies, block = (cell.column(c).to_numpy() for c in ("rep", "copies", "block"))
            line, mixed = cell.column("line")[0].as_py(), cell.column("mixed")[0].as_py()
            for rows, units in _units(cell.column("vector")):
                a, b = _links(units, line, block[rows] if mixed else None, how)
                if len(a):
                    n = len(rows)
                    links = np.bincount(a, copies[rows][b], n) + np.bincount(b, copies[rows][a], n)
                    order = np.argsort(rep[rows])
                    place = np.empty(n, int)
                    place[order] = np.arange(n)
                    root = rep[rows][order][local_components(n, place[a], place[b])[place]]
                    hit = np.flatnonzero(links)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(x) for x in (rep[rows][hit], links[hit].astype(np.int64), root[hit])], names=["rep", "links", "root"]
                    )


def _links(units: np.ndarray, table: int, block: np.ndarray | None, how: Projections) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows (of different blocks, if given) that pass the count and the cosine.

    Only pairs that collide in this table and in none before it, so that each pair counts once.
    """
    codes, places = how.of(units)
    order = np.argsort(places[:, table], kind="stable")
    line = places[order, table]
    reach = np.searchsorted(line, line + how.window, "right") - np.arange(len(order)) - 1
    found_a, found_b = [], []
    for low in range(0, len(order), 256):  # a bounded number of pairs at a time
        n = reach[low : low + 256]
        a = np.repeat(np.arange(low, low + len(n)), n)
        b = a + 1 + np.arange(len(a)) - np.repeat(np.cumsum(n) - n, n)
        a, b = order[a], order[b]
        if block is not None:
            a, b = a[block[a] != block[b]], b[block[a] != block[b]]
        hits = (codes[a] == codes[b]) & (np.abs(places[a] - places[b]) <= how.window)
        fit = hits[:, table] & (hits.argmax(axis=1) == table) & (hits.sum(axis=1) >= how.min_collisions)
        a, b = a[fit], b[fit]
        fit = np.einsum("ij,ij->i", units[a], units[b]) >= how.min_cosine
        found_a.append(a[fit])
        found_b.append(b[fit])
    return np.concatenate([np.zeros(0, int), *found_a]), np.concatenate([np.zeros(0, int), *found_b])
