"""Ordered-sequence operators: rows seen with those before them, and gap-based sessions per key.

A key may hold a large share of all rows, so no window runs over a whole key. Rows are dealt by key
and order into slices of similar size, and each slice is given the few rows, or the one value, that
it needs from the slices before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dosetrail.plans.storage import materialize, tasks_for

#: Columns that ``with_lookback`` adds: the slice of a row, and whether it only precedes the slice.
SLICE, BEFORE = "_slice", "_before"


def _sliced(df: DataFrame, keys: list[str], order: list[str], descending: bool, slices: int | None) -> tuple[DataFrame, int]:
    """``df`` with SLICE, which rises along keys and order, and the number of slices.

    Written, so that a slice never changes. There are as many as the rows call for, so that a slice stays as
    small in a large table as in a small one.
    """
    by = [*keys, *[F.desc(c) if descending else F.asc(c) for c in order]]
    stored = materialize(df, "unsliced")
    slices = slices or tasks_for(stored)
    dealt = stored.repartitionByRange(slices, *by)
    return materialize(dealt.withColumn(SLICE, F.spark_partition_id()), "slices"), slices


def with_lookback(
    df: DataFrame, keys: list[str], order: list[str], rows: int, descending: bool = False, slices: int | None = None
) -> DataFrame:
    """``df`` in slices, each preceded by the last ``rows`` rows of its key before it.

    A window over ``[*keys, SLICE]`` that looks back at most ``rows`` rows gives the same as one over
    the whole key. The preceding rows are copies with BEFORE true; drop them after the window.
    """
    rest = [c for c in df.columns if c not in (*keys, *order)]
    sliced, tasks = _sliced(df, keys, order, descending, slices)
    newest = Window.partitionBy(*keys, SLICE).orderBy(*[F.asc(c) if descending else F.desc(c) for c in order])
    last = sliced.withColumn("_n", F.row_number().over(newest)).where(F.col("_n") <= rows)
    tails = last.groupBy(*keys, SLICE).agg(F.sort_array(F.collect_list(F.struct(*order, *rest)), not descending).alias("_tail"))
    earlier = Window.partitionBy(*keys).orderBy(SLICE).rowsBetween(-rows, -1)
    tails = tails.select(*keys, SLICE, F.flatten(F.collect_list("_tail").over(earlier)).alias("_tail"))
    first = F.greatest(F.size("_tail") - rows, F.lit(0)) + 1
    before = tails.select(*keys, SLICE, F.inline(F.slice("_tail", first, F.lit(rows))))
    both = sliced.withColumn(BEFORE, F.lit(False)).unionByName(before.withColumn(BEFORE, F.lit(True)))
    return both.repartition(tasks, *keys, SLICE)


def with_previous(
    df: DataFrame, keys: list[str], order: list[str], cols: list[str], prefix: str = "prev_", descending: bool = False
) -> DataFrame:
    """Add ``prev_<col>`` for each of ``cols``: the value on the key's previous row in the given order."""
    seen = with_lookback(df, keys, order, 1, descending)
    w = Window.partitionBy(*keys, SLICE).orderBy(*[F.desc(c) if descending else F.asc(c) for c in order])
    return seen.select("*", *[F.lag(c).over(w).alias(prefix + c) for c in cols]).where(~F.col(BEFORE)).drop(SLICE, BEFORE)


def with_largest_so_far(
    df: DataFrame, keys: list[str], order: list[str], col: str, name: str, slices: int | None = None
) -> DataFrame:
    """Add ``name``: the largest ``col`` on the key's rows up to this one; nulls count for nothing."""
    sliced, tasks = _sliced(df, keys, order, False, slices)
    earlier = Window.partitionBy(*keys).orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    carried = sliced.groupBy(*keys, SLICE).agg(F.max(col).alias(col)).withColumn(col, F.max(col).over(earlier))
    both = sliced.withColumn(BEFORE, F.lit(False)).unionByName(carried.withColumn(BEFORE, F.lit(True)), allowMissingColumns=True)
    w = Window.partitionBy(*keys, SLICE).orderBy(F.desc(BEFORE), *order).rowsBetween(Window.unboundedPreceding, 0)
    return both.repartition(tasks, *keys, SLICE).withColumn(name, F.max(col).over(w)).where(~F.col(BEFORE)).drop(SLICE, BEFORE)


def gap_sessions(df: DataFrame, keys: list[str], ts: str, gap_seconds: int, slices: int | None = None) -> DataFrame:
    """Add ``session_start``: a row starts a new session when it follows the previous row of
    its key by more than ``gap_seconds``; every row carries the start time of its session.

    Sessions are found inside each slice. A small table with one row per key and slice then stitches
    those that cross the edge of a slice: a slice continues the last session before it when its
    first row is within the gap of the last row there.
    """
    rows, tasks = _sliced(df, keys, [ts], False, slices)
    part = [*keys, SLICE]
    rows = rows.repartition(tasks, *part)
    w = Window.partitionBy(*part).orderBy(ts)
    prev = F.lag(ts).over(w)
    new = prev.isNull() | (F.timestamp_diff("SECOND", prev, F.col(ts)) > gap_seconds)
    running = w.rowsBetween(Window.unboundedPreceding, 0)
    local = rows.withColumn("_new", new).withColumn(
        "_local", F.max(F.when(F.col("_new"), F.col(ts))).over(running)
    )
    edges = local.groupBy(*part).agg(
        F.min(ts).alias("_first"),
        F.max(ts).alias("_last"),
        F.max("_local").alias("_last_local"),
        (F.count_if("_new") > 1).alias("_break"),
    )
    wb = Window.partitionBy(*keys).orderBy(SLICE)
    prev_last = F.lag("_last").over(wb)
    cont = prev_last.isNotNull() & (F.timestamp_diff("SECOND", prev_last, F.col("_first")) <= gap_seconds)
    reset = F.when(F.col("_break"), F.col("_last_local")).when(~F.col("_cont"), F.col("_first"))
    stitched = (
        edges.withColumn("_cont", cont)
        .withColumn("_start_last", F.last(reset, ignorenulls=True).over(wb.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn(
            "_start_first",
            F.when(F.col("_cont"), F.lag("_start_last").over(wb)).otherwise(F.col("_first")),
        )
        .select(*part, "_first", "_start_first")
    )
    return (
        local.join(stitched, part)
        .withColumn(
            "session_start",
            F.when(F.col("_local") == F.col("_first"), F.col("_start_first")).otherwise(F.col("_local")),
        )
        .drop(SLICE, "_new", "_local", "_first", "_start_first")
    )
