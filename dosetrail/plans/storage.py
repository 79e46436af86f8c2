"""Shared-storage helpers: scratch folders, lineage cuts and size-checked broadcasts.

Intermediate tables are written under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), never to a machine-local temporary folder, so they survive the loss
of an executor and cut long lineages.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

# Largest in-memory size (estimated from the rows' JSON length) a side may have to be broadcast.
DEFAULT_MAX_BROADCAST_BYTES = 128 * 1024 * 1024
# Rows that one task sorts, groups or keeps in memory.
ROWS_PER_TASK = 500_000


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or the context's checkpoint dir).

    When neither is set, a ``_checkpoints`` folder under the session's warehouse directory
    (also a cluster-wide location) is used and registered as the checkpoint dir.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
        if not warehouse:
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = warehouse.rstrip("/") + "/_checkpoints"
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint root for one intermediate result."""
    return f"{checkpoint_root(spark)}/dosetrail/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh shared scratch folder and read it back (one job, lineage cut)."""
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def tasks_for(stored: DataFrame) -> int:
    """How many tasks the rows of ``stored`` need so that none has to hold more than ``ROWS_PER_TASK``.

    Call it on tables as they are stored, whose rows are counted without reading them.
    """
    return max(stored.sparkSession.sparkContext.defaultParallelism, -(-stored.count() // ROWS_PER_TASK))


def _json_bytes(df: DataFrame) -> Column:
    """Rows' summed JSON length: a cheap upper-ish bound on the in-memory size of ``df``."""
    return F.coalesce(F.sum(F.length(F.to_json(F.struct(*df.columns)))), F.lit(0)).alias("b")


def estimated_bytes(df: DataFrame) -> int:
    return int(df.agg(_json_bytes(df)).first()["b"])


def materialize_measured(df: DataFrame, name: str) -> tuple[DataFrame, int]:
    """``materialize`` and the estimated size of ``df``, taken while it is written."""
    size = Observation()
    stored = materialize(df.observe(size, _json_bytes(df)), name)
    return stored, int(size.get["b"])


def broadcast_if_small(df: DataFrame, max_bytes: int = DEFAULT_MAX_BROADCAST_BYTES) -> DataFrame:
    """Hint a broadcast only when the measured size of ``df`` is within ``max_bytes``.

    Beyond the bound the frame is returned unchanged and the planner falls back to a shuffled
    join on the key. Call it on materialized (cheap to re-read) frames only.
    """
    return F.broadcast(df) if estimated_bytes(df) <= max_bytes else df
