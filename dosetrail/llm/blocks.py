"""Compare the rows of a group with each other without ever holding a whole large group.

A group of more than ``block_rows`` rows is dealt into blocks; every pair of blocks becomes a cell
of its own, so two rows of a group meet in exactly one cell, and no cell holds more than about two
blocks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pair_cells(rows: DataFrame, key: str, row_id: str, block_rows: int = 1000) -> DataFrame:
    """``rows`` with columns cell (long) and block (int), sorted by cell within partitions.

    Rows of one cell stand in one partition, one after another. Two rows of a group are to be
    compared where their blocks differ, and in cells that hold one block only.
    """
    sizes = rows.groupBy(key).agg(F.count("*").alias("size"))
    many = sizes.where(F.col("size") > block_rows).select(
        key, F.ceil(F.col("size") / block_rows).cast("int").alias("blocks")
    )
    dealt = rows.join(many, key, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64(row_id), F.col("blocks")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    cells = dealt.withColumn("other", other).withColumn(
        "cell", F.xxhash64(F.col(key), F.least("block", "other"), F.greatest("block", "other"))
    ).withColumn("mixed", F.col("block") != F.col("other"))
    return cells.drop("blocks", "other", key).repartition("cell").sortWithinPartitions("cell")
