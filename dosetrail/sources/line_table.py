"""The line table as a stored table, bucketed by file.

Every job needs the layout of a line's file. Where the layouts of all files are too many to be sent to every
task, lines and layouts have to meet by path. In a bucketed table the lines already lie where their path
belongs, so only the layouts move. Long files are cut into slices, each with a bucket of its own, so a
single file never fills one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Lines of one file that lie together.
SLICE_LINES = 1_000_000
BUCKET_KEYS = ["path", "slice"]


def store_lines(lines: DataFrame, table: str, buckets: int, mode: str = "errorifexists") -> DataFrame:
    """Store ``lines`` (path, line_no, value) as ``table`` of the catalog and return it.

    Choose ``buckets`` so that one holds a few hundred megabytes. ``mode='append'`` adds the lines of files
    that landed later.
    """
    sliced = lines.select("path", "line_no", "value", slice_of("line_no").alias("slice"))
    dealt = sliced.repartition(buckets, *BUCKET_KEYS).sortWithinPartitions(*BUCKET_KEYS, "line_no")
    dealt.write.mode(mode).bucketBy(buckets, *BUCKET_KEYS).sortBy(*BUCKET_KEYS).saveAsTable(table)
    return lines.sparkSession.table(table)


def slice_of(line_no: Column | str) -> Column:
    return F.floor((F.col(line_no) if isinstance(line_no, str) else line_no) / SLICE_LINES).cast("int")


def for_each_slice(files: DataFrame) -> DataFrame:
    """``files`` once for every slice that a file of ``size_bytes`` can have; a line has a byte at least."""
    return files.withColumn("slice", F.explode(F.sequence(F.lit(0), slice_of("size_bytes"))))
