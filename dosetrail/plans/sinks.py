"""Sinks: headerless ';'-delimited table folders, text report folders and reject tables.

Every sink writes one subfolder per run id with overwrite semantics, so re-running a run id
replaces its output instead of duplicating rows, and different runs append side by side.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SEP = ";"


def run_folder(location: str, run_id: str | int) -> str:
    return f"{location.rstrip('/')}/run_id={run_id}"


@contextmanager
def unsorted_writes(spark: SparkSession, folders: int) -> Iterator[None]:
    """Let a task write up to ``folders`` partition folders side by side.

    Spark otherwise sorts all rows by folder first, which spills them to disk when a task has many.
    """
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    spark.conf.set(name, str(folders))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def write_delimited(df: DataFrame, location: str, run_id: str | int) -> str:
    """Write rows as text lines, cells joined by ';' with no header, under ``run_id=<id>``.

    Cells never contain the separator or a line break (they come from ';'-terminated lines),
    so the text round-trips exactly: empty cells stay empty strings and spaces are kept.
    """
    path = run_folder(location, run_id)
    line = F.concat_ws(SEP, *[F.coalesce(F.col(c), F.lit("")) for c in df.columns])
    df.select(line.alias("value")).write.mode("overwrite").option("lineSep", "\n").text(path)
    return path


def read_delimited(spark: SparkSession, path: str) -> DataFrame:
    """Rows written by ``write_delimited`` as ``fields`` arrays (all cells, in order)."""
    return spark.read.option("lineSep", "\n").text(path).select(
        F.split("value", SEP, -1).alias("fields")
    )


def write_reports(report_lines: DataFrame, location: str, run_id: str | int) -> str:
    """One text folder per report (``report_name=<name>``), lines in section order.

    Lines of one report are routed to one task and sorted by section there, so each report
    folder holds one file whose program lines precede the total line. Creating the files takes longer than
    filling them, so all cores share the reports, however short they are, and each task puts its own in place.
    """
    path = run_folder(location, run_id)
    (
        report_lines.repartition(max(2, report_lines.sparkSession.sparkContext.defaultParallelism), "report_name")
        .sortWithinPartitions("report_name", "section", "value")
        .select("report_name", "value")
        .write.mode("overwrite")
        .option("lineSep", "\n")
        .option("mapreduce.fileoutputcommitter.algorithm.version", "2")
        .partitionBy("report_name")
        .text(path)
    )
    return path


def write_rejects(rejects: DataFrame, location: str, run_id: str | int) -> str:
    path = run_folder(location, run_id)
    rejects.write.mode("overwrite").parquet(path)
    return path


def read_partials(spark: SparkSession, out: str, schema: str) -> DataFrame:
    """What all runs or batches wrote below ``out`` so far; empty when there was none."""
    try:
        return spark.read.schema(schema).parquet(out)
    except Exception as err:  # an output folder that does not exist yet means no batches
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise
