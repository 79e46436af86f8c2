"""Incremental load: new log files are loaded as they land, each exactly once.

The landing zone is a stream of files (``dosetrail.streaming.files``). Every micro-batch loads its files with
the batch load (tables, reports, quarantine, per-file summary) under run id ``b<batch id>``;
a replayed batch overwrites its own folders. The stream keeps the paths it has seen as its state and
skips them, so a file landing again under the same path is not loaded twice. Files consumed
from a landing tree are moved to the archive by the file source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dosetrail.plans.ingest import LoadTargets, ingest_zone
from dosetrail.plans.quality import SUMMARY_COLUMNS
from dosetrail.plans.sinks import read_partials
from dosetrail.plans.zone import LogZone
from dosetrail.streaming.files import Landing, run_batches

SUMMARY_SCHEMA = (
    "path string, kind string, status string, rows bigint, blank_blocks bigint, empty_programs bigint"
)


def incremental_ingest(spark: SparkSession, landing: Landing, targets: LoadTargets, checkpoint: str) -> DataFrame:
    """Drain the landing stream and return the per-file summary of everything loaded so far."""

    def handle(zone: LogZone, batch_id: int) -> None:
        ingest_zone(zone, targets, f"b{batch_id}")

    run_batches(spark, landing, handle, checkpoint, once_per_path=True)
    return read_partials(spark, targets.summary, SUMMARY_SCHEMA).select(*SUMMARY_COLUMNS)
