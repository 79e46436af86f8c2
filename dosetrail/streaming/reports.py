"""The daily production report of every line, kept up to date as logs land.

Each batch stores the records it brings (one row per distinct record, by day) and then recomputes the
report of the days it touched from everything stored for them. A late file so corrects the days its
records belong to, and a record logged or sent again changes nothing. Both tables are written by batch
and by day with overwrite, so a batch replayed after a stop leaves the same report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dosetrail.plans.sinks import read_partials
from dosetrail.plans.storage import tasks_for
from dosetrail.plans.typed import config_changes, program_runs, typed_malfunction_events, typed_seam_measurements
from dosetrail.plans.zone import LogZone
from dosetrail.streaming.files import Landing, run_batches

RECORD_SCHEMA = "line_number string, record string, record_id string, nok boolean, act_vol double, batch_id bigint, day date"
REPORT_SCHEMA = (
    "line_number string, faults bigint, config_changes bigint, runs bigint, nok_runs bigint, "
    "act_volume double, day date"
)
REPORT_COLUMNS = ["line_number", "day", "faults", "config_changes", "runs", "nok_runs", "act_volume"]


def daily_records(zone: LogZone) -> DataFrame:
    """Distinct faults, configuration changes and program runs with their line and day.

    Records without a readable time are left out. Equal records are found by as many tasks as the lines call for.
    """
    tasks = tasks_for(zone.lines)

    def flat(rows: DataFrame, record: str, time: str) -> DataFrame:
        return rows.select(
            "line_number", F.lit(record).alias("record"), "record_id", F.lit(False).alias("nok"),
            F.lit(None).cast("double").alias("act_vol"), F.to_date(time).alias("day"),
        ).repartition(tasks, "line_number", "record_id").distinct()

    faults = typed_malfunction_events(zone, with_id=True).where("message_type = 'fault' and event_time is not null")
    run_id = F.to_json(F.struct("doser_number", "program_number", "program_time", "program_status"))
    seams = typed_seam_measurements(zone).repartition(tasks, "line_number", "doser_number", "program_number", "program_time")
    runs = program_runs(seams).select(
        "line_number", F.lit("run").alias("record"), run_id.alias("record_id"),
        F.col("program_status").eqNullSafe("NOK").alias("nok"), "act_vol", F.to_date("program_time").alias("day"),
    )
    changes = flat(config_changes(zone, with_id=True), "change", "changed_at")
    return flat(faults, "fault", "event_time").unionByName(changes).unionByName(runs)


def line_day_report(records: DataFrame) -> DataFrame:
    """The report over records that may be stored more than once; a run counts with its largest volume."""
    once = records.groupBy("line_number", "day", "record", "record_id").agg(
        F.first("nok").alias("nok"), F.max("act_vol").alias("act_vol")
    )

    def count(condition: str) -> F.Column:
        return F.count_if(F.expr(condition)).cast("long")

    return once.groupBy("line_number", "day").agg(
        count("record = 'fault'").alias("faults"),
        count("record = 'change'").alias("config_changes"),
        count("record = 'run'").alias("runs"),
        count("nok").alias("nok_runs"),
        F.coalesce(F.sum("act_vol"), F.lit(0.0)).alias("act_volume"),
    )


def line_day_report_stream(spark: SparkSession, landing: Landing, out: str, checkpoint: str) -> DataFrame:
    """Drain the landing stream into the stored report below ``out`` and return it."""
    records, report = f"{out.rstrip('/')}/records", f"{out.rstrip('/')}/report"

    def handle(zone: LogZone, batch_id: int) -> None:
        own = f"{records}/batch_id={batch_id}"
        daily_records(zone).write.mode("overwrite").partitionBy("day").parquet(own)
        stored = read_partials(spark, records, RECORD_SCHEMA)
        touched = stored.where(F.col("batch_id") == batch_id).select("day").distinct()
        records_of_days = stored.join(F.broadcast(touched), "day", "left_semi")
        days = line_day_report(records_of_days.repartition(tasks_for(stored), "line_number", "day", "record_id"))
        writer = days.repartition("day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("day").parquet(report)

    run_batches(spark, landing, handle, checkpoint)
    return read_partials(spark, report, REPORT_SCHEMA).select(*REPORT_COLUMNS)
