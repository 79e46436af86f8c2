"""Production (program and seam) analytics over the typed seam measurements."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dosetrail.functions.parse import start_of_hour
from dosetrail.operators.sessions import BEFORE, SLICE, with_largest_so_far, with_lookback, with_previous
from dosetrail.plans.typed import config_changes, program_runs, typed_seam_measurements
from dosetrail.plans.zone import LogZone

RUN_KEYS = ["line_number", "doser_number", "program_number", "program_time", "program_status"]
NOK = "NOK"


def seam_volume_deviation(zone: LogZone) -> DataFrame:
    s = typed_seam_measurements(zone).where(
        (F.col("seam_set_vol") > 0) & F.col("seam_act_vol").isNotNull()
    )
    return s.select(
        "line_number", "doser_number", "program_number", "program_time", "seam_number",
        "seam_set_vol", "seam_act_vol",
        ((F.col("seam_act_vol") - F.col("seam_set_vol")) / F.col("seam_set_vol")).alias("deviation"),
    )


def seam_pressure_violations(zone: LogZone) -> DataFrame:
    s = typed_seam_measurements(zone)
    over = F.coalesce(F.col("max_p_act") > F.col("max_p_set"), F.lit(False))
    under = F.coalesce(F.col("min_p_act") < F.col("min_p_set"), F.lit(False))
    return s.where(over | under).select(
        "line_number", "doser_number", "program_number", "program_time", "seam_number",
        over.alias("over_max"), under.alias("under_min"), "seam_status",
    )


def runs(zone: LogZone) -> DataFrame:
    return program_runs(typed_seam_measurements(zone))


def program_nok_rate_per_line_doser(zone: LogZone) -> DataFrame:
    r = runs(zone)
    return r.groupBy("line_number", "doser_number").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("program_status") == NOK).cast("long").alias("nok_runs"),
    ).withColumn("nok_rate", F.col("nok_runs") / F.col("runs"))


def program_volume_summary(zone: LogZone) -> DataFrame:
    r = runs(zone)
    rel = F.when((F.col("set_vol") > 0) & F.col("act_vol").isNotNull(), (F.col("act_vol") - F.col("set_vol")) / F.col("set_vol"))
    return r.groupBy("line_number", "program_number").agg(
        F.count(F.lit(1)).alias("runs"),
        F.avg("set_vol").alias("mean_set_vol"),
        F.avg("act_vol").alias("mean_act_vol"),
        F.avg(rel).alias("mean_rel_dev"),
    )


def seam_status_consistency(zone: LogZone) -> DataFrame:
    s = typed_seam_measurements(zone).where(
        F.col("program_number").isNotNull() & F.col("program_time").isNotNull()
    )
    per_seam = s.select(*RUN_KEYS, "seam_number", "seam_status").distinct()
    r = per_seam.groupBy(*RUN_KEYS).agg(
        F.count(F.lit(1)).alias("seams"),
        F.count_if(F.col("seam_status") == NOK).cast("long").alias("nok_seams"),
    )
    bad = ((F.col("program_status") == "OK") & (F.col("nok_seams") > 0)) | (
        (F.col("program_status") == NOK) & (F.col("nok_seams") == 0)
    )
    return r.where(bad).select(*RUN_KEYS, "seams", "nok_seams")


def hourly_seam_throughput(zone: LogZone) -> DataFrame:
    s = typed_seam_measurements(zone).where(F.col("program_time").isNotNull())
    return s.groupBy("line_number", start_of_hour("program_time").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("seams"),
        F.count_if(F.col("seam_status") == NOK).cast("long").alias("nok_seams"),
        F.coalesce(F.sum("seam_act_vol"), F.lit(0.0)).alias("act_volume"),
    )


DOSER = ["line_number", "doser_number"]
RUN_ORDER = ["program_time", "program_number", "program_status"]


def rolling_nok_rate(zone: LogZone, window: int = 20) -> DataFrame:
    r = with_lookback(runs(zone).select(*RUN_KEYS), DOSER, RUN_ORDER, window - 1)
    w = Window.partitionBy(*DOSER, SLICE).orderBy(*RUN_ORDER).rowsBetween(-(window - 1), 0)
    is_nok = F.when(F.col("program_status") == NOK, 1).otherwise(0)
    return r.select(
        "line_number", "doser_number", "program_time", "program_number", "program_status",
        F.count(F.lit(1)).over(w).cast("int").alias("window_runs"),
        (F.sum(is_nok).over(w) / F.count(F.lit(1)).over(w)).alias("nok_rate_20"),
        BEFORE,
    ).where(~F.col(BEFORE)).drop(BEFORE)


def program_cycle_times(zone: LogZone) -> DataFrame:
    r = with_previous(runs(zone).select(*RUN_KEYS), DOSER, RUN_ORDER, ["program_time"])
    return r.select(
        "line_number", "doser_number", "program_time", "program_number", "program_status",
        F.timestamp_diff("SECOND", F.col("prev_program_time"), F.col("program_time")).alias("gap_seconds"),
    ).where(F.col("gap_seconds").isNotNull())


def seam_deviation_rank_in_run(zone: LogZone) -> DataFrame:
    d = seam_volume_deviation(zone).distinct()
    run = ["line_number", "doser_number", "program_number", "program_time"]
    w = Window.partitionBy(*run).orderBy(F.desc(F.abs("deviation")), F.asc("seam_number"), F.asc("deviation"))
    return d.select(*run, "seam_number", "deviation", F.row_number().over(w).alias("rank"))


def nok_rate_by_seam_position(zone: LogZone) -> DataFrame:
    s = typed_seam_measurements(zone).where(
        F.col("seam_number").isNotNull() & F.col("seam_status").isin("OK", NOK)
    )
    return s.groupBy("line_number", "seam_number").agg(
        F.count(F.lit(1)).alias("seams"),
        F.count_if(F.col("seam_status") == NOK).cast("long").alias("nok"),
    ).withColumn("nok_rate", F.col("nok") / F.col("seams"))


def worst_lines_per_day(zone: LogZone, top: int = 3, min_runs: int = 10) -> DataFrame:
    r = runs(zone).withColumn("run_date", F.to_date("program_time"))
    per = r.groupBy("run_date", "line_number").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("program_status") == NOK).cast("long").alias("nok_runs"),
    ).where(F.col("runs") >= min_runs).withColumn("nok_rate", F.col("nok_runs") / F.col("runs"))
    w = Window.partitionBy("run_date").orderBy(F.desc("nok_rate"), F.desc("runs"), F.asc("line_number"))
    return (
        per.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top)
        .select("run_date", "rank", "line_number", "runs", "nok_runs", "nok_rate")
    )


def latest_config_before_nok_program(zone: LogZone) -> DataFrame:
    """As-of join: for each NOK run, the doser's latest change at or before the run.

    Runs and changes are unioned per (line, doser), sorted by time with changes before runs at
    equal times, and a running 'last change so far' is carried forward over the sorted rows;
    no pairs of runs and changes are formed.
    """
    nok = runs(zone).where(F.col("program_status") == NOK).select(
        "line_number", "doser_number", "program_number", "program_time"
    ).distinct()
    ch = config_changes(zone)
    ch_rows = ch.select(
        "line_number", "doser_number",
        F.col("changed_at").alias("t"),
        F.lit(0).alias("is_run"),
        F.lit(None).cast("int").alias("program_number"),
        F.struct(
            F.col("changed_at").alias("changed_at"),
            F.col("message_number").alias("message_number"),
            F.col("part").alias("part"),
            F.col("parameter").alias("parameter"),
            F.col("new_text").alias("new_value"),
        ).alias("change"),
    )
    run_rows = nok.select(
        "line_number", "doser_number",
        F.col("program_time").alias("t"),
        F.lit(1).alias("is_run"),
        "program_number",
        F.lit(None).cast(ch_rows.schema["change"].dataType).alias("change"),
    )
    u = ch_rows.unionByName(run_rows)
    # The latest change so far is the maximum of the change structs in (changed_at, message
    # number, part, parameter) order, which is exactly the tie-break order required.
    carried = with_largest_so_far(u, DOSER, ["t", "is_run"], "change", "last").where(F.col("is_run") == 1)
    return carried.select(
        "line_number", "doser_number", "program_number",
        F.col("t").alias("program_time"),
        F.col("last.changed_at").alias("changed_at"),
        F.col("last.part").alias("part"),
        F.col("last.parameter").alias("parameter"),
        F.col("last.new_value").alias("new_value"),
    )


def approx_seam_deviation_quantiles(zone: LogZone, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of deviation per line (rank error about 1/accuracy)."""
    d = seam_volume_deviation(zone)
    q = F.percentile_approx("deviation", [0.5, 0.9, 0.99], accuracy)
    return d.groupBy("line_number").agg(F.count(F.lit(1)).alias("seams"), q.alias("q")).select(
        "line_number", "seams", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def approx_distinct_programs_per_doser(zone: LogZone, rsd: float = 0.02) -> DataFrame:
    s = typed_seam_measurements(zone).where(F.col("program_number").isNotNull())
    return s.groupBy("line_number", "doser_number").agg(
        F.approx_count_distinct("program_number", rsd).cast("double").alias("programs"),
        F.count(F.lit(1)).alias("seams"),
    )


def seam_sample_per_line(zone: LogZone, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Bernoulli sample of seam rows: a row is kept when a seeded hash of its position
    (file, line, seam offset) falls below the fraction, so each row is drawn independently,
    repeated records included, and the sample does not depend on partitioning."""
    s = typed_seam_measurements(zone, with_file=True)
    u = F.pmod(F.xxhash64(F.lit(seed), "path", "line_no", "seam_offset"), F.lit(1 << 30)) / float(1 << 30)
    return s.where(u < fraction).drop("path", "line_no", "seam_offset")
