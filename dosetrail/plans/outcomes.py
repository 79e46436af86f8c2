"""What goes with rejected program runs: control limits, machine settings and preceding faults."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dosetrail.functions.parse import start_of_hour
from dosetrail.operators.sessions import with_largest_so_far
from dosetrail.plans.config import PARAM_KEYS
from dosetrail.plans.malfunctions import faults
from dosetrail.plans.production import DOSER, NOK, runs, seam_volume_deviation
from dosetrail.plans.storage import materialize
from dosetrail.plans.typed import config_changes
from dosetrail.plans.zone import LogZone

#: How long after a fault a run still counts as following it.
FOLLOWS_SECONDS = 600


def doser_volume_control_chart(zone: LogZone, sigmas: float = 3.0, tolerance: float = 1e-9) -> DataFrame:
    """Hours in which a doser's mean seam deviation leaves the control limits around its own mean.

    Seams are summed up by hour first; mean and deviation of a doser then come from its hours.
    """
    seams = seam_volume_deviation(zone).where("program_time is not null")
    hours = seams.groupBy(*DOSER, start_of_hour("program_time").alias("hour_start")).agg(
        F.count("*").alias("seams"), F.avg("deviation").alias("mean_deviation"), F.var_pop("deviation").alias("spread")
    )
    doser = Window.partitionBy(*DOSER)
    total = F.sum("seams").over(doser)
    centred = hours.withColumn("total", total).withColumn(
        "centre", F.sum(F.col("seams") * F.col("mean_deviation")).over(doser) / total
    )
    squares = F.sum(F.expr("seams * (spread + power(mean_deviation - centre, 2))")).over(doser)
    sigma = F.when(F.col("total") > 1, F.sqrt(squares / (F.col("total") - 1)))
    limited = centred.withColumn("reach", sigmas * sigma / F.sqrt("seams"))
    outside = F.abs(F.col("mean_deviation") - F.col("centre")) > F.col("reach") + tolerance
    return limited.select(
        *DOSER, "hour_start", "seams", "mean_deviation",
        (F.col("centre") - F.col("reach")).alias("lower_limit"),
        (F.col("centre") + F.col("reach")).alias("upper_limit"),
        F.coalesce(outside, F.lit(False)).alias("out_of_control"),
    )


def _runs_by_time(zone: LogZone) -> DataFrame:
    """Runs and rejected runs per doser and time."""
    return runs(zone).groupBy(*DOSER, "program_time").agg(
        F.count("*").alias("runs"), F.count_if(F.col("program_status") == NOK).alias("nok_runs")
    )


def nok_rate_by_setting(zone: LogZone) -> DataFrame:
    """Share of rejected runs under each value of every doser parameter.

    A run meets each parameter of its doser once, with the last change before it; runs and changes
    are read in time order, so no run is paired with changes that are not in force.
    """
    changes = config_changes(zone).select(
        *PARAM_KEYS, F.col("changed_at").alias("t"), F.lit(0).alias("is_run"),
        F.struct("changed_at", "message_number", "new_text", "user_name").alias("change"),
    )
    parameters = changes.select(*PARAM_KEYS).distinct()
    met = _runs_by_time(zone).join(parameters, DOSER).withColumnRenamed("program_time", "t").withColumn("is_run", F.lit(1))
    in_order = changes.unionByName(met, allowMissingColumns=True)
    seen = with_largest_so_far(in_order, PARAM_KEYS, ["t", "is_run"], "change", "last").where("is_run = 1 and last is not null")
    setting = F.replace(F.trim("last.new_text"), F.lit(","), F.lit("."))
    per_doser = seen.groupBy("part", "parameter", setting.alias("setting"), *DOSER).agg(
        F.sum("runs").alias("runs"), F.sum("nok_runs").alias("nok_runs")
    )
    return per_doser.groupBy("part", "parameter", "setting").agg(
        F.count("*").alias("dosers"), F.sum("runs").alias("runs"), F.sum("nok_runs").alias("nok_runs")
    ).withColumn("nok_rate", F.col("nok_runs") / F.col("runs"))


def nok_rate_after_faults(zone: LogZone) -> DataFrame:
    """How often runs within ten minutes after a fault text are rejected, against all runs.

    Time is cut into pieces of ten minutes. Only the first and last fault of a text in a piece matter: a
    run follows the text if its own piece has one before it, or the piece before has one near enough.
    """
    def seconds(time: str) -> F.Column:
        return F.timestamp_diff("SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col(time))

    text = F.trim(F.substring_index(F.lower("message_text"), "detail:", 1))
    piece = F.floor(F.col("s") / FOLLOWS_SECONDS)
    pieces = faults(zone).select(*DOSER, text.alias("text"), seconds("event_time").alias("s")).groupBy(
        *DOSER, "text", piece.alias("piece")
    ).agg(F.min("s").alias("first"), F.max("s").alias("last"))
    timed = materialize(_runs_by_time(zone), "runs-by-time").withColumn("s", seconds("program_time"))
    overall = timed.agg(F.sum("nok_runs") / F.sum("runs")).first()[0]
    near = timed.withColumn("own", piece).withColumn("piece", F.explode(F.array(F.col("own"), F.col("own") - 1)))
    follows = F.when(F.col("piece") == F.col("own"), F.col("first") <= F.col("s")).otherwise(
        F.col("last") >= F.col("s") - FOLLOWS_SECONDS
    )
    hits = near.join(pieces, [*DOSER, "piece"]).where(follows).select(*DOSER, "s", "text", "runs", "nok_runs").distinct()
    rate = F.col("nok_runs") / F.col("runs")
    return hits.groupBy("text").agg(F.sum("runs").alias("runs"), F.sum("nok_runs").alias("nok_runs")).select(
        "text", "runs", "nok_runs", rate.alias("nok_rate"),
        (rate / F.lit(overall or None).cast("double")).alias("lift"),
    )
