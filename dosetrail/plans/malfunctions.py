"""Malfunction analytics over the typed malfunction events."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dosetrail.functions.parse import parse_datetime
from dosetrail.operators.sessions import gap_sessions, with_previous
from dosetrail.plans.typed import typed_malfunction_events
from dosetrail.plans.zone import LogZone

FAULT = "fault"


def faults(zone: LogZone) -> DataFrame:
    ev = typed_malfunction_events(zone)
    return ev.where((F.col("message_type") == FAULT) & F.col("event_time").isNotNull())


def malfunctions_per_line_day(zone: LogZone) -> DataFrame:
    ev = typed_malfunction_events(zone).where(F.col("event_time").isNotNull())
    return ev.groupBy(
        "line_number", F.to_date("event_time").alias("event_date"), "message_type"
    ).agg(F.count(F.lit(1)).alias("n"))


def malfunction_type_mix_per_doser(zone: LogZone) -> DataFrame:
    ev = typed_malfunction_events(zone)
    t = F.col("message_type")
    return ev.groupBy("line_number", "doser_number").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(t == "fault").cast("long").alias("faults"),
        F.count_if(t == "warning").cast("long").alias("warnings"),
        F.count_if(t == "info").cast("long").alias("infos"),
        F.count_if(~t.isin("fault", "warning", "info") | t.isNull()).cast("long").alias("other"),
    ).withColumn("fault_share", F.col("faults") / F.col("total"))


def top_malfunction_texts_per_line(zone: LogZone, k: int = 10) -> DataFrame:
    """The ``k`` most frequent fault texts per line; counts are aggregated before ranking."""
    counts = faults_any_time(zone).groupBy("line_number", F.lower("message_text").alias("text")).agg(
        F.count(F.lit(1)).alias("n")
    )
    w = Window.partitionBy("line_number").orderBy(F.desc("n"), F.asc("text"))
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("line_number", "rank", "text", "n")
    )


def faults_any_time(zone: LogZone) -> DataFrame:
    return typed_malfunction_events(zone).where(F.col("message_type") == FAULT)


def repeated_malfunction_messages(zone: LogZone, within_seconds: int = 600) -> DataFrame:
    """Messages repeating the previous message of the same doser within the given time."""
    ev = typed_malfunction_events(zone).where(F.col("event_time").isNotNull()).withColumn(
        "text", F.lower("message_text")
    )
    keys = ["line_number", "doser_number"]
    prev = with_previous(ev, keys, ["event_time", "message_number", "text"], ["event_time", "text"])
    gap = F.timestamp_diff("SECOND", F.col("prev_event_time"), F.col("event_time"))
    return prev.where(
        F.col("prev_text").isNotNull() & (F.col("prev_text") == F.col("text")) & (gap <= within_seconds)
    ).select("line_number", "doser_number", "message_number", "event_time", "text", gap.cast("long").alias("gap_seconds"))


def fault_bursts_per_doser(zone: LogZone, quiet_seconds: int = 900, min_faults: int = 3) -> DataFrame:
    f = faults(zone)
    keys = ["line_number", "doser_number"]
    s = gap_sessions(f, keys, "event_time", quiet_seconds)
    return (
        s.groupBy(*keys, "session_start")
        .agg(
            F.max("event_time").alias("burst_end"),
            F.count(F.lit(1)).alias("faults"),
            F.count_distinct(F.lower("message_text")).alias("distinct_texts"),
        )
        .where(F.col("faults") >= min_faults)
        .select(*keys, F.col("session_start").alias("burst_start"), "burst_end", "faults", "distinct_texts")
    )


def fault_hour_profile(zone: LogZone) -> DataFrame:
    """One row per line with the number of faults in each hour of the day."""
    f = faults(zone).withColumn("h", F.hour("event_time"))
    hours = [F.count_if(F.col("h") == h).cast("long").alias(f"h{h:02d}") for h in range(24)]
    return f.groupBy("line_number").agg(*hours, F.count(F.lit(1)).alias("total"))


def fault_cascade_components(zone: LogZone, link_seconds: int = 120) -> DataFrame:
    """Cascades of faults on one line: connected components of faults at most
    ``link_seconds`` apart. On a time line these are the runs of consecutive faults with no
    gap above the link distance, so no pair join is needed."""
    nodes = faults(zone).select("line_number", "doser_number", "message_number", "event_time").distinct()
    s = gap_sessions(nodes, ["line_number"], "event_time", link_seconds)
    return (
        s.groupBy("line_number", "session_start")
        .agg(
            F.max("event_time").alias("end_time"),
            F.count(F.lit(1)).alias("faults"),
            F.count_distinct("doser_number").alias("dosers"),
        )
        .where(F.col("faults") >= 2)
        .select("line_number", F.col("session_start").alias("start_time"), "end_time", "faults", "dosers")
    )


def operator_activity_summary(zone: LogZone) -> DataFrame:
    mal = zone.malfunction_table().select(
        F.trim("PROD_DOSER_MALF_USR").alias("user_name"),
        F.col("PROD_DOSER_LINE_NUMBER").alias("line_number"),
        parse_datetime("PROD_DOSER_MALF_DT").alias("t"),
        F.lit(1).alias("m"),
        F.lit(0).alias("c"),
    )
    cfg = zone.config_change_table().select(
        F.trim("PROD_DOSER_USER").alias("user_name"),
        F.col("PROD_DOSER_LINE_NUMBER").alias("line_number"),
        parse_datetime("PROD_DOSER_CONFIG_DT").alias("t"),
        F.lit(0).alias("m"),
        F.lit(1).alias("c"),
    )
    both = mal.unionByName(cfg).where(F.col("user_name") != "")
    return both.groupBy("user_name").agg(
        F.sum("m").cast("long").alias("malfunction_records"),
        F.sum("c").cast("long").alias("config_changes"),
        F.count_distinct("line_number").alias("lines"),
        F.min("t").alias("first_seen"),
        F.max("t").alias("last_seen"),
    )


def line_doser_inventory(zone: LogZone) -> DataFrame:
    mal = zone.malfunction_table().select(
        F.col("PROD_DOSER_LINE_NUMBER").alias("line_number"), F.trim("PROD_DOSER_NUMBER").alias("doser"),
        F.lit(1).alias("m"), F.lit(0).alias("c"), F.lit(0).alias("p"),
    )
    cfg = zone.config_change_table().select(
        F.col("PROD_DOSER_LINE_NUMBER").alias("line_number"), F.trim("PROD_DOSER_NUMBER").alias("doser"),
        F.lit(0).alias("m"), F.lit(1).alias("c"), F.lit(0).alias("p"),
    )
    seam = zone.seam_table().select(
        F.col("PROD_LINE_NUMBER").alias("line_number"), F.trim("PROD_DOSER_ID").alias("doser"),
        F.lit(0).alias("m"), F.lit(0).alias("c"), F.lit(1).alias("p"),
    )
    allp = mal.unionByName(cfg).unionByName(seam).where(F.col("doser") != "")
    return allp.groupBy("line_number", "doser").agg(
        (F.max("m") > 0).alias("in_malfunction"),
        (F.max("c") > 0).alias("in_config"),
        (F.max("p") > 0).alias("in_production"),
        F.count(F.lit(1)).alias("records"),
    )


def approx_distinct_texts_per_line(zone: LogZone, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct lower-cased texts per line (2% relative std. dev.)."""
    ev = typed_malfunction_events(zone).withColumn("text", F.lower("message_text")).where(F.col("text") != "")
    return ev.groupBy("line_number").agg(
        F.approx_count_distinct("text", rsd).cast("double").alias("distinct_texts"),
        F.count(F.lit(1)).alias("records"),
    )


def approx_heavy_hitter_messages(zone: LogZone, share: float = 0.02) -> DataFrame:
    """Texts above ``share`` of all messages. Counts per text are combined map-side, so the
    shuffle carries one row per distinct text and partition; the counts are exact."""
    ev = typed_malfunction_events(zone).select(F.lower("message_text").alias("text"))
    counts = ev.groupBy("text").agg(F.count(F.lit(1)).alias("est_count"))
    total = int(counts.agg(F.sum("est_count")).first()[0] or 0)
    return counts.where(F.col("est_count") > F.lit(total * share)).select(
        "text", "est_count", F.lit(total).cast("long").alias("total")
    )
