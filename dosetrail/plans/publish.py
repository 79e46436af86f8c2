"""Published copies of the tables: typed and partitioned for analysts, and without operator names."""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dosetrail.operators.routing import CONFIGURATION, MALFUNCTION, PRODUCTION
from dosetrail.plans.sinks import run_folder
from dosetrail.plans.typed import config_changes, typed_malfunction_events, typed_seam_measurements
from dosetrail.plans.zone import LogZone

TIME_COLUMN = {MALFUNCTION: "event_time", PRODUCTION: "program_time", CONFIGURATION: "changed_at"}


def publish_by_day(rows: DataFrame, time: str, location: str, run_id: int) -> DataFrame:
    """Store ``rows`` by day and line as a run of its own and return the table as readers see it.

    A run replaces every day that it has rows for, and leaves other days as they are. Rows without a
    time form a day of their own.
    """
    dated = rows.withColumn("day", F.to_date(time))
    # Rebalancing splits a busy line's day over several files and keeps small ones in one.
    spread = dated.hint("rebalance", F.col("day"), F.col("line_number"))
    spread.write.mode("overwrite").partitionBy("day", "line_number").parquet(run_folder(location, run_id))
    return published(rows, location)


def published(like: DataFrame, location: str) -> DataFrame:
    """The published table with the columns of ``like``: each day from the latest run that has it."""
    columns = [f for f in like.schema.fields if f.name != "line_number"]
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in columns]
    schema = ", ".join([*fields, "run_id bigint", "day date", "line_number string"])
    stored = like.sparkSession.read.schema(schema).parquet(location)
    latest = stored.groupBy(F.col("day").alias("_day")).agg(F.max("run_id").alias("_run"))
    return stored.join(F.broadcast(latest), F.expr("day <=> _day and run_id = _run")).drop("_day", "_run", "run_id")


def analytics_tables_by_day(zone: LogZone, location: str, run_id: int) -> DataFrame:
    """Publish the three typed tables and return, per table, day and line, what the stored tables hold."""
    sources = {
        MALFUNCTION: typed_malfunction_events(zone),
        PRODUCTION: typed_seam_measurements(zone),
        CONFIGURATION: config_changes(zone, keep_undated=True),
    }
    parts = []
    for kind, rows in sources.items():
        time = TIME_COLUMN[kind]
        table = publish_by_day(rows, time, f"{location.rstrip('/')}/{kind}", run_id)
        parts.append(table.groupBy(F.lit(kind).alias("table"), "day", "line_number").agg(
            F.count("*").alias("records"), F.min(time).alias("first_time"), F.max(time).alias("last_time")
        ))
    return reduce(DataFrame.unionByName, parts)


def pseudonym(text: Column, key: str) -> Column:
    """HMAC-SHA256 of ``text`` under ``key``: stable for one key, and not to be found without it."""
    secret = hashlib.sha256(key.encode()).digest().ljust(64, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in secret)) for pad in (0x36, 0x5C))
    digest = F.unhex(F.sha2(F.concat(inner, F.encode(text, "UTF-8")), 256))
    return F.sha2(F.concat(outer, digest), 256)


def pseudonymised_operator_export(zone: LogZone, key: str, location: str, run_id: str | int) -> DataFrame:
    """Write the malfunction and configuration records with pseudonyms in place of user names.

    Returns them as stored: table, fields (the cells with an empty user cell) and operator. The key
    is part of the query plan, so keep event logs of this job as safe as the key.
    """
    parts = []
    for kind, rows, user in (
        (MALFUNCTION, zone.malfunction_table(), "PROD_DOSER_MALF_USR"),
        (CONFIGURATION, zone.config_change_table(), "PROD_DOSER_USER"),
    ):
        cells = F.array(*[F.lit("") if c == user else F.col(c) for c in rows.columns])
        name = F.trim(user)
        parts.append(rows.select(
            F.lit(kind).alias("table"), cells.alias("fields"), F.when(name != "", pseudonym(name, key)).alias("operator")
        ))
    path = run_folder(location, run_id)
    parts[0].unionByName(parts[1]).write.mode("overwrite").parquet(path)
    return zone.spark.read.parquet(path)
