"""Typed, cleaned views of the three tables for analysis; every table row is kept.

Text stays in the tables exactly as logged. These views parse date-times, decimal numbers
(with ',' or '.' as decimal point) and digit-only counters, normalise message types and texts,
and turn empty cells into nulls, so analytic queries group and compare on clean values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dosetrail.functions.parse import (
    clean_text,
    digits_to_bigint,
    digits_to_int,
    parse_datetime,
    parse_number,
)
from dosetrail.plans.zone import CONFIG_COLUMNS, MALFUNCTION_COLUMNS, LogZone


def _null_if_empty(c: F.Column) -> F.Column:
    return F.when(c != "", c)


def record_id(columns: list[str]) -> F.Column:
    """One value for each distinct record of a table, to tell records logged twice from others."""
    return F.sha2(F.concat_ws(";", *columns), 256).alias("record_id")


def typed_malfunction_events(zone: LogZone, with_file: bool = False, with_id: bool = False) -> DataFrame:
    extra = (["path"] if with_file else []) + ([record_id(MALFUNCTION_COLUMNS)] if with_id else [])
    t = zone.malfunction_table(with_file=with_file)
    return t.select(
        *extra,
        F.col("PROD_DOSER_LINE_NUMBER").alias("line_number"),
        digits_to_bigint("PROD_DOSER_MALF_MESG_NUM").alias("message_number"),
        parse_datetime("PROD_DOSER_MALF_DT").alias("event_time"),
        F.col("PROD_DOSER_NUMBER").alias("doser_number"),
        F.lower(F.regexp_replace("PROD_DOSER_MALF_MESG_TYP", r"^\s+|\s+$", "")).alias("message_type"),
        clean_text("PROD_DOSER_MALF_MESG_TXT").alias("message_text"),
        _null_if_empty(F.col("PROD_DOSER_MALF_USR")).alias("user_name"),
    )


def typed_seam_measurements(zone: LogZone, with_file: bool = False) -> DataFrame:
    extra = ["path", "line_no", "seam_offset"] if with_file else []
    t = zone.seam_table(with_file=with_file)

    def status(c: str) -> F.Column:
        return _null_if_empty(F.upper(F.trim(c)))

    return t.select(
        *extra,
        F.col("PROD_LINE_NUMBER").alias("line_number"),
        F.col("PROD_DOSER_ID").alias("doser_number"),
        digits_to_int("PROD_SEAM_PROGM_NUM").alias("program_number"),
        parse_number("PROD_SEAM_PROGM_SP_VOL").alias("program_set_vol"),
        parse_number("PROD_SEAM_PROGM_ACT_VOL").alias("program_act_vol"),
        status("PROD_SEAM_PROGM_STAT").alias("program_status"),
        parse_datetime("PROD_SEAM_DT").alias("program_time"),
        digits_to_int("PROD_SEAM_NUM").alias("seam_number"),
        status("PROD_SEAM_STAT").alias("seam_status"),
        parse_number("PROD_SEAM_SP_VOL").alias("seam_set_vol"),
        parse_number("PROD_SEAM_ACT_VOL").alias("seam_act_vol"),
        parse_number("PROD_SEAM_PRESU_MAX_SP").alias("max_p_set"),
        parse_number("PROD_SEAM_PRESU_MAX_ACT").alias("max_p_act"),
        parse_number("PROD_SEAM_PRESU_MIN_SP").alias("min_p_set"),
        parse_number("PROD_SEAM_PRESU_MIN_ACT").alias("min_p_act"),
    )


def config_changes(
    zone: LogZone, with_file: bool = False, keep_undated: bool = False, with_id: bool = False
) -> DataFrame:
    """Typed configuration changes; changes without a readable date-time are left out."""
    extra = (["path", "line_no"] if with_file else []) + ([record_id(CONFIG_COLUMNS)] if with_id else [])
    t = zone.config_change_table(with_file=with_file)
    out = t.select(
        *extra,
        F.col("PROD_DOSER_LINE_NUMBER").alias("line_number"),
        F.col("PROD_DOSER_NUMBER").alias("doser_number"),
        digits_to_bigint("PROD_DOSER_MESG_NUM").alias("message_number"),
        parse_datetime("PROD_DOSER_CONFIG_DT").alias("changed_at"),
        F.col("PROD_DOSER_PART").alias("part"),
        F.col("PROD_DOSER_PARAMT_TYPE").alias("parameter"),
        F.col("PROD_DOSER_ORG_VAL").alias("old_text"),
        F.col("PROD_DOSER_MOD_VAL").alias("new_text"),
        parse_number("PROD_DOSER_ORG_VAL").alias("old_value"),
        parse_number("PROD_DOSER_MOD_VAL").alias("new_value"),
        _null_if_empty(F.col("PROD_DOSER_USER")).alias("user_name"),
    )
    return out if keep_undated else out.where(F.col("changed_at").isNotNull())


def program_runs(seams: DataFrame) -> DataFrame:
    """Distinct program runs among typed seam rows with a program number and time.

    Also carries the run's largest set and actual program volumes.
    """
    keys = ["line_number", "doser_number", "program_number", "program_time", "program_status"]
    return (
        seams.where(F.col("program_number").isNotNull() & F.col("program_time").isNotNull())
        .groupBy(*keys)
        .agg(F.max("program_set_vol").alias("set_vol"), F.max("program_act_vol").alias("act_vol"))
    )
