"""Query functions: each takes (spark, tables folder) and returns one DataFrame.

The folder holds the landing zone as Parquet tables (``log_lines``, ``landing_files`` and, for
restart-aware loads, ``load_journal``). Each function builds a fresh ``LogZone`` over it and
returns its result as a DataFrame; nothing is collected. Jobs that load or merge also write their output.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession

from dosetrail.operators import routing
from dosetrail.plans import (
    archive,
    config,
    deliveries,
    ingest,
    malfunctions,
    models,
    outcomes,
    production,
    publish,
    quality,
    typed,
)
from dosetrail.plans.sinks import write_rejects
from dosetrail.plans.storage import scratch_path
from dosetrail.plans.zone import LogZone
from dosetrail.sources import tables


# Jobs that write use fresh folders under the shared checkpoint root.
DEFAULT_RUN_ID = "1"


def _zone(spark: SparkSession, folder: str) -> LogZone:
    return LogZone.from_tables(spark, folder)


# ---- files and layouts --------------------------------------------------------------------
def landing_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return routing.landing_manifest(tables.landing_files(spark, folder))


def log_kind_routing(spark: SparkSession, folder: str) -> DataFrame:
    return routing.log_kind_routing(tables.landing_files(spark, folder))


def file_headers(spark: SparkSession, folder: str) -> DataFrame:
    return quality.file_headers(_zone(spark, folder))


def flat_block_widths(spark: SparkSession, folder: str) -> DataFrame:
    return quality.flat_block_widths(_zone(spark, folder))


def program_seam_layouts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.program_seam_layouts(_zone(spark, folder))


def unrouted_files(spark: SparkSession, folder: str) -> DataFrame:
    return quality.unrouted_files(_zone(spark, folder))


# ---- the three tables ---------------------------------------------------------------------
def _loaded_table(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    targets = ingest.LoadTargets.under(scratch_path(spark, "load"))
    return ingest.load_table(_zone(spark, folder), kind, targets, DEFAULT_RUN_ID)


def malfunction_table(spark: SparkSession, folder: str) -> DataFrame:
    return _loaded_table(spark, folder, routing.MALFUNCTION)


def config_change_table(spark: SparkSession, folder: str) -> DataFrame:
    return _loaded_table(spark, folder, routing.CONFIGURATION)


def seam_table(spark: SparkSession, folder: str) -> DataFrame:
    return _loaded_table(spark, folder, routing.PRODUCTION)


def typed_malfunction_events(spark: SparkSession, folder: str) -> DataFrame:
    return typed.typed_malfunction_events(_zone(spark, folder))


def typed_seam_measurements(spark: SparkSession, folder: str) -> DataFrame:
    return typed.typed_seam_measurements(_zone(spark, folder))


# ---- quality ------------------------------------------------------------------------------
def blank_block_counts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.blank_block_counts(_zone(spark, folder))


def empty_seam_counts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.empty_seam_counts(_zone(spark, folder))


def empty_program_counts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.empty_program_counts(_zone(spark, folder))


def malfunction_gap_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.malfunction_gap_report(_zone(spark, folder))


def config_gap_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.config_gap_report(_zone(spark, folder))


def seam_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.seam_quality_report(_zone(spark, folder))


def malformed_record_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    rejects = quality.malformed_record_quarantine(_zone(spark, folder))
    return spark.read.parquet(write_rejects(rejects, scratch_path(spark, "quarantine"), DEFAULT_RUN_ID))


def repeated_header_lines(spark: SparkSession, folder: str) -> DataFrame:
    return quality.repeated_header_lines(_zone(spark, folder))


def truncated_lines(spark: SparkSession, folder: str) -> DataFrame:
    return quality.truncated_lines(_zone(spark, folder))


def header_layout_drift(spark: SparkSession, folder: str) -> DataFrame:
    return quality.header_layout_drift(_zone(spark, folder))


def duplicate_file_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_file_deliveries(_zone(spark, folder))


def repeated_records(spark: SparkSession, folder: str) -> DataFrame:
    return quality.repeated_records(_zone(spark, folder))


def late_file_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return quality.late_file_arrivals(_zone(spark, folder))


def off_date_records(spark: SparkSession, folder: str) -> DataFrame:
    return quality.off_date_records(_zone(spark, folder))


def line_daily_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    return quality.line_daily_scorecard(_zone(spark, folder))


# ---- malfunctions -------------------------------------------------------------------------
def malfunctions_per_line_day(spark: SparkSession, folder: str) -> DataFrame:
    return malfunctions.malfunctions_per_line_day(_zone(spark, folder))


def malfunction_type_mix_per_doser(spark: SparkSession, folder: str) -> DataFrame:
    return malfunctions.malfunction_type_mix_per_doser(_zone(spark, folder))


def top_malfunction_texts_per_line(spark: SparkSession, folder: str) -> DataFrame:
    return malfunctions.top_malfunction_texts_per_line(_zone(spark, folder))


def repeated_malfunction_messages(spark: SparkSession, folder: str) -> DataFrame:
    return malfunctions.repeated_malfunction_messages(_zone(spark, folder))


def fault_bursts_per_doser(spark: SparkSession, folder: str) -> DataFrame:
    return malfunctions.fault_bursts_per_doser(_zone(spark, folder))


def fault_hour_profile(spark: SparkSession, folder: str) -> DataFrame:
    return malfunctions.fault_hour_profile(_zone(spark, folder))


def fault_cascade_components(spark: SparkSession, folder: str) -> DataFrame:
    return malfunctions.fault_cascade_components(_zone(spark, folder))


def operator_activity_summary(spark: SparkSession, folder: str) -> DataFrame:
    return malfunctions.operator_activity_summary(_zone(spark, folder))


def line_doser_inventory(spark: SparkSession, folder: str) -> DataFrame:
    return malfunctions.line_doser_inventory(_zone(spark, folder))


def approx_distinct_texts_per_line(spark: SparkSession, folder: str) -> DataFrame:
    return malfunctions.approx_distinct_texts_per_line(_zone(spark, folder))


def approx_heavy_hitter_messages(spark: SparkSession, folder: str) -> DataFrame:
    return malfunctions.approx_heavy_hitter_messages(_zone(spark, folder))


# ---- configuration ------------------------------------------------------------------------
def config_change_chain_breaks(spark: SparkSession, folder: str) -> DataFrame:
    return config.config_change_chain_breaks(_zone(spark, folder))


def current_doser_settings_upsert(spark: SparkSession, folder: str) -> DataFrame:
    return config.current_doser_settings_upsert(_zone(spark, folder), scratch_path(spark, "settings"), DEFAULT_RUN_ID)


def doser_settings_history(spark: SparkSession, folder: str) -> DataFrame:
    return config.doser_settings_history(_zone(spark, folder), scratch_path(spark, "history"), DEFAULT_RUN_ID)


def config_changes_per_user_day(spark: SparkSession, folder: str) -> DataFrame:
    return config.config_changes_per_user_day(_zone(spark, folder))


def parameter_change_deltas(spark: SparkSession, folder: str) -> DataFrame:
    return config.parameter_change_deltas(_zone(spark, folder))


def malfunction_after_config_change(spark: SparkSession, folder: str) -> DataFrame:
    return config.malfunction_after_config_change(_zone(spark, folder))


def operator_doser_components(spark: SparkSession, folder: str) -> DataFrame:
    return config.operator_doser_components(_zone(spark, folder))


# ---- production ---------------------------------------------------------------------------
def seam_volume_deviation(spark: SparkSession, folder: str) -> DataFrame:
    return production.seam_volume_deviation(_zone(spark, folder))


def seam_pressure_violations(spark: SparkSession, folder: str) -> DataFrame:
    return production.seam_pressure_violations(_zone(spark, folder))


def program_nok_rate_per_line_doser(spark: SparkSession, folder: str) -> DataFrame:
    return production.program_nok_rate_per_line_doser(_zone(spark, folder))


def program_volume_summary(spark: SparkSession, folder: str) -> DataFrame:
    return production.program_volume_summary(_zone(spark, folder))


def seam_status_consistency(spark: SparkSession, folder: str) -> DataFrame:
    return production.seam_status_consistency(_zone(spark, folder))


def hourly_seam_throughput(spark: SparkSession, folder: str) -> DataFrame:
    return production.hourly_seam_throughput(_zone(spark, folder))


def rolling_nok_rate(spark: SparkSession, folder: str) -> DataFrame:
    return production.rolling_nok_rate(_zone(spark, folder))


def program_cycle_times(spark: SparkSession, folder: str) -> DataFrame:
    return production.program_cycle_times(_zone(spark, folder))


def seam_deviation_rank_in_run(spark: SparkSession, folder: str) -> DataFrame:
    return production.seam_deviation_rank_in_run(_zone(spark, folder))


def nok_rate_by_seam_position(spark: SparkSession, folder: str) -> DataFrame:
    return production.nok_rate_by_seam_position(_zone(spark, folder))


def worst_lines_per_day(spark: SparkSession, folder: str) -> DataFrame:
    return production.worst_lines_per_day(_zone(spark, folder))


def latest_config_before_nok_program(spark: SparkSession, folder: str) -> DataFrame:
    return production.latest_config_before_nok_program(_zone(spark, folder))


def approx_seam_deviation_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return production.approx_seam_deviation_quantiles(_zone(spark, folder))


def approx_distinct_programs_per_doser(spark: SparkSession, folder: str) -> DataFrame:
    return production.approx_distinct_programs_per_doser(_zone(spark, folder))


def seam_sample_per_line(spark: SparkSession, folder: str) -> DataFrame:
    return production.seam_sample_per_line(_zone(spark, folder))


def doser_volume_control_chart(spark: SparkSession, folder: str) -> DataFrame:
    return outcomes.doser_volume_control_chart(_zone(spark, folder))


def nok_rate_by_setting(spark: SparkSession, folder: str) -> DataFrame:
    return outcomes.nok_rate_by_setting(_zone(spark, folder))


def nok_rate_after_faults(spark: SparkSession, folder: str) -> DataFrame:
    return outcomes.nok_rate_after_faults(_zone(spark, folder))


# ---- loads, sinks and archiving -----------------------------------------------------------
def ingest_landing_zone(spark: SparkSession, folder: str) -> DataFrame:
    targets = ingest.LoadTargets.under(scratch_path(spark, "ingest"))
    return ingest.ingest_landing_zone(
        spark, tables.log_lines(spark, folder), tables.landing_files(spark, folder), targets, DEFAULT_RUN_ID
    )


def ingest_restart_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    root = scratch_path(spark, "restart")
    journal = tables.load_journal(spark, folder)
    next_run = int(journal.agg({"run_id": "max"}).first()[0] or 0) + 1
    return ingest.ingest_restart_after_stop(
        spark,
        tables.log_lines(spark, folder),
        tables.landing_files(spark, folder),
        journal,
        ingest.LoadTargets.under(root),
        f"{root}/journal",
        next_run,
    )


def quality_report_files(spark: SparkSession, folder: str) -> DataFrame:
    targets = ingest.LoadTargets.under(scratch_path(spark, "reports"))
    return ingest.write_quality_reports(_zone(spark, folder), targets, DEFAULT_RUN_ID)


def delimited_table_export(spark: SparkSession, folder: str) -> DataFrame:
    targets = ingest.LoadTargets.under(scratch_path(spark, "export"))
    return ingest.export_tables(_zone(spark, folder), targets, DEFAULT_RUN_ID)


def archive_consumed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Archive plan of consumed files; nothing is moved, as the tables are not a file tree."""
    return archive.consumed_files(
        tables.landing_files(spark, folder), tables.load_journal(spark, folder), "archive"
    )


def missing_log_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return deliveries.missing_log_deliveries(_zone(spark, folder))


def strict_file_load(spark: SparkSession, folder: str) -> DataFrame:
    targets = ingest.LoadTargets.under(scratch_path(spark, "strict-load"))
    return deliveries.strict_file_load(_zone(spark, folder), targets, DEFAULT_RUN_ID)


def double_count_repair(spark: SparkSession, folder: str) -> DataFrame:
    targets = ingest.LoadTargets.under(scratch_path(spark, "repair"))
    return deliveries.double_count_repair(
        _zone(spark, folder), tables.load_journal(spark, folder), targets, DEFAULT_RUN_ID
    )


def analytics_tables_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return publish.analytics_tables_by_day(_zone(spark, folder), scratch_path(spark, "analytics"), int(DEFAULT_RUN_ID))


def pseudonymised_operator_export(spark: SparkSession, folder: str, key: str | None = None) -> DataFrame:
    """Without a key a fresh one is drawn, so pseudonyms then agree within this export only."""
    return publish.pseudonymised_operator_export(
        _zone(spark, folder), key or secrets.token_hex(32), scratch_path(spark, "pseudonymised"), DEFAULT_RUN_ID
    )


# ---- models -------------------------------------------------------------------------------
def seam_nok_classifier(spark: SparkSession, folder: str) -> DataFrame:
    return models.seam_nok_classifier(_zone(spark, folder))


def program_profile_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return models.program_profile_clusters(_zone(spark, folder))


def seam_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    return models.seam_anomaly_scores(_zone(spark, folder))


def malfunction_forecast_per_line(spark: SparkSession, folder: str) -> DataFrame:
    return models.malfunction_forecast_per_line(_zone(spark, folder))


def message_text_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return models.message_text_clusters(_zone(spark, folder), tables.message_glossary(spark, folder))
