"""Streaming jobs. Each processes the available input files and returns its output table.

Rerun a job with the same ``output_root`` to resume from its checkpoint, or set
``poll_seconds`` to keep it running.
"""

from pyspark.sql import DataFrame, SparkSession

from seriesmart.models.histories import histories
from seriesmart.operators.ingest import parse_monthly_entries, join_catalogue
from seriesmart.operators.panel import PANEL_KEY, monthly_panel
from seriesmart.operators.revisions import changed_metrics, winning_updates
from seriesmart.operators.staging import clean_raw
from seriesmart.plans.inputs import read_fetches, read_panel
from seriesmart.sources.payloads import decode
from seriesmart.sources.tables import read_table, stream_table
from seriesmart.sources.warehouse import Warehouse
from seriesmart.streaming import monitoring
from seriesmart.streaming.alerts import detect_deviation_alerts
from seriesmart.streaming.sinks import TableSink


def stream_payload_ingest(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Append the monthly entries of every valid, catalogued API response to a raw table."""
    decoded_df = decode(stream_table(spark, data_dir, "api_payloads"))
    catalogue_df = read_table(spark, data_dir, "series_catalogue")
    matched_df = join_catalogue(
        decoded_df, catalogue_df, read_fetches(spark, data_dir), "inner"
    )
    entries_df = parse_monthly_entries(
        matched_df, "fetch_id", "series", "fetched_at"
    ).select("fetch_id", "entry_no", "series", "period", "value", "fetched_at")
    return TableSink(spark, "raw_fetched_months", output_root, poll_seconds).append(
        entries_df
    )


def stream_staging(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Clean the update feed into a staging table, dropping duplicates however late they arrive."""
    return TableSink(spark, "stg_updates", output_root, poll_seconds).append_once(
        stream_table(spark, data_dir, "trade_updates"),
        prepare=lambda batch_df: clean_raw(batch_df, "update_id"),
        key="update_id",
    )


def stream_latest_values(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Upsert the latest value per series and month into a table initialised from the raw layer."""
    return TableSink(spark, "latest_values", output_root, poll_seconds).merge(
        stream_table(spark, data_dir, "trade_updates"),
        prepare=monthly_panel,
        keys=PANEL_KEY,
        combine=winning_updates,
        initial=lambda: read_panel(spark, data_dir),
        grouped=False,
    )


def stream_fact_metrics(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain window metrics, recomputing later months when a value arrives late or is revised."""
    metrics_df = TableSink(spark, "live_metrics", output_root, poll_seconds).merge(
        stream_table(spark, data_dir, "raw_trade"),
        prepare=monthly_panel,
        keys=PANEL_KEY,
        combine=changed_metrics,
    )
    return metrics_df.drop("ingested_at")


def stream_disruption_alerts(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Write one alert per update whose deviation from its series baseline exceeds the threshold."""
    warehouse = Warehouse(spark, output_root)
    # Snapshot the history on the first run so that alerts stay consistent across restarts.
    if not warehouse.has("alert_history"):
        warehouse.replace("alert_history", histories(read_panel(spark, data_dir)))
    history_df = warehouse.read("alert_history")
    return TableSink(
        spark, "disruption_alerts", warehouse.root, poll_seconds
    ).append_once(
        stream_table(spark, data_dir, "trade_updates"),
        prepare=lambda batch_df: detect_deviation_alerts(batch_df, history_df),
        key="update_id",
    )


def stream_load_monitor(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain running counts of received, incomplete and late rows per load date."""
    counts_df = monitoring.daily_load_counts(stream_table(spark, data_dir, "raw_trade"))
    return TableSink(spark, "load_monitor", output_root, poll_seconds).keep_totals(
        counts_df
    )


def stream_fetch_health(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Track the API fetch failure rate in three-hour windows that slide every hour."""
    health_df = monitoring.fetch_health(stream_table(spark, data_dir, "api_payloads"))
    return TableSink(spark, "fetch_health", output_root, poll_seconds).keep_totals(
        health_df
    )


def stream_fetch_sessions(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Sessionise fetches by code and flag the sessions that ended in a failure."""
    sessions_df = TableSink(spark, "fetch_sessions", output_root, poll_seconds).merge(
        stream_table(spark, data_dir, "api_payloads"),
        prepare=monitoring.session_fragments,
        keys=("code", "first_at"),
        combine=monitoring.stitch_sessions,
    )
    return monitoring.session_outcomes(sessions_df)
