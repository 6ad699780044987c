"""Readers for the inputs shared by most jobs."""

from pyspark.sql import DataFrame, SparkSession

from seriesmart.operators.ingest import get_latest_documents
from seriesmart.operators.panel import build_partitioned_panel
from seriesmart.operators.raw import union_all
from seriesmart.operators.staging import clean_raw
from seriesmart.schemas import RAW_COLUMNS
from seriesmart.sources.deliveries import lines_from_folder, lines_from_table
from seriesmart.sources.payloads import read_payload_folder
from seriesmart.sources.tables import read_table

FEEDS = ("raw_trade", "trade_updates")


def read_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw layer."""
    return read_table(spark, data_dir, "raw_trade")


def read_all_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw layer and the update feed, and union their raw columns."""
    return union_all(
        read_table(spark, data_dir, feed).select(*RAW_COLUMNS) for feed in FEEDS
    )


def read_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the raw layer, without assigning a surrogate key."""
    return clean_raw(read_raw(spark, data_dir))


def read_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest value per series and month from the raw layer."""
    return build_partitioned_panel(read_raw(spark, data_dir))


def read_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the series attributes."""
    return read_table(spark, data_dir, "series_attributes")


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the disruption events, leaving their dates as unparsed strings."""
    return read_table(spark, data_dir, "disruption_events")


def read_scenario(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the scenario parameters and shocks."""
    params = read_table(spark, data_dir, "scenario_params")
    return params, read_table(spark, data_dir, "scenario_shocks")


def read_fetches(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Read API responses from ``folder`` if given, otherwise from the ``api_payloads`` table."""
    if folder:
        return read_payload_folder(spark, folder)
    return read_table(spark, data_dir, "api_payloads")


def read_documents(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Read and parse the latest response for each catalogued code."""
    catalogue = read_table(spark, data_dir, "series_catalogue")
    return get_latest_documents(read_fetches(spark, data_dir, folder), catalogue)


def read_lines(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Read CSV lines from ``folder`` if given, otherwise from the ``csv_files`` table."""
    if folder:
        return lines_from_folder(spark, folder)
    return lines_from_table(read_table(spark, data_dir, "csv_files"))
