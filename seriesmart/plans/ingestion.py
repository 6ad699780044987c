"""Jobs that ingest API responses, CSV files and feeds into the raw and staging layers."""

import logging

from pyspark.sql import DataFrame, SparkSession

from seriesmart.operators import csv_records, ingest, raw
from seriesmart.operators.scenario import project_scenario
from seriesmart.operators.staging import build_staging
from seriesmart.plans.build import STAGING, publish
from seriesmart.plans.inputs import (
    FEEDS,
    read_documents,
    read_fetches,
    read_lines,
    read_raw,
    read_scenario,
)
from seriesmart.schemas import RAW_COLUMNS
from seriesmart.sources.files import TABLE_CODEC, checkpointed
from seriesmart.sources.tables import read_table
from seriesmart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def ingest_payloads(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Overwrite the raw layer with the latest response for each catalogued code, and return it.

    Responses come from the ``api_payloads`` table, or from a ``folder`` of ``<code>.json`` files.
    If no series has data, the raw layer is left unchanged and the result is empty.
    """
    warehouse = Warehouse(spark, output_root)
    documents = checkpointed(
        read_documents(spark, data_dir, folder), compression=TABLE_CODEC
    )
    warehouse.report("series_without_data", ingest.find_series_without_data(documents))
    return _land_raw_if_nonempty(warehouse, ingest.build_raw_rows(documents))


def ingest_with_fallback(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Ingest API responses, falling back to the noise-free scenario for series without data.

    If there is no API or fallback data, the raw layer is left unchanged and the result is empty.
    """
    warehouse = Warehouse(spark, output_root)
    documents = checkpointed(
        read_documents(spark, data_dir, folder), compression=TABLE_CODEC
    )
    params, shocks = read_scenario(spark, data_dir)
    missing = ingest.find_series_without_data(documents)
    fallback_params = params.join(missing, "series", "left_semi")
    warehouse.report("series_filled_in", fallback_params.select("series"))
    warehouse.report("series_without_data", missing.join(params, "series", "left_anti"))

    now = raw.current_ingestion_time()
    projected = project_scenario(fallback_params, shocks, seed=None, ingested_at=now)
    return _land_raw_if_nonempty(
        warehouse, projected.unionByName(ingest.build_raw_rows(documents, now))
    )


def ingest_report(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Count the records in each catalogued code's latest response, and flag codes with none."""
    documents = read_documents(spark, data_dir, folder)
    return ingest.build_delivery_report(checkpointed(documents.drop("months")))


def payload_scan(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Classify every response as ``failed``, ``malformed``, ``empty`` or ``ok``."""
    catalogue = read_table(spark, data_dir, "series_catalogue")
    return ingest.classify_fetches(read_fetches(spark, data_dir, folder), catalogue)


def payload_rejects(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """List the dates and values that ingestion would silently coerce to null."""
    return ingest.find_rejected_fields(read_fetches(spark, data_dir, folder))


def raw_csv_sink(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Write all observations, including invalid ones, to the raw CSV layer and read them back."""
    return Warehouse(spark, output_root).land_raw(
        raw.normalise_nulls(read_raw(spark, data_dir))
    )


def union_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the raw layer and the update feed by column name, without cleaning either."""
    feeds = {feed: read_table(spark, data_dir, feed) for feed in FEEDS}
    return raw.union_feeds(feeds).select("feed", "update_id", *RAW_COLUMNS)


def csv_scan_typed(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Parse each CSV file using its own header, cast the columns and flag malformed records."""
    return csv_records.to_typed_records(
        csv_records.parse_csv_lines(read_lines(spark, data_dir, folder))
    )


def csv_scan_inferred(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Infer each CSV file's column types to detect schema drift between producers."""
    return csv_records.infer_column_types(read_lines(spark, data_dir, folder))


def csv_file_validation(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Report whether each CSV file passes strict validation, and where its first error occurs."""
    return csv_records.validate_files(
        csv_records.parse_csv_lines(read_lines(spark, data_dir, folder))
    )


def csv_to_staging(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Overwrite the staging table from CSV files, rejecting any file with a malformed record."""
    warehouse = Warehouse(spark, output_root)
    parsed = checkpointed(
        csv_records.parse_csv_lines(read_lines(spark, data_dir, folder))
    )
    accepted_records, rejected_files = csv_records.load_strict(parsed)
    warehouse.report("refused_files", rejected_files)
    return publish(warehouse, STAGING, build_staging(accepted_records))


def _land_raw_if_nonempty(warehouse: Warehouse, rows: DataFrame) -> DataFrame:
    if rows.isEmpty():
        log.error("no series has data; the raw layer is left as it is")
        return rows
    return warehouse.land_raw(rows)
