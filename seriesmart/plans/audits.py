"""Profiling and data quality jobs for the raw layer."""

from pyspark.sql import DataFrame, SparkSession

from seriesmart.analysis import feeds, markets, sketches
from seriesmart.defaults import SPAN_MONTHS
from seriesmart.operators import csv_records, ingest, profile, quality
from seriesmart.plans.inputs import (
    FEEDS,
    read_all_feeds,
    read_attributes,
    read_documents,
    read_lines,
    read_panel,
    read_raw,
    read_staged,
)
from seriesmart.sources.files import checkpointed
from seriesmart.sources.tables import read_table, table_path

ARRIVAL_ORDER = ("ingested_at", "period", "series", "value", "unit", "source")


def raw_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw layer's shape, missing value counts, period range and series count."""
    return profile.profile_raw(_read_with_stored_schema(spark, data_dir, "raw_trade"))


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and stored columns of each feed."""
    return profile.table_shapes(
        {feed: _read_with_stored_schema(spark, data_dir, feed) for feed in FEEDS}
    )


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values in the raw layer, returning one row per column."""
    return profile.null_profile(_read_with_stored_schema(spark, data_dir, "raw_trade"))


def period_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest and latest periods in the raw layer."""
    return profile.period_range(read_raw(spark, data_dir))


def series_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact count of distinct series names in the raw layer."""
    return profile.series_count(read_raw(spark, data_dir))


def series_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each raw series by its mean, minimum and maximum, in whole millions."""
    return profile.series_summary(read_raw(spark, data_dir))


def distinct_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct raw series names and show which variants staging will merge."""
    return profile.profile_series_spellings(read_raw(spark, data_dir))


def head_sample(spark: SparkSession, data_dir: str, size: int = 10) -> DataFrame:
    """Return the first ``size`` raw rows in ingestion order."""
    return profile.head_sample(read_raw(spark, data_dir), ARRIVAL_ORDER, size)


def check_not_null(
    spark: SparkSession, data_dir: str, column: str = "value"
) -> DataFrame:
    """Check that a raw column has no null or NaN values before a build."""
    return quality.check_not_null(read_raw(spark, data_dir), column)


def check_row_count(
    spark: SparkSession, data_dir: str, expected: int | None = None
) -> DataFrame:
    """Check the fact row count before a build; by default, expect ``SPAN_MONTHS`` per attributes row."""
    if expected is None:
        expected = SPAN_MONTHS * read_attributes(spark, data_dir).count()
    return quality.check_row_count(read_staged(spark, data_dir), expected)


def check_group_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each series has ``SPAN_MONTHS`` rows, and flag gaps masked by duplicates."""
    return quality.series_completeness(read_staged(spark, data_dir))


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """List null and duplicate keys that violate the grain of one row per series and date."""
    return quality.find_grain_violations(read_raw(spark, data_dir))


def catalogue_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find series missing from the staged data, the catalogue or the attributes table."""
    catalogue = read_table(spark, data_dir, "series_catalogue")
    attributes = read_attributes(spark, data_dir)
    return quality.catalogue_coverage(
        read_staged(spark, data_dir), catalogue, attributes
    )


def headline_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each market's partner series sum to its headline total in each month."""
    attributes = read_attributes(spark, data_dir)
    return markets.reconcile_headlines(read_panel(spark, data_dir), attributes)


def feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the raw layer against the latest API responses and the accepted CSV files."""
    api_rows = ingest.build_raw_rows(read_documents(spark, data_dir))
    parsed_lines = checkpointed(
        csv_records.parse_csv_lines(read_lines(spark, data_dir))
    )
    csv_rows, _ = csv_records.load_strict(parsed_lines)
    return feeds.reconcile_feeds(read_raw(spark, data_dir), api=api_rows, csv=csv_rows)


def source_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each source by its initial delivery lag and the size of its revisions."""
    return feeds.score_sources(read_all_feeds(spark, data_dir))


def value_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outliers within each series, such as unit or sign errors."""
    return quality.value_outliers(read_staged(spark, data_dir))


def approx_series_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct series count per month, per year and overall."""
    return sketches.estimate_series_counts(read_staged(spark, data_dir))


def approx_heavy_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: series estimated to account for at least 1% of the rows."""
    return sketches.estimate_heavy_series(read_staged(spark, data_dir))


def _read_with_stored_schema(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read a table for profiling, using its stored schema rather than the declared one."""
    return spark.read.parquet(table_path(data_dir, name))
