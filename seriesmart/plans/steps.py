"""Individual ingestion, model build and scenario steps, each run over the full input.

These steps do not write any mart tables. Use them to trace an unexpected value to the rule that
produced it, or to preview a rule's effect on a new delivery before running a build.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesmart.defaults import SEED
from seriesmart.functions import numeric
from seriesmart.functions.text import strict_date, strict_number
from seriesmart.operators import csv_records, fact, ingest, scenario, staging
from seriesmart.operators.dimensions import build_dim_date, build_dim_series
from seriesmart.operators.groups import GroupOps, apply_by_group, lookup_join
from seriesmart.operators.ordering import range_sort
from seriesmart.operators.panel import monthly_panel, with_baseline, with_change_pct
from seriesmart.plans.inputs import (
    read_all_feeds,
    read_attributes,
    read_documents,
    read_fetches,
    read_lines,
    read_panel,
    read_raw,
    read_scenario,
    read_staged,
)
from seriesmart.sources.files import checkpointed
from seriesmart.sources.payloads import decode, flatten
from seriesmart.sources.tables import read_table
from seriesmart.sources.warehouse import Warehouse


def catalogue_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the series name for each fetch whose code is in the catalogue."""
    catalogue = read_table(spark, data_dir, "series_catalogue")
    fetches = read_fetches(spark, data_dir)
    matched = ingest.join_catalogue(fetches, catalogue, fetches, "inner")
    return matched.select("fetch_id", "code", "series")


def flatten_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each usable API response into its unparsed monthly entries."""
    return flatten(decode(read_fetches(spark, data_dir)), "fetch_id")


def parse_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each date string in the responses with its parsed period."""
    return _select_entries(spark, data_dir, "date_text", "period")


def parse_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each value string in the responses with its parsed number."""
    return _select_entries(spark, data_dir, "value_text", "value")


def stamp_lineage(
    spark: SparkSession, data_dir: str, ingested_at: str | None = None
) -> DataFrame:
    """Return the rows that ingestion would write, with their unit, source and load time."""
    return ingest.build_raw_rows(read_documents(spark, data_dir), ingested_at)


def union_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all feeds by column name, matching the input of a rebuild with updates."""
    return read_all_feeds(spark, data_dir)


def strict_cast(
    spark: SparkSession,
    data_dir: str,
    files: str = "accepted",
    folder: str | None = None,
) -> DataFrame:
    """Cast delivered records using the same strict rules as the build.

    Set ``files`` to ``accepted`` to cast only files that pass validation, or to ``all`` to cast
    every file and raise on a malformed value.
    """
    if files not in ("accepted", "all"):
        raise ValueError("files must be accepted or all")
    lines = checkpointed(read_lines(spark, data_dir, folder))
    records = lines.filter(F.col("line_no") > 0)
    if files == "accepted":
        validation = csv_records.validate_files(csv_records.parse_csv_lines(lines))
        accepted = checkpointed(
            validation.filter(F.col("status") == "ok").select("file_id")
        )
        records = lookup_join(records, accepted, ["file_id"], "left_semi")
    return records.select(
        "file_id",
        F.col("line_no").alias("record_no"),
        strict_date(csv_records.get_field_by_name("period")).alias("period"),
        strict_number(csv_records.get_field_by_name("value")).alias("value"),
    )


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows that pass the staging completeness filter, otherwise unchanged."""
    return staging.drop_incomplete(read_raw(spark, data_dir))


def standardise_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw rows with staging column names, including rows that staging drops."""
    return staging.standardise(read_raw(spark, data_dir))


def trim_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the series names, units and sources that staging trims, with their row counts."""
    raw = read_raw(spark, data_dir)
    unpivoted = raw.unpivot([], ["series", "unit", "source"], "column_name", "written")
    padded = unpivoted.withColumn("trimmed", F.trim("written")).filter(
        "written != trimmed"
    )
    return padded.groupBy(*padded.columns).agg(F.count("*").alias("row_count"))


def surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ``trade_id`` with its period, untrimmed series name and value."""
    return staging.build_keyed_values(read_raw(spark, data_dir))


def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year, month and quarter of each observed date."""
    return _select_dim_date(spark, data_dir, "year", "month_num", "quarter")


def month_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month name of each observed date."""
    return _select_dim_date(spark, data_dir, "month_name")


def quarter_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarter label of each observed date."""
    return _select_dim_date(spark, data_dir, "quarter_label")


def classify_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the economic regime of each observed date."""
    return _select_dim_date(spark, data_dir, "period_label")


def series_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the display label of each observed series."""
    return _select_dim_series(spark, data_dir, "series_label")


def trade_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trade direction derived from the name of each observed series."""
    return _select_dim_series(spark, data_dir, "trade_direction")


def commodity_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the commodity category of each observed series."""
    return _select_dim_series(spark, data_dir, "commodity_category")


def risk_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the risk weight of each observed series, defaulting to 0."""
    return _select_dim_series(spark, data_dir, "disruption_risk_weight")


def join_date_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the staged values to the date dimension."""
    return fact.with_regime(
        _read_measures(spark, data_dir), classify_period(spark, data_dir)
    )


def join_series_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the staged values to the series dimension."""
    series = _select_dim_series(spark, data_dir, *fact.SERIES_ATTRIBUTES)
    measures = _read_measures(spark, data_dir)
    joined = lookup_join(measures, series, ["series_id"], "left")
    return joined.select(*measures.columns, *fact.SERIES_ATTRIBUTES)


def mom_change_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staged value's percentage change from the previous row in its series."""
    return _compute_metric(spark, data_dir, "mom_change_pct")


def rolling_3m_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trailing 3-row average for each staged value."""
    return _compute_metric(spark, data_dir, "rolling_3m_avg")


def rolling_12m_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trailing 12-row average for each staged value."""
    return _compute_metric(spark, data_dir, "rolling_12m_avg")


def deviation_from_12m_avg_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staged value's percentage deviation from its trailing 12-row average."""
    return _compute_metric(spark, data_dir, "deviation_from_12m_avg_pct")


def safe_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the panel's unrounded percentage changes and deviations, null if the base is zero."""
    percentages = with_change_pct(with_baseline(read_panel(spark, data_dir)))
    return percentages.select(
        "series_id", "date_id", "value", "change_pct", "deviation_pct"
    )


def round_half_away(spark: SparkSession, data_dir: str, digits: int = 2) -> DataFrame:
    """Round each staged value half away from zero, as in the fact table's metrics."""
    rounded = numeric.round_half_away(F.col(fact.MEASURE), digits)
    return _read_measures(spark, data_dir).withColumn("rounded", rounded)


def round_half_even(spark: SparkSession, data_dir: str, digits: int = 0) -> DataFrame:
    """Round each staged value half to even, as in summaries and projections."""
    rounded = numeric.round_half_even(F.col(fact.MEASURE), digits)
    return _read_measures(spark, data_dir).withColumn("rounded", rounded)


def ordered_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged values in the sort order of the fact export."""
    return range_sort(
        _read_measures(spark, data_dir), ["series_id", "date_id", fact.MEASURE]
    )


def table_replace(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Fully refresh a stored panel of all feeds, as a reference for the incremental jobs."""
    panel = monthly_panel(read_all_feeds(spark, data_dir))
    return Warehouse(spark, output_root).replace("panel_rebuilt", panel)


def month_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly date spine for each series in the scenario."""
    return scenario.with_month_spine(
        read_table(spark, data_dir, "scenario_params").select("series")
    )


def linear_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scenario's linear trend component."""
    return _select_scenario_component(spark, data_dir, "trend_level")


def seasonal_component(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scenario's annual seasonal component."""
    return _select_scenario_component(spark, data_dir, "seasonal")


def seeded_noise(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Return the scenario's Gaussian noise for the given seed."""
    months = scenario.with_month_spine(read_table(spark, data_dir, "scenario_params"))
    return months.select(
        "series", "period", scenario.gaussian_noise(seed).alias("noise")
    )


def clip_non_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the noise-free scenario values before and after clipping at zero."""
    return _select_scenario_component(spark, data_dir, "level").withColumn(
        "value", numeric.floor_at(F.col("level"))
    )


def _select_entries(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    entries = ingest.parse_monthly_entries(
        decode(read_fetches(spark, data_dir)), "fetch_id"
    )
    return entries.select("fetch_id", "entry_no", *columns)


def _select_dim_date(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return build_dim_date(read_staged(spark, data_dir)).select("date_id", *columns)


def _select_dim_series(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    series = build_dim_series(
        read_staged(spark, data_dir), read_attributes(spark, data_dir)
    )
    return series.select("series_id", *columns)


def _read_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return fact.select_measures(read_staged(spark, data_dir))


def _compute_metric(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    # Tied rows are identical, so the surrogate key isn't needed as a tiebreaker.
    def add_metrics(df: DataFrame, group_ops: GroupOps) -> DataFrame:
        return fact.with_metrics(df, group_ops, ["date_id", fact.MEASURE])

    measures = _read_measures(spark, data_dir)
    return apply_by_group(measures, ["series_id"], add_metrics).select(
        *measures.columns, name
    )


def _select_scenario_component(
    spark: SparkSession, data_dir: str, part: str
) -> DataFrame:
    return scenario.compute_components(*read_scenario(spark, data_dir)).select(
        "series", "period", part
    )
