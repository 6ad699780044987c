"""Jobs that build analytical reports from the monthly panel."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from seriesmart.analysis import disruptions, events, markets, sketches, trends
from seriesmart.defaults import DISRUPTION_PCT
from seriesmart.operators.panel import fill_month_spine
from seriesmart.plans.inputs import read_attributes, read_events, read_panel


def month_spine_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align every series to the full month spine and forward-fill missing values."""
    return fill_month_spine(read_panel(spark, data_dir))


def disruption_flags(
    spark: SparkSession, data_dir: str, threshold: float = DISRUPTION_PCT
) -> DataFrame:
    """List months when a series deviates beyond ``threshold`` from its trailing 12-month mean."""
    return disruptions.flag_disruptions(read_panel(spark, data_dir), threshold)


def disruption_episodes(
    spark: SparkSession, data_dir: str, threshold: float = DISRUPTION_PCT
) -> DataFrame:
    """Group consecutive disrupted months into episodes, with their duration and peak deviation."""
    return disruptions.group_disruption_episodes(
        disruption_flags(spark, data_dir, threshold)
    )


def unexplained_disruptions(
    spark: SparkSession, data_dir: str, threshold: float = DISRUPTION_PCT
) -> DataFrame:
    """Find disrupted months outside all known events, each with its most recent prior event."""
    flags = disruption_flags(spark, data_dir, threshold)
    return events.find_unexplained_disruptions(flags, read_events(spark, data_dir))


def disruption_attribution(
    spark: SparkSession, data_dir: str, threshold: float = DISRUPTION_PCT
) -> DataFrame:
    """Attribute each disrupted month of a headline series to its partners and commodities."""
    attributes = read_attributes(spark, data_dir)
    return markets.attribute_disruptions(
        read_panel(spark, data_dir), attributes, threshold
    )


def weighted_risk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each market's monthly supply risk from the risk-weighted deviations of its series."""
    return disruptions.compute_market_risk(
        read_panel(spark, data_dir), read_attributes(spark, data_dir)
    )


def approx_deviation_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate deviation quantiles per category and year, to evaluate the disruption threshold."""
    attributes = read_attributes(spark, data_dir)
    return sketches.estimate_deviation_quantiles(
        read_panel(spark, data_dir), attributes
    )


def event_overlay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annotate every monthly value with the disruption events active in that month."""
    return events.annotate_with_events(
        read_panel(spark, data_dir), read_events(spark, data_dir)
    )


def event_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' change during each event, relative to the year before the event."""
    return events.compute_event_impact(
        read_panel(spark, data_dir), read_events(spark, data_dir)
    )


def event_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trough and time to recovery for series that declined during an event."""
    return events.event_recovery(
        read_panel(spark, data_dir), read_events(spark, data_dir)
    )


def regime_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each series' level and dispersion across the economic regimes."""
    return trends.compare_regimes(read_panel(spark, data_dir))


def yoy_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each month's year-on-year change and its level relative to the first year."""
    return trends.compute_year_on_year(read_panel(spark, data_dir))


def seasonal_adjustment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each series into trend and seasonality, to separate annual cycles from shocks."""
    return trends.adjust_seasonally(read_panel(spark, data_dir))


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per series with its latest value, change, deviation and staleness."""
    return trends.get_latest_snapshot(
        read_panel(spark, data_dir), read_attributes(spark, data_dir)
    )


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the five largest increases and decreases per month and commodity category."""
    return trends.top_movers(
        read_panel(spark, data_dir), read_attributes(spark, data_dir)
    )


def volatility_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank series by volatility within each category, and include their assigned risk weight."""
    return trends.rank_volatility(
        read_panel(spark, data_dir), read_attributes(spark, data_dir)
    )


def calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up trade by category and direction into quarterly, yearly and overall totals."""
    return markets.build_calendar_rollup(
        read_panel(spark, data_dir), read_attributes(spark, data_dir)
    )


def category_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each market's monthly imports into one column per commodity category."""
    return markets.pivot_categories(
        read_panel(spark, data_dir), read_attributes(spark, data_dir)
    )


def trade_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each market's monthly and year-to-date trade balance from its headline series."""
    return markets.trade_balance(
        read_panel(spark, data_dir), read_attributes(spark, data_dir)
    )


def partner_share_shift(
    spark: SparkSession, data_dir: str, cutoff: date = date(2021, 1, 1)
) -> DataFrame:
    """Compare each partner's share of a market's imports before and after ``cutoff``."""
    attributes = read_attributes(spark, data_dir)
    return markets.partner_share_shift(read_panel(spark, data_dir), attributes, cutoff)


def supplier_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the concentration of each market's yearly imports across partners."""
    attributes = read_attributes(spark, data_dir)
    return markets.compute_supplier_concentration(
        read_panel(spark, data_dir), attributes
    )
