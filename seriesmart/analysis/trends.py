"""Per-series trend analysis: regimes, year-on-year change, seasonality and peer rankings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seriesmart.defaults import FIRST_MONTH, REGIMES
from seriesmart.functions.dates import classify_period, month_step
from seriesmart.functions.numeric import safe_pct
from seriesmart.operators.dimensions import coalesce_unknown, with_series_attributes
from seriesmart.operators.groups import with_rank
from seriesmart.operators.panel import (
    repartition_by_series,
    ordered_series_window,
    series_window,
    with_baseline,
    with_change_pct,
    with_monthly_change,
)
from seriesmart.sources.files import checkpointed


def compare_regimes(panel: DataFrame) -> DataFrame:
    """Compute each series' mean and stddev per regime, and its change from the first regime."""
    regime_stats = (
        repartition_by_series(panel)
        .groupBy("series_id", classify_period(F.col("date_id")).alias("period_label"))
        .agg(
            F.count("*").alias("month_count"),
            F.avg("value").alias("mean_value"),
            F.stddev_samp("value").alias("stddev_value"),
        )
    )
    first_label, _ = REGIMES[0]
    first_mean = F.max(
        F.when(F.col("period_label") == first_label, F.col("mean_value"))
    )
    change = safe_pct(F.col("mean_value"), first_mean.over(series_window()))
    return regime_stats.withColumn("change_pct", change)


def compute_year_on_year(
    panel: DataFrame, base_year: int = FIRST_MONTH.year
) -> DataFrame:
    """Compute each month's year-on-year change and its index relative to ``base_year``."""
    value = F.col("value")
    month_window = series_window().orderBy("t")
    full_window = month_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    with_references = panel.withColumn("t", month_step("date_id")).withColumns(
        {
            "prior_value": F.max(value).over(month_window.rangeBetween(-12, -12)),
            "base": F.avg(F.when(F.year("date_id") == base_year, value)).over(
                full_window
            ),
        }
    )
    return with_references.select(
        "series_id",
        "date_id",
        "value",
        "prior_value",
        safe_pct(value, F.col("prior_value")).alias("yoy_change_pct"),
        (F.try_divide(value, F.col("base")) * 100).alias(f"index_{base_year}"),
    )


def adjust_seasonally(panel: DataFrame) -> DataFrame:
    """Seasonally adjust using classical additive decomposition with a centred 12-month trend.

    ``trend`` requires a full 13-month window; ``seasonal`` requires a trend for each calendar month.
    """
    window = ordered_series_window()
    value = F.col("value")
    start_month = F.lag("date_id", 6).over(window)
    end_month = F.lead("date_id", 6).over(window)
    endpoint_sum = F.lag(value, 6).over(window) + F.lead(value, 6).over(window)
    moving_avg = (F.sum(value).over(window.rowsBetween(-5, 5)) + endpoint_sum / 2) / 12
    with_trend = panel.withColumns(
        {
            "trend": F.when(F.add_months(start_month, 12) == end_month, moving_avg),
            "month": F.month("date_id"),
        }
    )
    # These 12 aggregates reuse the existing sort order. If any is null, their mean is null.
    effects = [
        F.avg(F.when(F.col("month") == month, value - F.col("trend"))).over(
            series_window()
        )
        for month in range(1, 13)
    ]
    mean_effect = sum(F.get("effects", index) for index in range(12)) / 12
    seasonal = F.get("effects", F.col("month") - 1) - mean_effect
    return (
        with_trend.withColumn("effects", F.array(*effects))
        .select("series_id", "date_id", "value", "trend", seasonal.alias("seasonal"))
        .withColumn("adjusted", value - F.col("seasonal"))
    )


def get_latest_snapshot(panel: DataFrame, attributes: DataFrame) -> DataFrame:
    """Return the latest row per series and how many months it lags the panel's latest month."""
    metrics = with_change_pct(with_baseline(panel))
    is_latest = F.lead("date_id").over(ordered_series_window()).isNull()
    latest = checkpointed(
        metrics.withColumn("is_latest", is_latest).filter("is_latest")
    )
    max_date = latest.agg(F.max("date_id")).scalar()
    return (
        with_series_attributes(latest, attributes)
        .withColumn("newest", max_date)
        .select(
            "series_id",
            "series_label",
            "date_id",
            "value",
            "change_pct",
            "deviation_pct",
            (month_step("newest") - month_step("date_id")).alias("months_behind"),
        )
    )


def top_movers(panel: DataFrame, attributes: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` largest month-on-month rises and falls per month and category.

    Spark applies the window group limit before the shuffle, so large categories do not cause skew.
    """
    change = F.col("change")
    changes = with_series_attributes(
        with_monthly_change(panel).filter(change != 0), attributes
    ).select(
        "date_id",
        coalesce_unknown("commodity_category"),
        F.when(change > 0, "rise").otherwise("fall").alias("movement"),
        "series_id",
        "value",
        change.alias("change_gbp_m"),
    )
    group_keys = ["date_id", "commodity_category", "movement"]
    rank_window = Window.partitionBy(*group_keys).orderBy(
        F.abs("change_gbp_m").desc(), "series_id"
    )
    return (
        changes.withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select(*group_keys, "place", "series_id", "value", "change_gbp_m")
    )


def rank_volatility(
    panel: DataFrame, attributes: DataFrame, min_changes: int = 12
) -> DataFrame:
    """Rank series within their category by the standard deviation of their percentage changes."""
    volatility_stats = (
        with_change_pct(panel)
        .groupBy("series_id")
        .agg(
            F.count("change_pct").alias("change_count"),
            F.stddev_samp("change_pct").alias("volatility"),
        )
        .filter(F.col("change_count") >= min_changes)
    )
    enriched = with_series_attributes(volatility_stats, attributes).select(
        "series_id",
        coalesce_unknown("commodity_category"),
        "disruption_risk_weight",
        "change_count",
        "volatility",
    )
    return with_rank(
        checkpointed(enriched),
        "volatility",
        "volatility_rank",
        within=["commodity_category"],
    )
