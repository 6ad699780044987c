"""Long-run models for each series: robust trend fitting and scenario parameter calibration."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesmart.defaults import SPAN_MONTHS
from seriesmart.functions.curves import annual_seasonality, linear_trend
from seriesmart.functions.dates import month_step
from seriesmart.models.histories import fit_each_series
from seriesmart.operators.groups import GroupOps
from seriesmart.operators.quality import OUTLIER_THRESHOLD, with_spread
from seriesmart.operators.scenario import overlay_shocks
from seriesmart.sizing import get_partition_count

# Enough iterations to narrow the slope interval to double precision.
_BISECTIONS = 60


def fit_robust_trend(panel: DataFrame, min_months: int = 12) -> DataFrame:
    """Fit ``base + trend * t`` to each series by least absolute deviations (LAD)."""
    columns = {
        "month_count": "bigint",
        "base": "double",
        "trend": "double",
        "abs_error": "double",
    }
    return fit_each_series(panel, _fit_lad_line, columns, min_months)


def _fit_lad_line(steps: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Fit a LAD line by bisecting on the slope; the optimal intercept is the median residual.

    The error is convex in the slope, and decreases as the slope grows for as long as the upper
    half of the residuals lies later in time than the lower half.
    """
    series_count, month_count = values.shape
    half = month_count // 2
    slopes = np.diff(values) / np.diff(steps)
    low, high = slopes.min(axis=1), slopes.max(axis=1)
    for _ in range(_BISECTIONS):
        trend = (low + high) / 2
        residuals = values - trend[:, None] * steps
        by_residual = np.take_along_axis(
            steps, residuals.argpartition(half, axis=1), axis=1
        )
        slope_too_low = by_residual[:, -half:].sum(axis=1) > by_residual[:, :half].sum(
            axis=1
        )
        low = np.where(slope_too_low, trend, low)
        high = np.where(slope_too_low, high, trend)
    base = np.median(residuals, axis=1)
    abs_error = np.abs(residuals - base[:, None]).sum(axis=1)
    return (
        np.arange(series_count),
        np.full(series_count, month_count),
        base,
        trend,
        abs_error,
    )


def calibrate(
    panel: DataFrame, min_months: int = 24, months: int = SPAN_MONTHS
) -> DataFrame:
    """Estimate each series' level, trend, seasonal amplitude and noise scale by least squares.

    Two centred regressors have a closed-form solution. The noise is computed directly from the
    residuals, because subtracting two large sums of squares would cause catastrophic cancellation
    for a smooth series.
    """
    t = F.col("t")
    seasonality = F.col("wave")
    value = F.col("value")
    observations = (
        panel.withColumn("t", month_step("date_id"))
        .filter(t.between(0, months - 1))
        .withColumn("wave", annual_seasonality(t))
    )
    moments = GroupOps(["series_id"]).totals(
        observations,
        month_count=F.count("*"),
        mean_t=F.avg(t),
        mean_wave=F.avg(seasonality),
        mean_value=F.avg(value),
        tt=F.var_pop(t),
        ww=F.var_pop(seasonality),
        tw=F.covar_pop(t, seasonality),
        tv=F.covar_pop(t, value),
        wv=F.covar_pop(seasonality, value),
    )
    tt, ww, tw, tv, wv = map(F.col, ["tt", "ww", "tw", "tv", "wv"])
    determinant = tt * ww - tw * tw
    coefficients = {
        "trend": F.try_divide(tv * ww - wv * tw, determinant),
        "seasonal_amp": F.try_divide(wv * tt - tv * tw, determinant),
    }
    trend = F.col("trend")
    amplitude = F.col("seasonal_amp")
    base = (
        F.col("mean_value") - trend * F.col("mean_t") - amplitude * F.col("mean_wave")
    )
    residual = value - linear_trend(t, F.col("base"), trend) - amplitude * seasonality
    return (
        moments.filter(F.col("month_count") >= min_months)
        .withColumns(coefficients)
        .withColumn("base", base)
        .groupBy("series_id", "month_count", "base", "trend", "seasonal_amp")
        .agg(
            F.sqrt(F.sum(residual * residual) / (F.count("*") - 3)).alias("noise_scale")
        )
    )


def calibrate_excluding_shocks(panel: DataFrame, shocks: DataFrame) -> DataFrame:
    """Run :func:`calibrate` after subtracting shocks and dropping outliers from each series.

    A plain calibration absorbs past shocks into level and trend, so a scenario that also adds them
    would double-count them. Four months are enough to estimate three parameters and the noise.

    The join and the medians hold several sorted copies of a partition at once, so the panel is
    counted eagerly and the partition count scales with its size.
    """
    num_partitions = get_partition_count(panel.sparkSession, panel.count())
    repartitioned = panel.repartition(num_partitions, "series_id"), shocks.repartition(
        num_partitions, "series"
    )
    adjusted = overlay_shocks(*repartitioned, panel).withColumn(
        "value", F.col("value") - F.col("shocks")
    )
    is_inlier = F.col("distance") <= OUTLIER_THRESHOLD * F.col("mad")
    return calibrate(
        with_spread(adjusted, GroupOps(["series_id"])).filter(is_inlier), min_months=4
    )
