"""Scenario projections built from level, trend, seasonality, shock and noise parameters."""

from collections.abc import Sequence
from datetime import date

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesmart.defaults import FIRST_MONTH, LAST_MONTH, PROJECTION_SOURCE, SEED
from seriesmart.functions.curves import (
    annual_seasonality,
    linear_trend,
    shock_effect,
    standard_normal,
)
from seriesmart.functions.dates import month_step, step_date, step_range
from seriesmart.functions.numeric import (
    floor_at,
    integer_array,
    is_finite,
    nan_to_null,
    round_half_even,
)
from seriesmart.operators.raw import stamp_lineage
from seriesmart.sizing import get_partition_count

_LEVEL_PARAMS = ("base", "trend", "seasonal_amp")


def is_projectable() -> Column:
    """Return whether all parameters required to compute a level are finite."""
    has_base, has_trend, has_amplitude = (
        is_finite(F.col(name)) for name in _LEVEL_PARAMS
    )
    return has_base & has_trend & has_amplitude


def with_month_spine(
    df: DataFrame, first_month: date = FIRST_MONTH, last_month: date = LAST_MONTH
) -> DataFrame:
    """Explode each row into one row per month in the inclusive range, adding ``t`` and ``period``."""
    steps = step_range(first_month, last_month)
    t = F.explode(F.sequence(F.lit(steps[0]), F.lit(steps[-1])))
    return df.withColumn("t", t).withColumn("period", step_date("t"))


def build_shock_curves(shocks: DataFrame, steps: Sequence[int]) -> DataFrame:
    """Build a ``curve`` array per series with the total effect of its shocks at each step.

    A missing decay means a permanent level shift; shocks without a start or magnitude are ignored.
    Curves are summed as vectors before the shuffle, so a series may have any number of shocks.
    """
    start = F.col("start_idx")
    magnitude = F.col("magnitude")
    decay = F.coalesce(nan_to_null(F.col("decay")), F.lit(0.0))
    curve = F.transform(
        integer_array(steps), lambda t: shock_effect(t, start, magnitude, decay)
    )
    return (
        shocks.filter(start.isNotNull() & nan_to_null(magnitude).isNotNull())
        .select("series", array_to_vector(curve).alias("curve"))
        .groupBy("series")
        .agg(Summarizer.sum(F.col("curve")).alias("curve"))
        .withColumn("curve", vector_to_array(F.col("curve")))
        # Spark's size estimate assumes one element per array, so it would broadcast too much data.
        .hint("merge")
    )


def compute_components(
    params: DataFrame,
    shocks: DataFrame,
    first_month: date = FIRST_MONTH,
    last_month: date = LAST_MONTH,
) -> DataFrame:
    """Compute ``trend_level``, ``seasonal``, ``shocks`` and their sum ``level`` per series and month.

    A missing parameter makes its component and the level null. Series are repartitioned based on
    the output size before being exploded into months, so the monthly rows are never shuffled.
    """
    steps = step_range(first_month, last_month)
    num_partitions = get_partition_count(
        params.sparkSession, params.count() * len(steps)
    )
    series_params = _with_shock_curves(params, shocks, steps).repartition(
        num_partitions, "series"
    )
    return _with_component_columns(
        with_month_spine(series_params, first_month, last_month), steps
    )


def join_components(
    panel: DataFrame, params: DataFrame, shocks: DataFrame
) -> DataFrame:
    """Return the panel rows covered by the scenario, with the :func:`compute_components` columns."""
    steps = step_range(FIRST_MONTH, LAST_MONTH)
    series_params = _with_shock_curves(params, shocks, steps).withColumnRenamed(
        "series", "series_id"
    )
    monthly_rows = panel.withColumn("t", month_step("date_id"))
    rows_in_range = monthly_rows.filter(F.col("t").between(steps[0], steps[-1]))
    return _with_component_columns(
        rows_in_range.join(series_params.hint("merge"), "series_id"), steps
    )


def _with_shock_curves(params: DataFrame, shocks: DataFrame, steps: range) -> DataFrame:
    return params.join(build_shock_curves(shocks, steps), "series", "left")


def _with_component_columns(monthly_rows: DataFrame, steps: range) -> DataFrame:
    t = F.col("t")
    base, trend, amplitude = (nan_to_null(F.col(name)) for name in _LEVEL_PARAMS)
    components = {
        "trend_level": linear_trend(t, base, trend),
        "seasonal": amplitude * annual_seasonality(t),
        "shocks": F.coalesce(F.get("curve", t - steps[0]), F.lit(0.0)),
    }
    level = F.col("trend_level") + F.col("seasonal") + F.col("shocks")
    return monthly_rows.withColumns(components).withColumn("level", level).drop("curve")


def gaussian_noise(seed: int = SEED) -> Column:
    """Return Gaussian noise keyed by ``series`` and ``t``, or 0 unless ``noise_scale`` is positive."""
    scale = nan_to_null(F.col("noise_scale"))
    return F.when(scale > 0, scale * standard_normal(seed, "series", "t")).otherwise(
        0.0
    )


def project_scenario(
    params: DataFrame,
    shocks: DataFrame,
    first_month: date = FIRST_MONTH,
    last_month: date = LAST_MONTH,
    seed: int | None = SEED,
    ingested_at: str | None = None,
) -> DataFrame:
    """Generate raw scenario rows, floored at 0 and rounded to two decimals. ``seed=None`` omits noise."""
    value = F.col("level") if seed is None else F.col("level") + gaussian_noise(seed)
    projected = compute_components(params, shocks, first_month, last_month).select(
        "period", "series", round_half_even(floor_at(value), 2).alias("value")
    )
    return stamp_lineage(projected, PROJECTION_SOURCE, ingested_at)


def overlay_shocks(
    panel: DataFrame, shocks: DataFrame, dates: DataFrame | None = None
) -> DataFrame:
    """Apply each series' ``shocks`` to its observed months, adding ``shocked_value`` floored at 0.

    Eagerly collects the distinct months. Pass ``dates`` if it is a cheaper source of ``date_id``.
    """
    t = month_step("date_id")
    months = (panel if dates is None else dates).select(t).distinct()
    steps = sorted(step for (step,) in months.collect())
    curves = build_shock_curves(shocks, steps or [0]).withColumnRenamed(
        "series", "series_id"
    )
    index = F.array_position(integer_array(steps), t.cast("bigint")).cast("int") - 1
    shocked = panel.join(curves, "series_id", "left").select(
        "series_id",
        "date_id",
        "value",
        F.coalesce(F.get("curve", index), F.lit(0.0)).alias("shocks"),
    )
    return shocked.withColumn(
        "shocked_value", floor_at(F.col("value") + F.col("shocks"))
    )
