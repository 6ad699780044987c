"""The monthly panel: the current value for each series and month.

The raw layer may hold any number of versions of an observation. The panel deduplicates them,
pre-aggregating frequently polled series before any shuffle. Each series then has at most one row
per month, so polling frequency cannot skew windows and joins keyed by series.
"""

from pyspark.sql import Column, DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql import functions as F

from seriesmart.defaults import BASELINE_ROWS, SPAN_MONTHS
from seriesmart.functions.dates import month_start, month_step, step_date
from seriesmart.functions.numeric import safe_pct
from seriesmart.operators.fact import rolling_mean
from seriesmart.operators.groups import find_skewed_groups
from seriesmart.operators.staging import drop_incomplete

PANEL_KEY = ("series_id", "date_id")


def to_observations(raw: DataFrame, *keys: str) -> DataFrame:
    """Return complete raw rows keyed by trimmed series name and month start, with ``keys`` first."""
    return drop_incomplete(raw).select(
        *keys,
        F.trim("series").alias("series_id"),
        month_start("period").alias("date_id"),
        "value",
        "ingested_at",
    )


def version_key() -> Column:
    """Return the sort key for versions: latest ingestion time ranks highest, then largest value."""
    return F.struct("ingested_at", "value")


def group_versions(versions: DataFrame) -> GroupedData:
    """Group observations by series and month."""
    # Comparing versions makes Spark sort by these keys. Series names share long prefixes, so a
    # leading hash speeds up most comparisons.
    return versions.groupBy(F.hash("series_id"), *PANEL_KEY)


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Deduplicate observations, keeping the latest version for each series and month."""
    latest = group_versions(versions).agg(F.max(version_key()).alias("winner"))
    return latest.select("series_id", "date_id", "winner.value", "winner.ingested_at")


def monthly_panel(raw: DataFrame) -> DataFrame:
    """Return the latest ``value`` and ``ingested_at`` for each ``series_id`` and ``date_id``."""
    return get_latest_versions(to_observations(raw))


def build_partitioned_panel(raw: DataFrame) -> DataFrame:
    """Build the :func:`monthly_panel` with a single shuffle that later per-series steps can reuse.

    Eagerly scans the series names to detect skew. Only skewed series are pre-aggregated; the
    others have few versions, so sorting them twice would cost more than it saves.
    """
    versions = to_observations(raw)
    if skewed_groups := find_skewed_groups(
        raw.select(F.trim("series").alias("series_id")), ["series_id"]
    ):
        deduplicated = get_latest_versions(versions.filter(skewed_groups.is_member))
        versions = versions.filter(~skewed_groups.is_member).unionByName(deduplicated)
    latest = (
        repartition_by_series(versions)
        .groupBy(*PANEL_KEY)
        .agg(F.max(version_key()).alias("winner"))
    )
    return latest.select(*PANEL_KEY, "winner.value", "winner.ingested_at")


def filter_series(panel: DataFrame, selected_series: DataFrame) -> DataFrame:
    """Filter the panel to the names in the ``series`` column of ``selected_series``.

    If that table is small enough to broadcast, Spark pushes the semi join below the panel's shuffle.
    """
    return panel.join(
        selected_series.select(F.col("series").alias("series_id")),
        "series_id",
        "left_semi",
    )


def repartition_by_series(panel: DataFrame) -> DataFrame:
    """Repartition by series so that later per-series steps share a single shuffle."""
    return panel.repartition("series_id")


def series_window() -> WindowSpec:
    """Return a window partitioned by series."""
    return Window.partitionBy("series_id")


def ordered_series_window() -> WindowSpec:
    """Return a window partitioned by series and ordered by date."""
    return series_window().orderBy("date_id")


def with_baseline(panel: DataFrame) -> DataFrame:
    """Add the trailing mean ``baseline``, its ``baseline_rows`` and the ``deviation_pct`` from it."""
    window = ordered_series_window()
    baseline_columns = {
        "baseline": rolling_mean("value", window, BASELINE_ROWS),
        "baseline_rows": F.least(F.row_number().over(window), F.lit(BASELINE_ROWS)),
    }
    deviation = safe_pct(F.col("value"), F.col("baseline"))
    return panel.withColumns(baseline_columns).withColumn("deviation_pct", deviation)


def with_change_pct(panel: DataFrame) -> DataFrame:
    """Add ``change_pct`` relative to the previous row in the series, regardless of date gaps."""
    previous_value = F.lag("value").over(ordered_series_window())
    return panel.withColumn("change_pct", safe_pct(F.col("value"), previous_value))


def with_monthly_change(panel: DataFrame) -> DataFrame:
    """Add the month-over-month ``change`` in value, or null if the previous month is missing."""
    window = ordered_series_window()
    has_previous_month = F.lag("date_id").over(window) == F.add_months("date_id", -1)
    change = F.col("value") - F.lag("value").over(window)
    return panel.withColumn("change", F.when(has_previous_month, change))


def fill_month_spine(panel: DataFrame, num_months: int = SPAN_MONTHS) -> DataFrame:
    """Expand each series to the full month spine and forward-fill missing values.

    Each observation is exploded into the months up to the next one, which avoids a spine join.
    """
    window = ordered_series_window()
    observed_step = F.col("seen")
    t = F.col("t")
    first_step = F.when(F.row_number().over(window) == 1, 0).otherwise(
        F.greatest(observed_step, F.lit(0))
    )
    last_step = F.least(F.lead(observed_step).over(window) - 1, F.lit(num_months - 1))
    fill_ranges = (
        panel.withColumn("seen", month_step("date_id"))
        .withColumns({"first": first_step, "last": last_step})
        .filter(F.col("first") <= F.col("last"))
    )
    return fill_ranges.withColumn("t", F.explode(F.sequence("first", "last"))).select(
        "series_id",
        step_date(t).alias("date_id"),
        "t",
        F.when(t == observed_step, F.col("value")).alias("value"),
        F.when(t >= observed_step, F.col("value")).alias("filled_value"),
        F.when(t >= observed_step, t - observed_step).alias("months_since_observed"),
    )
