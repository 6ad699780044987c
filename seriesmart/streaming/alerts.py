"""Deviation alerts that compare incoming values with the stored history of their series."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesmart.defaults import BASELINE_ROWS, DISRUPTION_PCT
from seriesmart.functions.dates import month_step
from seriesmart.functions.numeric import safe_pct
from seriesmart.operators.groups import lookup_join
from seriesmart.operators.panel import to_observations


def detect_deviation_alerts(
    updates_df: DataFrame, history_df: DataFrame, threshold: float = DISRUPTION_PCT
) -> DataFrame:
    """Return updates that deviate from their baseline by more than ``threshold`` percent.

    The baseline is the mean of the update and the stored months just before it. ``history_df`` has
    one row per series, so the join cannot fan out.
    """
    observations_df = to_observations(updates_df, "update_id").withColumn(
        "t", month_step("date_id")
    )
    prior_count = F.array_size(F.filter("steps", lambda step: step < F.col("t")))
    lookback_count = F.least("earlier", F.lit(BASELINE_ROWS - 1))
    lookback_values = F.slice(
        "values", F.col("earlier") - lookback_count + 1, lookback_count
    )
    baseline_sum = F.aggregate(
        lookback_values, F.lit(0.0), lambda acc, value: acc + value
    ) + F.col("value")
    return (
        lookup_join(observations_df, history_df, ["series_id"], "inner")
        .withColumn("earlier", prior_count)
        .withColumn("baseline", baseline_sum / (lookback_count + 1))
        .select("update_id", "series_id", "date_id", "value", "baseline")
        .withColumn("deviation_pct", safe_pct(F.col("value"), F.col("baseline")))
        .filter(F.abs("deviation_pct") > threshold)
    )
