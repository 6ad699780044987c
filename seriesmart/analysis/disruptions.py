"""Disruption detection: flag months where a series deviates sharply from its trailing baseline."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seriesmart.defaults import DISRUPTION_PCT
from seriesmart.functions.dates import month_step
from seriesmart.operators.dimensions import with_series_attributes
from seriesmart.operators.panel import with_baseline


def flag_disruptions(panel: DataFrame, threshold: float = DISRUPTION_PCT) -> DataFrame:
    """Return months over ``threshold`` percent from baseline, labelled ``spike`` or ``drop``."""
    deviation = F.col("deviation_pct")
    disrupted = with_baseline(panel).filter(F.abs(deviation) > threshold)
    return disrupted.select(
        "series_id",
        "date_id",
        "value",
        "baseline",
        "baseline_rows",
        "deviation_pct",
        F.when(deviation > 0, "spike").otherwise("drop").alias("kind"),
    )


def group_disruption_episodes(flags: DataFrame) -> DataFrame:
    """Group flags of the same kind in consecutive calendar months into episodes."""
    # Gaps and islands: month index minus row number is constant across consecutive months.
    row_num = F.row_number().over(
        Window.partitionBy("series_id", "kind").orderBy("date_id")
    )
    runs = flags.withColumn("run", month_step("date_id") - row_num)
    episodes = runs.groupBy("series_id", "kind", "run").agg(
        F.min("date_id").alias("start_month"),
        F.max("date_id").alias("end_month"),
        F.count("*").cast("int").alias("month_count"),
        F.max_by("deviation_pct", F.abs("deviation_pct")).alias("peak_deviation_pct"),
    )
    return episodes.select(
        "series_id",
        "start_month",
        "end_month",
        "kind",
        "month_count",
        "peak_deviation_pct",
    )


def compute_market_risk(
    panel: DataFrame, attributes: DataFrame, threshold: float = DISRUPTION_PCT
) -> DataFrame:
    """Compute the risk-weighted mean absolute deviation from baseline per market and month."""
    weight = F.col("disruption_risk_weight").cast("double")
    abs_deviation = F.abs("deviation_pct")
    eligible_rows = with_series_attributes(with_baseline(panel), attributes).filter(
        F.col("market").isNotNull() & (weight > 0) & abs_deviation.isNotNull()
    )
    return eligible_rows.groupBy("market", "date_id").agg(
        F.count("*").alias("series_count"),
        F.count_if(abs_deviation > threshold).alias("flagged_count"),
        (F.sum(weight * abs_deviation) / F.sum(weight)).alias("risk_score"),
    )
