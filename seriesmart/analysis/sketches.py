"""Single-pass estimates using mergeable sketches; shuffle size is independent of series count."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesmart.functions.dates import month_start
from seriesmart.operators.dimensions import coalesce_unknown, with_series_attributes
from seriesmart.operators.panel import with_baseline

# 2**14 HyperLogLog registers give a standard error below 1%.
REGISTER_BITS = 14

# The relative rank error of each quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}

# Number of tasks that partially merge frequency sketches before the final merge.
MERGE_TASKS = 256


def estimate_series_counts(staged: DataFrame) -> DataFrame:
    """Return exact row counts and approximate distinct series counts per month, year and ``all``.

    Only monthly sketches are built from the data; they are merged for yearly and overall counts.
    """
    # Hash the name because the sketch ignores empty strings, which are valid series names.
    sketch = F.hll_sketch_agg(F.xxhash64("series_name"), REGISTER_BITS)
    monthly_sketches = staged.groupBy(month_start("trade_date").alias("month")).agg(
        F.count("*").alias("rows"), sketch.alias("sketch")
    )
    labels = F.array(
        *[F.date_format("month", fmt) for fmt in ("yyyy-MM", "yyyy")], F.lit("all")
    )
    return (
        monthly_sketches.withColumn("time_label", F.explode(labels))
        .groupBy("time_label")
        .agg(
            F.sum("rows").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("series_estimate"),
        )
    )


def estimate_deviation_quantiles(panel: DataFrame, attributes: DataFrame) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of baseline deviation per category and year."""
    deviations = with_baseline(panel).filter(F.col("deviation_pct").isNotNull())
    quantiles = F.percentile_approx(
        "deviation_pct", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        with_series_attributes(deviations, attributes)
        .groupBy(
            coalesce_unknown("commodity_category"), F.year("date_id").alias("year")
        )
        .agg(
            F.count("*").alias("row_count"),
            *[quantiles[index].alias(name) for index, name in enumerate(QUANTILES)],
        )
    )


def estimate_heavy_series(staged: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find heavy hitters: all series with at least ``min_share`` of rows, none below half that."""
    # The frequent-items sketch error is below 4 / sketch_size of the rows, i.e. min_share / 8.
    sketch_size = math.ceil(32 / min_share)
    top_k = math.ceil(2 / min_share)
    partial_sketches = (
        staged.withColumn("task", F.spark_partition_id() % MERGE_TASKS)
        .groupBy("task")
        .agg(
            F.expr(f"approx_top_k_accumulate(series_name, {sketch_size})").alias(
                "sketch"
            ),
            F.count("*").alias("rows"),
        )
    )
    # Group by a constant so empty input yields no rows instead of an untyped sketch.
    merged = partial_sketches.groupBy(F.lit(True)).agg(
        F.expr(f"approx_top_k_combine(sketch, {sketch_size})").alias("sketch"),
        F.sum("rows").alias("total_rows"),
    )
    top_items = F.expr(f"approx_top_k_estimate(sketch, {top_k})")
    return merged.select(
        F.inline(top_items).alias("series_id", "rows_estimate"), "total_rows"
    ).filter(F.col("rows_estimate") >= 0.75 * min_share * F.col("total_rows"))
