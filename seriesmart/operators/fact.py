"""The fact table and its four window metrics.

Window frames count rows, not months: after a gap, the previous row is the last month present.
Frames include the current row, and partial frames at the start of a series are averaged over the
available rows.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from seriesmart.defaults import BASELINE_ROWS
from seriesmart.functions.numeric import round_half_away, safe_pct
from seriesmart.operators.groups import GroupOps, apply_by_group
from seriesmart.operators.ordering import SortOrder
from seriesmart.sources.csv_layer import repartition_for_export

MEASURE = "value_gbp_m"
METRICS = (
    "mom_change_pct",
    "rolling_3m_avg",
    "rolling_12m_avg",
    "deviation_from_12m_avg_pct",
)
SERIES_ATTRIBUTES = ("commodity_category", "trade_direction", "disruption_risk_weight")

# Sort order within a series. A month may repeat, so the value and key are tie-breakers.
ROW_ORDER = ("date_id", MEASURE, "trade_id")


def rolling_mean(value: Column | str, window: WindowSpec, window_size: int) -> Column:
    """Return the mean of the current row and up to ``window_size - 1`` preceding rows."""
    return F.avg(value).over(window.rowsBetween(1 - window_size, 0))


def with_metrics(rows: DataFrame, ops: GroupOps, order: SortOrder) -> DataFrame:
    """Add the four metrics, to two decimals. The deviation uses the unrounded 12-row mean."""

    def build_window_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "_previous": F.lag(MEASURE).over(window),
            "_quarter": rolling_mean(MEASURE, window, 3),
            "_baseline": rolling_mean(MEASURE, window, BASELINE_ROWS),
        }

    value = F.col(MEASURE)
    baseline = F.col("_baseline")
    unrounded = ops.frames(
        rows, order, build_window_columns, preceding=BASELINE_ROWS - 1
    ).select(
        *rows.columns,
        safe_pct(value, F.col("_previous")).alias("mom_change_pct"),
        F.col("_quarter").alias("rolling_3m_avg"),
        baseline.alias("rolling_12m_avg"),
        safe_pct(value, baseline).alias("deviation_from_12m_avg_pct"),
    )
    return unrounded.withColumns(
        {name: round_half_away(F.col(name)) for name in METRICS}
    )


def select_measures(staging: DataFrame, *keys: str) -> DataFrame:
    """Select ``keys``, followed by the dimension keys and the measure, from staging."""
    renamed = staging.withColumnsRenamed(
        {"trade_date": "date_id", "series_name": "series_id"}
    )
    return renamed.select(*keys, "date_id", "series_id", MEASURE)


def with_regime(rows: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Add the ``period_label`` of each row's ``date_id``."""
    # Safe to broadcast: at most one narrow row per calendar day, regardless of the series count.
    regimes = F.broadcast(dim_date.select("date_id", "period_label"))
    return rows.join(regimes, "date_id", "left").select(*rows.columns, "period_label")


def build_fact(
    staging: DataFrame, dim_date: DataFrame, dim_series: DataFrame
) -> DataFrame:
    """Build one fact row per staging row, with the metrics and the attributes of both dimensions.

    Output is sorted by series and ``ROW_ORDER``: the windows, the series attribute lookup and the
    export share one range shuffle. Events are not joined, as they overlap and would fan out rows.
    """
    attributes = dim_series.select(
        "series_id", F.struct(*SERIES_ATTRIBUTES).alias("attributes")
    )

    def split_into_blocks(rows: DataFrame, ops: GroupOps) -> DataFrame:
        return ops.headed(ops.blocks(rows, ROW_ORDER, BASELINE_ROWS - 1), attributes)

    measures = select_measures(staging, "trade_id")
    block_ops = GroupOps(["series_id", "_block"])
    partitioned = repartition_for_export(
        apply_by_group(measures, ["series_id"], split_into_blocks),
        block_ops.keys,
        measures.count(),
    )
    window = Window.partitionBy(*block_ops.keys).orderBy(*ROW_ORDER)
    block_attributes = F.first("attributes").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    enriched = with_metrics(
        partitioned.withColumn("described", block_attributes), block_ops, ROW_ORDER
    )
    fact = with_regime(enriched.filter("_own"), dim_date)
    return fact.select(*measures.columns, *METRICS, "period_label", "described.*")
