"""Scenario evaluation: projection error against actuals, and stress testing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesmart.functions.numeric import floor_at
from seriesmart.operators.groups import with_rank
from seriesmart.operators.scenario import (
    compute_components,
    join_components,
    is_projectable,
)
from seriesmart.sources.files import checkpointed


def compute_projection_errors(
    panel: DataFrame, params: DataFrame, shocks: DataFrame
) -> DataFrame:
    """Compute the bias, MAE and RMSE of each noise-free projection."""
    joined = join_components(panel, params.filter(is_projectable()), shocks)
    error = F.col("value") - floor_at(F.col("level"))
    return joined.groupBy("series_id").agg(
        F.count("*").alias("month_count"),
        F.avg(error).alias("bias"),
        F.avg(F.abs(error)).alias("mae"),
        F.sqrt(F.avg(error * error)).alias("rmse"),
    )


def rank_markets_by_stress(
    params: DataFrame, shocks: DataFrame, attributes: DataFrame
) -> DataFrame:
    """Rank markets by the risk-weighted trade lost to shocks; gains don't offset losses."""
    weight = F.col("disruption_risk_weight").cast("double")
    weights = attributes.filter(F.col("market").isNotNull() & (weight > 0)).select(
        "series", "market", weight.alias("weight")
    )
    components = compute_components(
        params.filter(is_projectable()).join(weights, "series"), shocks
    )
    unshocked_level = floor_at(F.col("trend_level") + F.col("seasonal"))
    loss = floor_at(unshocked_level - floor_at(F.col("level")))
    losses = components.groupBy("series", "market").agg(
        F.sum(F.col("weight") * loss).alias("loss")
    )
    market_losses = losses.groupBy("market").agg(
        F.count("*").alias("series_count"), F.sum("loss").alias("weighted_loss")
    )
    return with_rank(checkpointed(market_losses), "weighted_loss", "loss_rank")
