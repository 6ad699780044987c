"""Jobs that project, decompose, evaluate and calibrate scenarios."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesmart.analysis.scenarios import (
    compute_projection_errors,
    rank_markets_by_stress,
)
from seriesmart.defaults import FIRST_MONTH, LAST_MONTH, SEED
from seriesmart.functions.numeric import floor_at
from seriesmart.models.shocks import discover_shocks, too_short_for_shocks
from seriesmart.models.trend import calibrate, calibrate_excluding_shocks
from seriesmart.operators.profile import series_summary
from seriesmart.operators.panel import to_observations
from seriesmart.operators.scenario import (
    compute_components,
    overlay_shocks,
    project_scenario,
)
from seriesmart.plans.inputs import read_attributes, read_panel, read_raw, read_scenario
from seriesmart.sources.files import checkpointed
from seriesmart.sources.tables import read_table
from seriesmart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def scenario_panel(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    first_month: date = FIRST_MONTH,
    last_month: date = LAST_MONTH,
    seed: int = SEED,
) -> DataFrame:
    """Overwrite the raw layer with the scenario, including noise, and report each series' range.

    The parameters use a fixed time origin, so a month's value doesn't depend on the date range.
    """
    warehouse = Warehouse(spark, output_root)
    params, shocks = read_scenario(spark, data_dir)
    raw = warehouse.land_raw(
        project_scenario(params, shocks, first_month, last_month, seed)
    )
    log.info(
        "%d series projected", warehouse.report("series_summary", series_summary(raw))
    )
    return raw


def scenario_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the noise-free scenario into trend, seasonality and shocks before flooring at 0."""
    value = floor_at(F.col("level")).alias("value")
    components = compute_components(*read_scenario(spark, data_dir))
    return components.select(
        "series", "period", "t", "trend_level", "seasonal", "shocks", value
    )


def shock_overlay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the scenario's shocks to the observed monthly values."""
    shocks = read_table(spark, data_dir, "scenario_shocks")
    observations = to_observations(read_raw(spark, data_dir))
    return overlay_shocks(read_panel(spark, data_dir), shocks, observations)


def scenario_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the error of each series' noise-free projection against the observed values."""
    return compute_projection_errors(
        read_panel(spark, data_dir), *read_scenario(spark, data_dir)
    )


def scenario_stress_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank markets by risk-weighted trade loss under the scenario's shocks."""
    return rank_markets_by_stress(
        *read_scenario(spark, data_dir), read_attributes(spark, data_dir)
    )


def scenario_calibration(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Fit each series' parameters to its history, and write them to ``scenario_params``."""
    return _store_params(
        Warehouse(spark, output_root), calibrate(read_panel(spark, data_dir))
    )


def scenario_from_history(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Fit a full scenario, including shocks, to each series' history and return its parameters.

    The output ``tables`` directory can then be passed as ``data_dir`` to ``scenario_panel``.
    """
    warehouse = Warehouse(spark, output_root)
    panel = checkpointed(read_panel(spark, data_dir).drop("ingested_at"))
    training_panel = panel.filter(F.col("date_id").between(FIRST_MONTH, LAST_MONTH))
    warehouse.report("too_short_for_shocks", too_short_for_shocks(training_panel))
    shocks = warehouse.replace("scenario_shocks", discover_shocks(training_panel))
    return _store_params(warehouse, calibrate_excluding_shocks(training_panel, shocks))


def _store_params(warehouse: Warehouse, calibrated: DataFrame) -> DataFrame:
    fitted = checkpointed(calibrated)
    params = fitted.withColumnRenamed("series_id", "series").drop("month_count")
    warehouse.replace("scenario_params", params)
    return fitted
