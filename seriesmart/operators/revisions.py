"""Revision handling: upserts into stored rows, revision history and point-in-time queries."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from seriesmart.defaults import BASELINE_ROWS
from seriesmart.operators.fact import MEASURE, with_metrics
from seriesmart.operators.groups import GroupOps, apply_by_group
from seriesmart.operators.panel import (
    PANEL_KEY,
    repartition_by_series,
    group_versions,
    to_observations,
    ordered_series_window,
    version_key,
    with_baseline,
)


def winning_updates(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the panel updates that have a new key or supersede the stored version."""
    return _filter_newer_updates(stored, updates).select(*updates.columns)


def upserted_rows(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the rows to upsert, with their ``action`` relative to the originally stored panel."""
    in_original_panel = F.col("action").isin("kept", "updated")
    action = F.when(in_original_panel, "updated").otherwise("inserted").alias("action")
    return _filter_newer_updates(stored, updates, "action").select(
        *updates.columns, action
    )


def _filter_newer_updates(
    stored: DataFrame, updates: DataFrame, *extra_columns: str
) -> DataFrame:
    stored_versions = stored.select(
        *PANEL_KEY, version_key().alias("stored"), *extra_columns
    )
    joined = updates.join(stored_versions, list(PANEL_KEY), "left")
    return joined.filter(F.col("stored").isNull() | (version_key() > F.col("stored")))


def compute_panel_metrics(panel: DataFrame) -> DataFrame:
    """Compute the fact table metrics for a panel, keeping ``ingested_at`` to rank later revisions."""
    measures = panel.withColumnRenamed("value", MEASURE)
    return with_metrics(measures, GroupOps(["series_id"]), ["date_id"])


def changed_metrics(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the :func:`compute_panel_metrics` rows that panel updates add or affect.

    These are upserted rows and rows whose baseline includes one. ``stored`` must hold whole series.
    """
    existing = stored.withColumnRenamed(MEASURE, "value").select(*updates.columns)
    # Co-partition the updates to avoid reshuffling stored rows that a join partitioned by series.
    incoming = repartition_by_series(updates).withColumn("as_stored", F.lit(False))
    combined = existing.withColumn("as_stored", F.lit(True)).union(incoming)
    # This grouping leaves the result partitioned and sorted for the window functions.
    latest_version = F.max(F.struct(version_key().alias("version"), "as_stored")).alias(
        "winner"
    )
    merged = repartition_by_series(combined).groupBy(*PANEL_KEY).agg(latest_version)
    metrics = compute_panel_metrics(
        merged.select(*PANEL_KEY, "winner.version.*", "winner.as_stored")
    )
    is_unaffected = F.bool_and("as_stored").over(
        ordered_series_window().rowsBetween(1 - BASELINE_ROWS, 0)
    )
    return (
        metrics.withColumn("as_stored", is_unaffected)
        .filter(~F.col("as_stored"))
        .drop("as_stored")
    )


def revision_history(raw: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history per series and month, with validity based on ingestion time.

    Rows without an ingestion time cannot be ordered and are dropped. The largest value in each load
    is used, and a load that repeats the previous value does not create a new version.
    """
    order_by = ["valid_from"]

    def get_previous_value(window: WindowSpec) -> dict[str, Column]:
        return {"previous": F.lag("value").over(window)}

    def get_valid_to(window: WindowSpec) -> dict[str, Column]:
        return {"valid_to": F.lead("valid_from").over(window)}

    def build_versions(rows: DataFrame, group_ops: GroupOps) -> DataFrame:
        loads = group_ops.subgroups(rows, *order_by).agg(F.max("value").alias("value"))
        with_previous = group_ops.frames(
            loads, order_by, get_previous_value, preceding=1
        )
        changes = with_previous.filter(~F.col("value").eqNullSafe(F.col("previous")))
        numbered = group_ops.numbered(changes, order_by, "version_no")
        return group_ops.frames(
            numbered, order_by, get_valid_to, preceding=0, following=1
        )

    observations = (
        to_observations(raw)
        .withColumnRenamed("ingested_at", "valid_from")
        .dropna(subset=order_by)
    )
    return apply_by_group(observations, PANEL_KEY, build_versions).select(
        "series_id",
        "date_id",
        "version_no",
        "value",
        "valid_from",
        "valid_to",
        (F.col("value") - F.col("previous")).alias("revision"),
    )


def panel_as_of(raw: DataFrame, cutoff: str) -> DataFrame:
    """Return values and deviations as known before the ISO timestamp ``cutoff`` and as of now.

    A single aggregation selects both versions, and both baselines share one shuffle and sort.
    """
    as_of_version = F.when(F.col("ingested_at") < cutoff, version_key())
    snapshots = group_versions(to_observations(raw)).agg(
        F.max(version_key())["value"].alias("value"),
        F.max(as_of_version)["value"].alias("value_then"),
    )
    historical_panel = with_baseline(snapshots).select(
        *PANEL_KEY,
        F.col("value_then").alias("value"),
        F.col("value").alias("value_now"),
        F.col("deviation_pct").alias("deviation_now"),
    )
    return with_baseline(historical_panel.filter(F.col("value").isNotNull())).select(
        "series_id",
        "date_id",
        F.col("value").alias("value_then"),
        F.col("deviation_pct").alias("deviation_then"),
        "value_now",
        "deviation_now",
    )
