"""Analysis of series around named disruption events.

An event covers its start month through its end month, inclusive. Events with missing or reversed
dates cover no months. Events are exploded to one row per month so range joins become equi-joins.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesmart.defaults import DISRUPTION_PCT
from seriesmart.functions.dates import month_step, step_date
from seriesmart.functions.numeric import safe_pct
from seriesmart.operators.dimensions import build_dim_event
from seriesmart.operators.panel import repartition_by_series

# Length of the pre-event baseline window, in calendar months.
MONTHS_BEFORE = 12


def get_event_spans(events: DataFrame) -> DataFrame:
    """Return the ``first`` and ``last`` month index of each event with a valid date range."""
    valid_events = build_dim_event(events).filter(
        F.col("start_date") <= F.col("end_date")
    )
    return valid_events.select(
        "event_id",
        month_step("start_date").alias("first"),
        month_step("end_date").alias("last"),
    )


def explode_event_months(spans: DataFrame, months_before: int = 0) -> DataFrame:
    """Return one row per event and ``date_id``, with ``age`` in months (negative pre-event)."""
    month_offsets = F.sequence(F.lit(-months_before), F.col("last") - F.col("first"))
    return spans.withColumn("age", F.explode(month_offsets)).select(
        "event_id", step_date(F.col("first") + F.col("age")).alias("date_id"), "age"
    )


def group_events_by_month(events: DataFrame) -> DataFrame:
    """Collect the active event ids for each covered month into a sorted ``events`` array."""
    by_month = explode_event_months(get_event_spans(events)).groupBy("date_id")
    return by_month.agg(F.sort_array(F.collect_list("event_id")).alias("events"))


def annotate_with_events(panel: DataFrame, events: DataFrame) -> DataFrame:
    """Annotate each panel row with its active events, without join fan-out."""
    monthly_events = group_events_by_month(events).select(
        "date_id",
        F.array_size("events").alias("event_count"),
        F.array_join("events", ",").alias("event_ids"),
    )
    annotated = panel.join(monthly_events, "date_id", "left").fillna({"event_count": 0})
    return annotated.select("series_id", "date_id", "value", "event_count", "event_ids")


def _aggregate_event_windows(
    panel: DataFrame, events: DataFrame, *aggregates: Column
) -> DataFrame:
    event_months = explode_event_months(get_event_spans(events), MONTHS_BEFORE)
    joined = repartition_by_series(panel).join(event_months, "date_id")
    return joined.groupBy("event_id", "series_id").agg(*aggregates)


def _before_event(column: Column) -> Column:
    return F.when(F.col("age") < 0, column)


def _during_event(column: Column) -> Column:
    return F.when(F.col("age") >= 0, column)


def compute_event_impact(panel: DataFrame, events: DataFrame) -> DataFrame:
    """Compare each series' mean during each event with its mean over the preceding 12 months."""
    value = F.col("value")
    means = _aggregate_event_windows(
        panel,
        events,
        F.count(_during_event(value)).cast("int").alias("months_during"),
        F.avg(_during_event(value)).alias("mean_during"),
        F.count(_before_event(value)).cast("int").alias("months_before"),
        F.avg(_before_event(value)).alias("mean_before"),
    )
    impact = safe_pct(F.col("mean_during"), F.col("mean_before"))
    return means.filter(F.col("months_during") > 0).withColumn("impact_pct", impact)


def event_recovery(
    panel: DataFrame, events: DataFrame, drop_pct: float = DISRUPTION_PCT
) -> DataFrame:
    """Find the trough and recovery to baseline of series falling over ``drop_pct`` in an event."""
    baseline, trough_value, trough_month = map(
        F.col, ["baseline", "trough_value", "trough_month"]
    )
    # The event join implies this filter. Applying it to both branches enables shuffle reuse.
    panel = panel.filter(F.col("date_id").isNotNull())
    troughs = _aggregate_event_windows(
        panel,
        events,
        F.avg(_before_event(F.col("value"))).alias("baseline"),
        F.min(_during_event(F.col("value"))).alias("trough_value"),
        F.min(_during_event(F.col("date_id"))).alias("onset"),
    ).filter((baseline > 0) & (trough_value < (1 - drop_pct / 100) * baseline))
    points = F.sort_array(F.collect_list(F.struct("date_id", "value")))
    series_points = (
        repartition_by_series(panel).groupBy("series_id").agg(points.alias("points"))
    )

    def find_first_month(condition: Callable[[Column], Column]) -> Column:
        return F.get(F.filter("points", condition), 0)["date_id"]

    def is_trough(point: Column) -> Column:
        return (point["date_id"] >= F.col("onset")) & (point["value"] == trough_value)

    def is_recovered(point: Column) -> Column:
        return (point["date_id"] > trough_month) & (point["value"] >= baseline)

    return (
        troughs.join(series_points, "series_id")
        .withColumn("trough_month", find_first_month(is_trough))
        .withColumn("recovery_month", find_first_month(is_recovered))
        .select(
            "event_id",
            "series_id",
            baseline,
            trough_month,
            trough_value,
            "recovery_month",
        )
        .withColumn(
            "months_to_recover", month_step("recovery_month") - month_step(trough_month)
        )
    )


def find_unexplained_disruptions(flags: DataFrame, events: DataFrame) -> DataFrame:
    """Return flagged months outside any event, each with the most recently ended prior event."""
    spans = get_event_spans(events)
    month_index = month_step("date_id")
    # Keep one event per end month so the collected array is bounded by the number of months.
    event_ends = spans.groupBy("last").agg(F.min("event_id").alias("event_id"))
    event_ends_array = event_ends.agg(
        F.collect_list(F.struct("last", "event_id"))
    ).scalar()
    unmatched_flags = flags.join(explode_event_months(spans), "date_id", "left_anti")
    previous_event = F.array_max(
        F.filter("endings", lambda event: event["last"] < month_index)
    )
    return (
        unmatched_flags.withColumn("endings", event_ends_array)
        .withColumn("ending", previous_event)
        .select(
            "series_id",
            "date_id",
            "deviation_pct",
            F.col("ending.event_id").alias("last_event_id"),
            (month_index - F.col("ending.last")).alias("months_since_event"),
        )
    )
