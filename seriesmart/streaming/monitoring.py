"""Health metrics for data loads and API fetches."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seriesmart.defaults import UNKNOWN
from seriesmart.functions.dates import month_step
from seriesmart.functions.text import parse_date
from seriesmart.operators.staging import is_complete
from seriesmart.sources.incremental import TOMBSTONE_COLUMN
from seriesmart.sources.payloads import fetch_failed

# Expected delay, in calendar months, between a record's period and its ingestion.
EXPECTED_LAG_MONTHS = 2

# A longer gap between consecutive fetches of a code starts a new session.
SESSION_GAP = timedelta(minutes=30)


def daily_load_counts(raw_df: DataFrame) -> DataFrame:
    """Count received, incomplete (dropped by staging) and late rows per load date."""
    dated_df = raw_df.withColumn("day", parse_date(F.col("ingested_at").substr(1, 10)))
    is_late = month_step("day") - month_step("period") > EXPECTED_LAG_MONTHS
    load_day = F.coalesce(F.col("day").cast("string"), F.lit(UNKNOWN))
    return dated_df.groupBy(load_day.alias("load_day")).agg(
        F.count("*").alias("row_count"),
        F.count_if(~is_complete()).alias("incomplete_count"),
        F.count_if(is_complete() & is_late).alias("late_count"),
        F.min("period").alias("first_period"),
        F.max("period").alias("last_period"),
    )


def fetch_health(
    fetches: DataFrame, window_duration: str = "3 hours", slide_duration: str = "1 hour"
) -> DataFrame:
    """Compute fetch, failure and timeout counts and the failure rate over sliding windows."""
    counts_df = fetches.groupBy(
        F.window("fetched_at", window_duration, slide_duration)
    ).agg(
        F.count("*").alias("fetch_count"),
        F.count_if(fetch_failed()).alias("failed_count"),
        F.count_if(F.col("http_status").isNull()).alias("timeout_count"),
    )
    return counts_df.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "fetch_count",
        "failed_count",
        "timeout_count",
        (F.col("failed_count") / F.col("fetch_count")).alias("failure_rate"),
    )


def session_fragments(fetches: DataFrame) -> DataFrame:
    """Pre-aggregate fetches by code into ``SESSION_GAP``-wide buckets, which never span sessions.

    Aggregation starts before the shuffle, so even a hot key produces at most 48 rows per day.
    """
    time_bucket = F.floor(F.unix_seconds("fetched_at") / SESSION_GAP.total_seconds())
    fetch = F.struct("fetched_at", "fetch_id", fetch_failed().alias("failed"))
    return (
        fetches.filter(F.col("code").isNotNull())
        .groupBy("code", time_bucket.alias("slot"))
        .agg(
            F.min("fetched_at").alias("first_at"),
            F.max(fetch).alias("last_fetch"),
            F.count("*").alias("attempt_count"),
            F.count_if(fetch_failed()).alias("failed_count"),
        )
        .drop("slot")
    )


def stitch_sessions(sessions: DataFrame, fragments: DataFrame) -> DataFrame:
    """Return the sessions created or extended by new fragments; a late fragment may merge two.

    Sessions are keyed by code and start time, so a superseded stored session gets a tombstone.
    """
    code_window = Window.partitionBy("code").orderBy("first_at", "last_fetch")
    preceding_window = code_window.rowsBetween(Window.unboundedPreceding, -1)
    # Use epoch microseconds: timestamp subtraction follows DST changes in the session time zone.
    gap_micros = F.unix_micros("first_at") - F.max(
        F.unix_micros("last_fetch.fetched_at")
    ).over(preceding_window)
    changed_df = (
        sessions.withColumn("stored_as", F.col("first_at"))
        .unionByName(fragments, allowMissingColumns=True)
        .withColumn("opens", gap_micros > SESSION_GAP // timedelta(microseconds=1))
        .withColumn("session", F.count_if("opens").over(code_window))
        .groupBy("code", "session")
        .agg(
            F.min("first_at").alias("start"),
            F.max("last_fetch").alias("last_fetch"),
            F.sum("attempt_count").alias("attempt_count"),
            F.sum("failed_count").alias("failed_count"),
            F.collect_list("stored_as").alias("stored_as"),
            F.bool_or(F.col("stored_as").isNull()).alias("is_changed"),
        )
        .filter("is_changed")
    )
    keyed_df = changed_df.withColumn(
        "first_at", F.explode(F.array_union("stored_as", F.array("start")))
    )
    return keyed_df.select(
        *fragments.columns,
        (F.col("first_at") != F.col("start")).alias(TOMBSTONE_COLUMN)
    )


def session_outcomes(sessions: DataFrame) -> DataFrame:
    """Return each session with the timestamp and outcome of its last fetch."""
    return sessions.select(
        "code",
        "first_at",
        F.col("last_fetch.fetched_at").alias("last_at"),
        "attempt_count",
        "failed_count",
        F.col("last_fetch.failed").alias("ended_failed"),
    )
