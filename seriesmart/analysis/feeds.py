"""Feed quality reports: cross-feed reconciliation, release lag and revisions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seriesmart.defaults import UNKNOWN
from seriesmart.functions.text import empty_to_null, parse_date
from seriesmart.operators.panel import (
    PANEL_KEY,
    group_versions,
    to_observations,
    version_key,
)
from seriesmart.operators.raw import union_all

# Feeds conflict if they differ by more than this percentage of their largest absolute value.
CONFLICT_PCT = 1


def reconcile_feeds(raw: DataFrame, **other_feeds: DataFrame) -> DataFrame:
    """Compare each observation's latest value across the raw layer and other feeds.

    ``status`` is ``conflict``, ``missing_in_raw``, ``unconfirmed`` (raw only) or ``confirmed``.
    A single aggregation selects each feed's latest version and pivots the feeds into columns.
    """
    feeds = {"raw": raw} | other_feeds
    tagged = union_all(
        to_observations(df).withColumn("feed", F.lit(name))
        for name, df in feeds.items()
    )
    value_cols = [f"{name}_value" for name in feeds]
    latest_values = (
        F.max(F.when(F.col("feed") == name, version_key()))["value"] for name in feeds
    )
    aggregates = (
        value.alias(name) for value, name in zip(latest_values, value_cols, strict=True)
    )
    pivoted = group_versions(tagged).agg(*aggregates)

    spread = F.greatest(*value_cols) - F.least(*value_cols)
    status = (
        F.when(
            100 * spread > CONFLICT_PCT * F.greatest(*map(F.abs, value_cols)),
            "conflict",
        )
        .when(F.col("raw_value").isNull(), "missing_in_raw")
        .when(F.coalesce(*value_cols[1:]).isNull(), "unconfirmed")
        .otherwise("confirmed")
    )
    return pivoted.select(
        *PANEL_KEY, *value_cols, spread.alias("spread"), status.alias("status")
    )


def score_sources(raw: DataFrame) -> DataFrame:
    """Compute median first-release lag and revision metrics per source and year.

    Each observation is attributed to the source of its earliest load. Rows without a parseable
    load date are excluded. The exact median is computed from a histogram of lag days, which avoids
    sorting all rows of a large source.
    """
    source = F.coalesce(empty_to_null(F.trim("source")), F.lit(UNKNOWN)).alias("source")
    loaded_on = parse_date(F.col("ingested_at").substr(1, 10)).alias("loaded_on")
    release = F.struct(
        "ingested_at", (-F.col("value")).alias("negated"), source, loaded_on
    )
    observations = group_versions(
        to_observations(raw, "source").filter(loaded_on.isNotNull())
    ).agg(F.min(release).alias("first"), F.max(version_key())["value"].alias("final"))
    revision = F.abs(F.col("final") + F.col("first.negated"))
    lag = F.datediff("first.loaded_on", "date_id").alias("lag")
    histogram = observations.groupBy(
        "first.source", F.year("date_id").alias("year"), lag
    ).agg(
        F.count("*").alias("figures"),
        F.count_if(revision > 0).alias("revised"),
        F.sum(revision).alias("revision"),
        F.sum(F.abs("final")).alias("size"),
    )

    window = Window.partitionBy("source", "year")
    cumsum = F.sum("figures").over(window.orderBy("lag"))
    half = F.sum("figures").over(window) / 2
    flagged = histogram.withColumn(
        "in_middle", half.between(cumsum - F.col("figures"), cumsum)
    )
    return flagged.groupBy("source", "year").agg(
        F.sum("figures").alias("figure_count"),
        F.avg(F.when(F.col("in_middle"), F.col("lag"))).alias("median_lag_days"),
        F.sum("revised").alias("revised_count"),
        F.try_divide(100 * F.sum("revision"), F.sum("size")).alias("revision_pct"),
    )
