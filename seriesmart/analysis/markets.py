"""Aggregations by market and category.

Headline, geographic and commodity series overlap and are summed separately to avoid double counting.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seriesmart.defaults import COMMODITY_CATEGORIES, DISRUPTION_PCT
from seriesmart.functions.dates import quarter_label
from seriesmart.functions.numeric import round_half_away
from seriesmart.operators.dimensions import coalesce_unknown, with_series_attributes
from seriesmart.operators.groups import (
    apply_by_group,
    find_skewed_groups,
    salted_join,
    with_group_totals,
)
from seriesmart.operators.panel import (
    repartition_by_series,
    filter_series,
    with_baseline,
)
from seriesmart.sources.files import checkpointed


def _filter_market_rows(
    panel: DataFrame, attributes: DataFrame, *categories: str
) -> DataFrame:
    """Return panel rows in the given categories with a non-null market and trade direction."""
    in_categories = F.col("commodity_category").isin(*categories)
    selected_series = attributes.filter(F.col("market").isNotNull() & in_categories)
    enriched = with_series_attributes(
        filter_series(panel, selected_series), selected_series
    )
    return enriched.filter(F.col("trade_direction").isNotNull())


def _is_import() -> Column:
    return F.col("trade_direction") == "import"


def _sum_where(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("value")))


def reconcile_headlines(
    panel: DataFrame, attributes: DataFrame, tolerance: float = 0.01
) -> DataFrame:
    """Check that partner series sum to the headline total per market, direction and month."""
    is_partner = F.col("commodity_category") == "geographic"
    market_rows = _filter_market_rows(panel, attributes, "headline", "geographic")
    totals = market_rows.groupBy("market", "trade_direction", "date_id").agg(
        _sum_where(~is_partner).alias("headline_value"),
        _sum_where(is_partner).alias("partner_value"),
        F.count_if(is_partner).alias("partner_count"),
    )
    headline_value = F.col("headline_value")
    partner_value = F.col("partner_value")
    return totals.filter(
        headline_value.isNotNull() & partner_value.isNotNull()
    ).withColumns(
        {
            "coverage": F.try_divide(partner_value, headline_value),
            "reconciled": F.abs(partner_value - headline_value)
            <= tolerance * F.abs(headline_value),
        }
    )


def attribute_disruptions(
    panel: DataFrame, attributes: DataFrame, threshold: float = DISRUPTION_PCT
) -> DataFrame:
    """Break down each disrupted headline month by partner and, separately, by commodity.

    A component's contribution is its deviation from its own baseline, as a percentage of the
    headline baseline. ``place`` 1 is the largest contribution in the direction of the disruption.
    """
    join_keys = ["market", "trade_direction", "date_id"]
    category = F.col("commodity_category")
    categories = "headline", "geographic", *COMMODITY_CATEGORIES
    market_rows = _filter_market_rows(with_baseline(panel), attributes, *categories)
    columns = *join_keys, "series_id", category, "value", "baseline", "deviation_pct"
    deviations = checkpointed(market_rows.select(*columns))
    disrupted = deviations.filter(
        (category == "headline") & (F.abs("deviation_pct") > threshold)
    )
    headlines = disrupted.select(
        *join_keys, F.col("series_id").alias("headline_id"), "baseline", "deviation_pct"
    )
    components = deviations.filter(category != "headline").select(
        *join_keys,
        "series_id",
        F.when(category == "geographic", "partner")
        .otherwise("commodity")
        .alias("breakdown"),
        (F.col("value") - F.col("baseline")).alias("excess"),
    )
    joined = salted_join(
        components,
        headlines,
        join_keys,
        find_skewed_groups(components, join_keys),
        "series_id",
    )
    contribution = (F.col("excess") / F.col("baseline") * 100).alias(
        "contribution_points"
    )
    output_cols = (
        "headline_id",
        "date_id",
        "series_id",
        "market",
        "breakdown",
        "deviation_pct",
    )
    # Round so that floating-point error in a constant series' baseline does not break ties.
    share = round_half_away(F.col("contribution_points") / F.col("deviation_pct"), 12)
    ranked = apply_by_group(
        checkpointed(joined.select(*output_cols, contribution)),
        ["headline_id", "date_id", "breakdown"],
        lambda df, groups: groups.numbered(df, [share.desc(), "series_id"], "place"),
    )
    return ranked.withColumn("place", F.col("place").cast("int"))


def trade_balance(panel: DataFrame, attributes: DataFrame) -> DataFrame:
    """Compute monthly and year-to-date balance (headline exports minus imports) per market."""
    monthly_totals = (
        _filter_market_rows(panel, attributes, "headline")
        .groupBy("market", "date_id")
        .agg(
            _sum_where(_is_import()).alias("imports_value"),
            _sum_where(~_is_import()).alias("exports_value"),
        )
    )
    ytd_window = Window.partitionBy("market", F.year("date_id")).orderBy("date_id")
    balances = monthly_totals.withColumn(
        "balance", F.col("exports_value") - F.col("imports_value")
    )
    return balances.withColumn("ytd_balance", F.sum("balance").over(ytd_window))


def pivot_categories(panel: DataFrame, attributes: DataFrame) -> DataFrame:
    """Pivot each market's monthly imports into one column per commodity category, plus a total."""
    imports = _filter_market_rows(panel, attributes, *COMMODITY_CATEGORIES).filter(
        _is_import()
    )
    category = F.col("commodity_category")
    return imports.groupBy("market", "date_id").agg(
        *[_sum_where(category == name).alias(name) for name in COMMODITY_CATEGORIES],
        F.sum("value").alias("total_value"),
    )


def partner_share_shift(
    panel: DataFrame, attributes: DataFrame, cutoff: date
) -> DataFrame:
    """Compare each partner's share of market imports before ``cutoff`` and on or after it."""
    is_before = F.col("date_id") < F.lit(cutoff)
    imports = _filter_market_rows(panel, attributes, "geographic").filter(_is_import())
    partners = imports.groupBy("series_id", "market").agg(
        F.coalesce(_sum_where(is_before), F.lit(0.0)).alias("before"),
        F.coalesce(_sum_where(~is_before), F.lit(0.0)).alias("after"),
    )
    with_totals = with_group_totals(
        checkpointed(partners),
        ["market"],
        all_before=F.sum("before"),
        all_after=F.sum("after"),
    )
    shares = with_totals.select(
        "series_id",
        "market",
        F.try_divide("before", "all_before").alias("share_before"),
        F.try_divide("after", "all_after").alias("share_after"),
    )
    return shares.withColumn(
        "shift_points", (F.col("share_after") - F.col("share_before")) * 100
    )


def compute_supplier_concentration(
    panel: DataFrame, attributes: DataFrame
) -> DataFrame:
    """Compute the supplier concentration of imports per market and year.

    ``concentration`` is the Herfindahl index, the sum of the squared shares of the partners with
    positive imports: 1 for a single supplier, 1/n for n suppliers with equal shares.
    """
    imports = _filter_market_rows(panel, attributes, "geographic").filter(_is_import())
    import_value = F.col("supplied")
    partners = (
        imports.groupBy("market", F.year("date_id").alias("year"), "series_id")
        .agg(F.sum("value").alias("supplied"))
        .filter(import_value > 0)
    )
    total = F.sum(import_value)
    return partners.groupBy("market", "year").agg(
        F.count("*").alias("partner_count"),
        (F.sum(import_value * import_value) / (total * total)).alias("concentration"),
        F.min_by("series_id", F.struct(-import_value, "series_id")).alias(
            "top_partner"
        ),
        (F.max(import_value) / total).alias("top_share"),
    )


def build_calendar_rollup(panel: DataFrame, attributes: DataFrame) -> DataFrame:
    """Roll up totals by category and direction for each quarter, each year and ``all``.

    Pre-aggregating by series avoids a distinct aggregate when counting series.
    """
    quarterly_totals = (
        repartition_by_series(panel)
        .groupBy("series_id", F.trunc("date_id", "quarter").alias("quarter"))
        .agg(F.sum("value").alias("value"), F.count("*").alias("rows"))
    )
    labels = F.array(
        quarter_label("quarter"), F.year("quarter").cast("string"), F.lit("all")
    )
    series_totals = (
        quarterly_totals.withColumn("time_label", F.explode(labels))
        .groupBy("series_id", "time_label")
        .agg(F.sum("value").alias("value"), F.sum("rows").alias("rows"))
    )
    return (
        with_series_attributes(series_totals, attributes)
        .groupBy(
            coalesce_unknown("commodity_category"),
            coalesce_unknown("trade_direction"),
            "time_label",
        )
        .agg(
            F.sum("value").alias("total_value"),
            F.sum("rows").alias("row_count"),
            F.count("*").alias("series_count"),
        )
    )
