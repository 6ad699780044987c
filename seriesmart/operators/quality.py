"""Data quality checks, and audits that identify the failing rows.

Each check returns a single-row DataFrame of ``check_name``, ``observed``, ``expected`` and ``passed``.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesmart.defaults import SPAN_MONTHS
from seriesmart.functions.dates import month_step
from seriesmart.functions.numeric import is_finite, nan_to_null
from seriesmart.operators.groups import GroupOps, apply_by_group
from seriesmart.operators.raw import union_all

# Values more than this many median absolute deviations (MAD) from the median are likely errors.
OUTLIER_THRESHOLD = 10.0


def _build_check_result(name: str, observed: Column, expected: int) -> Column:
    return F.struct(
        F.lit(name).alias("check_name"),
        observed.alias("observed"),
        F.lit(expected).cast("bigint").alias("expected"),
        (observed == expected).alias("passed"),
    )


def _build_check(
    rows: DataFrame, name: str, observed: Column, expected: int
) -> DataFrame:
    return rows.agg(
        _build_check_result(name, observed, expected).alias("check")
    ).select("check.*")


def _count_missing(rows: DataFrame, column: str) -> Column:
    is_floating_point = dict(rows.dtypes)[column] in ("double", "float")
    return F.count_if(
        F.isnull(nan_to_null(F.col(column)) if is_floating_point else column)
    )


def check_not_null(
    rows: DataFrame, column: str, name: str = "no_null_values"
) -> DataFrame:
    """Count null or NaN values in a column. The check passes if there are none."""
    return _build_check(rows, name, _count_missing(rows, column), 0)


def check_group_size(
    rows: DataFrame, keys: Sequence[str], expected: int, name: str = "series_row_count"
) -> DataFrame:
    """Count groups whose row count differs from ``expected``. The check passes if there are none."""
    return _build_check(
        rows.groupBy(*keys).count(), name, F.count_if(F.col("count") != expected), 0
    )


def check_row_count(
    rows: DataFrame, expected: int, name: str = "fact_row_count"
) -> DataFrame:
    """Check that the row count equals ``expected``."""
    return _build_check(rows, name, F.count("*"), expected)


def check_primary_key(
    rows: DataFrame, keys: Sequence[str], name: str = "primary_key"
) -> DataFrame:
    """Count keys that are duplicated or contain a null. The check passes if there are none."""
    return _build_check(find_key_violations(rows, keys), name, F.count("*"), 0)


def quality_report(checks: Iterable[DataFrame]) -> DataFrame:
    """Union the check results and add ``all_passed``, which is true if every check passed."""
    report = union_all(checks).agg(
        F.collect_list(F.struct("*")).alias("checks"),
        F.bool_and("passed").alias("all_passed"),
    )
    return report.select(F.inline("checks"), "all_passed")


def check_fact(
    fact: DataFrame, series_count: int, rows_per_series: int = SPAN_MONTHS
) -> DataFrame:
    """Run the post-build checks in one pass: missing measures, rows per series and total rows."""
    series_stats = fact.groupBy("series_id").agg(
        F.count("*").alias("rows"), _count_missing(fact, "value_gbp_m").alias("missing")
    )
    checks = F.array(
        _build_check_result("no_null_values", F.zeroifnull(F.sum("missing")), 0),
        _build_check_result(
            "series_row_count", F.count_if(F.col("rows") != rows_per_series), 0
        ),
        _build_check_result(
            "fact_row_count",
            F.zeroifnull(F.sum("rows")),
            series_count * rows_per_series,
        ),
    )
    report = series_stats.agg(checks.alias("checks"))
    return report.select(
        F.inline("checks"), F.array_min("checks.passed").alias("all_passed")
    )


def find_key_violations(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return keys that are duplicated or contain a null, with ``violation`` and ``row_count``."""
    return _classify_violations(
        rows.groupBy(*keys).agg(F.count("*").alias("row_count")), keys
    )


def find_grain_violations(raw: DataFrame) -> DataFrame:
    """Return the raw keys that violate the grain of one row per series and date.

    ``distinct_values`` greater than 1 indicates conflicting values rather than plain duplicates.
    """
    keys = ["series_id", "period"]
    value = F.col("value")
    versions = raw.groupBy(
        F.trim("series").alias("series_id"),
        "period",
        F.when(is_finite(value), value).alias("value"),
    ).count()
    key_counts = versions.groupBy(*keys).agg(
        F.sum("count").alias("row_count"), F.count("value").alias("distinct_values")
    )
    return _classify_violations(key_counts, keys)


def _classify_violations(key_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    null_checks = [F.when(F.col(key).isNull(), "null_key") for key in keys]
    violation = F.coalesce(*null_checks, F.when(F.col("row_count") > 1, "duplicate"))
    count_columns = [name for name in key_counts.columns if name not in keys]
    return key_counts.select(
        *keys, violation.alias("violation"), *count_columns
    ).dropna(subset="violation")


def series_completeness(staged: DataFrame, num_months: int = SPAN_MONTHS) -> DataFrame:
    """Count rows and months per series. ``hidden_gap`` flags missing months masked by duplicates."""
    per_month = staged.groupBy(
        F.col("series_name").alias("series_id"), month_step("trade_date").alias("t")
    ).count()
    per_series = per_month.groupBy("series_id").agg(
        F.sum("count").alias("row_count"),
        (F.sum("count") == num_months).alias("passed"),
        F.count("*").alias("month_count"),
        (num_months - F.count_if(F.col("t").between(0, num_months - 1))).alias(
            "missing_months"
        ),
    )
    return per_series.withColumn(
        "hidden_gap", F.col("passed") & (F.col("missing_months") > 0)
    )


def catalogue_coverage(
    staged: DataFrame, catalogue: DataFrame, attributes: DataFrame
) -> DataFrame:
    """Report the first table each series is missing from, if any: staged, attributes or catalogue."""
    series_references = union_all(
        [
            staged.select(
                F.col("series_name").alias("series"), F.lit(True).alias("staged")
            ),
            catalogue.select("series", F.lit(True).alias("catalogued")),
            attributes.select("series", F.lit(True).alias("described")),
        ]
    )
    coverage = series_references.groupBy(F.col("series").alias("series_id")).agg(
        F.count("staged").alias("row_count"),
        F.count("catalogued").alias("code_count"),
        (F.count("described") > 0).alias("is_described"),
    )
    status = (
        F.when(F.col("row_count") == 0, "not_observed")
        .when(~F.col("is_described"), "not_described")
        .when(F.col("code_count") == 0, "not_catalogued")
        .otherwise("ok")
    )
    return coverage.withColumn("status", status)


def with_spread(rows: DataFrame, series: GroupOps) -> DataFrame:
    """Add the series' ``median_value``, the absolute deviation ``distance`` and its median, ``mad``."""
    with_median = series.median(rows, "value", "median_value")
    abs_deviation = F.abs(F.col("value") - F.col("median_value"))
    return series.median(
        with_median.withColumn("distance", abs_deviation), "distance", "mad"
    )


def value_outliers(
    staged: DataFrame, max_score: float = OUTLIER_THRESHOLD
) -> DataFrame:
    """Find values more than ``max_score`` median absolute deviations from their series' median.

    Both medians are exact and include duplicate rows. A series with a MAD of zero has no outliers.
    """
    deviation = F.col("value") - F.col("median_value")
    mad = F.col("mad")
    values = staged.select(
        F.col("series_name").alias("series_id"),
        F.col("trade_date").alias("period"),
        F.col("value_gbp_m").alias("value"),
    )
    return (
        apply_by_group(values, ["series_id"], with_spread)
        .filter((mad > 0) & (F.col("distance") > max_score * mad))
        .select(
            *values.columns, "median_value", "mad", (deviation / mad).alias("score")
        )
    )


def compute_fingerprint(rows: DataFrame) -> tuple:
    """Compute a content checksum that is independent of row order and partitioning."""
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = F.xxhash64(
        *rows.columns, *[F.col(name).isNull() for name in rows.columns]
    )
    return tuple(rows.agg(F.count("*"), F.sum(row_hash.cast("decimal(38,0)"))).first())
