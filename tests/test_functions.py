import math
from datetime import date

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from seriesmart.functions import dates, numeric, text


def assert_cases(spark, dtype, column_fn, cases):
    """Check ``column_fn`` against ``(input, expected)`` pairs with inputs of type ``dtype``."""
    input_df = spark.createDataFrame([(value,) for value, _ in cases], f"x {dtype}")
    results = [result for (result,) in input_df.select(column_fn(F.col("x"))).collect()]
    assert results == [expected for _, expected in cases]


def test_round_half_away_rounds_ties_away_from_zero(spark):
    cases = [
        (0.125, 0.13),
        (-0.125, -0.13),
        (1.005, 1.0),
        (2.0**70, 2.0**70),
        (None, None),
    ]
    assert_cases(spark, "double", numeric.round_half_away, cases)


def test_round_half_even_rounds_ties_to_even(spark):
    assert_cases(
        spark, "double", numeric.round_half_even, [(2.5, 2.0), (3.5, 4.0), (-2.5, -2.0)]
    )


@pytest.mark.parametrize("rounding", [numeric.round_half_away, numeric.round_half_even])
def test_rounding_normalises_negative_zero(spark, rounding):
    assert_cases(
        spark, "double", lambda col: rounding(col).cast("string"), [(-0.001, "0.0")]
    )


def test_safe_pct_uses_signed_base_and_returns_null_for_zero(spark):
    cases = [(8.0, 25.0), (-10.0, -200.0), (0.0, None), (-0.0, None), (None, None)]
    assert_cases(
        spark, "double", lambda base: numeric.safe_pct(F.lit(10.0), base), cases
    )


def test_is_finite_rejects_null_nan_and_infinity(spark):
    non_finite = [(value, False) for value in (None, math.nan, math.inf, -math.inf)]
    assert_cases(
        spark, "double", numeric.is_finite, [(0.0, True), (-1e308, True), *non_finite]
    )


def test_floor_at_preserves_null(spark):
    assert_cases(
        spark, "double", numeric.floor_at, [(-1.0, 0.0), (2.0, 2.0), (None, None)]
    )


def test_parse_number_accepts_only_decimal_strings(spark):
    valid = [("12.5", 12.5), (" -1e2 ", -100.0), ("+.5", 0.5), ("7.", 7.0)]
    invalid = [
        "",
        " ",
        ".",
        "1,234",
        "1d",
        "2f",
        "NaN",
        "Infinity",
        "0x1F",
        "−3",
        "٣",
        "1\n",
        None,
    ]
    assert_cases(
        spark, "string", text.parse_number, valid + [(item, None) for item in invalid]
    )


def test_parse_month_is_case_insensitive(spark):
    valid = [("2019 JAN", date(2019, 1, 1)), ("2020 sEp", date(2020, 9, 1))]
    invalid = [
        "2019 Q1",
        "2019 JUNE",
        "MAY 2019",
        "2019  JAN",
        " 2019 JAN",
        "0000 JAN",
        "19 JAN",
    ]
    assert_cases(
        spark, "string", text.parse_month, valid + [(item, None) for item in invalid]
    )


def test_parse_date_requires_valid_full_iso_date(spark):
    invalid = [
        "2019-02-29",
        "2019-1-1",
        "2019",
        "2019-01-01T00",
        " 2019-01-01",
        "0000-01-01",
    ]
    cases = [("2020-02-29", date(2020, 2, 29))] + [(item, None) for item in invalid]
    assert_cases(spark, "string", text.parse_date, cases)


def test_strict_casts_accept_nulls(spark):
    assert_cases(
        spark,
        "string",
        text.strict_number,
        [("1.5", 1.5), ("-inf", -math.inf), (None, None)],
    )
    assert_cases(
        spark,
        "string",
        text.strict_date,
        [("2019-01-31", date(2019, 1, 31)), (None, None)],
    )


@pytest.mark.parametrize("cast", [text.strict_number, text.strict_date])
def test_strict_cast_error_includes_invalid_value(spark, cast):
    with pytest.raises(SparkRuntimeException, match="not a (number|date): 1d"):
        assert_cases(spark, "string", cast, [("1d", None)])


def test_trade_direction_prioritises_imports_and_is_case_sensitive(spark):
    cases = [
        ("fr_exports_wine", "export"),
        ("exports_less_imports", "import"),
        ("IMPORTS", None),
    ]
    assert_cases(spark, "string", text.trade_direction, cases)


def test_classify_period_changes_at_month_boundaries(spark):
    cases = [
        (date(2020, 2, 29), "pre_covid"),
        (date(2020, 3, 1), "covid_disruption"),
        (date(2020, 12, 31), "covid_disruption"),
        (date(2021, 1, 1), "brexit_transition"),
        (date(2021, 6, 30), "brexit_transition"),
        (date(2021, 7, 1), "post_brexit_adjustment"),
        (date(2022, 5, 31), "post_brexit_adjustment"),
        (date(2022, 6, 1), "energy_crisis"),
        (date(2022, 12, 31), "energy_crisis"),
        (date(2023, 1, 1), "stabilisation"),
        (None, None),
    ]
    assert_cases(spark, "date", dates.classify_period, cases)


def test_calendar_labels_and_month_indices(spark):
    assert_cases(spark, "date", dates.month_name, [(date(2020, 9, 30), "Sep")])
    assert_cases(spark, "date", dates.quarter_label, [(date(2020, 3, 31), "Q1 2020")])
    assert_cases(
        spark,
        "date",
        dates.month_step,
        [(date(2018, 12, 31), -1), (date(2024, 12, 1), 71)],
    )
    assert_cases(
        spark,
        "int",
        dates.step_date,
        [(-1, date(2018, 12, 1)), (71, date(2024, 12, 1))],
    )


def test_step_range_rejects_end_before_start():
    with pytest.raises(ValueError, match="before the first"):
        dates.step_range(date(2020, 2, 1), date(2020, 1, 1))
