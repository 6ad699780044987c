"""Tests for reports on small inputs with hand-calculated expected values."""

from datetime import date
from decimal import Decimal

from pytest import approx

from seriesmart.plans import audits, maintenance, reports
from tests.support import month, raw_row, collect_rows, update_row, write_tables


def observed(**series):
    """Build raw rows from each series' values: a list from month 0 or a dict by month index."""
    return [
        raw_row(name, t, float(value))
        for name, values in series.items()
        for t, value in (
            values.items() if isinstance(values, dict) else enumerate(values)
        )
    ]


def make_attribute_rows(**categories):
    return [
        (name, name, category, Decimal("0.10"), "m")
        for name, category in categories.items()
    ]


def event_row(name, start, end):
    return name, name, start, end, None


EVENTS = [
    event_row("A", "2019-03-31", "2019-04-01"),
    event_row("B", "2019-04-01", "2019-04-30"),
    event_row("reversed", "2019-03-20", "2019-03-10"),
    event_row("open", "2019-01-01", None),
]


def test_flags_preserve_negative_baseline_sign_and_skip_zero_baseline(spark, tmp_path):
    raw = observed(
        near=[86, 114],
        far=[80, 120],
        negative=[-10, -30],
        zero=[-5, 5],
        gap={0: 30, 40: 10},
    )
    assert collect_rows(
        reports.disruption_flags(spark, write_tables(tmp_path, raw_trade=raw))
    ) == [
        ("far", month(1), 120, 100, 2, 20, "spike"),
        ("gap", month(40), 10, 20, 2, -50, "drop"),
        ("negative", month(1), -30, -20, 2, 50, "spike"),
    ]


def test_episode_ends_on_gap_or_disruption_type_change(spark, tmp_path):
    # The baselines are 10, 20, 40, 60 and 50.
    raw = observed(a={0: 10, 1: 30, 2: 80, 4: 120, 5: 10})
    assert collect_rows(
        reports.disruption_episodes(spark, write_tables(tmp_path, raw_trade=raw))
    ) == [
        ("a", month(1), month(2), "spike", 2, 100),
        ("a", month(4), month(4), "spike", 1, 100),
        ("a", month(5), month(5), "drop", 1, -80),
    ]


def test_overlay_matches_whole_months_and_ignores_reversed_or_open_events(
    spark, tmp_path
):
    raw = observed(a={0: 10, 1: 30, 2: 20, 3: 20, 6: 70})
    data_dir = write_tables(tmp_path, raw_trade=raw, disruption_events=EVENTS)
    overlay = collect_rows(reports.event_overlay(spark, data_dir))
    assert [row[3:] for row in overlay] == [
        (0, None),
        (0, None),
        (1, "A"),
        (2, "A,B"),
        (0, None),
    ]
    assert collect_rows(reports.unexplained_disruptions(spark, data_dir)) == [
        ("a", month(1), 50, None, None),
        ("a", month(6), approx(400 / 3), "A", 3),
    ]


def test_event_impact_and_recovery_require_valid_baseline(spark, tmp_path):
    raw = observed(
        dip={0: 90, 1: 110, 2: 50, 3: 50, 4: 99, 9: 100},
        new={2: 7},
        zero=[-1, 1, 5],
        minus=[-4, -4, -6],
    )
    data_dir = write_tables(
        tmp_path, raw_trade=raw, disruption_events=[EVENTS[0], *EVENTS[2:]]
    )
    assert collect_rows(reports.event_impact(spark, data_dir)) == [
        ("A", "dip", 2, 50, 2, 100, -50),
        ("A", "minus", 1, -6, 2, -4, 50),
        ("A", "new", 1, 7, 0, None, None),
        ("A", "zero", 1, 5, 2, 0, None),
    ]
    assert collect_rows(reports.event_recovery(spark, data_dir)) == [
        ("A", "dip", 100, month(2), 50, month(9), 7)
    ]


def test_regime_start_month_is_inclusive(spark, tmp_path):
    raw = observed(a={11: 8, 12: 10, 13: 12, 14: 5}, late={48: 3})
    assert collect_rows(
        reports.regime_comparison(spark, write_tables(tmp_path, raw_trade=raw))
    ) == [
        ("a", "covid_disruption", 1, 5, None, -50),
        ("a", "pre_covid", 3, 10, 2, 0),
        ("late", "stabilisation", 1, 3, None, None),
    ]


def test_yoy_change_compares_same_calendar_month(spark, tmp_path):
    raw = observed(a={0: -40, 1: 0, 12: -50, 13: 10, 14: 20})
    yoy_rows = collect_rows(
        reports.yoy_change(spark, write_tables(tmp_path, raw_trade=raw))
    )
    assert [row[2:] for row in yoy_rows[2:]] == [
        (-50, -40, 25, 250),
        (10, 0, None, -50),
        (20, None, None, -100),
    ]


def test_top_movers_breaks_ties_by_name_and_ignores_changes_across_gaps(
    spark, tmp_path
):
    raw = observed(
        **dict.fromkeys("fedcb", [0, 1]),
        z=[0, 2],
        down=[5, 1],
        flat=[3, 3],
        gap={0: 0, 2: 99},
    )
    movers = reports.top_movers(spark, write_tables(tmp_path, raw_trade=raw))
    assert collect_rows(movers, "movement", "place", "series_id") == [
        ("fall", 1, "down"),
        *(("rise", rank, name) for rank, name in enumerate("zbcde", 1)),
    ]


def test_equally_volatile_series_share_a_rank(spark, tmp_path):
    # Six changes of +100% and six of -50% each lie 75 percentage points from their mean.
    raw = observed(
        a=[1, 2] * 6 + [1], b=[4, 8] * 6 + [4], calm=[5] * 13, short=[0] + [1] * 12
    )
    ranking = reports.volatility_ranking(spark, write_tables(tmp_path, raw_trade=raw))
    expected_volatility = approx(75 * (12 / 11) ** 0.5)
    assert collect_rows(ranking, "series_id", "volatility", "volatility_rank") == [
        ("a", expected_volatility, 1),
        ("b", expected_volatility, 1),
        ("calm", 0, 3),
    ]


def test_trade_balance_requires_imports_and_exports_and_resets_ytd_in_january(
    spark, tmp_path
):
    raw = observed(
        m_imports={9: 1, 10: 2, 11: 3, 12: 4}, m_exports={9: 5, 11: 1, 12: 7}
    )
    attributes = make_attribute_rows(m_imports="headline", m_exports="headline")
    data_dir = write_tables(tmp_path, raw_trade=raw, series_attributes=attributes)
    balances = [row[4:] for row in collect_rows(reports.trade_balance(spark, data_dir))]
    assert balances == [(4, 4), (None, 4), (-2, 2), (3, 3)]


def test_drop_attribution_ranks_largest_component_decline_first(spark, tmp_path):
    raw = observed(
        imports=[150, 50],
        imports_a=[20, 40],
        imports_b=[130, 10],
        imports_c=[9, 9],
        exports_d=[1, 9],
    )
    attributes = make_attribute_rows(
        imports="headline",
        imports_a="geographic",
        imports_b="geographic",
        imports_c="food",
        exports_d="food",
    )
    data_dir = write_tables(tmp_path, raw_trade=raw, series_attributes=attributes)
    assert [
        row[2:] for row in collect_rows(reports.disruption_attribution(spark, data_dir))
    ] == [
        ("imports_a", "m", "partner", -50, 10, 2),
        ("imports_b", "m", "partner", -50, -60, 1),
        ("imports_c", "m", "commodity", -50, 0, 1),
    ]


def test_revision_history_and_as_of_snapshot(spark, tmp_path):
    loads = [
        (9.0, None),
        (1.0, "2022-01"),
        (3.0, "2022-01"),
        (3.0, "2022-06"),
        (7.0, "2023-01-01"),
    ]
    raw = [raw_row("a", 0, 1.0, "2020"), *(raw_row("a", 1, *load) for load in loads)]
    data_dir = write_tables(
        tmp_path, raw_trade=raw, trade_updates=[update_row(1, " a", 1, 3.0, "2024")]
    )
    assert [
        row[2:]
        for row in collect_rows(maintenance.revision_history(spark, data_dir))[1:]
    ] == [
        (1, 3, "2022-01", "2023-01-01", None),
        (2, 7, "2023-01-01", "2024", 4),
        (3, 3, "2024", None, -4),
    ]
    assert collect_rows(maintenance.panel_as_of(spark, data_dir))[1] == (
        "a",
        month(1),
        3,
        50,
        7,
        75,
    )


def test_scorecard_attributes_observation_to_first_publishing_source(spark, tmp_path):
    raw = [
        (date(2019, 1, 20), "a", 8.0, None, " quick ", "2019-01-11T08:00"),
        (month(0), "a", 7.0, None, "another", "2019-01-11T08:00"),
        (month(0), "a", 10.0, None, "slow", "2019-06-01"),
        (month(0), "b", -30.0, None, "quick", "2019-01-14"),
        (month(0), "b", 5.0, None, "undated", "2019-02-30"),
        (month(12), "c", 0.0, None, " ", "2020-03-01"),
    ]
    assert collect_rows(
        audits.source_scorecard(spark, write_tables(tmp_path, raw_trade=raw))
    ) == [
        ("quick", 2019, 2, 11.5, 1, 5),
        ("unknown", 2020, 1, 60, 0, None),
    ]


def test_feed_reconciliation_reports_conflict_above_one_percent_spread(spark, tmp_path):
    header = "period,series,value,unit,source,ingested_at\n"
    records = "".join(
        f"{month(t)},a,{value},,,\n" for t, value in [(0, 99), (1, 98.5), (3, 1)]
    )
    files = [
        (1, "good", header + records),
        (2, "refused", f"{header}{month(2)},a,5,,,\njunk\n"),
    ]
    data_dir = write_tables(tmp_path, raw_trade=observed(a=[100] * 3), csv_files=files)
    assert [
        row[2:]
        for row in collect_rows(
            audits.feed_reconciliation(spark, data_dir),
            "series_id",
            "date_id",
            "spread",
            "status",
        )
    ] == [
        (1, "confirmed"),
        (1.5, "conflict"),
        (0, "unconfirmed"),
        (0, "missing_in_raw"),
    ]
