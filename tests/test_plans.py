"""Tests for the physical plan properties that jobs need to scale to large inputs."""

import re

import pytest

from seriesmart.jobs import JOBS
from seriesmart.operators import quality
from seriesmart.plans import marts
from seriesmart.session import settings

pytestmark = pytest.mark.usefixtures("many_tasks")


@pytest.fixture
def plan_of(spark, data_dirs, capsys):
    def explain(job_name: str) -> str:
        JOBS[job_name](spark, data_dirs["small"]).explain("formatted")
        return capsys.readouterr().out

    return explain


def list_plan_operators(plan: str) -> list[str]:
    """Return the operator names in a formatted plan, from the scans upwards."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("rolling_12m_avg", 1),
        ("value_outliers", 1),
        ("payload_rejects", 0),
        ("disruption_episodes", 1),
        ("month_spine_fill", 1),
        ("panel_as_of", 2),
        ("regime_comparison", 1),
        ("seasonal_adjustment", 1),
        ("yoy_change", 1),
    ],
)
def test_per_series_jobs_have_one_scan_and_expected_shuffle_count(
    plan_of, name, shuffles
):
    operators = list_plan_operators(plan_of(name))
    assert (operators.count("Scan"), operators.count("Exchange")) == (1, shuffles)


@pytest.mark.usefixtures("split_groups")
@pytest.mark.parametrize(
    "name",
    [
        "deviation_from_12m_avg_pct",
        "event_overlay",
        "event_recovery",
        "partner_share_shift",
        "revision_history",
        "scenario_stress_ranking",
        "shock_overlay",
        "surrogate_key",
        "value_outliers",
        "volatility_ranking",
    ],
)
def test_plan_avoids_single_partition_nested_loop_joins_and_python_udfs(plan_of, name):
    assert not re.search(
        "SinglePartition|NestedLoop|Cartesian|Python|InArrow", plan_of(name)
    )


def test_panel_prunes_columns_pushes_down_filters_and_sorts_once(plan_of):
    plan = plan_of("disruption_flags")
    assert "struct<period:date,series:string,value:double,ingested_at:string>" in plan
    assert re.search(
        r"PushedFilters: .*IsNotNull\(period\).*LessThan\(value,Infinity\)", plan
    )
    assert [list_plan_operators(plan).count(name) for name in ("Exchange", "Sort")] == [
        1,
        1,
    ]


@pytest.mark.usefixtures("split_groups")
def test_skewed_series_versions_are_partially_aggregated_before_shuffle(plan_of):
    operators = list_plan_operators(plan_of("disruption_flags"))
    assert operators.index("SortAggregate") < operators.index("Exchange")


def test_quality_report_scans_once_without_sorting_or_materialising(
    plan_of, monkeypatch
):
    monkeypatch.setattr(marts, "run_checks", quality.check_fact)
    plan = plan_of("quality_report")
    assert "raw_trade" in plan and [
        list_plan_operators(plan).count(name) for name in ("Scan", "Sort")
    ] == [1, 0]


def test_broadcast_join_filters_series_before_panel_aggregation(spark, plan_of):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10MB"}):
        operators = list_plan_operators(plan_of("trade_balance"))
    assert operators.index("BroadcastHashJoin") < operators.index("SortAggregate")


def test_top_movers_applies_window_group_limit_before_shuffle(plan_of):
    assert re.search(r"row_number\(\), 5, Partial", plan_of("top_movers"))


def test_scenario_explodes_months_after_last_shuffle(plan_of):
    operators = list_plan_operators(plan_of("scenario_components"))
    assert "Exchange" not in operators[operators.index("Generate") :]


@pytest.mark.parametrize(
    "name", ["scenario_vs_actual", "shock_overlay", "stamp_lineage"]
)
def test_relations_with_underestimated_size_are_not_broadcast(spark, plan_of, name):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10MB"}):
        assert "Broadcast" not in plan_of(name)


@pytest.mark.parametrize("name", ["payload_scan", "payload_rejects", "stamp_lineage"])
def test_payloads_are_parsed_at_most_once_per_parsing_strategy(plan_of, name):
    assert plan_of(name).count("from_json(StructField(seal_") == 3
