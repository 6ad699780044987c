import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from seriesmart.operators.scenario import is_projectable, project_scenario
from seriesmart.plans import scenarios, steps
from seriesmart.plans.inputs import read_scenario
from seriesmart.sources.csv_layer import read_csv
from tests.awkward_data import PARAMS
from tests.support import (
    assert_same_table,
    make_input_df,
    month,
    raw_row,
    collect_rows,
    run_sql,
    to_month_index,
    write_tables,
)


def test_noise_free_projection_matches_hand_calculated_values(spark):
    params = [(name, 1000.0, 10.0, 100.0, 0.0) for name in ("shocked", "calm")]
    shocks = [("shocked", 3, -2000.0, 0.5), ("shocked", 6, 50.0, 0.0)]
    raw = project_scenario(
        make_input_df(spark, "scenario_params", params),
        make_input_df(spark, "scenario_shocks", shocks),
    )
    values = {
        (row.series, to_month_index(row.period)): row.value for row in raw.collect()
    }
    expected = {0: 900.0, 2: 970.0, 3: 0.0, 4: 0.0, 6: 763.74, 9: 1040.43, 12: 1047.78}
    assert {t: values["shocked", t] for t in expected} == expected
    assert values["calm", 0] == 900.0 and len(values) == 144


def test_noise_is_independent_and_standard_normal(spark, data_dirs):
    data_dir = data_dirs["medium"]
    params, _ = read_scenario(spark, data_dir)
    levels = spark.createDataFrame(run_sql("clip_non_negative", data_dir)).drop("value")
    draws = (
        scenarios.scenario_panel(spark, data_dir)
        .join(levels, ["series", "period"])
        .join(params, "series")
        .filter("noise_scale >= 0.1 AND level > 5 * noise_scale")
        .select("series", "period", F.expr("(value - level) / noise_scale"))
    )
    z = np.array([draw for *_, draw in collect_rows(draws)])
    tolerance = 4 / math.sqrt(len(z))
    assert len(z) > 10_000
    assert abs(z.mean()) < tolerance and abs(z.std() - 1) < tolerance
    assert abs(np.corrcoef(z[1:], z[:-1])[0, 1]) < tolerance
    assert (np.abs(z) > 1.96).mean() == pytest.approx(0.05, abs=0.01)


def test_noise_depends_only_on_seed_series_and_month(spark, data_dirs):
    params, shocks = read_scenario(spark, data_dirs["small"])
    full_df = project_scenario(params, shocks, ingested_at="now")
    subset_df = project_scenario(
        params.repartition(5), shocks, month(10), month(20), ingested_at="now"
    )
    assert_same_table(
        subset_df, full_df.filter(F.col("period").between(month(10), month(20)))
    )
    changed_df = project_scenario(params, shocks, seed=1, ingested_at="now").exceptAll(
        full_df
    )
    noisy_params = params.filter(is_projectable() & (F.col("noise_scale") > 0))
    assert collect_rows(changed_df.select("series").distinct()) == collect_rows(
        noisy_params, "series"
    )


def test_only_a_positive_scale_adds_noise(spark, data_dirs):
    noisy_df = steps.seeded_noise(spark, data_dirs["awkward"]).filter("noise != 0")
    counts = collect_rows(noisy_df.groupBy("series").count())
    assert counts == [("north_imports_all_goods", 72), ("north_imports_tea", 72)]


def test_scenario_panel_includes_incomplete_series_in_output_and_summary(
    spark, data_dirs, tmp_path
):
    raw = scenarios.scenario_panel(
        spark, data_dirs["awkward"], tmp_path, month(-2), month(3)
    )
    assert raw.count() == 6 * len(PARAMS)
    summary = read_csv(spark, f"{tmp_path}/reports/series_summary", infer_types=True)
    stats_by_series = {series: stats for series, *stats in collect_rows(summary)}
    assert stats_by_series.keys() == {series for series, *_ in PARAMS}
    assert stats_by_series["never_imports_seen"] == [6, 5.0, 5.0, 5.0]
    assert stats_by_series["north_imports_tea"] == [0, None, None, None]


def test_fitted_scenario_reproduces_source_projection(spark, tmp_path):
    params = [("hit", 1000.0, 2.0, 50.0, 3.0), ("calm", 400.0, -1.0, 20.0, 3.0)]
    shocks = [("hit", 14, -300.0, 0.12), ("hit", 45, 150.0, 0.0)]
    ground_truth = make_input_df(spark, "scenario_params", params), make_input_df(
        spark, "scenario_shocks", shocks
    )
    outlier = raw_row("calm", 30, 400_000.0, "2999-01-01T00:00:00")
    data_dir = write_tables(
        tmp_path / "data",
        raw_trade=[*collect_rows(project_scenario(*ground_truth)), outlier],
    )

    fitted = scenarios.scenario_from_history(spark, data_dir, tmp_path / "mart")

    assert collect_rows(fitted, "series_id", "month_count") == [
        ("calm", 71),
        ("hit", 72),
    ]
    assert [row.noise_scale for row in fitted.collect()] == pytest.approx(
        [3, 3], rel=0.25
    )
    reconstructed = scenarios.scenario_components(spark, f"{tmp_path}/mart/tables")
    columns = "series", "period", "value"
    expected = [
        value
        for *_, value in collect_rows(
            project_scenario(*ground_truth, seed=None), *columns
        )
    ]
    assert [
        value for *_, value in collect_rows(reconstructed, *columns)
    ] == pytest.approx(expected, abs=6)
