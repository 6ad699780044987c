import csv
import logging
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from seriesmart.operators import quality
from seriesmart.operators.dimensions import ConstraintViolationError, validate_events
from seriesmart.operators.staging import build_staging
from seriesmart.plans import build, marts
from seriesmart.plans.inputs import (
    read_all_feeds,
    read_attributes,
    read_events,
    read_raw,
)
from seriesmart.sources import csv_layer
from seriesmart.sources.warehouse import Warehouse
from tests.support import (
    assert_same_table,
    make_input_df,
    month,
    part_files,
    raw_row,
    collect_rows,
    run_sql,
    write_tables,
)

# Series, month index, value and the four hand-calculated metrics.
METRIC_CASES = [
    ("a", 0, 100.0, None, 100.0, 100.0, 0.0),
    ("a", 1, 110.0, 10.0, 105.0, 105.0, 4.76),
    ("a", 2, 0.0, -100.0, 70.0, 70.0, -100.0),
    ("a", 3, 50.0, None, 53.33, 65.0, -23.08),
    ("a", 4, 80.0, 60.0, 43.33, 68.0, 17.65),
    ("a", 5, 120.0, 50.0, 83.33, 76.67, 56.52),
    ("a", 6, 90.0, -25.0, 96.67, 78.57, 14.55),
    ("a", 7, 100.0, 11.11, 103.33, 81.25, 23.08),
    ("a", 8, 130.0, 30.0, 106.67, 86.67, 50.0),
    ("a", 9, 70.0, -46.15, 100.0, 85.0, -17.65),
    ("a", 10, 60.0, -14.29, 86.67, 82.73, -27.47),
    ("a", 11, 150.0, 150.0, 93.33, 88.33, 69.81),
    ("a", 12, 200.0, 33.33, 136.67, 96.67, 106.9),
    ("a", 13, 40.0, -80.0, 130.0, 90.83, -55.96),
    ("gap", 0, 10.0, None, 10.0, 10.0, 0.0),
    ("gap", 1, 20.0, 100.0, 15.0, 15.0, 33.33),
    ("gap", 17, 40.0, 100.0, 23.33, 23.33, 71.43),
    ("negative", 0, -10.0, None, -10.0, -10.0, 0.0),
    ("negative", 1, 10.0, -200.0, 0.0, 0.0, None),
    ("zero", 0, 0.0, None, 0.0, 0.0, None),
    ("zero", 1, 0.0, None, 0.0, 0.0, None),
]


@pytest.fixture
def inputs(spark, data_dirs):
    return [
        read(spark, data_dirs["awkward"])
        for read in (read_raw, read_attributes, read_events)
    ]


def test_staging_assigns_ids_before_trimming_series_names(spark):
    raw = [
        raw_row(*row)
        for row in [("a", 1, 31.0), ("a", 1, 30.0), ("a", 0, 1), (" b ", 0, 2)]
    ]
    staging = build_staging(
        make_input_df(spark, "raw_trade", [*raw, raw_row("a", 2, None)])
    )
    assert collect_rows(staging, "trade_id", "series_name", "value_gbp_m") == [
        (1, "b", 2.0),
        (2, "a", 1.0),
        (3, "a", 30.0),
        (4, "a", 31.0),
    ]


def test_metrics_use_row_based_windows_and_average_partial_frames(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, raw_trade=[raw_row(*case[:3]) for case in METRIC_CASES]
    )
    fact = marts.fact_trade_monthly(spark, data_dir)
    expected = [(series, month(t), *measures) for series, t, *measures in METRIC_CASES]
    assert collect_rows(fact, "series_id", "date_id", *fact.columns[3:8]) == expected
    assert set(collect_rows(fact, *fact.columns[9:])) == {(None, None, Decimal("0.00"))}


def test_build_writes_five_tables_and_rebuild_overwrites_them(
    spark, data_dirs, inputs, tmp_path, caplog
):
    raw, attributes, events = inputs
    build.build_star_schema(
        raw.union(raw), attributes, events, tmp_path / "new" / "root"
    )
    caplog.clear()
    with caplog.at_level(logging.INFO, "seriesmart"):
        assert not build.build_star_schema(
            raw, attributes, events, tmp_path / "new" / "root"
        )

    reopened_warehouse = Warehouse(spark.newSession(), tmp_path / "new" / "root")
    for name in build.TABLES:
        expected = run_sql(name, data_dirs["awkward"])
        assert_same_table(reopened_warehouse.read(name), expected)
        dtypes = reopened_warehouse.read(name).dtypes
        casts = [F.col(column).cast(dtype) for column, dtype in dtypes]
        exported = reopened_warehouse.read_export(name).select(casts)
        assert_same_table(exported, expected)
        assert f"table {name}: {expected.num_rows} rows" in caplog.messages
    warnings = [
        record.message for record in caplog.records if record.levelno == logging.WARNING
    ]
    assert sorted(message.split(":")[0] for message in warnings) == [
        "check fact_row_count",
        "check series_row_count",
    ]


@pytest.mark.usefixtures("split_groups", "many_tasks")
def test_fact_export_is_standard_csv_sorted_across_part_files(
    spark, data_dirs, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_layer, "RECORDS_PER_FILE", 70)
    exported = marts.mart_csv_export(spark, data_dirs["awkward"], tmp_path)
    files, records = sorted((tmp_path / "marts" / build.FACT).glob("*.csv")), []
    for path in files:
        with path.open(newline="", encoding="utf-8") as csv_file:
            records += csv.DictReader(csv_file)
    sort_keys = [
        (
            row["series_id"],
            row["date_id"],
            float(row["value_gbp_m"]),
            int(row["trade_id"]),
        )
        for row in records
    ]
    assert len(files) > 8 and {len(row) for row in records} == {12}
    assert sort_keys == sorted(sort_keys)
    assert collect_rows(exported, "record_no", "trade_id") == list(
        enumerate([k[3] for k in sort_keys], 1)
    )


def test_restart_skips_completed_steps_and_matches_uninterrupted_build(
    spark, data_dirs, inputs, tmp_path, monkeypatch
):
    old_raw, *dim_inputs = inputs
    new_raw = read_all_feeds(spark, data_dirs["awkward"])
    warehouse = Warehouse(spark, tmp_path / "restarted")
    build.build_tables(warehouse, old_raw, *dim_inputs)
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="lost the cluster"
    ):
        failing_column = (
            F.raise_error("lost the cluster").cast("string").alias("series_id")
        )
        patch.setattr(
            build, "build_dim_series", lambda staged, _: staged.select(failing_column)
        )
        build.build_tables(warehouse, new_raw, *dim_inputs)
    staged_files = part_files(warehouse.table_path(build.STAGING))

    build.build_tables(warehouse, new_raw, *dim_inputs)

    assert part_files(warehouse.table_path(build.STAGING)) == staged_files
    reference_warehouse = Warehouse(spark, tmp_path / "unbroken")
    for name in build.build_tables(reference_warehouse, new_raw, *dim_inputs):
        assert_same_table(warehouse.read(name), reference_warehouse.read(name))
        assert_same_table(
            warehouse.read_export(name), reference_warehouse.read_export(name)
        )


def test_new_session_registers_tables_or_reports_missing_ones(spark, inputs, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    new_session = spark.newSession()
    build.build_tables(warehouse, *inputs, stop_after="dim_series")
    with pytest.raises(FileNotFoundError, match="dim_event, fact_trade_monthly"):
        build.register_star_schema(new_session, tmp_path)

    tables = build.build_tables(warehouse, *inputs)
    files = part_files(tmp_path)
    assert not marts.stored_star_query(
        new_session, "no such folder", tmp_path
    ).isEmpty()
    assert all(
        new_session.table(name).count() == df.count() for name, df in tables.items()
    )
    assert part_files(tmp_path) == files


@pytest.mark.usefixtures("split_groups", "many_tasks")
def test_fact_build_distributes_skewed_series_across_tasks(spark, tmp_path):
    raw = [raw_row("polled", i % 3, float(i % 7)) for i in range(2000)]
    data_dir = write_tables(tmp_path, raw_trade=raw)
    fact = marts.fact_trade_monthly(spark, data_dir)
    assert (
        max(
            row_count
            for _, row_count in fact.groupBy(F.input_file_name()).count().collect()
        )
        < 400
    )
    assert_same_table(fact, run_sql(build.FACT, data_dir))


def test_build_rejects_unknown_stop_after_table(spark, inputs, tmp_path):
    with pytest.raises(ValueError, match="stop_after"):
        build.build_tables(Warehouse(spark, tmp_path), *inputs, stop_after="dim_day")


def test_restart_with_changed_input_triggers_full_rebuild(spark, inputs, tmp_path):
    raw, *dim_inputs = inputs
    warehouse = Warehouse(spark, tmp_path)
    build.build_tables(warehouse, raw, *dim_inputs, stop_after="dim_date")
    assert not Path(warehouse.table_path("dim_series")).exists()

    corrected = raw.replace(123.456, 123.457, "value")
    fact = build.build_tables(warehouse, corrected, *dim_inputs)[build.FACT]
    assert fact.filter(F.col("value_gbp_m") == 123.457).count() == 300


def test_restart_rebuilds_stale_tables_after_another_job_overwrites_staging(
    spark, inputs, tmp_path
):
    raw, *dim_inputs = inputs
    warehouse = Warehouse(spark, tmp_path / "mart")
    build.build_tables(warehouse, raw, *dim_inputs, stop_after="dim_date")
    other_data_dir = write_tables(
        tmp_path / "other", raw_trade=[raw_row("a", 200, 1.0)]
    )
    marts.stg_trade(spark, other_data_dir, warehouse.root)

    tables = build.build_tables(warehouse, read_raw(spark, other_data_dir), *dim_inputs)
    assert collect_rows(tables["dim_date"], "date_id") == [(month(200),)]


@pytest.mark.parametrize(
    ("second", "fault"),
    [
        (("A", "again", None, None, None), "duplicate"),
        ((None, "nameless", None, None, None), "null_key"),
        (("B", "impossible", "2021-02-30", None, None), "bad_date"),
        (("B", "short", None, "2021-2-3", None), "bad_date"),
    ],
)
def test_all_events_are_rejected_if_one_is_invalid(
    spark, tmp_path, caplog, second, fault
):
    events = [("A", "fine", "2020-01-01", "2020-02-01", None), second]
    with pytest.raises(ConstraintViolationError, match=fault):
        validate_events(make_input_df(spark, "disruption_events", events))
    assert (
        marts.dim_event(spark, write_tables(tmp_path, disruption_events=events)).count()
        == 0
    )
    assert f"events refused: {fault}" in caplog.text


@pytest.mark.parametrize(
    ("change", "observed", "all_passed"),
    [
        (lambda fact: fact, [0, 0, 576], True),
        (lambda fact: fact.replace(5.0, None, "value_gbp_m"), [1, 0, 576], False),
        (lambda fact: fact.filter("value_gbp_m != 5"), [0, 1, 575], False),
        (lambda fact: fact.filter("series_id != 5"), [0, 0, 504], False),
    ],
)
def test_all_passed_requires_every_quality_check_to_pass(
    spark, change, observed, all_passed
):
    fact = spark.range(576).selectExpr(
        "id % 8 AS series_id", "double(id) AS value_gbp_m"
    )
    report = {
        row.check_name: row for row in quality.check_fact(change(fact), 8).collect()
    }
    check_names = ["no_null_values", "series_row_count", "fact_row_count"]
    assert [report[name].observed for name in check_names] == observed
    assert {row.all_passed for row in report.values()} == {all_passed}


def test_detects_duplicate_that_masks_missing_month(spark):
    months = [month(t) for t in range(72) if t != 5] + [month(6)]
    staged = spark.createDataFrame(
        [("a", trade_date) for trade_date in months], ["series_name", "trade_date"]
    )
    assert collect_rows(quality.series_completeness(staged)) == [
        ("a", 72, True, 71, 1, True)
    ]
    assert collect_rows(quality.find_key_violations(staged, staged.columns)) == [
        ("a", date(2019, 7, 1), "duplicate", 2)
    ]
    assert not quality.check_primary_key(staged, staged.columns).first().passed
    assert quality.check_primary_key(staged.distinct(), staged.columns).first().passed


def test_nan_counts_as_null_in_numeric_but_not_string_columns(spark):
    df = spark.sql(
        "SELECT * FROM VALUES (double('NaN'), 'NaN'), (NULL, NULL), (1, '') AS t (x, y)"
    )
    assert [quality.check_not_null(df, column).first().observed for column in "xy"] == [
        2,
        1,
    ]
