"""Check that shuffle volume, storage size and task size stay bounded for large inputs."""

import gzip
import io
import re
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from seriesmart import sizing
from seriesmart.jobs import JOBS
from seriesmart.models.neighbours import find_nearest_series
from seriesmart.models.trend import calibrate_excluding_shocks
from seriesmart.operators import ordering
from seriesmart.plans import build, ingestion, marts
from seriesmart.plans.inputs import read_raw
from seriesmart.session import settings
from seriesmart.sources import csv_layer, files
from seriesmart.sources.warehouse import Warehouse
from tests import support
from tests.support import assert_same_table, collect_rows, run_sql

LARGE_CSV_SETTINGS = {"spark.seriesmart.maxPlainCsvRows": "1000"}


def count_shuffled_rows(spark, action) -> int:
    return sum(
        stage.shuffleWriteRecords()
        for stage in support.collect_stage_metrics(spark, action)
    )


def test_neighbour_search_does_not_replicate_series_per_ring(spark):
    noise = np.random.default_rng(1).normal(size=(600, 72))
    panel_df = support.make_panel(
        spark, {f"s{i:03}": values for i, values in enumerate(noise)}
    )
    neighbours_df = find_nearest_series(panel_df, tolerance=0, ring_series=10)
    assert count_shuffled_rows(spark, neighbours_df.collect) < 40 * len(noise)
    expected = np.sort(np.corrcoef(noise))[:, -2:-7:-1]
    assert np.allclose(
        [row[-1] for row in collect_rows(neighbours_df)],
        expected.ravel(),
        rtol=0,
        atol=1e-12,
    )


def capture_checkpoint_files(monkeypatch, module) -> list[str]:
    """Spy on a module's checkpoints and return a list that accumulates their file paths."""
    paths = []

    def checkpoint_spy(*args, **kwargs):
        checkpoint_df = files.checkpointed(*args, **kwargs)
        paths.extend(checkpoint_df.inputFiles())
        return checkpoint_df

    monkeypatch.setattr(module, "checkpointed", checkpoint_spy)
    return paths


def test_rebuild_compresses_large_exports_and_deletes_sort_checkpoints(
    spark, data_dirs, tmp_path, monkeypatch
):
    checkpoint_files = capture_checkpoint_files(monkeypatch, ordering)
    with settings(spark, LARGE_CSV_SETTINGS):
        totals_df = marts.star_schema_restart(spark, data_dirs["small"], tmp_path)
    assert_same_table(totals_df, run_sql("star_schema_restart", data_dirs["small"]))
    assert checkpoint_files and not any(
        files.exists(spark, path) for path in checkpoint_files
    )

    row_counts = dict(
        collect_rows(totals_df.where("phase = 'restarted'"), "table_name", "row_count")
    )
    for name in build.STAGING, build.FACT:
        texts = [
            gzip.decompress(file.read_bytes())
            for file in tmp_path.glob(f"*/{name}/part-*")
        ]
        assert all(text.startswith(b"trade_id,") for text in texts)
        assert (
            sum(len(pd.read_csv(io.BytesIO(text))) for text in texts)
            == row_counts[name]
        )
    assert {
        file.suffix for file in support.part_files(tmp_path / "marts/dim_event")
    } == {".csv"}


def test_large_raw_layer_is_compressed_losslessly(spark, data_dirs, tmp_path):
    raw_df = read_raw(spark, data_dirs["small"]).union(
        read_raw(spark, data_dirs["awkward"])
    )
    uncompressed_df = Warehouse(spark, tmp_path / "plain").land_raw(raw_df)
    with settings(spark, LARGE_CSV_SETTINGS):
        assert_same_table(
            Warehouse(spark, tmp_path / "packed").land_raw(raw_df), uncompressed_df
        )
    assert {file.suffix for file in support.part_files(tmp_path / "packed")} == {".gz"}


@pytest.mark.usefixtures("many_tasks")
def test_star_query_does_not_shuffle_unaggregated_values(spark, data_dirs, capsys):
    marts.stored_star_query(spark, data_dirs["small"]).explain("formatted")
    exchange_inputs = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
    assert exchange_inputs and not re.search(
        "value_gbp_m|deviation", "".join(exchange_inputs)
    )


def stored_bytes(uris) -> int:
    return sum(Path(uri.removeprefix("file:")).stat().st_size for uri in uris)


@pytest.mark.usefixtures("many_tasks")
def test_file_positions_need_minimal_storage_and_shuffle(spark, tmp_path, monkeypatch):
    warehouse = Warehouse(spark, tmp_path)
    num_rows = 100_000
    warehouse.export("t", spark.range(num_rows))
    checkpoint_files = capture_checkpoint_files(monkeypatch, csv_layer)
    numbered_df = csv_layer.with_file_position(
        warehouse.read_export("t").selectExpr("int(id)"), "place"
    )
    matching_df = numbered_df.where("place = id + 1")
    assert (
        count_shuffled_rows(spark, matching_df.count) < 100
        and matching_df.count() == num_rows
    )
    assert stored_bytes(checkpoint_files) < num_rows


def test_numbered_rows_are_stored_compactly(spark, tmp_path, monkeypatch):
    checkpoint_files = capture_checkpoint_files(monkeypatch, ordering)
    num_rows = 100_000
    numbered_df = ordering.with_global_row_number(
        spark.range(num_rows), ["id"], "place"
    )
    stored_df = Warehouse(spark, tmp_path).replace("t", numbered_df)
    assert stored_df.where("place = id + 1").count() == num_rows
    assert (
        stored_bytes(checkpoint_files) < num_rows
        and stored_bytes(stored_df.inputFiles()) < 4 * num_rows
    )


def test_large_sort_uses_more_partitions_than_session_default(spark, monkeypatch):
    monkeypatch.setattr(sizing, "MAX_TASK_ROWS", 50)
    assert ordering.range_sort(spark.range(1000), ["id"]).rdd.getNumPartitions() == 20


def merge_shuffle_ratio(spark, tmp_path, name: str) -> float:
    """Return rows shuffled per stored row to update each series' last month and read the table."""
    series_ids = [f"s{i}" for i in range(50)]
    data_dir = str(tmp_path / "data")
    raw_rows = [
        support.raw_row(series_id, t, t + 1.0)
        for series_id in series_ids
        for t in range(200)
    ]
    support.write_tables(data_dir, raw_trade=raw_rows)

    def run_and_verify():
        assert_same_table(
            JOBS[name](spark, data_dir, tmp_path / "mart"), run_sql(name, data_dir)
        )

    run_and_verify()
    updates = [
        support.update_row(i, series_id, 199, 7.0)
        for i, series_id in enumerate(series_ids)
    ]
    support.append_input_file(data_dir, "trade_updates", updates)
    with settings(spark, support.SKEW_SETTINGS | support.MANY_TASKS_SETTINGS):
        return count_shuffled_rows(spark, run_and_verify) / len(raw_rows)


def test_upsert_shuffles_few_unchanged_rows(spark, tmp_path):
    assert merge_shuffle_ratio(spark, tmp_path, "panel_upsert") < 0.2


def test_calibration_partition_count_scales_with_input_size(spark, monkeypatch):
    noise = np.random.default_rng(2).normal(size=(100, 72))
    panel_df = support.make_panel(
        spark, {f"s{i}": values for i, values in enumerate(noise)}
    )
    shocks_df = spark.sql(
        "SELECT 's1' AS series, 9 AS start_idx, 2D AS magnitude, 0.1D AS decay"
    )
    expected = calibrate_excluding_shocks(panel_df, shocks_df).toArrow()
    monkeypatch.setattr(sizing, "MAX_TASK_ROWS", 5 * 72)
    fitted_df = calibrate_excluding_shocks(panel_df, shocks_df)
    assert fitted_df.rdd.getNumPartitions() == len(noise) // 5
    assert_same_table(fitted_df, expected)


def test_incremental_refresh_shuffles_affected_series_once(spark, tmp_path):
    assert merge_shuffle_ratio(spark, tmp_path, "fact_incremental_refresh") < 1.2


def test_payloads_to_fact_compresses_large_checkpoints_and_outputs(
    spark, data_dirs, tmp_path, monkeypatch
):
    checkpoint_files = capture_checkpoint_files(monkeypatch, ingestion)
    with settings(spark, LARGE_CSV_SETTINGS):
        fact_df = marts.payloads_to_fact(spark, data_dirs["small"], tmp_path)
    assert_same_table(fact_df, run_sql("payloads_to_fact", data_dirs["small"]))
    assert checkpoint_files and all(
        path.endswith(".zstd.parquet") for path in checkpoint_files
    )
    for subdir in "raw", "staging", f"marts/{build.FACT}":
        assert {file.suffix for file in support.part_files(tmp_path / subdir)} == {
            ".gz"
        }
