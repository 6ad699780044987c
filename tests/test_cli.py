import logging

import pytest

from seriesmart.cli import main
from seriesmart.jobs import JOBS
from seriesmart.plans.build import TABLES
from seriesmart.sources.warehouse import Warehouse
from tests.awkward_data import make_payload, make_month_entry
from tests.support import month, collect_rows


@pytest.fixture
def data_dir(spark, tmp_path):
    main(["init", str(tmp_path / "data")])
    return str(tmp_path / "data")


def test_starter_scenario_builds_mart_that_passes_quality_checks(
    spark, data_dir, tmp_path, caplog, capsys
):
    mart = Warehouse(spark, tmp_path / "mart")
    main(["scenario_panel", data_dir, "--output-root", mart.root])
    main(["inspect", mart.raw_path])
    main(["build", data_dir, mart.raw_path, mart.root])

    assert [mart.read(name).count() for name in TABLES] == [576, 72, 8, 6, 576]
    assert "check fact_row_count: observed 576, expected 576" in caplog.messages
    assert max(record.levelno for record in caplog.records) == logging.INFO
    assert "uk_imports_manufactured" in capsys.readouterr().out

    main(["query", mart.root, "SELECT max(event_name) FROM dim_event"])
    assert "Supply Chain Crunch" in capsys.readouterr().out


def test_fetched_responses_can_be_ingested(spark, data_dir, tmp_path):
    # The API response is synthetic.
    (tmp_path / "BOKI.json").write_text(
        make_payload(make_month_entry("2019 JAN", "4.5"))
    )
    main(["fetch", data_dir, tmp_path.as_uri() + "/{code}.json", "--connections", "2"])
    main(["ingest_payloads", data_dir, "--save", str(tmp_path / "saved")])
    saved_df = spark.read.parquet(str(tmp_path / "saved"))
    assert [row[:3] for row in collect_rows(saved_df)] == [
        (month(0), 4.5, "uk_imports_total_goods")
    ]


def test_options_are_parsed_using_job_parameter_types(spark, data_dir, tmp_path):
    date_args = ["--first-month", "2025-01-01", "--last-month", "2025-03-01"]
    main(
        [
            "scenario_panel",
            data_dir,
            *date_args,
            "--seed",
            "7",
            "--save",
            str(tmp_path / "saved"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "saved")).count() == 8 * 3


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(capsys.readouterr().out.split()) >= JOBS.keys()
