import json
import logging
import urllib.error
from datetime import UTC, date, datetime, timedelta

import pytest

from seriesmart.operators.ingest import classify_fetches
from seriesmart.plans import ingestion, marts, steps
from seriesmart.session import settings
from seriesmart.sources import api, deliveries
from seriesmart.sources.csv_layer import read_csv, read_raw_csv
from seriesmart.sources.payloads import decode
from seriesmart.sources.warehouse import Warehouse
from tests.awkward_data import (
    CSV_TEXTS,
    HEADER,
    SWAPPED_HEADER,
    make_payload,
    make_month_entry,
)
from tests.support import (
    assert_same_table,
    make_input_df,
    month,
    part_files,
    collect_rows,
    run_sql,
    write_tables,
)

NOON = datetime(2025, 2, 20, 12, tzinfo=UTC)


@pytest.mark.parametrize("data", ["medium", "awkward"])
@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (ingestion.ingest_payloads, "ingested_rows"),
        (steps.stamp_lineage, "ingested_rows"),
        (ingestion.ingest_with_fallback, "ingested_or_projected_rows"),
    ],
)
def test_ingested_rows_match_sql_and_share_one_utc_timestamp(
    spark, data_dirs, job, statement, data
):
    raw_df = job(spark, data_dirs[data])
    assert_same_table(raw_df.drop("ingested_at"), run_sql(statement, data_dirs[data]))
    [(ingested_at,)] = raw_df.select("ingested_at").distinct().collect()
    age = datetime.now(UTC) - datetime.fromisoformat(ingested_at).replace(tzinfo=UTC)
    assert timedelta(0) < age < timedelta(minutes=10)


def test_ingestion_reports_fallback_and_missing_series(
    spark, data_dirs, tmp_path, caplog
):
    with caplog.at_level(logging.INFO, "seriesmart"):
        raw_df = ingestion.ingest_with_fallback(spark, data_dirs["awkward"], tmp_path)
    assert f"{raw_df.count()} rows, 2019-01-01 to 2024-12-01" in caplog.text
    fallback_df = read_csv(spark, f"{tmp_path}/reports/series_filled_in")
    assert collect_rows(fallback_df) == [
        ("north_imports_coal",),
        ("north_imports_coast",),
    ]
    missing_df = read_csv(spark, f"{tmp_path}/reports/series_without_data")
    assert collect_rows(missing_df) == [("only_catalogued",)]


def test_outage_preserves_raw_layer_and_mart_builds_from_it(spark, data_dirs, tmp_path):
    root = tmp_path / "mart"
    ingestion.ingest_payloads(spark, data_dirs["awkward"], root)
    files_before = part_files(Warehouse(spark, root).raw_path)
    outage_dir = write_tables(
        tmp_path / "outage",
        api_payloads=[
            (1, "HOT", NOON, 503, make_payload(make_month_entry("2019 JAN", "1")))
        ],
        series_catalogue=[("HOT", "a")],
    )
    assert ingestion.ingest_payloads(spark, outage_dir, root).count() == 0
    assert part_files(Warehouse(spark, root).raw_path) == files_before
    expected = run_sql("payloads_to_fact", data_dirs["awkward"])
    assert marts.payloads_to_fact(spark, outage_dir, root).count() == expected.num_rows


def test_json_truncated_at_any_offset_is_malformed(spark):
    # These malformed documents are synthetic.
    valid_json = make_payload(
        make_month_entry("2019 JAN", "1.5"), make_month_entry("2019 FEB", 2)
    )
    malformed = [valid_json[:length] for length in range(len(valid_json))]
    malformed += [
        valid_json + "}",
        f"{valid_json},{valid_json}",
        '{"months":[{"value":NaN}]}',
        '{"months":[1],}',
    ]
    bodies = [
        f"\n {valid_json}\t",
        '{"months":[],"months":[{"date":1,"date":2}]}',
        *malformed,
    ]
    fetches_df = make_input_df(
        spark,
        "api_payloads",
        [(i, "A", NOON, 200, body) for i, body in enumerate(bodies)],
    )
    statuses_df = classify_fetches(
        fetches_df, make_input_df(spark, "series_catalogue", [])
    )
    actual = [
        row[1:]
        for row in collect_rows(statuses_df, "fetch_id", "status", "month_count")
    ]
    assert actual == [("ok", 2), ("ok", 1)] + [("malformed", 0)] * len(malformed)


@pytest.fixture
def landed(tmp_path):
    """Create a landing directory with a valid response and an error page, both synthetic."""
    landing_dir = tmp_path / "landed"
    (landing_dir / "monday").mkdir(parents=True)
    pretty_json = json.dumps(
        {"months": [make_month_entry("2019 JAN", "4.5")]}, indent=2
    )
    (landing_dir / "monday" / "A 1.json").write_text(pretty_json)
    (landing_dir / "monday" / "B.json").write_text("<html>")
    return landing_dir


def test_payloads_can_be_read_from_landed_files(spark, tmp_path, landed):
    data_dir = write_tables(
        tmp_path / "data", series_catalogue=[("A 1", "a"), ("B", "b")]
    )
    raw_df = ingestion.ingest_payloads(spark, data_dir, folder=str(landed))
    assert collect_rows(raw_df, "series", "period", "value") == [("a", month(0), 4.5)]


def test_fetch_continues_after_failed_request(spark, landed):
    catalogue_df = make_input_df(
        spark, "series_catalogue", [("A 1", "a"), ("B", "b"), ("ABSENT", "c")]
    )
    fetches_df = api.fetch_payloads(
        catalogue_df, landed.as_uri() + "/monday/{code}.json", connections=2
    )
    statuses = collect_rows(
        classify_fetches(fetches_df, catalogue_df), "code", "status"
    )
    assert statuses == [("A 1", "ok"), ("ABSENT", "failed"), ("B", "malformed")]


def test_http_error_status_is_recorded(monkeypatch):
    def raise_http_error(url, timeout):
        raise urllib.error.HTTPError(url, 429, "slow down", None, None)

    monkeypatch.setattr("urllib.request.urlopen", raise_http_error)
    assert api._request("https://example.org/A") == (429, None)


def test_raw_layer_preserves_special_characters_and_precision(spark, tmp_path):
    texts = [
        "a\r\nb",
        "a\rb",
        " x ",
        "\t",
        '"',
        '""',
        'a\\"b',
        "a\\",
        "#x",
        "é,",
        "\\N",
        "null",
    ]
    values = [0.1 + 0.2, 1.2345678912345678e17, 5e-324, -0.0, float("inf"), 2e23] * 2
    rows = [
        (date(1500, 3, 1), t, v, t, t, t) for t, v in zip(texts, values, strict=True)
    ]
    data_dir = write_tables(tmp_path / "data", raw_trade=rows)
    ingestion.raw_csv_sink(spark, data_dir, tmp_path / "mart")
    rerun_df = ingestion.raw_csv_sink(spark, data_dir, tmp_path / "mart")
    assert collect_rows(rerun_df) == collect_rows(
        make_input_df(spark, "raw_trade", rows)
    )


def test_raw_csv_resolves_columns_by_name_and_rejects_mixed_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text(f"{HEADER}\n2019-01-01,7,1.5,u,s,t\n")
    (tmp_path / "b.csv").write_bytes(
        f"{SWAPPED_HEADER}\r\n2019-01-01,1.5,7,u,s,t\r\n".encode()
    )
    for name in "a.csv", "b.csv":
        raw_df = read_raw_csv(spark, str(tmp_path / name))
        assert collect_rows(raw_df) == [(month(0), "7", 1.5, "u", "s", "t")]
    with pytest.raises(Exception, match="header does not conform"):
        read_raw_csv(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("record", ["2019-01-01,a,1,234.5,u,s,t", "2019-01-01,a,12"])
def test_raw_csv_raises_on_wrong_field_count(spark, tmp_path, record):
    (tmp_path / "a.csv").write_text(f"{HEADER}\n{record}\n")
    with pytest.raises(Exception, match="MALFORMED"):
        read_raw_csv(spark, str(tmp_path)).collect()


def test_csv_schema_inference_supports_custom_delimiter(spark, tmp_path):
    (tmp_path / "a.csv").write_text("period;value;series\n2019-01-01;1.5;a\n;;\n")
    inferred_df = read_csv(spark, str(tmp_path), infer_types=True, delimiter=";")
    assert inferred_df.dtypes == [
        ("period", "date"),
        ("value", "double"),
        ("series", "string"),
    ]


@pytest.mark.parametrize(
    "job",
    [
        ingestion.csv_scan_typed,
        ingestion.csv_scan_inferred,
        ingestion.csv_file_validation,
    ],
)
def test_directory_scan_with_file_splits_matches_table_scan(
    spark, data_dirs, tmp_path, monkeypatch, job
):
    monkeypatch.setattr(deliveries, "CHUNK_LINES", 2)
    for i, text in enumerate(CSV_TEXTS):
        (tmp_path / f"delivery {i:02}.csv").write_bytes((text or "").encode())
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "40"}):
        directory_rows = collect_rows(
            job(spark, data_dirs["empty"], folder=str(tmp_path))
        )
    table_rows = collect_rows(job(spark, data_dirs["awkward"]))
    assert [(int(path[-6:-4]), *rest) for path, *rest in directory_rows] == table_rows


def test_rejected_files_are_reported_with_reason(spark, data_dirs, tmp_path):
    ingestion.csv_to_staging(spark, data_dirs["awkward"], tmp_path)
    report_df = read_csv(spark, f"{tmp_path}/reports/refused_files", infer_types=True)
    assert collect_rows(report_df, "file_id", "status", "first_bad_record") == [
        (4, "bad_records", 2),
        (5, "bad_records", 1),
        (6, "bad_records", 2),
        (7, "bad_header", None),
        (9, "no_header", None),
        (10, "no_header", None),
        (11, "no_header", None),
    ]


def test_payload_must_be_a_single_json_object(spark):
    entry = '{"date":"2020 JAN","value":"1"}'
    # These synthetic payloads attempt JSON injection into a wrapper document, or combine an
    # element of an unexpected type with duplicate keys.
    expected = {
        f'{{"months":[{entry}]}}],"x":[1': ("malformed", 0),
        f'1],"documents":[{{"months":[{entry}]}}': ("malformed", 0),
        f'{{"months":[{entry}]}}],"closed":true}}': ("malformed", 0),
        f'{{"months":[{entry}]}},{{}}': ("malformed", 0),
        '{"months":[7,{"date":"2020 JAN","value":"1","n":1,"n":2}]}': ("ok", 2),
        '{"months":{"n":1,"n":2}}': ("empty", 0),
    }
    fetches = [
        (fetch_id, "A", None, 200, body) for fetch_id, body in enumerate(expected)
    ]
    decoded = (
        decode(make_input_df(spark, "api_payloads", fetches))
        .orderBy("fetch_id")
        .collect()
    )
    assert [(row.status, row.month_count) for row in decoded] == list(expected.values())
    assert decoded[4].months[1] == ("2020 JAN", "1")


def test_outage_without_fallback_data_preserves_raw_layer(spark, data_dirs, tmp_path):
    initial_count = ingestion.ingest_with_fallback(
        spark, data_dirs["awkward"], tmp_path
    ).count()
    assert ingestion.ingest_with_fallback(spark, data_dirs["empty"], tmp_path).isEmpty()
    assert Warehouse(spark, tmp_path).read_raw().count() == initial_count > 0


def test_strict_cast_of_all_files_raises_on_invalid_value(spark, tmp_path):
    text = "period,series,value,unit,source,ingested_at\n2020-01-01,a,1d,,,"
    data_dir = write_tables(tmp_path, csv_files=[(1, "a.csv", text)])
    assert steps.strict_cast(spark, data_dir).isEmpty()
    with pytest.raises(Exception, match="not a number: 1d"):
        steps.strict_cast(spark, data_dir, files="all").collect()
