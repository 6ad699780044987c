"""Fuzz CSV and JSON parsing against Python's standard library. All inputs are synthetic."""

import csv
import io
import json
import random
import struct
from datetime import UTC, datetime

from seriesmart.operators.raw import normalise_nulls
from seriesmart.sources.deliveries import lines_from_table
from seriesmart.sources.payloads import decode
from seriesmart.sources.warehouse import Warehouse
from tests.support import make_input_df, month, collect_rows

CHARACTERS = "ab1 ,\"\\\t#'é\x00\N{NO-BREAK SPACE}\N{BYTE ORDER MARK}\N{LINE SEPARATOR}\N{ROCKET}"


def random_text(rng: random.Random, characters: str) -> str:
    return "".join(rng.choices(characters, k=rng.randrange(6)))


def test_random_rows_round_trip_through_raw_layer(spark, tmp_path):
    rng = random.Random(1)
    characters = CHARACTERS + "\r\n" + chr(0xFFFF)

    def make_random_row():
        series, *lineage = (random_text(rng, characters) for _ in range(4))
        [value] = struct.unpack("d", rng.randbytes(8))
        return month(rng.randrange(-9000, 9000)), series, value, *lineage

    raw_df = normalise_nulls(
        make_input_df(spark, "raw_trade", [make_random_row() for _ in range(20_000)])
    )
    assert collect_rows(Warehouse(spark, tmp_path).land_raw(raw_df)) == collect_rows(
        raw_df
    )


def test_random_csv_records_parse_to_original_fields(spark):
    rng, buffer = random.Random(2), io.StringIO()
    records = [
        [random_text(rng, CHARACTERS) for _ in range(rng.randint(2, 7))]
        for _ in range(9000)
    ]
    for record in records:
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        line_ending = rng.choice(["\n", "\r\n", "\n\r\n"])
        csv.writer(buffer, quoting=quoting, lineterminator=line_ending).writerow(record)
    lines_df = lines_from_table(
        make_input_df(spark, "csv_files", [(1, "a.csv", buffer.getvalue())])
    )
    assert sorted(lines_df.select("line_no", "fields").collect()) == list(
        enumerate(records)
    )


def test_mutated_payload_status_matches_strict_json_parser(spark):
    rng = random.Random(3)
    valid_json = '{"a":{"b":"\\n"},"months":[{"date":"2019 JAN","value":"1"},{"value":-2.5e1}],"p":null}'

    def mutate_json() -> str:
        text = valid_json
        for _ in range(rng.randint(1, 3)):
            offset = rng.randrange(len(text) + 1)
            fragment = rng.choice(
                [*"{}[],:\"\\ \n0.e-'", "", "null,", "[],", '"x",', "NaN"]
            )
            text = text[:offset] + fragment + text[offset + rng.choice([0, 0, 1, 3]) :]
        return text

    def classify_payload(body: str) -> tuple[str, int]:
        try:
            # int() rejects NaN and Infinity, which Python would otherwise allow.
            document = json.loads(body, parse_constant=int)
        except ValueError:
            document = None
        if not isinstance(document, dict):
            return "malformed", 0
        months = document.get("months")
        return (
            ("ok", len(months)) if isinstance(months, list) and months else ("empty", 0)
        )

    bodies = sorted({mutate_json() for _ in range(20_000)})
    fetches = [
        (0, body, datetime(2025, 2, 1, tzinfo=UTC), 200, body) for body in bodies
    ]
    actual = collect_rows(
        decode(make_input_df(spark, "api_payloads", fetches)),
        "code",
        "status",
        "month_count",
    )
    assert len(actual) == len(bodies)
    assert [row for row in actual if row[1:] != classify_payload(row[0])] == []
