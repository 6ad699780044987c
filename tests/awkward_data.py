"""A small dataset of edge cases. All names, values and malformed documents are synthetic."""

import json
import math
import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

from tests.support import month, raw_row, update_row

NAN = math.nan
HOT = "north_imports_all_goods"

ATTRIBUTES = [
    (HOT, 'All goods, "broad" — £m', "headline", Decimal("0.00"), "north"),
    ("north_exports_all_goods", None, "headline", Decimal("0.00"), "north"),
    ("north_imports_coast", "Coast", "geographic", Decimal("0.05"), "north"),
    ("north_imports_isles", "Line\nbreak", "geographic", None, "north"),
    ("north_imports_coal", "Coal", "energy", Decimal("0.30"), "north"),
    ("north_imports_tea", "Tea", "food", Decimal("0.25"), "north"),
    ("north_imports_flat", "Flat", "materials", Decimal("0.20"), "north"),
    ("north_exports_flat", "Flat too", "materials", Decimal("0.20"), "north"),
    ("søuth_imports_zero", "Zero", "geographic", Decimal("0.05"), "søuth"),
    ("søuth_imports_nothing", "Zero total", "headline", Decimal("0.00"), "søuth"),
    ("søuth_exports_less_imports", "Negative", "Energy", Decimal("0.10"), "søuth"),
    ("søuth_transit", "No direction", "headline", Decimal("0.10"), "søuth"),
    ("stateless_imports_tea", "No market", None, Decimal("0.25"), None),
    ("never_imports_seen", "Never observed", "food", Decimal("0.25"), "west"),
]

CATALOGUE = [
    ("HOT", HOT),
    ("TEA1", "north_imports_tea"),
    ("TEA2", "north_imports_tea"),
    ("COAL", "north_imports_coal"),
    ("ODD", " padded_imports "),
    ("NONE", "north_imports_coast"),
    ("JUNK", "only_catalogued"),
]

EVENTS = [
    ("E1", "Fog", "2020-02-01", "2020-08-01", 'Says "stop",\r\nthen more'),
    ("E2", "Fog", "2020-07-15", "2020-08-20", None),
    ("É3", "Within a month", "2021-04-12", "2021-04-27", ""),
    ("E4", "Reversed within a month", "2021-09-20", "2021-09-10", None),
    ("E5", "Reversed", "2022-08-01", "2022-06-01", None),
    ("E6", "Open", "2023-01-01", None, None),
    ("E7", None, None, "2023-06-01", None),
    ("E8", "Far ahead", "2031-01-01", "2031-06-01", None),
]

PARAMS = [
    (HOT, 100.0, 0.5, 8.0, 2.0),
    ("north_imports_coal", 20.0, -0.7, 3.0, 0.0),
    ("north_imports_coast", 60.1, 0.03, -5.0, None),
    ("north_imports_tea", NAN, 0.1, 1.0, 1.0),
    ("north_imports_flat", 7.0, 0.0, None, NAN),
    ("søuth_imports_zero", 0.0, 0.0, 0.0, -1.0),
    ("never_imports_seen", 5.0, 0.0, 0.0, 0.0),
    ("", 3.0, 0.01, 0.0, 0.0),
]

SHOCKS = [
    (HOT, 14, -40.0, 0.2),
    (HOT, 14, -40.0, 0.2),
    (HOT, -5, 10.0, 0.05),
    (HOT, 90, 99.0, 0.0),
    ("north_imports_coal", 3, -5.0, None),
    ("north_imports_coal", 9, 2.0, NAN),
    ("north_imports_coal", None, 50.0, 0.1),
    ("north_imports_coast", 4, NAN, 0.1),
    ("north_imports_coast", 4, None, 0.1),
    (" north_imports_coast", 4, 9.0, 0.1),
    ("north_imports_tea", -30, -3.0, -0.01),
    ("not_planned", 1, 1.0, 0.0),
]

HEADER = "period,series,value,unit,source,ingested_at"
SWAPPED_HEADER = "period,value,series,unit,source,ingested_at"
CSV_TEXTS = [
    f'{HEADER}\n2019-01-01, a ,1.5,u,"x, ""y""",2019-03-01T00:00:00\n\n2019-02-01,a,2,"u",,\n',
    f'{SWAPPED_HEADER}\r\n2019-01-01, -1e2 ,b,u,s,2019-03-01T10:00:00.5\r\n,3,b,,,\r\n2019-01-01,,"",,,',
    f"\n\n{HEADER}\n2019-01-01,7,7,u,s,2019-03-01T24:00:00\n2019-01-01,7,7,u,s,2019-03-01",
    'note,period,series,value,"unit",source,ingested_at\nn,2020-02-29,é\t,.5,u,s,t\n',
    f"{HEADER}\n2019-01-01,c,1,u,s,t\n2019-02-29,c,1,u,s,t\n2019-1-1,c,1,u,s,t\n",
    f'{HEADER}\n2019-01-01,d,1d,u,s,t\n2019-01-01,d,NaN,u,s,t\n2019-01-01,d,"1,234",u,s,t\n',
    f"{HEADER}\n2019-01-01,e,1234567890123456789,u,s,t\n2019-01-01,e\n \n,,,,,,\n,,,,,",
    f"{HEADER.replace('value', 'Value')}\n2019-01-01,f,1,u,s,t\n",
    f"{HEADER}\r\n",
    "\r\n\n",
    "",
    None,
]


def make_payload(*months) -> str:
    return json.dumps({"about": {"months": 3}, "months": list(months)})


def make_month_entry(date_text, value) -> dict:
    return {"date": date_text, "value": value}


def fetch_rows() -> list[tuple]:
    valid_body = make_payload(
        make_month_entry("2019 JAN", "10.5"),
        make_month_entry("2019 feb", 11),
        make_month_entry("2019 JAN", " +1e1 "),
    )
    edge_case_body = make_payload(
        make_month_entry("2019 Q1", "1,234"),
        make_month_entry("2019 JUNE", "NaN"),
        make_month_entry("2019 MÄR", "1d"),
        make_month_entry(" 2019 APR", ""),
        make_month_entry(2019, True),
        make_month_entry(["2019 MAY"], {"a": 1}),
        make_month_entry("2019 Jul", -0.25),
        make_month_entry(None, "7\n"),
        {"value": "5", "extra": [1]},
        None,
        5,
        json.dumps(make_month_entry("2019 AUG", "1")),
    )
    malformed_bodies = [
        None,
        "",
        "<html>",
        valid_body[:-9],
        valid_body + " x",
        f"[{valid_body}]",
        "null",
        "{'months':[]}",
    ]
    empty_bodies = [
        "{}",
        '{"months":null}',
        '{"months":[]}',
        '{"months":"[1]"}',
        '{"months":{"a":1}}',
    ]
    fetches = [
        *[("HOT", 7 * i, 200 if i % 5 else None, valid_body) for i in range(1, 30)],
        ("TEA1", 0, 200, valid_body),
        ("TEA1", 30, 500, valid_body),
        ("TEA1", 60.001, 399, valid_body),
        ("TEA2", 10, 200, edge_case_body),
        ("TEA2", 10, 200, valid_body),
        ("COAL", 100, 400, valid_body),
        ("COAL", 50, 200, valid_body),
        ("COAL", 75, 200, valid_body),
        ("ODD", 0, 200, edge_case_body),
        ("hot", 0, 200, valid_body),
        (None, 0, 200, edge_case_body),
        *[
            ("JUNK", 40 * i, 200, body)
            for i, body in enumerate(malformed_bodies + empty_bodies)
        ],
    ]
    # Start just before the UK's spring DST transition.
    start = datetime(2025, 3, 30, 0, 15, tzinfo=UTC)
    return [
        (fetch_id, code, start + timedelta(minutes=minutes), status, body)
        for fetch_id, (code, minutes, status, body) in enumerate(fetches)
    ]


def raw_rows() -> list[tuple]:
    rng = random.Random(7)
    common_factor = {
        t: rng.gauss(0, 0.05) - (0.4 if 14 <= t < 18 else 0) for t in range(-30, 75)
    }

    def generate_series(series, level, steps, noise=0.01):
        return [
            raw_row(
                series,
                t,
                round(level * (1 + common_factor[t] + rng.gauss(0, noise)), 6),
                f"{month(t + 2)}T08:00:00",
            )
            for t in steps
        ]

    revisions = [
        raw_row(
            HOT, t, float(rng.randint(98, 101)), f"{month(t + 3 + revision)}T09:00:00.5"
        )
        for t in (5, 44)
        for revision in range(40)
    ]
    constant_series = {"north_imports_flat": 0.1, "north_exports_flat": 2.5}
    constant_series |= {"søuth_imports_zero": 0.0, "søuth_imports_nothing": 0.0}
    return [
        *generate_series(HOT, 100, range(72)),
        *revisions,
        *[raw_row(HOT, 30, 123.456)] * 300,
        *generate_series("north_exports_all_goods", 90, range(3, 72)),
        *generate_series("north_imports_coast", 60, range(72)),
        *generate_series("north_imports_isles", 40, range(72)),
        *generate_series(
            "north_imports_coal", 20, [t for t in range(72) if t % 11 != 4], noise=0.2
        ),
        *generate_series("north_imports_tea", 5, range(-30, 75), noise=0.1),
        *generate_series("søuth_exports_less_imports", -30, range(72)),
        *generate_series("søuth_transit", 8, range(40)),
        *generate_series("stateless_imports_tea", 5, range(60, 72)),
        *generate_series("ended_exports_early", 5, range(-20, -3)),
        *generate_series("\U0001d11e_imports_undescribed", 5, range(72), noise=0.3),
        *generate_series("ｚ_imports_late", 5, [73]),
        *[
            raw_row(series, t, value)
            for series, value in constant_series.items()
            for t in range(72)
        ],
        raw_row(f" {HOT} ", 8, 100_000.0, "2024-01-01T00:00:00"),
        raw_row(f"{HOT}\t", 8, 1.0),
        raw_row(HOT.upper(), 8, 1.0),
        raw_row("  ", 8, 1.0),
        raw_row("", 9, -1.0, ""),
        raw_row("north_imports_coast", 50, -61.0, "2023-13-01T00:00:00"),
        raw_row("north_imports_isles", 50, 999.0, None),
        raw_row("north_imports_isles", 51, 39.0),
        raw_row("north_imports_isles", 51, 41.0),
        *[
            raw_row("never_finite", 1, value)
            for value in (None, NAN, math.inf, -math.inf)
        ],
        (
            date(2020, 2, 29),
            "north_imports_coal",
            21.0,
            " u ",
            ' say "hi",\r\nbye ',
            None,
        ),
        (None, HOT, 1.0, "", "#", "2019-01-01T00:00:00"),
        (month(0), None, 1.0, None, "back\\slash\\", "2019-01-01T00:00:00"),
        (None, None, None, None, None, None),
    ]


def update_rows() -> list[tuple]:
    return [
        *[update_row(1, HOT, 72, 150.0)] * 30,
        update_row(2, HOT, 72, 150.0),
        update_row(3, f" {HOT}", 55, 50.0),
        update_row(4, HOT, 20, 5.0, "2019-01-01T00:00:00"),
        update_row(5, "north_imports_flat", 65, 0.1),
        update_row(6, "north_exports_flat", 65, 2.5, "2025-01-01T00:00:00"),
        update_row(7, "north_exports_flat", 66, 9.5, "2025-01-01T00:00:00"),
        update_row(8, "north_imports_coal", 59, 1.0, None),
        update_row(9, "north_imports_coal", 60, 1.0, None),
        update_row(10, "new_imports", 61, 3.0),
        update_row(11, "new_imports", 62, 30.0),
        update_row(12, "søuth_imports_zero", 72, 0.0),
        update_row(13, "north_imports_coast", -3, 1.0),
        update_row(14, "north_imports_coast", 70, None),
        update_row(15, "north_imports_coast", 71, NAN),
        update_row(16, None, 71, 1.0),
    ]


def edge_case_tables() -> dict[str, list[tuple]]:
    return {
        "raw_trade": raw_rows(),
        "trade_updates": update_rows(),
        "api_payloads": fetch_rows(),
        "csv_files": [
            (file_id, "same.csv", text) for file_id, text in enumerate(CSV_TEXTS)
        ],
        "series_catalogue": CATALOGUE,
        "series_attributes": ATTRIBUTES,
        "scenario_params": PARAMS,
        "scenario_shocks": SHOCKS,
        "disruption_events": EVENTS,
    }
