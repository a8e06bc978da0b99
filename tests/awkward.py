"""A full set of small synthetic input tables covering the edge cases the jobs must handle.

Area and state names are problematic in partition paths, timestamps can be unaligned or before 1970, any column may be
null, and revisions move readings between days, months and areas. Measures are multiples of 1/8, so sums are exact.
"""

import json
import math
import random
from datetime import date, datetime, timedelta

from peakrisk.rules import HEADER_RULES, STATE_AREAS
from peakrisk.schemas import OPTIONAL_LOAD_FIELDS, WEATHER_MEASURES
from tests.builders import (
    at,
    date_range,
    make_load_file,
    make_load_record,
    make_station_file,
    make_station_csv,
    make_zip_bytes,
)

AREAS = ["SECO", "seco", "", "a/b %41=ç", "007", "FLAT", "ZERO"]
DAYS = [
    *date_range("1969-12-31", 2),
    *date_range("2024-02-27", 4),
    *date_range("2024-12-20", 20),
    *date_range("2025-02-27", 3),
]
INGESTION_TIMES = [
    at("2024-12-01"),
    at("2024-12-31T23:59:59.999999"),
    at("2025-01-01"),
    at("2025-04-01"),
    None,
]
COORDINATES = [
    (-20.0, -45.0),
    (-20.0, -45.0),
    (-20.1, -45.0),
    (-20.3, -45.1),
    (0.0, 179.95),
    (0.0, -180.0),
    (89.99, 10.0),
    (90.0, -170.0),
    (91.0, 0.0),
]
INVALID_NUMBERS = [None, math.nan, math.inf, -math.inf, -9999.0]


def make_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    return {
        "load_readings": _inject_dirty_data(_make_load_readings(rng), "record_no", rng),
        "weather_readings": _inject_dirty_data(
            _make_weather_readings(rng), "line_no", rng
        ),
        "load_files": _make_load_files(),
        "station_files": _make_station_files(),
        "weather_archives": [
            {"file_path": "ano=2025/a.zip", "content": make_zip_bytes(("a.CSV", b"x"))},
            {
                "file_path": "bronze/clima/ano=2025/ingestion_timestamp=1/a.zip",
                "content": make_zip_bytes(
                    (".a.csv", make_station_csv("2025/01/31;0100;0;20")),
                    ("empty.csv", b""),
                ),
            },
        ],
        **_make_service_tables(),
        "report_slices": _make_slices(rng),
        "state_areas": [
            {"uf": state, "area_carga": area} for state, area in STATE_AREAS.items()
        ],
        "header_rules": [
            {"rule_no": rule_no, **rule._asdict()}
            for rule_no, rule in enumerate(HEADER_RULES)
        ][::-1],
        "holidays": [
            {"holiday_date": day, "area_carga": area}
            for day in (date(2024, 12, 25), date(2025, 1, 1), date(2025, 1, 4), None)
            for area in (None, "SECO", "SECO", "")
            if (day, area) != (date(2025, 1, 4), None)
        ],
    }


def _inject_dirty_data(
    rows: list[dict], row_number_col: str, rng: random.Random
) -> list[dict]:
    """Null out random values, assign source files and row numbers, add duplicates and shuffle the rows."""
    for row_number, row in enumerate(rows):
        if rng.random() < 0.1:
            row[rng.choice(list(row))] = None
        row.update(
            {
                "source_file": rng.choice(["a", "B", "é", "￮", "\U0001f600"]),
                row_number_col: row_number,
            }
        )
    rows += rng.sample(rows, len(rows) // 10)
    rng.shuffle(rows)
    return rows


def _random_measurement(rng: random.Random, low: int, high: int) -> float | None:
    return (
        rng.choice(INVALID_NUMBERS)
        if rng.random() < 0.05
        else rng.randint(8 * low, 8 * high) / 8
    )


def _random_timestamps(
    day: date, step_minutes: int, rng: random.Random
) -> list[datetime]:
    start = at(str(day)) + timedelta(hours=rng.choice([0, 10, 19]))
    jitter = [timedelta(0)] * 8 + [timedelta(microseconds=1), timedelta(minutes=-7)]
    return [
        start + timedelta(minutes=step_minutes * step) + rng.choice(jitter)
        for step in range(14)
        if rng.random() < 0.9
    ]


def _make_load_readings(rng: random.Random) -> list[dict]:
    def make_row(area: str, day: date, timestamp: datetime) -> dict:
        other_day = rng.choice(DAYS) + timedelta(rng.choice([0, 90]))
        return {
            "area_carga": area,
            "data_referencia": other_day if rng.random() < 0.03 else day,
            "referencia_utc": timestamp,
            "carga_global_mwmed": {"FLAT": 8.0, "ZERO": 0.0}.get(
                area, _random_measurement(rng, -1, 3)
            ),
            **{
                name: _random_measurement(rng, 0, 1)
                for name in OPTIONAL_LOAD_FIELDS.values()
            },
            "data_ingestao_utc": rng.choice(INGESTION_TIMES),
        }

    area_days = [(area, day) for area in AREAS for day in DAYS if rng.random() < 0.9]
    slots = [
        (area, day, timestamp)
        for area, day in area_days
        for timestamp in _random_timestamps(day, 30, rng)
    ]
    complete_days = [
        (area, day) for area in AREAS for day in date_range("2023-05-01", 3)
    ]
    half_hours = [timedelta(minutes=30 * step) for step in range(48)]
    slots += [
        (area, day, at(str(day)) + offset)
        for area, day in complete_days
        for offset in half_hours * 2
    ]
    return [make_row(*slot) for slot in slots for _ in range(rng.choice([1, 1, 2, 4]))]


def _make_weather_readings(rng: random.Random) -> list[dict]:
    def make_row(station_no: int, timestamp: datetime, is_stuck: bool) -> dict:
        latitude, longitude = COORDINATES[station_no % len(COORDINATES)]
        measures = {
            name: _random_measurement(rng, -25, 55) for name in WEATHER_MEASURES
        }
        return {
            "codigo_estacao": (
                ["", "x", "X", " X"][station_no] if station_no < 4 else f"E{station_no}"
            ),
            "data_hora_utc": timestamp,
            "area_carga": (
                rng.choice(AREAS)
                if rng.random() < 0.03
                else AREAS[station_no % len(AREAS)]
            ),
            "uf": ["SP", "sp", "", "RS", "MG"][station_no % 5],
            "estacao_nome": "OLD" if timestamp.year < 2025 else "NEW",
            "latitude": latitude,
            "longitude": longitude,
            "altitude_m": -9999.0,
            **measures,
            **({"temperatura_ar_c": 21.5} if is_stuck else {}),
        }

    station_days = [
        (station_no, day, rng.random() < 0.2)
        for station_no in range(12)
        for day in DAYS
        if rng.random() < 0.9
    ]
    slots = [
        (station_no, timestamp, is_stuck)
        for station_no, day, is_stuck in station_days
        for timestamp in _random_timestamps(day, 60, rng)
    ]
    return [make_row(*slot) for slot in slots for _ in range(rng.choice([1, 1, 2]))]


def _make_load_files() -> list[dict]:
    complete_day = [
        make_load_record(f"2025-01-30T{step // 2:02d}:{step % 2 * 30:02d}:00Z", step)
        for step in range(48)
    ]
    malformed_records = [
        None,
        7,
        "text",
        [make_load_record()],
        {},
        make_load_record(load="1,5"),
        make_load_record(area=5),
        make_load_record("2025-02-30T00:00:00"),
    ]
    return [
        make_load_file(
            [
                *complete_day,
                make_load_record(),
                make_load_record(load=" 1e2 ", extra={"a": None}),
                *malformed_records,
            ]
        ),
        make_load_file(
            [make_load_record(area=area, val_cargammgd=None) for area in AREAS],
            "2025-02-02T00-00-00Z",
        ),
        make_load_file(
            [
                make_load_record("2025-01-31T12:00:00-03:00", 5),
                make_load_record(area=""),
            ],
            "not a stamp",
        ),
        make_load_file([make_load_record(load=1)], name="DATA.JSON"),
        *(
            make_load_file(body, f"2025-03-0{day}T00-00-00Z")
            for day, body in enumerate(["", "[]", "{}", "[{}", "[1] 2"], 1)
        ),
    ]


def _make_station_files() -> list[dict]:
    lines = [
        "2025/01/31;0000 UTC;,5;20,5;80;",
        "",
        "2025-01-30;0130;;23,5;NULL;;x",
        "2025/01/31;2400;1;2;3",
        "2025/01/31;0200;erro",
    ]
    return [
        make_station_file(make_station_csv(*lines)),
        make_station_file(
            make_station_csv(lines[0].replace("20,5", "-9999,0"), newline="\r\n"),
            "sub folder/b.csv",
        ),
        make_station_file(make_station_csv(*lines, code=""), "blank code.CSV"),
        make_station_file(make_station_csv(*lines, state="pr"), "state.CSV"),
        make_station_file(make_station_csv("2025/01/31;;1;2;3"), "no hours.CSV"),
        make_station_file(make_station_csv(lines[3]), "no valid line.CSV"),
        make_station_file(make_station_csv()[:60], "cut.CSV"),
        make_station_file(b"", "empty.CSV"),
        make_station_file(make_station_csv(*lines), "notes.txt"),
        make_station_file(
            make_station_csv(lines[0], "2025/01/01;0000;1;2;3", lines[2]),
            stamp="2025-12-01T00-00-00Z",
        ),
        make_station_file(make_station_csv(lines[0]), year=2024),
    ]


def _make_service_tables() -> dict[str, list[dict]]:
    date_ranges = [
        ("2025-01-29", "2025-02-02"),
        ("2025-01-29", "2025-01-31"),
        ("2024-01-31", "2024-04-01"),
        ("2025-02-02", "2025-02-01"),
    ]
    date_ranges += [
        ("2025-1-1", "2025-01-02"),
        ("2025-01-01", "2025-02-29"),
        (None, None),
        ("0999-12-31", "1000-01-01"),
    ]
    requests = [
        (area, *bounds) for area in ("s", "S", " s", None) for bounds in date_ranges
    ]
    responses = [
        ("2025-01-29", "2025-01-31", 500, "[]"),
        (
            "2025-01-29",
            "2025-01-31",
            200,
            json.dumps([make_load_record(), None, make_load_record(load="x")]),
        ),
        ("2025-02-01", "2025-02-02", 200, json.dumps([make_load_record()])),
        ("2025-02-01", "2025-02-02", None, "[1]"),
        ("2024-01-31", "2024-01-31", 399, " [ ] "),
        ("2024-02-01", "2024-02-29", 200, None),
        ("2024-3-1", "2024-03-31", 200, "[1]"),
    ]
    return {
        "load_requests": [
            {
                "request_id": request_id,
                "area": area,
                "dat_inicio": start_date,
                "dat_fim": end_date,
                "requested_at": at("2025-03-01T01:02:03.9"),
            }
            for request_id, (area, start_date, end_date) in enumerate(requests)
        ],
        "load_responses": [
            {
                "response_id": response_id,
                "cod_areacarga": "S",
                "dat_inicio": start_date,
                "dat_fim": end_date,
                "http_status": status,
                "body": body,
            }
            for response_id, (start_date, end_date, status, body) in enumerate(
                responses
            )
        ],
    }


def _make_slices(rng: random.Random) -> list[dict]:
    months = [
        None,
        [],
        ["01", "12", "01", None],
        ["1"],
        ["02", "03"],
        [f"{month:02d}" for month in range(1, 13)],
    ]
    levels = [
        None,
        [],
        ["ALTO", "alto", None],
        ["BAIXO", "BAIXO"],
        ["BAIXO", "MEDIO", "ALTO"],
    ]
    return [
        {
            "slice_id": slice_id,
            "area_carga": rng.choice([*AREAS, None]),
            "meses": rng.choice(months),
            "niveis": rng.choice(levels),
        }
        for slice_id in range(200)
    ]
