"""Fuzz the readers with randomly corrupted synthetic files and compare with pure-Python reference parsers."""

import json
import math
import random
import re
import unicodedata
from datetime import UTC, date, datetime
from hashlib import sha256

from peakrisk.plans.bronze import weather_bronze_ingest
from peakrisk.plans.silver_load import load_json_scan
from peakrisk.plans.silver_weather import station_csv_scan, station_preambles
from peakrisk.rules import HEADER_RULES, MISSING_TOKENS, PREAMBLE_KEYS
from peakrisk.schemas import (
    REQUIRED_LOAD_COLUMNS,
    STATION_LOCATION_COLUMNS,
    WEATHER_MEASURES,
)
from tests.builders import (
    snapshot_folder,
    make_load_file,
    make_load_record,
    collect_rows,
    make_station_file,
    make_station_csv,
    make_zip_bytes,
)


def generate_corrupted_texts(text: str, noise_chars: str, count: int) -> list[str]:
    """Return copies of ``text`` with a few characters inserted, replaced or deleted; some are also truncated."""
    rng, variants = random.Random(0), []
    for _ in range(count):
        variant = text
        for _ in range(rng.choice([1, 1, 2, 8])):
            position = rng.randrange(len(variant) + 1)
            variant = (
                variant[:position]
                + rng.choice(["", *noise_chars])
                + variant[position + rng.randrange(2) :]
            )
        variants.append(
            variant[: rng.randrange(len(variant))] if rng.random() < 0.1 else variant
        )
    return variants


def try_parse(parser, text: object, pattern: str):
    try:
        return (
            parser(text)
            if isinstance(text, str) and re.fullmatch(pattern, text, re.ASCII)
            else None
        )
    except ValueError:
        return None


def number(text: str) -> float | None:
    value = try_parse(float, text.strip(), r"[\d.eE+-]+")
    return value if value is not None and math.isfinite(value) else None


def fold(text: str) -> str:
    return re.sub(
        r"\s+",
        " ",
        re.sub("[̀-ͯ]", "", unicodedata.normalize("NFKD", text.strip().upper())),
    )


def split_lines(text: str) -> list[list[str]]:
    return (
        [line.split(";") for line in re.split(r"\r?\n", re.sub(r"\r?\n\Z", "", text))]
        if text
        else []
    )


def parse_expected_station(lines: list[list[str]]) -> tuple:
    station = dict.fromkeys(PREAMBLE_KEYS)
    for key, *values in lines[:8]:
        for name, aliases in PREAMBLE_KEYS.items():
            if values and fold(key.replace(":", "")) in aliases:
                station[name] = (
                    number(values[0].replace(",", "."))
                    if name in STATION_LOCATION_COLUMNS
                    else values[0].strip()
                )
    return tuple(station.values())


def parse_expected_lines(lines: list[list[str]]) -> list[tuple]:
    matchers = {
        "equals": str.__eq__,
        "starts_with": str.startswith,
        "contains": str.__contains__,
    }
    column_indices = {}
    for index, header in enumerate(map(fold, lines[8] if len(lines) > 8 else [])):
        matching_rules = [
            r
            for r in HEADER_RULES
            if matchers[r.match_kind](header, r.term)
            and (r.second_term or "") in header
        ]
        if matching_rules and any(
            cells[index].strip() not in MISSING_TOKENS
            for cells in lines[9:]
            if index < len(cells)
        ):
            column_indices.setdefault(matching_rules[0].target_column, index)

    def parse_row(cells: list[str]) -> tuple:
        raw_values = {
            name: cells[index].strip()
            for name, index in column_indices.items()
            if index < len(cells)
        }
        raw_timestamp = (
            raw_values.get("data_medicao", "")
            + "T"
            + "".join(re.findall("[0-9]{4}", raw_values.get("hora_utc", ""))[:1])
        )
        timestamp_pattern = r"\d{4}(/\d\d/|-\d\d-)\d\dT(?!24)\d{4}"
        timestamp = try_parse(
            lambda value: datetime.fromisoformat(value.replace("/", "-")),
            raw_timestamp,
            timestamp_pattern,
        )
        measures = (
            number(raw_values.get(name, "").replace(",", "."))
            for name in WEATHER_MEASURES
        )
        return timestamp, *(None if value == -9999 else value for value in measures)

    data_lines = (
        enumerate(lines[9:], 10)
        if {"data_medicao", "hora_utc"} <= column_indices.keys()
        else []
    )
    return [
        (line_no, *parse_row(cells))
        for line_no, cells in data_lines
        if ";".join(cells).strip()
    ]


def test_station_readers_match_reference_parser_on_corrupted_files(spark, source):
    valid_csv = make_station_csv(
        "2024/02/29;2300 UTC;,5;-20,5;80;", "2025-01-31;0159;-9999;2e1;NULL"
    ).decode("latin-1")
    corrupted_texts = generate_corrupted_texts(
        valid_csv, ";;;\n\n\r\t \xa0\x85:,.-+/ed0129ç²", 4_000
    )
    files = [
        make_station_file(text.encode("latin-1"), f"{index}.csv")
        for index, text in enumerate(corrupted_texts)
    ]
    lines_by_path = {
        file["file_path"]: split_lines(text)
        for file, text in zip(files, corrupted_texts)
    }
    source_dir = source(station_files=files)

    expected_stations = {
        (path, *parse_expected_station(lines))
        for path, lines in lines_by_path.items()
        if len(lines) >= 8
    }
    assert (
        set(collect_rows(station_preambles(spark, source_dir).drop("area_carga")))
        == expected_stations
    )
    expected_rows = {
        (path, *row)
        for path, lines in lines_by_path.items()
        for row in parse_expected_lines(lines)
    }
    assert set(collect_rows(station_csv_scan(spark, source_dir))) == expected_rows


def parse_expected_records(body: str) -> list[tuple]:
    def parse_utc_timestamp(text: str) -> datetime:
        timestamp = datetime.fromisoformat(text)
        return (
            timestamp.astimezone(UTC).replace(tzinfo=None)
            if timestamp.tzinfo
            else timestamp
        )

    def parse_record(record: dict) -> tuple:
        timestamp_pattern = (
            r"\d{4}-\d\d-\d\dT(?!24)\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:[0-5]\d)?"
        )
        return (
            try_parse(str, record.get("cod_areacarga"), "(?s).*"),
            try_parse(
                date.fromisoformat, record.get("dat_referencia"), r"\d{4}-\d\d-\d\d"
            ),
            try_parse(
                parse_utc_timestamp, record.get("din_referenciautc"), timestamp_pattern
            ),
            number(str(record.get("val_cargaglobal"))),
        )

    elements = try_parse(json.loads, body, r"(?s)\s*\[.*") or []
    return [
        (position, *parse_record(element if isinstance(element, dict) else {}))
        for position, element in enumerate(elements, 1)
    ]


def test_load_reader_matches_reference_parser_on_corrupted_files(spark, source):
    valid_json = json.dumps(
        [
            make_load_record("2024-02-29T23:30:00.5Z", 10.25),
            make_load_record("2025-01-31T12:00:00-03:00", "-1e2"),
        ]
    )
    corrupted_bodies = generate_corrupted_texts(
        valid_json, '[]{},:"\\ \t.-+eZ0012399', 8_000
    )
    files = [
        make_load_file(body, str(index)) for index, body in enumerate(corrupted_bodies)
    ]
    records_df = load_json_scan(spark, source(load_files=files))
    expected = {
        (file["file_path"], *record)
        for file in files
        for record in parse_expected_records(file["body"])
    }
    assert (
        set(
            collect_rows(records_df, "source_file", "record_no", *REQUIRED_LOAD_COLUMNS)
        )
        == expected
    )


def test_corrupted_archive_is_extracted_intact_or_rejected(spark, source, output):
    valid_zip = make_zip_bytes(
        ("a.csv", b"first " * 9), ("sub/é.csv", b"second")
    ).decode("latin-1")
    corrupted_zips = generate_corrupted_texts(
        valid_zip, "\x00\x01\x08\x0c\x0e\x7f\xff", 1_500
    )
    archives = [
        {"file_path": f"{index}/a.zip", "content": text.encode("latin-1")}
        for index, text in enumerate(corrupted_zips)
    ]
    manifest_df = weather_bronze_ingest(
        spark, source(weather_archives=archives), output=str(output)
    )
    assert manifest_df.select("file_path", "status").distinct().count() == len(archives)
    stored_checksums = {
        (path, sha256(data).hexdigest())
        for path, (data, _) in snapshot_folder(output).items()
        if "extracted" in path
    }
    assert stored_checksums and stored_checksums == set(
        collect_rows(
            manifest_df.where("status = 'extracted'"), "extracted_path", "sha256"
        )
    )
