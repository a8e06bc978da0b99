import math
import re
import unicodedata
from datetime import date

import pytest
from pyspark.sql import functions as F

from peakrisk.functions.documents import json_array_size
from peakrisk.functions.numbers import (
    finite_or_null,
    parse_decimal,
    parse_decimal_comma,
    round_mean,
)
from peakrisk.functions.paths import ingestion_time, snapshot_year
from peakrisk.functions.stats import pearson
from peakrisk.functions.temporal import (
    parse_date_and_hour,
    to_epoch_hour,
    parse_date,
    parse_instant,
)
from peakrisk.functions.text import fold_text, look_up, ordinal, strip
from tests.builders import at, collect_rows


@pytest.fixture
def check(spark):
    """Return a helper that asserts a column function maps each key of ``cases`` to its value."""

    def assert_cases(column_fn, cases: dict, input_type: str = "string") -> None:
        input_df = spark.createDataFrame(
            [(value,) for value in cases], f"value {input_type}"
        )
        assert (
            dict(
                zip(
                    cases,
                    (
                        row[0]
                        for row in collect_rows(
                            input_df.select(column_fn(F.col("value")))
                        )
                    ),
                )
            )
            == cases
        )

    return assert_cases


def test_strip_removes_only_leading_and_trailing_unicode_whitespace(check):
    check(strip, {" a  b\t": "a  b", "\xa0a\x85\r": "a", " \r": "", "": "", None: None})


def test_fold_text_normalises_case_accents_and_whitespace(check):
    check(
        fold_text,
        {
            " Radiação \xa0 global (kJ/m²) ": "RADIACAO GLOBAL (KJ/M2)",
            "straße ½º": "STRASSE 1⁄2o",
        },
    )


def test_fold_text_matches_unicode_normalisation_for_printable_latin_1(check):
    def normalise(text: str) -> str:
        return re.sub(
            " +", " ", re.sub("[̀-ͯ]", "", unicodedata.normalize("NFKD", text.upper()))
        )

    texts = [
        f"a{chr(code_point)}z" for code_point in (*range(32, 127), *range(160, 256))
    ]
    check(fold_text, {text: normalise(text) for text in texts})


def test_parse_decimal_accepts_only_finite_decimals(check):
    invalid_inputs = [
        "",
        " ",
        "1,5",
        "NaN",
        "inf",
        "Infinity",
        "1d",
        "1f",
        "0x1p3",
        "1e",
        ".",
        "1e999",
        "-1e999",
        "1 2",
        "٣",
        None,
    ]
    check(
        parse_decimal,
        {
            "1": 1.0,
            " -1.5e2\t": -150.0,
            "+.5": 0.5,
            "5.": 5.0,
            "\xa07\r": 7.0,
            **dict.fromkeys(invalid_inputs),
        },
    )


def test_parse_decimal_comma_accepts_comma_separator(check):
    check(
        parse_decimal_comma,
        {"23,4": 23.4, ",5": 0.5, "23.4": 23.4, "-9999": -9999.0, "1.234,5": None},
    )


def test_non_finite_and_sentinel_values_become_null(check):
    cases = {
        0.0: 0.0,
        -9998.0: -9998.0,
        -9999.0: None,
        math.nan: None,
        math.inf: None,
        -math.inf: None,
        None: None,
    }
    check(lambda value: finite_or_null(value, missing=-9999.0), cases, "double")


def test_round_mean_rounds_half_up_despite_floating_point_error(check):
    check(
        round_mean,
        {
            math.nextafter(26.0140625, 0): 26.014063,
            26.0140625: 26.014063,
            26.0140624: 26.014062,
        },
        "double",
    )


def test_parse_date_accepts_only_valid_full_iso_dates(check):
    invalid_inputs = [
        "2025-02-29",
        "2025-1-02",
        "2025/01/02",
        "2025-01-02 ",
        "2025-01-02\n",
        "02-01-2025",
        "0000-01-01",
        "2025",
    ]
    check(
        parse_date, {"2024-02-29": date(2024, 2, 29), **dict.fromkeys(invalid_inputs)}
    )


def test_parse_instant_defaults_to_utc_without_offset(check):
    cases = {
        "2025-01-09T15:00:00.000Z": at("2025-01-09T15:00"),
        "2025-01-09T15:00:00": at("2025-01-09T15:00"),
        "2025-01-09T22:30:00-03:00": at("2025-01-10T01:30"),
        "2025-01-09T15:00:00.1234567Z": at("2025-01-09T15:00:00.123456"),
    }
    invalid_inputs = [
        "2025-01-09 15:00:00",
        "2025-01-09T15:00",
        "2025-01-09T24:00:00",
        "2025-02-30T00:00:00",
        "2025-01-09",
    ]
    check(parse_instant, cases | dict.fromkeys(invalid_inputs))


def test_parse_date_and_hour_combines_fields_into_timestamp(check):
    cases = {
        "2025/01/31;0130 UTC": at("2025-01-31T01:30"),
        " 2025-01-31 ;h 235959": at("2025-01-31T23:59"),
        **dict.fromkeys(
            [
                "2025/01/31;01:30",
                "2025/01/31;2400",
                "2025/01/31;0060",
                "2025/01/31;100",
                "2025/01/31;",
            ]
        ),
        **dict.fromkeys(
            ["2025/01-31;0100", "31/01/2025;0100", "2025/02/30;0100", ";0100"]
        ),
    }
    check(
        lambda line: parse_date_and_hour(F.split(line, ";")[0], F.split(line, ";")[1]),
        cases,
    )


def test_to_epoch_hour_floors_before_and_after_epoch(check):
    cases = {
        "1970-01-01 00:59:59.999999": 0,
        "1970-01-01 01:00:00": 1,
        "1969-12-31 23:59:59.999999": -1,
    }
    check(lambda text: to_epoch_hour(text.cast("timestamp")), cases)


def test_ingestion_time_uses_only_first_timestamp_in_path(check):
    cases = {
        "ingestion_timestamp=2025-02-02T06-40-00Z/data.json": at("2025-02-02T06:40"),
        "a/ingestion_timestamp=late/ingestion_timestamp=2025-02-02T06-40-00Z/data.json": None,
        "a/old_ingestion_timestamp=2025-02-02T06-40-00Z/data.json": None,
        "a/ingestion_timestamp=2025-02-30T06-40-00Z/data.json": None,
    }
    check(ingestion_time, cases)


def test_snapshot_year_requires_consecutive_year_timestamp_and_extracted_segments(
    check,
):
    cases = {
        "ano=2025/ingestion_timestamp=s/extracted/ano=2020/ingestion_timestamp=t/extracted/a.csv": "2025",
        "ano=2025/ingestion_timestamp=s/a.csv": "",
        "piano=2025/ingestion_timestamp=s/extracted/a.csv": "",
        "ano=25/ingestion_timestamp=s/extracted/a.csv": "",
    }
    check(snapshot_year, cases)


def test_json_array_size_requires_exactly_one_valid_array(check):
    invalid_inputs = [
        "",
        "{}",
        "null",
        '"[1]"',
        "[1",
        "[1,]",
        "[1] x",
        "[1][2]",
        "[1],[2]",
        "[1]]",
        "[NaN]",
        "['a']",
        "[01]",
        None,
    ]
    check(
        json_array_size,
        {
            " [ ]\n": 0,
            '[null, 1, "a", [], {"a": 1, "a": 2}]': 5,
            **dict.fromkeys(invalid_inputs),
        },
    )


def test_unknown_labels_map_to_null(check):
    check(
        lambda label: ordinal(label, ["BAIXO", "MEDIO", "ALTO"]),
        {"BAIXO": 1, "ALTO": 3, "alto": None, None: None},
    )
    check(
        lambda state: look_up(state, {"PR": "S"}), {"PR": "S", "pr": None, None: None}
    )
    check(lambda state: look_up(state, {}), {"PR": None})


@pytest.mark.parametrize(
    ("pairs", "expected"),
    [
        ([(1.0, 2.0), (2.0, 1.0), (3.0, 3.0)], 0.5),
        ([(1.0, 5.0), (2.0, 3.0), (90.0, None), (None, 1.0)], -1.0),
        ([(0.1, 1.0), (0.1, 2.0), (0.1, 4.0)], None),
        ([(0.3, 1.0), (0.1 + 0.2, 2.0)], None),
        ([(1.0, 1.0)], None),
        ([], None),
    ],
)
def test_pearson_returns_null_when_undefined(spark, pairs, expected):
    df = spark.createDataFrame(pairs, "x double, y double")
    assert df.agg(pearson("x", "y")).first()[0] == pytest.approx(expected)
