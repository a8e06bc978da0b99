"""Compare sketch estimates with exact results, using enough rows to force approximation."""

import math
import random
from datetime import timedelta

import pytest

from peakrisk.lake import Lake
from peakrisk.plans.rollups import (
    TEMPERATURE_PERCENTILES,
    area_thresholds_approx,
    station_coverage_approx,
    temperature_quantiles_approx,
)
from peakrisk.rules import RISK_SIGNALS
from tests.builders import at, collect_rows, make_weather_reading
from tests.comparison import connect_duckdb


def assert_within_one_percent_in_rank(
    estimate: float, values: list[float], percentile: int
) -> None:
    sorted_values, count = sorted(values), len(values)
    min_rank = max((percentile - 1) * count // 100, 1)
    max_rank = min(math.ceil((percentile + 1) * count / 100), count)
    assert (
        sorted_values[min_rank - 1] - 1e-9
        <= estimate
        <= sorted_values[max_rank - 1] + 1e-9
    )


@pytest.fixture(scope="module")
def many_lines() -> list[dict]:
    rng = random.Random(0)
    timestamps = (
        at("2024-12-15") + timedelta(minutes=minute) for minute in range(90_000)
    )
    readings = [
        make_weather_reading(str(ts), rng.expovariate(0.1), str(rng.randrange(40_000)))
        for ts in timestamps
    ]
    return [
        *readings,
        make_weather_reading("2025-01-01T00:00:01", 5.0, "", area="N", uf=""),
    ]


def test_temperature_quantiles_are_within_rank_error_bound(spark, source, many_lines):
    estimates = collect_rows(
        temperature_quantiles_approx(spark, source(weather_readings=many_lines))
    )
    assert len(estimates) == 4
    for area, _, month, count, *quantiles in estimates:
        group = (
            row
            for row in many_lines
            if (row["area_carga"], row["data_hora_utc"].month) == (area, int(month))
        )
        values = [row["temperatura_ar_c"] for row in group]
        assert count == len(values)
        for estimate, percentile in zip(
            quantiles, TEMPERATURE_PERCENTILES, strict=True
        ):
            assert_within_one_percent_in_rank(estimate, values, percentile)


def test_area_thresholds_are_within_rank_error_bound(spark, awkward_source):
    days = Lake(spark, awkward_source).joined_days().collect()
    estimates = area_thresholds_approx(spark, awkward_source).collect()
    assert sum(area.qtd_dias for area in estimates) == len(days)
    for area in estimates:
        for signal in RISK_SIGNALS:
            values = [
                day[signal.measure] for day in days if day.area_carga == area.area_carga
            ]
            assert_within_one_percent_in_rank(
                area[signal.threshold], values, signal.percent
            )


def test_coverage_is_within_five_percent_and_ignores_duplicates(
    spark, source, many_lines
):
    folder = source(weather_readings=many_lines)
    exact = connect_duckdb(folder).sql(
        """SELECT uf, label, count(*), count(DISTINCT codigo_estacao), count(DISTINCT (codigo_estacao, instant))
        FROM (SELECT *, timezone('UTC', data_hora_utc) AS instant,
              unnest([strftime(instant, '%Y-%m'), strftime(instant, '%Y'), 'all']) AS label FROM weather_readings)
        GROUP BY ALL ORDER BY ALL"""
    )
    estimates = sorted(collect_rows(station_coverage_approx(spark, folder)))
    assert estimates == [
        (*row[:3], *(pytest.approx(count, rel=0.05) for count in row[3:]))
        for row in exact.fetchall()
    ]

    source(weather_readings=many_lines[::-3])
    estimates_with_duplicates = sorted(
        collect_rows(station_coverage_approx(spark, folder))
    )
    assert [row[3:] for row in estimates_with_duplicates] == [
        row[3:] for row in estimates
    ]
