"""Tests of reports on small datasets against hand-calculated results."""

from datetime import date

import pytest

from peakrisk.plans import audit, bronze, dashboard, reports, silver_load
from tests.builders import (
    at,
    make_load_file,
    make_load_reading,
    make_load_record,
    collect_rows,
    make_station_file,
    make_station_csv,
    make_weather_reading,
    write_tables,
)

DEC_31 = date(2024, 12, 31)
JAN_1 = date(2025, 1, 1)
JAN_2 = date(2025, 1, 2)

# Two load and two temperature readings per day. With so few days, each threshold equals the area's maximum. In area S,
# day 1 meets the load range threshold (a tie, 10 points), day 2 mean temperature (20), and day 3 all but mean temperature (80).
DAYS = {
    ("S", DEC_31): ((10.0, 20.0), (20.0, 20.0)),
    ("S", JAN_1): ((40.0, 40.0), (28.0, 28.0)),
    ("S", JAN_2): ((40.0, 50.0), (20.0, 30.0)),
    ("N", JAN_1): ((5.0, 5.0), (30.0, 32.0)),
}
MEAN_FIT = round(335 / (1550 * 98) ** 0.5, 3)
PEAK_FIT = round(480 / (1400 * 168) ** 0.5, 3)
SLICES = {
    1: ("S", ["01", "01", "12"], ["ALTO", "BAIXO"]),
    2: ("S", ["1"], ["ALTO"]),
    3: (None, None, None),
}


@pytest.fixture(scope="module")
def days(tmp_path_factory) -> str:
    readings = [
        (
            area,
            f"{day}T1{hour}:00",
            loads[hour],
            temperatures[hour],
            {"source_file": "ab"[hour]},
        )
        for (area, day), (loads, temperatures) in DAYS.items()
        for hour in (0, 1)
    ]
    return write_tables(
        tmp_path_factory.mktemp("days"),
        load_readings=[
            make_load_reading(time, load, area, **lineage)
            for area, time, load, _, lineage in readings
        ],
        weather_readings=[
            make_weather_reading(time, temperature, area, area, **lineage)
            for area, time, _, temperature, lineage in readings
        ],
        report_slices=[
            dict(
                zip(("slice_id", "area_carga", "meses", "niveis"), (slice_id, *filters))
            )
            for slice_id, filters in SLICES.items()
        ],
    )


@pytest.fixture(scope="module")
def files(tmp_path_factory) -> str:
    header = "Data;Hora UTC;Temperatura do ar - bulbo seco;Neblina"
    lines = [
        "2025/01/01;0000;1,5;7",
        "2025/01/01;0000;-9999;",
        "2025/01/01;0100;warm;",
        "2025/01/01;never",
    ]
    requests = [
        ("S", "2025-01-01", "2025-01-01"),
        ("S", "2025-01-02", "2025-01-01"),
        ("S", "2025-02-29", None),
    ]
    return write_tables(
        tmp_path_factory.mktemp("files"),
        load_files=[
            make_load_file(
                [make_load_record(), make_load_record(load="?", area=None)],
                "2025-02-01T00-00-00Z",
            ),
            make_load_file([make_load_record()], "2025-02-01T23-59-59Z"),
            make_load_file("", "2025-02-02T00-00-00Z"),
        ],
        station_files=[
            make_station_file(make_station_csv(*lines, header=header)),
            make_station_file(b"", "empty.csv"),
        ],
        load_requests=[
            dict(
                request_id=request_id,
                area=area,
                dat_inicio=start_date,
                dat_fim=end_date,
                requested_at=at("2025-03-01"),
            )
            for request_id, (area, start_date, end_date) in enumerate(requests)
        ],
    )


def make_job_case(job, columns: str, *expected_rows: tuple):
    return pytest.param(job, columns.split(), expected_rows, id=job.__name__)


def assert_rows(result, columns, expected) -> None:
    rounded = [
        tuple(round(v, 3) if isinstance(v, float) else v for v in row)
        for row in collect_rows(result, *columns)
    ]
    assert sorted(rounded, key=str) == sorted(expected, key=str)


@pytest.mark.parametrize(
    ("job", "columns", "expected"),
    [
        make_job_case(
            reports.area_thresholds,
            "",
            ("N", 1, 5.0, 5.0, 0.0, 31.0, 32.0),
            ("S", 3, 45.0, 50.0, 10.0, 28.0, 30.0),
        ),
        make_job_case(
            reports.monthly_demand_check,
            "",
            ("S", "2024", "12", 1, 15.0, 20.0, 10.0),
            ("N", "2025", "01", 1, 5.0, 5.0, 0.0),
            ("S", "2025", "01", 2, 42.5, 50.0, 5.0),
        ),
        make_job_case(
            reports.weather_profile_check,
            "",
            ("N", 1, JAN_1, JAN_1, 31.0, 32.0, None, 0.0, 1.0),
            ("S", 3, DEC_31, JAN_2, 24.333, 30.0, None, 0.0, 1.0),
        ),
        make_job_case(
            reports.correlation_check,
            "",
            ("N", JAN_1, JAN_1, 1, None, None),
            ("S", DEC_31, JAN_2, 3, MEAN_FIT, PEAK_FIT),
        ),
        make_job_case(reports.level_counts, "", ("ALTO", 2), ("BAIXO", 2)),
        make_job_case(
            reports.top_critical_days,
            "rank_no risk_score",
            (1, 100),
            (2, 80),
            (3, 20),
            (4, 10),
        ),
        make_job_case(
            dashboard.slice_kpis,
            "",
            (1, 3, 1, 36.667, 80, MEAN_FIT),
            *((slice_id, 0, 0, None, None, None) for slice_id in (2, 3)),
        ),
        make_job_case(
            dashboard.slice_series, "slice_id risk_score", (1, 10), (1, 20), (1, 80)
        ),
        make_job_case(
            dashboard.slice_top_days,
            "slice_id rank_no risk_score",
            (1, 1, 80),
            (1, 2, 20),
            (1, 3, 10),
        ),
        make_job_case(
            dashboard.slice_level_distribution,
            "slice_id nivel_ordem qtd_dias",
            *((1, 1, 2), (1, 2, 0), (1, 3, 1)),
            *((slice_id, level, 0) for slice_id in (2, 3) for level in (1, 2, 3)),
        ),
        make_job_case(
            dashboard.slice_monthly_summary,
            "",
            (1, "S", "2024", "12", 1, 10.0, 10, 15.0, 20.0, "2024-12"),
            (1, "S", "2025", "01", 2, 50.0, 80, 42.5, 26.5, "2025-01"),
        ),
        make_job_case(
            dashboard.dashboard_refresh,
            "slice_id dias_risco_baixo dias_risco_alto first_day month_count top_day month_choices",
            (1, 2, 1, DEC_31, 2, JAN_2, 2),
            (2, 0, 0, None, 0, None, 2),
            (3, 0, 0, None, 0, None, 0),
        ),
    ],
)
def test_reports_return_expected_rows(spark, days, job, columns, expected):
    assert_rows(job(spark, days), columns, expected)


def test_risk_lineage_flags_all_files_tied_for_maximum(spark, days):
    lineage_df = audit.risk_lineage(spark, days).where(
        "data_referencia = '2024-12-31' AND rows_used = 1"
    )
    expected = (
        ("load", "a", False),
        ("load", "b", True),
        ("weather", "a", True),
        ("weather", "b", True),
    )
    assert_rows(lineage_df, ["feed", "source_file", "holds_maximum"], expected)


@pytest.mark.parametrize(
    ("job", "columns", "expected"),
    [
        make_job_case(
            audit.run_audit,
            "",
            ("load", 3, 2, 1, 3, 1, 1, 1),
            ("weather", 2, 1, 1, 4, 1, 1, 2),
        ),
        make_job_case(
            bronze.invalid_requests,
            "request_id reason",
            (1, "start_after_end"),
            (2, "bad_start_date"),
        ),
        make_job_case(
            silver_load.load_rejects,
            "record_no reason",
            (2, "null_area,null_load"),
            (None, "not_list"),
        ),
        make_job_case(
            audit.bronze_inventory,
            "feed ingestion_day ingestion_count file_count empty_files",
            ("load", date(2025, 2, 1), 2, 2, 0),
            ("load", date(2025, 2, 2), 1, 1, 1),
            ("weather", date(2026, 1, 1), 1, 2, 1),
        ),
        make_job_case(
            audit.header_vocabulary,
            "folded_header target_column columns_with_values columns_used",
            ("DATA", "data_medicao", 1, 1),
            ("HORA UTC", "hora_utc", 1, 1),
            ("TEMPERATURA DO AR - BULBO SECO", "temperatura_ar_c", 1, 1),
            ("NEBLINA", None, 1, 0),
        ),
    ],
)
def test_file_audits_return_expected_rows(spark, files, job, columns, expected):
    assert_rows(job(spark, files), columns, expected)


def test_cell_quality_counts_missing_value_types_separately(spark, files):
    quality_df = audit.station_cell_quality(spark, files).where(
        "measure = 'temperatura_ar_c'"
    )
    assert collect_rows(quality_df) == [("temperatura_ar_c", 1, 1, 1, 1, "warm")]
