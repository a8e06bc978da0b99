"""Each stream must converge to its batch result regardless of micro-batch boundaries and restarts."""

import os

import pytest
from pyspark.errors import StreamingQueryException

from peakrisk.cli import all_jobs
from peakrisk.crosscheck import load_sql_statements
from peakrisk.schemas import LOAD_FOLDER
from peakrisk.sources.tables import Table
from peakrisk.streaming.alerts import stream_peak_alerts
from peakrisk.streaming.daily_tables import (
    stream_critical_days,
    stream_daily_demand,
    stream_daily_weather,
)
from peakrisk.streaming.load_files import stream_load_silver
from peakrisk.streaming.uptime import stream_station_uptime
from tests.awkward import make_edge_case_tables
from tests.builders import (
    at,
    make_load_file,
    make_load_reading,
    make_load_record,
    collect_rows,
    make_weather_reading,
)
from tests.comparison import assert_same_table, connect_duckdb

STREAM_SOURCES = {
    "stream_load_silver": ["load_files"],
    "stream_daily_demand": ["load_readings"],
    "stream_daily_weather": ["weather_readings"],
    "stream_critical_days": ["load_readings", "weather_readings"],
    "stream_station_uptime": ["weather_readings"],
}


@pytest.fixture
def stop_after_first_write(monkeypatch):
    """Return a runner that fails a stream after its first silver or gold write, so the next run replays the batch."""
    original_write = Table._write

    def write_and_fail(table, *args):
        original_write(table, *args)
        if table.spec.layer in ("silver", "gold"):
            raise InterruptedError

    def run(stream, *args, **options):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="InterruptedError"
        ):
            patch.setattr(Table, "_write", write_and_fail)
            stream(*args, **options)

    return run


def assert_matches_duckdb_query(result, name: str, folder: str) -> None:
    assert_same_table(
        result, connect_duckdb(folder).sql(load_sql_statements()[name]).to_arrow_table()
    )


@pytest.mark.parametrize("name", STREAM_SOURCES)
def test_stream_matches_batch_result_after_failures_and_replays(
    spark, source, output, stop_after_first_write, name
):
    stream = all_jobs()[name]
    tables = make_edge_case_tables()
    for part in (2, 0, 1):
        folder = source(
            **{feed: tables[feed][part::3] for feed in STREAM_SOURCES[name]}
        )
        if part != 1:
            stop_after_first_write(stream, spark, folder, output=str(output))
        result = stream(spark, folder, output=str(output))
    assert_matches_duckdb_query(result, name, folder)


def test_backlog_can_be_processed_one_file_per_batch(spark, source, output):
    for hour in (10, 16, 13):
        folder = source(
            weather_readings=[make_weather_reading(f"2025-01-01T{hour}:00", None)]
        )
    sessions_df = stream_station_uptime(
        spark, folder, output=str(output), files_per_batch=1
    )
    assert collect_rows(sessions_df, "instant_count") == [(3,)]
    assert len(list(output.glob("streams/*/checkpoint/commits/[0-9]"))) == 3


def test_alerts_keep_initial_threshold_and_deduplicate_timestamps(
    spark, source, output, stop_after_first_write
):
    folder = source(
        load_readings=[
            make_load_reading("2024-12-01T12:00", 100.0),
            make_load_reading("2025-01-02T12:00", 100.0),
        ]
    )
    stream_peak_alerts(spark, folder, output=str(output))
    updates = {
        "2024-12-02T12:00": 900.0,
        "2025-01-02T12:00": 120.0,
        "2025-01-02T11:00": 101.0,
        "2025-01-03T12:00": 99.0,
    }
    source(
        load_readings=[
            make_load_reading(ts, load, ingested="2025-02-01")
            for ts, load in updates.items()
        ]
    )
    stop_after_first_write(stream_peak_alerts, spark, folder, output=str(output))
    alerts_df = stream_peak_alerts(spark, folder, output=str(output))
    assert collect_rows(alerts_df) == [
        ("S", at("2025-01-02").date(), 100.0, at("2025-01-02T11:00"), 2, 120.0)
    ]


def test_revision_can_lower_peak_and_delete_daily_row(spark, source, output):
    folder = source(
        load_readings=[
            make_load_reading("2025-01-31T23:00", 9.0),
            make_load_reading("2025-02-01T12:00", 8.0),
        ]
    )
    stream_daily_demand(spark, folder, output=str(output))
    revised_fields = {
        "ingested": "2025-03-01",
        "data_referencia": at("2025-02-01").date(),
    }
    source(load_readings=[make_load_reading("2025-01-31T23:00", 1.0, **revised_fields)])
    daily_df = stream_daily_demand(spark, folder, output=str(output))
    assert collect_rows(daily_df, "mes", "qtd_medicoes", "carga_maxima_mwmed") == [
        ("02", 2, 8.0)
    ]


def test_landed_files_are_streamed_regardless_of_modification_time(
    spark, tmp_path, output
):
    for hour, file_times in (("15", None), ("16", (0, 0))):
        file = make_load_file(
            [make_load_record(f"2025-01-31T{hour}:00:00Z")], f"2025-02-01T{hour}-00-00Z"
        )
        path = tmp_path / "lake" / file["file_path"]
        path.parent.mkdir(parents=True)
        path.write_text(file["body"])
        os.utime(path, file_times)
        daily_df = stream_daily_demand(
            spark, str(tmp_path / "lake"), output=str(output)
        )
        silver_df = stream_load_silver(
            spark, str(tmp_path / "lake"), output=str(output)
        )
    assert collect_rows(daily_df, "qtd_medicoes") == [(2,)]
    assert silver_df.count() == 2 and (file["file_path"],) in collect_rows(
        silver_df, "source_file"
    )


def test_local_file_stream_rejects_locale_that_would_skip_files(spark, tmp_path):
    (tmp_path / LOAD_FOLDER).mkdir(parents=True)
    system = spark._jvm.java.lang.System
    original_encoding = system.setProperty("sun.jnu.encoding", "ANSI_X3.4-1968")
    try:
        with pytest.raises(RuntimeError, match="LC_ALL"):
            stream_load_silver(spark, str(tmp_path))
    finally:
        system.setProperty("sun.jnu.encoding", original_encoding)


def test_micro_batch_reads_only_affected_weeks_and_leaves_no_extra_files(
    spark, source, output
):
    folder = source(
        load_readings=[
            make_load_reading(f"2025-01-{day}T12:00", 1.0) for day in (12, 13, 20)
        ]
    )
    stream_daily_demand(spark, folder, output=str(output))
    # Corrupt an unaffected partition so that any attempt to read it fails.
    next(output.glob("streams/**/utc_week=2025-01-13/*.parquet")).write_bytes(
        b"not Parquet"
    )
    source(
        load_readings=[
            make_load_reading(f"2025-01-{day}T13:00", 3.0) for day in (12, 20)
        ]
    )
    daily_df = stream_daily_demand(spark, folder, output=str(output)).orderBy(
        "data_referencia"
    )
    assert collect_rows(daily_df, "carga_media_mwmed") == [(2.0,), (1.0,), (2.0,)]
    assert len(list(output.glob("streams/**/*.parquet"))) == 3


def test_revised_reading_can_be_removed_from_original_area(spark, source, output):
    folder = source(
        weather_readings=[
            make_weather_reading("2025-01-01T10:00", 20.0),
            make_weather_reading("2025-02-01T10:00", 21.0),
        ]
    )
    stream_daily_weather(spark, folder, output=str(output))
    revisions = [
        make_weather_reading("2025-01-01T10:00", 25.0, area="N", line_no=11),
        make_weather_reading("2025-02-01T10:00", None, line_no=11),
    ]
    source(weather_readings=revisions)
    rows = collect_rows(
        stream_daily_weather(spark, folder, output=str(output)),
        "area_carga",
        "temperatura_media_c",
    )
    assert rows == [("N", 25.0)]


def test_day_is_scored_once_both_feeds_arrive(spark, source, output):
    folder = source(
        load_readings=[make_load_reading("2025-01-01T12:00", 5.0)], weather_readings=[]
    )
    assert stream_critical_days(spark, folder, output=str(output)).isEmpty()
    source(weather_readings=[make_weather_reading("2025-01-01T10:00", 20.0)])
    assert collect_rows(
        stream_critical_days(spark, folder, output=str(output)), "risk_score"
    ) == [(100,)]


def test_late_reading_merges_two_sessions(spark, source, output):
    folder = source(
        weather_readings=[
            make_weather_reading("2025-01-31T21:00", None),
            make_weather_reading("2025-02-01T03:00", None),
        ]
    )
    assert stream_station_uptime(spark, folder, output=str(output)).count() == 2
    source(
        weather_readings=[
            make_weather_reading("2025-02-01T00:00", None),
            make_weather_reading("2025-02-01T03:00", None),
        ]
    )
    sessions_df = stream_station_uptime(spark, folder, output=str(output))
    assert collect_rows(sessions_df) == [
        ("A1", at("2025-01-31T21:00"), at("2025-02-01T03:00"), 3)
    ]
