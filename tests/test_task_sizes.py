"""Tests that larger inputs increase the number of tasks rather than the task size."""

import re

import pytest
from pyspark.sql import functions as F

from peakrisk import session
from peakrisk.lake import Lake
from peakrisk.operators import dedup
from peakrisk.plans import (
    audit,
    gold,
    load_quality,
    silver_load,
    silver_tables,
    station_quality,
)
from peakrisk.streaming import daily_tables
from tests.builders import (
    make_daily_readings,
    make_load_file,
    make_load_record,
    plan_of,
    collect_rows,
    make_weather_reading,
    write_tables,
)
from tests.test_gold import make_increasing_days
from tests.test_plans import nodes

FILES, ROWS_PER_FILE = 24, 3

DEDUPLICATING_JOBS = [
    station_quality.stuck_sensor_runs,
    load_quality.load_revision_history,
    station_quality.station_completeness,
    daily_tables.stream_critical_days,
    daily_tables.stream_daily_weather,
    silver_load.load_current,
    load_quality.load_balance_check,
    gold.daily_weather,
    gold.gold_refresh,
]


@pytest.fixture(scope="module")
def many_files(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("many_files")
    for file_index in range(FILES):
        write_tables(
            folder,
            **make_daily_readings(
                {f"area {file_index}": make_increasing_days(ROWS_PER_FILE)}
            ),
        )
    return str(folder)


@pytest.mark.parametrize("job", DEDUPLICATING_JOBS)
def test_deduplication_scan_and_shuffle_partitions_scale_with_input(
    spark, many_files, monkeypatch, job
):
    top_per_key = dedup.top_per_key
    partition_stats = []

    def spy_top_per_key(df, *args):
        max_partition_rows = (
            df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        )
        partition_stats.append(
            (max_partition_rows, session.get_shuffle_partitions(df.sparkSession))
        )
        return top_per_key(df, *args)

    # Scale the partition size limits down to slightly more than one input file.
    monkeypatch.setitem(
        session.TASK_SIZE_SETTINGS, "spark.sql.files.maxPartitionBytes", 16 << 10
    )
    monkeypatch.setattr(session, "STORED_BYTES_PER_SHUFFLE_PARTITION", 16 << 10)
    monkeypatch.setattr(dedup, "top_per_key", spy_top_per_key)
    isolated_session = spark.newSession()
    isolated_session.conf.set("spark.sql.shuffle.partitions", 1)
    job(isolated_session, many_files).collect()
    assert partition_stats and all(
        max_rows == ROWS_PER_FILE and partitions >= 4
        for max_rows, partitions in partition_stats
    )


def test_session_preserves_smaller_partition_size_and_higher_shuffle_partition_count(
    spark,
):
    isolated_session = spark.newSession()
    isolated_session.conf.set("spark.sql.files.maxPartitionBytes", "1m")
    isolated_session.conf.set("spark.sql.shuffle.partitions", 500)
    session.scale_shuffle_partitions(
        session.configure_session(isolated_session),
        100 * session.STORED_BYTES_PER_SHUFFLE_PARTITION,
    )
    assert (
        isolated_session.conf.get("spark.sql.files.maxPartitionBytes"),
        session.get_shuffle_partitions(isolated_session),
    ) == ("1m", 500)


def test_intraday_sensor_runs_use_one_sort_and_no_aggregation(spark, many_files):
    stages = " ".join(
        nodes(plan_of(station_quality.stuck_sensor_runs(spark, many_files)))
    ).split("Exchange")
    assert stages[2].count("Sort") == 1 and "Aggregate" not in stages[2]


def test_revision_history_uses_one_sort_and_no_aggregation(spark, many_files):
    stages = " ".join(
        nodes(plan_of(load_quality.load_revision_history(spark, many_files)))
    ).split("Exchange")
    assert stages[-1].count("Sort") == 1 and "Aggregate" not in stages[-1]


def test_cell_quality_aggregates_before_sorting(spark, awkward_source):
    plan_nodes = nodes(plan_of(audit.station_cell_quality(spark, awkward_source)))
    assert "HashAggregate" in plan_nodes[: plan_nodes.index("Sort")]


def get_stage_after_deduplication(df) -> str:
    return " ".join(nodes(plan_of(df))).split("Exchange")[1]


def test_compressible_rows_are_not_coalesced_into_one_partition_per_core(
    spark, many_files, monkeypatch
):
    monkeypatch.setattr(session, "STORED_BYTES_PER_SHUFFLE_PARTITION", 1 << 10)
    isolated_session = spark.newSession()
    isolated_session.conf.set(
        "spark.sql.adaptive.coalescePartitions.minPartitionSize", "1b"
    )
    partition_ids = collect_rows(
        Lake(isolated_session, many_files).weather().select(F.spark_partition_id())
    )
    assert len(partition_ids) == FILES * ROWS_PER_FILE
    assert len(set(partition_ids)) > 3 * spark.sparkContext.defaultParallelism


def test_completeness_shuffles_by_station_day_before_counting_hours(spark, source):
    temperatures = {
        "1969-12-31 00:00": None,
        "1969-12-31 23:10": None,
        "1969-12-31 23:50": 1.0,
        "1970-01-01 00:00": 2.0,
        "1970-01-01 00:30": 3.0,
        "1970-01-02 00:59": 4.0,
    }
    folder = source(
        weather_readings=[
            make_weather_reading(*reading) for reading in temperatures.items()
        ]
    )
    result = station_quality.station_completeness(spark, folder)
    assert "Aggregate" not in get_stage_after_deduplication(result)
    counts = collect_rows(
        result.orderBy("ano"),
        "hours_expected",
        "hours_reported",
        "hours_with_temperature",
    )
    assert counts == [(24, 2, 1), (25, 2, 2)]


def test_rescoring_does_not_broadcast_affected_days(spark, many_files, monkeypatch):
    join_days = daily_tables.join_days
    materialize = daily_tables.materialize
    plans = []

    def record_plan(df):
        plans.append(plan_of(df))
        return df

    monkeypatch.setattr(
        daily_tables, "join_days", lambda *dfs: record_plan(join_days(*dfs))
    )
    monkeypatch.setattr(
        daily_tables, "materialize", lambda df: materialize(record_plan(df))
    )
    assert (
        daily_tables.stream_critical_days(spark, many_files).count()
        == FILES * ROWS_PER_FILE
    )
    _, join_plan, history_plan = plans
    assert not re.search(
        r"BroadcastHashJoin\nLeft keys.*data_referencia.*\n.*\nJoin type: LeftSemi",
        join_plan,
    )
    assert "HashAggregate" in nodes(history_plan)


@pytest.fixture
def narrow_session(spark, monkeypatch):
    """Return a session that starts with one shuffle partition and scales up after a few kilobytes of input."""
    monkeypatch.setattr(session, "STORED_BYTES_PER_SHUFFLE_PARTITION", 1 << 10)
    isolated_session = spark.newSession()
    isolated_session.conf.set("spark.sql.shuffle.partitions", 1)
    return isolated_session


@pytest.mark.parametrize(
    "job",
    [
        daily_tables.stream_daily_weather,
        daily_tables.stream_daily_demand,
        daily_tables.stream_critical_days,
    ],
)
def test_stream_increases_shuffle_partitions_as_new_files_arrive(
    narrow_session, source, monkeypatch, job
):
    run_stream = daily_tables.run_stream
    top_per_key = dedup.top_per_key
    partition_counts = []

    def add_files_and_run_stream(*args):
        partition_counts.append(session.get_shuffle_partitions(narrow_session))
        for area in "BCDE":
            source(**make_daily_readings({area: make_increasing_days(1)}))
        run_stream(*args)

    def spy_top_per_key(df, *args):
        partition_counts.append(session.get_shuffle_partitions(df.sparkSession))
        return top_per_key(df, *args)

    monkeypatch.setattr(daily_tables, "run_stream", add_files_and_run_stream)
    monkeypatch.setattr(dedup, "top_per_key", spy_top_per_key)
    assert (
        job(
            narrow_session,
            source(**make_daily_readings({"A": make_increasing_days(1)})),
        ).count()
        == 5
    )
    initial_partitions, *batch_partitions = partition_counts
    assert min(batch_partitions) > 2 * initial_partitions


def test_parsing_raw_load_files_increases_shuffle_partitions(narrow_session, tmp_path):
    load_file = make_load_file([make_load_record(load=1.0), make_load_record(load=2.0)])
    path = tmp_path / load_file["file_path"]
    path.parent.mkdir(parents=True)
    path.write_text(load_file["body"])
    assert collect_rows(
        silver_load.load_current(narrow_session, str(tmp_path)), "carga_global_mwmed"
    ) == [(2.0,)]
    assert session.get_shuffle_partitions(narrow_session) > 1


def test_reading_stored_silver_table_increases_shuffle_partitions(
    spark, narrow_session, source, output
):
    source_path = source(**make_daily_readings({"A": make_increasing_days(1)}))
    silver_tables.silver_catalog_register(
        spark.newSession(), source_path, output=str(output)
    )
    assert (
        collect_rows(
            load_quality.load_balance_check(narrow_session, str(output)), "rows_skipped"
        )
        == [(1,)] * 3
    )
    assert session.get_shuffle_partitions(narrow_session) > 1


@pytest.fixture
def published(monkeypatch):
    """Capture the latest DataFrame published to each Gold table, keyed by table name."""
    publish, tables = gold.publish, {}

    def spy_publish(df, spec, root):
        tables[spec.name] = df
        return publish(df, spec, root)

    monkeypatch.setattr(gold, "publish", spy_publish)
    return tables


def test_daily_weather_does_not_aggregate_before_shuffling_by_day(
    spark, many_files, published
):
    assert gold.daily_weather(spark, many_files).count() == FILES * ROWS_PER_FILE
    for daily_df in (
        published["clima_diario_area"],
        Lake(spark, many_files).daily_weather(),
    ):
        assert "Aggregate" not in get_stage_after_deduplication(daily_df)


def test_gold_refresh_does_not_aggregate_before_shuffling_by_day(
    spark, many_files, published
):
    monthly_df = gold.gold_refresh(spark, many_files)
    assert monthly_df.agg(F.sum("row_count")).first()[0] == 4 * FILES * ROWS_PER_FILE
    demand_df = published["demanda_diaria_area"]
    weather_df = published["clima_diario_area"]
    for daily_df in (demand_df, weather_df, Lake(spark, many_files).daily_demand()):
        assert "Aggregate" not in get_stage_after_deduplication(daily_df)
