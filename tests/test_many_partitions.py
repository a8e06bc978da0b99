"""Test that per-partition overhead stays low for tables with many small partitions."""

from collections import defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameReader

from peakrisk.plans.incremental import merge_load
from peakrisk.plans.serving import gold_sql
from peakrisk.plans.silver_tables import silver_catalog_register
from peakrisk.schemas import SILVER_LOAD
from peakrisk.sources import tables
from peakrisk.sources.tables import Table
from tests.builders import make_load_reading, make_weather_reading

MONTHLY_NOON_TIMESTAMPS = [f"2024-{month:02}-15T12:00" for month in range(1, 13)]


def make_monthly_readings(areas: str) -> dict[str, list[dict]]:
    return {
        "load_readings": [
            make_load_reading(timestamp, 1.0, area)
            for area in areas
            for timestamp in MONTHLY_NOON_TIMESTAMPS
        ],
        "weather_readings": [
            make_weather_reading(timestamp, 20.0, f"in {area}", area)
            for area in areas
            for timestamp in MONTHLY_NOON_TIMESTAMPS
        ],
    }


def count_write_tasks_by_area(table_dir: Path) -> dict[str, int]:
    """Count the distinct write tasks for each area, using the task ID in each part file's name."""
    task_ids_by_area = defaultdict(set)
    for file in table_dir.glob("area_carga=*/**/*.parquet"):
        task_ids_by_area[file.relative_to(table_dir).parts[0].partition("=")[2]].add(
            file.name.split("-")[1]
        )
    return {area: len(task_ids) for area, task_ids in task_ids_by_area.items()}


@pytest.fixture
def wide(spark):
    """Return a session with AQE partition coalescing disabled, so even small inputs use multiple tasks."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


def test_write_uses_one_task_for_small_year_and_multiple_for_large_year(
    wide, source, output, monkeypatch
):
    monkeypatch.setattr(tables, "SMALL_FOLDER_ROWS", len(MONTHLY_NOON_TIMESTAMPS))
    source(**make_monthly_readings("AB"))
    silver_catalog_register(
        wide, source(**make_monthly_readings("B")), output=str(output)
    )
    for table_name in ("carga_verificada", "observacoes_horarias"):
        task_counts = count_write_tasks_by_area(output / "silver" / table_name)
        assert task_counts["A"] == 1 and task_counts["B"] > 1


def test_partition_has_single_file_and_checksum_detects_corruption(
    spark, source, root, output
):
    source_dir = source(
        **{name: rows[:1] for name, rows in make_monthly_readings("A").items()}
    )
    silver_catalog_register(spark, source_dir, output=str(output))
    (file,) = output.glob("silver/carga_verificada/*/*/mes=01/*")
    column_chunk = (
        pq.read_metadata(file)
        .row_group(0)
        .column(pq.read_schema(file).names.index("carga_global_mwmed"))
    )
    # Simulate corruption by flipping one bit of the stored load value.
    content = bytearray(file.read_bytes())
    content[column_chunk.data_page_offset + column_chunk.total_compressed_size - 1] ^= 1
    file.write_bytes(content)
    for silver_df in (
        Table(root, SILVER_LOAD).read(),
        spark.table("silver.carga_verificada"),
    ):
        with pytest.raises(Exception, match="checksum"):
            silver_df.collect()


def test_sql_query_does_not_launch_one_task_per_partition(spark, source, output):
    readings = make_monthly_readings("ABCD")
    sc = spark.sparkContext
    silver_catalog_register(spark, source(**readings), output=str(output))
    sc.setLocalProperty("spark.jobGroup.id", "listing")
    try:
        (row_count,) = gold_sql(
            spark, str(output), text="SELECT count(*) FROM silver.carga_verificada"
        ).first()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    stage_ids = [
        stage_id
        for job_id in tracker.getJobIdsForGroup("listing")
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ]
    assert row_count == len(readings["load_readings"])
    assert (
        max(info.numTasks for info in map(tracker.getStageInfo, stage_ids) if info)
        < row_count
    )


def test_merge_lists_silver_files_once_and_writes_small_year_in_one_task(
    wide, source, output, monkeypatch
):
    revisions = [
        make_load_reading(timestamp, 2.0, "B", "2025-03-01")
        for timestamp in MONTHLY_NOON_TIMESTAMPS
    ]
    source_dir = source(
        load_readings=make_monthly_readings("AB")["load_readings"] + revisions
    )
    merge_load(wide, source_dir, output=str(output), delivery=1)
    original_parquet = DataFrameReader.parquet
    listed_tables = []

    def parquet_spy(reader, path):
        listed_tables.append(Path(path).name)
        return original_parquet(reader, path)

    monkeypatch.setattr(DataFrameReader, "parquet", parquet_spy)
    daily_rows = merge_load(wide, source_dir, output=str(output), delivery=2).collect()
    assert (
        sorted((row.area_carga, row.carga_media_mwmed) for row in daily_rows)
        == [("A", 1.0)] * 12 + [("B", 2.0)] * 12
    )
    # Expect one file listing for the merge and another to read the result.
    assert listed_tables.count(SILVER_LOAD.name) == 2
    assert count_write_tasks_by_area(output / "silver/carga_verificada") == {
        "A": 1,
        "B": 1,
    }
