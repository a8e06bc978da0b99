"""Stored Silver tables: catalog registration and partition-pruned reads."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peakrisk.jobs import job, run_concurrently
from peakrisk.lake import Lake
from peakrisk.operators.readings import (
    current_load,
    current_weather,
    with_load_calendar,
    with_weather_calendar,
)
from peakrisk.schemas import (
    MONTH_KEY,
    SILVER_LOAD,
    SILVER_WEATHER,
    WEATHER_KEY,
    TableSpec,
)
from peakrisk.sources.catalog import named, qualified_name
from peakrisk.sources.lineage import bringing_up_to_date
from peakrisk.sources.tables import Table
from peakrisk.storage import Location, materialize, resolve_output_folder


def get_or_build_silver_load(lake: Lake, root: Location) -> Table:
    """Return an up-to-date Silver load table for the source, building it under ``root`` if none exists."""
    return _get_or_build_table(
        lake, root, SILVER_LOAD, lake.load_readings, current_load, with_load_calendar
    )


def get_or_build_silver_weather(lake: Lake, root: Location) -> Table:
    """Return an up-to-date Silver weather table for the source, building it under ``root`` if none exists."""
    return _get_or_build_table(
        lake,
        root,
        SILVER_WEATHER,
        lake.weather_readings,
        current_weather,
        with_weather_calendar,
    )


def _get_or_build_table(
    lake: Lake,
    root: Location,
    spec: TableSpec,
    read_source: Callable[[], DataFrame],
    deduplicate: Callable[[DataFrame], DataFrame],
    with_calendar: Callable[[DataFrame], DataFrame],
) -> Table:
    if table := lake.current_table(spec, root):
        return table
    with bringing_up_to_date(root, spec, source=lake.lineage):
        readings_df = read_source()
        return Table(root, spec).overwrite(
            with_calendar(deduplicate(readings_df)), like=with_calendar(readings_df)
        )


def count_rows_by_partition(table: Table) -> DataFrame:
    """Count the rows in each partition, reading the table through the catalog."""
    partition_keys = table.spec.partition_by
    counts_df = (
        table.spark.table(qualified_name(table))
        .groupBy(*partition_keys)
        .agg(F.count("*").alias("row_count"))
    )
    path = F.concat_ws(
        "/", *(F.concat_ws("", F.lit(f"{key}="), key) for key in partition_keys)
    )
    return counts_df.select(
        F.lit(table.spec.name).alias("table_name"),
        path.alias("partition_path"),
        "row_count",
    )


def filter_by_values(df: DataFrame, **filters: str | None) -> DataFrame:
    """Apply an equality filter for each given column, ignoring values that are None or empty."""
    conditions = (F.col(name) == value for name, value in filters.items() if value)
    return reduce(DataFrame.where, conditions, df)


@job
def silver_catalog_register(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Register both Silver tables in the catalog's silver database and list their partitions."""
    lake = Lake(spark, source)
    root = resolve_output_folder(spark, output)
    load_table, weather_table = run_concurrently(
        spark,
        lambda: get_or_build_silver_load(lake, root),
        lambda: get_or_build_silver_weather(lake, root),
    )
    # Materialize the counts now, because a later job may point these table names at other locations.
    with named([load_table, weather_table]):
        return materialize(
            count_rows_by_partition(load_table).unionByName(
                count_rows_by_partition(weather_table)
            )
        )


@job
def pruned_table_scan(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    area: str | None = "SECO",
    year: str | None = "2025",
    month: str | None = "01",
) -> DataFrame:
    """Read temperatures for one area and month from Silver, using partition and column pruning.

    Pass an empty area, year or month to skip that filter.
    """
    silver_df = get_or_build_silver_weather(
        Lake(spark, source), resolve_output_folder(spark, output)
    ).scan()
    return filter_by_values(silver_df, area_carga=area, ano=year, mes=month).select(
        *WEATHER_KEY, "uf", "temperatura_ar_c", *MONTH_KEY
    )
