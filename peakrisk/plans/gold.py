"""Gold layer: build the four daily tables individually, together, or end to end from landed files."""

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from peakrisk.jobs import job, log_stage_metrics, run_concurrently
from peakrisk.lake import Lake
from peakrisk.operators.daily import demand_by_day, join_days, weather_by_day
from peakrisk.operators.scoring import score_days
from peakrisk.plans.bronze import (
    ingest_load,
    ingest_weather,
    create_load_service,
    plan_windows,
)
from peakrisk.plans.silver_load import build_silver_load
from peakrisk.plans.silver_weather import build_silver_weather
from peakrisk.rules import StationRules
from peakrisk.schemas import (
    AREA_MONTH_KEY,
    GOLD_DEMAND,
    GOLD_JOINED,
    GOLD_SCORED,
    GOLD_TABLES,
    GOLD_WEATHER,
    MONTH_KEY,
    SILVER_TABLES,
    TableSpec,
)
from peakrisk.sources.catalog import register
from peakrisk.sources.lineage import bringing_up_to_date
from peakrisk.sources.snapshots import get_latest_snapshot_files
from peakrisk.sources.tables import Table
from peakrisk.storage import Location, resolve_output_folder


def publish(rows: DataFrame, spec: TableSpec, root: Location) -> Table:
    """Overwrite the table under ``root`` and register it in the catalog."""
    table = Table(root, spec).overwrite(rows)
    register(table)
    return table


def build_gold(load: DataFrame, weather: DataFrame, root: Location) -> list[Table]:
    """Rebuild the four Gold tables, each from its persisted upstream tables. A failure blocks downstream tables."""
    demand_table, weather_table = run_concurrently(
        root.spark,
        lambda: publish(demand_by_day(load), GOLD_DEMAND, root),
        lambda: publish(weather_by_day(weather), GOLD_WEATHER, root),
    )
    return [demand_table, weather_table, *build_scores(demand_table, weather_table)]


def build_scores(demand_table: Table, weather_table: Table) -> list[Table]:
    """Rebuild the joined and scored tables from the persisted daily demand and weather tables, under the same root."""
    joined_table = publish(
        join_days(demand_table.read(), weather_table.read()),
        GOLD_JOINED,
        demand_table.root,
    )
    return [
        joined_table,
        publish(score_days(joined_table.read()), GOLD_SCORED, demand_table.root),
    ]


def build_lake(
    load_files: DataFrame,
    station_files: DataFrame,
    rules: StationRules,
    root: Location,
    strict: bool,
) -> list[Table]:
    """Rebuild and register all six tables. Gold is left unchanged unless both Silver builds succeed."""
    load_table, weather_table = run_concurrently(
        root.spark,
        lambda: build_silver_load(load_files, root, strict),
        lambda: build_silver_weather(
            get_latest_snapshot_files(station_files), rules, root
        ),
    )
    register(load_table)
    register(weather_table)
    gold_tables = build_gold(load_table.read(), weather_table.read(), root)
    log_stage_metrics(
        "gold", **{table.spec.name: table.rows_written for table in gold_tables}
    )
    return [load_table, weather_table, *gold_tables]


def _union_tables(tables: Sequence[Table]) -> DataFrame:
    labeled_dfs = (
        table.read().withColumn("table_name", F.lit(table.spec.name))
        for table in tables
    )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), labeled_dfs)


def _date_range_aggregates() -> list[Column]:
    return [
        F.min("data_referencia").alias("first_day"),
        F.max("data_referencia").alias("last_day"),
    ]


def _rebuild(
    spark: SparkSession,
    source: str,
    output: str | None,
    spec: TableSpec,
    derive: Callable[[Lake], DataFrame],
) -> DataFrame:
    root = resolve_output_folder(spark, output)
    with bringing_up_to_date(root, spec):
        return publish(derive(Lake(spark, source, rebuild=True)), spec, root).read()


@job
def daily_demand(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Publish load per area and day as gold.demanda_diaria_area."""
    return _rebuild(
        spark,
        source,
        output,
        GOLD_DEMAND,
        lambda lake: demand_by_day(lake.load(by_day=True)),
    )


@job
def daily_weather(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Publish weather per area and day as gold.clima_diario_area."""
    return _rebuild(
        spark,
        source,
        output,
        GOLD_WEATHER,
        lambda lake: weather_by_day(lake.weather(by_day=True)),
    )


@job
def demand_weather_daily(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Publish the days that have both load and weather as gold.demanda_clima_diaria."""

    def derive(lake: Lake) -> DataFrame:
        return join_days(lake.daily_demand(), lake.daily_weather())

    return _rebuild(spark, source, output, GOLD_JOINED, derive)


@job
def critical_days(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Score every day from 0 to 100 against its area's percentiles and publish gold.dias_criticos_demanda_clima."""
    return _rebuild(
        spark, source, output, GOLD_SCORED, lambda lake: score_days(lake.joined_days())
    )


@job
def gold_refresh(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Rebuild all four Gold tables in dependency order and return a summary per table and month."""
    lake = Lake(spark, source, rebuild=True)
    root = resolve_output_folder(spark, output)
    with bringing_up_to_date(root, *GOLD_TABLES):
        tables = build_gold(lake.load(by_day=True), lake.weather(by_day=True), root)
    by_month = _union_tables(tables).groupBy("table_name", *MONTH_KEY)
    return by_month.agg(
        F.count("*").alias("row_count"),
        F.count_distinct("area_carga").alias("area_count"),
        *_date_range_aggregates(),
    )


@job
def raw_to_risk(
    spark: SparkSession, source: str, *, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Run the pipeline from landed files through Silver and Gold, and return the scored days."""
    lake = Lake(spark, source)
    root = resolve_output_folder(spark, output)
    with bringing_up_to_date(root, *SILVER_TABLES, *GOLD_TABLES):
        return build_lake(
            lake.load_files(), lake.station_files(), lake.station_rules(), root, strict
        )[-1].read()


@job
def ingest_to_gold(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    service_url: str | None = None,
    strict: bool = False
) -> DataFrame:
    """Ingest both feeds into output, build Silver and Gold from all files landed there, and summarize the six tables.

    Invalid requests, failed windows and unreadable archives are reported without failing the job, unless strict is set.
    Ingestion is idempotent, so the job can safely be rerun or restarted.
    """
    lake = Lake(spark, source)
    root = resolve_output_folder(spark, output)
    windows_df = plan_windows(lake.table("load_requests"), root)
    run_concurrently(
        spark,
        lambda: ingest_load(
            windows_df, create_load_service(lake, service_url), root, strict
        ),
        lambda: ingest_weather(lake.weather_archives(), root),
    )
    output_lake = Lake(spark, root.uri)
    with bringing_up_to_date(root, *SILVER_TABLES, *GOLD_TABLES):
        file_dfs = run_concurrently(
            spark, output_lake.landed_load_files, output_lake.landed_station_files
        )
        tables = build_lake(*file_dfs, lake.station_rules(), root, strict)
    return (
        _union_tables(tables)
        .groupBy("table_name", *AREA_MONTH_KEY)
        .agg(
            F.count("*").alias("row_count"),
            *_date_range_aggregates(),
            F.avg(F.coalesce("carga_global_mwmed", "carga_media_mwmed")).alias(
                "mean_load_mwmed"
            ),
            F.avg(F.coalesce("temperatura_ar_c", "temperatura_media_c")).alias(
                "mean_temperature_c"
            ),
        )
    )
