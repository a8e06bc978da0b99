"""Incrementally update the daily tables and risk scores from streaming readings.

A revision can lower a maximum or remove all of a day's readings, which running aggregates cannot handle. The current
version of each reading is therefore stored as state, and affected days are recomputed from it with the batch operators.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from peakrisk.functions.temporal import month_partition_columns
from peakrisk.jobs import job, run_concurrently
from peakrisk.lake import Lake
from peakrisk.operators.daily import demand_by_day, join_days, weather_by_day
from peakrisk.operators.dedup import find_rows_to_upsert
from peakrisk.operators.readings import (
    current_load,
    current_weather,
    load_precedence,
    weather_precedence,
)
from peakrisk.operators.scoring import score_days
from peakrisk.schemas import (
    AREA_DAY_KEY,
    AREA_DAY_COLUMNS,
    AREA_MONTH_KEY,
    GOLD_DEMAND,
    GOLD_TABLES,
    GOLD_WEATHER,
    INPUT_SCHEMAS,
    LOAD_KEY,
    STATION_LOCATION_COLUMNS,
    WEATHER_KEY,
    TableSpec,
)
from peakrisk.sources.lineage import bringing_up_to_date
from peakrisk.sources.tables import Table
from peakrisk.storage import Location, materialize, resolve_output_folder
from peakrisk.streaming.runner import create_state_table, recall, run_stream, week_start


@dataclass(frozen=True)
class FeedSpec:
    """Configuration for aggregating an input table into a daily table.

    ``key`` names the series ID and timestamp columns, and ``day`` the column that determines a row's date. The
    ``unused`` columns are excluded from the state table.
    """

    name: str
    key: tuple[str, str]
    day: str
    unused: tuple[str, ...]
    precedence: Callable[[], list[Column]]
    current: Callable[[DataFrame], DataFrame]
    by_day: Callable[[DataFrame], DataFrame]
    target: TableSpec


LOAD_FEED = FeedSpec(
    name="load_readings",
    key=LOAD_KEY,
    day="data_referencia",
    unused=(
        "carga_global_sem_mmgd_mwmed",
        "carga_global_consistida_mwmed",
        "consistencia_mwmed",
    ),
    precedence=load_precedence,
    current=current_load,
    by_day=demand_by_day,
    target=GOLD_DEMAND,
)
WEATHER_FEED = FeedSpec(
    name="weather_readings",
    key=WEATHER_KEY,
    day="data_hora_utc",
    unused=(
        "regiao",
        "estacao_nome",
        *STATION_LOCATION_COLUMNS,
        "umidade_max_pct",
        "umidade_min_pct",
        "vento_direcao_graus",
        "pressao_atm_estacao_mb",
    ),
    precedence=weather_precedence,
    current=current_weather,
    by_day=weather_by_day,
    target=GOLD_WEATHER,
)


class DailyTable:
    """Maintains one daily table from micro-batches of its feed."""

    def __init__(self, feed: FeedSpec, root: Location, job_name: str):
        self.feed = feed
        self.table = Table(root, feed.target)
        columns = {
            name: dtype
            for name, dtype in INPUT_SCHEMAS[feed.name].items()
            if name not in feed.unused
        }
        # Readings are looked up by date for aggregation and by timestamp for revisions.
        name = f"{job_name}/winning_{feed.name}"
        self._winners = create_state_table(
            root, name, columns | AREA_DAY_COLUMNS, feed.key, "week", "utc_week"
        )
        self._changes: tuple[DataFrame, DataFrame] | None = None

    def update(self, readings_df: DataFrame, batch_id: int) -> DataFrame:
        """Apply a micro-batch to the daily table and return the affected areas and days with their month columns."""
        feed = self.feed
        state_table = recall(self._winners, batch_id)
        date_columns = {
            "data_referencia": F.to_date(feed.day),
            "week": week_start(feed.day),
            "utc_week": week_start(feed.key[1]),
        }
        incoming_df = (
            feed.current(readings_df)
            .withColumns(date_columns)
            .select(*state_table.spec.columns)
        )
        if batch_id == 0:
            # The first batch, usually the whole backlog, has no existing state to merge with.
            changes_df = state_table.overwrite(incoming_df).read()
            affected_days_df = _get_affected_days(changes_df)
            self.table.replace(affected_days_df.drop("week"), feed.by_day(changes_df))
            return affected_days_df

        incoming_df = materialize(incoming_df)
        existing_df = state_table.partitions_of(incoming_df, ["utc_week"])
        changes_df = materialize(
            find_rows_to_upsert(
                existing_df, incoming_df, feed.key, feed.precedence(), AREA_DAY_KEY
            )
        )
        # A revision may have a different day or area than the row it supersedes, so recompute the days of both.
        superseded_df = changes_df.where("previous IS NOT NULL").withColumns(
            {name: F.col("previous")[name] for name in AREA_DAY_KEY}
        )
        affected_rows_df = changes_df.unionByName(superseded_df).withColumn(
            "week", week_start("data_referencia")
        )
        affected_days_df = materialize(_get_affected_days(affected_rows_df))
        unchanged_df = _read_days(state_table, affected_days_df, ["week"]).join(
            changes_df, list(feed.key), "left_anti"
        )
        self.table.replace(
            affected_days_df.drop("week"),
            feed.by_day(unchanged_df.unionByName(changes_df.drop("previous"))),
        )
        self._changes = (
            affected_rows_df.select(*state_table.spec.partition_by, *feed.key),
            changes_df,
        )
        return affected_days_df

    def commit(self) -> None:
        """Write the batch's changes to the state table. Call this last so a retried batch finds the same changes."""
        if self._changes:
            self._winners.replace(*self._changes)


def _get_affected_days(readings_df: DataFrame) -> DataFrame:
    return (
        readings_df.select(*AREA_DAY_KEY, "week")
        .dropna()
        .distinct()
        .withColumns(month_partition_columns("data_referencia"))
    )


def _read_days(
    table: Table, days: DataFrame, partition_by: list[str] | None = None
) -> DataFrame:
    return table.partitions_of(days, partition_by).join(
        days, list(AREA_DAY_KEY), "left_semi"
    )


def _run_daily_stream(
    lake: Lake,
    feed: FeedSpec,
    readings_df: DataFrame,
    root: Location,
    job_name: str,
    every: str | None,
) -> DataFrame:
    daily_table = DailyTable(feed, root, job_name)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        lake.fit_shuffles(feed.name, batch_df.sparkSession)
        daily_table.update(batch_df, batch_id)
        daily_table.commit()

    with bringing_up_to_date(root, feed.target):
        run_stream(readings_df, process_batch, [daily_table.table], job_name, every)
    return daily_table.table.read()


@job
def stream_daily_demand(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update daily demand from streaming load records and their revisions."""
    lake = Lake(spark, source, files_per_batch)
    readings_df = lake.load_readings(streaming=True)
    return _run_daily_stream(
        lake,
        LOAD_FEED,
        readings_df,
        resolve_output_folder(spark, output),
        "daily_demand",
        every,
    )


@job
def stream_daily_weather(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update daily weather from streaming station readings, handling late and duplicate data."""
    lake = Lake(spark, source, files_per_batch)
    readings_df = lake.weather_readings(streaming=True)
    return _run_daily_stream(
        lake,
        WEATHER_FEED,
        readings_df,
        resolve_output_folder(spark, output),
        "daily_weather",
        every,
    )


@job
def stream_critical_days(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update all four Gold tables, including the risk scores, from the load and weather streams.

    The streams advance independently but share one query, so that the scores have a single writer.
    """
    lake = Lake(spark, source, files_per_batch)
    root = resolve_output_folder(spark, output)
    daily_tables = [
        DailyTable(feed, root, "critical_days") for feed in (LOAD_FEED, WEATHER_FEED)
    ]
    demand_table, weather_table, joined_table, scores_table = tables = [
        Table(root, spec) for spec in GOLD_TABLES
    ]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        for daily_table in daily_tables:
            lake.fit_shuffles(daily_table.feed.name, batch_df.sparkSession)
        updates = (
            partial(
                daily_table.update,
                batch_df.where(F.col("feed") == daily_table.feed.name),
                batch_id,
            )
            for daily_table in daily_tables
        )
        affected_days_df = materialize(
            DataFrame.union(*run_concurrently(spark, *updates)).drop("week").distinct()
        )
        # Force a sort-merge join: millions of days compress to a few megabytes of Parquet, which Spark would broadcast.
        affected_demand_df = demand_table.partitions_of(affected_days_df).join(
            affected_days_df.hint("merge"), list(AREA_DAY_KEY), "left_semi"
        )
        joined_table.replace(
            affected_days_df,
            join_days(
                affected_demand_df, weather_table.partitions_of(affected_days_df)
            ),
        )
        # A new day changes its area's thresholds, so recompute all scores for the affected areas only.
        affected_areas_df = affected_days_df.select("area_carga").distinct()
        history_df = materialize(
            joined_table.read().join(affected_areas_df, "area_carga", "left_semi")
        )
        scores_table.replace(
            history_df.select(*AREA_MONTH_KEY)
            .union(affected_days_df.select(*AREA_MONTH_KEY))
            .distinct(),
            score_days(history_df),
        )
        run_concurrently(spark, *(daily_table.commit for daily_table in daily_tables))

    load_df = lake.load_readings(streaming=True).withColumn(
        "feed", F.lit(LOAD_FEED.name)
    )
    weather_df = lake.weather_readings(streaming=True).withColumn(
        "feed", F.lit(WEATHER_FEED.name)
    )
    with bringing_up_to_date(root, *GOLD_TABLES):
        run_stream(
            load_df.unionByName(weather_df, allowMissingColumns=True),
            process_batch,
            tables,
            "critical_days",
            every,
        )
    return scores_table.read().select(
        *AREA_DAY_KEY,
        "risk_score",
        "nivel_risco",
        "carga_media_mwmed",
        "carga_maxima_mwmed",
        "temperatura_media_c",
        "temperatura_max_observada_c",
    )
