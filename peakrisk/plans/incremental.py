"""Incremental updates that apply late-arriving and revised data to stored tables without a full rebuild.

``merge_load_delivery`` and ``refresh_weather_snapshots`` are the jobs for routine use. The other jobs replay
history through the same code: they build the tables as of a point in time and merge the data that arrived later.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from peakrisk.functions.paths import extract_snapshot_timestamp, snapshot_year
from peakrisk.functions.temporal import month_partition_columns
from peakrisk.functions.text import look_up
from peakrisk.jobs import job
from peakrisk.lake import Lake
from peakrisk.operators.daily import demand_by_day, join_days, filter_to_area_days
from peakrisk.operators.dedup import find_rows_to_upsert
from peakrisk.operators.readings import (
    current_load,
    ingested_before,
    load_precedence,
    deduplicate_weather,
    with_load_calendar,
    with_weather_calendar,
)
from peakrisk.operators.scoring import score_days
from peakrisk.plans.gold import build_scores
from peakrisk.plans.silver_weather import is_from_archive_years, replace_years
from peakrisk.rules import DEFAULT_CUTOFF
from peakrisk.schemas import (
    AREA_DAY_KEY,
    AREA_DAY_COLUMNS,
    GOLD_DEMAND,
    GOLD_JOINED,
    GOLD_SCORED,
    GOLD_WEATHER,
    LOAD_KEY,
    MONTH_KEY,
    MONTH_COLUMNS,
    REQUIRED_LOAD_COLUMNS,
    SILVER_LOAD,
    SILVER_WEATHER,
    WEATHER_KEY,
    WEATHER_MEASURES,
    TableSpec,
)
from peakrisk.sources.catalog import register
from peakrisk.sources.lineage import Lineage, bringing_up_to_date
from peakrisk.sources.snapshots import find_recent_snapshots, filter_snapshot_files
from peakrisk.sources.tables import Table
from peakrisk.storage import Location, materialize, resolve_output_folder, scratch_scope

# The number of the last delivery that changed each day's records.
LATEST_DELIVERY_PER_DAY = TableSpec(
    layer="reports",
    name="ultima_entrega_por_dia",
    columns={**AREA_DAY_COLUMNS, "last_delivery": "int", **MONTH_COLUMNS},
    key=AREA_DAY_KEY,
    partition_by=MONTH_KEY,
)


def detect_load_changes(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the incoming rows to upsert, with the date and load of any replaced row in ``previous``.

    The result is materialized so it stays stable while the table behind ``existing`` is rewritten.
    """
    previous_columns = ["data_referencia", "carga_global_mwmed"]
    return materialize(
        find_rows_to_upsert(
            existing, incoming, LOAD_KEY, load_precedence(), previous_columns
        )
    )


def plan_load_merge(silver: Table, readings: DataFrame) -> DataFrame:
    """Return the changes that merging ``readings`` would make to their Silver partitions. Reads ``readings`` twice."""
    existing = silver.recover().partitions_of(with_load_calendar(readings))
    return detect_load_changes(existing, with_load_calendar(current_load(readings)))


def refresh_daily_demand(
    gold: Table, existing: DataFrame, changes: DataFrame
) -> DataFrame:
    """Recompute the days affected by ``changes`` to the ``existing`` load and return each day's merge result.

    A revision that moves a reading to another day affects both days.
    """
    new_and_old_dates = F.array_compact(
        F.array("data_referencia", "previous.data_referencia")
    )
    affected_days = changes.select(
        "area_carga", F.explode(new_and_old_dates).alias("data_referencia")
    ).distinct()
    affected_days = materialize(
        affected_days.withColumns(month_partition_columns("data_referencia"))
    )
    unchanged = filter_to_area_days(existing, affected_days).join(
        changes, list(LOAD_KEY), "left_anti"
    )
    updated_demand = materialize(
        demand_by_day(unchanged.unionByName(changes.select(*unchanged.columns)))
    )

    stored = gold.recover().partitions_of(affected_days)
    previous_demand = stored.select(
        *AREA_DAY_KEY, F.col("carga_media_mwmed").alias("previous_carga_media_mwmed")
    )
    action = _change_type(
        was=F.col("previous_carga_media_mwmed"), now=F.col("qtd_medicoes")
    )
    merge_result = materialize(
        affected_days.join(previous_demand, list(AREA_DAY_KEY), "left")
        .join(updated_demand, list(AREA_DAY_KEY), "left")
        .select(
            *AREA_DAY_KEY,
            action.alias("merge_action"),
            "previous_carga_media_mwmed",
            "qtd_medicoes",
            "carga_media_mwmed",
            "carga_maxima_mwmed",
        )
    )
    gold.replace(affected_days, updated_demand)
    return merge_result


def merge_delivery(
    readings: DataFrame,
    root: Location,
    on_refresh: Callable[[DataFrame], None] | None = None,
) -> DataFrame:
    """Merge readings into the Silver load and daily demand tables under ``root`` and return the affected days.

    Silver is written last, after daily demand is refreshed and ``on_refresh`` is called with those days, so retrying
    an interrupted run detects the same changes.
    """
    silver = Table(root, SILVER_LOAD)
    demand = Table(root, GOLD_DEMAND)
    with silver.listed_once():
        changes = plan_load_merge(silver, readings)
        if not demand.is_published() or SILVER_LOAD.name in Lineage(root).changes(
            demand
        ):
            demand.overwrite(demand_by_day(silver.read()))
        merge_result = refresh_daily_demand(
            demand, silver.partitions_of(changes, ["area_carga"]), changes
        )
        if on_refresh:
            on_refresh(merge_result)
        silver.upsert(changes)
    Lineage(root).follow(demand, silver)
    return merge_result


def diff_snapshots(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the observations that differ between two snapshots, comparing each archive year separately."""
    join_keys = ["snapshot_year", *WEATHER_KEY]

    def select_measures(lines: DataFrame, alias: str) -> DataFrame:
        by_year = lines.withColumn("snapshot_year", snapshot_year(F.col("source_file")))
        return deduplicate_weather(by_year, within=["snapshot_year"]).select(
            *join_keys, F.struct(*WEATHER_MEASURES).alias(alias)
        )

    old_values = F.col("old")
    new_values = F.col("new")
    joined = select_measures(old, "old").join(
        select_measures(new, "new"), join_keys, "full"
    )
    return joined.where(~old_values.eqNullSafe(new_values)).select(
        *join_keys,
        _change_type(old_values, new_values).alias("change_kind"),
        old_values["temperatura_ar_c"].alias("old_temperatura_ar_c"),
        new_values["temperatura_ar_c"].alias("new_temperatura_ar_c"),
    )


def _overwrite_years(silver: Table, lines: DataFrame, years: list[str]) -> None:
    replace_years(silver, with_weather_calendar(deduplicate_weather(lines)), years)


def _change_type(was: Column, now: Column) -> Column:
    return (
        F.when(was.isNull(), "inserted")
        .when(now.isNull(), "deleted")
        .otherwise("updated")
    )


def _register_and_rebuild_scores(root: Location) -> None:
    """Register the merged tables in the catalog and rebuild stale scores if daily weather is up to date.

    Scores need a full rebuild because any new day shifts its area's thresholds.
    """
    silver, demand, weather = (
        Table(root, spec) for spec in (SILVER_LOAD, GOLD_DEMAND, GOLD_WEATHER)
    )
    register(silver)
    register(demand)
    lineage = Lineage(root)
    if lineage.is_current(weather) and not lineage.is_current(Table(root, GOLD_SCORED)):
        with bringing_up_to_date(root, GOLD_JOINED, GOLD_SCORED):
            build_scores(demand, weather)


@job
def merge_load_delivery(spark: SparkSession, source: str, *, output: str) -> DataFrame:
    """Merge the source's load into the output's Silver load and daily demand tables, and list the affected days.

    Scores are also rebuilt if the output's daily weather is up to date.
    """
    root = resolve_output_folder(spark, output)
    with bringing_up_to_date(root, SILVER_LOAD, GOLD_DEMAND):
        merge_result = merge_delivery(Lake(spark, source).load_readings(), root)
    _register_and_rebuild_scores(root)
    return merge_result


@job
def merge_load(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    delivery: int | None = None,
    cutoff: str = DEFAULT_CUTOFF,
    delayed_until: str = "2025-02-01",
) -> DataFrame:
    """Merge the source's load as three deliveries, or just one of them, and report the last to change each day.

    Delivery 1 holds rows ingested before the cutoff. Delivery 3 arrives out of order and holds rows ingested between
    the cutoff and delayed_until. Delivery 2 holds the rest. Each merge reads only its delivery and the stored tables.
    """
    root = resolve_output_folder(spark, output)
    silver, demand, deliveries = (
        Table(root, spec)
        for spec in (SILVER_LOAD, GOLD_DEMAND, LATEST_DELIVERY_PER_DAY)
    )
    assigned_delivery = (
        F.when(ingested_before(cutoff), 1)
        .when(ingested_before(delayed_until), 3)
        .otherwise(2)
    )

    def record_delivery(number: int, days: DataFrame) -> None:
        deliveries.upsert(
            days.withColumns(
                {
                    "last_delivery": F.lit(number),
                    **month_partition_columns("data_referencia"),
                }
            )
        )

    with bringing_up_to_date(root, *(() if delivery else (SILVER_LOAD, GOLD_DEMAND))):
        readings = Lake(spark, source).load_readings()
        for number in [delivery] if delivery else [1, 2, 3]:
            with scratch_scope():
                merge_delivery(
                    readings.where(assigned_delivery == number),
                    root,
                    partial(record_delivery, number),
                )
    _register_and_rebuild_scores(root)

    silver_counts = (
        silver.read().groupBy(*AREA_DAY_KEY).agg(F.count("*").alias("silver_rows"))
    )
    return (
        demand.read()
        .join(silver_counts, list(AREA_DAY_KEY), "left")
        .join(deliveries.read().drop(*MONTH_KEY), list(AREA_DAY_KEY), "left")
    )


@job
def refresh_weather_snapshots(
    spark: SparkSession, source: str, *, output: str, year: str | None = None
) -> DataFrame:
    """Refresh the output's Silver weather table from the source's latest snapshots, and list the changes."""
    lake = Lake(spark, source)
    root = resolve_output_folder(spark, output)
    silver = Table(root, SILVER_WEATHER)
    with bringing_up_to_date(root, SILVER_WEATHER):
        files = lake.station_files()
        (latest,) = find_recent_snapshots(files, 1, year)
        lines = lake.station_lines(filter_snapshot_files(files, latest))
        changes = materialize(
            diff_snapshots(
                silver.recover().read().where(is_from_archive_years(list(latest))),
                lines,
            )
        )
        _overwrite_years(silver, lines, list(latest))
    register(silver)
    return changes


@job
def load_upsert(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    cutoff: str = DEFAULT_CUTOFF,
) -> DataFrame:
    """Build Silver load as of the cutoff, upsert later ingestions, and report the merge action for each row."""
    silver = Table(resolve_output_folder(spark, output), SILVER_LOAD)
    with bringing_up_to_date(silver.root, SILVER_LOAD):
        readings = Lake(spark, source).load_readings()
        before_cutoff = ingested_before(cutoff)
        silver.overwrite(
            with_load_calendar(current_load(readings.where(before_cutoff)))
        )
        changes = plan_load_merge(silver, readings.where(~before_cutoff))
        silver.upsert(changes)

    load = F.col("carga_global_mwmed")
    previous_load = F.col("previous.carga_global_mwmed")
    actions = changes.select(
        *LOAD_KEY, _change_type(was=previous_load, now=load).alias("action"), "previous"
    )
    return (
        silver.read()
        .join(actions, list(LOAD_KEY), "left")
        .select(
            *REQUIRED_LOAD_COLUMNS,
            "data_ingestao_utc",
            "source_file",
            F.coalesce("action", F.lit("kept")).alias("merge_action"),
            F.when(F.col("action").isNull(), load)
            .otherwise(previous_load)
            .alias("previous_load_mwmed"),
        )
    )


@job
def daily_demand_incremental(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    cutoff: str = DEFAULT_CUTOFF,
) -> DataFrame:
    """Build daily demand as of the cutoff, then update and list only the days affected by later ingestions."""
    readings = Lake(spark, source).load_readings()
    before_cutoff = ingested_before(cutoff)
    existing = materialize(current_load(readings.where(before_cutoff)))
    gold = Table(resolve_output_folder(spark, output), GOLD_DEMAND).overwrite(
        demand_by_day(existing)
    )
    return refresh_daily_demand(
        gold,
        existing,
        detect_load_changes(existing, current_load(readings.where(~before_cutoff))),
    )


@job
def weather_snapshot_merge(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    year: str | None = None,
) -> DataFrame:
    """Write each year's previous snapshot, overwrite it with the latest, and list the changes."""
    lake = Lake(spark, source)
    root = resolve_output_folder(spark, output)
    with bringing_up_to_date(root, SILVER_WEATHER):
        files = lake.station_files()
        latest, previous = find_recent_snapshots(files, 2, year, required=False)
        lines = lake.station_lines(filter_snapshot_files(files, latest, previous))
        path = F.col("source_file")
        is_latest = extract_snapshot_timestamp(path) == look_up(
            snapshot_year(path), latest
        )
        old = lines.where(~is_latest)
        new = lines.where(is_latest)
        with scratch_scope():
            for snapshot in (old, new):
                _overwrite_years(Table(root, SILVER_WEATHER), snapshot, list(latest))
    return diff_snapshots(old, new)


@job
def risk_restatement(
    spark: SparkSession, source: str, *, cutoff: str = DEFAULT_CUTOFF
) -> DataFrame:
    """Compare risk scores based on load as of the cutoff with the current scores.

    A day's score can change even if its data was not revised, because new days shift its area's thresholds.
    """
    lake = Lake(spark, source)
    weather = lake.daily_weather()

    def compute_scores(demand: DataFrame, suffix: str) -> DataFrame:
        score_columns = (
            F.col("risk_score").alias(f"score_{suffix}"),
            F.col("nivel_risco").alias(f"level_{suffix}"),
        )
        return score_days(join_days(demand, weather)).select(
            *AREA_DAY_KEY, *score_columns
        )

    demand_at_cutoff = demand_by_day(
        current_load(lake.load_readings().where(ingested_before(cutoff)))
    )
    joined = compute_scores(demand_at_cutoff, "before").join(
        compute_scores(lake.daily_demand(), "after"), list(AREA_DAY_KEY)
    )
    level_changed = (F.col("level_before") != F.col("level_after")).alias(
        "level_changed"
    )
    return joined.select(
        *AREA_DAY_KEY,
        "score_before",
        "score_after",
        "level_before",
        "level_after",
        level_changed,
    )
