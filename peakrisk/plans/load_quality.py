"""Completeness checks, consistency checks and backfill planning for the load series."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from peakrisk.functions.numbers import ceil_div
from peakrisk.functions.temporal import (
    MINUTE_MICROS,
    micros_between,
    month_partition_columns,
)
from peakrisk.jobs import job
from peakrisk.lake import Lake
from peakrisk.operators.calendar import split_requests_by_month
from peakrisk.operators.daily import join_daily_tables
from peakrisk.operators.dedup import keep_latest
from peakrisk.operators.readings import is_valid_load, load_precedence, deduplicate_load
from peakrisk.operators.series import streak_id, with_previous_row
from peakrisk.operators.versions import (
    build_version_history,
    build_short_series_history,
)
from peakrisk.rules import READING_MINUTES, READINGS_PER_DAY
from peakrisk.schemas import (
    AREA_DAY_KEY,
    AREA_MONTH_KEY,
    LOAD_KEY,
    REQUIRED_LOAD_FIELDS,
    SILVER_LOAD,
)
from peakrisk.sources.load_json import parse_load_files
from peakrisk.storage import materialize

# Balance equations for the load components: the first column should equal the sum of the other two.
BALANCE_EQUATIONS = {
    "solar": ("carga_global_mwmed", "carga_global_sem_mmgd_mwmed", "carga_mmgd_mwmed"),
    "metered": (
        "carga_global_sem_mmgd_mwmed",
        "carga_supervisionada_mwmed",
        "carga_nao_supervisionada_mwmed",
    ),
    "adjusted": (
        "carga_global_consistida_mwmed",
        "carga_global_mwmed",
        "consistencia_mwmed",
    ),
}

# Maximum number of ingestions per reading to sort in a single task.
SHORT_HISTORY_LIMIT = 10_000


def build_revision_history(
    readings: DataFrame, short_history: int = SHORT_HISTORY_LIMIT
) -> DataFrame:
    """Collapse consecutive ingestions with the same load into versions with validity periods, per area and timestamp.

    After deduplication, a reading has at most one row per ingestion of its area. Only areas with more than
    ``short_history`` ingestions incur the cost of splitting their histories across tasks.
    """
    ingestion_column = "data_ingestao_utc"
    valid_readings = readings.where(
        is_valid_load() & F.col(ingestion_column).isNotNull()
    )
    ingestions = keep_latest(
        valid_readings, (*LOAD_KEY, ingestion_column), load_precedence()
    )
    history_args = (LOAD_KEY, ingestion_column, ["carga_global_mwmed"])

    ingestion_counts = (
        readings.select("area_carga", ingestion_column)
        .distinct()
        .groupBy("area_carga")
        .count()
    )
    skewed_areas = ingestion_counts.where(F.col("count") > short_history)
    if skewed_areas.isEmpty():
        history = build_short_series_history(ingestions, *history_args)
    else:
        skewed_areas = materialize(skewed_areas)
        unskewed_history = build_short_series_history(
            ingestions.join(skewed_areas, "area_carga", "left_anti"), *history_args
        )
        history = unskewed_history.union(
            build_version_history(
                ingestions.join(skewed_areas, "area_carga", "left_semi"), *history_args
            )
        )
    return history.withColumnRenamed("row_count", "ingestion_count")


def get_requested_days(windows: DataFrame) -> DataFrame:
    """Return one row per area and day covered by any request window.

    Windows are first merged into a monthly bitmask with one bit per day, so duplicate requests are never exploded.
    """
    day_bitmask = F.expr(
        "shiftleft(2L, day(window_end)) - shiftleft(1L, day(window_start))"
    )
    month = F.trunc("window_start", "month").alias("month")
    monthly_bitmasks = windows.groupBy("area", month).agg(
        F.bit_or(day_bitmask).alias("bits")
    )
    days = monthly_bitmasks.withColumn(
        "day", F.explode(F.sequence("month", F.last_day("month")))
    )
    return days.where(F.bit_get("bits", F.dayofmonth("day")) == 1).drop("bits")


def find_backfill_windows(windows: DataFrame, load: DataFrame) -> DataFrame:
    """Return ranges of consecutive requested days with missing readings, per area and month."""
    daily_counts = load.groupBy(*AREA_DAY_KEY).count().toDF("area", "day", "readings")
    missing_count = READINGS_PER_DAY - F.zeroifnull("readings")
    incomplete_days = (
        get_requested_days(windows)
        .join(daily_counts, ["area", "day"], "left")
        .where(missing_count > 0)
    )
    by_streak = incomplete_days.withColumn(
        "streak", streak_id("day", ["area", "month"])
    ).groupBy("area", "month", "streak")
    return by_streak.agg(
        F.min("day").alias("window_start"),
        F.max("day").alias("window_end"),
        F.count("*").cast("int").alias("day_count"),
        F.sum(missing_count).alias("missing_readings"),
    ).drop("month", "streak")


def find_gaps(load: DataFrame) -> DataFrame:
    """Find consecutive readings in each area that are more than one interval apart."""
    interval_micros = READING_MINUTES * MINUTE_MICROS
    pairs = with_previous_row(load.select(*LOAD_KEY), ["area_carga"], "referencia_utc")
    elapsed_micros = micros_between("previous.referencia_utc", "referencia_utc")
    return pairs.where(elapsed_micros > interval_micros).select(
        "area_carga",
        F.col("previous.referencia_utc").alias("last_before_utc"),
        F.col("referencia_utc").alias("first_after_utc"),
        (ceil_div(elapsed_micros, interval_micros) - 1).alias("missing_slots"),
    )


def check_balances(load: DataFrame, tolerance: float) -> DataFrame:
    """Count rows checked, skipped for a null term and outside the tolerance, per area, month and balance equation."""

    def build_check(name: str) -> Column:
        total, first_part, second_part = map(F.col, BALANCE_EQUATIONS[name])
        difference = F.abs(total - (first_part + second_part))
        return F.struct(
            F.lit(name).alias("check_name"),
            F.count(difference).alias("rows_checked"),
            F.count_if(difference.isNull()).alias("rows_skipped"),
            F.count_if(difference > tolerance).alias("rows_failed"),
            F.max(F.when(difference > tolerance, difference)).alias(
                "worst_difference_mwmed"
            ),
        )

    by_area_month = load.groupBy(
        "area_carga", F.trunc("data_referencia", "month").alias("month")
    )
    results = by_area_month.agg(
        F.array(*map(build_check, BALANCE_EQUATIONS)).alias("outcomes")
    ).withColumns(month_partition_columns("month"))
    return results.select(*AREA_MONTH_KEY, F.inline("outcomes"))


@job
def load_revision_history(spark: SparkSession, source: str) -> DataFrame:
    """Build the revision history of each load value across ingestions."""
    return build_revision_history(Lake(spark, source).load_readings())


@job
def load_backfill_plan(spark: SparkSession, source: str) -> DataFrame:
    """List backfill windows for the requested days that the landed files do not fully cover."""
    lake = Lake(spark, source)
    load = lake.stored_or(
        SILVER_LOAD,
        lambda: deduplicate_load(
            parse_load_files(lake.load_files(), REQUIRED_LOAD_FIELDS)
        ),
    )
    return find_backfill_windows(
        split_requests_by_month(lake.table("load_requests")), load
    )


@job
def load_gaps(spark: SparkSession, source: str) -> DataFrame:
    """Find gaps in each area's half-hourly load series and count the missing readings."""
    return find_gaps(Lake(spark, source).load())


@job
def load_balance_check(
    spark: SparkSession, source: str, *, tolerance: float = 0.25
) -> DataFrame:
    """Check that the solar, metered and adjusted components sum to their totals, per area and month."""
    return check_balances(Lake(spark, source).load(), tolerance)


@job
def join_coverage(spark: SparkSession, source: str) -> DataFrame:
    """Count the days that cannot be scored because load or weather data is missing, per area and month."""
    lake = Lake(spark, source)
    has_load = F.col("qtd_medicoes").isNotNull()
    has_weather = F.col("qtd_observacoes_horarias").isNotNull()
    by_area_month = join_daily_tables(
        lake.daily_demand(), lake.daily_weather(), "full"
    ).groupBy(*AREA_MONTH_KEY)
    return by_area_month.agg(
        F.count_if(has_load & has_weather).alias("days_both"),
        F.count_if(~has_weather).alias("days_load_only"),
        F.count_if(~has_load).alias("days_weather_only"),
        F.min(F.when(has_load != has_weather, F.col("data_referencia"))).alias(
            "first_unmatched_day"
        ),
    )
