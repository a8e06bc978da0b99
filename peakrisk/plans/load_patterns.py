"""Load pattern analysis: daily profiles, load duration curves, coincident peaks and holiday effects."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from peakrisk.functions.temporal import month_partition_columns
from peakrisk.jobs import job
from peakrisk.lake import Lake
from peakrisk.operators.calendar import with_day_type
from peakrisk.operators.percentiles import exact_percentiles
from peakrisk.rules import READING_MINUTES
from peakrisk.schemas import AREA_DAY_KEY, AREA_MONTH_KEY, LOAD_KEY

LOAD_COLUMN = "carga_global_mwmed"


def compute_daily_profiles(load: DataFrame, holidays: DataFrame) -> DataFrame:
    """Return the mean, 10th and 90th percentile load per area, day type and UTC half-hour slot."""
    slot = (
        (F.hour("referencia_utc") * 60 + F.minute("referencia_utc")) / READING_MINUTES
    ).cast("int")
    group_keys = ["area_carga", "day_type", "slot_no"]
    return exact_percentiles(
        with_day_type(load, holidays).withColumn("slot_no", slot),
        group_keys,
        LOAD_COLUMN,
        [10, 90],
    ).select(
        *group_keys,
        F.col("row_count").alias("reading_count"),
        F.col("mean").alias("mean_load_mwmed"),
        F.col("percentiles")[0].alias("p10_load_mwmed"),
        F.col("percentiles")[1].alias("p90_load_mwmed"),
    )


def compute_duration_curves(load: DataFrame) -> DataFrame:
    """Return the load reached or exceeded by each whole percentage of readings, per area and year."""
    # Duration curves are in descending order of load, so take ascending percentiles of the negated load.
    negated = load.withColumns(
        {**month_partition_columns("data_referencia"), "negated": -F.col(LOAD_COLUMN)}
    )
    curves = exact_percentiles(negated, ["area_carga", "ano"], "negated", range(1, 101))
    return curves.select(
        "*", F.posexplode("percentiles").alias("position", "negated")
    ).select(
        "area_carga",
        "ano",
        (F.col("position") + 1).alias("time_percent"),
        (0.0 - F.col("negated")).alias("load_mwmed"),
        F.col("row_count").alias("reading_count"),
    )


def compute_coincident_peaks(load: DataFrame) -> DataFrame:
    """Return each area's load at the grid-wide peak and its own peak load, per UTC month."""
    readings = load.select(*LOAD_KEY, LOAD_COLUMN)
    month = F.trunc("referencia_utc", "month")
    # Round so that floating-point summation order cannot break ties between timestamps with equal loads.
    grid_load = readings.groupBy("referencia_utc").agg(
        F.round(F.sum(LOAD_COLUMN), 3).alias("grid_peak_mwmed")
    )
    peak_sort_key = F.struct(-F.col("grid_peak_mwmed"), "referencia_utc")
    peaks = grid_load.groupBy(month).agg(
        F.min_by("referencia_utc", peak_sort_key).alias("peak_utc"),
        F.max("grid_peak_mwmed").alias("grid_peak_mwmed"),
    )

    # Safe to broadcast: there is one peak per calendar month, regardless of the number of areas and readings.
    joined = readings.join(
        F.broadcast(peaks), month == F.trunc("peak_utc", "month"), "left"
    )
    area_peaks = joined.groupBy("area_carga", "peak_utc", "grid_peak_mwmed").agg(
        F.max(
            F.when(F.col("referencia_utc") == F.col("peak_utc"), F.col(LOAD_COLUMN))
        ).alias("load_at_peak_mwmed"),
        F.max(LOAD_COLUMN).alias("own_peak_mwmed"),
    )
    return area_peaks.withColumns(month_partition_columns("peak_utc")).select(
        *AREA_MONTH_KEY,
        "peak_utc",
        "grid_peak_mwmed",
        "load_at_peak_mwmed",
        "own_peak_mwmed",
        F.try_divide("load_at_peak_mwmed", "own_peak_mwmed").alias(
            "coincidence_factor"
        ),
    )


def compute_holiday_ratios(
    daily_demand: DataFrame, holidays: DataFrame, weeks: int
) -> DataFrame:
    """Compare each holiday's mean load with non-holidays on the same weekday up to ``weeks`` weeks away."""
    is_holiday = F.col("day_type") == "holiday"
    weekday_window = Window.partitionBy("area_carga", F.weekday("data_referencia"))
    baseline_window = weekday_window.orderBy(
        F.unix_date("data_referencia")
    ).rangeBetween(-7 * weeks, 7 * weeks)
    non_holiday_load = F.when(~is_holiday, F.col("carga_media_mwmed"))
    baselines = with_day_type(daily_demand, holidays).withColumns(
        {
            "baseline_days": F.count(non_holiday_load)
            .over(baseline_window)
            .cast("int"),
            "baseline_mwmed": F.avg(non_holiday_load).over(baseline_window),
        }
    )
    ratio = F.try_divide("carga_media_mwmed", "baseline_mwmed").alias("load_ratio")
    return baselines.where(is_holiday).select(
        *AREA_DAY_KEY, "carga_media_mwmed", "baseline_days", "baseline_mwmed", ratio
    )


@job
def typical_day_profile(spark: SparkSession, source: str) -> DataFrame:
    """Build each area's typical half-hourly load profile and P10-P90 range for workdays, weekends and holidays."""
    lake = Lake(spark, source)
    return compute_daily_profiles(lake.load(), lake.table("holidays"))


@job
def load_duration_curve(spark: SparkSession, source: str) -> DataFrame:
    """Compute the load duration curve for each area and year."""
    return compute_duration_curves(Lake(spark, source).load())


@job
def coincident_peak(spark: SparkSession, source: str) -> DataFrame:
    """Find the monthly grid-wide peak and each area's contribution to it."""
    return compute_coincident_peaks(Lake(spark, source).load())


@job
def holiday_effect(spark: SparkSession, source: str, *, weeks: int = 4) -> DataFrame:
    """Compare each holiday's load with nearby non-holidays on the same weekday."""
    lake = Lake(spark, source)
    return compute_holiday_ratios(lake.daily_demand(), lake.table("holidays"), weeks)
