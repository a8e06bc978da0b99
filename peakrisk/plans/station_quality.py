"""Completeness, plausibility and stability checks for each weather station's time series."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from peakrisk.functions.temporal import (
    HOUR_MICROS,
    to_epoch_hour,
    from_epoch_hour,
    micros_between,
    month_partition_columns,
)
from peakrisk.jobs import job
from peakrisk.lake import Lake
from peakrisk.operators.calendar import month_starts
from peakrisk.operators.series import find_runs, with_previous_row
from peakrisk.operators.versions import build_version_history
from peakrisk.schemas import MONTH_KEY, STATION_LOCATION_COLUMNS, WEATHER_KEY

STATION_KEY = ("codigo_estacao",)
STATION_ATTRIBUTES = ("area_carga", "uf", "estacao_nome", *STATION_LOCATION_COLUMNS)


def _plausibility_rules() -> dict[str, tuple[Column, Column]]:
    """Map each rule name to its observed value and violation condition. Boundary values are valid."""
    air_temp = F.col("temperatura_ar_c")
    humidity = F.col("umidade_relativa_pct")
    rain = F.col("precipitacao_total_mm")
    wind = F.col("vento_velocidade_ms")
    min_temp = F.col("temperatura_min_c")
    return {
        "temperature": (air_temp, ~air_temp.between(-20, 50)),
        "humidity": (humidity, ~humidity.between(0, 100)),
        "rain": (rain, rain < 0),
        "wind": (wind, wind < 0),
        "min_above_max": (min_temp, min_temp > F.col("temperatura_max_c")),
    }


def select_temperature_readings(weather_df: DataFrame) -> DataFrame:
    return weather_df.select(*WEATHER_KEY, "temperatura_ar_c").where(
        F.col("temperatura_ar_c").isNotNull()
    )


def build_station_history(weather_df: DataFrame) -> DataFrame:
    """Return one numbered version per period in which a station's area, state, name and location were unchanged."""
    return build_version_history(
        weather_df.where(F.col("area_carga").isNotNull()),
        STATION_KEY,
        "data_hora_utc",
        STATION_ATTRIBUTES,
    )


def compute_monthly_completeness(weather_df: DataFrame) -> DataFrame:
    """Count hours expected, reported and with a temperature for each month of a station's active period."""
    # Encode each day's hours as a bitmask, so an hour with several rows counts once.
    hour_bit = F.call_function("shiftleft", F.lit(1), F.hour("data_hora_utc"))
    daily_df = weather_df.groupBy(
        *STATION_KEY, F.to_date("data_hora_utc").alias("day")
    ).agg(
        F.bit_or(hour_bit).alias("with_row"),
        F.bit_or(
            F.when(F.col("temperatura_ar_c").isNotNull(), hour_bit).otherwise(0)
        ).alias("with_temperature"),
        F.min("data_hora_utc").alias("first_instant"),
        F.max("data_hora_utc").alias("last_instant"),
    )
    reported_months_df = daily_df.groupBy(
        *STATION_KEY, F.trunc("day", "month").alias("reported_month")
    ).agg(
        F.sum(F.bit_count("with_row")).alias("hours_reported"),
        F.sum(F.bit_count("with_temperature")).alias("hours_with_temperature"),
        to_epoch_hour(F.min("first_instant")).alias("first_hour"),
        to_epoch_hour(F.max("last_instant")).alias("last_hour"),
    )

    # Fill gaps by expanding each reported month to include the missing months that follow it.
    station_window = Window.partitionBy(*STATION_KEY)
    span_end_month = F.add_months(
        F.lead("reported_month").over(station_window.orderBy("reported_month")), -1
    )
    spans_df = reported_months_df.withColumns(
        {
            "first_hour": F.min("first_hour").over(station_window),
            "last_hour": F.max("last_hour").over(station_window),
            "through": F.coalesce(span_end_month, "reported_month"),
        }
    )
    all_months_df = spans_df.withColumn(
        "month", F.explode(month_starts(F.col("reported_month"), F.col("through")))
    )

    month_start_hour, month_end_hour = (
        to_epoch_hour(day.cast("timestamp"))
        for day in (F.col("month"), F.add_months("month", 1))
    )
    counts = {
        "hours_expected": F.least(month_end_hour, F.col("last_hour") + 1)
        - F.greatest(month_start_hour, "first_hour"),
        **{
            name: F.when(
                F.col("month") == F.col("reported_month"), F.col(name)
            ).otherwise(0)
            for name in ("hours_reported", "hours_with_temperature")
        },
    }
    completeness = (F.col("hours_with_temperature") / F.col("hours_expected")).alias(
        "completeness"
    )
    return all_months_df.withColumns(counts | month_partition_columns("month")).select(
        *STATION_KEY, *MONTH_KEY, *counts, completeness
    )


def find_implausible_values(weather_df: DataFrame) -> DataFrame:
    """Return one row per observation and violated rule. A null operand does not count as a violation."""
    violations = (
        F.when(
            is_violated,
            F.struct(F.lit(name).alias("rule_name"), observed.alias("observed")),
        )
        for name, (observed, is_violated) in _plausibility_rules().items()
    )
    rule_results_df = weather_df.select(
        *WEATHER_KEY, F.explode(F.array(*violations)).alias("finding"), "source_file"
    )
    return rule_results_df.where(F.col("finding").isNotNull()).select(
        *WEATHER_KEY, "finding.*", "source_file"
    )


def find_stuck_sensor_runs(weather_df: DataFrame, min_hours: int) -> DataFrame:
    """Find runs of identical temperatures, reported at least hourly, that last ``min_hours`` or longer."""
    limits = {
        "max_gap_micros": HOUR_MICROS,
        "min_length_micros": min_hours * HOUR_MICROS,
    }
    return find_runs(
        select_temperature_readings(weather_df),
        STATION_KEY,
        "data_hora_utc",
        ["temperatura_ar_c"],
        **limits,
    ).select(
        *STATION_KEY,
        F.col("run_start").alias("start_utc"),
        F.col("run_end").alias("end_utc"),
        "temperatura_ar_c",
        "row_count",
    )


def resample_hourly(weather_df: DataFrame, max_gap_hours: int) -> DataFrame:
    """Resample each station's temperature to whole hours, linearly interpolating gaps of up to ``max_gap_hours``."""
    readings_df = with_previous_row(
        select_temperature_readings(weather_df), STATION_KEY, "data_hora_utc"
    )
    current_ts = F.col("data_hora_utc")
    previous_ts = F.col("previous.data_hora_utc")
    current_temp = F.col("temperatura_ar_c")
    previous_temp = F.col("previous.temperatura_ar_c")

    # Each reading emits the whole hours since the previous one; after a long gap, only its own timestamp if on the hour.
    can_interpolate = (
        micros_between(previous_ts, current_ts) <= max_gap_hours * HOUR_MICROS
    )
    start_ts = F.when(can_interpolate, previous_ts).otherwise(
        current_ts - F.expr("INTERVAL 1 MICROSECOND")
    )
    first_hour = to_epoch_hour(start_ts) + 1
    last_hour = to_epoch_hour(current_ts)
    hourly_df = readings_df.withColumn(
        "hour",
        F.explode(F.when(first_hour <= last_hour, F.sequence(first_hour, last_hour))),
    )

    hour_ts = from_epoch_hour(F.col("hour"))
    interpolated_temp = previous_temp + (current_temp - previous_temp) * (
        micros_between(previous_ts, hour_ts) / micros_between(previous_ts, current_ts)
    )
    return hourly_df.select(
        *STATION_KEY,
        hour_ts.alias("hour_utc"),
        F.when(hour_ts == current_ts, current_temp)
        .otherwise(interpolated_temp)
        .alias("temperatura_ar_c"),
        (hour_ts != current_ts).alias("is_filled"),
    )


@job
def station_history(spark: SparkSession, source: str) -> DataFrame:
    """Build a versioned station dimension (SCD Type 2) that tracks name, location and area changes."""
    return build_station_history(Lake(spark, source).weather())


@job
def station_completeness(spark: SparkSession, source: str) -> DataFrame:
    """Compare reported and expected hours per station and month, including months with no data."""
    return compute_monthly_completeness(Lake(spark, source).weather(by_day=True))


@job
def weather_plausibility(spark: SparkSession, source: str) -> DataFrame:
    """List physically implausible temperature, humidity, rain and wind values with their source file."""
    return find_implausible_values(Lake(spark, source).weather())


@job
def stuck_sensor_runs(
    spark: SparkSession, source: str, *, min_hours: int = 5
) -> DataFrame:
    """Find periods in which a station repeatedly reported an identical temperature."""
    return find_stuck_sensor_runs(Lake(spark, source).weather(), min_hours)


@job
def temperature_gap_fill(
    spark: SparkSession, source: str, *, max_gap_hours: int = 6
) -> DataFrame:
    """Resample each station's temperature to an hourly series, filling short gaps by linear interpolation."""
    return resample_hourly(Lake(spark, source).weather(), max_gap_hours)
