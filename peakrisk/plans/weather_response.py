"""Load response to weather: same-hour effects, lagged daily effects and rooftop solar generation."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from peakrisk.functions.stats import pearson
from peakrisk.functions.temporal import (
    HOUR_MICROS,
    to_epoch_hour,
    from_epoch_hour,
    micros_between,
)
from peakrisk.jobs import job
from peakrisk.lake import Lake
from peakrisk.operators.daily import (
    filter_area_temperatures,
    calendar_day_window,
    lag_by_days,
    join_daily_tables,
)
from peakrisk.operators.percentiles import exact_percentiles
from peakrisk.schemas import AREA_DAY_KEY, AREA_MONTH_KEY, REQUIRED_LOAD_COLUMNS

MAX_AGE_HOURS = 3


def with_latest_temperature(
    load_df: DataFrame, weather_df: DataFrame, max_age_hours: int = MAX_AGE_HOURS
) -> DataFrame:
    """Add the area's latest hourly mean temperature, at most ``max_age_hours`` old, to each load reading.

    The as-of join is implemented as an equi-join: each weather hour is exploded into the few hours it can match, and
    the latest candidate is kept per hour. This avoids sorting the load data and spreads a large area over one join
    key per hour, which limits skew.
    """
    hourly_df = (
        filter_area_temperatures(weather_df)
        .groupBy("area_carga", to_epoch_hour("data_hora_utc").alias("weather_hour"))
        .agg(F.avg("temperatura_ar_c").alias("temperatura_c"))
    )
    target_hour = F.explode(
        F.sequence("weather_hour", F.col("weather_hour") + max_age_hours)
    )
    lookup_df = (
        hourly_df.withColumn("hour", target_hour)
        .groupBy("area_carga", "hour")
        .agg(
            from_epoch_hour(F.max("weather_hour")).alias("weather_hour_utc"),
            F.max_by("temperatura_c", "weather_hour").alias("temperatura_c"),
        )
    )
    joined_df = load_df.withColumn("hour", to_epoch_hour("referencia_utc")).join(
        lookup_df, ["area_carga", "hour"], "left"
    )
    is_fresh = (
        micros_between("weather_hour_utc", "referencia_utc")
        <= max_age_hours * HOUR_MICROS
    )
    weather_columns = (
        F.when(is_fresh, F.col(name)).alias(name)
        for name in ("weather_hour_utc", "temperatura_c")
    )
    return joined_df.select(*REQUIRED_LOAD_COLUMNS, *weather_columns)


def find_daily_peaks(readings_df: DataFrame) -> DataFrame:
    """Return the peak load reading (earliest on ties), its temperature and the load factor per area and day."""
    load = F.col("carga_global_mwmed")
    tie_breaker = (-F.unix_micros("referencia_utc")).alias("earliness")
    daily_df = readings_df.groupBy(*AREA_DAY_KEY).agg(
        F.max(F.struct(load, tie_breaker, "referencia_utc", "temperatura_c")).alias(
            "peak"
        ),
        F.avg(load).alias("mean"),
    )
    return daily_df.select(
        *AREA_DAY_KEY,
        F.col("peak.referencia_utc").alias("peak_utc"),
        F.col("peak.carga_global_mwmed").alias("peak_mwmed"),
        F.col("peak.temperatura_c").alias("peak_temperatura_c"),
        F.try_divide("mean", "peak.carga_global_mwmed").alias("load_factor"),
    )


def compute_response_curves(readings_df: DataFrame) -> DataFrame:
    """Compute mean load, 95th-percentile load and the mean's ratio to the area mean, per area and one-degree bin."""
    # Round before flooring so floating-point error (e.g. 24.999999999) does not push a mean into the lower bin.
    binned_df = readings_df.withColumn(
        "degree_c", F.floor(F.round("temperatura_c", 6))
    ).dropna(subset="temperatura_c")
    bin_stats_df = exact_percentiles(
        binned_df, ["area_carga", "degree_c"], "carga_global_mwmed", [95]
    )
    area_window = Window.partitionBy("area_carga")
    area_mean = F.sum(F.col("mean") * F.col("row_count")).over(area_window) / F.sum(
        "row_count"
    ).over(area_window)
    return bin_stats_df.select(
        "area_carga",
        "degree_c",
        F.col("row_count").alias("reading_count"),
        F.col("mean").alias("mean_load_mwmed"),
        F.col("percentiles")[0].alias("p95_load_mwmed"),
        F.try_divide("mean", area_mean).alias("relative_load"),
    )


def build_lag_features(demand_df: DataFrame, weather_df: DataFrame) -> DataFrame:
    """Build 1- to 3-day temperature lags and a 7-day rolling mean for days with both load and weather data.

    Earlier days contribute to these features even if they have no load data.
    """
    week_window = calendar_day_window(-6, 0)
    features = {
        **{
            f"temp_lag{lag}_c": lag_by_days("temperatura_media_c", lag)
            for lag in (1, 2, 3)
        },
        "temp_mean7_c": F.avg("temperatura_media_c").over(week_window),
        "days_in_mean7": F.count("*").over(week_window).cast("int"),
    }
    daily_df = (
        join_daily_tables(demand_df, weather_df, "right")
        .withColumns(features)
        .where(F.col("carga_media_mwmed").isNotNull())
    )
    return daily_df.select(
        *AREA_DAY_KEY, "carga_media_mwmed", "temperatura_media_c", *features
    )


def compute_lag_correlations(
    demand_df: DataFrame, weather_df: DataFrame, max_lag_days: int
) -> DataFrame:
    """Compute the correlation between daily load and lagged temperature, per area and lag in days."""
    lagged_temps = F.array(
        *(lag_by_days("temperatura_media_c", lag) for lag in range(max_lag_days + 1))
    )
    daily_df = join_daily_tables(demand_df, weather_df, "full").select(
        "area_carga", "carga_media_mwmed", lagged_temps.alias("history")
    )
    pairs_df = daily_df.select(
        "area_carga",
        "carga_media_mwmed",
        F.posexplode("history").alias("lag_days", "earlier"),
    )
    complete_pairs_df = pairs_df.where(
        F.col("carga_media_mwmed").isNotNull() & F.col("earlier").isNotNull()
    )
    return complete_pairs_df.groupBy("area_carga", "lag_days").agg(
        F.count("*").alias("pair_count"),
        pearson("carga_media_mwmed", "earlier").alias("correlation"),
    )


@job
def load_temperature_asof(
    spark: SparkSession, source: str, *, max_age_hours: int = MAX_AGE_HOURS
) -> DataFrame:
    """Attach the area's latest hourly temperature to every half-hourly load reading."""
    lake = Lake(spark, source)
    return with_latest_temperature(lake.load(), lake.weather(), max_age_hours)


@job
def daily_peak_conditions(spark: SparkSession, source: str) -> DataFrame:
    """Find the time of each day's peak load and the temperature at that time."""
    return find_daily_peaks(load_temperature_asof(spark, source))


@job
def temperature_response_curve(spark: SparkSession, source: str) -> DataFrame:
    """Compute each area's load-temperature response curve in one-degree bins."""
    return compute_response_curves(load_temperature_asof(spark, source))


@job
def thermal_lag_features(spark: SparkSession, source: str) -> DataFrame:
    """Add lagged and rolling temperature features to each day to capture the thermal inertia of buildings."""
    lake = Lake(spark, source)
    return build_lag_features(lake.daily_demand(), lake.daily_weather())


@job
def thermal_lag_correlation(
    spark: SparkSession, source: str, *, max_lag_days: int = 7
) -> DataFrame:
    """Correlate each area's daily load with temperature at lags from 0 to ``max_lag_days`` days."""
    lake = Lake(spark, source)
    return compute_lag_correlations(
        lake.daily_demand(), lake.daily_weather(), max_lag_days
    )


@job
def solar_radiation_response(spark: SparkSession, source: str) -> DataFrame:
    """Compute rooftop solar output's correlation with radiation and its share of total load, per area and month."""
    lake = Lake(spark, source)
    solar_column = "carga_mmgd_media_mwmed"
    radiation_column = "radiacao_media_kj_m2"
    daily_df = join_daily_tables(lake.daily_demand(), lake.daily_weather()).dropna(
        subset=[solar_column, radiation_column]
    )
    return daily_df.groupBy(*AREA_MONTH_KEY).agg(
        F.count("*").alias("qtd_dias"),
        F.avg(solar_column).alias("solar_mean_mwmed"),
        F.avg(radiation_column).alias("radiation_mean_kj_m2"),
        F.try_divide(F.sum(solar_column), F.sum("carga_media_mwmed")).alias(
            "solar_share"
        ),
        pearson(solar_column, radiation_column).alias("solar_radiation_correlation"),
    )
