"""Spatial analysis of stations: nearest neighbours, temperature cross-checks and connected networks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peakrisk.functions.geo import COORDINATE_COLUMNS, is_valid_coordinate
from peakrisk.functions.temporal import to_epoch_hour, from_epoch_hour
from peakrisk.jobs import job
from peakrisk.lake import Lake
from peakrisk.operators.neighbours import nearest_neighbours
from peakrisk.operators.networks import with_network_id
from peakrisk.plans.station_quality import select_temperature_readings
from peakrisk.schemas import WEATHER_KEY
from peakrisk.storage import materialize

NEIGHBOUR_COUNT = 3
NEIGHBOUR_RADIUS_M = 50_000


def get_station_coordinates(weather_df: DataFrame) -> DataFrame:
    """Return each station's latest valid coordinates, materialized because spatial searches read them repeatedly."""
    by_station = weather_df.where(
        is_valid_coordinate(*map(F.col, COORDINATE_COLUMNS))
    ).groupBy("codigo_estacao")
    return materialize(
        by_station.agg(
            *(
                F.max_by(name, "data_hora_utc").alias(name)
                for name in COORDINATE_COLUMNS
            )
        )
    )


def build_neighbour_table(
    weather_df: DataFrame,
    count: int = NEIGHBOUR_COUNT,
    radius_m: int = NEIGHBOUR_RADIUS_M,
) -> DataFrame:
    neighbours_df = nearest_neighbours(
        get_station_coordinates(weather_df), "codigo_estacao", count, radius_m
    )
    return neighbours_df.withColumnRenamed("neighbour", "neighbour_code")


def compare_with_neighbours(
    weather_df: DataFrame, neighbours_df: DataFrame, min_hours: int, limit_c: float
) -> DataFrame:
    """Compare each station's daily mean temperature with its neighbours' mean over their overlapping hours."""
    hourly_df = (
        select_temperature_readings(weather_df)
        .groupBy("codigo_estacao", to_epoch_hour("data_hora_utc").alias("hour"))
        .agg(F.avg("temperatura_ar_c").alias("own"))
    )
    # Join from station to neighbours to bound the fan-out. In reverse, one station can be the neighbour of very many.
    comparison_df = (
        hourly_df.join(neighbours_df, "codigo_estacao")
        .join(
            hourly_df.toDF("neighbour_code", "hour", "nearby"),
            ["neighbour_code", "hour"],
        )
        .groupBy("codigo_estacao", "hour")
        .agg(F.first("own").alias("own"), F.avg("nearby").alias("nearby"))
    )
    daily_df = comparison_df.groupBy(
        "codigo_estacao",
        F.to_date(from_epoch_hour(F.col("hour"))).alias("data_referencia"),
    ).agg(
        F.count("*").cast("int").alias("hours_compared"),
        F.avg("own").alias("station_mean_c"),
        F.avg("nearby").alias("neighbour_mean_c"),
    )
    deviation = F.round(F.abs(F.col("station_mean_c") - F.col("neighbour_mean_c")), 6)
    return daily_df.where(F.col("hours_compared") >= min_hours).withColumn(
        "is_suspect", deviation > limit_c
    )


@job
def nearest_stations(
    spark: SparkSession,
    source: str,
    *,
    count: int = NEIGHBOUR_COUNT,
    radius_m: int = NEIGHBOUR_RADIUS_M,
) -> DataFrame:
    """Find each station's nearest neighbours, for cross-checks and as substitutes."""
    return build_neighbour_table(Lake(spark, source).weather(), count, radius_m)


@job
def station_neighbour_check(
    spark: SparkSession, source: str, *, min_hours: int = 12, limit_c: float = 4.0
) -> DataFrame:
    """Flag days when a station's temperature deviates from its neighbours', indicating sensor bias."""
    weather_df = materialize(
        Lake(spark, source)
        .weather()
        .select(*WEATHER_KEY, *COORDINATE_COLUMNS, "temperatura_ar_c")
    )
    return compare_with_neighbours(
        weather_df, build_neighbour_table(weather_df), min_hours, limit_c
    )


@job
def station_networks(
    spark: SparkSession, source: str, *, link_m: int = 20_000
) -> DataFrame:
    """Group nearby stations into networks (connected components), each identified by its minimum station code."""
    members_df = with_network_id(
        get_station_coordinates(Lake(spark, source).weather()), link_m
    )
    networks_df = members_df.groupBy("network").agg(
        F.min("codigo_estacao").alias("network_code"),
        F.count("*").alias("network_size"),
    )
    # Materialize first: Spark cannot split a large network's skewed partition when joining directly to an aggregate.
    return members_df.join(materialize(networks_df), "network").select(
        "codigo_estacao", "network_code", "network_size"
    )
