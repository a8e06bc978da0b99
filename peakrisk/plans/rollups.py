"""Rollups by state, area and period, using exact aggregates where they are cheap and mergeable sketches otherwise."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from peakrisk.functions.temporal import month_partition_columns
from peakrisk.functions.text import look_up
from peakrisk.jobs import job
from peakrisk.lake import Lake
from peakrisk.operators.daily import filter_area_temperatures, total_precipitation
from peakrisk.operators.readings import is_valid_weather
from peakrisk.rules import RISK_SIGNALS
from peakrisk.schemas import AREA_MONTH_KEY, MONTH_KEY, WEATHER_KEY

# At this accuracy, a percentile sketch has a relative rank error of at most 0.1%.
RANK_ACCURACY = 1_000
TEMPERATURE_PERCENTILES = (10, 50, 90, 95)

# Theta sketches with 2**14 entries are exact up to that many distinct values, with a 0.8% standard error above it.
# Unlike Spark's HyperLogLog sketches, they give estimates that do not depend on row order.
SKETCH_BITS = 14


def _utc_month() -> Column:
    return F.trunc("data_hora_utc", "month").alias("month")


@job
def state_weather_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Report monthly weather per state, per main grid area and for the whole country."""
    lake = Lake(spark, source)
    observations = lake.weather().where(F.col("temperatura_ar_c").isNotNull())
    # Pre-aggregate by station and month, because grouping sets replicate each row for all three grains.
    station_stats = observations.groupBy("uf", _utc_month(), "codigo_estacao").agg(
        F.count("*").alias("rows"),
        F.sum("temperatura_ar_c").alias("degrees"),
        F.max("temperatura_ar_c").alias("hottest"),
        total_precipitation().alias("rain"),
    )
    stats_with_area = station_stats.withColumn(
        "main_area", look_up(F.col("uf"), lake.state_areas())
    ).dropna(subset="main_area")
    grains = [("month", "main_area", "uf"), ("month", "main_area"), ("month",)]
    grain = (
        F.when(F.grouping("main_area") == 1, "all")
        .when(F.grouping("uf") == 1, "area")
        .otherwise("state")
    )
    summaries = stats_with_area.groupingSets(grains, *grains[0]).agg(
        grain.alias("grain"),
        F.sum("rows").alias("qtd_observacoes"),
        F.count_distinct("codigo_estacao").alias("qtd_estacoes"),
        (F.sum("degrees") / F.sum("rows")).alias("temperatura_media_c"),
        F.max("hottest").alias("temperatura_max_observada_c"),
        F.sum("rain").alias("precipitacao_total_mm"),
    )
    keys = ["grain", "main_area", "uf"]
    metric_columns = summaries.drop("month", *keys).columns
    return (
        summaries.withColumns(month_partition_columns("month"))
        .fillna("", ["main_area", "uf"])
        .select(*keys, *MONTH_KEY, *metric_columns)
    )


@job
def area_thresholds_approx(
    spark: SparkSession, source: str, *, accuracy: int = RANK_ACCURACY
) -> DataFrame:
    """Estimate each area's five risk thresholds, with a relative rank error of at most 1/accuracy."""
    estimates = (
        F.approx_percentile(s.measure, s.percent / 100, accuracy).alias(s.threshold)
        for s in RISK_SIGNALS
    )
    return (
        Lake(spark, source)
        .joined_days()
        .groupBy("area_carga")
        .agg(F.count("*").alias("qtd_dias"), *estimates)
    )


@job
def temperature_quantiles_approx(
    spark: SparkSession, source: str, *, accuracy: int = RANK_ACCURACY
) -> DataFrame:
    """Estimate station temperature quantiles per area and month, with a relative rank error of at most 1/accuracy."""
    probabilities = [percent / 100 for percent in TEMPERATURE_PERCENTILES]
    observations = filter_area_temperatures(Lake(spark, source).weather())
    monthly_quantiles = observations.groupBy("area_carga", _utc_month()).agg(
        F.count("*").alias("qtd_observacoes"),
        F.approx_percentile("temperatura_ar_c", probabilities, accuracy).alias(
            "estimates"
        ),
    )
    estimates = (
        F.col("estimates")[index].alias(f"p{percent}_c")
        for index, percent in enumerate(TEMPERATURE_PERCENTILES)
    )
    return monthly_quantiles.withColumns(month_partition_columns("month")).select(
        *AREA_MONTH_KEY, "qtd_observacoes", *estimates
    )


@job
def station_coverage_approx(spark: SparkSession, source: str) -> DataFrame:
    """Estimate distinct stations and observations per state from raw rows, by month, by year and overall.

    Raw rows are not shuffled: each task emits two sketches per state and month, which are merged for longer periods.
    """
    readings = Lake(spark, source).weather_readings().where(is_valid_weather())
    # Hash values first, because a sketch would ignore an empty station code.
    monthly_sketches = readings.groupBy("uf", _utc_month()).agg(
        F.count("*").alias("rows"),
        F.theta_sketch_agg(F.xxhash64("codigo_estacao"), SKETCH_BITS).alias("stations"),
        F.theta_sketch_agg(F.xxhash64(*WEATHER_KEY), SKETCH_BITS).alias("observations"),
    )
    labels = F.array(
        F.date_format("month", "yyyy-MM"), F.date_format("month", "yyyy"), F.lit("all")
    )
    by_state_period = monthly_sketches.withColumn(
        "period_label", F.explode(labels)
    ).groupBy("uf", "period_label")
    return by_state_period.agg(
        F.sum("rows").alias("row_count"),
        F.theta_sketch_estimate(F.theta_union_agg("stations", SKETCH_BITS)).alias(
            "station_estimate"
        ),
        F.theta_sketch_estimate(F.theta_union_agg("observations", SKETCH_BITS)).alias(
            "observation_estimate"
        ),
    )
