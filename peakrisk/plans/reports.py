"""Reports on the Gold tables: post-refresh checks and summary metrics."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from peakrisk.functions.numbers import ceil_div
from peakrisk.functions.stats import pearson
from peakrisk.jobs import job
from peakrisk.lake import Lake
from peakrisk.operators.scoring import (
    count_high_risk_days,
    severity_sort_key,
    exact_percentile,
)
from peakrisk.rules import RISK_SIGNALS
from peakrisk.schemas import AREA_DAY_KEY, AREA_MONTH_KEY, MONTH_KEY
from peakrisk.storage import resolve_output_folder, save

TOP_DAY_COLUMNS = (
    "data_referencia",
    "area_carga",
    "risk_score",
    "nivel_risco",
    "carga_media_mwmed",
    "carga_maxima_mwmed",
    "temperatura_media_c",
    "temperatura_max_observada_c",
)


def _day_count() -> Column:
    return F.count("*").alias("qtd_dias")


def _date_range_aggregates() -> list[Column]:
    return [
        F.min("data_referencia").alias("inicio"),
        F.max("data_referencia").alias("fim"),
    ]


@job
def monthly_demand_check(spark: SparkSession, source: str) -> DataFrame:
    """Summarize daily demand per area and month: day count, mean load, peak load and mean daily range."""
    by_area_month = Lake(spark, source).daily_demand().groupBy(*AREA_MONTH_KEY)
    return by_area_month.agg(
        _day_count(),
        F.avg("carga_media_mwmed").alias("media_mensal_mwmed"),
        F.max("carga_maxima_mwmed").alias("maior_pico_mensal_mwmed"),
        F.avg("amplitude_carga_mwmed").alias("amplitude_media_diaria_mwmed"),
    ).orderBy(*MONTH_KEY, "area_carga")


@job
def weather_profile_check(spark: SparkSession, source: str) -> DataFrame:
    """Summarize daily weather per area: date range, temperatures, humidity, precipitation and stations per day."""
    by_area = Lake(spark, source).daily_weather().groupBy("area_carga")
    return by_area.agg(
        _day_count(),
        *_date_range_aggregates(),
        F.avg("temperatura_media_c").alias("temperatura_media_c"),
        F.max("temperatura_max_observada_c").alias("maior_temperatura_observada_c"),
        F.avg("umidade_media_pct").alias("umidade_media_pct"),
        F.sum("precipitacao_total_mm").alias("precipitacao_total_mm"),
        F.avg("qtd_estacoes").alias("media_estacoes_por_dia"),
    ).orderBy("area_carga")


@job
def correlation_check(spark: SparkSession, source: str) -> DataFrame:
    """Correlate mean load with mean temperature, and peak load with maximum temperature, per area."""
    by_area = Lake(spark, source).joined_days().groupBy("area_carga")
    return by_area.agg(
        *_date_range_aggregates(),
        _day_count(),
        pearson("carga_media_mwmed", "temperatura_media_c").alias(
            "correlacao_carga_temperatura_media"
        ),
        pearson("carga_maxima_mwmed", "temperatura_max_observada_c").alias(
            "correlacao_pico_temperatura_maxima"
        ),
    )


@job
def area_thresholds(spark: SparkSession, source: str) -> DataFrame:
    """Compute each area's five exact percentile thresholds used to set the daily risk flags."""
    thresholds = (
        exact_percentile(s.measure, s.percent).alias(s.threshold) for s in RISK_SIGNALS
    )
    return (
        Lake(spark, source)
        .joined_days()
        .groupBy("area_carga")
        .agg(_day_count(), *thresholds)
    )


@job
def level_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count scored days per risk level across all areas, most frequent first."""
    counts = Lake(spark, source).scored_days().groupBy("nivel_risco").agg(_day_count())
    return counts.orderBy(F.desc("qtd_dias"), "nivel_risco")


@job
def top_critical_days(spark: SparkSession, source: str, *, top: int = 20) -> DataFrame:
    """Rank the most critical days across all areas by risk score, then by peak load."""
    top_days = (
        Lake(spark, source).scored_days().orderBy(*severity_sort_key()).limit(top)
    )
    # Each task emits only its local top N rows, and the array ranked here has at most ``top`` entries.
    entry = F.struct(*severity_sort_key(), F.struct(*TOP_DAY_COLUMNS).alias("day"))
    sorted_entries = top_days.agg(F.sort_array(F.collect_list(entry)).alias("entries"))
    ranked = sorted_entries.select(F.posexplode("entries.day").alias("position", "day"))
    return ranked.select((F.col("position") + 1).alias("rank_no"), "day.*")


@job
def area_risk_summary(spark: SparkSession, source: str) -> DataFrame:
    """Summarize each area's risk scores, high-risk days, load, temperature and load-temperature correlation."""
    by_area = Lake(spark, source).scored_days().groupBy("area_carga")
    return by_area.agg(
        _day_count(),
        F.avg("risk_score").alias("risco_medio"),
        F.max("risk_score").alias("maior_risco"),
        count_high_risk_days(),
        pearson("carga_media_mwmed", "temperatura_media_c").alias(
            "correlacao_carga_temperatura"
        ),
        F.avg("carga_media_mwmed").alias("carga_media_mwmed"),
        F.avg("temperatura_media_c").alias("temperatura_media_c"),
    )


@job
def risk_flag_patterns(spark: SparkSession, source: str) -> DataFrame:
    """Report the frequency and latest occurrence of each combination of risk flags, per area."""
    group_keys = [
        "area_carga",
        *(signal.flag for signal in RISK_SIGNALS),
        "risk_score",
        "nivel_risco",
    ]
    days = Lake(spark, source).scored_days()
    counts = days.groupBy(*group_keys).agg(
        _day_count(), F.max("data_referencia").alias("last_day")
    )
    share = F.col("qtd_dias") / F.sum("qtd_dias").over(Window.partitionBy("area_carga"))
    return counts.select(*group_keys, "qtd_dias", share.alias("day_share"), "last_day")


def stratified_sample(scored_days: DataFrame, one_in: int) -> DataFrame:
    """Sample ``1 / one_in`` of the days per area and risk level, rounded up, by lowest SHA-256 of ``area|day``."""
    stratum_window = Window.partitionBy("area_carga", "nivel_risco")
    digest = F.sha2(
        F.concat_ws("|", "area_carga", F.col("data_referencia").cast("string")), 256
    )
    ranked = scored_days.withColumns(
        {
            "stratum_days": F.count("*").over(stratum_window),
            "draw_no": F.row_number().over(stratum_window.orderBy(digest)),
        }
    )
    sampled = ranked.where(F.col("draw_no") <= ceil_div(F.col("stratum_days"), one_in))
    return sampled.select(
        *AREA_DAY_KEY,
        "risk_score",
        "nivel_risco",
        "carga_media_mwmed",
        "temperatura_media_c",
        "stratum_days",
    )


@job
def demo_sample(
    spark: SparkSession, source: str, *, output: str | None = None, one_in: int = 10
) -> DataFrame:
    """Export a deterministic sample of scored days to exports/demo_sample, stratified by area and risk level."""
    sample = stratified_sample(Lake(spark, source).scored_days(), one_in)
    return save(sample, resolve_output_folder(spark, output) / "exports/demo_sample")
