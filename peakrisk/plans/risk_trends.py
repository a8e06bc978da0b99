"""Risk trends: point-in-time scores, risk episodes, and seasonal and year-over-year comparisons."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from peakrisk.jobs import job
from peakrisk.lake import Lake
from peakrisk.operators.scoring import (
    count_high_risk_days,
    is_critical,
    with_risk_score,
    with_trailing_thresholds,
)
from peakrisk.operators.series import streak_id
from peakrisk.rules import RISK_SIGNALS
from peakrisk.schemas import AREA_DAY_KEY, AREA_MONTH_KEY

# Southern Hemisphere meteorological seasons: three months each, starting in December.
SEASONS = ("summer", "autumn", "winter", "spring")


def compute_trailing_scores(joined_days: DataFrame, history_days: int) -> DataFrame:
    """Score each day against a trailing window of earlier days. An area's first day has no thresholds and scores 0."""
    scored = with_risk_score(with_trailing_thresholds(joined_days, history_days))
    thresholds = (signal.threshold for signal in RISK_SIGNALS)
    return scored.select(
        *AREA_DAY_KEY, "history_days", *thresholds, "risk_score", "nivel_risco"
    )


def find_risk_episodes(scored_days: DataFrame) -> DataFrame:
    """Group consecutive medium- or high-risk days into episodes. A missing or lower-risk day ends an episode."""
    critical_days = scored_days.where(is_critical()).withColumn(
        "streak", streak_id("data_referencia", ["area_carga"])
    )
    by_streak = critical_days.groupBy("area_carga", "streak")
    return by_streak.agg(
        F.min("data_referencia").alias("start_day"),
        F.max("data_referencia").alias("end_day"),
        F.count("*").alias("qtd_dias"),
        count_high_risk_days(),
        F.max("risk_score").alias("maior_risco"),
        F.max("carga_maxima_mwmed").alias("carga_maxima_mwmed"),
        F.max("temperatura_max_observada_c").alias("temperatura_max_observada_c"),
    ).drop("streak")


def summarize_by_season(scored_days: DataFrame) -> DataFrame:
    """Aggregate risk, load and temperature per area and season, including load relative to the area's overall mean."""
    # Adding a month aligns seasons with calendar quarters and assigns December to the year its summer ends in.
    shifted_date = F.add_months("data_referencia", 1)
    season = F.element_at(F.lit(list(SEASONS)), F.quarter(shifted_date))
    seasonal_stats = scored_days.groupBy(
        "area_carga", F.year(shifted_date).alias("season_year"), season.alias("season")
    ).agg(
        F.count("*").alias("qtd_dias"),
        count_high_risk_days(),
        F.avg("risk_score").alias("risco_medio"),
        F.avg("carga_media_mwmed").alias("carga_media_mwmed"),
        F.avg("temperatura_media_c").alias("temperatura_media_c"),
        F.sum("carga_media_mwmed").alias("load_total"),
    )
    area_window = Window.partitionBy("area_carga")
    area_mean = F.sum("load_total").over(area_window) / F.sum("qtd_dias").over(
        area_window
    )
    return seasonal_stats.withColumn(
        "relative_load", F.try_divide("carga_media_mwmed", area_mean)
    ).drop("load_total")


def compare_year_over_year(joined_days: DataFrame) -> DataFrame:
    """Compare each area's monthly means with the prior year's, using only the dates present in both years."""
    same_date_window = Window.partitionBy(
        "area_carga", "mes", F.dayofmonth("data_referencia")
    )
    prior_year_window = same_date_window.orderBy(
        F.year("data_referencia")
    ).rangeBetween(-1, -1)
    measures = ("carga_media_mwmed", "temperatura_media_c")
    pairs = joined_days.withColumns(
        {f"previous_{name}": F.first(name).over(prior_year_window) for name in measures}
    )
    by_area_month = pairs.where(
        F.col("previous_carga_media_mwmed").isNotNull()
    ).groupBy(*AREA_MONTH_KEY)
    means = (
        F.avg(column).alias(column)
        for name in measures
        for column in (name, f"previous_{name}")
    )
    comparison = by_area_month.agg(F.count("*").alias("pair_count"), *means)
    return comparison.withColumn(
        "load_ratio", F.try_divide("carga_media_mwmed", "previous_carga_media_mwmed")
    )


@job
def point_in_time_risk(
    spark: SparkSession, source: str, *, history_days: int = 365
) -> DataFrame:
    """Score each day against a trailing window (one year by default), so later days never change a score."""
    return compute_trailing_scores(Lake(spark, source).joined_days(), history_days)


@job
def critical_episodes(spark: SparkSession, source: str) -> DataFrame:
    """Group consecutive medium- or high-risk days into episodes, with their peak score, load and temperature."""
    return find_risk_episodes(Lake(spark, source).scored_days())


@job
def seasonal_comparison(spark: SparkSession, source: str) -> DataFrame:
    """Compare load, temperature and risk across seasons for each area."""
    return summarize_by_season(Lake(spark, source).scored_days())


@job
def year_over_year(spark: SparkSession, source: str) -> DataFrame:
    """Compare each month's load and temperature with the same days of the prior year."""
    return compare_year_over_year(Lake(spark, source).joined_days())
