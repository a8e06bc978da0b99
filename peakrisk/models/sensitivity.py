"""Per-area least-squares regressions of load on temperature.

Each fit has a closed-form solution in a few moments, so a single aggregation fits millions of areas.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from peakrisk.functions.numbers import round_mean
from peakrisk.functions.stats import has_variance
from peakrisk.jobs import job
from peakrisk.lake import Lake
from peakrisk.operators.calendar import with_day_type
from peakrisk.operators.dedup import top_per_key

LOAD_COLUMN = "carga_media_mwmed"

MIN_FIT_DAYS = 10

# Candidate balance points in degrees Celsius, and the minimum number of days required on each side of a candidate.
BALANCE_POINTS = tuple(half_degrees / 2 for half_degrees in range(20, 65))
MIN_DAYS_PER_SIDE = 5
# Fits whose R-squared values are within this tolerance are treated as tied.
R_SQUARED_TOLERANCE = 1e-9


def _moment_aggregates(predictor_col: str) -> list[Column]:
    return [
        F.count("*").alias("days"),
        F.avg(predictor_col).alias("cause"),
        F.avg(LOAD_COLUMN).alias("load"),
        F.var_pop(predictor_col).alias("cause_variance"),
        F.var_pop(LOAD_COLUMN).alias("load_variance"),
        F.covar_pop(predictor_col, LOAD_COLUMN).alias("covariance"),
    ]


def fit_sensitivity(joined_days: DataFrame, holidays: DataFrame) -> DataFrame:
    """Fit load = intercept + slope * temperature for each area, with an offset for weekends and holidays.

    The model is two parallel lines, one through the workday means and one through the rest-day means, with a common
    slope estimated from the within-group variation. Estimates are null if there are too few days or no unique fit.
    """
    days = with_day_type(joined_days, holidays).withColumn(
        "is_rest", F.col("day_type") != "workday"
    )
    group_moments = days.groupBy("area_carga", "is_rest").agg(
        F.struct(*_moment_aggregates("temperatura_media_c")).alias("kind")
    )
    area_moments = group_moments.groupBy("area_carga").agg(
        F.sum("kind.days").alias("qtd_dias"),
        F.max(F.when(~F.col("is_rest"), F.col("kind"))).alias("work"),
        F.max(F.when(F.col("is_rest"), F.col("kind"))).alias("rest"),
    )
    work = F.col("work")
    rest = F.col("rest")
    day_count = F.col("qtd_dias")

    def pool_moment(moment: str) -> Column:
        return (work["days"] * work[moment] + rest["days"] * rest[moment]) / day_count

    can_fit = (day_count >= MIN_FIT_DAYS) & has_variance(
        pool_moment("cause_variance"), F.abs(work["cause"]) + F.abs(rest["cause"])
    )
    slope = F.col("mwmed_per_degree")
    intercept, rest_intercept = (
        group["load"] - slope * group["cause"] for group in (work, rest)
    )
    residual_variance = pool_moment("load_variance") - slope * pool_moment("covariance")
    total_variance = (
        pool_moment("load_variance")
        + work["days"] * rest["days"] * ((rest["load"] - work["load"]) / day_count) ** 2
    )
    common_slope = F.when(
        can_fit, pool_moment("covariance") / pool_moment("cause_variance")
    )
    return area_moments.withColumn("mwmed_per_degree", common_slope).select(
        "area_carga",
        day_count,
        intercept.alias("intercept_mwmed"),
        slope,
        (rest_intercept - intercept).alias("rest_day_mwmed"),
        F.when(
            has_variance(total_variance, pool_moment("load")),
            1 - residual_variance / total_variance,
        ).alias("r_squared"),
    )


def fit_balance_points(joined_days: DataFrame) -> DataFrame:
    """Find the balance point whose cooling degrees best explain each area's load. Ties go to the lowest point."""
    temperature = round_mean(F.col("temperatura_media_c")).alias("heat")
    # Repartition by area before the explode so the exploded rows are aggregated locally and never shuffled.
    days = joined_days.select("area_carga", LOAD_COLUMN, temperature).repartition(
        "area_carga"
    )
    exploded = days.withColumn(
        "balance_point_c", F.explode(F.lit(list(BALANCE_POINTS)))
    )
    moments = (
        exploded.withColumn(
            "excess", F.greatest(F.col("heat") - F.col("balance_point_c"), F.lit(0.0))
        )
        .groupBy("area_carga", "balance_point_c")
        .agg(
            *_moment_aggregates("excess"),
            F.count_if(F.col("excess") > 0).alias("warm_days")
        )
        .where(
            F.least("warm_days", F.col("days") - F.col("warm_days"))
            >= MIN_DAYS_PER_SIDE
        )
        .where(has_variance(F.col("load_variance"), F.col("load")))
    )
    slope = F.col("covariance") / F.col("cause_variance")
    candidates = moments.select(
        "area_carga",
        F.col("days").alias("qtd_dias"),
        "balance_point_c",
        (F.col("load") - slope * F.col("cause")).alias("base_load_mwmed"),
        slope.alias("mwmed_per_degree"),
        (slope * F.col("covariance") / F.col("load_variance")).alias("r_squared"),
    )
    r_squared_gap = F.max("r_squared").over(Window.partitionBy("area_carga")) - F.col(
        "r_squared"
    )
    best_fits = candidates.withColumn("shortfall", r_squared_gap).where(
        F.col("shortfall") <= R_SQUARED_TOLERANCE
    )
    return top_per_key(best_fits, ["area_carga"], ["balance_point_c"], 1).select(
        *candidates.columns
    )


@job
def temperature_sensitivity(spark: SparkSession, source: str) -> DataFrame:
    """Estimate each area's load sensitivity in megawatts per degree, controlling for weekends and holidays."""
    lake = Lake(spark, source)
    return fit_sensitivity(lake.joined_days(), lake.table("holidays"))


@job
def cooling_balance_point(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the temperature above which cooling starts to drive load in each area."""
    return fit_balance_points(Lake(spark, source).joined_days())
