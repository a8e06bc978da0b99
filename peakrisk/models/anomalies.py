"""Detect anomalous days in each area from combined load and weather features."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from peakrisk.functions.stats import z_score
from peakrisk.jobs import job
from peakrisk.lake import Lake
from peakrisk.models.isolation_forest import with_anomaly_score
from peakrisk.schemas import AREA_DAY_KEY

LOAD = "carga_media_mwmed"
HEAT = "temperatura_media_c"
LOAD_MEASURES = (LOAD, "carga_maxima_mwmed", "amplitude_carga_mwmed")
WEATHER_MEASURES = (
    HEAT,
    "temperatura_max_observada_c",
    "temperatura_min_observada_c",
    "umidade_media_pct",
)


def _standardized_features() -> dict[str, Column]:
    """Return per-area z-scores, which put all features on a comparable scale."""
    area_window = Window.partitionBy("area_carga")
    # Standardize weekday and weekend load separately so that the regular weekend drop is not flagged.
    day_type_window = Window.partitionBy(
        "area_carga", F.weekday("data_referencia") >= 5
    )
    windows = dict.fromkeys(LOAD_MEASURES, day_type_window) | dict.fromkeys(
        WEATHER_MEASURES, area_window
    )
    scores = {
        name: z_score(F.col(name), F.col(name), window)
        for name, window in windows.items()
    }
    # Axis-aligned splits are slow to isolate days whose load and temperature are only anomalous in combination.
    scores["load_against_temperature"] = scores[LOAD] - scores[HEAT]
    # Impute missing scores with zero (the mean). Round so that summation order cannot change the trees.
    return {
        name: F.rint(F.zeroifnull(score) * 1e6) / 1e6 for name, score in scores.items()
    }


def score_anomalies(
    joined_days: DataFrame, trees: int, seed: int, threshold: float
) -> DataFrame:
    """Return each day's anomaly score, its rank within the area, and the feature with the largest absolute value."""
    features = _standardized_features()
    by_area = joined_days.repartition("area_carga")
    days = by_area.select(
        *AREA_DAY_KEY, LOAD, HEAT, F.array(*features.values()).alias("features")
    )

    magnitudes = F.transform("features", lambda value: F.abs(value))
    main_feature_position = F.array_position(magnitudes, F.array_max(magnitudes)).cast(
        "int"
    )
    rank_window = Window.partitionBy("area_carga").orderBy(
        F.desc("anomaly_score"), "data_referencia"
    )
    return with_anomaly_score(days, *AREA_DAY_KEY, trees, seed).select(
        *AREA_DAY_KEY,
        "anomaly_score",
        (F.col("anomaly_score") >= threshold).alias("is_anomaly"),
        F.row_number().over(rank_window).alias("rank_in_area"),
        F.element_at(F.lit(list(features)), main_feature_position).alias(
            "main_feature"
        ),
        F.element_at("features", main_feature_position).alias(
            "main_feature_deviations"
        ),
        LOAD,
        HEAT,
    )


@job
def anomalous_days(
    spark: SparkSession,
    source: str,
    *,
    trees: int = 100,
    seed: int = 0,
    threshold: float = 0.6
) -> DataFrame:
    """Score each day for load and weather anomalies within its area, using an isolation forest."""
    return score_anomalies(Lake(spark, source).joined_days(), trees, seed, threshold)
