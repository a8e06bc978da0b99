"""Day-ahead forecasts of load and critical days, with a train/test split at a cutoff date.

Features are relative to each area's recent history, so one model covers areas of any size and areas with little
history benefit from the pooled data. No feature uses load from the forecast day or later.
"""

import math
from collections.abc import Callable

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from peakrisk.functions.stats import clamp, z_score
from peakrisk.jobs import job, log_stage_metrics
from peakrisk.lake import Lake
from peakrisk.models.linear import LinearModel
from peakrisk.operators.calendar import with_day_type
from peakrisk.operators.checks import alias_columns, compute_metrics
from peakrisk.operators.daily import calendar_day_window, dated_before, lag_by_days
from peakrisk.operators.scoring import is_critical, with_risk_score, with_thresholds
from peakrisk.rules import DEFAULT_CUTOFF, RISK_SIGNALS
from peakrisk.schemas import AREA_DAY_KEY
from peakrisk.storage import Location, materialize, resolve_output_folder

MIN_TRAINING_DAYS = 7
RECENT_DAYS = 14
# Mean temperature above which air conditioning is assumed to add load.
COOLING_BASE_C = 22.0
# Feature clipping bounds. A faulty sensor or a very short history can produce extreme values.
MAX_DEGREES = 10.0
MAX_DEVIATIONS = 4.0

_FEATURE_PREFIX = "x_"


def _feature_names(examples: DataFrame) -> list[str]:
    return [name for name in examples.columns if name.startswith(_FEATURE_PREFIX)]


def _clip_features(features: dict[str, Column], limit: float) -> dict[str, Column]:
    """Fill nulls with zero and clip each feature to ``[-limit, limit]``."""
    return {
        name: clamp(F.zeroifnull(feature), -limit, limit)
        for name, feature in features.items()
    }


def _day_type_features() -> dict[str, Column]:
    is_weekend = F.col("day_type") == "weekend"
    weekday = F.weekday("data_referencia")
    indicators = {
        "holiday": F.col("day_type") == "holiday",
        "saturday": is_weekend & (weekday == 5),
        "sunday": is_weekend & (weekday == 6),
    }
    return {name: condition.cast("double") for name, condition in indicators.items()}


def _build_examples(
    days: DataFrame, cutoff: str, features: dict[str, Column], **extra_cols: Column
) -> DataFrame:
    """Materialize features and train/test flags, dropping days with no previous-day load."""
    is_training = dated_before(cutoff)
    has_enough_history = (
        F.count_if(is_training).over(Window.partitionBy("area_carga"))
        >= MIN_TRAINING_DAYS
    )
    columns = {
        "is_training": is_training,
        "is_test": ~is_training & has_enough_history,
        "naive_mwmed": lag_by_days("carga_media_mwmed", 1),
        **extra_cols,
        **{_FEATURE_PREFIX + name: feature for name, feature in features.items()},
    }
    return materialize(
        days.select(*AREA_DAY_KEY, *alias_columns(columns)).where(
            F.col("naive_mwmed").isNotNull()
        )
    )


def build_load_examples(
    joined_days: DataFrame, holidays: DataFrame, cutoff: str
) -> DataFrame:
    """Build features for predicting the day-over-day load change as a fraction of the area's recent mean load.

    Load responds to changes in its predictors, and any deviation they leave unexplained reverts to the mean. Each
    predictor therefore contributes its day-over-day difference and the previous day's deviation from its rolling mean.
    """
    load = F.col("carga_media_mwmed")
    temp = F.col("temperatura_media_c")
    window = calendar_day_window(-RECENT_DAYS, -1)
    predictors = {
        "heat": temp,
        "cooling": F.greatest(temp - COOLING_BASE_C, F.lit(0.0)),
        **_day_type_features(),
    }
    scale = F.avg(F.abs(load)).over(window)
    features = {
        **{
            f"{name}_step": col - lag_by_days(col, 1)
            for name, col in predictors.items()
        },
        **{
            f"{name}_departure": lag_by_days(col, 1) - F.avg(col).over(window)
            for name, col in predictors.items()
        },
        "earlier_heat_step": lag_by_days(temp, 1) - lag_by_days(temp, 2),
        "load_departure": F.try_divide(
            lag_by_days(load, 1) - F.avg(load).over(window), scale
        ),
    }
    days = with_day_type(joined_days, holidays)
    return _build_examples(
        days,
        cutoff,
        _clip_features(features, MAX_DEGREES),
        actual_mwmed=load,
        scale=scale,
    )


def fit_load_model(examples: DataFrame) -> LinearModel:
    """Fit a ridge regression on relative load change. With no data or constant labels, the model predicts no change."""
    # Clip the label: a few spurious readings can look like a severalfold load increase and dominate the fit.
    change = clamp(
        (F.col("actual_mwmed") - F.col("naive_mwmed")) / F.col("scale"), -1.0, 1.0
    )
    train_df = examples.where(F.col("is_training") & (F.col("scale") > 0)).withColumn(
        "label", change
    )
    stats = compute_metrics(
        train_df, days=F.count("*"), spread=F.zeroifnull(F.stddev_pop("label"))
    )
    if stats["spread"] < 1e-6:
        return LinearModel(0.0, {})
    # Regularization only matters when the number of training days is close to the number of features.
    return LinearModel.fit(
        train_df,
        _feature_names(examples),
        "gaussian",
        penalty=0.3 * stats["spread"] / stats["days"],
    )


def predict_load(examples: DataFrame, model: LinearModel) -> DataFrame:
    predicted = F.col("naive_mwmed") + F.col("scale") * clamp(
        model.response(), -1.0, 1.0
    )
    return examples.where("is_test").select(
        *AREA_DAY_KEY, "actual_mwmed", "naive_mwmed", predicted.alias("predicted_mwmed")
    )


def build_risk_examples(
    scored_days: DataFrame, holidays: DataFrame, cutoff: str
) -> DataFrame:
    """Build day-ahead risk features from the calendar, recent temperature and lagged per-area risk signal z-scores."""
    temp = F.col("temperatura_media_c")
    history = calendar_day_window(Window.unboundedPreceding, -1)
    is_non_workday = (F.col("day_type") != "workday").cast("double")
    measures = {signal.measure: F.col(signal.measure) for signal in RISK_SIGNALS}
    features = {
        **{
            name: z_score(lag_by_days(measure, 1), measure, history)
            for name, measure in measures.items()
        },
        "recent_heat": z_score(
            F.avg(temp).over(calendar_day_window(-RECENT_DAYS, -1)), temp, history
        ),
        "heat_trend": lag_by_days(temp, 1) - lag_by_days(temp, 2),
        "rest_day": is_non_workday,
        "after_rest_day": lag_by_days(is_non_workday, 1),
    }
    days = with_day_type(_with_risk_labels(scored_days, cutoff), holidays)
    label_cols = {name: F.col(name) for name in ("is_critical", "label")}
    return _build_examples(
        days, cutoff, _clip_features(features, MAX_DEVIATIONS), **label_cols
    )


def _with_risk_labels(scored_days: DataFrame, cutoff: str) -> DataFrame:
    """Add ``is_critical``, based on the published score, and the training ``label``.

    Published thresholds include later days, which would leak test data into training. Days before the cutoff are
    therefore labelled using thresholds computed from the training period only.
    """
    days = scored_days.withColumns(
        {"is_critical": is_critical(), "is_training": dated_before(cutoff)}
    )
    rescored = with_risk_score(with_thresholds(days, within=["is_training"]))
    return rescored.withColumn("label", is_critical().cast("double"))


def fit_risk_model(examples: DataFrame) -> LinearModel:
    """Fit a logistic regression, falling back to the smoothed base rate if the training set lacks either class."""
    train_df = examples.where("is_training")
    counts = compute_metrics(
        train_df,
        critical=F.count_if(F.col("label") == 1),
        calm=F.count_if(F.col("label") == 0),
    )
    if not all(counts.values()):
        return LinearModel(
            math.log((counts["critical"] + 1) / (counts["calm"] + 1)), {}
        )
    return LinearModel.fit(train_df, _feature_names(examples), "binomial", penalty=0.05)


def predict_risk(examples: DataFrame, model: LinearModel) -> DataFrame:
    probability = 1 / (1 + F.exp(-model.response()))
    return examples.where("is_test").select(
        *AREA_DAY_KEY, "is_critical", probability.alias("probability")
    )


def _load_or_fit_model(
    folder: Location, fit: Callable[[], LinearModel], reuse: bool
) -> LinearModel:
    if reuse:
        return LinearModel.load(folder)
    model = fit()
    model.save(folder)
    return model


@job
def load_forecast(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    cutoff: str = DEFAULT_CUTOFF,
    reuse_model: bool = False,
) -> DataFrame:
    """Forecast daily mean load from the cutoff onward, alongside a naive previous-day baseline.

    Observed weather is used as a proxy for a weather forecast. The model is saved to models/load_forecast;
    set reuse_model to score with the saved model instead of training.
    """
    lake = Lake(spark, source)
    examples = build_load_examples(lake.joined_days(), lake.table("holidays"), cutoff)
    model = _load_or_fit_model(
        resolve_output_folder(spark, output) / "models/load_forecast",
        lambda: fit_load_model(examples),
        reuse_model,
    )
    forecast = predict_load(examples, model)
    errors = {
        f"{kind}_mean_error_mwmed": F.avg(
            F.abs(F.col(f"{kind}_mwmed") - F.col("actual_mwmed"))
        )
        for kind in ("predicted", "naive")
    }
    log_stage_metrics(
        "load forecast", **compute_metrics(forecast, test_days=F.count("*"), **errors)
    )
    return forecast


@job
def critical_day_forecast(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    cutoff: str = DEFAULT_CUTOFF,
    reuse_model: bool = False,
) -> DataFrame:
    """Forecast the day-ahead probability of medium or high risk for each day from the cutoff onward.

    The model is saved to models/critical_day_forecast; set reuse_model to score with it instead of training.
    """
    lake = Lake(spark, source)
    examples = build_risk_examples(lake.scored_days(), lake.table("holidays"), cutoff)
    folder = resolve_output_folder(spark, output) / "models/critical_day_forecast"
    forecast = predict_risk(
        examples,
        _load_or_fit_model(folder, lambda: fit_risk_model(examples), reuse_model),
    )

    eval_df = forecast.withColumn("label", F.col("is_critical").cast("double"))
    metrics = compute_metrics(
        eval_df,
        test_days=F.count("*"),
        critical_days=F.count_if("is_critical"),
        brier_score=F.avg((F.col("probability") - F.col("label")) ** 2),
    )
    if 0 < metrics["critical_days"] < metrics["test_days"]:
        metrics["area_under_roc"] = BinaryClassificationEvaluator(
            rawPredictionCol="probability"
        ).evaluate(eval_df)
    log_stage_metrics("critical day forecast", **metrics)
    return forecast
