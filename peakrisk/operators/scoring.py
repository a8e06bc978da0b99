"""The 0-100 peak-demand risk score: thresholds, flags, points and levels."""

from collections.abc import Sequence
from math import prod

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peakrisk.functions.stats import percentile_of_sorted
from peakrisk.operators.daily import calendar_day_window
from peakrisk.rules import FLAG_TOLERANCE, DEFAULT_RISK_RULES, RISK_LEVELS, RiskRules
from peakrisk.schemas import AREA_DAY_KEY, MONTH_KEY, scored_day_columns


def exact_percentile(measure: str, percent: int) -> Column:
    """Return an exact nearest-rank percentile aggregate. Intended for daily rows (at most 366 per area per year)."""
    # Subtract an epsilon so floating-point error (e.g. 0.07 * 100) cannot push the rank above the intended integer.
    return F.expr(
        f"percentile_disc({percent / 100 - 1e-12}D) WITHIN GROUP (ORDER BY {measure})"
    )


def with_thresholds(
    days: DataFrame, rules: RiskRules = DEFAULT_RISK_RULES, within: Sequence[str] = ()
) -> DataFrame:
    """Add each signal's percentile threshold over all days, including later ones, per area and ``within`` columns."""
    area_window = Window.partitionBy("area_carga", *within)
    return days.withColumns(
        {
            s.threshold: exact_percentile(s.measure, s.percent).over(area_window)
            for s in rules.signals
        }
    )


def with_trailing_thresholds(
    days: DataFrame, history_days: int, rules: RiskRules = DEFAULT_RISK_RULES
) -> DataFrame:
    """Add each signal's percentile threshold over the preceding ``history_days``, and the number of days with data."""
    trailing_window = calendar_day_window(-history_days, -1)
    sorted_history = {
        s.threshold: F.sort_array(F.collect_list(s.measure).over(trailing_window))
        for s in rules.signals
    }
    return days.withColumns(
        {
            "history_days": F.count("*").over(trailing_window).cast("int"),
            **sorted_history,
        }
    ).withColumns(
        {
            s.threshold: percentile_of_sorted(F.col(s.threshold), s.percent)
            for s in rules.signals
        }
    )


def threshold_flag(value: Column, threshold: Column) -> Column:
    """Return 1 if the value reaches the threshold, or 0 if it does not or either is null."""
    return F.when(value >= threshold - FLAG_TOLERANCE, 1).otherwise(0)


def risk_score(rules: RiskRules = DEFAULT_RISK_RULES) -> Column:
    """Sum the points for the flags that are set, adding the bonus if all bonus flags are set."""
    bonus = prod(map(F.col, rules.bonus_flags)) * rules.bonus_points
    return sum(F.col(signal.flag) * signal.points for signal in rules.signals) + bonus


def risk_level(score: Column, rules: RiskRules = DEFAULT_RISK_RULES) -> Column:
    return F.coalesce(
        *(
            F.when(score >= min_score, level)
            for level, min_score in reversed(rules.levels.items())
        )
    )


def with_risk_score(
    days: DataFrame, rules: RiskRules = DEFAULT_RISK_RULES
) -> DataFrame:
    """Add flags, ``risk_score`` and ``nivel_risco`` to daily rows that already have threshold columns."""
    flags = {
        s.flag: threshold_flag(F.col(s.measure), F.col(s.threshold))
        for s in rules.signals
    }
    scored = days.withColumns(flags).withColumn("risk_score", risk_score(rules))
    return scored.withColumn("nivel_risco", risk_level(F.col("risk_score"), rules))


def score_days(
    joined_days: DataFrame, rules: RiskRules = DEFAULT_RISK_RULES
) -> DataFrame:
    """Score each day against its area's full history, in one pass and one shuffle of the daily rows."""
    scored = with_risk_score(with_thresholds(joined_days, rules), rules)
    return scored.select(*AREA_DAY_KEY, *scored_day_columns(rules.signals), *MONTH_KEY)


def count_high_risk_days() -> Column:
    """Return an aggregate that counts days at the highest risk level."""
    return F.count_if(F.col("nivel_risco") == "ALTO").alias("dias_risco_alto")


def is_critical() -> Column:
    """Check whether a day has medium or high risk."""
    return F.col("risk_score") >= RISK_LEVELS["MEDIO"]


def severity_sort_key() -> list[Column]:
    """Return an ascending sort key: highest score first, then highest peak load, with area and date as tiebreakers."""
    return [
        -F.col("risk_score"),
        -F.col("carga_maxima_mwmed"),
        F.col("area_carga"),
        F.col("data_referencia"),
    ]
