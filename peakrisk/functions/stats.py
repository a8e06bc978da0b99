"""Aggregates that return null, instead of NaN or an error, when a statistic is undefined."""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from peakrisk.functions.numbers import ceil_div

# A standard deviation below this fraction of the mean is treated as floating-point noise in a constant series.
_RELATIVE_TOLERANCE = 1e-13


def has_variance(variance: Column, mean: Column) -> Column:
    return F.sqrt(variance) > _RELATIVE_TOLERANCE * F.abs(mean)


def correlation_from_moments(
    covariance: Column,
    x_variance: Column,
    x_mean: Column,
    y_variance: Column,
    y_mean: Column,
) -> Column:
    """Compute the Pearson correlation from population moments. Return null if either variable is constant."""
    correlation = F.try_divide(covariance, F.sqrt(x_variance) * F.sqrt(y_variance))
    return F.when(
        has_variance(x_variance, x_mean) & has_variance(y_variance, y_mean),
        clamp(correlation, -1.0, 1.0),
    )


def pearson(x_col: str, y_col: str) -> Column:
    """Aggregate non-null pairs into a Pearson correlation; null for fewer than two pairs or a constant column."""
    x = F.when(F.col(y_col).isNotNull(), F.col(x_col))
    y = F.when(F.col(x_col).isNotNull(), F.col(y_col))
    return correlation_from_moments(
        F.covar_pop(x, y), F.var_pop(x), F.avg(x), F.var_pop(y), F.avg(y)
    )


def z_score(value: Column, measure: Column, window: WindowSpec) -> Column:
    """Return the z-score of ``value`` relative to ``measure`` over ``window``, or null if ``measure`` is constant."""
    mean = F.avg(measure).over(window)
    variance = F.var_pop(measure).over(window)
    return F.when(has_variance(variance, mean), (value - mean) / F.sqrt(variance))


def clamp(number: Column, low: float, high: float) -> Column:
    """Clamp ``number`` to ``[low, high]``. The input must not be null."""
    return F.least(F.greatest(number, F.lit(low)), F.lit(high))


def nearest_rank(count: Column, percent: Column | int) -> Column:
    """Return the 1-based rank of a percentile among ``count`` sorted values: ``ceil(percent * count / 100)``."""
    return ceil_div(count.cast("bigint") * percent, 100)


def percentile_of_sorted(values: Column, percent: Column | int) -> Column:
    """Return the nearest-rank percentile of a sorted array, or null if the array is empty."""
    return F.get(values, (nearest_rank(F.size(values), percent) - 1).cast("int"))
