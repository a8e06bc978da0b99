"""Holidays, day types, and the calendar-month windows used to fetch load data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peakrisk.functions.temporal import parse_date
from peakrisk.schemas import AREA_DAY_KEY

WINDOW_KEY = ("area", "window_start", "window_end")


def with_day_type(df: DataFrame, holidays: DataFrame) -> DataFrame:
    """Add ``day_type`` (holiday, weekend or workday) to a DataFrame with area and date columns.

    A holiday with a null area applies to all areas. Holiday dates are deduplicated so the joins do not fan out.
    """
    holiday_dates = holidays.select(
        "area_carga", F.col("holiday_date").alias("data_referencia")
    ).distinct()
    national = holiday_dates.where(F.col("area_carga").isNull()).select(
        "data_referencia", F.lit(True).alias("_national")
    )
    regional = holiday_dates.withColumn("_regional", F.lit(True))
    day_type = (
        F.when(F.col("_national") | F.col("_regional"), "holiday")
        .when(F.weekday("data_referencia") >= 5, "weekend")
        .otherwise("workday")
    )
    joined = df.join(national, "data_referencia", "left").join(
        regional, list(AREA_DAY_KEY), "left"
    )
    return joined.select(*df.columns, day_type.alias("day_type"))


def month_starts(start: Column, end: Column) -> Column:
    """Return the first day of every month from the month of ``start`` through the month of ``end``."""
    return F.sequence(
        F.trunc(start, "month"), F.trunc(end, "month"), F.expr("INTERVAL 1 MONTH")
    )


def _request_rejection_reason() -> Column:
    start = parse_date(F.col("dat_inicio"))
    end = parse_date(F.col("dat_fim"))
    return (
        F.when(F.col("area").isNull(), "no_area")
        .when(start.isNull(), "bad_start_date")
        .when(end.isNull(), "bad_end_date")
        .when(start > end, "start_after_end")
    )


def find_invalid_requests(requests: DataFrame) -> DataFrame:
    """Return the invalid requests, with the first failed validation check in ``reason``."""
    return requests.withColumn("reason", _request_rejection_reason()).where(
        F.col("reason").isNotNull()
    )


def split_requests_by_month(requests: DataFrame) -> DataFrame:
    """Split each valid request into one row per calendar month, clipped to its date range, and uppercase the area."""
    date_ranges = requests.where(_request_rejection_reason().isNull()).withColumns(
        {
            "area": F.upper("area"),
            "first": parse_date(F.col("dat_inicio")),
            "last": parse_date(F.col("dat_fim")),
        }
    )
    return date_ranges.withColumn(
        "month", F.explode(month_starts(F.col("first"), F.col("last")))
    ).select(
        "request_id",
        "area",
        F.greatest("month", "first").alias("window_start"),
        F.least(F.last_day("month"), "last").alias("window_end"),
        "requested_at",
    )
