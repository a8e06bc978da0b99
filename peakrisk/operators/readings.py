"""Validation and deduplication of ingested readings to get the current version of each."""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peakrisk.functions.numbers import finite_or_null, is_finite
from peakrisk.functions.temporal import month_partition_columns
from peakrisk.operators.dedup import keep_latest
from peakrisk.rules import MISSING_VALUE_SENTINEL
from peakrisk.schemas import (
    LOAD_KEY,
    OPTIONAL_LOAD_FIELDS,
    REQUIRED_LOAD_COLUMNS,
    STATION_LOCATION_COLUMNS,
    WEATHER_KEY,
    WEATHER_MEASURES,
)


def is_valid_load() -> Column:
    """Check that a load record has an area, date, timestamp and finite load. Zero and negative loads are valid."""
    has_required_fields = reduce(
        and_, (F.col(name).isNotNull() for name in REQUIRED_LOAD_COLUMNS)
    )
    return has_required_fields & is_finite(F.col("carga_global_mwmed"))


def load_precedence() -> list[Column]:
    """Rank by ingestion time, then file, then record number. A null ingestion time (manual upload) ranks highest."""
    ingested_at = F.col("data_ingestao_utc")
    return [ingested_at.isNull(), ingested_at, F.col("source_file"), F.col("record_no")]


def deduplicate_load(readings: DataFrame) -> DataFrame:
    """Keep the valid record with the highest precedence for each area and timestamp, without merging fields."""
    return keep_latest(readings.where(is_valid_load()), LOAD_KEY, load_precedence())


def current_load(readings: DataFrame) -> DataFrame:
    """Deduplicate load records and replace NaN and infinite load components with null."""
    return _nullify_non_finite(
        deduplicate_load(readings), OPTIONAL_LOAD_FIELDS.values()
    )


def is_valid_weather() -> Column:
    """Check that an observation has a state, station and timestamp. Measures are optional."""
    return reduce(and_, (F.col(name).isNotNull() for name in ("uf", *WEATHER_KEY)))


def weather_precedence() -> list[Column]:
    return [F.col("source_file"), F.col("line_no")]


def deduplicate_weather(readings: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Keep the last valid record, by file and line number, for each station and timestamp, without merging fields.

    The ``within`` columns are added to the deduplication key.
    """
    return keep_latest(
        readings.where(is_valid_weather()),
        (*WEATHER_KEY, *within),
        weather_precedence(),
    )


def current_weather(readings: DataFrame) -> DataFrame:
    """Deduplicate weather records and replace NaN, infinite and sentinel values with null."""
    return _nullify_non_finite(
        _nullify_non_finite(deduplicate_weather(readings), STATION_LOCATION_COLUMNS),
        WEATHER_MEASURES,
        MISSING_VALUE_SENTINEL,
    )


def _nullify_non_finite(
    df: DataFrame, columns: Iterable[str], sentinel: float | None = None
) -> DataFrame:
    return df.withColumns(
        {
            name: finite_or_null(F.col(name), sentinel)
            for name in columns
            if name in df.columns
        }
    )


def with_load_calendar(load: DataFrame) -> DataFrame:
    """Add the Silver partition columns. They derive from the UTC timestamp, so a feed day can span two partitions."""
    return load.withColumns(month_partition_columns("referencia_utc"))


def with_weather_calendar(weather: DataFrame) -> DataFrame:
    """Add the UTC date, year and month of each observation."""
    return weather.withColumns(
        {
            "data_referencia": F.to_date("data_hora_utc"),
            **month_partition_columns("data_hora_utc"),
        }
    )


def ingested_before(cutoff: str) -> Column:
    """Check whether a load record was ingested before ``cutoff``. A null ingestion time counts as after the cutoff."""
    ingested_at = F.col("data_ingestao_utc")
    return ingested_at.isNotNull() & (ingested_at < F.lit(cutoff).cast("timestamp"))
