"""Strict date and timestamp parsing, and calendar key helpers. The session time zone must be UTC."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from peakrisk.functions.text import WHITESPACE_PATTERN

MINUTE_MICROS = 60_000_000
HOUR_MICROS = 60 * MINUTE_MICROS

# Format of the ingestion timestamp in partition directory names.
INGESTION_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH-mm-ss'Z'"

# Spark's casts are lenient (they accept "2025-1" and "2025-01-02 noon"), so validate the format before casting.
_YEAR_PATTERN = "(?!0000)[0-9]{4}"
_DATE_PATTERN = _YEAR_PATTERN + "-[0-9]{2}-[0-9]{2}"
_HOUR_PATTERN = "(?:[01][0-9]|2[0-3])"
_MINUTE_SECOND_PATTERN = "[0-5][0-9]"


def parse_date(text: Column) -> Column:
    """Parse a date formatted exactly like ``2025-01-31``, or return null if invalid."""
    return F.when(text.rlike(rf"^{_DATE_PATTERN}\z"), text.try_cast("date"))


def parse_instant(text: Column) -> Column:
    """An instant such as ``2025-01-09T15:00:00.000Z``; the fraction and the zone or offset are optional."""
    pattern = rf"^{_DATE_PATTERN}T{_HOUR_PATTERN}:{_MINUTE_SECOND_PATTERN}:{_MINUTE_SECOND_PATTERN}(?:\.[0-9]+)?(?:Z|[+-]{_HOUR_PATTERN}:{_MINUTE_SECOND_PATTERN})?\z"
    return F.when(text.rlike(pattern), text.try_cast("timestamp"))


def parse_ingestion_timestamp(text: Column) -> Column:
    """Parse an ingestion timestamp formatted exactly like ``2025-02-02T06-40-00Z``, or return null if invalid."""
    pattern = rf"^{_DATE_PATTERN}T{_HOUR_PATTERN}-{_MINUTE_SECOND_PATTERN}-{_MINUTE_SECOND_PATTERN}Z\z"
    return F.when(
        text.rlike(pattern), F.try_to_timestamp(text, F.lit(INGESTION_TIMESTAMP_FORMAT))
    )


def format_ingestion_timestamp(timestamp: Column) -> Column:
    return F.date_format(timestamp, INGESTION_TIMESTAMP_FORMAT)


def parse_date_and_hour(date_col: Column, hour_col: Column) -> Column:
    """Build a timestamp from a date field (``2025/01/31`` or ``2025-01-31``) and an hour field (``0130 UTC``).

    The first four consecutive digits of the hour field are read as ``HHmm``. Return null if either field is invalid.
    """
    date_text = F.regexp_extract(
        date_col,
        rf"^{WHITESPACE_PATTERN}*({_YEAR_PATTERN}([-/])[0-9]{{2}}\2[0-9]{{2}}){WHITESPACE_PATTERN}*\z",
        1,
    )
    time_digits = F.regexp_substr(hour_col, F.lit("[0-9]{4}"))
    date_part = F.replace(F.nullif(date_text, F.lit("")), F.lit("/"), F.lit("-"))
    return F.concat(
        date_part, F.lit(" "), F.overlay(time_digits, F.lit(":"), 3, 0)
    ).try_cast("timestamp")


def month_partition_columns(date_col: Column | str) -> dict[str, Column]:
    """Return the ``ano`` (year) and ``mes`` (month) of a date or timestamp as zero-padded strings."""
    return {
        "ano": F.date_format(date_col, "yyyy"),
        "mes": F.date_format(date_col, "MM"),
    }


def to_epoch_hour(timestamp: Column | str) -> Column:
    """Convert ``timestamp`` to hours since the Unix epoch, rounding down."""
    micros = F.unix_micros(timestamp)
    return F.call_function(
        "div", micros - F.pmod(micros, F.lit(HOUR_MICROS)), F.lit(HOUR_MICROS)
    )


def from_epoch_hour(epoch_hour: Column) -> Column:
    """Convert a :func:`to_epoch_hour` value to the timestamp at the start of that hour."""
    return F.timestamp_micros(epoch_hour * HOUR_MICROS)


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)
