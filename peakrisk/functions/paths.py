"""Extract metadata from the paths of landed files."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from peakrisk.functions.temporal import parse_ingestion_timestamp

_SNAPSHOT_PATTERN = r"(?:^|/)ano=([0-9]{4})/ingestion_timestamp=([^/]*)/extracted/"


def file_name(path: Column) -> Column:
    return F.substring_index(path, "/", -1)


def is_csv(path: Column) -> Column:
    return path.endswith(".CSV") | path.endswith(".csv")


def extract_partition_value(path: Column, key: str) -> Column:
    """Return the value of the first ``key=value`` path segment, or an empty string if there is none."""
    return F.regexp_extract(path, f"(?:^|/){key}=([^/]*)", 1)


def ingestion_time(path: Column) -> Column:
    """Return the ingestion timestamp from the path, or null if it is missing or malformed."""
    return parse_ingestion_timestamp(
        extract_partition_value(path, "ingestion_timestamp")
    )


def snapshot_year(path: Column) -> Column:
    """Return the year of the archive the file was extracted from, or an empty string if it is not in a snapshot."""
    return F.regexp_extract(path, _SNAPSHOT_PATTERN, 1)


def extract_snapshot_timestamp(path: Column) -> Column:
    """Return the ingestion timestamp of the file's snapshot as a string."""
    return F.regexp_extract(path, _SNAPSHOT_PATTERN, 2)
