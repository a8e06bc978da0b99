"""Select weather snapshots. Each ingestion of a year's archive is a full snapshot that supersedes earlier ones."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peakrisk.errors import MissingInputError
from peakrisk.functions.paths import is_csv, extract_snapshot_timestamp, snapshot_year
from peakrisk.functions.text import look_up
from peakrisk.operators.dedup import top_per_key

Snapshots = Mapping[str, str]


def find_recent_snapshots(
    files: DataFrame, generations: int, year: str | None = None, required: bool = True
) -> list[Snapshots]:
    """Return one mapping of year to snapshot timestamp per generation, latest first.

    Only paths are read, and years have four digits, so at most 10,000 timestamps per generation are collected. If
    ``year`` or ``required`` is set, raise ``MissingInputError`` when there is no snapshot or no CSV file in the latest.
    """
    path = F.col("file_path")
    snapshots = (
        files.groupBy(
            snapshot_year(path).alias("year"),
            extract_snapshot_timestamp(path).alias("stamp"),
        )
        .agg(F.bool_or(is_csv(path)).alias("has_csv"))
        .where(F.col("year") == str(year) if year else F.col("year") != "")
    )
    recent = top_per_key(snapshots, ["year"], [F.desc("stamp")], generations).collect()
    if (required or year) and not any(
        row.has_csv for row in recent if row.rank_no == 1
    ):
        missing_input = (
            "CSV file in the newest weather snapshot"
            if recent
            else "unpacked weather snapshot"
        )
        raise MissingInputError(f"There is no {missing_input} of {year or 'any year'}.")
    return [
        {row.year: row.stamp for row in recent if row.rank_no == rank}
        for rank in range(1, generations + 1)
    ]


def filter_snapshot_files(files: DataFrame, *snapshots: Snapshots) -> DataFrame:
    """Return the CSV files of the given snapshots. The filter uses only paths, so other files need not be opened."""
    path = F.col("file_path")
    timestamps = [look_up(snapshot_year(path), generation) for generation in snapshots]
    return files.where(
        is_csv(path) & extract_snapshot_timestamp(path).isin(*timestamps)
    )


def get_latest_snapshot_files(
    files: DataFrame, year: str | None = None, required: bool = True
) -> DataFrame:
    """Return the CSV files of each year's latest snapshot."""
    return filter_snapshot_files(
        files, *find_recent_snapshots(files, 1, year, required)
    )
