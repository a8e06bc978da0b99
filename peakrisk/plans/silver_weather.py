"""Silver weather: parse and validate station files into one typed observation per station and timestamp."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from peakrisk.errors import MissingInputError
from peakrisk.functions.paths import extract_snapshot_timestamp, snapshot_year
from peakrisk.jobs import job, log_stage_metrics
from peakrisk.lake import Lake
from peakrisk.operators.checks import alias_columns, compute_metrics
from peakrisk.operators.readings import (
    current_weather,
    is_valid_weather,
    deduplicate_weather,
    with_weather_calendar,
)
from peakrisk.rules import StationRules
from peakrisk.schemas import MONTH_KEY, SILVER_WEATHER, WEATHER_KEY
from peakrisk.sources.lineage import bringing_up_to_date
from peakrisk.sources.snapshots import get_latest_snapshot_files
from peakrisk.sources.station_csv import (
    is_line,
    parse_station_files,
    read_headers,
    read_lines,
    read_preambles,
)
from peakrisk.sources.tables import Table
from peakrisk.storage import Location, materialize, resolve_output_folder, save

FILE_REPORT_FOLDER = f"reports/{SILVER_WEATHER.name}"


def _profile_aggregates() -> dict[str, Column]:
    return {
        "row_count": F.count("*"),
        "station_count": F.count_distinct("codigo_estacao"),
        "first_utc": F.min("data_hora_utc"),
        "last_utc": F.max("data_hora_utc"),
    }


def _summarize_files(parsed_df: DataFrame) -> DataFrame:
    """Return each file's status or skip reason, station, time range, and read and rejected row counts."""
    valid_timestamp = F.when(is_valid_weather(), F.col("data_hora_utc"))
    summary_df = parsed_df.groupBy(
        F.col("source_file").alias("file_path"), "file_status", "codigo_estacao"
    ).agg(
        F.count("line_no").alias("rows_read"),
        F.count_if(is_line() & ~is_valid_weather()).alias("rows_rejected"),
        F.min(valid_timestamp).alias("first_utc"),
        F.max(valid_timestamp).alias("last_utc"),
    )
    status = (
        F.when(F.col("file_status") != "readable", F.col("file_status"))
        .when(F.col("rows_rejected") == F.col("rows_read"), "no_valid_rows")
        .otherwise("processed")
    )
    return summary_df.withColumn("file_status", status).withColumnRenamed(
        "file_status", "status"
    )


def is_from_archive_years(years: Sequence[str]) -> Column:
    """Return a predicate matching rows sourced from the archives for ``years``."""
    return snapshot_year(F.col("source_file")).isin(list(years))


def replace_years(table: Table, updates_df: DataFrame, years: Sequence[str]) -> None:
    """Replace the Silver rows from the archives for ``years`` with ``updates_df`` (one row per station and timestamp).

    Rows from other years' archives are retained and deduplicated against the new rows, as in a full rebuild. Only a
    full rebuild can restore a row that was previously superseded by one from another year's archive.
    """
    if not table.location.exists():
        table.overwrite(updates_df)
        return
    updates_df = materialize(updates_df.select(*SILVER_WEATHER.columns))
    key_columns = list(WEATHER_KEY)
    other_years_df = (
        table.recover()
        .partitions_of(updates_df, MONTH_KEY)
        .where(~is_from_archive_years(years))
    )
    conflicts_df = materialize(
        other_years_df.join(updates_df, key_columns, "left_semi")
    )
    if not conflicts_df.isEmpty():
        updates_df = materialize(
            deduplicate_weather(updates_df.unionByName(conflicts_df))
        )
    affected_df = (
        table.read()
        .where(is_from_archive_years(years))
        .unionByName(conflicts_df)
        .unionByName(updates_df)
    )
    table.replace(
        materialize(affected_df.select(*SILVER_WEATHER.partition_by, *key_columns)),
        updates_df,
    )


def build_silver_weather(
    files_df: DataFrame, rules: StationRules, root: Location, year: str | None = None
) -> Table:
    """Overwrite the Silver table, or one archive year of it, from station files and write a per-file report."""
    parsed_df = materialize(parse_station_files(files_df, rules))
    report_location = root / FILE_REPORT_FOLDER
    metrics = compute_metrics(
        save(_summarize_files(parsed_df), report_location),
        files_found=F.count("*"),
        files_skipped=F.count_if(F.col("status") != "processed"),
        lines_dropped=F.sum("rows_rejected"),
        rows_before_dedup=F.sum(F.col("rows_read") - F.col("rows_rejected")),
        # Deduplication preserves every station and timestamp, so the file report gives these without a table scan.
        station_count=F.count_distinct(
            F.when(F.col("status") == "processed", F.col("codigo_estacao"))
        ),
        first_utc=F.min("first_utc"),
        last_utc=F.max("last_utc"),
    )
    if not metrics["rows_before_dedup"]:
        raise MissingInputError(
            f"No station file has a valid line; see {report_location}."
        )
    table = Table(root, SILVER_WEATHER)
    deduplicated_df = with_weather_calendar(deduplicate_weather(parsed_df))
    if year:
        replace_years(table, deduplicated_df, [str(year)])
        metrics |= compute_metrics(table.read(), **_profile_aggregates())
    else:
        metrics["row_count"] = table.overwrite(deduplicated_df).rows_written
    log_stage_metrics("silver weather", **metrics)
    return table


def audit_station_files(files_df: DataFrame, rules: StationRules) -> DataFrame:
    """Return each file's status and its read, rejected, superseded and kept row counts."""
    required_columns = ["source_file", "file_status", "line_no", "uf", *WEATHER_KEY]
    parsed_df = materialize(
        parse_station_files(files_df, rules).select(*required_columns)
    )
    dedup_counts_df = (
        deduplicate_weather(parsed_df)
        .groupBy(F.col("source_file").alias("file_path"))
        .agg(F.count("*").alias("rows_kept"))
    )
    audit_df = (
        _summarize_files(parsed_df)
        .join(dedup_counts_df, "file_path", "left")
        .fillna({"rows_kept": 0})
    )
    superseded_count = F.col("rows_read") - F.col("rows_rejected") - F.col("rows_kept")
    return audit_df.select(
        "file_path",
        "status",
        "rows_read",
        "rows_rejected",
        superseded_count.alias("rows_superseded"),
        "rows_kept",
    )


@job
def latest_snapshot_files(
    spark: SparkSession, source: str, *, year: str | None = None
) -> DataFrame:
    """List the CSV files in each year's latest extracted archive; the Silver build reads only these."""
    path = F.col("file_path")
    return get_latest_snapshot_files(
        Lake(spark, source).station_files(), year, required=False
    ).select(
        path,
        snapshot_year(path).alias("ano"),
        extract_snapshot_timestamp(path).alias("ingestion_stamp"),
        "size_bytes",
    )


@job
def station_preambles(spark: SparkSession, source: str) -> DataFrame:
    """Parse station metadata from the first eight lines of each file and map the state to its grid area."""
    lake = Lake(spark, source)
    return read_preambles(lake.station_files(), lake.state_areas())


@job
def header_mapping(spark: SparkSession, source: str) -> DataFrame:
    """Show each station file's header-to-column mapping, and which columns are empty or superseded by another."""
    lake = Lake(spark, source)
    return read_headers(lake.station_files(), lake.header_rules())


@job
def station_csv_scan(spark: SparkSession, source: str) -> DataFrame:
    """Read station files of any layout and snapshot into one typed DataFrame, before validation."""
    lake = Lake(spark, source)
    return read_lines(lake.station_files(), lake.header_rules())


@job
def weather_file_audit(
    spark: SparkSession, source: str, *, year: str | None = None
) -> DataFrame:
    """Reconcile row counts for each file in the latest snapshots, or report why the file was skipped."""
    lake = Lake(spark, source)
    return audit_station_files(
        get_latest_snapshot_files(lake.station_files(), year, required=False),
        lake.station_rules(),
    )


@job
def weather_current(spark: SparkSession, source: str) -> DataFrame:
    """Deduplicate cleaned observations by station and timestamp, keeping the row from the last file."""
    return current_weather(Lake(spark, source).weather_readings())


@job
def weather_silver(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    year: str | None = None,
) -> DataFrame:
    """Rebuild the Silver weather table from each year's latest snapshot, or replace a single archive year."""
    lake = Lake(spark, source)
    root = resolve_output_folder(spark, output)
    with bringing_up_to_date(root, SILVER_WEATHER):
        files_df = get_latest_snapshot_files(lake.station_files(), year)
        return (
            build_silver_weather(files_df, lake.station_rules(), root, year)
            .read()
            .drop("line_no")
        )


@job
def silver_profile(spark: SparkSession, source: str) -> DataFrame:
    """Summarise the cleaned weather data in one row: observation count, station count and time range."""
    return Lake(spark, source).weather().agg(*alias_columns(_profile_aggregates()))
