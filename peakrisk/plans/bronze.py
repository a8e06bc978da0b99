"""Bronze layer: fetch both feeds and land the raw data in one timestamped folder per ingestion."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from peakrisk.errors import DataQualityError
from peakrisk.functions.documents import json_array_size
from peakrisk.functions.paths import extract_partition_value
from peakrisk.functions.temporal import format_ingestion_timestamp
from peakrisk.jobs import job, log_stage_metrics, report_rejected_rows
from peakrisk.lake import Lake
from peakrisk.operators.calendar import (
    WINDOW_KEY,
    find_invalid_requests,
    split_requests_by_month,
)
from peakrisk.operators.checks import count_labels, compute_metrics
from peakrisk.operators.joins import salted_join
from peakrisk.schemas import LOAD_FOLDER, REQUIRED_LOAD_COLUMNS, REQUIRED_LOAD_FIELDS
from peakrisk.sources.archives import unpack_archives
from peakrisk.sources.landing import land_files
from peakrisk.sources.load_json import LOAD_FILE_NAME, explode_records, is_record
from peakrisk.sources.load_service import (
    FAILED_STATUSES,
    LoadService,
    http_service,
    recorded_service,
    successful_body,
    window_status,
)
from peakrisk.storage import Location, materialize, resolve_output_folder


def plan_windows(requests_df: DataFrame, root: Location) -> DataFrame:
    """Split valid requests into monthly windows and report invalid ones with their rejection reasons."""
    report_rejected_rows("invalid_requests", find_invalid_requests(requests_df), root)
    return split_requests_by_month(requests_df)


def _report_failed_windows(results_df: DataFrame, root: Location) -> int:
    failed_df = results_df.where(F.col("status").isin(*FAILED_STATUSES))
    return report_rejected_rows(
        "failed_windows", failed_df.select(*WINDOW_KEY, "status"), root
    )


def fetch_responses(windows_df: DataFrame, service: LoadService) -> DataFrame:
    """Fetch each distinct window once and materialize the responses so later steps do not call the service again."""
    responses_df = service(windows_df.select(*WINDOW_KEY).distinct())
    counted_df = responses_df.withColumn(
        "record_count", json_array_size(successful_body()).cast("bigint")
    )
    status = window_status(F.col("record_count"))
    return materialize(
        counted_df.select(*WINDOW_KEY, status.alias("status"), "record_count", "body")
    )


def _ingestion_folder(area: Column) -> Column:
    bounds = (F.col(name).cast("string") for name in ("window_start", "window_end"))
    template = "area=%s/dat_inicio=%s/dat_fim=%s/ingestion_timestamp=%s"
    return F.format_string(
        template, area, *bounds, format_ingestion_timestamp(F.col("requested_at"))
    )


def ingest_load(
    windows_df: DataFrame, service: LoadService, root: Location, strict: bool = False
) -> DataFrame:
    """Land every non-empty response unchanged and return the status of each request's windows.

    A failed window does not block the others. In strict mode it raises, but only after successful windows have landed.
    """
    responses_df = fetch_responses(windows_df, service)
    is_landed = F.col("status") == "landed"
    # The area is user input, so escape slashes to avoid creating extra subfolders.
    escaped_folder = _ingestion_folder(F.replace("area", F.lit("/"), F.lit("%2F")))
    targets_df = windows_df.select(
        *WINDOW_KEY,
        F.concat(escaped_folder, F.lit(f"/{LOAD_FILE_NAME}")).alias("file_path"),
    )
    # Hot windows land once per request. Salting sends the response body once to each task that writes those files.
    files_df = salted_join(
        targets_df.distinct(), responses_df.where(is_landed), WINDOW_KEY, "file_path"
    )
    contents_df = files_df.select(
        "file_path", F.col("body").cast("binary").alias("content"), "record_count"
    )
    metrics = compute_metrics(
        land_files(contents_df, root / LOAD_FOLDER),
        files_landed=F.count("*"),
        files_new=F.count_if("is_new"),
        records_landed=F.zeroifnull(F.sum("record_count")),
    )
    failure_count = _report_failed_windows(responses_df, root)
    log_stage_metrics("load ingestion", **metrics, windows_failed=failure_count)
    if strict and failure_count:
        raise DataQualityError(
            f"The service failed for {failure_count} of the windows."
        )
    folder = F.when(is_landed, _ingestion_folder(F.col("area")))
    results_df = windows_df.join(responses_df, list(WINDOW_KEY))
    return results_df.select(
        "request_id", *WINDOW_KEY, "status", "record_count", folder.alias("folder")
    )


def ingest_weather(archives_df: DataFrame, root: Location) -> DataFrame:
    """Land and extract the archives, log counts by status and of renamed files, and return the manifest."""
    manifest_df = unpack_archives(archives_df, root)
    is_renamed = ~F.col("extracted_path").endswith(
        F.concat(F.lit("extracted/"), "member_path")
    )
    status_counts = count_labels("status", ("extracted", "unreadable", "empty"))
    log_stage_metrics(
        "weather ingestion",
        **compute_metrics(manifest_df, **status_counts, renamed=F.count_if(is_renamed)),
    )
    return manifest_df


def create_load_service(lake: Lake, service_url: str | None) -> LoadService:
    return (
        http_service(service_url)
        if service_url
        else recorded_service(lake.table("load_responses"))
    )


def _build_single_request(
    spark: SparkSession,
    area: str | None,
    start: str | None,
    end: str | None,
    requested_at: str | None,
) -> DataFrame:
    request_fields = {"area": area, "dat_inicio": start, "dat_fim": end}
    request_df = spark.range(1, 2).select(
        F.col("id").alias("request_id"),
        *(
            F.lit(value).cast("string").alias(name)
            for name, value in request_fields.items()
        ),
        F.lit(requested_at or datetime.now(UTC).isoformat())
        .cast("timestamp")
        .alias("requested_at"),
    )
    if invalid_request := find_invalid_requests(request_df).first():
        raise DataQualityError(f"The request is invalid: {invalid_request.reason}.")
    return request_df


@job
def month_windows(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Split the requested date ranges into the calendar-month windows used to query the service."""
    return plan_windows(
        Lake(spark, source).table("load_requests"), resolve_output_folder(spark, output)
    ).drop("requested_at")


@job
def invalid_requests(spark: SparkSession, source: str) -> DataFrame:
    """List invalid load requests with their rejection reasons so they can be corrected."""
    return find_invalid_requests(Lake(spark, source).table("load_requests"))


@job
def load_bronze_ingest(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    service_url: str | None = None,
    area: str | None = None,
    start: str | None = None,
    end: str | None = None,
    requested_at: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Fetch the requested load data by month and land the raw responses in timestamped folders.

    Requests come from the load_requests table, unless area, start and end define a single request. Its timestamp
    defaults to the current time; pass the same requested_at again to resume it. Responses are fetched from service_url
    if set, and otherwise replayed from the load_responses table.
    """
    lake = Lake(spark, source)
    root = resolve_output_folder(spark, output)
    is_single_request = any((area, start, end))
    requests_df = (
        _build_single_request(spark, area, start, end, requested_at)
        if is_single_request
        else lake.table("load_requests")
    )
    return ingest_load(
        plan_windows(requests_df, root),
        create_load_service(lake, service_url),
        root,
        strict,
    )


@job
def load_service_scan(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    service_url: str | None = None,
) -> DataFrame:
    """Read the requested load records directly from the service without landing them."""
    lake = Lake(spark, source)
    windows_df = (
        split_requests_by_month(lake.table("load_requests"))
        .select(*WINDOW_KEY)
        .distinct()
    )
    responses_df = create_load_service(lake, service_url)(windows_df)
    records_df = explode_records(
        responses_df,
        successful_body(),
        [*WINDOW_KEY, "answered", "http_status"],
        REQUIRED_LOAD_FIELDS,
    )
    status = window_status(F.col("record_count")).alias("status")
    fetched_df = materialize(
        records_df.select(*WINDOW_KEY, "record_no", *REQUIRED_LOAD_COLUMNS, status)
    )
    _report_failed_windows(fetched_df, resolve_output_folder(spark, output))
    return fetched_df.where(is_record()).drop("status")


@job
def weather_bronze_ingest(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    year: str | None = None,
) -> DataFrame:
    """Land the yearly weather archives, extract their files alongside them and return the manifest."""
    archives_df = Lake(spark, source).weather_archives()
    if year:
        archives_df = archives_df.where(
            extract_partition_value(F.col("file_path"), "ano") == str(year)
        )
    return ingest_weather(archives_df, resolve_output_folder(spark, output))
