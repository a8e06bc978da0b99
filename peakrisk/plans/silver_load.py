"""Silver load: parse and validate landed JSON into one typed record per area and timestamp."""

from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from peakrisk.errors import DataQualityError, MissingInputError
from peakrisk.jobs import job, log, log_stage_metrics, report_rejected_rows
from peakrisk.lake import Lake
from peakrisk.operators.checks import alias_columns, compute_metrics, write_with_metrics
from peakrisk.operators.readings import (
    current_load,
    is_valid_load,
    deduplicate_load,
    with_load_calendar,
)
from peakrisk.schemas import (
    LOAD_FIELDS,
    OPTIONAL_LOAD_FIELDS,
    REQUIRED_LOAD_COLUMNS,
    REQUIRED_LOAD_FIELDS,
    SILVER_LOAD,
)
from peakrisk.sources.lineage import bringing_up_to_date
from peakrisk.sources.load_json import (
    LOAD_FILE_NAME,
    is_record,
    select_load_records,
    is_first_row_of_load_file,
    parse_load_files,
    parse_raw_objects,
)
from peakrisk.sources.tables import Table
from peakrisk.storage import Location, materialize, resolve_output_folder, save

QUARANTINE_FOLDER = f"quarantine/{SILVER_LOAD.name}"

# Maps each null check's name, as used in audits and quarantine reasons, to its required column.
NULL_CHECK_COLUMNS = dict(
    zip(("null_area", "null_date", "null_instant", "null_load"), REQUIRED_LOAD_COLUMNS)
)


def get_quarantine_records(parsed_df: DataFrame) -> DataFrame:
    """Return rejected records and one row per file without a JSON array, each with a rejection ``reason``."""
    failed_checks = F.concat_ws(
        ",",
        *(
            F.when(F.col(column).isNull(), check)
            for check, column in NULL_CHECK_COLUMNS.items()
        ),
    )
    rejected_df = parsed_df.where(
        (F.col("file_status") == "not_list") | (is_record() & ~is_valid_load())
    )
    return rejected_df.withColumn(
        "reason", F.when(is_record(), failed_checks).otherwise("not_list")
    ).drop("file_status")


def _file_counts() -> dict[str, Column]:
    status = F.col("file_status")
    return {
        "files_found": F.count_if(is_first_row_of_load_file() & (status != "ignored")),
        "files_not_list": F.count_if(status == "not_list"),
    }


def _row_counts() -> dict[str, Column]:
    return {
        "rows_read": F.count("record_no"),
        **{
            check: F.count_if(is_record() & F.col(column).isNull())
            for check, column in NULL_CHECK_COLUMNS.items()
        },
        "rows_rejected": F.count_if(is_record() & ~is_valid_load()),
    }


def _require_files(metrics: dict[str, Any]) -> None:
    if not metrics["files_found"]:
        raise MissingInputError(f"There is no landed load file named {LOAD_FILE_NAME}.")


def validate_schema(profile_df: DataFrame, enforce: bool = True) -> None:
    """Warn about known fields absent from all records, and raise for required ones if ``enforce`` is set."""
    absent_df = profile_df.where(
        (F.col("field_role") != "extra") & (F.col("records_present") == 0)
    )
    absent_fields = compute_metrics(
        absent_df, names=F.sort_array(F.collect_list("field_name"))
    )["names"]
    if absent_fields:
        log.warning("No load record has the fields %s.", ", ".join(absent_fields))
    missing_required = [
        field for field in REQUIRED_LOAD_FIELDS if field in absent_fields
    ]
    if enforce and missing_required:
        raise DataQualityError(
            f"No load record has the required fields {', '.join(missing_required)}."
        )


def validate_no_rejects(metrics: dict[str, Any]) -> None:
    """Raise if any record or file was rejected, reporting the count for each failed check."""
    failure_counts = {
        name: metrics[name]
        for name in (*NULL_CHECK_COLUMNS, "files_not_list")
        if metrics.get(name)
    }
    if failure_counts:
        raise DataQualityError(f"The load feed has rejected input: {failure_counts}.")


def build_silver_load(
    files_df: DataFrame, root: Location, strict: bool = False
) -> Table:
    """Validate the files, quarantine rejected input and overwrite the Silver table. Files are parsed only once."""
    parsed_df, metrics = write_with_metrics(
        materialize, parse_load_files(files_df), **_file_counts(), **_row_counts()
    )
    _require_files(metrics)
    if not metrics["rows_read"]:
        raise MissingInputError("The landed load files hold no record.")
    # A field absent from all records yields an all-null column, so only profile the raw records in that case.
    if any(metrics[check] == metrics["rows_read"] for check in NULL_CHECK_COLUMNS):
        validate_schema(profile_fields(files_df))
    if strict:
        validate_no_rejects(metrics)

    save(get_quarantine_records(parsed_df), root / QUARANTINE_FOLDER)
    table = Table(root, SILVER_LOAD).overwrite(
        with_load_calendar(current_load(select_load_records(parsed_df)))
    )
    valid_row_count = metrics["rows_read"] - metrics["rows_rejected"]
    log_stage_metrics(
        "silver load",
        **metrics,
        rows_before_dedup=valid_row_count,
        rows_after_dedup=table.rows_written,
    )
    return table


def audit_load_files(files_df: DataFrame) -> DataFrame:
    """Return each file's status, null counts for required columns, and rejected, superseded and kept record counts."""
    parsed_df = materialize(parse_load_files(files_df, REQUIRED_LOAD_FIELDS))
    read_counts_df = parsed_df.groupBy("source_file", "file_status").agg(
        *alias_columns(_row_counts())
    )
    dedup_counts_df = (
        deduplicate_load(parsed_df)
        .groupBy("source_file")
        .agg(F.count("*").alias("rows_kept"))
    )
    return (
        read_counts_df.join(dedup_counts_df, "source_file", "left")
        .fillna({"rows_kept": 0})
        .select(
            F.col("source_file").alias("file_path"),
            F.col("file_status").alias("status"),
            *_row_counts(),
            (F.col("rows_read") - F.col("rows_rejected") - F.col("rows_kept")).alias(
                "rows_superseded"
            ),
            "rows_kept",
        )
    )


def profile_fields(files_df: DataFrame) -> DataFrame:
    """Count, per known or extra field, the files that have it and the records where it is present, JSON null or absent."""
    field_entries = F.transform(
        F.map_entries("fields"),
        lambda entry: F.struct(
            entry["key"].alias("field_name"),
            F.is_variant_null(entry["value"]).alias("is_null"),
        ),
    )
    # Append a sentinel entry with a null field name to every object, so its count is the total number of objects.
    sentinel = F.struct(
        F.lit(None).cast("string").alias("field_name"), F.lit(False).alias("is_null")
    )
    per_file_df = (
        parse_raw_objects(files_df)
        .select("source_file", F.inline(F.array_append(field_entries, sentinel)))
        .groupBy("field_name", "source_file")
        .agg(F.count("*").alias("records"), F.count_if("is_null").alias("nulls"))
    )
    known_fields_df = files_df.sparkSession.range(1).select(
        F.explode(F.lit(list(LOAD_FIELDS))).alias("field_name")
    )
    field_counts_df = materialize(
        per_file_df.unionByName(known_fields_df, allowMissingColumns=True)
        .groupBy("field_name")
        .agg(
            F.zeroifnull(F.sum("records")).alias("records_present"),
            F.zeroifnull(F.sum("nulls")).alias("records_null"),
            F.count("source_file").alias("files_present"),
        )
    )
    name = F.col("field_name")
    object_count = (
        field_counts_df.where(name.isNull()).select("records_present").scalar()
    )
    role = F.when(name.isin(*REQUIRED_LOAD_FIELDS), "required").when(
        name.isin(*OPTIONAL_LOAD_FIELDS), "optional"
    )
    return field_counts_df.where(name.isNotNull()).select(
        name,
        role.otherwise("extra").alias("field_role"),
        "records_present",
        "records_null",
        (F.zeroifnull(object_count) - F.col("records_present")).alias("records_absent"),
        "files_present",
    )


@job
def load_json_scan(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Parse every landed JSON array into typed records with their source file, position and ingestion time."""
    parsed_df, metrics = write_with_metrics(
        materialize,
        parse_load_files(Lake(spark, source).load_files()),
        **_file_counts(),
    )
    _require_files(metrics)
    malformed_files_df = parsed_df.where(F.col("file_status") == "not_list").select(
        "source_file"
    )
    report_rejected_rows(
        "files_without_json_array",
        malformed_files_df,
        resolve_output_folder(spark, output),
    )
    return parsed_df.where(is_record()).drop("file_status")


@job
def load_schema_check(
    spark: SparkSession, source: str, *, strict: bool = False
) -> DataFrame:
    """Detect schema drift by counting required, optional and extra fields; strict mode fails on a missing required field."""
    profile_df = profile_fields(Lake(spark, source).load_files())
    validate_schema(profile_df, enforce=strict)
    return profile_df


@job
def load_file_audit(
    spark: SparkSession, source: str, *, strict: bool = False
) -> DataFrame:
    """Reconcile record counts for each landed load file; strict mode fails on any null in a required column."""
    audit_df = audit_load_files(Lake(spark, source).load_files())
    if strict:
        validate_no_rejects(
            compute_metrics(
                audit_df, **{check: F.sum(check) for check in NULL_CHECK_COLUMNS}
            )
        )
    return audit_df


@job
def load_rejects(spark: SparkSession, source: str) -> DataFrame:
    """List the load records and files that the Silver build would quarantine, with the reason for each."""
    rejected_df = get_quarantine_records(
        parse_load_files(Lake(spark, source).load_files())
    )
    return rejected_df.select(
        "source_file", "record_no", "reason", *REQUIRED_LOAD_COLUMNS
    )


@job
def load_current(spark: SparkSession, source: str) -> DataFrame:
    """Return the most recently ingested valid load record for each area and timestamp."""
    return current_load(Lake(spark, source).load_readings())


@job
def load_silver(
    spark: SparkSession, source: str, *, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Rebuild the Silver load table from all landed files; strict mode fails before writing if any input is rejected."""
    root = resolve_output_folder(spark, output)
    with bringing_up_to_date(root, SILVER_LOAD):
        return (
            build_silver_load(Lake(spark, source).load_files(), root, strict)
            .read()
            .drop("record_no")
        )
