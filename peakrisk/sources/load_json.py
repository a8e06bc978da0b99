"""Parse the load feed's JSON arrays into typed records in a single narrow stage, parallelized over files."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peakrisk.functions.documents import parse_json_array, json_string
from peakrisk.functions.numbers import parse_decimal
from peakrisk.functions.paths import file_name, ingestion_time
from peakrisk.functions.temporal import parse_date, parse_instant
from peakrisk.schemas import LOAD_FIELDS, LOAD_READINGS_SCHEMA

LOAD_FILE_NAME = "data.json"

# Column type -> (type used to extract the JSON field, parser for the extracted value).
_FIELD_PARSERS = {
    "string": ("variant", json_string),
    "date": ("string", parse_date),
    "timestamp": ("string", parse_instant),
    "double": ("string", parse_decimal),
}


def explode_records(
    documents: DataFrame,
    body: Column,
    keep_columns: Sequence[str],
    fields: Mapping[str, str],
) -> DataFrame:
    """Explode each JSON array into rows of ``keep_columns``, ``record_count``, ``record_no`` and the typed ``fields``.

    Missing and unparseable values are null. A document without elements yields one row with a null ``record_no``, so
    that it can be accounted for; its ``record_count`` is 0 for an empty array and null for anything else.
    """
    parsers = {
        field: _FIELD_PARSERS[LOAD_READINGS_SCHEMA[column]]
        for field, column in fields.items()
    }
    element_type = ", ".join(
        f"{field} {raw_type}" for field, (raw_type, _) in parsers.items()
    )
    typed_columns = (
        parse(F.col("element")[field]).alias(fields[field])
        for field, (_, parse) in parsers.items()
    )
    return (
        documents.select(
            *keep_columns,
            parse_json_array(body, f"struct<{element_type}>").alias("elements"),
        )
        .withColumn("record_count", F.array_size("elements"))
        .select(
            *keep_columns,
            "record_count",
            F.posexplode_outer("elements").alias("position", "element"),
        )
        .select(
            *keep_columns,
            "record_count",
            (F.col("position") + 1).alias("record_no"),
            *typed_columns,
        )
    )


def _is_load_file(path_column: str) -> Column:
    return file_name(F.col(path_column)) == LOAD_FILE_NAME


def parse_load_files(
    files: DataFrame, fields: Mapping[str, str] = LOAD_FIELDS
) -> DataFrame:
    """Parse the files in a single pass into typed records, plus one status row for each file without records."""
    files_with_metadata = files.select(
        F.col("file_path").alias("source_file"),
        _is_load_file("file_path").alias("is_load_file"),
        ingestion_time(F.col("file_path")).alias("data_ingestao_utc"),
        "body",
    )
    records = explode_records(
        files_with_metadata,
        F.when(F.col("is_load_file"), F.col("body")),
        files_with_metadata.columns[:-1],
        fields,
    )
    status = (
        F.when(~F.col("is_load_file"), "ignored")
        .when(F.col("record_count").isNull(), "not_list")
        .when(F.col("record_count") == 0, "empty")
        .otherwise("processed")
    )
    return records.select(
        "source_file",
        status.alias("file_status"),
        "record_no",
        *fields.values(),
        "data_ingestao_utc",
    )


def parse_raw_objects(files: DataFrame) -> DataFrame:
    """Return ``source_file`` and the untyped ``fields`` of each array element. ``fields`` is null for non-objects."""
    elements = parse_json_array(F.col("body"), "map<string, variant>")
    load_files = files.where(_is_load_file("file_path"))
    return load_files.select(
        F.col("file_path").alias("source_file"), F.explode(elements).alias("fields")
    )


def is_record() -> Column:
    return F.col("record_no").isNotNull()


def is_first_row_of_load_file() -> Column:
    """True for exactly one parsed row of each file, so files can be counted without a distinct count."""
    return ~is_record() | (F.col("record_no") == 1)


def select_load_records(parsed: DataFrame) -> DataFrame:
    """Filter parsed rows to records and select the load readings columns."""
    return parsed.where(is_record()).select(*LOAD_READINGS_SCHEMA)
