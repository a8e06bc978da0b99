"""Parse weather station CSV files: Latin-1, an eight-line metadata preamble, a header, then one line per hour.

Each file has its own preamble, column set and column order, so Spark's CSV reader cannot be used. Instead, each file is
loaded as one row. Station metadata and column layout are resolved once per file, before its lines are exploded and
cast. Only lines from exceptionally large files are shuffled.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peakrisk.functions.numbers import parse_decimal_comma
from peakrisk.functions.paths import is_csv
from peakrisk.functions.temporal import parse_date_and_hour
from peakrisk.functions.text import fold_text, is_blank, look_up, strip
from peakrisk.rules import (
    MISSING_VALUE_SENTINEL,
    MISSING_TOKENS,
    PREAMBLE_KEYS,
    HeaderRule,
    StationRules,
)
from peakrisk.schemas import (
    STATION_LOCATION_COLUMNS,
    WEATHER_MEASURES,
    WEATHER_READINGS_SCHEMA,
)

PREAMBLE_LINES = 8
HEADER_LINE = PREAMBLE_LINES + 1
SEPARATOR = ";"

# About five years of hourly data. Only stations with a much higher sampling rate exceed this.
LARGE_FILE_BYTES = 4_000_000

TIME_COLUMNS = ("data_medicao", "hora_utc")
STATION_COLUMNS = (*PREAMBLE_KEYS, "area_carga")

_HEADER_MATCHERS = {
    "equals": lambda header, term: header == term,
    "starts_with": lambda header, term: header.startswith(term),
    "contains": lambda header, term: header.contains(term),
}


def read_preambles(files_df: DataFrame, state_areas: Mapping[str, str]) -> DataFrame:
    """Return one row of station metadata, including the grid area, per CSV file with a complete preamble."""
    complete_df = _split_lines(files_df).where(F.col("line_count") >= PREAMBLE_LINES)
    return _with_station_metadata(complete_df, state_areas).select(
        "source_file", *STATION_COLUMNS
    )


def read_headers(files_df: DataFrame, rules: Sequence[HeaderRule]) -> DataFrame:
    """Return one row per header cell with its target column, whether it has values and whether it is used."""
    layouts_df = _with_header_mapping(_split_lines(files_df), rules).withColumn(
        "filled", F.transform("headers", lambda _, index: _has_values(index))
    )
    candidates = F.zip_with(
        "targets", "filled", lambda target, has_values: F.when(has_values, target)
    )

    def describe_header(header: Column, index: Column) -> Column:
        target = F.get("targets", index)
        return F.struct(
            (index + 1).alias("column_no"),
            header.alias("folded_header"),
            target.alias("target_column"),
            F.get("filled", index).alias("has_values"),
            F.array_position(candidates, target).eqNullSafe(index + 1).alias("is_used"),
        )

    return layouts_df.select(
        "source_file", F.inline(F.transform("headers", describe_header))
    )


def read_lines(files_df: DataFrame, rules: Sequence[HeaderRule]) -> DataFrame:
    """Return typed rows from all CSV files with date and hour columns, without validating the preamble."""
    return _cast_cells(read_cells(files_df, rules))


def read_cells(files_df: DataFrame, rules: Sequence[HeaderRule]) -> DataFrame:
    """Return the rows of :func:`read_lines` with known columns as raw strings. Missing cells are null."""

    def to_lines(subset_df: DataFrame) -> DataFrame:
        return _explode_lines(
            _with_column_indexes(_split_lines(subset_df), rules),
            _has_time_columns(),
            ["source_file"],
        )

    return _extract_cells(_explode_and_rebalance(files_df, to_lines).where(is_line()))


def parse_station_files(files_df: DataFrame, rules: StationRules) -> DataFrame:
    """Parse CSV files in a single pass into typed rows with station metadata and ``file_status``.

    A skipped file, or one without data lines, yields one row with a null ``line_no`` so it can still be audited.
    """
    status = (
        F.when(F.col("line_count") < HEADER_LINE, "too_short")
        .when(F.col("area_carga").isNull(), "bad_state")
        .when(~_has_time_columns(), "no_time_columns")
        .otherwise("readable")
    )

    def to_lines(subset_df: DataFrame) -> DataFrame:
        annotated_df = _with_column_indexes(
            _with_station_metadata(_split_lines(subset_df), rules.state_areas),
            rules.headers,
        )
        keep_columns = ["source_file", "file_status", *STATION_COLUMNS]
        return _explode_lines(
            annotated_df.withColumn("file_status", status),
            F.col("file_status") == "readable",
            keep_columns,
        )

    return _cast_cells(_extract_cells(_explode_and_rebalance(files_df, to_lines)))


def is_line() -> Column:
    return F.col("line_no").isNotNull()


def select_weather_readings(parsed_df: DataFrame) -> DataFrame:
    """Filter parsed rows to data lines and select the weather readings columns."""
    return parsed_df.where(is_line()).select(*WEATHER_READINGS_SCHEMA)


def _split_lines(files_df: DataFrame) -> DataFrame:
    """Decode CSV files and split them into lines. The CR of a CRLF remains until the last cell is trimmed."""
    path = F.col("file_path")
    lines = F.split(F.decode("content", "ISO-8859-1"), "\n")
    split_df = files_df.where(is_csv(path)).select(
        path.alias("source_file"), lines.alias("lines")
    )
    return split_df.withColumn(
        "line_count", F.size("lines") - (F.element_at("lines", -1) == "").cast("int")
    )


def _with_station_metadata(
    files_df: DataFrame, state_areas: Mapping[str, str]
) -> DataFrame:
    def parse_entry(line: Column) -> Column:
        key = F.replace(_cell_text(line, F.lit(0)), F.lit(":"))
        return F.struct(
            fold_text(key).alias("key"),
            strip(_cell_text(line, F.lit(1))).alias("value"),
        )

    def extract_attribute(name: str) -> Column:
        matching_entries = F.filter(
            "preamble", lambda entry: entry["key"].isin(*PREAMBLE_KEYS[name])
        )
        text = F.try_element_at(matching_entries, F.lit(-1))["value"]
        return parse_decimal_comma(text) if name in STATION_LOCATION_COLUMNS else text

    key_value_lines = F.filter(
        F.slice("lines", 1, PREAMBLE_LINES), lambda line: line.contains(SEPARATOR)
    )
    return (
        files_df.withColumn("preamble", F.transform(key_value_lines, parse_entry))
        .withColumns({name: extract_attribute(name) for name in PREAMBLE_KEYS})
        .withColumn("area_carga", look_up(F.col("uf"), state_areas))
    )


def _with_header_mapping(files_df: DataFrame, rules: Sequence[HeaderRule]) -> DataFrame:
    """Add the normalized ``headers``, their mapped column names (``targets``) and the data lines (``body``)."""

    def resolve_target_column(header: Column) -> Column:
        matches = (F.when(_matches(header, rule), rule.target_column) for rule in rules)
        return F.coalesce(*matches, F.lit(None).cast("string"))

    header_line = F.when(
        F.col("line_count") >= HEADER_LINE, F.get("lines", HEADER_LINE - 1)
    )
    sections = {
        "headers": F.transform(
            F.split(header_line, SEPARATOR), lambda cell: fold_text(cell)
        ),
        "body": F.slice("lines", HEADER_LINE + 1, F.size("lines")),
    }
    return files_df.withColumns(sections).withColumn(
        "targets", F.transform("headers", resolve_target_column)
    )


def _matches(header: Column, rule: HeaderRule) -> Column:
    if rule.match_kind not in _HEADER_MATCHERS:
        raise ValueError(
            f"Unknown match kind in {rule}; expected one of {', '.join(_HEADER_MATCHERS)}."
        )
    matches_term = _HEADER_MATCHERS[rule.match_kind](header, rule.term)
    return (
        matches_term
        if rule.second_term is None
        else matches_term & header.contains(rule.second_term)
    )


def _with_column_indexes(files_df: DataFrame, rules: Sequence[HeaderRule]) -> DataFrame:
    """Add ``layout``, mapping each known column to the index of its leftmost non-empty source column, or -1."""
    candidates = F.transform(
        "targets",
        lambda target, index: F.when(target.isNotNull() & _has_values(index), target),
    )
    indexes = (
        (F.array_position("candidates", name) - 1).cast("int").alias(name)
        for name in TIME_COLUMNS + WEATHER_MEASURES
    )
    return (
        _with_header_mapping(files_df, rules)
        .withColumn("candidates", candidates)
        .withColumn("layout", F.struct(*indexes))
    )


def _cell_text(line: Column, index: Column) -> Column:
    return F.split_part(line, F.lit(SEPARATOR), index + 1)


def _has_values(index: Column) -> Column:
    """Check whether a column has any value. Short-circuits, so only an empty column requires a full file scan."""
    return F.exists(
        "body", lambda line: ~strip(_cell_text(line, index)).isin(*MISSING_TOKENS)
    )


def _has_time_columns() -> Column:
    return F.least(*(F.col("layout")[name] for name in TIME_COLUMNS)) >= 0


def _explode_lines(
    files_df: DataFrame, condition: Column, keep_columns: Sequence[str]
) -> DataFrame:
    """Explode the non-blank data lines of files matching ``condition``. Other files yield one row with a null line.

    The condition is not applied as a filter because predicate pushdown would make Spark parse the files again.
    """

    def add_line_number(line: Column, index: Column) -> Column:
        return F.struct((index + HEADER_LINE + 1).alias("line_no"), line.alias("text"))

    non_blank_lines = F.filter(
        F.transform("body", add_line_number), lambda line: ~is_blank(line["text"])
    )
    return files_df.select(
        *keep_columns, "layout", F.inline_outer(F.when(condition, non_blank_lines))
    )


def _explode_and_rebalance(
    files_df: DataFrame, to_lines: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Explode files into lines, repartitioning the lines of large files to avoid task skew when casting."""
    is_large = F.col("size_bytes") > LARGE_FILE_BYTES
    if files_df.where(is_large).isEmpty():
        return to_lines(files_df)
    repartitioned_df = to_lines(files_df.where(is_large)).repartition(
        "source_file", F.floor(F.col("line_no") / 1_000)
    )
    return to_lines(files_df.where(~is_large)).union(repartitioned_df)


def _extract_cells(lines_df: DataFrame) -> DataFrame:
    cells = {
        name: F.get("cells", F.col("layout")[name])
        for name in TIME_COLUMNS + WEATHER_MEASURES
    }
    return (
        lines_df.withColumn("cells", F.split("text", SEPARATOR))
        .withColumns(cells)
        .drop("layout", "text", "cells")
    )


def _cast_cells(cells_df: DataFrame) -> DataFrame:
    return cells_df.select(
        *(
            name
            for name in cells_df.columns
            if name not in TIME_COLUMNS + WEATHER_MEASURES
        ),
        parse_date_and_hour(*map(F.col, TIME_COLUMNS)).alias("data_hora_utc"),
        *(
            F.nullif(
                parse_decimal_comma(F.col(name)), F.lit(MISSING_VALUE_SENTINEL)
            ).alias(name)
            for name in WEATHER_MEASURES
        ),
    )
