"""Audits of landed data: file inventory, schema drift, file and row reconciliation, and lineage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peakrisk.functions.numbers import parse_decimal_comma
from peakrisk.functions.paths import ingestion_time
from peakrisk.functions.text import strip
from peakrisk.jobs import job, run_concurrently
from peakrisk.lake import Lake
from peakrisk.operators.daily import filter_area_temperatures
from peakrisk.operators.readings import with_weather_calendar
from peakrisk.plans.silver_load import audit_load_files
from peakrisk.plans.silver_weather import audit_station_files
from peakrisk.rules import MISSING_VALUE_SENTINEL, MISSING_TOKENS
from peakrisk.schemas import AREA_DAY_KEY, WEATHER_MEASURES
from peakrisk.sources.snapshots import get_latest_snapshot_files
from peakrisk.sources.station_csv import read_cells, read_headers

ROW_COUNT_COLUMNS = ("rows_read", "rows_rejected", "rows_superseded", "rows_kept")


def summarize_file_audit(file_audit_df: DataFrame, job_name: str) -> DataFrame:
    is_processed = F.col("status") == "processed"
    return file_audit_df.agg(
        F.lit(job_name).alias("job"),
        F.count("*").alias("files_found"),
        F.count_if(is_processed).alias("files_processed"),
        F.count_if(~is_processed).alias("files_skipped"),
        *(
            F.zeroifnull(F.sum(count_col)).alias(count_col)
            for count_col in ROW_COUNT_COLUMNS
        ),
    )


@job
def run_audit(spark: SparkSession, source: str) -> DataFrame:
    """Summarize file and row counts for both Silver jobs, where rows read = rejected + superseded + kept."""
    lake = Lake(spark, source)
    load_audit_df, weather_audit_df = run_concurrently(
        spark,
        lambda: audit_load_files(lake.load_files()).where(F.col("status") != "ignored"),
        lambda: audit_station_files(
            get_latest_snapshot_files(lake.station_files(), required=False),
            lake.station_rules(),
        ),
    )
    return summarize_file_audit(load_audit_df, "load").unionByName(
        summarize_file_audit(weather_audit_df, "weather")
    )


@job
def bronze_inventory(spark: SparkSession, source: str) -> DataFrame:
    """Count landed files and bytes per feed and ingestion date to detect missed or duplicate runs.

    Files whose path has no parseable ingestion timestamp are counted under a null date.
    """
    lake = Lake(spark, source)

    def select_file_metadata(files_df: DataFrame, feed: str) -> DataFrame:
        ingested_at = ingestion_time(F.col("file_path")).alias("ingested")
        return files_df.select(F.lit(feed).alias("feed"), ingested_at, "size_bytes")

    files_df = select_file_metadata(lake.load_files(), "load").union(
        select_file_metadata(lake.station_files(), "weather")
    )
    return files_df.groupBy("feed", F.to_date("ingested").alias("ingestion_day")).agg(
        F.count_distinct("ingested").alias("ingestion_count"),
        F.count("*").alias("file_count"),
        F.count_if(F.col("size_bytes") == 0).alias("empty_files"),
        F.sum("size_bytes").alias("size_bytes"),
    )


@job
def header_vocabulary(spark: SparkSession, source: str) -> DataFrame:
    """List the distinct headers in station files to find populated columns that still need a mapping rule."""
    lake = Lake(spark, source)
    grouped_headers = read_headers(lake.station_files(), lake.header_rules()).groupBy(
        "folded_header", "target_column"
    )
    return grouped_headers.agg(
        F.count("*").alias("column_count"),
        F.count_if("has_values").alias("columns_with_values"),
        F.count_if("is_used").alias("columns_used"),
        F.min("source_file").alias("example_file"),
    )


@job
def station_cell_quality(spark: SparkSession, source: str) -> DataFrame:
    """Count station cells per measure, separating values reported as missing from parse failures."""
    lake = Lake(spark, source)
    cells_df = read_cells(lake.station_files(), lake.header_rules()).unpivot(
        [], list(WEATHER_MEASURES), "measure", "cell"
    )
    parsed_df = cells_df.select(
        "measure",
        strip(F.col("cell")).alias("text"),
        parse_decimal_comma(F.col("cell")).alias("number"),
    )
    text, number = F.col("text"), F.col("number")
    is_unparseable = number.isNull() & ~text.isin(*MISSING_TOKENS)
    categories = {
        "cells_read": number != MISSING_VALUE_SENTINEL,
        "cells_declared_missing": text.isin(*MISSING_TOKENS)
        | (number == MISSING_VALUE_SENTINEL),
        "cells_unreadable": is_unparseable,
        "cells_absent": text.isNull(),
    }
    # min() on strings forces a sort-based aggregation. Pre-aggregate so only distinct unparseable values are sorted.
    counts_df = parsed_df.groupBy(
        "measure", F.when(is_unparseable, text).alias("unreadable")
    ).agg(
        *(F.count_if(condition).alias(name) for name, condition in categories.items())
    )
    return counts_df.groupBy("measure").agg(
        *(F.sum(name).alias(name) for name in categories),
        F.min("unreadable").alias("unreadable_example"),
    )


@job
def risk_lineage(spark: SparkSession, source: str) -> DataFrame:
    """Trace each scored day to its source files and flag those that contain its maximum load or temperature."""
    lake = Lake(spark, source)

    def agg_by_file(readings_df: DataFrame, feed: str, measure: str) -> DataFrame:
        by_file = readings_df.groupBy(
            *AREA_DAY_KEY, F.lit(feed).alias("feed"), "source_file"
        )
        return by_file.agg(
            F.count("*").alias("rows_used"), F.max(measure).alias("highest")
        )

    weather_df = with_weather_calendar(filter_area_temperatures(lake.weather()))
    files_df = agg_by_file(lake.load(), "load", "carga_global_mwmed").union(
        agg_by_file(weather_df, "weather", "temperatura_ar_c")
    )
    daily_max = F.expr(
        "if(feed = 'load', carga_maxima_mwmed, temperatura_max_observada_c)"
    )
    lineage_df = files_df.join(lake.scored_days(), list(AREA_DAY_KEY)).withColumn(
        "holds_maximum", F.col("highest") == daily_max
    )
    return lineage_df.select(
        *AREA_DAY_KEY,
        "feed",
        "source_file",
        "rows_used",
        "holds_maximum",
        "risk_score",
        "nivel_risco",
    )
