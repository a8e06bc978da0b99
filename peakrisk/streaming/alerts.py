"""Alerts for load that reaches an area's historical peaks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peakrisk.functions.temporal import month_partition_columns
from peakrisk.jobs import job, run_concurrently
from peakrisk.lake import Lake
from peakrisk.operators.daily import dated_before
from peakrisk.operators.readings import is_valid_load
from peakrisk.operators.scoring import exact_percentile
from peakrisk.rules import DEFAULT_CUTOFF
from peakrisk.schemas import (
    AREA_DAY_KEY,
    AREA_DAY_COLUMNS,
    MONTH_KEY,
    MONTH_COLUMNS,
    TableSpec,
)
from peakrisk.sources.tables import Table
from peakrisk.storage import materialize, resolve_output_folder
from peakrisk.streaming.runner import create_state_table, recall, run_stream, week_start

PEAK_THRESHOLDS = TableSpec(
    layer="streams/peak_alerts",
    name="thresholds",
    columns={"area_carga": "string", "threshold_mwmed": "double"},
    key=("area_carga",),
    partition_by=(),
)

PEAK_ALERTS = TableSpec(
    layer="gold",
    name="alertas_de_pico",
    columns={
        **AREA_DAY_COLUMNS,
        "threshold_mwmed": "double",
        "first_hit_utc": "timestamp",
        "hit_instants": "bigint",
        "highest_mwmed": "double",
        **MONTH_COLUMNS,
    },
    key=AREA_DAY_KEY,
    partition_by=MONTH_KEY,
)

_EXCEEDANCE_SCHEMA = {
    **AREA_DAY_COLUMNS,
    "referencia_utc": "timestamp",
    "threshold_mwmed": "double",
    "carga_global_mwmed": "double",
}
_EXCEEDANCE_KEY = (*AREA_DAY_KEY, "referencia_utc")


def find_exceedances(readings_df: DataFrame, thresholds_df: DataFrame) -> DataFrame:
    """Return valid readings at or above their area's threshold, including those that were later revised."""
    valid_df = readings_df.where(is_valid_load()).join(thresholds_df, "area_carga")
    exceedances_df = valid_df.where(
        F.col("carga_global_mwmed") >= F.col("threshold_mwmed")
    )
    return exceedances_df.select(
        *_EXCEEDANCE_SCHEMA, week_start("data_referencia").alias("week")
    )


def _max_load_per_timestamp(exceedances_df: DataFrame) -> DataFrame:
    by_timestamp = exceedances_df.groupBy(*_EXCEEDANCE_KEY, "threshold_mwmed", "week")
    return by_timestamp.agg(F.max("carga_global_mwmed").alias("carga_global_mwmed"))


def _aggregate_alerts(exceedances_df: DataFrame) -> DataFrame:
    return (
        exceedances_df.withColumns(month_partition_columns("data_referencia"))
        .groupBy(*AREA_DAY_KEY, "threshold_mwmed", *MONTH_KEY)
        .agg(
            F.min("referencia_utc").alias("first_hit_utc"),
            F.count("*").alias("hit_instants"),
            F.max("carga_global_mwmed").alias("highest_mwmed"),
        )
    )


@job
def stream_peak_alerts(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
    cutoff: str = DEFAULT_CUTOFF,
    percent: int = 95,
) -> DataFrame:
    """Emit one alert per area and day, starting at the cutoff, when load reaches a percentile of earlier daily peaks.

    Thresholds are computed on the first run and reused by later runs with the same output folder.
    """
    lake = Lake(spark, source, files_per_batch)
    root = resolve_output_folder(spark, output)
    is_historical = dated_before(cutoff)
    thresholds_table = Table(root, PEAK_THRESHOLDS)
    alerts_table = Table(root, PEAK_ALERTS)
    if not thresholds_table.is_published():
        by_area = lake.daily_demand().where(is_historical).groupBy("area_carga")
        thresholds_table.overwrite(
            by_area.agg(
                exact_percentile("carga_maxima_mwmed", percent).alias("threshold_mwmed")
            )
        )

    state_table = create_state_table(
        root, "peak_alerts/hits", _EXCEEDANCE_SCHEMA, _EXCEEDANCE_KEY, "week"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_df = materialize(_max_load_per_timestamp(batch_df))
        existing_df = (
            recall(state_table, batch_id)
            .partitions_of(new_df)
            .join(new_df, list(AREA_DAY_KEY), "left_semi")
        )
        merged_df = materialize(
            _max_load_per_timestamp(existing_df.unionByName(new_df))
        )
        run_concurrently(
            spark,
            lambda: state_table.upsert(merged_df),
            lambda: alerts_table.upsert(_aggregate_alerts(merged_df)),
        )

    readings_df = lake.load_readings(streaming=True).where(~is_historical)
    run_stream(
        find_exceedances(readings_df, thresholds_table.read()),
        process_batch,
        [alerts_table],
        "peak_alerts",
        every,
    )
    return alerts_table.read().drop(*MONTH_KEY)
