"""Sessionize streaming weather readings into continuous uptime periods per station."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from peakrisk.functions.temporal import (
    HOUR_MICROS,
    to_epoch_hour,
    micros_between,
    month_partition_columns,
)
from peakrisk.jobs import job
from peakrisk.lake import Lake
from peakrisk.operators.series import assign_run_numbers
from peakrisk.schemas import (
    MONTH_KEY,
    MONTH_COLUMNS,
    WEATHER_KEY,
    WEATHER_READINGS_SCHEMA,
    TableSpec,
)
from peakrisk.sources.tables import Table
from peakrisk.storage import Location, materialize, resolve_output_folder
from peakrisk.streaming.runner import create_state_table, recall, run_stream, week_start

# A gap between readings longer than this ends a session.
SESSION_GAP_HOURS = 3

# Partitioned by the month in which a session ends. batch_id is the last batch that added timestamps to it.
UPTIME_SESSIONS = TableSpec(
    layer="gold",
    name="periodos_de_operacao",
    columns={
        "codigo_estacao": "string",
        "start_utc": "timestamp",
        "end_utc": "timestamp",
        "instant_count": "bigint",
        "batch_id": "bigint",
        **MONTH_COLUMNS,
    },
    key=("codigo_estacao", "start_utc"),
    partition_by=MONTH_KEY,
)


class UptimeSessionizer:
    """Maintains uptime sessions from micro-batches of station readings."""

    def __init__(self, root: Location):
        self.table = Table(root, UPTIME_SESSIONS)
        columns = {name: WEATHER_READINGS_SCHEMA[name] for name in WEATHER_KEY}
        self._heard = create_state_table(
            root, "station_uptime/heard", columns, WEATHER_KEY, "week"
        )

    def absorb(self, readings_df: DataFrame, batch_id: int) -> None:
        """Merge previously unseen timestamps into the sessions, and only then record them in the state table."""
        incoming_df = (
            readings_df.dropna()
            .distinct()
            .withColumn("week", week_start("data_hora_utc"))
        )
        state_table = recall(self._heard, batch_id)
        if batch_id == 0:
            self._extend_sessions(state_table.overwrite(incoming_df).read(), batch_id)
            return
        new_df = materialize(
            incoming_df.join(
                state_table.partitions_of(incoming_df), list(WEATHER_KEY), "left_anti"
            )
        )
        self._extend_sessions(new_df, batch_id)
        state_table.upsert(new_df)

    def _extend_sessions(self, timestamps_df: DataFrame, batch_id: int) -> None:
        spans_df = materialize(_aggregate_spans(timestamps_df))
        # Skip sessions that ended in earlier months, since no new timestamp can extend them.
        earliest_month = spans_df.agg(
            F.date_format(F.date_sub(F.min("start_utc"), 1), "yyyyMM")
        ).first()[0]
        recent_df = (
            self.table.recover().read().where(F.concat(*MONTH_KEY) >= earliest_month)
        )
        existing_df = recent_df.join(spans_df, "codigo_estacao", "left_semi")
        segments_df = materialize(
            _find_updated_sessions(
                existing_df.unionByName(spans_df, allowMissingColumns=True)
            )
        )

        # A session with this batch ID was written by an interrupted attempt. Reuse its count to avoid double counting.
        previous_attempt_count = F.max(
            F.when(F.col("batch_id") == batch_id, F.col("instant_count"))
        )
        sessions_df = (
            segments_df.groupBy("codigo_estacao", "session")
            .agg(
                F.min("start_utc").alias("start_utc"),
                F.max("end_utc").alias("end_utc"),
                F.coalesce(previous_attempt_count, F.sum("instant_count")).alias(
                    "instant_count"
                ),
            )
            .withColumns(
                {
                    "batch_id": F.lit(batch_id).cast("bigint"),
                    **month_partition_columns("end_utc"),
                }
            )
        )
        self.table.replace(
            segments_df.withColumns(month_partition_columns("end_utc")).select(
                *UPTIME_SESSIONS.key, *MONTH_KEY
            ),
            sessions_df,
        )


def _aggregate_spans(timestamps_df: DataFrame) -> DataFrame:
    """Pre-aggregate timestamps into one span per station and tumbling window of ``SESSION_GAP_HOURS``.

    Timestamps in the same window always share a session. This yields at most eight rows per station and day, regardless
    of the reporting frequency.
    """
    time_bucket = F.floor(to_epoch_hour("data_hora_utc") / SESSION_GAP_HOURS).alias(
        "stretch"
    )
    spans_df = timestamps_df.groupBy("codigo_estacao", time_bucket).agg(
        F.min("data_hora_utc").alias("start_utc"),
        F.max("data_hora_utc").alias("end_utc"),
        F.count("*").alias("instant_count"),
    )
    return spans_df.drop("stretch")


def _find_updated_sessions(segments_df: DataFrame) -> DataFrame:
    """Assign session numbers across existing sessions and new spans, keeping only sessions that contain a new span."""
    station_window = Window.partitionBy("codigo_estacao").orderBy(
        "start_utc", "batch_id"
    )
    previous_max_end = F.max("end_utc").over(
        station_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_within_gap = (
        micros_between(previous_max_end, "start_utc") <= SESSION_GAP_HOURS * HOUR_MICROS
    )
    has_new_span = F.bool_or(F.col("batch_id").isNull()).over(
        Window.partitionBy("codigo_estacao", "session")
    )
    return (
        segments_df.withColumn(
            "session", assign_run_numbers(is_within_gap, station_window)
        )
        .withColumn("grows", has_new_span)
        .where("grows")
    )


@job
def stream_station_uptime(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Track each station's uptime sessions, whose gaps indicate outages. A late reading can merge two sessions."""
    readings_df = Lake(spark, source, files_per_batch).weather_readings(streaming=True)
    sessionizer = UptimeSessionizer(resolve_output_folder(spark, output))
    run_stream(
        readings_df.select(*WEATHER_KEY),
        sessionizer.absorb,
        [sessionizer.table],
        "station_uptime",
        every,
    )
    return sessionizer.table.read().drop("batch_id", *MONTH_KEY)
