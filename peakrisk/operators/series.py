"""Order-dependent time series operators that avoid sorting a whole series in one task.

Readings can be heavily skewed towards one station or area, so a window per series would create a straggler task.
Each operator here first processes a series in parallel, partitioned by day, and then combines only the first and last
item of each day. That second step handles at most two rows per day, however dense the series is.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from peakrisk.functions.temporal import micros_between


def assign_run_numbers(continues_run: Column, window: WindowSpec) -> Column:
    """Number the runs in ``window`` from 1. A row starts a new run unless ``continues_run`` is true."""
    new_run_flag = F.when(continues_run, 0).otherwise(1)
    return F.sum(new_run_flag).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def collapse_runs(
    rows: DataFrame, time_col: str, continues_run: Column, window: WindowSpec
) -> DataFrame:
    """Return each run's first row in ``window``, with ``run_no``, ``run_end``, ``row_count`` and ``next_start``.

    A row starts a new run unless ``continues_run`` is true. Each run ends where the next one starts, so this only needs
    memory for a single sort. A groupBy would keep state for every run, and there can be nearly as many runs as rows.
    """
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    helper_cols = {
        "_continues": continues_run,
        "_position": F.row_number().over(window),
        "_before": F.lag(time_col).over(window),
        "_rows": F.count("*").over(unbounded_window),
        "_last": F.max(time_col).over(unbounded_window),
    }
    run_cols = {
        "run_no": F.row_number().over(window),
        "run_end": F.coalesce(F.lead("_before").over(window), "_last"),
        "row_count": F.coalesce(F.lead("_position").over(window), F.col("_rows") + 1)
        - F.col("_position"),
        "next_start": F.lead(time_col).over(window),
    }
    return (
        rows.withColumns(helper_cols)
        .where("_continues IS NOT TRUE")
        .withColumns(run_cols)
        .drop(*helper_cols)
    )


def streak_id(date_col: str, partition_cols: Sequence[str]) -> Column:
    """Return an ID shared by consecutive dates. Use only on daily rows, where the date range bounds partition size."""
    return F.unix_date(date_col) - F.row_number().over(
        Window.partitionBy(*partition_cols).orderBy(date_col)
    )


def with_previous_row(rows: DataFrame, key: Sequence[str], time_col: str) -> DataFrame:
    """Add ``previous``, a struct of the preceding row's non-key columns, or null for the first row of a series.

    Timestamps must be unique within a key.
    """
    row_struct = F.struct(*(name for name in rows.columns if name not in key))
    day_window = Window.partitionBy(*key, "_day").orderBy(time_col)
    lagged_df = rows.withColumn("_day", F.to_date(time_col)).withColumns(
        {
            "_previous": F.lag(row_struct).over(day_window),
            "_next": F.lead(time_col).over(day_window),
        }
    )
    is_first_of_day = F.col("_previous").isNull()
    intraday_df = lagged_df.where(~is_first_of_day).select(
        *rows.columns, F.col("_previous").alias("previous")
    )
    cross_day_df = (
        lagged_df.where(is_first_of_day | F.col("_next").isNull())
        .withColumn(
            "previous",
            F.lag(row_struct).over(Window.partitionBy(*key).orderBy(time_col)),
        )
        .where(is_first_of_day)
    )
    return intraday_df.unionByName(cross_day_df.select(*intraday_df.columns))


def find_runs(
    rows: DataFrame,
    key: Sequence[str],
    time_col: str,
    value_cols: Sequence[str],
    max_gap_micros: int | None = None,
    min_length_micros: int = 0,
) -> DataFrame:
    """Find maximal runs of consecutive rows with equal ``value_cols`` (null-safe) and no gap over ``max_gap_micros``.

    Returns ``key``, ``value_cols``, ``run_start``, ``run_end``, ``row_count`` and ``next_start`` (the start of the next
    run in the series) for runs lasting at least ``min_length_micros``. Timestamps must be unique within a key.
    """

    def continues_run(window: WindowSpec, start_col: str, end_col: str) -> Column:
        previous_end = F.lag(end_col).over(window)
        conditions = [
            previous_end.isNotNull(),
            *(F.col(name).eqNullSafe(F.lag(name).over(window)) for name in value_cols),
        ]
        if max_gap_micros is not None:
            conditions.append(micros_between(previous_end, start_col) <= max_gap_micros)
        return reduce(and_, conditions)

    day_window = Window.partitionBy(*key, "_day").orderBy("run_start")
    points_df = rows.select(
        *key,
        *value_cols,
        F.col(time_col).alias("run_start"),
        F.to_date(time_col).alias("_day")
    )
    daily_runs_df = collapse_runs(
        points_df,
        "run_start",
        continues_run(day_window, "run_start", "run_start"),
        day_window,
    )

    # Runs in the middle of a day are complete and stay partitioned by day. Boundary runs are merged across days.
    is_complete = (F.col("run_no") > 1) & F.col("next_start").isNotNull()
    merge_window = Window.partitionBy(*key, "_lane").orderBy("run_start")
    spans_days = (F.lag("_day").over(merge_window) < F.col("_day")) & continues_run(
        merge_window, "run_start", "run_end"
    )
    next_start = F.coalesce("next_start", F.lead("run_start").over(merge_window))
    is_long_enough = micros_between("run_start", "run_end") >= min_length_micros
    return (
        daily_runs_df.where(~is_complete | is_long_enough)
        .withColumn("_lane", F.when(is_complete, F.col("_day")))
        .withColumns(
            {
                "_run": assign_run_numbers(spans_days, merge_window),
                "next_start": next_start,
            }
        )
        .groupBy(*key, "_lane", "_run", *value_cols)
        .agg(
            F.min("run_start").alias("run_start"),
            F.max("run_end").alias("run_end"),
            F.sum("row_count").alias("row_count"),
            F.max_by("next_start", "run_start").alias("next_start"),
        )
        .where(is_long_enough)
        .drop("_lane", "_run")
    )
