"""Distributed row numbers and running totals for windows too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peakrisk.storage import materialize


def with_range_bucket(df: DataFrame, *order_cols: str) -> DataFrame:
    """Add ``range_no``, which splits the sort order into roughly equal-sized buckets regardless of distribution.

    Spark samples the data to choose range boundaries, so the result is materialized to keep them stable across reads
    and retries.
    """
    return materialize(
        df.repartitionByRange(*order_cols).withColumn(
            "range_no", F.spark_partition_id()
        )
    )


def with_running_total(
    df: DataFrame,
    key: Sequence[str],
    order_col: str,
    band: Column,
    weight_col: str | None = None,
) -> DataFrame:
    """Add ``running_total``: the cumulative row count, or sum of ``weight_col``, per key through the current row.

    ``band`` assigns rows to buckets and must be non-decreasing in ``order_col``. Buckets are summed in parallel and
    only their totals are combined. ``df`` is read twice, so pass a materialized DataFrame.
    """
    bucketed = df.withColumns(
        {"_band": band, "_weight": F.col(weight_col) if weight_col else F.lit(1)}
    )
    preceding_window = (
        Window.partitionBy(*key)
        .orderBy("_band")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        bucketed.groupBy(*key, "_band")
        .agg(F.sum("_weight").alias("_weight"))
        .select(
            *key,
            "_band",
            F.zeroifnull(F.sum("_weight").over(preceding_window)).alias("_offset")
        )
    )
    running_window = (
        Window.partitionBy(*key, "_band")
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_total = F.col("_offset") + F.sum("_weight").over(running_window)
    return bucketed.join(offsets, [*key, "_band"]).select(
        *df.columns, running_total.alias("running_total")
    )
