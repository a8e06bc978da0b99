"""Exact nearest-rank percentiles for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peakrisk.functions.stats import nearest_rank, percentile_of_sorted
from peakrisk.operators.ranking import with_range_bucket, with_running_total
from peakrisk.storage import materialize

# Maximum group size that a single task sorts in memory: nearly six years of half-hourly readings.
IN_MEMORY_LIMIT = 100_000


def exact_percentiles(
    df: DataFrame,
    key: Sequence[str],
    value_col: str,
    percents: Sequence[int],
    in_memory_limit: int = IN_MEMORY_LIMIT,
) -> DataFrame:
    """Return each group's ``row_count``, ``mean`` and ``percentiles``, an array aligned with ``percents``.

    Groups are counted first. Those within the limit take a single shuffle and are sorted in memory; larger ones are
    range-partitioned by value across the cluster. Keys and values must be non-null.
    """
    values = materialize(df.select(*key, F.col(value_col).alias("_value")))
    large_groups = values.groupBy(*key).count().where(F.col("count") > in_memory_limit)
    if large_groups.isEmpty():
        return _percentiles_in_memory(values, key, percents)
    large_groups = materialize(large_groups)
    small_group_stats = _percentiles_in_memory(
        values.join(large_groups, list(key), "left_anti"), key, percents
    )
    return small_group_stats.unionByName(
        _percentiles_by_range(values.join(large_groups, list(key)), key, percents)
    )


def _percentiles_in_memory(
    values: DataFrame, key: Sequence[str], percents: Sequence[int]
) -> DataFrame:
    groups = values.groupBy(*key).agg(
        F.avg("_value").alias("mean"), F.collect_list("_value").alias("_values")
    )
    value_array = F.col("_values")
    return groups.withColumn("_values", F.sort_array(value_array)).select(
        *key,
        F.size(value_array).cast("bigint").alias("row_count"),
        "mean",
        F.transform(
            F.lit(list(percents)),
            lambda percent: percentile_of_sorted(value_array, percent),
        ).alias("percentiles"),
    )


def _percentiles_by_range(
    values: DataFrame, key: Sequence[str], percents: Sequence[int]
) -> DataFrame:
    """Count each distinct value, then select the value whose rank range contains each target rank."""
    value_counts = values.groupBy(*key, "count", "_value").agg(
        F.count("*").alias("_copies")
    )
    ranked = with_running_total(
        with_range_bucket(value_counts, *key, "_value"),
        key,
        "_value",
        F.col("range_no"),
        "_copies",
    )
    last_rank = F.col("running_total")
    first_rank = last_rank - F.col("_copies") + 1
    rank_conditions = (
        nearest_rank(F.col("count"), percent).between(first_rank, last_rank)
        for percent in percents
    )
    percentile_aggs = [
        F.max(F.when(contains_rank, F.col("_value")))
        for contains_rank in rank_conditions
    ]
    return ranked.groupBy(*key).agg(
        F.sum("_copies").alias("row_count"),
        (F.sum(F.col("_value") * F.col("_copies")) / F.sum("_copies")).alias("mean"),
        F.array(*percentile_aggs).alias("percentiles"),
    )
