"""Top-N selection, deduplication and upsert filtering by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows per key by ``order``, with a 1-based ``rank_no``.

    Spark applies the window group limit both before and after the shuffle, so even a heavily skewed key shuffles only
    ``limit`` rows from each task.
    """
    ranked = rows.withColumn(
        "rank_no", F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    )
    return ranked.where(F.col("rank_no") <= limit)


def keep_latest(
    rows: DataFrame, key: Sequence[str], precedence: Sequence[Column]
) -> DataFrame:
    """Deduplicate by key, keeping the entire row with the highest ``precedence``, compared from left to right."""
    return top_per_key(rows, key, [column.desc() for column in precedence], 1).drop(
        "rank_no"
    )


def find_rows_to_upsert(
    stored: DataFrame,
    incoming: DataFrame,
    key: Sequence[str],
    precedence: Sequence[Column],
    recall: Sequence[str],
) -> DataFrame:
    """Return incoming rows that have a new key or higher precedence than the stored row.

    Both inputs must be unique by key. ``previous`` holds the ``recall`` columns of the replaced row, and is null for
    inserts.
    """
    existing = stored.select(
        *key,
        F.struct(*precedence).alias("to_beat"),
        F.struct(*recall).alias("previous")
    )
    joined = incoming.join(existing, list(key), "left")
    return joined.where(
        F.col("to_beat").isNull() | (F.struct(*precedence) > F.col("to_beat"))
    ).drop("to_beat")
