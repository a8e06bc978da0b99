"""Single-row aggregates that jobs use for metrics reporting and data quality checks."""

from collections.abc import Callable, Iterable
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


def alias_columns(columns: dict[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def compute_metrics(rows: DataFrame, **aggregates: Column) -> dict[str, Any]:
    """Evaluate the aggregates over all rows in a single pass."""
    return rows.agg(*alias_columns(aggregates)).first().asDict(recursive=True)


def write_with_metrics(
    write_fn: Callable[[DataFrame], DataFrame], rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Write the rows with ``write_fn`` and return its result along with the metrics observed during the write.

    Unlike :func:`compute_metrics`, this needs no extra pass. The write tasks collect the metrics, and Spark counts
    each task once regardless of retries. Distinct counts are not supported.
    """
    observation = Observation()
    return (
        write_fn(rows.observe(observation, *alias_columns(aggregates))),
        observation.get,
    )


def count_labels(column: str, labels: Iterable[str]) -> dict[str, Column]:
    """Return a row-count aggregate for each label."""
    return {label: F.count_if(F.col(column) == label) for label in labels}
