"""Isolation forest (Liu, Ting and Zhou, 2008): rows isolated by fewer random splits are more anomalous.

Each group gets its own forest, fitted on all of its rows in the same task that scores them. All trees in a forest are
built together, level by level, so each group needs only a few vectorized operations per level.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peakrisk.tasks import as_matrix, register_pickle_by_value

register_pickle_by_value(__name__)


def with_anomaly_score(
    df: DataFrame, group_col: str, order_col: str, num_trees: int, seed: int
) -> DataFrame:
    """Add a per-group ``anomaly_score`` for the ``features`` array column. Groups must be small, e.g. one area's days.

    Scores range from 0 to 1: about 0.5 or less for normal rows, and close to 1 for rows that are isolated immediately.
    """

    def score_group(table: pa.Table) -> pa.Table:
        table = table.sort_by(order_col)
        scores = anomaly_scores(
            as_matrix(table["features"]), num_trees, np.random.default_rng(seed)
        )
        return table.append_column("anomaly_score", pa.array(scores))

    return df.groupBy(group_col).applyInArrow(
        score_group, df.withColumn("anomaly_score", F.lit(0.0)).schema
    )


def anomaly_scores(
    points: np.ndarray, num_trees: int, rng: np.random.Generator
) -> np.ndarray:
    size = len(points)
    if size < 2:
        return np.full(size, 0.5)

    # One entry per (tree, point) pair, kept sorted by the point's current node.
    point_ids = np.tile(np.arange(size), num_trees)
    node_ids = np.repeat(np.arange(num_trees), size)
    path_lengths = np.zeros(size)
    for _ in range(math.ceil(math.log2(size))):
        _, node_starts, node_ids = np.unique(
            node_ids, return_index=True, return_inverse=True
        )
        low, high = np.minimum.reduceat(
            points[point_ids], node_starts
        ), np.maximum.reduceat(points[point_ids], node_starts)
        split_feature = (rng.random(low.shape) * (high > low)).argmax(axis=1)
        low, high = (
            bound[np.arange(len(node_starts)), split_feature] for bound in (low, high)
        )
        path_lengths += np.bincount(point_ids, (high > low)[node_ids], size)
        node_ids = 2 * node_ids + (
            points[point_ids, split_feature[node_ids]]
            > rng.uniform(low, high)[node_ids]
        )
        sort_indices = np.argsort(node_ids, kind="stable")
        point_ids = point_ids[sort_indices]
        node_ids = node_ids[sort_indices]
    path_lengths += np.bincount(
        point_ids, _average_path_length(np.bincount(node_ids)[node_ids]), size
    )
    return 2 ** (-path_lengths / num_trees / _average_path_length(np.array(size)))


def _average_path_length(size: np.ndarray) -> np.ndarray:
    """Return the expected number of random splits needed to isolate one of ``size`` points."""
    return np.where(
        size <= 2,
        size - 1,
        2 * (np.log(np.maximum(size - 1, 1)) + np.euler_gamma) - 2 * (size - 1) / size,
    )
