"""k-means with k-means|| initialization (Bahmani et al., 2012), seeded and refined on the full dataset.

A single initialization often converges to a poor local optimum, and MLlib supports neither restarts nor reproducible
results across partitionings. Here, a few passes reduce the data to around a hundred weighted points that cover every
well-separated group, and the restarts run on that summary. In each pass, tasks return only per-cluster aggregates.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from peakrisk.tasks import as_matrix, register_pickle_by_value

register_pickle_by_value(__name__)

SEEDING_PASSES = 4
SEEDS_PER_CLUSTER = 16
NUM_RESTARTS = 32
# Stop iterating when at most this fraction of rows would be reassigned to another cluster.
CONVERGENCE_FRACTION = 0.002
# Points within this squared distance differ only by rounding error.
SAME_POINT_TOLERANCE = 1e-20


class KMeansModel(NamedTuple):
    """Rows are assigned to the nearest of ``centres``. ``means`` and ``sizes`` describe the resulting clusters."""

    centres: np.ndarray
    means: np.ndarray
    sizes: np.ndarray


def fit_clusters(
    df: DataFrame, key_cols: tuple[str, ...], column: str, k: int
) -> KMeansModel:
    """Fit ``k`` non-empty clusters to the arrays in ``column``, or one per distinct array if there are fewer.

    ``df`` must not be empty and is scanned once per pass.
    """
    points = df.select(column)
    seeds = _sample_seeds(df, key_cols, column, SEEDS_PER_CLUSTER * k)
    centres = _choose_initial_centres(
        *_means_and_sizes(_compute_cluster_stats(points, seeds, previous=seeds[:1])), k
    )
    stats = _compute_cluster_stats(points, centres, previous=centres)
    # Each iteration reduces the sum of squared distances, so the loop terminates.
    while True:
        means, sizes = _means_and_sizes(stats)
        model = KMeansModel(centres[[row.cluster for row in stats]], means, sizes)

        # Reinitialize an empty cluster at the point farthest from its assigned centre.
        outlier = max(row.outlier for row in stats)
        has_all_clusters = len(stats) == k or outlier.distance <= SAME_POINT_TOLERANCE
        centres = means if has_all_clusters else np.vstack([means, outlier.point])
        stats = _compute_cluster_stats(points, centres, previous=model.centres)
        if (
            has_all_clusters
            and sum(row.moved for row in stats) <= CONVERGENCE_FRACTION * sizes.sum()
        ):
            return model


def assign_cluster(model: KMeansModel, points: Column) -> Column:
    """Return a struct of each point's ``cluster_no`` (1 is the largest cluster) and ``distance`` to its mean."""
    labels = np.argsort(-model.sizes, kind="stable").argsort().astype(np.int32) + 1

    @F.arrow_udf("cluster_no int, distance double")
    def predict_cluster(batch: pa.Array) -> pa.Array:
        matrix = as_matrix(batch)
        nearest = _squared_distances(matrix, model.centres).argmin(axis=1)
        distance = np.linalg.norm(matrix - model.means[nearest], axis=1)
        return pa.StructArray.from_arrays(
            [labels[nearest], distance], ["cluster_no", "distance"]
        )

    return predict_cluster(points)


def _squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.column_stack([((points - centre) ** 2).sum(axis=1) for centre in centres])


def _means_and_sizes(stats: list[Row]) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.array([row.size for row in stats])
    return np.array([row.total for row in stats]) / sizes[:, None], sizes


def _sample_seeds(
    df: DataFrame, key_cols: tuple[str, ...], column: str, seeds_per_pass: int
) -> np.ndarray:
    """Sample seeds from all rows in several passes, weighted by squared distance to the nearest existing seed."""
    seeds = None
    for pass_index in range(SEEDING_PASSES):
        weight = (
            F.lit(1.0) if seeds is None else _distance_to_seeds(seeds, F.col(column))
        )
        # Weighted sampling without replacement: take the rows with the smallest Exp(1) variate divided by weight.
        exp_variate = -F.log(
            (F.pmod(F.xxhash64(*key_cols, F.lit(pass_index)), F.lit(2**53)) + 1) / 2**53
        )
        keyed_df = df.select(column, F.try_divide(exp_variate, weight).alias("wait"))
        sample = as_matrix(
            keyed_df.orderBy(F.asc_nulls_last("wait"), column)
            .limit(seeds_per_pass)
            .toArrow()[column]
        )
        seeds = np.unique(
            sample if seeds is None else np.vstack([seeds, sample]), axis=0
        )
    return seeds


def _distance_to_seeds(seeds: np.ndarray, points: Column) -> Column:
    @F.arrow_udf("double")
    def min_squared_distance(batch: pa.Array) -> pa.Array:
        return pa.array(_squared_distances(as_matrix(batch), seeds).min(axis=1))

    return min_squared_distance(points)


def _choose_initial_centres(
    points: np.ndarray, weights: np.ndarray, k: int
) -> np.ndarray:
    """Run k-means++ several times on the weighted points and return the centres with the lowest cost."""

    def run_kmeans(random_seed: int) -> tuple[float, np.ndarray]:
        rng = np.random.default_rng(random_seed)
        centres = rng.choice(points, 1, p=weights / weights.sum())
        while (
            len(centres) < k
            and (min_distances := _squared_distances(points, centres).min(axis=1)).max()
            > SAME_POINT_TOLERANCE
        ):
            centres = np.vstack(
                [
                    centres,
                    rng.choice(
                        points, p=weights * min_distances / (weights @ min_distances)
                    ),
                ]
            )
        cost = np.inf
        while (
            new_cost := weights
            @ (distances := _squared_distances(points, centres)).min(axis=1)
        ) < cost:
            cost, nearest = new_cost, distances.argmin(axis=1)
            masks = (nearest == cluster for cluster in np.unique(nearest))
            centres = np.array(
                [np.average(points[mask], 0, weights[mask]) for mask in masks]
            )
        return cost, centres

    return min(map(run_kmeans, range(NUM_RESTARTS)), key=lambda result: result[0])[1]


def _compute_cluster_stats(
    points: DataFrame, centres: np.ndarray, previous: np.ndarray
) -> list[Row]:
    """Return the size, vector sum, reassigned point count and farthest point of each non-empty cluster."""

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = as_matrix(batch.column(0))
            distances = _squared_distances(matrix, centres)
            nearest = distances.argmin(axis=1)
            prev_nearest = _squared_distances(matrix, previous).argmin(axis=1)
            for cluster in np.unique(nearest):
                mask = nearest == cluster
                members = matrix[mask]
                sq_errors = distances[mask, cluster]
                counts = {
                    "cluster": cluster,
                    "size": len(members),
                    "moved": (prev_nearest[mask] != cluster).sum(),
                }
                aggs = {
                    "total": members.sum(axis=0),
                    "distance": sq_errors.max(),
                    "point": members[sq_errors.argmax()],
                }
                yield pa.RecordBatch.from_pylist([counts | aggs])

    schema = "cluster bigint, size bigint, moved bigint, total array<double>, distance double, point array<double>"
    by_cluster = points.mapInArrow(aggregate_batches, schema).groupBy("cluster")
    stats = by_cluster.agg(
        F.sum("size").alias("size"),
        F.sum("moved").alias("moved"),
        F.expr(
            f"array({', '.join(f'sum(total[{index}])' for index in range(centres.shape[1]))})"
        ).alias("total"),
        F.max(F.struct("distance", "point")).alias("outlier"),
    )
    return sorted(stats.collect())
