"""Connected components for graphs with spatially local edges, such as edges between grid cells."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peakrisk.storage import materialize
from peakrisk.tasks import register_pickle_by_value

register_pickle_by_value(__name__)


def connected_components(
    edges: DataFrame, tilings: Sequence[Callable[[Column], Column]]
) -> DataFrame:
    """Return each ``node`` in the edge list (``a``, ``b``) with its ``component``, the smallest connected node ID.

    Each tiling maps a node to its tile. Tilings go from fine to coarse, and no edge may cross tiles in the last one.
    Each pass contracts the components within every tile in parallel and forwards only the cross-tile edges. A task
    therefore handles at most one tile's remaining edges, and the number of passes is independent of path length.
    """
    labels = None
    for tile_fn in tilings:
        is_same_tile = tile_fn(F.col("a")) == tile_fn(F.col("b"))
        edges_by_tile = (
            edges.where(is_same_tile)
            .withColumn("tile", tile_fn(F.col("a")))
            .groupBy("tile")
        )
        tile_labels = materialize(
            edges_by_tile.applyInArrow(contract, "node bigint, component bigint")
        )
        edges = _relabel(
            _relabel(edges.where(~is_same_tile), "a", tile_labels), "b", tile_labels
        ).distinct()
        if labels is None:
            labels = tile_labels
        else:
            labels = _relabel(labels, "component", tile_labels).unionByName(
                tile_labels.join(labels, "node", "left_anti")
            )
    return labels


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    joined = df.join(labels.toDF(column, "_merged"), column, "left")
    return joined.withColumn(column, F.coalesce("_merged", column)).select(*df.columns)


def contract(edges: pa.Table) -> pa.Table:
    """Find components within one task by union-find, linking each root to its smallest adjacent root until stable."""
    nodes, endpoints = np.unique(
        np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()]),
        return_inverse=True,
    )
    a, b = np.split(endpoints, 2)
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]
    return pa.table({"node": nodes, "component": nodes[root]})
