"""Exact top-k inner product search over a forest of M-trees.

Vectors are hash-partitioned into trees of bounded size, which are built once and stored as a table of pages. Queries
are hash-partitioned into blocks, each task searches one tree for one block, and the per-tree results are merged.
Neither side is broadcast or collected, and identical vectors are distributed across all trees.
"""

import math
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from peakrisk.llm.batches import to_list_array
from peakrisk.llm.mtree import MTree, BestFirstSearch, bulk_load
from peakrisk.operators.dedup import top_per_key
from peakrisk.storage import materialize

_ENTRY_SCHEMA = "tree bigint, page bigint, child bigint, radius double, parent_distance double, lift double, vec_id bigint"


@dataclass(frozen=True)
class VectorIndex:
    """A forest of M-trees. ``entries`` holds the :class:`MTree` fields and a ``tree`` id from 0 to ``trees - 1``."""

    entries: DataFrame
    trees: int


def _is_finite_vector(vector: Column) -> Column:
    return F.forall(vector, lambda x: F.abs(x.cast("double")) < math.inf)


def quantize(vector: Column, scale: int) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if the vector contains a null, NaN or infinity."""
    return F.when(
        _is_finite_vector(vector),
        F.transform(vector, lambda x: F.floor(scale * x.cast("double"))),
    )


def build_index(
    vectors: DataFrame, *, tree_rows: int = 16_384, page_entries: int = 64
) -> VectorIndex:
    """Build an index from the ``vec_id`` and ``vector`` columns.

    Rows with a null id or vector, or with a null or non-finite component, are dropped, and the rest are deduplicated.
    Shorter vectors are zero-padded. The same rules apply to queries.
    """
    if page_entries < 2:
        raise ValueError("A page must hold at least two entries.")

    def build_tree(table: pa.Table) -> pa.Table:
        table = table.sort_by("vec_id")
        tree = bulk_load(
            table["vec_id"].to_numpy(),
            _to_matrix(table["vector"], _max_dimension(table)),
            page_entries,
        )
        vector = to_list_array(
            tree.vector.ravel(), np.arange(len(tree.page) + 1) * tree.vector.shape[1]
        )
        return pa.table(
            {
                "tree": pa.repeat(table["tree"][0], len(tree.page)),
                **vars(tree),
                "vector": vector,
            }
        )

    bucketed, num_trees = _assign_groups(vectors, "tree", tree_rows)
    entries = bucketed.groupBy("tree").applyInArrow(
        build_tree, f"{_ENTRY_SCHEMA}, vector array<{_component_type(vectors)}>"
    )
    return VectorIndex(materialize(entries), num_trees)


def top_inner_products(
    index: VectorIndex, queries: DataFrame, k: int, *, block_rows: int = 8192
) -> DataFrame:
    """Return up to ``k`` best matches per query as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    ``queries`` must have ``vec_id`` and ``vector`` columns. Rows with the query's own id are excluded, and ties are
    broken by ascending id. Integer vectors produce exact 64-bit scores that saturate on overflow; other vectors
    produce doubles.
    """

    def search_tree(entries: pa.Table, block: pa.Table) -> pa.Table:
        if not entries.num_rows or not block.num_rows:
            return pa.table({})
        entries, dimension = entries.sort_by("page"), max(
            _max_dimension(entries), _max_dimension(block)
        )
        columns = {
            field.name: entries[field.name].to_numpy()
            for field in fields(MTree)
            if field.name != "vector"
        }
        tree = MTree(**columns, vector=_to_matrix(entries["vector"], dimension))
        search = BestFirstSearch(
            tree, block["vec_id"].to_numpy(), _to_matrix(block["vector"], dimension), k
        )
        query_keys = block.select(["vec_id", "variant"]).take(
            search.is_found.nonzero()[0]
        )
        matches = search.vec_ids[search.is_found], search.scores[search.is_found]
        return pa.table(
            [*query_keys.columns, *matches], ["query_id", "variant", "vec_id", "score"]
        )

    bucketed, num_blocks = _assign_groups(queries, "block", block_rows)
    grouped_entries = index.entries.withColumn(
        "block", _explode_group_ids(num_blocks)
    ).groupBy("tree", "block")
    replicated_queries = bucketed.withColumn(
        "variant", F.xxhash64("vector")
    ).withColumn("tree", _explode_group_ids(index.trees))
    score_type = (
        "bigint"
        if _component_type(queries) == _component_type(index.entries) == "bigint"
        else "double"
    )
    candidates = grouped_entries.cogroup(
        replicated_queries.groupBy("tree", "block")
    ).applyInArrow(
        search_tree,
        f"query_id bigint, variant bigint, vec_id bigint, score {score_type}",
    )
    top_k = top_per_key(
        candidates, ["query_id", "variant"], [F.desc("score"), "vec_id"], k
    )
    return top_k.select("query_id", F.col("rank_no").alias("rank"), "vec_id", "score")


def _component_type(df: DataFrame) -> str:
    return (
        "bigint"
        if isinstance(df.schema["vector"].dataType.elementType, IntegralType)
        else "double"
    )


def _assign_groups(
    df: DataFrame, group_col: str, rows_per_group: int
) -> tuple[DataFrame, int]:
    """Return the distinct valid rows with a hash-based group id in ``group_col``, and the number of groups."""
    typed = df.select(
        F.col("vec_id").cast("bigint"),
        F.col("vector").cast(f"array<{_component_type(df)}>"),
    )
    valid = typed.where(
        F.col("vec_id").isNotNull() & _is_finite_vector(F.col("vector"))
    ).distinct()
    num_groups = max(1, math.ceil(df.count() / rows_per_group))
    return (
        valid.withColumn(
            group_col, F.pmod(F.xxhash64("vec_id", "vector"), F.lit(num_groups))
        ),
        num_groups,
    )


def _explode_group_ids(num_groups: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_groups - 1).cast("bigint")))


def _max_dimension(table: pa.Table) -> int:
    return pc.max(pc.list_value_length(table["vector"])).as_py()


def _to_matrix(vectors: pa.ChunkedArray, dimension: int) -> np.ndarray:
    values = pc.list_flatten(vectors).to_numpy()
    matrix = np.zeros((len(vectors), dimension), values.dtype)
    matrix[np.arange(dimension) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        values
    )
    return matrix
