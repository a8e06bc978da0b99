import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from peakrisk.llm.mtree import BestFirstSearch, bulk_load
from peakrisk.llm.search import build_index, quantize, top_inner_products
from tests.llm.corpus import with_clashes

INTEGER_VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(rows, queries, k):
    results = []
    for query_id, query in queries:
        candidates = [row for row in rows if row[0] != query_id]
        scored = sorted(
            (-sum(map(math.prod, zip(query, vector))), vec_id)
            for vec_id, vector in candidates
        )
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(scored[:k], 1)
        ]
    return sorted(results)


def search(spark, rows, queries, k, schema=INTEGER_VECTORS_SCHEMA):
    index = build_index(
        with_clashes(spark.createDataFrame(rows, schema)), tree_rows=150, page_entries=4
    )
    top_k_df = top_inner_products(
        index, with_clashes(spark.createDataFrame(queries, schema)), k, block_rows=20
    )
    return sorted(map(tuple, top_k_df.collect()))


def test_search_across_trees_and_blocks_matches_brute_force_with_ties_and_skew(spark):
    rng = np.random.default_rng(0)
    vectors = (rng.integers(-3, 4, (600, 4)) * rng.integers(1, 4, (600, 1))).tolist()
    rows = [
        (vec_id, [5, 5, 0, 1] if vec_id % 3 == 0 else vector)
        for vec_id, vector in enumerate(vectors)
    ]
    rows.append((600, [0, 0, 0, 0]))
    assert search(spark, rows, rows[::10], 5) == brute_force_top_k(rows, rows[::10], 5)


def test_scores_are_exact_beyond_double_precision(spark):
    rows = [(0, [2**30, 1]), (1, [2**30, 2]), (2, [2**30, 3]), (3, [-(2**30), 1])]
    assert search(spark, rows, rows, 2) == brute_force_top_k(rows, rows, 2)


def test_search_ignores_invalid_and_duplicate_rows(spark):
    valid = [(1, [1.0, 2.0]), (2, [0.5]), (3, []), (4, [-1.0, 1.0, 9.0])]
    invalid = [
        (None, [9.0, 9.0]),
        (5, None),
        (6, [None, 1.0]),
        (7, [math.nan, 1.0]),
        (8, [math.inf, 1.0]),
    ]
    rows = valid + invalid + valid[:1]
    assert search(
        spark, rows, rows, 5, "vec_id bigint, vector array<double>"
    ) == brute_force_top_k(valid, valid, 5)


@pytest.mark.parametrize(
    "rows, queries",
    [([], []), ([(1, [1])], []), ([], [(1, [1])]), ([(1, [1])], [(1, [1])])],
)
def test_search_returns_no_rows_without_queries_or_candidates(spark, rows, queries):
    assert search(spark, rows, queries, 3) == []


def test_quantize_rounds_down(spark):
    df = spark.createDataFrame(
        [([0.5, -0.001, 1e30],), ([math.nan],), ([None],), (None,)], "x array<float>"
    )
    assert [row[0] for row in df.select(quantize(F.col("x"), 256)).collect()] == [
        [128, -1, 2**63 - 1],
        *[None] * 3,
    ]


def test_mtree_radii_cover_subtrees_and_prune_search_on_clustered_data():
    rng = np.random.default_rng(1)
    vectors = rng.integers(-1000, 1000, (40, 8))[np.arange(4000) % 40] + rng.integers(
        -20, 20, (4000, 8)
    )
    tree = bulk_load(np.arange(4000), vectors, 16)
    points = np.column_stack([tree.vector, tree.lift])

    def validate_and_collect_leaves(entry: int) -> list[int]:
        if tree.child[entry] < 0:
            return [entry]
        children = np.flatnonzero(tree.page == tree.child[entry])
        assert len(children) <= 16
        assert tree.parent_distance[children] == pytest.approx(
            np.linalg.norm(points[children] - points[entry], axis=1)
        )
        leaves = [
            leaf for child in children for leaf in validate_and_collect_leaves(child)
        ]
        assert np.linalg.norm(
            points[leaves] - points[entry], axis=1
        ).max() == pytest.approx(tree.radius[entry])
        return leaves

    leaves = [
        leaf
        for entry in np.flatnonzero(tree.page == 0)
        for leaf in validate_and_collect_leaves(entry)
    ]
    assert sorted(tree.vec_id[leaves]) == list(range(4000))
    result = BestFirstSearch(tree, np.array([-1]), vectors[:1], 5)
    assert result.scores[0].tolist() == sorted(vectors @ vectors[0], reverse=True)[:5]
    assert result.products < 1000
