from itertools import combinations
from random import Random

import pyarrow as pa
import pytest

from peakrisk.llm.components import find_roots
from peakrisk.llm.jaccard import (
    drop_near_duplicates,
    link_documents,
    find_similar_pairs,
)
from peakrisk.llm.minhash import SimilarityConfig, choose_bands
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    mutate_text,
    collect_sorted_by_id,
    documents,
    prose,
    with_clashes,
)
from tests.llm.test_decontamination import tokenize_words

# Each block fits eight short texts, so a cluster of near-duplicates spans many blocks.
SMALL_BLOCKS = 8 * 512


def shingles(text: str | None) -> set:
    words = tokenize_words(text)
    return {words[start : start + 5] for start in range(max(len(words) - 4, 1))} - {()}


def jaccard(left: set, right: set) -> float:
    return len(left & right) / max(len(left | right), 1)


def _texts() -> list[str | None]:
    near_duplicates = [mutate_text(prose(0, 120), seed, seed % 5) for seed in range(90)]
    words = prose(1, 400).split()
    sliding_windows = [
        " ".join(words[start : start + 100]) for start in range(0, 300, 8)
    ]
    boilerplate = [
        f"{prose(2, 70)} {prose(seed, 15 + seed % 30)}" for seed in range(100, 140)
    ]
    at_threshold = [prose(3, 12), prose(3, 14), prose(3, 11)]
    texts = [
        *near_duplicates,
        *sliding_windows,
        *boilerplate,
        *at_threshold,
        *EDGE_CASE_TEXTS,
        "Short text!",
        "short, TEXT",
        "short text too",
    ]
    return Random(0).sample(texts, len(texts))


TEXTS = _texts()


@pytest.fixture(scope="module")
def links() -> dict[tuple[int, int], float]:
    shingle_sets = list(map(shingles, TEXTS))
    similarities = {
        (a, b): jaccard(shingle_sets[a], shingle_sets[b])
        for a, b in combinations(range(len(TEXTS)), 2)
    }
    texts = [text or "" for text in TEXTS]
    return {
        (a, b): score
        for (a, b), score in similarities.items()
        if score >= 0.8 or texts[a] == texts[b]
    }


@pytest.fixture(scope="module")
def classes(links) -> list[int]:
    labels = list(range(len(TEXTS)))
    while unmerged_edges := [(a, b) for a, b in links if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


@pytest.mark.parametrize("block_shingles", [SMALL_BLOCKS, 1 << 19])
def test_clusters_and_link_counts_match_brute_force(
    spark, links, classes, block_shingles
):
    linked_df = link_documents(
        with_clashes(documents(spark, TEXTS)), block_shingles=block_shingles
    )
    expected = [
        (doc_id, classes[doc_id], sum(doc_id in pair for pair in links))
        for doc_id in range(len(TEXTS))
    ]
    assert sorted(linked_df.collect()) == expected


def test_similar_pairs_match_brute_force(spark, links):
    canonical_ids = {[text or "" for text in TEXTS].index(text or "") for text in TEXTS}
    expected = [
        (a, b, score) for (a, b), score in links.items() if {a, b} <= canonical_ids
    ]
    assert 0.8 in links.values()
    assert (
        sorted(
            find_similar_pairs(
                documents(spark, TEXTS), block_shingles=SMALL_BLOCKS
            ).collect()
        )
        == expected
    )


@pytest.mark.parametrize("block_shingles", [SMALL_BLOCKS, 1 << 19])
def test_deduplication_keeps_first_document_per_cluster(spark, classes, block_shingles):
    docs_df = with_clashes(documents(spark, TEXTS))
    deduplicated_df = drop_near_duplicates(docs_df, block_shingles=block_shingles)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert sorted(row[:2] for row in deduplicated_df.collect()) == [
        (doc_id, TEXTS[doc_id]) for doc_id in sorted(set(classes))
    ]


def test_handles_null_and_duplicate_ids_and_very_long_texts(spark):
    long_text = prose(7, 300_000)
    rows = [
        (5, "a row"),
        (5, "a row"),
        (5, "same id"),
        (None, "no id"),
        (None, long_text),
        (8, mutate_text(long_text, 1, 2000)),
    ]
    docs_df = spark.createDataFrame(rows, DOCUMENTS_SCHEMA)
    actual = sorted(map(tuple, link_documents(docs_df).collect()), key=str)
    assert actual == [
        (5, 5, 0),
        (5, 5, 1),
        (5, 5, 1),
        (8, 8, 1),
        (None, 8, 1),
        (None, None, 0),
    ]
    assert sorted(
        (row.doc_id for row in drop_near_duplicates(docs_df).collect()), key=str
    ) == [5, 5, 8, None]


def test_empty_tables_and_texts_without_words(spark):
    assert link_documents(documents(spark, [])).collect() == []
    assert collect_sorted_by_id(
        drop_near_duplicates(documents(spark, [None, "", "!"])), "doc_id"
    ) == [0, 2]


def test_similarities_are_exact_for_frequent_and_rare_shingles():
    texts = [text or "" for text in TEXTS]
    expected = [
        [jaccard(shingles(left), shingles(right)) for right in texts[60:]]
        for left in texts[:100]
    ]
    assert (
        SimilarityConfig().jaccard(pa.array(texts[:100]), pa.array(texts[60:])).tolist()
        == expected
    )


def test_chooses_lsh_bands_for_target_recall():
    assert choose_bands(0.8, 0.9999, 128) == (24, 5)
    assert choose_bands(1.0, 0.9, 16) == (1, 16)
    with pytest.raises(ValueError, match="cannot reach"):
        choose_bands(0.1, 0.9999, 8)


def test_lsh_collision_rate_at_threshold_matches_target_recall():
    sketch = SimilarityConfig(recall=0.9).sketch
    short_sketches, long_sketches = (
        sketch(pa.array([prose(seed, num_words) for seed in range(2000)]))
        for num_words in (84, 104)
    )
    bucket_pairs = zip(
        short_sketches.field("buckets").to_pylist(),
        long_sketches.field("buckets").to_pylist(),
    )
    assert 0.88 < sum(bool(set(a) & set(b)) for a, b in bucket_pairs) / 2000 < 0.94


def test_finds_connected_component_roots_for_path_and_star_graphs(spark):
    path_nodes = Random(0).sample(range(200), 200)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((999, leaf) for leaf in range(500, 600)),
        (700, 700),
    ]
    roots = find_roots(
        spark.createDataFrame(edges, "node bigint, root bigint")
    ).collect()
    assert sorted(roots) == [(node, 0) for node in range(1, 200)] + [
        (node, 500) for node in [*range(501, 600), 999]
    ]
