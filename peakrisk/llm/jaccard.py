"""Similarity self-join of documents on the Jaccard similarity of their word n-grams, using MinHash LSH.

1. Deduplicate identical texts into one node each, and assign each node one bucket per band.
2. Shuffle the band hashes without the texts, and drop buckets that contain a single node.
3. Assign each node to its largest bucket (its home bucket). Also send it as a probe to the home buckets of the nodes
   it shares a bucket with, if those are larger. Every candidate pair is then compared in exactly one bucket, and a
   text is shuffled once or twice instead of once per band.
4. Split each bucket into blocks of bounded size. A task verifies one pair of blocks (a tile) on the full n-gram sets
   and returns one row per text, never per pair, so a huge group of near-duplicates becomes many small tasks.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from peakrisk.llm.batches import (
    map_texts,
    unique_column_name,
    text_digest,
    sanitize_text,
)
from peakrisk.llm.components import find_roots
from peakrisk.llm.minhash import SimilarityConfig
from peakrisk.operators.components import contract
from peakrisk.storage import materialize

BLOCK_SHINGLES = 1 << 19
# Each text counts as at least this many shingles, which also bounds the number of texts in a block.
_MIN_WEIGHT = 512


def link_documents(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return the id, ``class_id`` and ``n_links`` (number of other linked rows) for each row of ``docs``.

    A class is a connected component of the similarity graph, identified by its minimum id. Rows with identical texts
    are always linked. This includes duplicate rows, as well as null, empty and wordless texts, which have no other
    links. Ids may be null or duplicated. Exact link counting is quadratic in the number of distinct texts in a group.
    """
    join = _SimilarityJoin(docs, similarity, doc_id, text, block_shingles)
    matches = materialize(join.verify(join.meetings))
    link_counts = matches.groupBy("node").agg(F.sum("links").alias("links"))
    nodes = join.classes(find_roots(matches)).join(link_counts, "node", "left")
    n_links = F.col("copies") - 1 + F.coalesce("links", F.lit(0))
    by_digest = nodes.select(
        "digest", F.col("first.id").alias("class_id"), n_links.alias("n_links")
    )
    return join.rows.join(by_digest, "digest").select(
        F.col("id").alias(doc_id), "class_id", "n_links"
    )


def find_similar_pairs(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return ``left_id``, ``right_id`` and ``jaccard`` for each similar pair of distinct texts.

    Each distinct text is identified by its minimum document id.
    """

    def find_tile_pairs(tile: pa.Table) -> pa.Table:
        left, right, jaccard = _links(tile, similarity)
        return pa.table(
            {
                "left": tile["node"].take(left),
                "right": tile["node"].take(right),
                "jaccard": jaccard,
            }
        )

    join = _SimilarityJoin(docs, similarity, doc_id, text, block_shingles)
    pairs = join.tiles(join.meetings).applyInArrow(
        find_tile_pairs, "left bigint, right bigint, jaccard double"
    )
    for side in ("left", "right"):
        pairs = pairs.join(
            join.nodes.select(
                F.col("node").alias(side), F.col("id").alias(f"{side}_id")
            ),
            side,
        )
    id_cols = "left_id", "right_id"
    return pairs.select(
        F.least(*id_cols).alias("left_id"),
        F.greatest(*id_cols).alias("right_id"),
        "jaccard",
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Keep the row with the minimum id, unchanged, from each connected component of :func:`link_documents`.

    Ties are broken arbitrarily. Texts that are already connected need no comparison, so a multi-block bucket is first
    compared against one block. Only the texts outside its largest component are then compared with all others. This
    keeps the work linear for a huge group of near-duplicates.
    """
    join = _SimilarityJoin(docs, similarity, doc_id, text, block_shingles)
    roots = find_roots(join.verify(join.meetings, F.col("low") == 0))
    large_buckets = join.meetings.where("home_blocks > 1")
    if not large_buckets.isEmpty():
        matches = join.verify(
            join.seat(_mark_largest_class_as_probes(large_buckets, roots))
        )
        roots = find_roots(roots.union(matches.select("node", "root")))

    key = unique_column_name(docs, "digest")
    duplicates = (
        join.classes(roots)
        .where("digest != first.digest")
        .select(F.col("digest").alias(key))
    )
    packed = docs.select(
        text_digest(text).alias(key),
        _id_sort_key(F.col(doc_id)).alias("id"),
        F.struct("*").alias("row"),
    )
    distinct = packed.groupBy(key).agg(F.min_by("row", "id").alias("row"))
    return distinct.join(materialize(duplicates), key, "left_anti").select("row.*")


def _id_sort_key(doc_id: Column, *tiebreakers: str) -> Column:
    return F.struct(
        doc_id.isNull().alias("is_missing"), doc_id.alias("id"), *tiebreakers
    )


class _SimilarityJoin:
    """The narrow, materialized tables of one similarity join.

    ``rows`` has one row per document, ``nodes`` has one per distinct text, and ``meetings`` assigns nodes to buckets
    and blocks.
    """

    def __init__(
        self,
        docs: DataFrame,
        similarity: SimilarityConfig,
        doc_id: str,
        text: str,
        block_shingles: int,
    ):
        self._similarity = similarity
        self._block_shingles = block_shingles
        digest = text_digest(text).alias("digest")
        self._texts = docs.select(
            digest, sanitize_text(text).alias("text")
        ).dropDuplicates(["digest"])

        sketch = map_texts(
            similarity.sketch, text, "shingles bigint, buckets array<bigint>"
        )
        self.rows = materialize(
            docs.select(F.col(doc_id).alias("id"), digest, sketch.alias("sketch"))
        )
        distinct = self.rows.groupBy("digest").agg(
            F.min("id").alias("id"),
            F.count("*").alias("copies"),
            F.first("sketch").alias("sketch"),
        )
        # These ids are stable because the table is materialized before anything reads them.
        node = F.monotonically_increasing_id().alias("node")
        self.nodes = materialize(
            distinct.select(node, "digest", "id", "copies", "sketch.*")
        )
        self.meetings = self.seat(_assign_buckets(self.nodes))

    def seat(self, assignments: DataFrame) -> DataFrame:
        """Hash-partition the nodes of each ``host`` bucket into blocks: ``at_home`` nodes first, then probes."""
        assignments = materialize(
            assignments.join(self.nodes.drop("id", "buckets"), "node")
        )
        weight = F.least(
            F.greatest("shingles", F.lit(_MIN_WEIGHT)), F.lit(self._block_shingles)
        )

        def count_blocks(condition: Column) -> Column:
            return F.ceil(
                F.sum(F.when(condition, weight).otherwise(0)) / self._block_shingles
            )

        bucket_stats = assignments.groupBy("host").agg(
            F.count("*").alias("present"),
            count_blocks(F.col("at_home")).alias("home_blocks"),
            count_blocks(~F.col("at_home")).alias("visitor_blocks"),
        )
        digest_hash = F.xxhash64("digest")
        block = F.when(F.col("at_home"), F.pmod(digest_hash, "home_blocks"))
        block = block.otherwise(
            F.col("home_blocks") + F.pmod(digest_hash, "visitor_blocks")
        )
        candidate_buckets = materialize(
            bucket_stats.where("present > 1 AND home_blocks > 0")
        )
        return assignments.join(candidate_buckets, "host").withColumn("block", block)

    def tiles(
        self, assignments: DataFrame, predicate: Column | None = None
    ) -> GroupedData:
        """Group texts by ``host`` bucket and block pair (``low``, ``high``).

        Probe blocks are not paired with each other, because those candidates are compared elsewhere.
        """
        n_blocks = F.col("home_blocks") + F.when(
            F.col("at_home"), F.col("visitor_blocks")
        ).otherwise(0)
        paired = assignments.join(self._texts, "digest").withColumn(
            "other", F.explode(F.sequence(F.lit(0), n_blocks - 1))
        )
        low = F.least("block", "other").alias("low")
        high = F.greatest("block", "other").alias("high")
        tiles = paired.select("host", low, high, "block", "node", "copies", "text")
        return (tiles if predicate is None else tiles.where(predicate)).groupBy(
            "host", "low", "high"
        )

    def verify(
        self, assignments: DataFrame, predicate: Column | None = None
    ) -> DataFrame:
        """Return each linked ``node`` per tile, with its tile-local ``root`` and count of linked rows (``links``)."""
        similarity = self._similarity

        def summarize_tile(tile: pa.Table) -> pa.Table:
            left, right, _ = _links(tile, similarity)
            nodes = tile["node"].to_numpy()
            copies = tile["copies"].to_numpy()
            links = np.bincount(left, copies[right], len(tile)) + np.bincount(
                right, copies[left], len(tile)
            )
            linked, root = (
                column.to_numpy()
                for column in contract(pa.table({"a": left, "b": right})).columns
            )
            return pa.table(
                {
                    "node": nodes[linked],
                    "root": nodes[root],
                    "links": links[linked].astype(np.int64),
                }
            )

        return self.tiles(assignments, predicate).applyInArrow(
            summarize_tile, "node bigint, root bigint, links bigint"
        )

    def classes(self, roots: DataFrame) -> DataFrame:
        """Return the nodes with ``first``, the ``id`` and ``digest`` of their component's representative text."""
        joined = self.nodes.drop("shingles", "buckets").join(roots, "node", "left")
        nodes = joined.withColumn("root", F.coalesce("root", "node"))
        representatives = nodes.groupBy("root").agg(
            F.min(_id_sort_key(F.col("id"), "digest")).alias("first")
        )
        return nodes.join(materialize(representatives), "root")


def _assign_buckets(nodes: DataFrame) -> DataFrame:
    """Assign each ``node`` to the ``host`` buckets it is compared in, flagging its home bucket with ``at_home``."""
    members = nodes.select("node", F.explode("buckets").alias("bucket"))
    shared_buckets = materialize(members.groupBy("bucket").count().where("count > 1"))
    largest = F.max(F.struct("count", "bucket")).over(Window.partitionBy("node"))
    with_home = materialize(
        members.join(shared_buckets, "bucket").select(
            "node", "bucket", largest.alias("home")
        )
    )
    home_buckets = with_home.select("bucket", F.col("home").alias("other")).distinct()
    assignments = with_home.join(home_buckets, "bucket").where("other >= home")
    return assignments.selectExpr(
        "node", "other.bucket AS host", "other = home AS at_home"
    ).distinct()


def _mark_largest_class_as_probes(
    assignments: DataFrame, roots: DataFrame
) -> DataFrame:
    """Mark the members of each bucket's largest component as probes, so they are not compared with each other."""
    members = assignments.join(roots, "node", "left").select(
        "host", "node", F.coalesce("root", "node").alias("root")
    )
    largest = (
        members.groupBy("host", "root")
        .count()
        .groupBy("host")
        .agg(F.max_by("root", "count").alias("largest"))
    )
    return members.join(materialize(largest), "host").selectExpr(
        "node", "host", "root != largest AS at_home"
    )


def _links(
    tile: pa.Table, similarity: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices and similarity of each match between a tile's blocks, or within its single block."""
    low, high = (
        np.flatnonzero(pc.equal(tile["block"], tile[side])) for side in ("low", "high")
    )
    texts = tile["text"].combine_chunks()
    if tile["low"][0] == tile["high"][0]:
        jaccard = np.triu(similarity.jaccard(texts, texts), 1)
    elif len(low) and len(high):
        jaccard = similarity.jaccard(texts.take(low), texts.take(high))
    else:
        jaccard = np.zeros((0, 0))
    left, right = np.nonzero(jaccard >= similarity.threshold)
    return low[left], high[right], jaccard[left, right]
