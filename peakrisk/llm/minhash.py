"""MinHash LSH banding and exact intersection sizes for sets of word n-grams (shingles)."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from peakrisk.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    batch_by_bytes,
    concat_ranges,
)
from peakrisk.llm.words import WordBatch, mix

# Shingles shared by more than this many pairs are counted by matrix multiplication instead of pair by pair.
_DENSE_PAIRS = 256
_DENSE_COLUMNS = 1024
_SPARSE_ROWS = 1 << 16


def choose_bands(threshold: float, recall: float, max_hashes: int) -> tuple[int, int]:
    """Return ``(bands, rows)`` such that a pair at ``threshold`` collides with probability at least ``recall``.

    The collision probability is ``1 - (1 - threshold ** rows) ** bands``. More rows per band give fewer false
    positives, so this uses as many as ``max_hashes`` allows.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("The threshold must be in (0, 1] and the recall in (0, 1).")
    for rows in range(max_hashes, 0, -1):
        for bands in range(1, max_hashes // rows + 1):
            if 1 - (1 - threshold**rows) ** bands >= recall:
                return bands, rows
    raise ValueError(
        f"{max_hashes} hashes cannot reach a recall of {recall} at a similarity of {threshold}."
    )


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking texts whose word n-gram sets have a Jaccard similarity of at least ``threshold``.

    ``recall`` is the probability of finding a pair exactly at the threshold; it rises quickly for more similar pairs.
    A text with fewer than ``ngram`` words is treated as a single n-gram.
    """

    ngram: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    max_hashes: int = 128

    def shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated n-gram hashes of all texts, and the number of n-grams per text."""
        words = WordBatch(texts)
        is_start = words.room >= self.ngram
        is_start[words.bounds[:-1][words.counts > 0]] = True
        return words.ngrams(self.ngram)[is_start], np.maximum(
            words.counts - self.ngram + 1, words.counts > 0
        )

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Return each text's ``shingles`` count and LSH ``buckets``: one hash per band, or none if it has no words."""
        bands, rows = choose_bands(self.threshold, self.recall, self.max_hashes)
        shingles, sizes = self.shingles(texts)
        hashes = shingles.astype(np.uint32) | 1
        starts = lengths_to_offsets(sizes[sizes > 0])[:-1]
        # The hashes are already well mixed, so multiplying by an odd number is enough to get a new permutation.
        factors = (
            mix(np.arange(1, bands * rows + 1, dtype=np.uint64)).astype(np.uint32) | 1
        )
        signatures = np.array(
            [np.minimum.reduceat(hashes * factor, starts) for factor in factors]
        )
        buckets = np.arange(bands, dtype=np.uint64)[:, None] << 32
        for row in signatures.reshape(rows, bands, len(starts)):
            buckets = mix(buckets + row)
        bucket_lists = to_list_array(
            buckets.T.ravel().view(np.int64), lengths_to_offsets(bands * (sizes > 0))
        )
        return pa.StructArray.from_arrays(
            [sizes, bucket_lists], ["shingles", "buckets"]
        )

    def jaccard(self, left: pa.Array, right: pa.Array) -> np.ndarray:
        """Return the exact Jaccard similarity of the full shingle sets of ``left`` (rows) and ``right`` (columns)."""
        left_index = self._members(left)
        right_index = left_index if right is left else self._members(right)
        intersections = _count_shared_shingles(
            left_index, right_index, (len(left), len(right))
        )
        sizes = np.bincount(left_index[1], minlength=len(left))[:, None] + np.bincount(
            right_index[1], minlength=len(right)
        )
        return intersections / np.maximum(sizes - intersections, 1)

    def _members(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Build an inverted index of distinct (shingle, text index) pairs, sorted by shingle."""
        shingles, sizes = map(
            np.concatenate, zip(*map(self.shingles, batch_by_bytes(texts)))
        )
        order = np.argsort(shingles, kind="stable")
        shingles = shingles[order]
        text_ids = np.repeat(np.arange(len(texts)), sizes)[order]
        is_first = np.ones(len(order), bool)
        is_first[1:] = (shingles[1:] != shingles[:-1]) | (text_ids[1:] != text_ids[:-1])
        return shingles[is_first], text_ids[is_first]


def _count_shared_shingles(
    left: tuple, right: tuple, shape: tuple[int, int]
) -> np.ndarray:
    """Count the shingles shared by each pair of texts.

    Near-duplicates share most of their shingles, which are fastest to count by multiplying binary incidence matrices.
    """
    (left_shingles, left_ids), (right_shingles, right_ids) = left, right
    left_starts = np.flatnonzero(np.diff(left_shingles, prepend=left_shingles[:1] + 1))
    left_counts = np.diff(left_starts, append=len(left_ids))
    right_starts = np.searchsorted(right_shingles, left_shingles[left_starts])
    right_counts = (
        np.searchsorted(right_shingles, left_shingles[left_starts], "right")
        - right_starts
    )
    is_dense = left_counts * right_counts > _DENSE_PAIRS
    intersections = np.zeros(shape)

    def build_incidence(
        text_ids: np.ndarray, starts: np.ndarray, counts: np.ndarray, n_texts: int
    ) -> np.ndarray:
        matrix = np.zeros((len(starts), n_texts), np.float32)
        matrix[
            np.repeat(np.arange(len(starts)), counts),
            text_ids[concat_ranges(starts, counts)],
        ] = 1
        return matrix

    dense = np.flatnonzero(is_dense)
    for chunk in (
        np.array_split(dense, math.ceil(len(dense) / _DENSE_COLUMNS))
        if len(dense)
        else ()
    ):
        left_matrix = build_incidence(
            left_ids, left_starts[chunk], left_counts[chunk], shape[0]
        )
        intersections += left_matrix.T @ build_incidence(
            right_ids, right_starts[chunk], right_counts[chunk], shape[1]
        )

    starts = np.repeat(right_starts, left_counts)
    counts = np.repeat(right_counts * ~is_dense, left_counts)
    for offset in range(0, len(left_ids), _SPARSE_ROWS):
        chunk = slice(offset, offset + _SPARSE_ROWS)
        cells = (
            np.repeat(left_ids[chunk] * shape[1], counts[chunk])
            + right_ids[concat_ranges(starts[chunk], counts[chunk])]
        )
        intersections += np.bincount(cells, minlength=intersections.size).reshape(shape)
    return intersections
