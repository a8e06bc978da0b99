"""Split batches of texts into words and compute 64-bit n-gram hashes."""

import string

import numpy as np
import pyarrow as pa

from peakrisk.llm.batches import (
    strings_to_bytes,
    bytes_to_strings,
    lengths_to_offsets,
    add_prefix_and_suffix,
    concat_ranges,
)

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def build_normalization_table(word_characters: str) -> np.ndarray:
    """Build a byte lookup table that lowercases A-Z, then maps ASCII bytes not in ``word_characters`` to a space."""
    lowered = bytes(range(256)).lower()
    return np.array(
        [
            byte if byte > 127 or chr(byte) in word_characters else 32
            for byte in lowered
        ],
        np.uint8,
    )


_NORMALIZATION_TABLE = build_normalization_table(string.ascii_lowercase + string.digits)


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit permutation in which each input bit affects every output bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


class WordBatch:
    """The words in a batch of texts, indexed consecutively across the batch.

    A word is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. ``bounds`` holds the word
    offsets of each text, and ``room`` holds the number of words from each word (inclusive) to the end of its text.
    """

    def __init__(self, texts: pa.Array):
        data, text_offsets = strings_to_bytes(
            add_prefix_and_suffix(texts, b" ", b" " * 8)
        )
        self._data = _NORMALIZATION_TABLE[data]
        is_separator = self._data == 32
        self._edges = np.flatnonzero(is_separator[1:] != is_separator[:-1]) + 1
        self.bounds = np.searchsorted(self._edges[::2], text_offsets)
        self.counts = np.diff(self.bounds)
        self.room = np.repeat(self.bounds[1:], self.counts) - np.arange(self.bounds[-1])
        self._hashes = self._hash_words()

    def _hash_words(self) -> np.ndarray:
        """Hash each word by mixing its 8-byte chunks and summing the results."""
        starts, ends = self._edges[::2], self._edges[1::2]
        chunk_counts = (ends - starts + 7) >> 3
        chunk_index = concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
        offsets = np.repeat(starts, chunk_counts) + 8 * chunk_index
        excess_bits = 8 * np.maximum(offsets + 8 - np.repeat(ends, chunk_counts), 0)
        uint64_view = np.ndarray(len(self._data) - 7, "<u8", self._data, strides=1)
        values = (
            uint64_view[offsets] << excess_bits.view(np.uint64)
        ) + chunk_index.view(np.uint64) * _GOLDEN_RATIO
        return np.add.reduceat(mix(values), lengths_to_offsets(chunk_counts)[:-1])

    def ngrams(self, n: int) -> np.ndarray:
        """Return the hash of the n-gram starting at each word, truncating n-grams at the end of each text."""
        hashes = self._hashes.copy()
        for offset in range(1, n):
            hashes *= _GOLDEN_RATIO
            np.add(
                hashes[:-offset],
                self._hashes[offset:],
                out=hashes[:-offset],
                where=self.room[:-offset] > offset,
            )
        return mix(hashes)

    def spelling(self, indices: np.ndarray) -> pa.Array:
        """Return the normalized words at the given indices."""
        separators_and_words = bytes_to_strings(
            self._data, np.concatenate([[0], self._edges])
        )
        return separators_and_words.take(2 * indices + 1).cast(pa.string())
