"""Byte-level BPE encoding by tree concatenation, and decoding.

A long text is recursively bisected, ignoring word boundaries, and the leaves are encoded in parallel tasks. The halves
are then merged bottom-up. Only tokens near a split point can be wrong, so a window around it is re-encoded, and doubled
until its ends match the existing tokens of both halves.

This check makes the result exact: a token sequence is the BPE encoding of its text if each adjacent pair is, and every
pair in the merged sequence occurs in one of the three encodings, away from that encoding's boundaries.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peakrisk.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    document_join_key,
    map_texts,
    unique_column_name,
    sanitize_text,
)
from peakrisk.llm.vocabulary import PieceCache, Vocabulary
from peakrisk.llm.word_encoder import WordEncoder, decode_token_bytes
from peakrisk.schemas import to_ddl

_CACHE_BYTES = 2 << 20
_BATCH_TOKENS = 1 << 20

# The byte-level split pattern looks at up to four characters (four bytes each) on either side of a boundary.
_PATTERN_CONTEXT_LENGTH = 16


class ByteBpe:
    """A lossless byte-level BPE tokenizer: concatenating the token bytes reproduces the input text."""

    def __init__(self, vocabulary: Vocabulary):
        settings = vocabulary.settings
        pre_tokenizer = settings.get("pre_tokenizer") or {}
        added_tokens = settings.get("added_tokens", [])
        strips_whitespace = any(
            token["lstrip"] or token["rstrip"] for token in added_tokens
        )
        if (
            pre_tokenizer.get("type") != "ByteLevel"
            or pre_tokenizer["add_prefix_space"]
            or settings["normalizer"]
            or strips_whitespace
        ):
            raise ValueError(
                "Tree concatenation needs a byte-level BPE that neither normalises nor pads its input."
            )
        token_bytes = decode_token_bytes(settings["model"]["vocab"]) | {
            token["id"]: token["content"].encode() for token in added_tokens
        }

        self._vocabulary = vocabulary
        self._ids = PieceCache(WordEncoder(vocabulary), _CACHE_BYTES)
        # Unknown ids map to the extra, empty entry at the end.
        self._spellings = pa.array(
            [
                token_bytes.get(token_id, b"")
                for token_id in range(max(token_bytes) + 2)
            ],
            pa.binary(),
        )
        # Each token has at least one byte, so this many tokens cover the effects of splitting a word or special token.
        self._guard = (
            _PATTERN_CONTEXT_LENGTH
            + max((len(token_bytes[token["id"]]) for token in added_tokens), default=0)
            + 2
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        pieces, offsets = self._vocabulary.split(texts)
        ids = self._ids(pieces)
        return to_list_array(ids.values, ids.offsets.to_numpy()[offsets])

    def decode(self, sequences: pa.Array) -> pa.Array:
        unknown_id = len(self._spellings) - 1
        ids = sequences.flatten().fill_null(unknown_id).to_numpy()
        token_bytes = self._spellings.take(
            np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        )
        text_bytes = pc.binary_join(
            to_list_array(token_bytes, lengths_to_offsets(_list_lengths(sequences))),
            pa.scalar(b""),
        )
        return pa.array(
            [text.decode(errors="replace") for text in text_bytes.to_pylist()],
            pa.string(),
        )

    def concatenate(self, leaves: Sequence[np.ndarray]) -> np.ndarray:
        """Merge the encodings of consecutive chunks into the encoding of the full text."""
        if len(leaves) == 1:
            return leaves[0]
        middle = len(leaves) // 2
        return self._join(
            self.concatenate(leaves[:middle]), self.concatenate(leaves[middle:])
        )

    def _join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ids = np.concatenate([left, right])
        guard = self._guard
        radius = 2 * self._guard
        while True:
            start = self._character_edge(ids, len(left) - radius, -1)
            stop = self._character_edge(ids, len(left) + radius, 1)
            old_ids = ids[start:stop]
            new_ids = self._vocabulary.ids(
                self.decode(pa.array([old_ids]))
            ).values.to_numpy()
            left_matches = start == 0 or np.array_equal(
                new_ids[:guard], old_ids[:guard]
            )
            right_matches = stop == len(ids) or np.array_equal(
                new_ids[-guard:], old_ids[-guard:]
            )
            if left_matches and right_matches:
                return np.concatenate([ids[:start], new_ids, ids[stop:]])
            radius *= 2

    def _character_edge(self, ids: np.ndarray, index: int, step: int) -> int:
        """Return the nearest token index in the direction of ``step`` that falls on a UTF-8 character boundary."""
        while (
            0 < index < len(ids)
            and self._spellings[ids[index]].as_py()[0] & 0xC0 == 0x80
        ):
            index += step
        return min(max(index, 0), len(ids))


def _list_lengths(sequences: pa.Array) -> np.ndarray:
    return sequences.value_lengths().fill_null(0).to_numpy()


def encode(
    docs: DataFrame,
    bpe: ByteBpe,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    leaf_bytes: int = 32 << 10,
    round_trip: bool = False,
) -> DataFrame:
    """Add ``token_ids``, identical to the tokenizers library's encoding of the full text; empty for null or empty text.

    A text of up to ``leaf_bytes`` is a single leaf and is encoded without a shuffle. Longer texts are shuffled by id
    and text, so that duplicate texts do not all land in one task; ids may be null or duplicated. Every row is returned,
    in no particular order. ``round_trip`` also adds ``decoded`` as :func:`decode` would, but avoids the second Python
    worker per task that a separate call would need.
    """
    output_schema = {"token_ids": "array<int>"} | (
        {"decoded": "string"} if round_trip else {}
    )

    def to_output_struct(ids: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            [ids, bpe.decode(ids)] if round_trip else [ids], list(output_schema)
        )

    def concatenate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for trees in batches:
            for tree in trees:
                yield to_output_struct(
                    pa.array(
                        [bpe.concatenate([leaf.values.to_numpy() for leaf in tree])]
                    )
                )

    def unpack_struct(result: Column) -> list[Column]:
        return [result[name].alias(name) for name in output_schema]

    docs = docs.drop(*output_schema)
    is_leaf = F.octet_length(sanitize_text(text)) <= leaf_bytes
    encoded = map_texts(
        lambda texts: to_output_struct(bpe.encode(texts)), text, to_ddl(output_schema)
    )
    short_docs = docs.where(is_leaf).select("*", *unpack_struct(encoded))

    join_key = unique_column_name(docs, "key")
    long_docs = docs.where(~is_leaf).withColumn(
        join_key, document_join_key(doc_id, text)
    )
    leaves = long_docs.select(
        join_key, F.posexplode(_bisect_text(sanitize_text(text), leaf_bytes))
    ).distinct()
    leaf = F.struct("pos", map_texts(bpe.encode, "col", "array<int>").alias("ids"))
    trees = (
        leaves.select(join_key, leaf.alias("leaf"))
        .groupBy(join_key)
        .agg(F.sort_array(F.collect_list("leaf")).alias("tree"))
    )
    merged = trees.select(
        join_key,
        *unpack_struct(F.arrow_udf(concatenate, to_ddl(output_schema))("tree.ids")),
    )
    return short_docs.union(long_docs.join(merged, join_key, "left").drop(join_key))


def decode(docs: DataFrame, bpe: ByteBpe, *, ids: str = "token_ids") -> DataFrame:
    """Add ``decoded``, the text decoded from the token ids, including special tokens.

    Invalid UTF-8 bytes become U+FFFD. Null and unknown ids are skipped, and a null list decodes to an empty string.
    """

    def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for sequences in batches:
            _, starts = np.unique(
                lengths_to_offsets(_list_lengths(sequences))[:-1] // _BATCH_TOKENS,
                return_index=True,
            )
            for start, stop in zip(starts, [*starts[1:], len(sequences)]):
                yield bpe.decode(sequences[start:stop])

    return docs.withColumn("decoded", F.arrow_udf(decode_ids, "string")(ids))


def _bisect_text(text: Column, leaf_bytes: int) -> Column:
    """Split a text into chunks of equal character length, halving until they average at most ``leaf_bytes``."""
    num_chunks = F.pow(2, F.ceil(F.log2(F.octet_length(text) / leaf_bytes)))
    return F.regexp_extract_all(
        text, F.format_string("(?s).{1,%d}+", F.ceil(F.length(text) / num_chunks)), 0
    )
