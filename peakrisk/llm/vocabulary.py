"""Tokenizer loading, and text splitting at boundaries that preserve tokenization."""

import json
import os
import re
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from peakrisk.llm.batches import strings_to_bytes, bytes_to_strings, batch_by_bytes

DEFAULT_FILE = "byte_bpe_50k.json"

# Input size per tokenizer call. Kept small because the encodings use about 100 times the memory of the text.
_BYTES_PER_CALL = 128 << 10

_PROBE_TEXT = (
    "It's a Test, isn't it?\nYes: 12 345.\n'So' é 字 !\n\n  x \n y\tz 's . Σ ΑΣ a\nb "
)

# The last two UTF-8 bytes of each non-ASCII whitespace character and of the SentencePiece space marker.
_UNICODE_SPACE_SUFFIXES = [
    int.from_bytes(character.encode()[-2:])
    for character in map(chr, range(128, 0x3001))
    if character.isspace() or character in "\u180e▁"
]


class Vocabulary:
    """A tokenizer loaded from a Hugging Face tokenizers ``.json`` file or a SentencePiece ``.model`` file.

    Defaults to ``byte_bpe_50k.json`` in ``TOKENIZER_DIR``. The file is a few megabytes regardless of corpus size, and
    is read on the driver and serialized with the tasks. Encoding adds no special tokens and applies no truncation or
    padding. Special token strings in the input get the library's default handling.
    """

    def __init__(self, path: str | None = None):
        file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        self._is_sentencepiece = file.suffix == ".model"
        self._definition = file.read_bytes()
        self._loaded = None
        self._separators = self._safe_separators()

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_loaded": None}

    @property
    def settings(self) -> dict:
        """The parsed ``.json`` tokenizer config, or an empty dict for SentencePiece."""
        return {} if self._is_sentencepiece else json.loads(self._definition)

    @property
    def library(self) -> Tokenizer | SentencePieceProcessor:
        if self._loaded is None and self._is_sentencepiece:
            self._loaded = SentencePieceProcessor(
                model_proto=self._definition, num_threads=1
            )
        elif self._loaded is None:
            # Disable tokenizer parallelism because Spark allocates one core per task.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            self._loaded = Tokenizer.from_buffer(self._definition)
            self._loaded.no_truncation()
            self._loaded.no_padding()
        return self._loaded

    def _encodings(self, texts: pa.Array) -> list:
        if self._is_sentencepiece:
            return self.library.encode(texts.to_pylist())
        return self.library.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )

    def ids(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text, using a single tokenizer call."""
        encodings = self._encodings(texts)
        return pa.array(
            encodings if self._is_sentencepiece else [enc.ids for enc in encodings],
            pa.list_(pa.int32()),
        )

    def lengths(self, texts: pa.Array) -> pa.Array:
        """Return the token count of each text, using a single tokenizer call."""
        return pa.array(map(len, self._encodings(texts)), pa.int64())

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts without changing their tokenization, returning the pieces and each text's offsets into them."""
        return _split_at_separators(texts, self._separators, self._is_sentencepiece)

    def _safe_separators(self) -> str:
        """Return the separators, out of space and newline, that are safe to split on.

        A separator is safe if no token spans it and splitting the probe text on it leaves the token ids unchanged.
        """
        if self._is_sentencepiece:
            known_ids = set(range(self.library.vocab_size())) - {self.library.unk_id()}
            tokens = self.library.decode([[token] for token in known_ids])
        elif any(
            token.rstrip for token in self.library.get_added_tokens_decoder().values()
        ):
            return ""
        else:
            tokens = self.library.decode_batch(
                [[token] for token in range(self.library.get_vocab_size())], False
            )
        vocab_text = "\t".join(tokens)
        probe = pa.array([_PROBE_TEXT])

        def is_safe(separator: str) -> bool:
            pieces, _ = _split_at_separators(probe, separator, self._is_sentencepiece)
            return (
                not re.search(rf"\S{separator}", vocab_text)
                and self.ids(pieces).values == self.ids(probe).values
            )

        return "".join(filter(is_safe, " \n"))


def _split_at_separators(
    texts: pa.Array, separators: str, drop_separator: bool
) -> tuple[pa.Array, np.ndarray]:
    """Split before each separator that lies between two non-whitespace characters of the same text.

    SentencePiece prepends a space to its input, so it needs ``drop_separator`` to remove the separator from each piece.
    """
    data, offsets = strings_to_bytes(texts)
    is_text_start = np.zeros(len(data) + 1, bool)
    is_text_start[offsets] = True
    is_separator = np.isin(np.arange(256), list(separators.encode()))
    splits = np.flatnonzero(
        is_separator[data] & ~is_text_start[:-1] & ~is_text_start[1:]
    )
    after_unicode_space = np.isin(
        data[splits - 2].astype(np.int32) << 8 | data[splits - 1],
        _UNICODE_SPACE_SUFFIXES,
    )
    splits = splits[
        (data[splits - 1] > 32) & (data[splits + 1] > 32) & ~after_unicode_space
    ]

    splits_before = np.searchsorted(splits, offsets)
    if drop_separator:
        data = np.delete(data, splits)
        splits = splits - np.arange(len(splits))
        offsets = offsets - splits_before
    return bytes_to_strings(
        data, np.insert(splits, splits_before, offsets)
    ), splits_before + np.arange(len(offsets))


class PieceCache:
    """Memoize ``function`` over text pieces, since most words occur repeatedly.

    Caches the first ``max_bytes`` of distinct pieces seen by a task, which include the frequent ones.
    """

    def __init__(
        self, function: Callable[[pa.Array], pa.Array], max_bytes: int = 4 << 20
    ):
        self._function = function
        self._max_bytes = max_bytes
        self._pieces = pa.array([], pa.large_string())
        self._results = function(self._pieces)

    def __call__(self, pieces: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [self._look_up(batch) for batch in batch_by_bytes(pieces, self._max_bytes)]
        )

    def _look_up(self, pieces: pa.Array) -> pa.Array:
        num_cached = len(self._pieces)
        encoded = pc.dictionary_encode(pa.concat_arrays([self._pieces, pieces]))
        new_results = map(
            self._function,
            batch_by_bytes(encoded.dictionary[num_cached:], _BYTES_PER_CALL),
        )
        results = pa.concat_arrays([self._results, *new_results])
        num_retained = (
            np.searchsorted(
                strings_to_bytes(encoded.dictionary)[1], self._max_bytes, "right"
            )
            - 1
        )
        self._pieces, self._results = (
            encoded.dictionary[:num_retained],
            results[:num_retained],
        )
        return results.take(encoded.indices[num_cached:])
