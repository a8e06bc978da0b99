"""Byte-level BPE encoding of single words, using tiktoken where it is guaranteed to match the tokenizers library.

tiktoken needs a fraction of the time and memory. It merges by the rank of the merged token rather than by a merge list.
The two are equivalent if token IDs follow merge order and every token encodes to itself, as in any trained vocabulary.
"""

import re

import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

from peakrisk.llm.vocabulary import Vocabulary

# The split pattern of the byte-level pre-tokenizer.
_PRETOKENIZER_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# The two libraries may use different Unicode versions, so they can disagree outside Latin, Greek and Cyrillic.
_UNSUPPORTED_CHAR_PATTERN = r"[^\x00-\x{4FF}]"
# tiktoken's encoding time can be quadratic in word length.
_MAX_WORD_LENGTH = 200


def decode_token_bytes(tokens: dict[str, int]) -> dict[int, bytes]:
    """Map token IDs to raw bytes. Vocabularies store visible Latin-1 bytes as is and remap the rest from U+0100 up."""
    remapped_bytes = [
        byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
    ]
    to_latin1 = dict(enumerate(remapped_bytes, 256))
    return {
        token_id: token.translate(to_latin1).encode("latin-1", "replace")
        for token, token_id in tokens.items()
    }


class WordEncoder:
    """Encodes words to the same token IDs as ``vocabulary.ids``, falling back to it where tiktoken is unsuitable."""

    def __init__(self, vocabulary: Vocabulary):
        added_token_patterns = (
            re.escape(token["content"]) for token in vocabulary.settings["added_tokens"]
        )
        self._vocabulary = vocabulary
        self._doubtful = "|".join([_UNSUPPORTED_CHAR_PATTERN, *added_token_patterns])
        self._ranks = _ranks(vocabulary)
        self._encoding = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_encoding": None}

    def __call__(self, words: pa.Array) -> pa.Array:
        if not self._ranks or not len(words):
            return self._vocabulary.ids(words)
        if not self._encoding:
            self._encoding = tiktoken.Encoding(
                "",
                pat_str=_PRETOKENIZER_PATTERN,
                mergeable_ranks=self._ranks,
                special_tokens={},
            )
        is_long = pc.greater(pc.binary_length(words), _MAX_WORD_LENGTH)
        use_fallback = pc.or_(pc.match_substring_regex(words, self._doubtful), is_long)
        fallback_ids = iter(
            self._vocabulary.ids(words.filter(use_fallback)).to_pylist()
            if use_fallback.true_count
            else ()
        )
        encode = self._encoding.encode_ordinary
        pairs = zip(words.to_numpy(False), use_fallback.to_numpy(False).tolist())
        return pa.array(
            [
                next(fallback_ids) if fallback else encode(word)
                for word, fallback in pairs
            ],
            pa.list_(pa.int32()),
        )


def _ranks(vocabulary: Vocabulary) -> dict[bytes, int] | None:
    """Return tiktoken's mergeable ranks, or None if merging by rank may differ from the vocabulary's merge list."""
    settings = vocabulary.settings
    model = vocabulary.library.model
    ids = settings["model"]["vocab"]
    merged = ["".join(pair).replace(" ", "") for pair in settings["model"]["merges"]]
    tokens = [token for token in ids if len(token) == 1] + merged
    is_compatible = (
        settings["pre_tokenizer"].get("use_regex", True)
        and len(set(tokens)) == 256 + len(merged)
        and merged == sorted(merged, key=ids.get)
        and all(
            [part.value for part in model.tokenize(token)] == [token]
            for token in tokens
        )
    )
    bytes_by_id = decode_token_bytes({token: ids[token] for token in tokens})
    return (
        {token_bytes: token_id for token_id, token_bytes in bytes_by_id.items()}
        if is_compatible
        else None
    )
