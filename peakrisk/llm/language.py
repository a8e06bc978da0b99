"""Language identification using prediction by partial matching (PPM).

Each language has a tree of byte contexts with counts of the bytes that followed them. A text is assigned to the
language whose static model gives it the shortest code length.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peakrisk.jobs import log
from peakrisk.llm.batches import (
    BATCH_BYTES,
    strings_to_bytes,
    batch_by_bytes,
    add_prefix_and_suffix,
    filter_bytes,
    limit_arrow_batch_size,
    map_texts,
    sanitize_text,
)
from peakrisk.llm.words import build_normalization_table
from peakrisk.storage import materialize, scratch_scope

UNDETERMINED = "und"
_LETTER_PATTERN = r"\pL"

# This byte never occurs in UTF-8. It normalizes to 0, which marks start-of-text padding and is never encoded.
_PADDING = b"\xff"
_NORMALIZATION_TABLE = build_normalization_table(string.ascii_lowercase)
_NORMALIZATION_TABLE[_PADDING[0]] = 0


def _ngram_mask(order: int) -> int:
    """Return the bit mask that keeps a packed n-gram's predicted (lowest) byte and ``order`` bytes of context."""
    return (1 << 8 * (order + 1)) - 1


def _search_sorted(
    keys: np.ndarray, lookup_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each lookup key in the sorted ``keys``, and whether it was found."""
    indices = np.minimum(np.searchsorted(keys, lookup_keys), len(keys) - 1)
    return indices, keys[indices] == lookup_keys


class ContextTree:
    """The PPM model for one language, using escape method C with full exclusion (Moffat, 1990).

    Within a context, each byte is weighted by its count and the escape symbol by the number of distinct bytes. After
    an escape, the counts of those bytes are excluded from the shorter context. Probabilities sum to exactly 1.
    """

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, order: int):
        sort_indices = np.argsort(ngrams)
        self._order = order
        self._grams = ngrams[sort_indices]
        self._counts = counts[sort_indices]
        self._contexts, starts, self._escapes = np.unique(
            self._grams >> 8, return_index=True, return_counts=True
        )
        self._totals = np.add.reduceat(self._counts, starts) + self._escapes

        masks = np.array([_ngram_mask(length) for length in range(-1, order + 1)])
        suffix, _ = _search_sorted(
            self._grams, self._grams & masks[np.searchsorted(masks, self._grams) - 1]
        )
        self._ruled_out = np.add.reduceat(self._counts[suffix], starts)

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, given the preceding bytes."""
        bits = np.zeros(len(ngrams))
        excluded = np.zeros(len(ngrams), np.int64)
        is_pending = ngrams & 0xFF != 0
        for order in range(self._order, -1, -1):
            rows = np.flatnonzero(is_pending & (ngrams >> 8 * order & 0xFF != 0))
            context, is_known = _search_sorted(
                self._contexts, (ngrams[rows] & _ngram_mask(order)) >> 8
            )
            rows, context = rows[is_known], context[is_known]
            node, is_seen = _search_sorted(
                self._grams, ngrams[rows] & _ngram_mask(order)
            )
            frequency = np.where(is_seen, self._counts[node], self._escapes[context])
            bits[rows] += np.log2((self._totals[context] - excluded[rows]) / frequency)
            excluded[rows] = self._ruled_out[context]
            is_pending[rows[is_seen]] = False
        return bits + is_pending * np.log2(256 - self._escapes[0])


def _grams(texts: pa.Array, order: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the n-gram ending at each byte of the normalized texts, with the text offsets, in bounded-size chunks.

    Normalization lowercases the text and collapses each run of ASCII non-letters into one space, because those
    characters distinguish genres rather than languages.
    """
    data, offsets = strings_to_bytes(
        add_prefix_and_suffix(pc.utf8_lower(texts), _PADDING * 7 + b" ", b" ")
    )
    data = _NORMALIZATION_TABLE[data]
    data, offsets = filter_bytes(data, offsets, (data != 32) | (np.roll(data, 1) != 32))
    sliding_windows = np.ndarray(len(data) - 7, ">i8", data, strides=1)
    for start in range(0, len(sliding_windows), 2 * BATCH_BYTES):
        ngrams = sliding_windows[start : start + 2 * BATCH_BYTES] & _ngram_mask(order)
        yield ngrams, np.clip(offsets - 7 - start, 0, len(ngrams))


@dataclass(frozen=True)
class LanguageModel:
    order: int
    trees: dict[str, ContextTree]

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the code length in bits of each text (rows) in each language (columns).

        N-grams are dictionary-encoded so that repeats are looked up only once.
        """
        lengths = np.zeros((len(texts), len(self.trees)))
        for ngrams, offsets in _grams(texts, self.order):
            encoded = pc.dictionary_encode(pa.array(ngrams))
            distinct = encoded.dictionary.to_numpy()
            indices = encoded.indices.to_numpy().astype(np.intp)
            nonempty = np.flatnonzero(np.diff(offsets))
            for column, tree in enumerate(self.trees.values()):
                lengths[nonempty, column] += np.add.reduceat(
                    tree.bits(distinct)[indices], offsets[nonempty]
                )
        return lengths

    def identify(self, texts: pa.Array) -> pa.Array:
        best = np.full(len(texts), len(self.trees))
        score = np.zeros(len(texts))
        rows = np.flatnonzero(pc.match_substring_regex(texts, _LETTER_PATTERN))
        if self.trees and len(rows):
            lengths = self.code_lengths(texts.take(rows))
            best[rows] = lengths.argmin(axis=1)
            score[rows] = 1 / np.exp2(lengths.min(axis=1, keepdims=True) - lengths).sum(
                axis=1
            )
        return pa.StructArray.from_arrays(
            [pa.array([*self.trees, UNDETERMINED]).take(best), score], ["lang", "score"]
        )


def fit_languages(
    docs: DataFrame,
    *,
    text: str = "text",
    lang: str = "lang",
    order: int = 4,
    max_nodes: int = 2_000_000,
) -> LanguageModel:
    """Fit a model by counting contexts of up to ``order`` bytes in the full text of every labelled row.

    Tasks pre-aggregate their rows, so only counts per language and n-gram are shuffled, regardless of language skew.
    ``max_nodes`` bounds the model size at about 50 bytes per node. Beyond that limit, the nodes that are rarest within
    their language are pruned and the model backs off to shorter contexts.
    """
    if not 0 <= order <= 6:
        raise ValueError("The order must be from 0 to 6.")
    limit_arrow_batch_size(docs.sparkSession)
    labelled = docs.select(F.col(lang).alias("lang"), sanitize_text(text).alias("text"))
    partial_counts = labelled.where("lang IS NOT NULL AND text != ''").mapInArrow(
        partial(_count_ngrams, order), "lang string, gram bigint, n bigint"
    )
    ngram_counts = partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    suffixes = F.array_distinct(
        F.array(
            *(
                F.col("gram").bitwiseAND(_ngram_mask(length))
                for length in range(order + 1)
            )
        )
    )
    nodes = (
        ngram_counts.withColumn("gram", F.explode(suffixes))
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
    )
    with scratch_scope():
        top_nodes = _keep_most_frequent(materialize(nodes), max_nodes).toArrow()

    def build_tree(language: str) -> ContextTree:
        language_nodes = top_nodes.filter(pc.field("lang") == language)
        return ContextTree(
            language_nodes["gram"].to_numpy(), language_nodes["n"].to_numpy(), order
        )

    return LanguageModel(
        order,
        {
            language: build_tree(language)
            for language in sorted(top_nodes["lang"].unique().to_pylist())
        },
    )


def _keep_most_frequent(nodes: DataFrame, max_nodes: int) -> DataFrame:
    """Prune to at most ``max_nodes`` using a rarity histogram of a few hundred bins, which avoids sorting the nodes.

    A suffix is never rarer than its n-gram, so the parent of every retained node is also retained.
    """
    sizes = materialize(
        nodes.where(F.col("gram") <= _ngram_mask(0))
        .groupBy("lang")
        .agg(F.sum("n").alias("size"))
    )
    scored = nodes.join(sizes, "lang").withColumn(
        "rarity", F.floor(8 * F.log2(F.col("size") / F.col("n")))
    )
    histogram = sorted(scored.groupBy("rarity").count().collect())
    totals = accumulate(count for _, count in histogram)
    max_rarity = max(
        (rarity for (rarity, _), total in zip(histogram, totals) if total <= max_nodes),
        default=-1,
    )
    return scored.where(F.col("rarity") <= max_rarity).select("lang", "gram", "n")


def _count_ngrams(
    order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            for texts in batch_by_bytes(
                batch["text"].filter(pc.equal(batch["lang"], language))
            ):
                for ngrams, _ in _grams(texts, order):
                    distinct, counts = np.unique(
                        ngrams[ngrams & 0xFF != 0], return_counts=True
                    )
                    yield pa.record_batch(
                        {
                            "lang": pa.repeat(language, len(distinct)),
                            "gram": distinct,
                            "n": counts,
                        }
                    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, *, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and ``score``, its posterior probability under a uniform prior over the model's languages.

    Runs in one pass without a shuffle. Ties resolve to the first language in the model. Texts that are null or have no
    letters get ``und`` and a score of 0, as does every text if the model is empty.
    """
    prediction = map_texts(model.identify, text, "lang string, score double")
    return docs.withColumns(
        {"lang_pred": prediction["lang"], "score": prediction["score"]}
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    *,
    text: str = "text",
    min_score: float = 0.65,
    languages: list[str] | None = None,
) -> DataFrame:
    """Return the rows, unchanged, whose predicted language is in ``languages`` and scores at least ``min_score``.

    ``languages`` defaults to all languages in the model. An empty model has no basis for rejecting a language, so in
    that case the default keeps every text that contains a letter.
    """
    if languages is None and not model.trees:
        log.warning(
            "No language was learned, so only the texts without a letter are dropped."
        )
        return docs.where(sanitize_text(text).rlike(_LETTER_PATTERN))
    allowed_languages = pa.array(
        list(model.trees) if languages is None else languages, pa.string()
    )

    def is_accepted(texts: pa.Array) -> pa.Array:
        language, score = model.identify(texts).flatten()
        return pc.and_(
            pc.is_in(language, allowed_languages), pc.greater_equal(score, min_score)
        )

    return docs.where(map_texts(is_accepted, text, "boolean"))
