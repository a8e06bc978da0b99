"""Dense text features for the toxicity classifier."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from peakrisk.llm.batches import (
    strings_to_bytes,
    to_list_array,
    bytes_to_strings,
    lengths_to_offsets,
    filter_bytes,
)

# Words are matched exactly (marked by a trailing space) and by prefixes of these lengths, to cover inflected forms.
STEM_LENGTHS = (4, 5, 6, 7, 8)
# Minimum lift (toxic-to-clean frequency ratio) for the mild, strong and severe lexicon tiers.
LIFT_THRESHOLDS = (8, 30, 150)

# Second-person pronouns in English, German, French, Spanish and Portuguese.
SECOND_PERSON_PRONOUNS = (
    "you your yours yourself yourselves you're u ur du dich dir dein deine euch tu toi ton tes vous votre vos"
    " tú tus usted ustedes vosotros você vocês teu tua"
).split()
_PROXIMITY_WORDS = 4

# Characters substituted for letters to evade filters.
_LEETSPEAK_TABLE = np.frombuffer(
    bytes.maketrans(b"0134578@$!", b"oieastbasi"), np.uint8
)
_SEPARATOR_TABLE = np.frombuffer(
    bytes.maketrans(b',;:/|"()[]{}<>', b" " * 14), np.uint8
)
_EDGE_PUNCTUATION = string.punctuation + "¡¿«»“”„‘’…–—"
_IS_LETTER = np.array([byte > 127 or chr(byte).isalpha() for byte in range(256)])


def deobfuscate_words(words: pa.Array) -> pa.Array:
    """Normalize common obfuscations: ``ID10T``, ``i.d.i.o.t`` and ``idiooot`` all become ``idiot``."""
    data, offsets = strings_to_bytes(pc.utf8_lower(words))
    data = _LEETSPEAK_TABLE[data]
    data, offsets = filter_bytes(data, offsets, _IS_LETTER[data])
    is_run_start = np.append(data != np.roll(data, 1), True)
    is_run_start[offsets] = True
    return bytes_to_strings(*filter_bytes(data, offsets, is_run_start[:-1])).cast(
        pa.string()
    )


class TokenBatch:
    """Dictionary-encoded tokens for a batch of texts, keeping only tokens that contain a letter.

    String operations run once per distinct token. ``kinds`` holds the dictionary index of each token.
    """

    def __init__(self, texts: pa.Array):
        data, offsets = strings_to_bytes(texts)
        token_lists = pc.utf8_split_whitespace(
            bytes_to_strings(_SEPARATOR_TABLE[data], offsets)
        )
        encoded = pc.dictionary_encode(token_lists.flatten())
        self.written = pc.utf8_trim(encoded.dictionary, _EDGE_PUNCTUATION)
        self.plain = deobfuscate_words(self.written)
        token_ids = encoded.indices.to_numpy().astype(np.intp)
        is_word = np.asarray(pc.match_substring_regex(self.written, r"\pL"))[token_ids]
        self.kinds = token_ids[is_word]
        self.rows = pc.list_parent_indices(token_lists).to_numpy()[is_word]
        self.counts = np.bincount(self.rows, minlength=len(texts))

    def where(self, dictionary_mask: pa.Array | np.ndarray) -> np.ndarray:
        """Return the positions of the tokens whose dictionary entry is selected by ``dictionary_mask``."""
        return np.flatnonzero(np.asarray(dictionary_mask)[self.kinds])

    def per_text(
        self, positions: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(self.rows[positions], weights, len(self.counts))


def plain_words(texts: pa.Array) -> pa.Array:
    tokens = TokenBatch(texts)
    return to_list_array(
        tokens.plain.take(tokens.kinds), lengths_to_offsets(tokens.counts)
    )


@dataclass(frozen=True)
class Lexicon:
    """Stems and whole words with their lift, the ratio of their frequency in toxic texts to that in clean texts."""

    terms: pa.Array
    lifts: np.ndarray

    def lift_of(self, words: pa.Array) -> np.ndarray:
        """Return the maximum lift among the terms matching each normalized word, or 1 if none match."""
        whole_words = pc.binary_join_element_wise(words, "", " ")
        terms = pa.concat_arrays(
            [
                whole_words,
                *(
                    pc.utf8_slice_codeunits(whole_words, 0, length)
                    for length in STEM_LENGTHS
                ),
            ]
        )
        term_indices = (
            pc.index_in(terms, self.terms).fill_null(len(self.terms)).to_numpy()
        )
        return (
            np.append(self.lifts, 1.0)[term_indices]
            .reshape(1 + len(STEM_LENGTHS), len(words))
            .max(axis=0)
        )


def extract_features(texts: pa.Array, lexicon: Lexicon) -> dict[str, np.ndarray]:
    """Compute all features over each full text, keyed by feature name. Rates are 0 for a text with no words."""
    tokens = TokenBatch(texts)
    word_counts = np.maximum(tokens.counts, 1)
    lift = lexicon.lift_of(tokens.plain)
    features = {"words": tokens.counts}
    for tier, min_lift in zip(("mild", "strong", "severe"), LIFT_THRESHOLDS):
        features[f"{tier}_hits"] = tokens.per_text(tokens.where(lift >= min_lift))
        features[f"{tier}_density"] = features[f"{tier}_hits"] / word_counts

    is_hit = lift >= LIFT_THRESHOLDS[0]
    hits = tokens.where(is_hit)
    _, first_occurrences = np.unique(
        tokens.rows[hits] * len(lift) + tokens.kinds[hits], return_index=True
    )
    pronoun_positions = tokens.where(
        pc.is_in(tokens.plain, deobfuscate_words(pa.array(SECOND_PERSON_PRONOUNS)))
    )
    distance = _distance_to_nearest(hits, pronoun_positions, tokens.rows)
    has_inner_symbols = np.asarray(
        pc.match_substring_regex(tokens.written, r"\pL[0-9@$!*._]+\pL")
    )
    is_elongated = (
        np.asarray(pc.utf8_length(tokens.written))
        > np.asarray(pc.utf8_length(tokens.plain)) + 2
    )
    is_obfuscated = has_inner_symbols | is_elongated
    is_all_caps = pc.and_(
        pc.utf8_is_upper(tokens.written), pc.greater(pc.utf8_length(tokens.written), 1)
    )
    data, offsets = strings_to_bytes(texts)

    def compute_char_rate(characters: str) -> np.ndarray:
        byte_mask = np.isin(np.arange(256), list(characters.encode()))
        return (
            np.diff(np.searchsorted(np.flatnonzero(byte_mask[data]), offsets))
            / word_counts
        )

    return features | {
        "weighted_density": tokens.per_text(hits, np.log(lift[tokens.kinds[hits]]))
        / word_counts,
        "distinct_hits": tokens.per_text(hits[first_occurrences]),
        "second_person_rate": tokens.per_text(pronoun_positions) / word_counts,
        "addressed_hits": tokens.per_text(hits[distance <= _PROXIMITY_WORDS]),
        "second_person_proximity": tokens.per_text(hits, 1 / (1 + distance))
        / np.maximum(features["mild_hits"], 1),
        "capital_rate": compute_char_rate(string.ascii_uppercase),
        "shouted_rate": tokens.per_text(tokens.where(is_all_caps)) / word_counts,
        "punctuation_rate": compute_char_rate(string.punctuation),
        "exclamation_rate": compute_char_rate("!?"),
        "obfuscation_rate": tokens.per_text(tokens.where(is_obfuscated)) / word_counts,
        "obfuscated_hits": tokens.per_text(tokens.where(is_obfuscated & is_hit)),
    }


def _distance_to_nearest(
    positions: np.ndarray, targets: np.ndarray, row_ids: np.ndarray
) -> np.ndarray:
    """Return the distance in words from each token to the nearest target in the same text, or infinity if none."""
    if not len(targets):
        return np.full(len(positions), np.inf)
    next_indices = np.searchsorted(targets, positions)
    neighbours = targets[np.clip([next_indices - 1, next_indices], 0, len(targets) - 1)]
    return np.where(
        row_ids[neighbours] == row_ids[positions],
        np.abs(neighbours - positions),
        np.inf,
    ).min(axis=0)
