"""Detect passages that training documents share with a benchmark, using winnowing.

In each window of ``span`` words, the k-gram with the minimum hash is a fingerprint (Schleimer, Wilkerson and Aiken,
2003). Identical windows select the same k-gram, so every shared passage of that length has a fingerprint on both
sides. Fingerprints are joined, and each candidate match is expanded left and right into the surrounding windows. Those
are compared word for word, so the result is exact even if hashes collide.

Candidates are joined to deduplicated benchmark windows rather than to individual items. For a passage shared by many
items and documents, such as an instruction, the cost is therefore O(items + documents), not O(items * documents).
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peakrisk.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    document_join_key,
    map_texts,
    concat_ranges,
    unique_column_name,
    text_digest,
)
from peakrisk.llm.words import WordBatch
from peakrisk.storage import materialize

_FINGERPRINTS_TYPE = (
    "array<struct<span int, hash bigint, start bigint, context array<string>>>"
)
_SCAN_SCHEMA = f"n_words bigint, fingerprints {_FINGERPRINTS_TYPE}"


@dataclass(frozen=True)
class WinnowingConfig:
    """A match is ``span`` consecutive words, or all the words of a shorter item; fingerprints hash ``gram`` words.

    ``filter_bytes`` is the fixed size of the Bloom filter that prunes non-matching fingerprints before the join. It
    affects only performance, and should be about four bytes or more per benchmark word.
    """

    span: int = 10
    gram: int = 7
    filter_bytes: int = 8 << 20


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    config: WinnowingConfig = WinnowingConfig(),
    *,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one row per row of ``docs``, with its id, ``n_words``, ``n_hit``, ``spans`` and ``item_ids``.

    ``benchmark`` has columns ``item_id`` and ``text``. ``spans`` are the maximal runs of matched words, as zero-based
    word offsets from ``start`` to ``stop`` (exclusive); ``n_hit`` is their total length. ``item_ids`` are distinct and
    sorted. Text is tokenized by :class:`WordBatch`, so a null or empty text has no words and matches nothing. An item
    with a null id still matches but is not listed. Each row is matched on its own text, even if ids are null or
    duplicated.
    """
    scanned, matches, windows = _match_benchmark_windows(
        docs, benchmark, config, doc_id, text
    )
    runs = F.collect_set(F.struct("start", "span"))
    covered_positions = F.flatten(
        F.transform(
            runs, lambda run: F.sequence(run["start"], run["start"] + run["span"] - 1)
        )
    )
    matched_docs = materialize(
        matches.groupBy("row", "key", "n_words").agg(
            F.sort_array(F.array_distinct(covered_positions)).alias("hit_words"),
            F.sort_array(F.collect_set("holders")).alias("holders"),
        )
    )
    unmatched_docs = scanned.select("row", "key", "n_words").join(
        matched_docs, "row", "left_anti"
    )
    all_docs = _with_item_ids(matched_docs, windows).unionByName(
        unmatched_docs, allowMissingColumns=True
    )

    positions = F.coalesce("hit_words", F.array())
    starts = F.filter(
        positions, lambda pos, i: ~F.get(positions, i - 1).eqNullSafe(pos - 1)
    )
    ends = F.filter(
        positions, lambda pos, i: ~F.get(positions, i + 1).eqNullSafe(pos + 1)
    )
    spans = F.zip_with(
        starts,
        ends,
        lambda start, end: F.struct(start.alias("start"), (end + 1).alias("stop")),
    )
    return all_docs.select(
        F.col("key.id").alias(doc_id),
        "n_words",
        F.size(positions).cast("bigint").alias("n_hit"),
        spans.alias("spans"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: WinnowingConfig = WinnowingConfig(),
    *,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, for which :func:`find_overlaps` finds no overlap."""
    _, matches, _ = _match_benchmark_windows(docs, benchmark, config, doc_id, text)
    join_key = unique_column_name(docs, "key")
    contaminated_keys = materialize(
        matches.select(F.col("key").alias(join_key)).distinct()
    )
    return docs.join(
        contaminated_keys,
        document_join_key(doc_id, text) == F.col(join_key),
        "left_anti",
    )


def _match_benchmark_windows(
    docs: DataFrame,
    benchmark: DataFrame,
    config: WinnowingConfig,
    doc_id: str,
    text: str,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the scanned documents, their matching windows and the benchmark's windows.

    The first two include ``row``, ``key`` and ``n_words``. Everything joined to the documents is materialized, so that
    Spark broadcasts it if it is small and otherwise splits the partitions skewed by a common passage.
    """
    items = materialize(_item_fingerprints(benchmark, config))
    fingerprints = materialize(items.select("span", "hash").distinct())
    windows = materialize(_item_windows(items))
    spans = sorted(
        span for span, in fingerprints.select("span").distinct().collect()
    ) or [config.span]
    bloom_filter = BloomFilter.of(fingerprints.select("hash"), config.filter_bytes)

    def fingerprint_docs(texts: pa.Array) -> pa.Array:
        words = WordBatch(texts)
        selected = []
        for span in spans:
            positions, hashes = winnow(words, span, config.gram)
            mask = bloom_filter.may_hold(hashes)
            selected.append((span, positions[mask], hashes[mask]))
        fields = [
            words.counts,
            _fingerprints_with_context(words, selected, config.gram),
        ]
        return pa.StructArray.from_arrays(fields, ["n_words", "fingerprints"])

    # The generated row ids are stable because the table is materialized before anything reads them.
    scan_results = docs.select(
        document_join_key(doc_id, text).alias("key"),
        map_texts(fingerprint_docs, text, _SCAN_SCHEMA).alias("scan"),
    )
    scanned = materialize(
        scan_results.select(
            F.monotonically_increasing_id().alias("row"), "key", "scan.*"
        )
    )
    doc_fingerprints = scanned.select("row", "key", "n_words", F.inline("fingerprints"))
    candidates = doc_fingerprints.join(fingerprints, ["span", "hash"])
    return (
        scanned,
        _expand_to_windows(candidates).join(windows.drop("item_ids"), "window"),
        windows,
    )


def _item_fingerprints(benchmark: DataFrame, config: WinnowingConfig) -> DataFrame:
    """Fingerprint each benchmark item. An item shorter than a window uses its own length as the span."""

    def fingerprint_items(texts: pa.Array) -> pa.Array:
        words = WordBatch(texts)
        effective_span = np.repeat(np.minimum(words.counts, config.span), words.counts)
        selected = []
        for span in {config.span, *np.unique(effective_span).tolist()}:
            positions, hashes = winnow(words, span, config.gram)
            mask = effective_span[positions] == span
            selected.append((span, positions[mask], hashes[mask]))
        return _fingerprints_with_context(words, selected, config.gram)

    return benchmark.select(
        "item_id", F.inline(map_texts(fingerprint_items, "text", _FINGERPRINTS_TYPE))
    )


def _item_windows(items: DataFrame) -> DataFrame:
    """Return each distinct ``window`` with the ``item_ids`` that contain it and ``holders``, a digest of that list."""
    windows = (
        _expand_to_windows(items)
        .groupBy("window")
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )
    return windows.withColumn("holders", _list_digest("item_ids"))


def _with_item_ids(matched_docs: DataFrame, windows: DataFrame) -> DataFrame:
    """Add ``item_ids``, the union of the id lists that ``holders`` refers to, computed once per distinct digest set."""
    matched_docs = matched_docs.withColumn("mix", _list_digest("holders"))
    id_lookup = materialize(
        windows.select("holders", "item_ids").dropDuplicates(["holders"])
    )
    digest_sets = (
        matched_docs.select("mix", "holders")
        .dropDuplicates(["mix"])
        .withColumn("holders", F.explode("holders"))
    )
    item_ids = F.sort_array(F.array_distinct(F.flatten(F.collect_list("item_ids"))))
    merged_ids = (
        digest_sets.join(id_lookup, "holders")
        .groupBy("mix")
        .agg(item_ids.alias("item_ids"))
    )
    return matched_docs.join(materialize(merged_ids), "mix", "left")


def _list_digest(column: str) -> Column:
    return text_digest(F.to_json(column))


def winnow(words: WordBatch, span: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start position and hash of each k-gram with a window's minimum hash; ties go to the rightmost."""
    gram = min(gram, span)
    hashes = words.ngrams(gram).view(np.int64)
    num_windows = max(len(hashes) - span + 1, 0)
    min_hashes = hashes[:num_windows].copy()
    min_offsets = np.zeros(num_windows, np.int32)
    for step in range(1, span - gram + 1):
        shifted_hashes = hashes[step : step + num_windows]
        np.maximum(
            min_offsets,
            (shifted_hashes <= min_hashes) * np.int32(step),
            out=min_offsets,
        )
        np.minimum(min_hashes, shifted_hashes, out=min_hashes)
    starts = np.flatnonzero(words.room >= span)
    is_selected = np.zeros(len(hashes), bool)
    is_selected[starts + min_offsets[starts]] = True
    positions = np.flatnonzero(is_selected)
    return positions, hashes[positions]


def _fingerprints_with_context(
    words: WordBatch, selected: Sequence[tuple[int, np.ndarray, np.ndarray]], gram: int
) -> pa.Array:
    """Return each text's fingerprints, with context words from ``start`` covering any window that could select them."""
    spans = np.concatenate(
        [np.full(len(positions), span, np.int32) for span, positions, _ in selected]
    )
    positions, hashes = (
        np.concatenate([part[column] for part in selected]) for column in (1, 2)
    )
    order = np.argsort(positions, kind="stable")
    spans, positions, hashes = spans[order], positions[order], hashes[order]
    offsets = np.searchsorted(positions, words.bounds)
    local_positions = positions - np.repeat(words.bounds[:-1], np.diff(offsets))
    lookback = np.minimum(local_positions, np.maximum(spans - gram, 0))
    lengths = lookback + np.minimum(words.room[positions], spans)
    context = to_list_array(
        words.spelling(concat_ranges(positions - lookback, lengths)),
        lengths_to_offsets(lengths),
    )
    fields = [spans, hashes, local_positions - lookback, context]
    return to_list_array(
        pa.StructArray.from_arrays(fields, ["span", "hash", "start", "context"]),
        offsets,
    )


def _expand_to_windows(fingerprints: DataFrame) -> DataFrame:
    """Explode each fingerprint into one row per complete ``window`` around it, with the window's ``start``."""
    shifted = fingerprints.withColumn(
        "shift", F.explode(F.sequence(F.lit(0), F.size("context") - F.col("span")))
    )
    window = F.array_join(F.slice("context", F.col("shift") + 1, F.col("span")), " ")
    return shifted.withColumns(
        {"window": window, "start": F.col("start") + F.col("shift")}
    )


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter with a fixed number of 64-bit cells. It allows false positives but no false negatives."""

    cells: np.ndarray

    # Each of a hash's three lowest 6-bit groups sets one bit; the remaining bits select the cell.
    _SHIFTS = (0, 6, 12)
    _CELL_SHIFT = 18

    @classmethod
    def of(cls, hashes: DataFrame, size_bytes: int) -> "BloomFilter":
        cells = np.zeros(size_bytes // 8, np.int64)
        bitmask_sql = " | ".join(
            f"shiftleft(1L, int(shiftright(hash, {shift}) & 63))"
            for shift in cls._SHIFTS
        )
        cell_index = F.pmod(
            F.shiftright("hash", cls._CELL_SHIFT), F.lit(len(cells))
        ).alias("cell")
        populated_cells = (
            hashes.groupBy(cell_index)
            .agg(F.bit_or(F.expr(bitmask_sql)).alias("bits"))
            .toArrow()
        )
        cells[populated_cells["cell"].to_numpy()] = populated_cells["bits"].to_numpy()
        return cls(cells)

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        bitmasks = np.bitwise_or.reduce(
            [1 << (hashes >> shift & 63) for shift in self._SHIFTS]
        )
        return (
            self.cells[(hashes >> self._CELL_SHIFT) % len(self.cells)] & bitmasks
            == bitmasks
        )
