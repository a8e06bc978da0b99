"""Toxicity scoring using gradient-boosted trees over dense features, with isotonic calibration.

The lexicon is learned from the labels, so it supports any language they cover. A lexicon overfits the texts it was
built from, so training is cross-fitted: each example is featurized with a lexicon built from the other folds, and
calibration uses only out-of-fold margins.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peakrisk.llm.batches import to_list_array, batch_by_bytes, map_texts, sanitize_text
from peakrisk.llm.boosting import (
    BoostedTrees,
    Calibration,
    fit_isotonic,
    fit_trees,
    sigmoid,
)
from peakrisk.llm.sampling import sample_by_hash
from peakrisk.llm.toxicity_features import (
    LIFT_THRESHOLDS,
    STEM_LENGTHS,
    Lexicon,
    extract_features,
    plain_words,
)
from peakrisk.storage import materialize, scratch_scope

_NUM_FOLDS = 5
# Minimum log-likelihood ratio for a lexicon term. About one in 20,000 neutral terms passes by chance.
_MIN_EVIDENCE = 8.0
# Cap on the occurrences of a term counted from a single toxic text.
_MAX_REPEATS = 3
# Weight of the uncalibrated probability in the score. Breaks ties between texts with the same calibrated probability.
_TIE_BREAK_WEIGHT = 1e-3


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    forests: list[BoostedTrees]
    calibration: Calibration

    def scores(self, texts: pa.Array) -> pa.Array:
        features = _build_feature_matrix(texts, self.lexicon)
        margins = np.mean([forest.margins(features) for forest in self.forests], axis=0)
        return pa.array(
            (1 - _TIE_BREAK_WEIGHT) * self.calibration(margins)
            + _TIE_BREAK_WEIGHT * sigmoid(margins)
        )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, *, text: str = "text"
) -> DataFrame:
    """Add ``score``, the probability that the full text is toxic, in a single pass without a shuffle.

    The score depends only on the text. Null and empty texts are scored as having no words.
    """
    return docs.withColumn("score", map_texts(model.scores, text, "double"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, *, text: str = "text", threshold: float = 0.5
) -> DataFrame:
    """Return the rows with a toxicity score below ``threshold``, leaving their columns unchanged."""
    return docs.where(map_texts(model.scores, text, "double") < threshold)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 40_000,
    max_terms: int = 100_000,
) -> ToxicityModel:
    """Train a toxicity model on ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``toxic`` as 0 or 1).

    At most ``max_examples`` labelled documents are sampled by id hash. The lexicon is selected from the ``max_terms``
    terms with the highest document frequency among toxic examples. Null ids and labels are ignored. Duplicate labels
    and identical texts are deduplicated by majority vote, with ties treated as toxic. If there are no toxic examples,
    all scores are close to 0.
    """
    with scratch_scope():
        examples = materialize(_sample_examples(docs, labels, max_examples))
        lexicon, out_of_fold_lexicons = _fit_lexicons(examples, max_terms)
        schema = "example bigint, fold int, toxic boolean, features array<float>"
        featurized = examples.mapInArrow(
            partial(_featurize_examples, out_of_fold_lexicons), schema
        )
        table = featurized.orderBy("example").limit(max_examples).toArrow()

    num_features = len(extract_features(pa.array([""]), lexicon))
    features = pc.list_flatten(table["features"]).to_numpy().reshape(-1, num_features)
    folds = table["fold"].to_numpy()
    toxic = table["toxic"].to_numpy()
    forests = [
        fit_trees(features[folds != fold], toxic[folds != fold], trees=30, depth=3)
        for fold in range(_NUM_FOLDS)
    ]
    out_of_fold_margins = np.choose(
        folds, [forest.margins(features) for forest in forests]
    )
    return ToxicityModel(lexicon, forests, fit_isotonic(out_of_fold_margins, toxic))


def _build_feature_matrix(texts: pa.Array, lexicon: Lexicon) -> np.ndarray:
    return np.column_stack(list(extract_features(texts, lexicon).values())).astype(
        np.float32
    )


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample labelled documents, deduplicate them by text and assign folds.

    The sampled labels are bounded in size, so they are broadcast to avoid shuffling the corpus.
    """
    valid_labels = labels.select("doc_id", F.col("toxic").cast("int")).dropna()
    votes = sample_by_hash(valid_labels, "doc_id", max_examples).groupBy("doc_id")
    sampled = (
        votes.agg(F.avg("toxic").alias("vote"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    labelled = docs.select("doc_id", sanitize_text("text").alias("text")).join(
        F.broadcast(sampled), "doc_id"
    )
    deduplicated = labelled.groupBy("text").agg((F.avg("vote") >= 0.5).alias("toxic"))
    example_id = F.xxhash64("text")
    return deduplicated.withColumns(
        {
            "example": example_id,
            "fold": F.pmod(example_id, F.lit(_NUM_FOLDS)).cast("int"),
        }
    )


def _sum_by_fold(value: Column) -> Column:
    return F.array(
        *(
            F.sum(F.when(F.col("fold") == fold, value).otherwise(0))
            for fold in range(_NUM_FOLDS)
        )
    )


def _count_terms(examples: DataFrame, max_terms: int) -> pa.Table:
    """Count, per term and fold, the toxic ``texts`` containing the term and its ``toxic`` and ``clean`` occurrences.

    Every word also counts towards the empty term, whose row therefore holds the totals and sorts first.
    """
    words = examples.select(
        "example",
        "fold",
        "toxic",
        F.explode(map_texts(plain_words, "text", "array<string>")),
    )
    whole_word = F.concat("col", F.lit(" "))
    stems = (
        F.when(F.length("col") >= length, F.substring("col", 1, length))
        for length in STEM_LENGTHS
    )
    terms = words.withColumn(
        "term", F.explode(F.array(F.lit(""), whole_word, *stems))
    ).where("term IS NOT NULL")

    counts_per_text = terms.where("toxic").groupBy("term", "example", "fold").count()
    capped_count = F.when(F.col("term") == "", F.col("count")).otherwise(
        F.least("count", F.lit(_MAX_REPEATS))
    )
    toxic_counts = counts_per_text.groupBy("term").agg(
        F.count("*").alias("support"),
        _sum_by_fold(F.lit(1)).alias("texts"),
        _sum_by_fold(capped_count).alias("toxic"),
    )
    candidates = materialize(
        toxic_counts.where("support > 1")
        .orderBy(F.desc("support"), "term")
        .limit(max_terms)
    )
    clean_terms = terms.where("NOT toxic").join(
        F.broadcast(candidates.select("term")), "term", "left_semi"
    )
    clean_counts = clean_terms.groupBy("term").agg(
        _sum_by_fold(F.lit(1)).alias("clean")
    )
    counts = candidates.join(clean_counts, "term", "left").withColumn(
        "clean", F.coalesce("clean", F.lit([0] * _NUM_FOLDS))
    )
    return counts.toArrow().sort_by("term")


def _fit_lexicons(examples: DataFrame, max_terms: int) -> tuple[Lexicon, list[Lexicon]]:
    """Return a lexicon fitted on all examples and an out-of-fold lexicon for each fold."""
    counts = _count_terms(examples, max_terms)
    terms = counts["term"].combine_chunks()
    fold_counts = [
        pc.list_flatten(counts[name]).to_numpy().reshape(-1, _NUM_FOLDS)
        for name in ("texts", "toxic", "clean")
    ]

    def build_lexicon(fold_mask: np.ndarray) -> Lexicon:
        doc_freq, toxic_counts, clean_counts = (
            count[:, fold_mask].sum(axis=1) for count in fold_counts
        )
        toxic_total = toxic_counts[:1] + 1
        clean_total = clean_counts[:1] + 1
        pooled_rate = (toxic_counts + clean_counts + 1e-9) / (toxic_total + clean_total)
        class_counts = (toxic_counts, toxic_total), (clean_counts, clean_total)
        llr = sum(
            observed * np.log(np.maximum(observed, 1) / (pooled_rate * total))
            for observed, total in class_counts
        )
        lift = (toxic_counts / toxic_total) / ((clean_counts + 1) / clean_total)
        is_selected = (
            (doc_freq > 1) & (llr >= _MIN_EVIDENCE) & (lift >= LIFT_THRESHOLDS[0])
        )
        return Lexicon(terms.filter(is_selected), lift[is_selected])

    return build_lexicon(np.ones(_NUM_FOLDS, bool)), [
        build_lexicon(np.arange(_NUM_FOLDS) != fold) for fold in range(_NUM_FOLDS)
    ]


def _featurize_examples(
    lexicons: list[Lexicon], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for fold in batch["fold"].unique().to_pylist():
            rows = batch.filter(pc.equal(batch["fold"], fold))
            features = np.concatenate(
                [
                    _build_feature_matrix(texts, lexicons[fold])
                    for texts in batch_by_bytes(rows["text"])
                ]
            )
            feature_vectors = to_list_array(
                features.ravel(), np.arange(len(rows) + 1) * features.shape[1]
            )
            yield rows.select(["example", "fold", "toxic"]).append_column(
                "features", feature_vectors
            )
