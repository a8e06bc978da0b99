import numpy as np
import pyarrow as pa
import pytest

from peakrisk.llm.boosting import fit_isotonic, fit_trees
from peakrisk.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from peakrisk.llm.toxicity_features import Lexicon, extract_features, deobfuscate_words
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    prose,
    with_clashes,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"
# Made-up insults used as test data.
INSULTS = ("grobwit", "grobwits", "zilchbrain", "snorf")


def text_of(number: int) -> str:
    """Generate a sample text that is toxic when `number` is a multiple of five."""
    insults = (
        [INSULTS[(number + i) % 4] for i in range(2 + number % 3)]
        if number % 5 == 0
        else []
    )
    return " ".join([prose(number, 20 + number % 90), *insults, prose(-number, 10)])


@pytest.fixture(scope="module")
def model(spark):
    edge_case_labels = [
        (None, 1),
        (1, None),
        (5, 1),
        (5, 1),
        (9999, 1),
        (400, 0),
        (401, 0),
    ]
    labels_df = spark.createDataFrame(
        [(i, int(i % 5 == 0)) for i in range(400)] + edge_case_labels, LABELS_SCHEMA
    )
    return fit_toxicity(
        with_clashes(documents(spark, [*map(text_of, range(400)), None, ""])),
        with_clashes(labels_df),
    )


def test_classifies_held_out_texts_correctly(spark, model):
    seeds = range(1000, 1200)
    scores = collect_sorted_by_id(
        score_toxicity(documents(spark, list(map(text_of, seeds))), model), "score"
    )
    assert [score >= 0.5 for score in scores] == [seed % 5 == 0 for seed in seeds]


def test_lexicon_contains_only_insults_and_their_stems(model):
    terms = model.lexicon.terms.to_pylist()
    assert {f"{insult} " for insult in INSULTS} <= set(terms)
    assert all(
        any(f"{insult} ".startswith(term) for insult in INSULTS) for term in terms
    )


def test_detects_insults_when_obfuscated_or_at_end_of_long_text(model):
    obfuscated_text = f"{prose(1, 40)} GR0BW1T, s.n.o.r.f and zilchbraaain!"
    long_text = f"{prose(2, 50_000)} {' '.join(INSULTS * 600)}"
    assert min(model.scores(pa.array([obfuscated_text, long_text])).to_pylist()) > 0.5


def test_edge_case_texts_are_scored_and_retained(spark, model):
    docs_df = with_clashes(documents(spark, [*EDGE_CASE_TEXTS, text_of(5)]))
    assert all(
        0 <= score < 0.5
        for score in collect_sorted_by_id(score_toxicity(docs_df, model), "score")[:-1]
    )
    clean_df = drop_toxic(docs_df.union(docs_df), model)
    assert clean_df.columns == docs_df.columns and collect_sorted_by_id(
        clean_df, "doc_id"
    ) == sorted([*range(len(EDGE_CASE_TEXTS))] * 2)


@pytest.mark.parametrize("labels", [[], [(0, 0), (1, 0)]])
def test_scores_are_near_zero_without_positive_labels(spark, labels):
    docs_df = documents(spark, ["some words", "other words"])
    no_positives_model = fit_toxicity(
        docs_df, spark.createDataFrame(labels, LABELS_SCHEMA)
    )
    assert (
        max(collect_sorted_by_id(score_toxicity(docs_df, no_positives_model), "score"))
        < 0.01
    )
    assert score_toxicity(documents(spark, []), no_positives_model).collect() == []


def test_features_match_hand_computed_values():
    lexicon = Lexicon(pa.array(["snorf ", "grob"]), np.array([200.0, 10.0]))
    features = extract_features(
        pa.array(["YOU sn0rf! a b c d e grobwit", "snorf", "you", ""]), lexicon
    )
    row = {name: values[0] for name, values in features.items()}
    assert (
        row["words"],
        row["mild_hits"],
        row["severe_hits"],
        row["mild_density"],
    ) == (8, 2, 1, 0.25)
    assert (row["addressed_hits"], row["second_person_proximity"]) == (
        1,
        (1 / 2 + 1 / 8) / 2,
    )
    assert (row["capital_rate"], row["shouted_rate"], row["exclamation_rate"]) == (
        3 / 8,
        1 / 8,
        1 / 8,
    )
    assert (row["obfuscation_rate"], row["obfuscated_hits"]) == (1 / 8, 1)
    assert features["addressed_hits"][1] == 0 and not any(
        values[3] for values in features.values()
    )


def test_deobfuscate_words_normalizes_spelling():
    assert deobfuscate_words(
        pa.array(["ID10T", "t.o.o", "", "oh", "Été"])
    ).to_pylist() == ["idiot", "to", "", "oh", "été"]


def test_trees_learn_feature_interaction():
    features = np.random.default_rng(1).random((4000, 4))
    labels = (features[:, 0] > 0.3) & (features[:, 1] < 0.6) | (features[:, 2] > 0.9)
    trees = fit_trees(features[:3000], labels[:3000], trees=40, depth=3)
    assert np.mean((trees.margins(features[3000:]) > 0) == labels[3000:]) > 0.96


def test_isotonic_calibration_pools_violators_and_ties():
    calibration = fit_isotonic(
        np.array([1.0, 2, 3, 3, 4, 6]), np.array([0, 1, 0, 1, 0, 1])
    )
    assert calibration(np.array([0, 1, 2, 4, 5, 9])).tolist() == [
        0,
        0,
        0.5,
        0.5,
        0.75,
        1,
    ]
