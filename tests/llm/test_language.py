import math
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from peakrisk.llm.language import fit_languages, identify_languages, filter_by_language
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    prose,
    with_clashes,
)

SYLLABLES = {
    "aa": "ka lo mi ne su ta",
    "bb": "sch ün ge ber ei ta",
    "cc": "да но ко ли ра",
}
ORDER = 3
TRAINING_ROWS = [
    (prose(seed, 60, syllables), lang)
    for lang, syllables in SYLLABLES.items()
    for seed in range(5)
]


def make_labelled_df(spark, rows):
    return spark.createDataFrame(rows, "text string, lang string")


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(None, "aa"), ("", "zz"), ("text without a label", None)]
    return fit_languages(
        with_clashes(make_labelled_df(spark, TRAINING_ROWS + invalid_rows)), order=ORDER
    )


def folded(text: str) -> bytes:
    return re.sub(rb"[^a-z\x80-\xff]+", b" ", f" {text.lower()} ".encode())


def reference_code_length(training_texts: list[str], text: str) -> float:
    """Compute the code length in bits, byte by byte, using PPM escape method C with exclusion."""
    context_counts = defaultdict(Counter)
    for data in map(folded, training_texts):
        for pos, byte in enumerate(data):
            for length in range(min(pos, ORDER) + 1):
                context_counts[data[pos - length : pos]][byte] += 1
    bits, data = 0.0, folded(text)
    for pos, byte in enumerate(data):
        excluded = set()
        for counts in filter(
            None,
            (
                context_counts[data[pos - length : pos]]
                for length in range(min(pos, ORDER), -1, -1)
            ),
        ):
            total = sum(
                count for symbol, count in counts.items() if symbol not in excluded
            ) + len(counts)
            bits += math.log2(total / counts.get(byte, len(counts)))
            if byte in counts:
                break
            excluded |= counts.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


def test_code_lengths_match_reference_implementation(model):
    texts = [
        "",
        "k",
        "Kalo, MI!! schün 12 дано zebra 字",
        *(prose(9, 30, syllables) for syllables in SYLLABLES.values()),
    ]
    training_texts = {
        lang: [text for text, label in TRAINING_ROWS if label == lang]
        for lang in SYLLABLES
    }
    expected = [
        [reference_code_length(training_texts[lang], text) for lang in SYLLABLES]
        for text in texts
    ]
    assert list(model.trees) == list(SYLLABLES)
    assert model.code_lengths(pa.array(texts)) == pytest.approx(np.array(expected))


@pytest.mark.parametrize("max_nodes", [150, 10**6])
def test_next_byte_probabilities_sum_to_one(spark, max_nodes):
    tree = fit_languages(
        make_labelled_df(spark, TRAINING_ROWS), order=ORDER, max_nodes=max_nodes
    ).trees["aa"]
    for context in (b" ka", b"zka", b"zzz", b" "):
        probabilities = np.exp2(
            -tree.bits(int.from_bytes(context) << 8 | np.arange(1, 256))
        )
        # Byte 0 cannot be queried, but it has the same probability as any other unseen byte.
        assert probabilities.sum() + probabilities[0] == pytest.approx(1)


def test_identifies_language_of_unseen_documents_from_full_text(spark, model):
    mostly_bb_text = f"{prose(1, 2000, SYLLABLES['aa'])} {' '.join([prose(2, 3000, SYLLABLES['bb'])] * 250)}"
    texts = [
        *(prose(99, 5, syllables).upper() for syllables in SYLLABLES.values()),
        mostly_bb_text,
    ]
    assert collect_sorted_by_id(
        identify_languages(documents(spark, texts), model), "lang_pred"
    ) == [*SYLLABLES, "bb"]


def test_texts_without_letters_are_undetermined(spark, model):
    for row in identify_languages(
        with_clashes(documents(spark, EDGE_CASE_TEXTS)), model
    ).collect():
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in SYLLABLES and 1 / 3 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0)


def test_tie_resolves_to_first_language_and_is_filtered_out(spark):
    tied_model = fit_languages(make_labelled_df(spark, [("same", "y"), ("same", "x")]))
    docs_df = documents(spark, ["same"])
    assert identify_languages(docs_df, tied_model).first()[2:] == ("x", 0.5)
    assert filter_by_language(docs_df, tied_model).count() == 0


def test_filter_preserves_columns_and_duplicate_rows(spark, model):
    docs_df = with_clashes(
        documents(spark, ["kalo mine suta", None, "12", "schünge berei"])
    )
    filtered_df = filter_by_language(docs_df.union(docs_df), model)
    assert filtered_df.columns == docs_df.columns and collect_sorted_by_id(
        filtered_df, "doc_id"
    ) == [0, 0, 3, 3]
    assert collect_sorted_by_id(
        filter_by_language(docs_df, model, languages=["bb"]), "doc_id"
    ) == [3]


def test_untrained_model_drops_only_texts_without_letters(spark):
    untrained_model = fit_languages(
        make_labelled_df(spark, [("text without a label", None)])
    )
    docs_df = documents(spark, ["word", None, "", "12 ?!", "字"])
    assert collect_sorted_by_id(
        filter_by_language(docs_df, untrained_model), "text"
    ) == ["word", "字"]
    assert (
        filter_by_language(docs_df, untrained_model, languages=["aa"]).collect() == []
    )


def test_empty_tables(spark, model):
    untrained_model = fit_languages(make_labelled_df(spark, []))
    assert identify_languages(documents(spark, ["word"]), untrained_model).first()[
        2:
    ] == ("und", 0)
    assert identify_languages(documents(spark, []), model).collect() == []
