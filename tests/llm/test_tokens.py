import json
import os
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from peakrisk.llm.batches import batch_by_bytes
from peakrisk.llm.bpe import ByteBpe, decode, encode
from peakrisk.llm.token_counts import count_tokens
from peakrisk.llm.vocabulary import PieceCache, Vocabulary
from peakrisk.llm.word_encoder import WordEncoder
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    prose,
    with_clashes,
)

TOKENIZER_DIR = Path(os.environ["TOKENIZER_DIR"])
TOKENIZER_FILES = ("byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model")

# Long texts with no safe split point, or where a split shifts every subsequent token.
PATHOLOGICAL_TEXTS = [
    "a" * 3001,
    "=" * 2999 + "x",
    " " * 1500 + "y",
    "漢字🙂" * 400,
    "<|endoftext|>" * 90,
    "!'s" * 500,
]

fragments = st.sampled_from(
    [*"aab  \n'=1é字🙂 ▁", "'s", "'ll", " the", "<|endoftext|>", "a" * 70, " " * 40]
)
tricky_texts = st.lists(fragments, max_size=400).map("".join)


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(str(TOKENIZER_DIR / TOKENIZER_FILES[0]))


@pytest.fixture(scope="module")
def bpe() -> ByteBpe:
    return ByteBpe(Vocabulary())


@pytest.fixture(scope="module", params=TOKENIZER_FILES)
def tokenizer(request):
    """Return a vocabulary and a reference function that encodes unsplit text with the underlying library."""
    path = str(TOKENIZER_DIR / request.param)
    if path.endswith(".model"):
        return Vocabulary(path), SentencePieceProcessor(model_file=path).encode
    reference_tokenizer = Tokenizer.from_file(path)
    return (
        Vocabulary(path),
        lambda text: reference_tokenizer.encode(text, add_special_tokens=False).ids,
    )


@settings(max_examples=300, deadline=None, database=None)
@given(text=tricky_texts, cuts=st.lists(st.floats(0, 1), min_size=1, max_size=7))
def test_concatenated_leaves_match_full_encoding_for_any_split(
    bpe, library, text, cuts
):
    offsets = [0, *sorted(int(fraction * len(text)) for fraction in cuts), len(text)]
    leaves = [
        np.array(library.encode(text[start:stop]).ids, np.int32)
        for start, stop in pairwise(offsets)
    ]
    assert bpe.concatenate(leaves).tolist() == library.encode(text).ids


@settings(max_examples=200, deadline=None, database=None)
@given(texts=st.lists(tricky_texts, min_size=1, max_size=3))
def test_splitting_at_safe_boundaries_preserves_tokens(tokenizer, texts):
    vocabulary, reference_encode = tokenizer
    pieces, offsets = vocabulary.split(pa.array(texts))
    for text, (start, stop) in zip(texts, pairwise(offsets)):
        assert vocabulary.ids(
            pieces[start:stop]
        ).values.to_pylist() == reference_encode(text)


@settings(max_examples=100, deadline=None, database=None)
@given(texts=st.lists(tricky_texts | st.text(), min_size=1, max_size=3))
def test_leaf_encoding_matches_reference_tokenizer(bpe, library, texts):
    assert bpe.encode(pa.array(texts)).to_pylist() == [
        library.encode(text).ids for text in texts
    ]


def test_word_encoder_matches_reference_tokenizer(library):
    char_texts = [f"a{c}b 1{c}2 !{c}'s  {c} {c}\n{c}" for c in map(chr, range(0x520))]
    texts = char_texts + [
        library.decode([token, (token * 7919) % 50_000]) for token in range(50_000)
    ]
    assert WordEncoder(Vocabulary())(pa.array(texts)).to_pylist() == [
        encoding.ids for encoding in library.encode_batch(texts)
    ]


def test_word_encoder_falls_back_to_library_for_out_of_order_merges(library, tmp_path):
    config = json.loads(library.to_str())
    config["model"]["merges"].reverse()
    (tmp_path / "reversed.json").write_text(json.dumps(config))
    vocabulary = Vocabulary(str(tmp_path / "reversed.json"))
    texts = pa.array(prose(0, 50).split())
    assert (
        WordEncoder(vocabulary)(texts)
        == vocabulary.ids(texts)
        != Vocabulary().ids(texts)
    )


def test_texts_are_split_at_word_boundaries(tokenizer):
    assert len(tokenizer[0].split(pa.array(["one two three"]))[0]) == 3


@pytest.mark.parametrize("leaf_bytes", [97, 32 << 10])
def test_encoding_matches_reference_and_round_trips(spark, bpe, library, leaf_bytes):
    texts = [
        *EDGE_CASE_TEXTS,
        *PATHOLOGICAL_TEXTS,
        prose(1, 30_000),
        prose(2, 80),
        prose(2, 80),
    ]
    encoded_df = encode(
        with_clashes(documents(spark, texts)),
        bpe,
        leaf_bytes=leaf_bytes,
        round_trip=True,
    )
    rows = sorted(
        decode(encoded_df.withColumn("at_once", F.col("decoded")), bpe).collect(),
        key=lambda row: row.doc_id,
    )
    assert [row.token_ids for row in rows] == [
        library.encode(text or "").ids for text in texts
    ]
    assert (
        [row.decoded for row in rows]
        == [row.at_once for row in rows]
        == [text or "" for text in texts]
    )
    assert [(row.text, row.digest) for row in rows] == [
        (text, "other") for text in texts
    ]


def test_duplicate_long_texts_do_not_skew_partitions(spark, bpe):
    # Disable AQE and broadcast joins so this small table is shuffle-joined like a large one.
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    encoded_df = encode(documents(session, [prose(1, 50)] * 200), bpe, leaf_bytes=97)
    partition_sizes = (
        encoded_df.groupBy(F.spark_partition_id()).agg(F.count("token_ids")).collect()
    )
    assert (
        sum(size for _, size in partition_sizes) == 200
        and max(size for _, size in partition_sizes) < 50
    )


def test_duplicate_rows_and_ids_are_all_encoded(spark, bpe, library):
    rows = [
        (1, "one long text"),
        (1, "one long text"),
        (1, "another long text"),
        (None, "no id at all"),
    ]
    encoded = encode(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA), bpe, leaf_bytes=5
    ).collect()
    assert sorted((row.text, row.token_ids) for row in encoded) == sorted(
        (t, library.encode(t).ids) for _, t in rows
    )


def test_decoding_malformed_sequences_matches_reference_tokenizer(spark, bpe, library):
    sequences = [
        library.encode("🙂字").ids[:-1],
        [50256, 99_999, 64],
        [],
        list(range(90, 260)),
    ]
    rows = list(enumerate([*sequences, None, [None, -1, 64]]))
    tokens_df = spark.createDataFrame(rows, "doc_id int, token_ids array<int>")
    expected = [library.decode(ids, skip_special_tokens=False) for ids in sequences]
    assert collect_sorted_by_id(decode(tokens_df, bpe), "decoded") == [
        *expected,
        "",
        "a",
    ]


def test_byte_bpe_requires_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        ByteBpe(Vocabulary(str(TOKENIZER_DIR / "word_bpe_49k.json")))


def test_token_counts_match_reference_when_text_exceeds_batch_size(spark, tokenizer):
    vocabulary, reference_encode = tokenizer
    texts = [*EDGE_CASE_TEXTS, *PATHOLOGICAL_TEXTS, prose(3, 20_000), "twice", "twice"]
    counts_df = count_tokens(
        with_clashes(documents(spark, texts)), vocabulary, batch_bytes=2000
    )
    assert collect_sorted_by_id(counts_df, "n_tokens") == [
        len(reference_encode(text or "")) for text in texts
    ]


def test_vocabulary_ignores_saved_truncation_and_padding_settings(library, tmp_path):
    fixed_length_tokenizer = Tokenizer.from_str(library.to_str())
    fixed_length_tokenizer.enable_truncation(4)
    fixed_length_tokenizer.enable_padding(length=4)
    fixed_length_tokenizer.save(str(tmp_path / "limited.json"))
    assert json.loads((tmp_path / "limited.json").read_text())["truncation"]
    assert Vocabulary(str(tmp_path / "limited.json")).lengths(
        pa.array(["a", "a,b,c,d"])
    ).to_pylist() == [1, 7]


def test_invalid_utf8_bytes_count_as_replacement_characters(spark, library):
    invalid_df = spark.range(1).select(
        F.unhex(F.lit("61FF62")).cast("string").alias("text")
    )
    assert count_tokens(invalid_df, Vocabulary()).select("n_tokens").first()[0] == len(
        library.encode("a�b")
    )


def test_empty_input_returns_no_rows(spark, bpe):
    assert (
        decode(
            encode(count_tokens(documents(spark, []), Vocabulary()), bpe), bpe
        ).collect()
        == []
    )


def test_batches_are_balanced_by_bytes():
    batches = batch_by_bytes(pa.array(["aa", "bb", "c", "dddddddd", "", "e"]), 4)
    assert [batch.to_pylist() for batch in batches] == [
        ["aa", "bb"],
        ["c"],
        ["dddddddd"],
        ["", "e"],
    ]


def test_piece_cache_respects_max_bytes():
    cache_misses = []
    cache = PieceCache(
        lambda pieces: cache_misses.extend(pieces.to_pylist()) or pieces, max_bytes=2
    )
    pieces = pa.array(list("abacacb"), pa.large_string())
    assert cache(pieces) == pieces
    assert cache_misses == list("abcc")
