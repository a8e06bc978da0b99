import re
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from peakrisk.llm.decontamination import (
    WinnowingConfig,
    drop_contaminated,
    find_overlaps,
    winnow,
)
from peakrisk.llm.words import WordBatch
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_clashes,
)

ITEMS_SCHEMA = "item_id bigint, text string"
QUESTION = "one two three four five six seven eight nine ten eleven twelve"


def tokenize_words(text: str | None) -> tuple[bytes, ...]:
    return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def brute_force_contamination(text, items, span):
    words = tokenize_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = tokenize_words(item_text)
        size = min(span, len(item_words))
        ngrams = {
            item_words[start : start + size]
            for start in range(len(item_words) - size + 1)
        } - {()}
        for start in range(len(words)):
            if words[start : start + size] in ngrams:
                hit_positions.update(range(start, start + size))
                matched_ids.add(item_id)
    return len(words), sorted(hit_positions), sorted(matched_ids - {None})


@pytest.mark.parametrize(
    "method", [WinnowingConfig(), WinnowingConfig(span=7, gram=2, filter_bytes=8)]
)
def test_overlaps_match_brute_force_on_repetitive_texts(spark, method):
    rng = Random(0)

    def make_repetitive_text(num_words: int) -> str:
        return "".join(
            rng.choice(["a", "B", "é"]) + rng.choice([" ", ", ", "\n", "_"])
            for _ in range(num_words)
        )

    items = [
        (item_id, make_repetitive_text(rng.choice([5, 6, 8, 9, 10, 11, 30, 60])))
        for item_id in range(40)
    ]
    items += [
        (None, make_repetitive_text(6)),
        (3, make_repetitive_text(20)),
        items[0],
        (50, None),
        (51, "?!"),
        (52, "İstanbul"),
        (53, "a " * 12),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 40,
        *(make_repetitive_text(rng.randrange(400)) for _ in range(60)),
    ]
    docs_df, benchmark_df = map(
        with_clashes,
        (documents(spark, texts), spark.createDataFrame(items, ITEMS_SCHEMA)),
    )
    rows = find_overlaps(docs_df, benchmark_df, method).collect()
    assert len(rows) == len(texts) and any(row.n_hit for row in rows)
    for row in rows:
        hit_positions = [
            position for start, stop in row.spans for position in range(start, stop)
        ]
        assert (row.n_words, hit_positions, row.item_ids) == brute_force_contamination(
            texts[row.doc_id], items, method.span
        )
        assert row.n_hit == len(hit_positions) and all(
            a.stop < b.start for a, b in zip(row.spans, row.spans[1:])
        )


def test_ten_word_overlap_matches_at_end_of_long_text_and_nine_word_overlap_is_ignored(
    spark,
):
    nine_words, ten_words = (
        " ".join(QUESTION.split()[2:][:num_words]).upper() for num_words in (9, 10)
    )
    docs_df = documents(
        spark, [f"{prose(1, 400_000)} {ten_words}", f"{nine_words} and so on"]
    )
    actual = sorted(
        find_overlaps(
            docs_df, spark.createDataFrame([(7, QUESTION)], ITEMS_SCHEMA)
        ).collect()
    )
    assert actual == [(0, 400_010, 10, [(400_000, 400_010)], [7]), (1, 12, 0, [], [])]


def test_drops_contaminated_rows_by_text_regardless_of_id(spark):
    clean_rows = [(1, "clean"), (1, "clean"), (2, None), (None, "also clean")]
    docs_df = with_clashes(
        spark.createDataFrame(
            [*clean_rows, (1, QUESTION), (None, QUESTION), (None, QUESTION)],
            DOCUMENTS_SCHEMA,
        )
    )
    clean_df = drop_contaminated(
        docs_df, spark.createDataFrame([(0, QUESTION)], ITEMS_SCHEMA)
    )
    assert clean_df.columns == docs_df.columns
    assert sorted((row[:2] for row in clean_df.collect()), key=str) == clean_rows


def test_handles_skew_from_prompt_shared_by_many_items_and_documents(spark):
    def make_prompts_df(num_rows: int, id_col: str):
        return spark.range(num_rows).select(
            F.col("id").alias(id_col),
            F.format_string(f"{QUESTION} q%d", "id").alias("text"),
        )

    # A pairwise join would produce 60 million matches per fingerprint.
    docs_df = make_prompts_df(20_000, "doc_id")
    benchmark_df = make_prompts_df(3_000, "item_id")
    counts_df = (
        find_overlaps(docs_df, benchmark_df)
        .groupBy("n_hit", F.size("item_ids"))
        .count()
    )
    assert sorted(counts_df.collect()) == [(12, 3_000, 17_000), (13, 3_000, 3_000)]


def test_empty_tables(spark):
    empty_benchmark_df, benchmark_df = (
        spark.createDataFrame(rows, ITEMS_SCHEMA) for rows in ([], [(0, QUESTION)])
    )
    assert find_overlaps(
        documents(spark, [QUESTION]), empty_benchmark_df
    ).collect() == [(0, 12, 0, [], [])]
    assert find_overlaps(documents(spark, []), benchmark_df).collect() == []


def test_winnowing_covers_every_window_at_expected_density():
    positions, _ = winnow(WordBatch(pa.array([prose(5, 20_000)])), span=10, gram=7)
    assert positions[0] < 4 and (positions[1:] - positions[:-1]).max() == 4
    assert len(positions) / 20_000 == pytest.approx(2 / 5, abs=0.02)
