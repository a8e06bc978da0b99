"""Tests for the queries and the pipeline on the sample corpus, edge-case rows and empty tables."""

import hashlib
import html
import os
import re
import zlib
from collections import Counter, defaultdict
from itertools import combinations
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from peakrisk.crosscheck import load_sql_statements
from peakrisk.llm import queries
from tests.comparison import assert_same_table
from tests.llm.corpus import EDGE_CASE_TEXTS, mutate_text, with_clashes
from tests.llm.test_jaccard import jaccard, shingles

TABLES = ("documents", "labels", "benchmark", "pages", "embeddings")
STATEMENTS = load_sql_statements(["peakrisk.llm"])


def read_rows(source: str, table: str) -> list[dict]:
    return pq.read_table(f"{source}/{table}.parquet").to_pylist()


def write_corpus(folder: Path, sample_source: str, documents: list[dict] | None) -> str:
    """Copy the sample corpus with its documents replaced, or with all tables empty if `documents` is None."""
    for name in TABLES:
        table = pq.read_table(f"{sample_source}/{name}.parquet")
        if documents is None or name == "documents":
            table = pa.Table.from_pylist(documents or [], table.schema)
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def docs(sample_source) -> dict[int, dict]:
    return {row["doc_id"]: row for row in read_rows(sample_source, "documents")}


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_query_matches_reference_sql(spark, sample_source, name):
    connection = duckdb.connect()
    for table in TABLES:
        connection.read_parquet(f"{sample_source}/{table}.parquet").create_view(table)
    assert_same_table(
        getattr(queries, name)(spark, sample_source),
        connection.sql(STATEMENTS[name]).to_arrow_table(),
    )


def test_tokens_match_reference_tokenizer(spark, sample_source, docs, library):
    tokenized = [
        (doc_id, doc["text"], library.encode(doc["text"]).ids)
        for doc_id, doc in sorted(docs.items())
    ]
    assert sorted(queries.token_round_trip(spark, sample_source).collect()) == [
        (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(text))
        for doc_id, text, ids in tokenized
    ]
    assert sorted(queries.document_token_counts(spark, sample_source).collect()) == [
        (doc_id, len(text.encode()), len(ids), len(ids) > 512)
        for doc_id, text, ids in tokenized
    ]


def test_predicts_held_out_languages_without_label_leakage(
    spark, sample_source, docs, tmp_path
):
    held_out = {doc_id for doc_id in docs if zlib.crc32(b"%d" % doc_id) % 4 == 2}
    mislabeled_docs = [
        doc | {"lang": "xx"} if doc_id in held_out else doc
        for doc_id, doc in docs.items()
    ]
    rows = queries.document_languages(
        spark, write_corpus(tmp_path, sample_source, mislabeled_docs)
    ).collect()
    assert {row.doc_id for row in rows if row.held_out} == held_out and len(
        rows
    ) == len(docs)
    assert sum(
        row.lang_pred == docs[row.doc_id]["lang"] for row in rows if row.held_out
    ) > 0.98 * len(held_out)


def test_held_out_toxicity_f1_exceeds_threshold(spark, sample_source, docs):
    rows = {
        row.doc_id: row
        for row in queries.document_toxicity(spark, sample_source).collect()
    }
    assert all(
        rows[doc_id].held_out == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id in docs
    )
    labels = [
        label
        for label in read_rows(sample_source, "labels")
        if rows[label["doc_id"]].held_out
    ]
    confusion = Counter(
        (label["toxic"], rows[label["doc_id"]].predicted) for label in labels
    )
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[0, 1] + confusion[1, 0])
        > 0.85
    )


def test_page_texts_extracts_article_content(spark, sample_source):
    def extract_article(page: dict) -> tuple:
        blocks = re.split(
            r"<[^>]*>", re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        return page["page_id"], page["url"], text, len(text)

    expected = sorted(map(extract_article, read_rows(sample_source, "pages")))
    assert sorted(queries.page_texts(spark, sample_source).collect()) == expected


def test_shards_contain_each_document_exactly_once(spark, sample_source, docs):
    rows = sorted(queries.document_shards(spark, sample_source).collect())
    encoded = [(doc_id, doc["text"].encode()) for doc_id, doc in sorted(docs.items())]
    assert [row[:4] for row in rows] == [
        (doc_id, len(text) + 8, zlib.crc32(text), "rows") for doc_id, text in encoded
    ]
    shard_sizes = Counter(row.shard for row in rows)
    assert (
        sorted(shard_sizes) == list(range(24))
        and max(shard_sizes.values()) - min(shard_sizes.values()) <= 1
    )


def test_link_counts_match_exact_jaccard(spark, sample_source, docs):
    shingle_sets = {doc_id: shingles(doc["text"]) for doc_id, doc in docs.items()}
    inverted_index = defaultdict(list)
    for doc_id, doc_shingles in shingle_sets.items():
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    candidates = {
        pair for doc_ids in inverted_index.values() for pair in combinations(doc_ids, 2)
    }
    expected = Counter(
        doc_id
        for a, b in candidates
        if jaccard(shingle_sets[a], shingle_sets[b]) >= 0.8
        for doc_id in (a, b)
    )
    rows = queries.document_links(spark, sample_source).collect()
    assert {row.doc_id: row.n_links for row in rows} == {
        doc_id: expected[doc_id] for doc_id in docs
    }


def test_pipeline_drops_injected_bad_documents_and_keeps_clean_ones(
    spark, sample_source, docs, library, tmp_path
):
    non_toxic_ids = {
        label["doc_id"]
        for label in read_rows(sample_source, "labels")
        if not label["toxic"]
    }
    english_docs = [
        docs[doc_id]["text"].split()
        for doc_id in sorted(non_toxic_ids)
        if docs[doc_id]["lang"] == "en"
    ]
    # Reverse the word order of sample texts to create new documents. The insults are added as test data.
    first, second, third = [
        " ".join(reversed(words)) for words in english_docs if 150 < len(words) < 400
    ][:3]
    benchmark_text = read_rows(sample_source, "benchmark")[0]["text"]
    toxic_text = third + " idiot moron loser" * 3
    injected_texts = [
        first,
        first,
        mutate_text(first, 0, 1),
        f"{second} {benchmark_text}",
        toxic_text,
        None,
        "1 2",
    ]
    injected_docs = [
        {"doc_id": doc_id, "text": text}
        for doc_id, text in enumerate(injected_texts, 10**6)
    ]
    source = write_corpus(
        tmp_path, sample_source, [*docs.values(), *injected_docs, injected_docs[0]]
    )

    rows = corpus_pipeline.run(spark, source).collect()
    assert {row.doc_id: row.token_ids for row in rows if row.doc_id not in docs} == {
        10**6: library.encode(first).ids
    }
    assert (
        len(rows)
        == len({row.doc_id for row in rows if row.is_lossless})
        > 0.75 * len(docs)
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_column_name_collisions(
    spark, sample_source, name, stage
):
    rows = [
        (i % 8 or None, text, "en" if i % 3 else None)
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    input_df = with_clashes(
        spark.createDataFrame(
            rows * 2, "doc_id bigint, text string, lang string"
        ).coalesce(2)
    )
    result_df = stage(spark, input_df, sample_source)
    expected_counts = {
        "toxicity": 20,
        "language": 10,
        "near_duplicates": 9,
        "decontamination": 20,
        "tokens": 20,
    }
    assert len(result_df.collect()) == expected_counts[name]
    assert name == "tokens" or result_df.dtypes == input_df.dtypes


@pytest.mark.parametrize(
    "query",
    [corpus_pipeline.run, queries.document_shards, *map(vars(queries).get, STATEMENTS)],
)
def test_empty_input_returns_no_rows(spark, sample_source, tmp_path, query):
    assert query(spark, write_corpus(tmp_path, sample_source, None)).collect() == []
