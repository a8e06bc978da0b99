"""End-to-end queries that run each operator on a corpus directory and return a compact result per row.

The directory contains Parquet tables: ``documents`` (doc_id, text, lang), ``labels`` (doc_id, toxic), ``benchmark``
(item_id, text), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from peakrisk.llm.batches import sanitize_text
from peakrisk.llm.bpe import ByteBpe, encode
from peakrisk.llm.decontamination import find_overlaps
from peakrisk.llm.extraction import extract_text, fit_extractor, build_training_pages
from peakrisk.llm.jaccard import link_documents
from peakrisk.llm.language import LanguageModel, fit_languages, identify_languages
from peakrisk.llm.search import build_index, quantize, top_inner_products
from peakrisk.llm.sharding import assign_shards
from peakrisk.llm.token_counts import count_tokens
from peakrisk.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from peakrisk.llm.vocabulary import Vocabulary
from peakrisk.llm.warc import read_archives, write_archives
from peakrisk.storage import materialize, create_scratch_folder


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source}/{name}.parquet")


def _assign_fold(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds


def _text_bytes() -> Column:
    return F.octet_length(F.coalesce("text", F.lit(""))).cast("bigint")


def _list_sha256(values: Column) -> Column:
    return F.sha2(F.array_join(values, ","), 256)


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Train on three of four document folds; :func:`document_languages` flags the remaining fold as held out."""
    return fit_languages(docs.where(_assign_fold(4) != 2))


def train_toxicity_model(spark: SparkSession, source: str) -> ToxicityModel:
    """Train on four of five label folds; :func:`document_toxicity` flags the remaining fold as held out."""
    labels = read_table(spark, source, "labels").where(_assign_fold(5) != 0)
    return fit_toxicity(read_table(spark, source, "documents"), labels)


def token_round_trip(
    spark: SparkSession, source: str, *, tokenizer: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and the SHA-256 of its token ids and decoded text."""
    return encode(
        read_table(spark, source, "documents"),
        ByteBpe(Vocabulary(tokenizer)),
        round_trip=True,
    ).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        _list_sha256(F.col("token_ids").cast("array<string>")).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict the language of each document and flag the documents held out from training."""
    docs = read_table(spark, source, "documents")
    predictions = identify_languages(docs, train_language_model(docs))
    return predictions.select(
        "doc_id", (_assign_fold(4) == 2).alias("held_out"), "lang_pred", "score"
    )


def embedding_neighbours(
    spark: SparkSession, source: str, *, top: int = 5, every: int = 50
) -> DataFrame:
    """Find the ``top`` neighbours by inner product for each embedding whose id is a multiple of ``every``.

    Embeddings are quantized in steps of 1/256, and self-matches are excluded.
    """
    vector = quantize(F.col("embedding"), 256).alias("vector")
    vectors = read_table(spark, source, "embeddings").select("vec_id", vector)
    return top_inner_products(
        build_index(vectors), vectors.where(F.col("vec_id") % every == 0), top
    )


def page_texts(spark: SparkSession, source: str) -> DataFrame:
    """Extract the main content of each page, dropping menus, sidebars, notices, ads, forms and comments."""
    pages = read_table(spark, source, "pages")
    extracted = extract_text(pages, fit_extractor(build_training_pages(pages)))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def document_shards(
    spark: SparkSession, source: str, *, shards: int = 24, seed: int = 0
) -> DataFrame:
    """Shuffle all documents into shards whose row counts differ by at most one.

    ``size`` is the text length in bytes plus 8 for the id. ``law`` is always ``rows``: shards are balanced by row
    count. Adding a shard under this strategy requires a full reshuffle, so ``grown_shard`` is null.
    """
    return assign_shards(
        read_table(spark, source, "documents"), shards, seed=seed, stored=True
    ).select(
        "doc_id",
        (_text_bytes() + 8).alias("size"),
        F.crc32(sanitize_text("text")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_overlap(spark: SparkSession, source: str) -> DataFrame:
    """Count the words in each document covered by a 10-gram of a benchmark item, or by an entire shorter item."""
    return find_overlaps(
        read_table(spark, source, "documents"), read_table(spark, source, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        _list_sha256(F.sort_array(F.col("item_ids").cast("array<string>"))).alias(
            "items_sha256"
        ),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def archived_pages(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, read them back, and return metadata for each record read.

    Archives are written to ``output`` if given, or else to a scratch folder that lasts until the application exits.
    """
    folder = output or create_scratch_folder(spark).uri
    write_archives(read_table(spark, source, "pages"), folder)
    payload_cols = {
        "payload_bytes": F.length("payload").cast("bigint"),
        "payload_digest": F.sha1("payload"),
    }
    raw_records = read_archives(spark, folder).withColumns(payload_cols)
    records = materialize(
        raw_records.select(
            "page_id", *payload_cols, "record_type", "record_id", "refers_to"
        )
    )

    responses = records.where("record_type = 'response'").selectExpr(
        "record_id", *payload_cols, "page_id AS holder"
    )
    resolved = records.select(
        "page_id",
        "record_type",
        F.coalesce("refers_to", "record_id").alias("record_id"),
    )
    refers_to = F.when(F.col("record_type") == "revisit", F.col("holder")).alias(
        "refers_to"
    )
    return resolved.join(responses, "record_id", "left").select(
        "page_id", *payload_cols, "record_type", refers_to
    )


def document_token_counts(
    spark: SparkSession, source: str, *, tokenizer: str | None = None, limit: int = 512
) -> DataFrame:
    """Count the bytes and tokens in each document and flag documents with more than ``limit`` tokens."""
    token_counts = count_tokens(
        read_table(spark, source, "documents"), Vocabulary(tokenizer)
    )
    over_limit = F.col("n_tokens") > limit
    return token_counts.select(
        "doc_id",
        _text_bytes().alias("n_bytes"),
        "n_tokens",
        over_limit.alias("over_limit"),
    )


def document_toxicity(spark: SparkSession, source: str) -> DataFrame:
    """Score each document for toxicity and flag the documents held out from training."""
    scored = score_toxicity(
        read_table(spark, source, "documents"), train_toxicity_model(spark, source)
    )
    predicted = (F.col("score") >= 0.5).cast("int")
    return scored.select(
        "doc_id",
        (_assign_fold(5) == 0).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def document_links(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count (5-word shingles, Jaccard threshold 0.8)."""
    return link_documents(read_table(spark, source, "documents"))


QUERIES = (
    page_texts,
    document_languages,
    document_toxicity,
    document_links,
    benchmark_overlap,
    token_round_trip,
    document_token_counts,
    embedding_neighbours,
    document_shards,
    archived_pages,
)
