"""Convert raw documents to training tokens: filter, deduplicate, decontaminate and tokenize.

Each stage takes the Spark session, the previous stage's output and the corpus directory. Every stage except the last
preserves the input schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peakrisk.llm.bpe import ByteBpe, encode
from peakrisk.llm.decontamination import drop_contaminated
from peakrisk.llm.jaccard import drop_near_duplicates
from peakrisk.llm.language import filter_by_language
from peakrisk.llm.queries import train_language_model, read_table, train_toxicity_model
from peakrisk.llm.toxicity import drop_toxic
from peakrisk.llm.vocabulary import Vocabulary
from peakrisk.storage import save, create_scratch_folder, scratch_scope


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop likely toxic documents, using a classifier trained on the corpus labels. Null text is treated as empty."""
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir))


def language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language cannot be detected, including those with null text or no letters."""
    return filter_by_language(docs, train_language_model(docs))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest id in each cluster and one copy of any duplicate row."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item or contain a shorter item in full."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's ``token_ids``, token count and lossless round-trip flag. Null text yields no tokens."""
    return encode(docs, ByteBpe(Vocabulary()), round_trip=True).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        "token_ids",
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("is_lossless"),
    )


STAGES = [
    ("toxicity", toxicity),
    ("language", language),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    previous_dir = None
    for _, stage in STAGES:
        output_dir = create_scratch_folder(spark)
        with scratch_scope():
            docs = save(stage(spark, docs, sf_dir), output_dir)
        if previous_dir:
            previous_dir.remove()
        previous_dir = output_dir
    return docs
