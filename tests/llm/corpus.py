"""Small test corpora. All text is synthetic, including the toxic and corrupted samples."""

from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = "doc_id bigint, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\t ",
    "a",
    "?! ... 123",
    "it's  they'll!'s \n's   x  y　 z",
    "<|endoftext|>  <|endoftext|> a<|endoftext|>b <|endoftext",
    "漢字かな交じり文。\n次の行 🙂🙃 é́ İstanbul ΟΔΟΣ ▁ x",
    "nul\x00byte\r\nand \x1c control �",
]

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "score lang_pred n_tokens token_ids decoded shard slot route digest key row id node root sketch scan count pos col"
    " rank payload original example fold n_words class_id"
).split()


def prose(
    seed: int, num_words: int, syllables: str = "ka lo mi ne su ta ri po de vu an el"
) -> str:
    rng = Random(seed)
    syllable_pool = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def mutate_text(text: str, seed: int, num_edits: int) -> str:
    rng, words = Random(seed), text.split()
    for edit in range(num_edits):
        words[rng.randrange(len(words))] = f"x{seed}y{edit}"
    return " ".join(words)


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return spark.createDataFrame(list(enumerate(texts)), DOCUMENTS_SCHEMA).coalesce(2)


def with_clashes(rows: DataFrame) -> DataFrame:
    return rows.withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("other"))
        | {"a.b": F.expr("map('key', 'value')")}
    )


def collect_sorted_by_id(rows: DataFrame, column: str, id_col: str = "doc_id") -> list:
    return [row[column] for row in sorted(rows.collect(), key=lambda row: row[id_col])]
