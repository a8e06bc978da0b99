"""Token counting without storing the tokens."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from peakrisk.llm.batches import map_texts
from peakrisk.llm.vocabulary import PieceCache, Vocabulary


def count_tokens(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    text: str = "text",
    batch_bytes: int = 4 << 20
) -> DataFrame:
    """Add ``n_tokens``, the exact token count the tokenizer library gives for the full text (0 if null or empty).

    Runs in a single pass without a shuffle, and only the counts are returned from Python. Texts are split at boundaries
    that no token can span, and the pieces are encoded in batches of equal byte size, so a long text is spread across
    many batches. A segment with no safe boundary is encoded in one piece.
    """
    length_cache = PieceCache(vocabulary.lengths, batch_bytes)

    def count_batch_tokens(texts: pa.Array) -> pa.Array:
        pieces, offsets = vocabulary.split(texts)
        return pa.array(np.add.reduceat(length_cache(pieces).to_numpy(), offsets[:-1]))

    return docs.withColumn(
        "n_tokens", map_texts(count_batch_tokens, text, "bigint", batch_bytes)
    )
