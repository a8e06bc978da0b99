"""Helpers for processing text columns in size-limited Arrow batches and converting them to NumPy arrays."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_BYTES = 2 << 20


def sanitize_text(column: Column | str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD, as the operators expect."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def text_digest(column: Column | str) -> Column:
    """Return a 16-byte MD5 digest to use in place of the full text in shuffles and joins."""
    return F.unhex(F.md5(sanitize_text(column)))


def document_join_key(id_col: str, text_col: str) -> Column:
    """Build the join key for per-text results. Results depend only on the text; the id avoids skew from duplicates."""
    return F.struct(F.col(id_col).alias("id"), text_digest(text_col).alias("digest"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def strings_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string array. The array must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def bytes_to_strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from bytes and offsets. Inverse of :func:`strings_to_bytes`."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def filter_bytes(
    data: np.ndarray, offsets: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Keep the bytes selected by ``mask`` and adjust the string offsets to match."""
    return data[mask], offsets - np.searchsorted(np.flatnonzero(~mask), offsets)


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def add_prefix_and_suffix(texts: pa.Array, prefix: bytes, suffix: bytes) -> pa.Array:
    """Wrap each text in ``prefix`` and ``suffix``, returning a binary array."""
    prefix_scalar, suffix_scalar, separator = (
        pa.scalar(part, pa.large_binary()) for part in (prefix, suffix, b"")
    )
    return pc.binary_join_element_wise(
        prefix_scalar, texts.cast(pa.large_binary()), suffix_scalar, separator
    )


def batch_by_bytes(texts: pa.Array, max_bytes: int = BATCH_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices with as many texts as fit in ``max_bytes``. An oversized text gets its own slice."""
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        stop = max(
            start + 1, np.searchsorted(offsets, offsets[start] + max_bytes, "right") - 1
        )
        yield texts[start:stop]
        start = stop


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to a few MB (default: 64 MB), since several copies are held off-heap."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "7m")


def _release_memory() -> None:
    """Release unused pool memory. Python workers are reused across tasks and would retain their peak allocation."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def map_texts(
    func: Callable[[pa.Array], pa.Array],
    text_col: Column | str,
    return_type: str,
    max_bytes: int = BATCH_BYTES,
) -> Column:
    """Apply ``func``, which must return one value per text, to a column in batches sized by bytes.

    Batching by bytes keeps a task's working memory the same for short and long documents. Only the text column is
    sent to Python; the other columns stay in the JVM.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            _release_memory()
            yield from map(func, batch_by_bytes(texts, max_bytes))

    limit_arrow_batch_size(SparkSession.active())
    return F.arrow_udf(process_batches, return_type)(sanitize_text(text_col))
