"""Write pages to sorted, deduplicated WARC archives and read them back.

Output depends only on the pages and the options, not on the cluster or the input order, so task retries and reruns
produce identical file names and contents. Each file is written to a temporary path and renamed on completion. The
manifest is committed last, and readers only open the files it lists.
"""

import hashlib
import math
import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from peakrisk.errors import DataError
from peakrisk.llm.batches import BATCH_BYTES, sanitize_text
from peakrisk.llm.warc_records import (
    build_warcinfo_record,
    build_page_record,
    read_records,
)
from peakrisk.storage import Location, ManagedFolder, materialize
from peakrisk.tasks import open_file_system

MANIFEST_SCHEMA = "file string, records bigint, bytes bigint, sha256 string, first_url string, last_url string"
RECORD_SCHEMA = (
    "file string, record_id string, record_type string, page_id bigint, url string, date string, refers_to string,"
    " payload binary"
)

_SAMPLES_PER_SHARD = 32
# Bounds on the default shard count, which targets about 8 * max_file_bytes of uncompressed pages per shard.
_MIN_SHARDS, _MAX_SHARDS = 24, 20_000


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    shards: int | None = None,
    max_file_bytes: int = 10**9,
    min_revisit_bytes: int = 1000,
    date: str = "1970-01-01T00:00:00Z",
) -> DataFrame:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row to ``folder`` and return the manifest.

    Records are sorted by URL and ID and range-partitioned into ``shards`` shards of similar byte size. Files roll over
    before their compressed size would exceed ``max_file_bytes``, but always contain at least one record.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest ID (then URL; nulls sort
    lowest) is the response and the others are revisits. Duplicate rows are all written, with the same record type.
    Null HTML becomes an empty payload, a missing URL becomes ``about:blank``, and invalid URL characters are
    percent-encoded. Empty input produces an empty manifest.

    Payloads are shuffled once. Raises ``FileExistsError`` if the folder already has a manifest; a folder left by a
    failed run can be reused.
    """
    spark = pages.sparkSession
    root = Location(spark, folder)
    if (root / "manifest").exists():
        raise FileExistsError(f"{root} already holds archives.")

    payload = sanitize_text("html").cast("binary")
    records = pages.select(
        F.col("page_id").cast("bigint"),
        sanitize_text("url").alias("url"),
        F.unhex(F.sha1(payload)).alias("digest"),
        payload.alias("payload"),
    )
    keys = materialize(records.withColumn("bytes", F.length("payload")).drop("payload"))

    # Union in revisit markers that sort next to their pages. A join would shuffle the payloads a second time.
    with_markers = records.unionByName(
        _find_duplicate_payloads(keys, min_revisit_bytes), allowMissingColumns=True
    )
    boundaries = _compute_shard_boundaries(keys, shards, max_file_bytes)
    sort_cols = ["shard", "url", "page_id", "digest"]
    sorted_df = (
        with_markers.withColumn("shard", _assign_shard(boundaries))
        .repartitionById(len(boundaries) + 1, "shard")
        .withColumn("original", F.max("original").over(Window.partitionBy(*sort_cols)))
        .where(F.col("payload").isNotNull())
        .sortWithinPartitions(*sort_cols)
    )

    staged = ManagedFolder(root, "_manifest")
    sorted_df.mapInArrow(
        partial(_write_shards, root.uri, max_file_bytes, date), MANIFEST_SCHEMA
    ).write.json(staged.uri)
    staged.rename(root / "manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per committed file with its name, record count, size, SHA-256 and URL range."""
    return spark.read.schema(MANIFEST_SCHEMA).json(f"{folder}/manifest")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the records of all committed files in parallel and verify their digests.

    A revisit has a null ``payload``; its ``refers_to`` is the ``record_id`` of the response that stores the payload.
    """
    manifest = read_manifest(spark, folder).select("file", "records")
    read = partial(
        _read_files,
        Location(spark, folder).uri,
        to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA)),
    )
    return manifest.repartitionByRange(max(1, manifest.count()), "file").mapInArrow(
        read, RECORD_SCHEMA
    )


def _find_duplicate_payloads(keys: DataFrame, min_bytes: int) -> DataFrame:
    """Return the pages that duplicate another page's payload, with the canonical page in ``original``."""
    page_key = F.struct("page_id", "url")
    candidates = keys.where(F.col("bytes") >= min_bytes).drop("bytes")
    groups = candidates.groupBy("digest").agg(
        F.max(page_key).alias("original"), F.count("*").alias("pages")
    )
    # Materialize so that Spark can broadcast this side if it is small, or otherwise split skewed join partitions.
    originals = materialize(groups.where("pages > 1").drop("pages"))
    return candidates.join(originals, "digest").where(page_key != F.col("original"))


def _sort_key() -> Column:
    """Build a binary key that sorts by URL, then ID. Including the ID lets captures of one URL span shards."""
    unsigned_id = F.lpad(F.hex(F.col("page_id").bitwiseXOR(-(2**63))), 16, "0")
    return F.concat_ws("\0", "url", unsigned_id).cast("binary")


def _compute_shard_boundaries(
    keys: DataFrame, shards: int | None, max_file_bytes: int
) -> np.ndarray:
    """Return the starting sort key of each shard after the first.

    Spark's range partitioner resamples on every run, so this samples deterministically by key hash instead. The
    probability is proportional to record size, yielding about 32 keys per shard regardless of input size.
    """
    weight = F.col("bytes").cast("bigint") + 500
    total = keys.agg(F.sum(weight)).first()[0] or 1
    shards = shards or min(
        max(math.ceil(total / (8 * max_file_bytes)), _MIN_SHARDS), _MAX_SHARDS
    )
    uniform = F.pmod(F.xxhash64("url", "page_id"), F.lit(2**53)) / 2**53
    sampled_df = (
        keys.where(uniform < weight * (_SAMPLES_PER_SHARD * shards / total))
        .select(_sort_key())
        .distinct()
    )
    sample = sorted(sampled_df.toArrow()[0].to_pylist())
    starts = sorted({len(sample) * shard // shards for shard in range(shards)} - {0})
    return np.array([sample[start] for start in starts], object)


def _assign_shard(boundaries: np.ndarray) -> Column:
    def find_shard(keys: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(boundaries, keys.to_numpy(zero_copy_only=False), "right"),
            pa.int32(),
        )

    return F.arrow_udf(find_shard, "int")(_sort_key())


class _ArchiveWriter:
    """Writer for one WARC file. The final name includes a content hash, so a rename only overwrites identical data."""

    def __init__(self, root_uri: str, label: str, date: str):
        self._files, self._root = open_file_system(root_uri)
        self._files.create_dir(self._root)
        self._label, self._temporary = (
            label,
            f"{self._root}/.{uuid.uuid4().hex}.partial",
        )
        self._stream = self._files.open_output_stream(
            self._temporary, compression=None, buffer_size=1 << 20
        )
        self._sha256 = hashlib.sha256()
        self._first_url = self._last_url = None
        self._records = self.size = 0
        self._write(build_warcinfo_record(label, date))

    def _write(self, member: bytes) -> None:
        self._sha256.update(member)
        self.size += self._stream.write(member)

    def add(self, url: str, member: bytes) -> None:
        self._write(member)
        self._first_url, self._last_url = self._first_url if self._records else url, url
        self._records += 1

    def commit(self) -> dict:
        """Close the file, move it to its final path and return its manifest entry."""
        self._stream.close()
        sha256 = self._sha256.hexdigest()
        name = f"{self._label}-{sha256[:16]}.warc.gz"
        self._files.move(self._temporary, f"{self._root}/{name}")
        entry = {
            "file": name,
            "records": self._records,
            "bytes": self.size,
            "sha256": sha256,
        }
        return entry | {"first_url": self._first_url, "last_url": self._last_url}


def _members(pages: Iterable[dict], date: str) -> Iterator[tuple[str, bytes]]:
    for _, duplicates in groupby(pages, itemgetter("url", "page_id", "digest")):
        for duplicate_index, page in enumerate(duplicates):
            yield page["url"], build_page_record(page, duplicate_index, date)


def _write_shards(
    root_uri: str, max_file_bytes: int, date: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pages = (
        page
        for batch in batches
        for chunk in pa.table(batch).to_batches(256)
        for page in chunk.to_pylist()
    )
    for shard, shard_pages in groupby(pages, itemgetter("shard")):
        writer, manifest = None, []
        for url, member in _members(shard_pages, date):
            if writer and writer.size + len(member) > max_file_bytes:
                manifest.append(writer.commit())
                writer = None
            writer = writer or _ArchiveWriter(
                root_uri, f"pages-{shard:05d}-{len(manifest):05d}", date
            )
            writer.add(url, member)
        yield pa.RecordBatch.from_pylist([*manifest, writer.commit()])


def _read_files(
    root_uri: str, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root = open_file_system(root_uri)
    for entry in (row for batch in batches for row in batch.to_pylist()):
        rows, buffered_bytes, record_count = [], 0, 0
        with fs.open_input_stream(
            f"{root}/{entry['file']}", compression=None
        ) as stream:
            for record_count, record in enumerate(read_records(stream), 1):
                rows.append(record | {"file": entry["file"]})
                buffered_bytes += len(record["payload"] or b"") + 500
                if buffered_bytes >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
        if record_count != entry["records"]:
            raise DataError(
                f"{entry['file']} has {record_count} records, but the manifest says {entry['records']}."
            )
        yield pa.RecordBatch.from_pylist(rows, schema)
