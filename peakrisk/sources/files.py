"""Discover raw files under a folder and read each as one row."""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyarrow.fs import FileSelector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.streaming import DataStreamReader

from peakrisk.errors import MissingInputError
from peakrisk.sources.landing import PARTIAL_FILE_PATTERN
from peakrisk.storage import Location, materialize
from peakrisk.tasks import open_file_system, register_pickle_by_value

register_pickle_by_value(__name__)

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

# Folder entries have a null size.
_LISTING_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "size_bytes": pa.int64(),
        "modified_at": pa.timestamp("us", "UTC"),
    }
)
_TASK_BYTES = 64 << 20
_BATCH_BYTES = 8 << 20
_OPEN_COST_BYTES = 64 << 10


def scan_files(root: Location, folder: str) -> DataFrame:
    """Scan files recursively into ``file_path`` (relative to ``root``), ``content``, ``size_bytes`` and ``modified_at``.

    Spark's built-in readers skip empty files and names that start with a dot or an underscore, so tasks list and open
    the files directly, skipping only those that are still being written. Every column except ``content`` comes from the
    listing, so filters on those columns prune files before they are opened.
    """
    _require_exists(root / folder)
    spark, root_uri = root.spark, root.uri
    cores = spark.sparkContext.defaultParallelism

    def expand_folders(entries: DataFrame, recursive: bool) -> DataFrame:
        return entries.mapInArrow(
            partial(_list_folders, root_uri, recursive),
            from_arrow_schema(_LISTING_SCHEMA),
        )

    def read_contents(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        fs, base_path = open_file_system(root_uri)
        for paths in batches:
            contents, buffered_bytes = [], 0
            for files_read, path in enumerate(paths.to_pylist(), 1):
                with fs.open_input_stream(
                    f"{base_path}/{path}", compression=None
                ) as stream:
                    contents.append(stream.read())
                buffered_bytes += len(contents[-1])
                if buffered_bytes >= _BATCH_BYTES or files_read == len(paths):
                    yield pa.array(contents, pa.binary())
                    contents, buffered_bytes = [], 0

    folder_entry = spark.sql(
        "SELECT :folder AS file_path, bigint(NULL) AS size_bytes", {"folder": folder}
    )
    listing = materialize(
        expand_folders(
            expand_folders(folder_entry, False).repartition(cores, "file_path"), True
        )
    )
    scan_cost_bytes = (
        listing.agg(F.sum(F.col("size_bytes") + _OPEN_COST_BYTES)).first()[0] or 0
    )
    repartitioned = listing.repartition(
        max(cores, scan_cost_bytes // _TASK_BYTES), "file_path"
    )
    content = F.arrow_udf(read_contents, "binary")("file_path")
    return repartitioned.select(
        "file_path", content.alias("content"), "size_bytes", "modified_at"
    )


def _list_folders(
    root_uri: str, recursive: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pass files through and expand each folder into its children or, if ``recursive``, all the files under it."""
    fs, base_path = open_file_system(root_uri)
    for batch in batches:
        for entry in batch.to_pylist():
            entries = [entry]
            if entry["size_bytes"] is None:
                entries = [
                    {
                        "file_path": info.path[len(base_path) + 1 :],
                        "size_bytes": info.size,
                        "modified_at": info.mtime,
                    }
                    for info in fs.get_file_info(
                        FileSelector(
                            f"{base_path}/{entry['file_path']}", recursive=recursive
                        )
                    )
                    if (info.is_file or not recursive)
                    and not PARTIAL_FILE_PATTERN.fullmatch(info.base_name)
                ]
            yield pa.RecordBatch.from_pylist(entries, _LISTING_SCHEMA)


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a reader for new files of any age. By default Spark skips files over a week older than the latest seen."""
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def stream_files(reader: DataStreamReader, root: Location, folder: str) -> DataFrame:
    """Stream the ``file_path``, ``content`` and ``size_bytes`` of new files visible to Spark's file source."""
    location = _require_exists(root / folder)
    _require_unicode_names(location)
    files = reader.load(
        location.uri, "binaryFile", schema=_BINARY_FILE_SCHEMA, recursiveFileLookup=True
    )
    # The path is percent-encoded, but plus signs are literal and must not be decoded as spaces.
    full_path = F.url_decode(
        F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))
    )
    file_path = F.substr(full_path, F.lit(len(root.uri.rstrip("/")) + 2))
    return files.select(
        file_path.alias("file_path"), "content", F.col("length").alias("size_bytes")
    )


def _require_exists(location: Location) -> Location:
    if not location.exists():
        raise MissingInputError(f"There is no folder {location}.")
    return location


def _require_unicode_names(location: Location) -> None:
    """Reject local paths under an ASCII locale, where the JVM silently skips files with accented names."""
    encoding = location.spark._jvm.java.lang.System.getProperty("sun.jnu.encoding")
    if location.uri.startswith("file:") and encoding in ("ANSI_X3.4-1968", "US-ASCII"):
        raise RuntimeError(
            "Spark cannot see local files with accented names in this locale. Set LC_ALL=C.UTF-8."
        )


def spread(files: DataFrame) -> DataFrame:
    """Repartition a small file scan across all cores, since parsing costs far more than reading.

    A scan that already has at least one partition per core, as any large scan does, is not shuffled.
    """
    cores = files.sparkSession.sparkContext.defaultParallelism
    return (
        files.repartition(cores, "file_path")
        if files.rdd.getNumPartitions() < cores
        else files
    )
