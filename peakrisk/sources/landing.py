"""Write raw files under exact names from Spark tasks, which Spark's built-in writers cannot do."""

import re
import shutil
import uuid
from collections.abc import Iterator
from io import BytesIO
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peakrisk.storage import Location
from peakrisk.tasks import open_file_system, register_pickle_by_value

register_pickle_by_value(__name__)

# Matches the temporary name of a file that is still being written.
PARTIAL_FILE_PATTERN = re.compile(r"\.[0-9a-f]{32}\.partial")


def sanitize_path(path: str) -> str:
    """Remove empty, ``.`` and ``..`` segments from ``path`` to prevent path traversal."""
    return "/".join(
        segment for segment in path.split("/") if segment not in ("", ".", "..")
    )


class LandingZone:
    """A folder of write-once files on shared storage.

    A file is renamed to its final path only when complete, and existing files are never overwritten. Writes are
    therefore idempotent: a retried task or restarted job adds only the missing files.
    """

    def __init__(self, root_uri: str):
        self._fs, self._root = open_file_system(root_uri)

    def put(self, path: str, content: BinaryIO) -> bool:
        """Write ``content`` to ``path``. Return False without writing if the file already exists."""
        target = f"{self._root}/{sanitize_path(path)}"
        if self._fs.get_file_info(target).is_file:
            return False
        folder = target.rpartition("/")[0]
        self._fs.create_dir(folder)
        temp_path = f"{folder}/.{uuid.uuid4().hex}.partial"
        with self._fs.open_output_stream(temp_path, compression=None) as stream:
            shutil.copyfileobj(content, stream)
        self._fs.move(temp_path, target)
        return True


def land_files(files: DataFrame, root: Location) -> DataFrame:
    """Write each row's ``content`` to its ``file_path`` under ``root`` when the returned DataFrame is evaluated.

    The result drops ``content`` and adds ``is_new``, which is true for files that did not already exist.
    """
    root_uri = root.uri

    def land_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        zone = LandingZone(root_uri)
        for batch in batches:
            pairs = zip(batch["file_path"], batch["content"])
            is_new = [
                zone.put(path.as_py(), BytesIO(content.as_py()))
                for path, content in pairs
            ]
            yield batch.drop_columns("content").append_column(
                "is_new", pa.array(is_new, pa.bool_())
            )

    return files.mapInArrow(
        land_batches, files.drop("content").withColumn("is_new", F.lit(True)).schema
    )
