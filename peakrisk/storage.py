"""Manage folders and intermediate results on the cluster's shared file system."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


class Location:
    """A path on any file system that Spark can access (local, HDFS, an object store)."""

    def __init__(self, spark: SparkSession, uri: object):
        self.spark = spark
        path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(uri))
        self._fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(path)
        self.uri = self._path.toString()

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.uri}/{name}")

    def __str__(self) -> str:
        return self.uri

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def children(self) -> list["Location"]:
        """List this folder's direct children, or return an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            Location(self.spark, status.getPath().toString())
            for status in self._fs.listStatus(self._path)
        ]

    def modified_at(self) -> int:
        """Return the modification time in epoch milliseconds, according to the file system's clock."""
        return self._fs.getFileStatus(self._path).getModificationTime()

    def files_and_bytes(self) -> tuple[int, int]:
        summary = self._fs.getContentSummary(self._path)
        return summary.getFileCount(), summary.getLength()

    def write_text(self, text: str) -> None:
        """Write ``text`` to this path. Intended for markers and other small files."""
        with closing(self._fs.create(self._path)) as stream:
            stream.write(text.encode())

    def read_text(self) -> str:
        with closing(self._fs.open(self._path)) as stream:
            return stream.readAllBytes().decode()


class ManagedFolder(Location):
    """A uniquely named folder owned by the current run, and therefore the only kind of location that can be deleted."""

    def __init__(self, parent: Location, prefix: str):
        super().__init__(parent.spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")

    def remove(self) -> None:
        self._fs.delete(self._path, True)

    def rename(self, target: Location) -> None:
        """Publish the completed folder by renaming it to ``target``, which must not exist."""
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise OSError(f"Cannot rename {self} to {target}.")

    def remove_on_exit(self) -> None:
        # Hadoop's deleteOnExit ignores paths that do not exist yet.
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)


def get_shared_folder(spark: SparkSession) -> Location:
    """Return the folder shared by all executors. Only local mode can fall back to a temporary folder."""
    uri = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not uri:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
            )
        uri = tempfile.mkdtemp(prefix="peakrisk-")
        spark.sparkContext.setCheckpointDir(uri)
    return Location(spark, uri)


def resolve_output_folder(spark: SparkSession, output: str | None) -> Location:
    """Return the job's output folder, defaulting to a new one under the shared folder."""
    return (
        Location(spark, output)
        if output
        else ManagedFolder(get_shared_folder(spark), "output")
    )


def save(rows: DataFrame, folder: Location) -> DataFrame:
    """Overwrite ``folder`` with ``rows`` as Parquet and return a DataFrame backed by the written files."""
    rows.write.parquet(folder.uri, "overwrite")
    return folder.spark.read.schema(rows.schema).parquet(folder.uri)


_scratch_in_scope: ContextVar[list[ManagedFolder] | None] = ContextVar(
    "scratch_in_scope", default=None
)


def create_scratch_folder(spark: SparkSession) -> ManagedFolder:
    """Create a scratch folder under the shared folder.

    It is deleted when the enclosing :func:`scratch_scope` exits, or at application exit if there is no scope.
    """
    folder = ManagedFolder(get_shared_folder(spark), "scratch")
    if (scoped_folders := _scratch_in_scope.get()) is None:
        folder.remove_on_exit()
    else:
        scoped_folders.append(folder)
    return folder


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch folder (see :func:`create_scratch_folder`) and read the result back.

    The result is computed once, survives executor loss, supports column pruning and has a known size, which Spark
    checks before broadcasting it.
    """
    return save(rows, create_scratch_folder(rows.sparkSession))


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch folders on exit, so they do not accumulate in a long-running application."""
    folders: list[ManagedFolder] = []
    token = _scratch_in_scope.set(folders)
    try:
        yield
    finally:
        _scratch_in_scope.reset(token)
        for folder in folders:
            folder.remove()
