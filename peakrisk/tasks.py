"""Helpers for modules whose Python functions run on Spark executors."""

import sys
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import cloudpickle


def register_pickle_by_value(module_name: str) -> None:
    """Serialize the module's functions with each task, so executors do not need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def open_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a Hadoop-style URI, which is not percent-encoded."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), uri.removeprefix("file:")
    return fs.FileSystem.from_uri(quote(uri.replace("s3a://", "s3://", 1), ":/@"))


def as_matrix(list_column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length lists to a 2D NumPy array with one row per list."""
    return pc.list_flatten(list_column).to_numpy().reshape(len(list_column), -1)


register_pickle_by_value(__name__)
