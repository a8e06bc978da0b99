"""Land and extract ZIP archives in parallel."""

import hashlib
import lzma
import zipfile
import zlib
from collections.abc import Iterator
from io import BytesIO
from pathlib import PurePosixPath

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from peakrisk.sources.landing import LandingZone, sanitize_path
from peakrisk.storage import Location, materialize
from peakrisk.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

_MANIFEST_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "member_path": pa.string(),
        "status": pa.string(),
        "extracted_path": pa.string(),
        "size_bytes": pa.int64(),
        "sha256": pa.string(),
    }
)

# Exceptions that zipfile and its codecs raise for truncated, corrupt, encrypted or unsupported archives.
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    RuntimeError,
    ValueError,
    OverflowError,
)

# The name length limit of common file systems, and a path limit that leaves room for a prefix in object store keys.
_MAX_NAME_BYTES = 255
_MAX_PATH_BYTES = 768


def unpack_archives(archives: DataFrame, root: Location) -> DataFrame:
    """Write each archive to its ``file_path``, extract it to a sibling ``extracted/`` folder and return the manifest.

    Members are streamed to storage by the task that reads the archive, so extracted bytes are never shuffled.
    A member whose name cannot be stored gets a fallback name, reported in ``extracted_path``.
    """
    root_uri = root.uri

    def unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        zone = LandingZone(root_uri)
        for batch in batches:
            for path, content in zip(batch["file_path"], batch["content"]):
                entries = _land_archive(zone, path.as_py(), content.as_py())
                yield pa.RecordBatch.from_pylist(
                    [{"file_path": path.as_py(), **entry} for entry in entries],
                    _MANIFEST_SCHEMA,
                )

    return materialize(
        archives.select("file_path", "content").mapInArrow(
            unpack_batches, from_arrow_schema(_MANIFEST_SCHEMA)
        )
    )


def _land_archive(zone: LandingZone, path: str, content: bytes) -> list[dict]:
    zone.put(path, BytesIO(content))
    # Read all entries before writing any: a partial extraction would be mistaken for the year's latest snapshot.
    try:
        archive = zipfile.ZipFile(BytesIO(content))
        members = _members(archive)
        fingerprints = {
            entry: _fingerprint(archive, entry) for entry in archive.infolist()
        }
    except _CORRUPT_ARCHIVE_ERRORS:
        return [{"member_path": "", "status": "unreadable"}]

    folder, separator, _ = path.rpartition("/")
    subfolders = {
        str(parent) for name in members for parent in PurePosixPath(name).parents
    }
    manifest = []
    for name, entry in members.items():
        target = f"{folder}{separator}extracted/{_safe_member_name(name, subfolders)}"
        with archive.open(entry) as member:
            zone.put(target, member)
        manifest.append(
            {
                "member_path": name,
                "status": "extracted",
                "extracted_path": target,
                **fingerprints[entry],
            }
        )
    return manifest or [{"member_path": "", "status": "empty"}]


def _members(archive: zipfile.ZipFile) -> dict[str, zipfile.ZipInfo]:
    """Return the archive's file entries keyed by sanitized path, keeping the last entry for duplicate paths."""
    members = {
        sanitize_path(entry.filename): entry
        for entry in archive.infolist()
        if not entry.filename.endswith("/")
    }
    members.pop("", None)
    return members


def _safe_member_name(name: str, subfolders: set[str]) -> str:
    """Return ``name``, or its hash plus its suffix (with the extension) if it is too long or collides with a folder."""
    encoded = name.encode()
    within_limits = (
        len(encoded) <= _MAX_PATH_BYTES
        and max(map(len, encoded.split(b"/"))) <= _MAX_NAME_BYTES
    )
    if within_limits and name not in subfolders:
        return name
    return f"{hashlib.sha256(encoded).hexdigest()[:32]}-{name.rpartition('/')[2][-50:]}"


def _fingerprint(archive: zipfile.ZipFile, entry: zipfile.ZipInfo) -> dict:
    with archive.open(entry) as member:
        digest = hashlib.file_digest(member, "sha256")
        return {"size_bytes": member.tell(), "sha256": digest.hexdigest()}
