"""Serialize and parse WARC 1.1 (ISO 28500) records of web pages, with one gzip member per record."""

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

from peakrisk.errors import DataError

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URL_PUNCTUATION = "!#$%&'()*+,/:;=?@[]"
# Makes zlib write a gzip header, with no timestamp or file name.
_GZIP_WINDOW_BITS = 31


def _format_digest(sha1: bytes) -> str:
    return f"sha1:{base64.b32encode(sha1).decode()}"


def _record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ascii(key_parts)).urn}>"


def _target_uri(url: str | None) -> str:
    return quote(url, _URL_PUNCTUATION) if url else "about:blank"


def _build_gzip_member(fields: dict[str, object], block: bytes) -> bytes:
    fields = fields | {
        "WARC-Block-Digest": _format_digest(hashlib.sha1(block).digest()),
        "Content-Length": len(block),
    }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return zlib.compress(
        b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header.encode(), block),
        wbits=_GZIP_WINDOW_BITS,
    )


def build_warcinfo_record(label: str, date: str) -> bytes:
    """Build the ``warcinfo`` record written at the start of each file."""
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(label, date),
        "WARC-Date": date,
        "Content-Type": "application/warc-fields",
    }
    return _build_gzip_member(
        fields, b"software: peakrisk\r\nformat: WARC File Format 1.1\r\n"
    )


def build_page_record(page: dict, duplicate_index: int, date: str) -> bytes:
    """Build a ``response`` record with the payload, or a ``revisit`` without it if the page has an ``original``.

    Record IDs are derived from the content, so a revisit can reference a response written by another task.
    ``duplicate_index`` gives duplicate rows distinct IDs.
    """
    original = page["original"]
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(
            page["page_id"], page["url"], page["digest"], date, duplicate_index
        ),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page["url"]),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": _format_digest(page["digest"]),
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(
                original["page_id"], original["url"], page["digest"], date, 0
            ),
            "WARC-Refers-To-Target-URI": _target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
        }
    http_header = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
    return _build_gzip_member(
        fields,
        http_header % len(page["payload"]) + (b"" if original else page["payload"]),
    )


def read_records(archive: BinaryIO) -> Iterator[dict]:
    """Yield the response and revisit records of a gzipped WARC file, raising on truncated or corrupt records."""
    with gzip.open(archive) as stream:
        while version := stream.readline():
            if not version.startswith(b"WARC/"):
                raise DataError(f"A WARC record cannot start with {version[:40]!r}.")
            fields = {}
            while line := stream.readline().strip():
                name, _, value = line.decode().partition(":")
                fields[name.lower()] = value.strip()
            block = stream.read(int(fields["content-length"]))
            if stream.read(4) != b"\r\n\r\n":
                raise DataError(
                    f"WARC record {fields['warc-record-id']} is not as long as it says."
                )
            _verify_digest(fields, "warc-block-digest", block)
            if fields["warc-type"] in ("response", "revisit"):
                yield _record_to_row(fields, block)


def _verify_digest(fields: dict[str, str], name: str, content: bytes) -> None:
    expected = fields.get(name, "")
    if expected.startswith("sha1:") and expected != _format_digest(
        hashlib.sha1(content).digest()
    ):
        raise DataError(
            f"WARC record {fields['warc-record-id']} does not match its {name}."
        )


def _record_to_row(fields: dict[str, str], block: bytes) -> dict:
    payload = None
    if fields["warc-type"] == "response":
        payload = block.partition(b"\r\n\r\n")[2]
        _verify_digest(fields, "warc-payload-digest", payload)
    return {
        "record_id": fields["warc-record-id"],
        "record_type": fields["warc-type"],
        "page_id": int(fields["warc-page-id"]) if "warc-page-id" in fields else None,
        "url": fields["warc-target-uri"],
        "date": fields["warc-date"],
        "refers_to": fields.get("warc-refers-to"),
        "payload": payload,
    }
