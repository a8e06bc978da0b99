import gzip
import hashlib
import zlib
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from peakrisk.llm.warc import read_archives, write_archives
from peakrisk.storage import ManagedFolder
from tests.llm.corpus import EDGE_CASE_TEXTS, prose, with_clashes

PAGES_SCHEMA = "page_id bigint, url string, html string"
ROWS = [
    (n, f"http://site{n % 7}.example/", prose(n if n % 3 else 0, 300))
    for n in range(150)
]


def archives(folder: Path) -> dict[str, bytes]:
    return {path.name: path.read_bytes() for path in sorted(folder.glob("*.warc.gz"))}


def members(data: bytes) -> list[bytes]:
    gzip_members = []
    while data:
        decompressor = zlib.decompressobj(31)
        gzip_members.append(decompressor.decompress(data))
        data = decompressor.unused_data
    return gzip_members


def write(spark, rows, folder, **options):
    return write_archives(
        with_clashes(spark.createDataFrame(rows, PAGES_SCHEMA)),
        str(folder),
        shards=3,
        **options,
    )


def test_files_are_sorted_rolled_by_size_and_deterministic(spark, tmp_path):
    manifest = sorted(
        write(spark, ROWS, tmp_path / "a", max_file_bytes=20_000).collect()
    )
    write(spark, ROWS[::-1], tmp_path / "b", max_file_bytes=20_000)
    files = archives(tmp_path / "a")
    assert files == archives(tmp_path / "b") and not list(tmp_path.glob("*/.*.partial"))
    assert (
        len({name[:11] for name in files}) == 3 < len(files)
        and max(map(len, files.values())) <= 20_000
    )
    assert [entry[:4] for entry in manifest] == [
        (name, len(members(data)) - 1, len(data), hashlib.sha256(data).hexdigest())
        for name, data in files.items()
    ]
    records = sorted(
        read_archives(spark, str(tmp_path / "a")).collect(), key=lambda row: row.file
    )
    assert [(row.url, row.page_id) for row in records] == sorted(
        (url, page_id) for page_id, url, _ in ROWS
    )


def test_deduplicates_payloads_of_at_least_1000_bytes_keeping_highest_id(spark, output):
    rows = [
        (1, "u:c", "é" * 500),
        (3, "u:a", "é" * 500),
        (None, "u:z", "é" * 500),
        (4, "u:d", "x" * 999),
    ]
    write(spark, [*rows, (5, "u:e", "x" * 999), rows[0], rows[1]], output)
    records = read_archives(spark, str(output)).collect()
    record_to_page_id = {row.record_id: row.page_id for row in records}
    assert len(record_to_page_id) == 7
    assert sorted(
        (
            (row.page_id, row.record_type, record_to_page_id.get(row.refers_to))
            for row in records
        ),
        key=str,
    ) == [
        *[(1, "revisit", 3)] * 2,
        *[(3, "response", None)] * 2,
        (4, "response", None),
        (5, "response", None),
        (None, "revisit", 3),
    ]


def test_edge_case_payloads_round_trip_and_urls_are_sanitized(spark, output):
    payloads = [
        *EDGE_CASE_TEXTS,
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
        prose(1, 500_000),
    ]
    urls = [None, "", "http://a.example/é x\r\nWARC-Type: forged"]
    write(
        spark,
        [(-i, urls[i % 3], html) for i, html in enumerate(payloads)],
        output,
        max_file_bytes=1,
    )
    records = sorted(
        read_archives(spark, str(output)).collect(), key=lambda row: -row.page_id
    )
    assert [row.payload for row in records] == [
        (html or "").encode() for html in payloads
    ]
    assert {row.url for row in records} == {
        "about:blank",
        "http://a.example/%C3%A9%20x%0D%0AWARC-Type:%20forged",
    }


def test_record_conforms_to_warc_spec(spark, output):
    write(spark, [(7, "http://a.example/", "")], output, date="2025-01-02T03:04:05Z")
    warcinfo, record = members(*archives(output).values())
    header, _, block = record.partition(b"\r\n\r\n")
    lines = header.decode().split("\r\n")
    assert b"WARC-Type: warcinfo" in warcinfo and lines[:2] == [
        "WARC/1.1",
        "WARC-Type: response",
    ]
    assert {
        "WARC-Date: 2025-01-02T03:04:05Z",
        f"Content-Length: {len(block) - 4}",
    } < set(lines)
    assert "WARC-Payload-Digest: sha1:3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ" in lines
    assert block.startswith(b"HTTP/1.1 200 OK\r\n") and block.endswith(b"\r\n" * 4)


def test_failed_run_is_not_committed_and_completed_run_is_not_overwritten(
    spark, output, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(ManagedFolder, "rename", lambda *_: 1 / 0)
        write(spark, ROWS[:20], output)
    assert archives(output) and not (output / "manifest").exists()
    write(spark, ROWS[:5], output)
    assert read_archives(spark, str(output)).count() == 5
    with pytest.raises(FileExistsError):
        write(spark, ROWS, output)


@pytest.mark.parametrize(
    "damage, message",
    [
        (
            lambda records: [record.replace(b"hello", b"jello") for record in records],
            "does not match",
        ),
        (lambda records: records[:1], "manifest says 1"),
    ],
)
def test_reading_corrupt_archive_raises(spark, output, damage, message):
    write(spark, [(1, "u:a", "hello")], output)
    ((name, data),) = archives(output).items()
    # Deliberately corrupt the archive.
    (output / name).write_bytes(b"".join(map(gzip.compress, damage(members(data)))))
    with pytest.raises(PythonException, match=message):
        read_archives(spark, str(output)).collect()


def test_empty_input_produces_empty_manifest(spark, output):
    assert (
        write(spark, [], output).collect()
        == read_archives(spark, str(output)).collect()
        == []
    )
