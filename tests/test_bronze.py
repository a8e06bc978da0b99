import hashlib
import json
import struct
from datetime import date
from urllib.error import HTTPError

import pytest

from peakrisk.errors import DataQualityError
from peakrisk.plans.bronze import (
    load_bronze_ingest,
    load_service_scan,
    month_windows,
    weather_bronze_ingest,
)
from peakrisk.plans.gold import ingest_to_gold
from peakrisk.schemas import LOAD_FOLDER
from peakrisk.sources import load_service
from tests.builders import (
    at,
    snapshot_folder,
    make_load_record,
    collect_rows,
    make_station_csv,
    make_zip_bytes,
)

RESPONSE_BODY = json.dumps(
    [make_load_record(nota="medição"), make_load_record(load=None)], ensure_ascii=False
)
JANUARY_FOLDER = "area=S/dat_inicio=2025-01-30/dat_fim=2025-01-31/ingestion_timestamp=2025-04-02T06-40-00Z"


def make_request(
    request_id: int,
    first: str = "2025-01-30",
    last: str = "2025-03-01",
    area: str = "s",
) -> dict:
    return {
        "request_id": request_id,
        "area": area,
        "dat_inicio": first,
        "dat_fim": last,
        "requested_at": at("2025-04-02T06:40:00.7"),
    }


def make_response(
    response_id: int,
    first: str,
    last: str,
    body: str,
    status: int = 200,
    area: str = "S",
) -> dict:
    return {
        "response_id": response_id,
        "cod_areacarga": area,
        "dat_inicio": first,
        "dat_fim": last,
        "http_status": status,
        "body": body,
    }


@pytest.fixture
def recorded(source):
    return source(
        load_requests=[
            make_request(1),
            make_request(2),
            make_request(3, last="2025-01-01"),
        ],
        load_responses=[
            make_response(1, "2025-01-30", "2025-01-31", RESPONSE_BODY),
            make_response(2, "2025-02-01", "2025-02-28", RESPONSE_BODY),
            make_response(3, "2025-02-01", "2025-02-28", RESPONSE_BODY, status=503),
            make_response(4, "2025-03-01", "2025-03-01", "[]"),
        ],
    )


def test_splits_date_ranges_by_month_and_reports_invalid_requests(
    spark, source, output
):
    folder = source(
        load_requests=[
            make_request(1, "2024-01-31", "2024-03-10"),
            make_request(2, "31/01/2024"),
        ]
    )
    windows_df = month_windows(spark, folder, output=str(output))
    assert sorted(collect_rows(windows_df)) == [
        (1, "S", date(2024, 1, 31), date(2024, 1, 31)),
        (1, "S", date(2024, 2, 1), date(2024, 2, 29)),
        (1, "S", date(2024, 3, 1), date(2024, 3, 10)),
    ]
    invalid_df = spark.read.parquet(str(output / "reports/invalid_requests"))
    assert collect_rows(invalid_df, "request_id", "reason") == [(2, "bad_start_date")]


def test_responses_land_unchanged_without_duplicates(spark, recorded, output, reported):
    outcomes_df = load_bronze_ingest(spark, recorded, output=str(output))
    assert collect_rows(
        outcomes_df.where("request_id = 2").orderBy("window_start"),
        "status",
        "record_count",
        "folder",
    ) == [
        ("landed", 2, JANUARY_FOLDER),
        ("http_error", None, None),
        ("empty", 0, None),
    ]
    landed_files = {
        path: content
        for path, (content, _) in snapshot_folder(output / LOAD_FOLDER).items()
    }
    assert landed_files == {f"{JANUARY_FOLDER}/data.json": RESPONSE_BODY.encode()}
    metrics = reported("load ingestion")
    assert (
        metrics["files_landed"],
        metrics["records_landed"],
        metrics["windows_failed"],
    ) == (1, 2, 1)


def test_rerun_ingests_only_missing_windows(spark, source, recorded, output, reported):
    load_bronze_ingest(spark, recorded, output=str(output))
    before = snapshot_folder(output / LOAD_FOLDER)
    source(load_responses=[make_response(5, "2025-02-01", "2025-02-28", RESPONSE_BODY)])
    load_bronze_ingest(spark, recorded, output=str(output))
    assert before.items() < snapshot_folder(output / LOAD_FOLDER).items()
    assert (
        len(snapshot_folder(output / LOAD_FOLDER)),
        reported("load ingestion")["files_new"],
    ) == (2, 1)


def test_strict_mode_raises_after_landing_successful_windows(spark, recorded, output):
    with pytest.raises(DataQualityError, match="failed for 1 of"):
        load_bronze_ingest(spark, recorded, output=str(output), strict=True)
    assert len(snapshot_folder(output / LOAD_FOLDER)) == 1


def test_explicit_date_range_does_not_require_request_table(spark, recorded, output):
    options = {
        "output": str(output),
        "area": "s",
        "requested_at": "2025-04-02T06:40:00Z",
    }
    rows = collect_rows(
        load_bronze_ingest(
            spark, recorded, start="2025-01-30", end="2025-01-31", **options
        ),
        "folder",
    )
    assert rows == [(JANUARY_FOLDER,)]
    with pytest.raises(DataQualityError, match="start_after_end"):
        load_bronze_ingest(
            spark, recorded, start="2025-01-31", end="2025-01-30", **options
        )


def test_area_is_escaped_to_prevent_path_traversal(spark, source, output):
    area = "X/../../.."
    folder = source(
        load_requests=[make_request(1, area=area)],
        load_responses=[
            make_response(1, "2025-01-30", "2025-01-31", RESPONSE_BODY, area=area)
        ],
    )
    load_bronze_ingest(spark, folder, output=str(output))
    assert [path.name for path in (output / LOAD_FOLDER).iterdir()] == [
        "area=X%2F..%2F..%2F.."
    ]


def test_fetches_responses_from_service_url(spark, recorded, tmp_path, output):
    (tmp_path / "S_2025-01-30_2025-01-31").write_text(RESPONSE_BODY, "utf-8")
    (tmp_path / "S_2025-02-01_2025-02-28").write_text("<html>")
    url_template = tmp_path.as_uri() + "/{area}_{start}_{end}"
    records_df = load_service_scan(
        spark, recorded, output=str(output), service_url=url_template
    )
    assert sorted(collect_rows(records_df, "record_no", "carga_global_mwmed")) == [
        (1, 100.0),
        (2, None),
    ]
    failed_df = spark.read.parquet(str(output / "reports/failed_windows")).orderBy(
        "window_start"
    )
    assert collect_rows(failed_df, "status") == [("not_list",), ("http_error",)]


@pytest.mark.parametrize(
    ("failure", "status"),
    [(HTTPError("address", 503, "busy", None, None), 503), (TimeoutError(), None)],
)
def test_failed_request_returns_status_instead_of_raising(monkeypatch, failure, status):
    def failing_urlopen(*_args, **_kwargs):
        raise failure

    monkeypatch.setattr(load_service, "urlopen", failing_urlopen)
    assert load_service.fetch_url("https://example.invalid", 1) == (status, None)


INGESTION_FOLDER = "bronze/clima/ano=2025/ingestion_timestamp=2026-01-01T00-00-00Z"


def make_archive(content: bytes, folder: str = INGESTION_FOLDER) -> dict:
    return {"file_path": f"{folder}/year.zip", "content": content}


@pytest.mark.filterwarnings("ignore:Duplicate name")
def test_extracts_archives_byte_for_byte_without_path_traversal(spark, source, output):
    expected = {
        "a.CSV": b"second",
        "sub/SÃO JOSÉ.csv": bytes(range(256)),
        "up/out.txt": b"",
        "root.gz": b"plain",
    }
    content = make_zip_bytes(
        ("a.CSV", b"first"),
        ("sub/", b""),
        ("sub//./SÃO JOSÉ.csv", bytes(range(256))),
        ("../../up/../out.txt", b""),
        ("/root.gz", b"plain"),
        ("..", b"nameless"),
        ("a.CSV", b"second"),
    )
    manifest_df = weather_bronze_ingest(
        spark, source(weather_archives=[make_archive(content)]), output=str(output)
    )
    assert set(
        collect_rows(
            manifest_df,
            "member_path",
            "status",
            "extracted_path",
            "size_bytes",
            "sha256",
        )
    ) == {
        (
            name,
            "extracted",
            f"{INGESTION_FOLDER}/extracted/{name}",
            len(data),
            hashlib.sha256(data).hexdigest(),
        )
        for name, data in expected.items()
    }
    written_files = {path: data for path, (data, _) in snapshot_folder(output).items()}
    assert written_files == {
        f"{INGESTION_FOLDER}/year.zip": content,
        **{
            f"{INGESTION_FOLDER}/extracted/{name}": data
            for name, data in expected.items()
        },
    }


def test_member_names_without_utf8_flag_decode_as_cp437(spark, source, output):
    content = make_zip_bytes(("cafX.csv", b"1")).replace(
        b"cafX", "café".encode("cp437")
    )
    manifest_df = weather_bronze_ingest(
        spark, source(weather_archives=[make_archive(content)]), output=str(output)
    )
    assert collect_rows(manifest_df, "member_path") == [("café.csv",)]


def test_corrupt_archive_is_stored_but_not_extracted(spark, source, output, reported):
    # Build deliberately corrupt archives as test data.
    valid_zip = make_zip_bytes(("good.csv", b"good"), ("bad.csv", b"payload"))
    corrupt_zips = [
        valid_zip[:-10],
        b"<html>",
        b"",
        valid_zip.replace(b"payload", b"paylaod"),
        valid_zip[:-6] + struct.pack("<IH", 10**6, 0),
    ]
    contents = [*corrupt_zips, make_zip_bytes(), make_zip_bytes(("folder/", b""))]
    archives = [
        make_archive(content, f"ano=2025/ingestion_timestamp={i}")
        for i, content in enumerate(contents)
    ]
    manifest_df = weather_bronze_ingest(
        spark, source(weather_archives=archives), output=str(output)
    )
    statuses = ["unreadable"] * len(corrupt_zips) + ["empty"] * 2
    assert sorted(collect_rows(manifest_df)) == [
        (row["file_path"], "", status, None, None, None)
        for row, status in zip(archives, statuses)
    ]
    assert set(snapshot_folder(output)) == {row["file_path"] for row in archives}
    assert reported("weather ingestion") == {
        "extracted": 0,
        "unreadable": len(corrupt_zips),
        "empty": 2,
        "renamed": 0,
    }


def test_conflicting_or_overlong_member_paths_are_renamed_without_data_loss(
    spark, source, output, reported
):
    members = {
        "good.csv": b"1",
        "a": b"2",
        "a/b": b"3",
        "é" * 200 + ".csv": b"4",
        "deep/" * 900 + "c.CSV": b"5",
    }
    folder = source(weather_archives=[make_archive(make_zip_bytes(*members.items()))])
    paths = dict(
        collect_rows(
            weather_bronze_ingest(spark, folder, output=str(output)),
            "member_path",
            "extracted_path",
        )
    )
    assert {
        name: (output / path).read_bytes() for name, path in paths.items()
    } == members
    assert all(
        path.startswith(f"{INGESTION_FOLDER}/extracted/") and path.endswith(name[-4:])
        for name, path in paths.items()
    )
    assert (
        paths["a/b"] == f"{INGESTION_FOLDER}/extracted/a/b"
        and reported("weather ingestion")["renamed"] == 3
    )


def test_rerun_resumes_partial_extraction_for_selected_year(spark, source, output):
    content = make_zip_bytes(("a.csv", b"1"), ("b.csv", b"2"))
    folder = source(
        weather_archives=[
            make_archive(content),
            make_archive(content, INGESTION_FOLDER.replace("2025", "2024")),
        ]
    )
    (output / INGESTION_FOLDER / "extracted").mkdir(parents=True)
    (output / INGESTION_FOLDER / "extracted/a.csv").write_bytes(b"1")
    before = snapshot_folder(output)
    weather_bronze_ingest(spark, folder, output=str(output), year="2025")
    assert before.items() < snapshot_folder(output).items()
    assert set(snapshot_folder(output)) == {
        f"{INGESTION_FOLDER}/{name}"
        for name in ("year.zip", "extracted/a.csv", "extracted/b.csv")
    }


def test_ingest_to_gold_builds_all_tables_and_is_idempotent(
    spark, source, recorded, output
):
    station_csv = make_station_csv(
        "2025/01/31;1400;0;20", "2025/01/31;1500;0;23", "2025/01/31;1600;0;"
    )
    source(
        weather_archives=[
            make_archive(make_zip_bytes(("_a.csv", station_csv))),
            make_archive(b"<html>", INGESTION_FOLDER + "9"),
        ]
    )
    first_run = sorted(
        collect_rows(ingest_to_gold(spark, recorded, output=str(output)))
    )
    assert {row[1:4] + row[5:7] for row in first_run} == {
        ("S", "2025", "01", date(2025, 1, 31), date(2025, 1, 31))
    }
    assert [(row[0], row[4], *row[7:]) for row in first_run] == [
        ("carga_verificada", 1, 100.0, None),
        ("clima_diario_area", 1, None, 21.5),
        ("demanda_clima_diaria", 1, 100.0, 21.5),
        ("demanda_diaria_area", 1, 100.0, None),
        ("dias_criticos_demanda_clima", 1, 100.0, 21.5),
        ("observacoes_horarias", 3, None, 21.5),
    ]
    bronze_snapshot = snapshot_folder(output / "bronze")
    assert (
        sorted(collect_rows(ingest_to_gold(spark, recorded, output=str(output))))
        == first_run
    )
    assert snapshot_folder(output / "bronze") == bronze_snapshot
