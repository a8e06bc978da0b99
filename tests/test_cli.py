"""End-to-end tests for the CLI workflow: fetch, extract, build and report."""

import json

import pytest

from peakrisk.cli import all_jobs, main
from tests.builders import (
    make_load_record,
    collect_rows,
    make_station_csv,
    make_zip_bytes,
)


def test_end_to_end_from_ingestion_to_report(spark, tmp_path, capsys):
    lake_dir = str(tmp_path / "my lake")
    (tmp_path / "my lake/downloads").mkdir(parents=True)
    archive = make_zip_bytes(
        ("2025/SÃO EXEMPLO.CSV", make_station_csv("2025/01/31;1500 UTC;0;30,5;60"))
    )
    (tmp_path / "my lake/downloads/2025.zip").write_bytes(archive)
    (tmp_path / "S_2025-01-31").write_text(json.dumps([make_load_record(load=14000.5)]))

    fetch_args = [
        "--area",
        "s",
        "--start",
        "2025-01-31",
        "--end",
        "2025-01-31",
        "--service-url",
        tmp_path.as_uri() + "/{area}_{end}",
    ]
    assert (
        main(
            [
                "load_bronze_ingest",
                lake_dir,
                "--output",
                lake_dir,
                *fetch_args,
                "--strict",
            ]
        )
        == 0
    )
    assert (
        main(
            ["weather_bronze_ingest", lake_dir, "--output", lake_dir, "--year", "2025"]
        )
        == 0
    )
    assert main(["raw_to_risk", lake_dir, "--output", lake_dir]) == 0
    assert (
        main(
            [
                "top_critical_days",
                lake_dir,
                "--top",
                "1",
                "--save-as",
                str(tmp_path / "top"),
            ]
        )
        == 0
    )
    top_days_df = spark.read.parquet(str(tmp_path / "top"))
    rows = collect_rows(
        top_days_df,
        "area_carga",
        "carga_maxima_mwmed",
        "temperatura_media_c",
        "nivel_risco",
    )
    assert rows == [("S", 14000.5, 30.5, "ALTO")]

    capsys.readouterr()
    assert (
        main(
            [
                "gold_sql",
                lake_dir,
                "--text",
                "SELECT carga_media_mwmed * 2 FROM demanda_diaria_area",
            ]
        )
        == 0
    )
    assert "28001.0" in capsys.readouterr().out


def test_missing_input_logs_error_and_returns_exit_code_1(spark, tmp_path, caplog):
    assert main(["load_silver", str(tmp_path)]) == 1
    assert "There is no folder" in caplog.text


def test_help_shows_docstring_for_every_job(capsys):
    for name, job in all_jobs().items():
        with pytest.raises(SystemExit, match="0"):
            main([name, "--help"])
        assert job.__doc__.split()[0] in capsys.readouterr().out
