import pytest

from peakrisk.errors import DataQualityError, MissingInputError
from peakrisk.lake import MAX_RULES, Lake
from peakrisk.plans.silver_weather import (
    header_mapping,
    latest_snapshot_files,
    station_csv_scan,
    station_preambles,
    weather_file_audit,
    weather_silver,
)
from peakrisk.rules import StationRules
from peakrisk.sources import station_csv
from tests.builders import (
    HEADER,
    at,
    plan_of,
    collect_rows,
    make_station_file,
    make_station_csv,
)
from tests.comparison import assert_same_table

LINES = (
    "2025/01/31;0000 UTC;,5;20,5;80;",
    "2025/01/31;0100 UTC;;23,5;NULL;",
    "2025/01/31;0200 UTC;4;-9999;70;",
    "2025/01/31;bad;1;30;60;",
)
MEASUREMENT_COLUMNS = (
    "precipitacao_total_mm",
    "temperatura_ar_c",
    "umidade_relativa_pct",
)


def backwards(line: str) -> str:
    return ";".join(line.split(";")[::-1])


def test_default_rules_match_sample_rule_tables(spark, sample_source):
    assert Lake(spark, sample_source).station_rules() == StationRules()


def test_station_file_is_parsed_into_typed_observations(
    spark, source, output, reported
):
    silver_df = weather_silver(
        spark,
        source(station_files=[make_station_file(make_station_csv(*LINES))]),
        output=str(output),
    )
    assert sorted(collect_rows(silver_df, "data_hora_utc", *MEASUREMENT_COLUMNS)) == [
        (at("2025-01-31T00:00"), 0.5, 20.5, 80.0),
        (at("2025-01-31T01:00"), None, 23.5, None),
        (at("2025-01-31T02:00"), 4.0, None, 70.0),
    ]
    station_columns = [
        "area_carga",
        "regiao",
        "estacao_nome",
        "codigo_estacao",
        "latitude",
        "altitude_m",
        "vento_velocidade_ms",
    ]
    assert set(collect_rows(silver_df, *station_columns)) == {
        ("S", "S", "SÃO EXEMPLO", "X001", -25.5, 920.0, None)
    }
    assert (
        output / "silver/observacoes_horarias/area_carga=S/uf=PR/ano=2025/mes=01"
    ).is_dir()
    metrics = reported("silver weather")
    assert (
        metrics["lines_dropped"],
        metrics["row_count"],
        metrics["station_count"],
    ) == (1, 3, 1)


def test_metrics_computed_from_files_match_silver_table(
    spark, awkward_source, reported
):
    stations, timestamps = zip(
        *weather_silver(spark, awkward_source)
        .select("codigo_estacao", "data_hora_utc")
        .collect()
    )
    metrics = reported("silver weather")
    assert (metrics["row_count"], metrics["station_count"]) == (
        len(stations),
        len(set(stations)),
    )
    assert (metrics["first_utc"], metrics["last_utc"]) == (
        min(timestamps),
        max(timestamps),
    )


def test_parsing_ignores_column_order_and_line_endings(spark, source):
    reordered = make_station_csv(
        *map(backwards, LINES), header=backwards(HEADER.lower()), newline="\r\n"
    )
    lines_df = station_csv_scan(
        spark,
        source(
            station_files=[
                make_station_file(make_station_csv(*LINES)),
                make_station_file(reordered, "b.csv"),
            ]
        ),
    )
    assert (lines_df.count(), lines_df.drop("source_file").distinct().count()) == (8, 4)


def test_repartitioning_large_files_preserves_results(
    spark, awkward_source, monkeypatch
):
    baseline = station_csv_scan(spark, awkward_source), weather_file_audit(
        spark, awkward_source
    )
    monkeypatch.setattr(station_csv, "LARGE_FILE_BYTES", 300)
    assert "Union" in plan_of(station_csv_scan(spark, awkward_source))
    assert_same_table(station_csv_scan(spark, awkward_source), baseline[0])
    assert_same_table(weather_file_audit(spark, awkward_source), baseline[1])


def test_header_mapping_uses_leftmost_populated_column(spark, source):
    header = "Data;Hora UTC;Temperatura máxima;TEMPERATURA  MAXIMA;temperatura maxima;Orvalho"
    folder = source(
        station_files=[
            make_station_file(
                make_station_csv("2025/01/31;0000; -9999 ;erro;3;4", header=header)
            )
        ]
    )
    mapping_df = (
        header_mapping(spark, folder).where("column_no > 2").orderBy("column_no")
    )
    assert collect_rows(mapping_df, "target_column", "has_values", "is_used") == [
        ("temperatura_max_c", False, False),
        ("temperatura_max_c", True, True),
        ("temperatura_max_c", True, False),
        (None, True, False),
    ]
    assert collect_rows(station_csv_scan(spark, folder), "temperatura_max_c") == [
        (None,)
    ]


def test_duplicate_preamble_key_keeps_last_value(spark, source):
    lines = [
        "UF:;SP",
        "u:f; RS ;extra",
        "UF: see above",
        "Código WMO;A",
        "CODIGO (WMO):;",
        "LATITUDE:;1",
        "latitude;north",
        "ALTITUDE;-9999",
    ]
    files = [
        make_station_file("\n".join(lines).encode("latin-1")),
        make_station_file("\n".join([*lines[:7], ""]).encode(), "short.csv"),
    ]
    stations_df = station_preambles(spark, source(station_files=files))
    assert collect_rows(stations_df.drop("source_file")) == [
        (None, "RS", None, "", None, None, -9999.0, "S")
    ]


def test_reads_only_latest_extracted_snapshot_per_year(spark, source):
    files = [
        make_station_file(b"1", "old.csv", stamp="2026-01"),
        make_station_file(b"", "deep/new.CSV", stamp="2026-02"),
        make_station_file(b"1", "new.Csv", stamp="2026-02"),
        {
            "file_path": "bronze/clima/ano=2025/ingestion_timestamp=2026-03/packed.csv",
            "content": b"1",
        },
        make_station_file(b"1", "old.csv", year=2024, stamp="2026-01"),
        make_station_file(b"1", "notes.txt", year=2024, stamp="2026-02"),
    ]
    folder = source(station_files=files)
    assert collect_rows(latest_snapshot_files(spark, folder)) == [
        (files[1]["file_path"], "2025", "2026-02", 0)
    ]
    with pytest.raises(MissingInputError, match="no CSV file .* 2024"):
        latest_snapshot_files(spark, folder, year="2024")
    with pytest.raises(MissingInputError, match="no unpacked .* 2023"):
        weather_silver(spark, folder, year="2023")


def test_audit_reports_status_and_counts_per_file(spark, source):
    contents = {
        "a": make_station_csv(*LINES),
        "b": make_station_csv(LINES[0], LINES[0]),
        "c": make_station_csv(*LINES, state="pr"),
        "d": make_station_csv(
            *LINES, header=HEADER.replace("Data", "Data (YYYY-MM-DD)")
        ),
        "e": make_station_csv(*LINES).replace(b"CODIGO", b"NUMERO"),
        "f": b"UF:;PR\n",
    }
    audit_df = weather_file_audit(
        spark,
        source(
            station_files=[
                make_station_file(text, f"{name}.csv")
                for name, text in contents.items()
            ]
        ),
    )
    assert [row[1:] for row in sorted(collect_rows(audit_df))] == [
        ("processed", 4, 1, 1, 2),
        ("processed", 2, 0, 1, 1),
        ("bad_state", 0, 0, 0, 0),
        ("no_time_columns", 0, 0, 0, 0),
        ("no_valid_rows", 4, 4, 0, 0),
        ("too_short", 0, 0, 0, 0),
    ]


def test_silver_is_not_written_when_no_line_is_valid(spark, source, output):
    with pytest.raises(MissingInputError, match="valid line"):
        weather_silver(
            spark,
            source(station_files=[make_station_file(make_station_csv(LINES[3]))]),
            output=str(output),
        )
    assert not (output / "silver").exists()


def test_oversized_rule_table_is_rejected(spark, source):
    folder = source(
        state_areas=[
            {"uf": str(number), "area_carga": "S"} for number in range(MAX_RULES + 1)
        ]
    )
    with pytest.raises(DataQualityError, match="state_areas"):
        Lake(spark, folder).station_rules()


def test_empty_and_hidden_landed_files_match_packed_table(spark, source, tmp_path):
    names = ["a.csv", "_b.csv", "_sul/c.csv", ".d.csv", ".x/%41 +*.csv"]
    files = [
        make_station_file(make_station_csv(LINES[0], code=name), name) for name in names
    ] + [make_station_file(b"", "e.csv")]
    for file in [*files, make_station_file(b"half a file", f".{'0' * 32}.partial")]:
        path = tmp_path / "lake" / file["file_path"]
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(file["content"])
    landed_folder = str(tmp_path / "lake")
    packed_folder = source(station_files=files)
    assert (
        Lake(spark, landed_folder).station_files().count() == 6
        and weather_silver(spark, landed_folder).count() == 5
    )
    for job in (latest_snapshot_files, weather_file_audit):
        assert_same_table(job(spark, landed_folder), job(spark, packed_folder))
