"""Builders for small test inputs. All stations, areas and values are synthetic."""

import io
import json
import uuid
import zipfile
from datetime import date, datetime, time, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from peakrisk.schemas import INPUT_SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}

HEADER = "Data;Hora UTC;PRECIPITAÇÃO TOTAL (mm);TEMPERATURA DO AR - BULBO SECO (°C);UMIDADE RELATIVA DO AR (%);"


def write_tables(folder: Path, **tables: list[dict]) -> str:
    for name, rows in tables.items():
        schema = pa.schema(
            {
                column: _ARROW_TYPES[dtype]
                for column, dtype in INPUT_SCHEMAS[name].items()
            }
        )
        (folder / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
        pq.write_table(
            pa.Table.from_pylist(rows, schema),
            folder / f"{name}.parquet/{uuid.uuid4().hex}.parquet",
        )
    return str(folder)


def at(timestamp: str) -> datetime:
    """Parse an ISO timestamp. Tests use naive datetimes to represent UTC, matching :func:`collect_rows`."""
    return datetime.fromisoformat(timestamp)


def collect_rows(result: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in result order, with naive UTC timestamps regardless of the local time zone."""
    table = (result.select(*columns) if columns else result).toArrow()
    normalized_columns = (
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    )
    return list(zip(*(column.to_pylist() for column in normalized_columns)))


def plan_of(result: DataFrame) -> str:
    """Return the physical plan as printed by ``explain("formatted")``."""
    return result.sparkSession._jvm.PythonSQLUtils.explainString(
        result._jdf.queryExecution(), "formatted"
    )


def snapshot_folder(folder: Path) -> dict[str, tuple[bytes, int]]:
    """Return the content and modification time of every file, keyed by relative path."""
    paths = (path for path in folder.rglob("*") if path.is_file())
    return {
        path.relative_to(folder).as_posix(): (
            path.read_bytes(),
            path.stat().st_mtime_ns,
        )
        for path in paths
    }


def make_load_reading(
    timestamp: str,
    load: float | None,
    area: str = "S",
    ingested: str | None = "2024-06-01",
    **overrides,
) -> dict:
    return {
        "area_carga": area,
        "data_referencia": at(timestamp).date(),
        "referencia_utc": at(timestamp),
        "carga_global_mwmed": load,
        "data_ingestao_utc": ingested and at(ingested),
        "source_file": f"{area}/{timestamp}/{ingested}",
        "record_no": 1,
        **overrides,
    }


def make_weather_reading(
    timestamp: str,
    temperature: float | None,
    station: str = "A1",
    area: str = "S",
    **overrides,
) -> dict:
    return {
        "codigo_estacao": station,
        "data_hora_utc": at(timestamp),
        "area_carga": area,
        "uf": "PR",
        "temperatura_ar_c": temperature,
        "source_file": f"{station}/{timestamp}",
        "line_no": 10,
        **overrides,
    }


def make_daily_readings(
    daily_values: dict[str, dict[date, tuple[float, float]]],
) -> dict[str, list[dict]]:
    """Build the load and weather tables from (load, temperature) pairs, with one noon reading per area and day."""
    readings = [
        (area, str(datetime.combine(day, time(12))), *values)
        for area in daily_values
        for day, values in daily_values[area].items()
    ]
    return {
        "load_readings": [
            make_load_reading(timestamp, load, area)
            for area, timestamp, load, _ in readings
        ],
        "weather_readings": [
            make_weather_reading(timestamp, temperature, f"in {area}", area)
            for area, timestamp, _, temperature in readings
        ],
    }


def date_range(start_date: str, num_days: int) -> list[date]:
    return [
        date.fromisoformat(start_date) + timedelta(days=offset)
        for offset in range(num_days)
    ]


def make_load_record(
    timestamp: str = "2025-01-31T15:00:00.000Z",
    load: object = 100.0,
    area: object = "S",
    **overrides,
) -> dict:
    fields = {
        "cod_areacarga": area,
        "dat_referencia": timestamp[:10],
        "din_referenciautc": timestamp,
        "val_cargaglobal": load,
    }
    return fields | overrides


def make_load_file(
    records: list | str, stamp: str = "2025-02-01T10-11-12Z", name: str = "data.json"
) -> dict:
    body = records if isinstance(records, str) else json.dumps(records, indent=2)
    return {
        "file_path": f"bronze/carga/area=S/ingestion_timestamp={stamp}/{name}",
        "body": body,
    }


def make_station_csv(
    *lines: str,
    code: str = "X001",
    state: str = "PR",
    header: str = HEADER,
    newline: str = "\n",
) -> bytes:
    preamble = [
        "REGIÃO:;S",
        f"UF:;{state}",
        "ESTAÇÃO:;SÃO EXEMPLO",
        f"CODIGO (WMO):;{code}",
    ]
    preamble += [
        "LATITUDE:;-25,5",
        "LONGITUDE:;-49,25",
        "ALTITUDE:;920",
        "NOTA:;ignored",
    ]
    return newline.join([*preamble, header, *lines, ""]).encode("latin-1")


def make_station_file(
    content: bytes,
    name: str = "a.CSV",
    year: int = 2025,
    stamp: str = "2026-01-01T00-00-00Z",
) -> dict:
    return {
        "file_path": f"bronze/clima/ano={year}/ingestion_timestamp={stamp}/extracted/{name}",
        "content": content,
    }


def make_zip_bytes(*members: tuple[str, bytes]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, content in members:
            archive.writestr(zipfile.ZipInfo(name), content)
    return buffer.getvalue()
