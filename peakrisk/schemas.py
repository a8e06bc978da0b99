"""Schemas, keys and partitioning of every table that the jobs read or publish."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from peakrisk.rules import RISK_SIGNALS, RiskSignal

Columns = Mapping[str, str]


def to_ddl(columns: Columns) -> str:
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


def double_columns(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "double")


@dataclass(frozen=True)
class TableSpec:
    """Schema, key and partitioning of a published table.

    Partition paths cannot distinguish an empty string from null. ``required`` lists the non-key partition columns that
    are never null. ``may_be_blank`` lists those that can be empty or null; a flag in the data files records which.
    """

    layer: str
    name: str
    columns: Columns
    key: tuple[str, ...]
    partition_by: tuple[str, ...]
    required: tuple[str, ...] = ()
    may_be_blank: tuple[str, ...] = ()


LOAD_FOLDER = "bronze/carga"
WEATHER_FOLDER = "bronze/clima"

LOAD_KEY = ("area_carga", "referencia_utc")
WEATHER_KEY = ("codigo_estacao", "data_hora_utc")
AREA_DAY_KEY = ("area_carga", "data_referencia")
MONTH_KEY = ("ano", "mes")
AREA_MONTH_KEY = ("area_carga", *MONTH_KEY)

AREA_DAY_COLUMNS = {"area_carga": "string", "data_referencia": "date"}
MONTH_COLUMNS = {"ano": "string", "mes": "string"}

# Mapping from load feed fields to column names.
REQUIRED_LOAD_FIELDS = {
    "cod_areacarga": "area_carga",
    "dat_referencia": "data_referencia",
    "din_referenciautc": "referencia_utc",
    "val_cargaglobal": "carga_global_mwmed",
}
OPTIONAL_LOAD_FIELDS = {
    "val_cargaglobalsmmg": "carga_global_sem_mmgd_mwmed",
    "val_cargammgd": "carga_mmgd_mwmed",
    "val_cargaglobalcons": "carga_global_consistida_mwmed",
    "val_consistencia": "consistencia_mwmed",
    "val_cargasupervisionada": "carga_supervisionada_mwmed",
    "val_carganaosupervisionada": "carga_nao_supervisionada_mwmed",
}
LOAD_FIELDS = REQUIRED_LOAD_FIELDS | OPTIONAL_LOAD_FIELDS
REQUIRED_LOAD_COLUMNS = tuple(REQUIRED_LOAD_FIELDS.values())
LOAD_MEASURES = ("carga_global_mwmed", *OPTIONAL_LOAD_FIELDS.values())

STATION_LOCATION_COLUMNS = ("latitude", "longitude", "altitude_m")
WEATHER_MEASURES = (
    "precipitacao_total_mm",
    "temperatura_ar_c",
    "temperatura_max_c",
    "temperatura_min_c",
    "umidade_relativa_pct",
    "umidade_max_pct",
    "umidade_min_pct",
    "radiacao_global_kj_m2",
    "vento_velocidade_ms",
    "vento_direcao_graus",
    "pressao_atm_estacao_mb",
)

LOAD_READINGS_SCHEMA = {
    **AREA_DAY_COLUMNS,
    "referencia_utc": "timestamp",
    **double_columns(*LOAD_MEASURES),
    "data_ingestao_utc": "timestamp",
    "source_file": "string",
    "record_no": "int",
}
WEATHER_READINGS_SCHEMA = {
    "codigo_estacao": "string",
    "data_hora_utc": "timestamp",
    "area_carga": "string",
    "regiao": "string",
    "uf": "string",
    "estacao_nome": "string",
    **double_columns(*STATION_LOCATION_COLUMNS, *WEATHER_MEASURES),
    "source_file": "string",
    "line_no": "int",
}

# Input tables that a source folder may contain, each stored as NAME.parquet.
INPUT_SCHEMAS: dict[str, Columns] = {
    "load_readings": LOAD_READINGS_SCHEMA,
    "weather_readings": WEATHER_READINGS_SCHEMA,
    "load_files": {"file_path": "string", "body": "string"},
    "station_files": {"file_path": "string", "content": "binary"},
    "weather_archives": {"file_path": "string", "content": "binary"},
    "load_requests": {
        "request_id": "bigint",
        "area": "string",
        "dat_inicio": "string",
        "dat_fim": "string",
        "requested_at": "timestamp",
    },
    "load_responses": {
        "response_id": "bigint",
        "cod_areacarga": "string",
        "dat_inicio": "string",
        "dat_fim": "string",
        "http_status": "int",
        "body": "string",
    },
    "report_slices": {
        "slice_id": "bigint",
        "area_carga": "string",
        "meses": "array<string>",
        "niveis": "array<string>",
    },
    "state_areas": {"uf": "string", "area_carga": "string"},
    "header_rules": {
        "rule_no": "bigint",
        "match_kind": "string",
        "term": "string",
        "second_term": "string",
        "target_column": "string",
    },
    "holidays": {
        "holiday_date": "date",
        "area_carga": "string",
        "holiday_name": "string",
    },
}

SILVER_LOAD = TableSpec(
    layer="silver",
    name="carga_verificada",
    columns={
        **AREA_DAY_COLUMNS,
        "referencia_utc": "timestamp",
        **MONTH_COLUMNS,
        **double_columns(*LOAD_MEASURES),
        "data_ingestao_utc": "timestamp",
        "source_file": "string",
        "record_no": "int",
    },
    key=LOAD_KEY,
    partition_by=AREA_MONTH_KEY,
)

SILVER_WEATHER = TableSpec(
    layer="silver",
    name="observacoes_horarias",
    columns={
        "area_carga": "string",
        "regiao": "string",
        "uf": "string",
        "estacao_nome": "string",
        "codigo_estacao": "string",
        **double_columns(*STATION_LOCATION_COLUMNS),
        "data_hora_utc": "timestamp",
        "data_referencia": "date",
        **MONTH_COLUMNS,
        **double_columns(*WEATHER_MEASURES),
        "source_file": "string",
        "line_no": "int",
    },
    key=WEATHER_KEY,
    partition_by=("area_carga", "uf", *MONTH_KEY),
    required=("uf",),
    may_be_blank=("area_carga",),
)

DAILY_LOAD_MEASURES = (
    "carga_media_mwmed",
    "carga_minima_mwmed",
    "carga_maxima_mwmed",
    "amplitude_carga_mwmed",
)
DAILY_TEMPERATURES = (
    "temperatura_media_c",
    "temperatura_max_observada_c",
    "temperatura_min_observada_c",
)
DAILY_CONDITIONS = (
    "umidade_media_pct",
    "precipitacao_total_mm",
    "radiacao_media_kj_m2",
    "vento_velocidade_media_ms",
)


def _gold_table_spec(name: str, metrics: Columns) -> TableSpec:
    return TableSpec(
        "gold",
        name,
        {**AREA_DAY_COLUMNS, **metrics, **MONTH_COLUMNS},
        key=AREA_DAY_KEY,
        partition_by=MONTH_KEY,
    )


GOLD_DEMAND = _gold_table_spec(
    "demanda_diaria_area",
    {
        "qtd_medicoes": "bigint",
        "primeira_medicao_utc": "timestamp",
        "ultima_medicao_utc": "timestamp",
        **double_columns(*DAILY_LOAD_MEASURES),
        **double_columns(
            "carga_mmgd_media_mwmed",
            "carga_supervisionada_media_mwmed",
            "carga_nao_supervisionada_media_mwmed",
        ),
    },
)

GOLD_WEATHER = _gold_table_spec(
    "clima_diario_area",
    {
        "qtd_observacoes_horarias": "bigint",
        "qtd_estacoes": "bigint",
        **double_columns(
            *DAILY_TEMPERATURES,
            "temperatura_max_media_estacoes_c",
            "temperatura_min_media_estacoes_c",
        ),
        **double_columns(*DAILY_CONDITIONS),
    },
)

GOLD_JOINED = _gold_table_spec(
    "demanda_clima_diaria",
    {
        "qtd_medicoes_demanda": "bigint",
        **double_columns(*DAILY_LOAD_MEASURES),
        "qtd_observacoes_clima": "bigint",
        "qtd_estacoes": "bigint",
        **double_columns(
            *DAILY_TEMPERATURES, *DAILY_CONDITIONS, "carga_por_grau_mwmed"
        ),
    },
)


def scored_day_columns(signals: Sequence[RiskSignal]) -> Columns:
    """Return a scored day's non-key, non-partition columns: measures, thresholds, flags, score and level."""
    return {
        "qtd_medicoes_demanda": "bigint",
        "qtd_observacoes_clima": "bigint",
        "qtd_estacoes": "bigint",
        **double_columns(*DAILY_LOAD_MEASURES, *DAILY_TEMPERATURES, *DAILY_CONDITIONS),
        **{signal.threshold: "double" for signal in signals},
        **{signal.flag: "int" for signal in signals},
        "risk_score": "int",
        "nivel_risco": "string",
    }


GOLD_SCORED = _gold_table_spec(
    "dias_criticos_demanda_clima", scored_day_columns(RISK_SIGNALS)
)

SILVER_TABLES = (SILVER_LOAD, SILVER_WEATHER)
GOLD_TABLES = (GOLD_DEMAND, GOLD_WEATHER, GOLD_JOINED, GOLD_SCORED)
