"""Declarative business rules for daily risk scoring and station file parsing."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple


class RiskSignal(NamedTuple):
    """A daily measure that adds points to the risk score when it reaches its area's percentile threshold."""

    measure: str
    percent: int
    threshold: str
    flag: str
    points: int


# The five signals of the risk score. Their points plus the bonus add up to 100.
RISK_SIGNALS = (
    RiskSignal(
        "carga_media_mwmed", 95, "p95_carga_media_mwmed", "flag_carga_media_alta", 25
    ),
    RiskSignal(
        "carga_maxima_mwmed", 95, "p95_carga_maxima_mwmed", "flag_pico_carga_alto", 20
    ),
    RiskSignal(
        "amplitude_carga_mwmed",
        90,
        "p90_amplitude_carga_mwmed",
        "flag_amplitude_alta",
        10,
    ),
    RiskSignal(
        "temperatura_media_c",
        90,
        "p90_temperatura_media_c",
        "flag_temperatura_media_alta",
        20,
    ),
    RiskSignal(
        "temperatura_max_observada_c",
        90,
        "p90_temperatura_max_c",
        "flag_temperatura_maxima_alta",
        15,
    ),
)

# The bonus applies when peak load and maximum temperature are both flagged on the same day.
BONUS_FLAGS = ("flag_pico_carga_alto", "flag_temperatura_maxima_alta")
BONUS_POINTS = 10

# Risk levels in ascending order, each mapped to its minimum score.
RISK_LEVELS = {"BAIXO": 0, "MEDIO": 40, "ALTO": 70}


@dataclass(frozen=True)
class RiskRules:
    """Daily risk scoring configuration. The defaults give the published score; override them for what-if analysis."""

    signals: Sequence[RiskSignal] = RISK_SIGNALS
    bonus_flags: Sequence[str] = BONUS_FLAGS
    bonus_points: int = BONUS_POINTS
    levels: Mapping[str, int] = field(default_factory=RISK_LEVELS.copy)


DEFAULT_RISK_RULES = RiskRules()

# Floating-point means vary slightly with summation order; this tolerance keeps that from flipping a flag.
FLAG_TOLERANCE = 1e-8

# The load feed reports every half hour.
READINGS_PER_DAY = 48
READING_MINUTES = 30

# Default split date for jobs that compare historical and later data (training, restatement, alerts).
DEFAULT_CUTOFF = "2025-01-01"


class HeaderRule(NamedTuple):
    """A rule that maps a normalised header to a column when it equals, starts with or contains ``term``."""

    match_kind: str
    term: str
    second_term: str | None
    target_column: str


# Header-to-column mapping for station files. The first matching rule applies.
HEADER_RULES = (
    HeaderRule("equals", "DATA", None, "data_medicao"),
    HeaderRule("contains", "HORA", "UTC", "hora_utc"),
    HeaderRule("contains", "PRECIPITACAO TOTAL", None, "precipitacao_total_mm"),
    HeaderRule("contains", "TEMPERATURA DO AR", "BULBO SECO", "temperatura_ar_c"),
    HeaderRule("contains", "TEMPERATURA MAXIMA", None, "temperatura_max_c"),
    HeaderRule("contains", "TEMPERATURA MINIMA", None, "temperatura_min_c"),
    HeaderRule("starts_with", "UMIDADE RELATIVA DO AR", None, "umidade_relativa_pct"),
    HeaderRule("contains", "UMIDADE REL. MAX", None, "umidade_max_pct"),
    HeaderRule("contains", "UMIDADE REL. MIN", None, "umidade_min_pct"),
    HeaderRule("contains", "RADIACAO GLOBAL", None, "radiacao_global_kj_m2"),
    HeaderRule("contains", "VENTO", "VELOCIDADE", "vento_velocidade_ms"),
    HeaderRule("contains", "VENTO", "DIRECAO", "vento_direcao_graus"),
    HeaderRule(
        "contains",
        "PRESSAO ATMOSFERICA AO NIVEL DA ESTACAO",
        None,
        "pressao_atm_estacao_mb",
    ),
)

# Maps each station attribute to its normalised keys in a file's preamble.
PREAMBLE_KEYS = {
    "regiao": ("REGIAO",),
    "uf": ("UF",),
    "estacao_nome": ("ESTACAO",),
    "codigo_estacao": ("CODIGO WMO", "CODIGO (WMO)"),
    "latitude": ("LATITUDE",),
    "longitude": ("LONGITUDE",),
    "altitude_m": ("ALTITUDE",),
}

# String and numeric sentinels for missing measurements in station files.
MISSING_TOKENS = ("", "NULL", "null", "-9999")
MISSING_VALUE_SENTINEL = -9999.0

# The four main areas of the Brazilian grid and their states.
AREA_STATES = {
    "SECO": ("RJ", "SP", "MG", "ES", "GO", "MT", "MS", "DF"),
    "S": ("PR", "SC", "RS"),
    "NE": ("BA", "SE", "AL", "PE", "PB", "RN", "CE", "PI", "MA"),
    "N": ("AM", "RR", "AP", "PA", "TO", "RO", "AC"),
}
STATE_AREAS = {state: area for area, states in AREA_STATES.items() for state in states}


@dataclass(frozen=True)
class StationRules:
    """Station file parsing configuration: ordered header rules and a mapping of accepted states to areas."""

    headers: Sequence[HeaderRule] = HEADER_RULES
    state_areas: Mapping[str, str] = field(default_factory=STATE_AREAS.copy)
