"""SQL access to the stored Silver and Gold tables from any Spark session."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from peakrisk.errors import QueryError
from peakrisk.jobs import job, run_concurrently
from peakrisk.lake import Lake
from peakrisk.plans.gold import build_gold
from peakrisk.plans.silver_tables import (
    get_or_build_silver_load,
    get_or_build_silver_weather,
)
from peakrisk.schemas import GOLD_TABLES, SILVER_TABLES
from peakrisk.sources.catalog import named
from peakrisk.sources.lineage import bringing_up_to_date
from peakrisk.sources.tables import Table
from peakrisk.storage import Location, ManagedFolder, resolve_output_folder

# Per-area row counts for all six tables, alongside the source reading counts recorded in the daily tables.
RECONCILIATION_SQL = """
SELECT coalesce(area_carga, '') AS area_carga,
    count_if(part = 'load') AS load_rows,
    count_if(part = 'weather') AS weather_rows,
    sum(if(part = 'weather', readings, 0)) AS temperature_rows,
    count_if(part = 'demand') AS demand_days,
    count_if(part = 'climate') AS weather_days,
    count_if(part = 'joined') AS joined_days,
    count_if(part = 'scored') AS scored_days,
    sum(if(part = 'demand', readings, 0)) AS qtd_medicoes,
    sum(if(part = 'climate', readings, 0)) AS qtd_observacoes_horarias
FROM (
    SELECT area_carga, 'load' AS part, 0 AS readings FROM silver.carga_verificada
    UNION ALL SELECT area_carga, 'weather', nvl2(temperatura_ar_c, 1, 0) FROM silver.observacoes_horarias
    UNION ALL SELECT area_carga, 'demand', qtd_medicoes FROM gold.demanda_diaria_area
    UNION ALL SELECT area_carga, 'climate', qtd_observacoes_horarias FROM gold.clima_diario_area
    UNION ALL SELECT area_carga, 'joined', 0 FROM gold.demanda_clima_diaria
    UNION ALL SELECT area_carga, 'scored', 0 FROM gold.dias_criticos_demanda_clima
)
GROUP BY ALL
"""


def get_or_build_tables(lake: Lake, root: Location) -> list[Table]:
    """Return all six tables, reusing them from the lake or ``root`` if up to date, or else building them in ``root``."""
    load, weather = run_concurrently(
        lake.spark,
        lambda: get_or_build_silver_load(lake, root),
        lambda: get_or_build_silver_weather(lake, root),
    )
    gold = [lake.current_table(spec, root) for spec in GOLD_TABLES]
    if not all(gold):
        with bringing_up_to_date(root, *GOLD_TABLES, source=lake.lineage):
            gold = build_gold(
                *run_concurrently(lake.spark, load.read, weather.read), root
            )
    return [load, weather, *gold]


def _analyse_query(spark: SparkSession, text: str) -> DataFrame:
    original_database = spark.catalog.currentDatabase()
    try:
        spark.catalog.setCurrentDatabase(
            "gold" if spark.catalog.databaseExists("gold") else original_database
        )
        return spark.sql(text)
    except AnalysisException as error:
        raise QueryError(f"The query failed: {error}") from error
    finally:
        spark.catalog.setCurrentDatabase(original_database)


@job
def gold_sql(
    spark: SparkSession,
    source: str,
    *,
    text: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Run SQL against silver.NAME and gold.NAME, defaulting to a per-area reconciliation of the layers.

    Unqualified table names resolve to gold. If the source has up-to-date copies of all referenced tables, they are
    registered in the catalog and read in place. Otherwise, missing or stale tables are first built in output.
    """
    lake, text = Lake(spark, source), text or RECONCILIATION_SQL
    stored = {
        spec.name: lake.current_table(spec) for spec in SILVER_TABLES + GOLD_TABLES
    }
    if all(table for name, table in stored.items() if name in text.lower()):
        tables = list(filter(None, stored.values()))
    else:
        tables = get_or_build_tables(lake, resolve_output_folder(spark, output))
    with named(tables):
        result = _analyse_query(spark, text)
        # A temporary output's catalog names can be reassigned at any time, so checkpoint the result eagerly.
        return (
            result.checkpoint()
            if any(isinstance(table.root, ManagedFolder) for table in tables)
            else result
        )
