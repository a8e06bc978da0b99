"""Published tables must stay consistent with their inputs and be queryable through the catalog."""

import re
from datetime import date
from pathlib import Path

import pytest

from peakrisk.errors import QueryError
from peakrisk.plans import gold
from peakrisk.plans.dashboard import dashboard_dataset, dashboard_refresh, slice_series
from peakrisk.plans.serving import gold_sql
from peakrisk.plans.silver_tables import silver_catalog_register
from peakrisk.schemas import GOLD_TABLES, SILVER_TABLES
from peakrisk.streaming.daily_tables import stream_critical_days
from tests.builders import (
    make_daily_readings,
    snapshot_folder,
    plan_of,
    collect_rows,
    write_tables,
)
from tests.comparison import assert_same_table
from tests.test_gold import make_increasing_days

FIRST = make_daily_readings({"S": make_increasing_days(3)})
LATER = make_daily_readings({"S": make_increasing_days(4, "2025-02-01")})


def is_read_from_gold(df) -> bool:
    return all("/gold/" in path for path in df.inputFiles())


def test_in_place_reruns_match_fresh_build(spark, source, tmp_path):
    folder = source(**FIRST)
    silver_catalog_register(spark, folder, output=folder)
    gold.gold_refresh(spark, folder, output=folder)
    assert is_read_from_gold(dashboard_dataset(spark, folder))

    source(**LATER)
    fresh_folder = write_tables(
        tmp_path / "fresh", **{name: FIRST[name] + LATER[name] for name in FIRST}
    )
    assert dashboard_dataset(spark, folder).count() == 7
    single_table_jobs = (
        gold.critical_days,
        gold.demand_weather_daily,
        gold.daily_demand,
        gold.daily_weather,
    )
    for job in (*single_table_jobs, gold.gold_refresh):
        assert_same_table(job(spark, folder, output=folder), job(spark, fresh_folder))
    assert is_read_from_gold(dashboard_dataset(spark, folder))


def test_reports_and_catalog_reflect_streaming_writes(spark, source):
    for readings in (FIRST, LATER):
        folder = source(**readings)
        stream_critical_days(spark, folder, output=folder)
    dashboard_df = dashboard_dataset(spark, folder)
    assert dashboard_df.count() == 7 and is_read_from_gold(dashboard_df)
    assert [spark.table(f"gold.{spec.name}").count() for spec in GOLD_TABLES] == [7] * 4


def test_job_without_output_preserves_catalog_entry_of_explicit_output(
    spark, source, output
):
    gold.daily_demand(spark, source(**FIRST), output=str(output))
    folder = source(**LATER)
    assert gold.daily_demand(spark, folder).count() == 7
    assert collect_rows(
        gold_sql(spark, folder, text="SELECT count(*) FROM demanda_diaria_area")
    ) == [(7,)]
    assert spark.table("gold.demanda_diaria_area").count() == 3


def test_sql_rebuilds_tables_only_when_readings_change(spark, source, output):
    folder = source(**FIRST)
    gold_sql(spark, folder, output=str(output))
    before = snapshot_folder(output)
    assert collect_rows(gold_sql(spark, folder, output=str(output))) == [
        ("S", *[3] * 9)
    ]
    assert snapshot_folder(output) == before
    assert collect_rows(gold_sql(spark, source(**LATER), output=str(output))) == [
        ("S", *[7] * 9)
    ]


def test_dashboard_refresh_overwrites_stale_reports(spark, source, output):
    for readings in (FIRST, LATER):
        overview_df = dashboard_refresh(
            spark, source(**readings), output=str(output), selection="S::ALTO"
        )
    assert collect_rows(overview_df, "qtd_dias", "top_day", "month_choices") == [
        (1, date(2025, 2, 4), 2)
    ]
    series_df = spark.read.parquet(str(output / "dashboard/slice_series"))
    assert collect_rows(series_df, "data_referencia") == [(date(2025, 2, 4),)]


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory) -> str:
    """Build a lake with three days in January and four in February, then drop its tables from the catalog."""
    folder = tmp_path_factory.mktemp("built")
    source_folder = write_tables(
        folder / "readings", **{name: FIRST[name] + LATER[name] for name in FIRST}
    )
    gold_sql(spark, source_folder, output=str(folder / "lake"))
    for spec in SILVER_TABLES + GOLD_TABLES:
        spark.sql(f"DROP TABLE {spec.layer}.{spec.name}")
    return str(folder / "lake")


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            "SELECT mes, count(*), avg(carga_media_mwmed) FROM gold.demanda_diaria_area GROUP BY mes ORDER BY mes",
            [("01", 3, 2.0), ("02", 4, 2.5)],
        ),
        (
            "SELECT max(temperatura_max_observada_c), avg(qtd_estacoes) FROM gold.clima_diario_area",
            [(4.0, 1.0)],
        ),
        (
            "SELECT round(corr(carga_media_mwmed, temperatura_media_c), 6) FROM gold.demanda_clima_diaria",
            [(1.0,)],
        ),
        (
            "SELECT nivel_risco, count(*) AS days FROM gold.dias_criticos_demanda_clima GROUP BY 1 ORDER BY days DESC",
            [("BAIXO", 6), ("ALTO", 1)],
        ),
        (
            "SELECT ano, risk_score FROM dias_criticos_demanda_clima ORDER BY risk_score DESC LIMIT 1",
            [("2025", 100)],
        ),
        (
            "SELECT count(*) FROM silver.carga_verificada JOIN silver.observacoes_horarias USING (mes)",
            [(25,)],
        ),
    ],
)
def test_new_session_discovers_tables_from_location(spark, built, text, expected):
    before = snapshot_folder(Path(built))
    assert collect_rows(gold_sql(spark.newSession(), built, text=text)) == expected
    assert snapshot_folder(Path(built)) == before


def test_sql_and_single_selection_prune_month_partitions(spark, built):
    sql_df = gold_sql(
        spark, built, text="SELECT * FROM clima_diario_area WHERE mes = '02'"
    )
    for plan in map(plan_of, (sql_df, slice_series(spark, built, selection="S:02"))):
        assert (
            re.search(r"PartitionFilters: .*mes#\d+ = 02", plan) and "Join" not in plan
        )


def test_dashboard_dataset_is_materialized_or_selected_by_sql(spark, source, built):
    assert not any(
        "readings" in path
        for path in dashboard_dataset(spark, source(**FIRST)).inputFiles()
    )
    query = "SELECT * FROM gold.dias_criticos_demanda_clima WHERE risk_score > 50"
    filtered_df = dashboard_dataset(spark, built, text=query)
    assert collect_rows(filtered_df, "data_referencia", "nivel_ordem") == [
        (date(2025, 2, 4), 3)
    ]


def test_query_error_reports_cause(spark, built):
    with pytest.raises(QueryError, match="no_such_column"):
        gold_sql(spark, built, text="SELECT no_such_column FROM clima_diario_area")
    assert spark.catalog.currentDatabase() == "default"
