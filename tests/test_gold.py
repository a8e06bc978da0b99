from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from peakrisk.errors import MissingInputError
from peakrisk.lake import Lake
from peakrisk.operators.scoring import risk_level, risk_score, score_days
from peakrisk.plans.dashboard import slice_kpis
from peakrisk.plans.gold import (
    build_gold,
    critical_days,
    demand_weather_daily,
    gold_refresh,
    raw_to_risk,
)
from peakrisk.plans.risk_trends import point_in_time_risk
from peakrisk.rules import RISK_SIGNALS, RiskRules, RiskSignal
from peakrisk.schemas import GOLD_TABLES
from tests.builders import (
    make_daily_readings,
    date_range,
    make_load_file,
    make_load_reading,
    make_load_record,
    collect_rows,
    make_station_file,
    make_station_csv,
    make_weather_reading,
    write_tables,
)
from tests.comparison import assert_same_table


def make_increasing_days(num_days: int, start_date: str = "2025-01-01") -> dict:
    """Map consecutive dates to (load, temperature) pairs, with both values counting up from 1."""
    return {
        day: (float(value), float(value))
        for value, day in enumerate(date_range(start_date, num_days), 1)
    }


def test_flags_determine_risk_score_and_level(spark):
    cases = {
        (0, 0, 0, 0, 0): (0, "BAIXO"),
        (0, 0, 0, 1, 1): (35, "BAIXO"),
        (0, 1, 0, 1, 0): (40, "MEDIO"),
        (0, 1, 0, 0, 1): (45, "MEDIO"),
        (1, 1, 0, 1, 0): (65, "MEDIO"),
        (1, 1, 0, 0, 1): (70, "ALTO"),
        (1, 1, 1, 1, 1): (100, "ALTO"),
    }
    flags_df = spark.createDataFrame(
        list(cases), [signal.flag for signal in RISK_SIGNALS]
    )
    assert collect_rows(
        flags_df.select(risk_score(), risk_level(risk_score()))
    ) == list(cases.values())


def test_thresholds_are_nearest_rank_percentiles_per_area(spark, source):
    sizes = (1, 10, 19, 20, 21, 100)
    scored_df = critical_days(
        spark,
        source(
            **make_daily_readings(
                {str(size): make_increasing_days(size) for size in sizes}
            )
        ),
    )
    assert set(
        collect_rows(
            scored_df, "area_carga", "p95_carga_media_mwmed", "p90_temperatura_media_c"
        )
    ) == {
        ("1", 1, 1),
        ("10", 10, 9),
        ("19", 19, 18),
        ("20", 19, 18),
        ("21", 20, 19),
        ("100", 95, 90),
    }
    assert collect_rows(scored_df.where("area_carga = '1'"), "risk_score") == [(100,)]


def test_score_days_supports_custom_rules(spark, source):
    warm_signal = RiskSignal(
        "temperatura_media_c", 7, "p7_temperatura_media_c", "flag_ameno", 5
    )
    rules = RiskRules(
        signals=[warm_signal],
        bonus_flags=[warm_signal.flag],
        bonus_points=1,
        levels={"FRIO": 0, "AMENO": 6},
    )
    scored_df = score_days(
        Lake(
            spark, source(**make_daily_readings({"S": make_increasing_days(100)}))
        ).joined_days(),
        rules,
    )
    counts_df = scored_df.groupBy(
        warm_signal.threshold, "risk_score", "nivel_risco"
    ).count()
    assert sorted(collect_rows(counts_df)) == [
        (7.0, 0, "FRIO", 6),
        (7.0, 6, "AMENO", 94),
    ]


def test_point_in_time_risk_uses_only_preceding_365_days(spark, source):
    days = {
        date(2024, 1, 1): (9.0, 9.0),
        date(2024, 12, 31): (1.0, 1.0),
        date(2025, 1, 1): (2.0, 2.0),
    }
    scored_df = point_in_time_risk(
        spark, source(**make_daily_readings({"S": days}))
    ).orderBy("data_referencia")
    rows = collect_rows(
        scored_df, "history_days", "p95_carga_media_mwmed", "risk_score"
    )
    assert rows == [(0, None, 0), (1, 9.0, 10), (1, 1.0, 100)]


def test_daily_join_requires_load_and_weather_with_valid_temperature(spark, source):
    source_dir = source(
        load_readings=[
            make_load_reading(f"2025-01-0{day}T12:00", 10.0) for day in (1, 2, 3)
        ],
        weather_readings=[
            *(
                make_weather_reading(f"2025-01-01T0{hour}:00", temperature)
                for hour, temperature in enumerate([0.1, 0.2, -0.3])
            ),
            make_weather_reading(
                "2025-01-01T01:00", None, "B2", precipitacao_total_mm=4.0
            ),
            make_weather_reading("2025-01-02T23:59", -5.0, precipitacao_total_mm=0.5),
            make_weather_reading("2025-01-03T12:00", -9999.0),
            make_weather_reading("2025-01-04T12:00", 20.0),
        ],
    )
    joined_df = demand_weather_daily(spark, source_dir).orderBy("data_referencia")
    rows = collect_rows(
        joined_df, "qtd_estacoes", "precipitacao_total_mm", "carga_por_grau_mwmed"
    )
    assert rows == [(1, 0.0, None), (1, 0.5, -2.0)]


def test_gold_refresh_overwrites_all_catalog_tables(spark, tmp_path, output):
    gold_refresh(
        spark,
        write_tables(
            tmp_path / "old",
            **make_daily_readings({"N": make_increasing_days(3, "2020-05-01")}),
        ),
        output=str(output),
    )
    summary_df = gold_refresh(
        spark,
        write_tables(
            tmp_path / "new", **make_daily_readings({"S": make_increasing_days(2)})
        ),
        output=str(output),
    )
    expected_summary = ("2025", "01", 2, 1, date(2025, 1, 1), date(2025, 1, 2))
    assert sorted(collect_rows(summary_df)) == sorted(
        (spec.name, *expected_summary) for spec in GOLD_TABLES
    )
    for spec in GOLD_TABLES:
        assert collect_rows(spark.sql(f"SHOW PARTITIONS gold.{spec.name}")) == [
            ("ano=2025/mes=01",)
        ]
        assert (
            collect_rows(spark.table(f"gold.{spec.name}"), "area_carga", "mes")
            == [("S", "01")] * 2
        )


def test_table_failure_skips_downstream_tables(spark, source, root, output):
    lake = Lake(spark, source(**make_daily_readings({"S": make_increasing_days(2)})))
    failing_weather_df = lake.weather().withColumn(
        "umidade_relativa_pct", F.raise_error("unreadable").cast("double")
    )
    with pytest.raises(PySparkException, match="unreadable"):
        build_gold(lake.load(), failing_weather_df, root)
    assert [path.parent.name for path in output.glob("gold/*/_SUCCESS")] == [
        "demanda_diaria_area"
    ]


def test_lake_reads_published_tables_instead_of_recomputing(spark, source, output):
    source_dir = source(
        **make_daily_readings(
            {"S": make_increasing_days(30), "": make_increasing_days(3)}
        )
    )
    gold_refresh(spark, source_dir, output=str(output))
    assert_same_table(
        Lake(spark, str(output)).scored_days(), Lake(spark, source_dir).scored_days()
    )


@pytest.mark.parametrize(
    ("selection", "days"),
    [("S", 40), ("S:02", 9), ("S::ALTO", 3), ("S:01,12:ALTO", 0), ("N", 0)],
)
def test_slice_kpis_accepts_single_selection_without_slices_table(
    spark, source, selection, days
):
    kpis_df = slice_kpis(
        spark,
        source(**make_daily_readings({"S": make_increasing_days(40)})),
        selection=selection,
    )
    assert collect_rows(kpis_df, "qtd_dias") == [(days,)]


LOAD_RECORDS = [
    make_load_record(load=14000.5),
    make_load_record(
        "2025-02-01T02:30:00.000Z", "12000.5", dat_referencia="2025-01-31"
    ),
]


def test_raw_to_risk_scores_raw_files_end_to_end(spark, source, output, reported):
    station_csv = make_station_csv(
        "2025/01/31;0000 UTC;,5;20,5;80;",
        "2025/01/31;0100 UTC;;23,5;NULL;",
        "2025/01/31;0200 UTC;4;-9999;70;",
    )
    source_dir = source(
        load_files=[make_load_file(LOAD_RECORDS)],
        station_files=[make_station_file(station_csv)],
    )
    scored_df = raw_to_risk(spark, source_dir, output=str(output))
    metric_columns = [
        "carga_media_mwmed",
        "amplitude_carga_mwmed",
        "temperatura_media_c",
        "umidade_media_pct",
        "precipitacao_total_mm",
    ]
    assert collect_rows(scored_df, *metric_columns, "risk_score") == [
        (13000.5, 2000.0, 22.0, 80.0, 0.5, 100)
    ]
    assert spark.table("silver.carga_verificada").count() == 2
    assert spark.table("silver.observacoes_horarias").count() == 3
    assert reported("gold") == {spec.name: 1 for spec in GOLD_TABLES}


def test_silver_job_failure_skips_gold_tables(spark, source, output):
    with pytest.raises(MissingInputError):
        raw_to_risk(
            spark,
            source(load_files=[make_load_file(LOAD_RECORDS)], station_files=[]),
            output=str(output),
        )
    assert not (output / "gold").exists()
