from datetime import date

import pytest

from peakrisk.lake import Lake
from peakrisk.plans.gold import daily_weather
from peakrisk.plans.incremental import (
    daily_demand_incremental,
    load_upsert,
    merge_load,
    merge_load_delivery,
    refresh_weather_snapshots,
    weather_snapshot_merge,
)
from peakrisk.plans.silver_tables import silver_catalog_register
from peakrisk.plans.silver_weather import weather_silver
from peakrisk.sources.tables import Table
from tests.awkward import make_edge_case_tables
from tests.builders import (
    snapshot_folder,
    make_load_reading,
    collect_rows,
    make_station_file,
    make_station_csv,
    make_weather_reading,
    write_tables,
)
from tests.comparison import assert_same_table

PARTITION_CHANGE_READINGS = [
    make_load_reading(
        "2024-12-01T01:00",
        1.0,
        ingested="2024-12-02",
        data_referencia=date(2024, 11, 30),
    ),
    make_load_reading("2024-06-01T12:00", 2.0, ingested="2024-06-02"),
    make_load_reading("2024-12-01T01:00", 3.0, ingested="2025-01-05"),
]


def assert_matches_full_rebuild(spark, output_dir, source_dir: str) -> None:
    stored_lake = Lake(spark, str(output_dir))
    rebuilt_lake = Lake(spark, source_dir)
    assert_same_table(stored_lake.load(), rebuilt_lake.load())
    assert_same_table(stored_lake.daily_demand(), rebuilt_lake.daily_demand())


def test_out_of_order_merges_match_full_rebuild(spark, source, tmp_path, output):
    readings = make_edge_case_tables()["load_readings"]
    for batch_index in range(3):
        batch_dir = write_tables(
            tmp_path / f"part{batch_index}", load_readings=readings[batch_index::3]
        )
        merge_load_delivery(spark, batch_dir, output=str(output))
    assert_matches_full_rebuild(spark, output, source(load_readings=readings))


def test_merge_recomputes_risk_scores(spark, source, tmp_path, output):
    weather_readings = [
        make_weather_reading(f"2024-{month}-01T12:00", 20.0) for month in ("06", "12")
    ]
    source_dir = source(
        load_readings=PARTITION_CHANGE_READINGS[:2], weather_readings=weather_readings
    )
    silver_catalog_register(spark, source_dir, output=str(output))
    daily_weather(spark, source_dir, output=str(output))
    merge_load_delivery(
        spark,
        write_tables(tmp_path / "late", load_readings=PARTITION_CHANGE_READINGS[2:]),
        output=str(output),
    )
    scored_df = spark.table("gold.dias_criticos_demanda_clima").orderBy(
        "data_referencia"
    )
    assert collect_rows(scored_df, "carga_media_mwmed", "risk_score") == [
        (2.0, 45),
        (3.0, 100),
    ]


def test_replayed_or_stale_batch_leaves_files_unchanged(spark, source, output):
    merge_load_delivery(
        spark, source(load_readings=PARTITION_CHANGE_READINGS[1:]), output=str(output)
    )
    files_before = snapshot_folder(output)
    assert merge_load_delivery(
        spark, source(load_readings=PARTITION_CHANGE_READINGS[:1]), output=str(output)
    ).isEmpty()
    assert snapshot_folder(output) == files_before


def test_merge_can_be_retried_after_failure_between_gold_and_silver_writes(
    spark, source, output, monkeypatch
):
    def raise_interrupted(*_args):
        raise InterruptedError

    merge_load_delivery(
        spark, source(load_readings=PARTITION_CHANGE_READINGS[:2]), output=str(output)
    )
    source_dir = source(load_readings=PARTITION_CHANGE_READINGS[2:])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "upsert", raise_interrupted)
        merge_load_delivery(spark, source_dir, output=str(output))
    merge_load_delivery(spark, source_dir, output=str(output))
    assert_matches_full_rebuild(spark, output, source_dir)


def test_daily_row_is_deleted_when_revision_moves_its_only_reading(
    spark, source, output
):
    source_dir = source(load_readings=PARTITION_CHANGE_READINGS)
    assert sorted(
        collect_rows(daily_demand_incremental(spark, source_dir, output=str(output)))
    ) == [
        ("S", date(2024, 11, 30), "deleted", 1.0, None, None, None),
        ("S", date(2024, 12, 1), "inserted", None, 1, 3.0, 3.0),
    ]
    assert_same_table(
        Lake(spark, str(output)).daily_demand(), Lake(spark, source_dir).daily_demand()
    )


def test_upsert_classifies_kept_updated_and_inserted_rows_at_cutoff(spark, source):
    ingestions = [
        ("10:00", 1.0, "2024-12-31T23:59:59"),
        ("10:00", 1.0, "2025-01-01"),
        ("11:00", 2.0, "2024-12-31T23:59:59"),
        ("11:00", None, "2025-01-02"),
        ("12:00", 3.0, None),
        ("12:00", 4.0, "2025-06-01"),
    ]
    readings = [
        make_load_reading(f"2024-12-01T{hour}", load, ingested=ingested_at)
        for hour, load, ingested_at in ingestions
    ]
    merged_df = load_upsert(spark, source(load_readings=readings)).orderBy(
        "referencia_utc"
    )
    assert collect_rows(
        merged_df, "carga_global_mwmed", "merge_action", "previous_load_mwmed"
    ) == [
        (1.0, "updated", 1.0),
        (2.0, "kept", 2.0),
        (3.0, "inserted", None),
    ]


def test_merge_tracks_last_delivery_that_changed_each_day(spark, source, output):
    revision_values = [
        ("06-01", 2.0, "2025-02-01"),
        ("06-01", 9.0, "2025-01-31T23:59:59"),
        ("07-01", 5.0, "2024-12-31"),
    ]
    revisions = [
        make_load_reading(f"2024-{day}T12:00", load, ingested=ingested_at)
        for day, load, ingested_at in revision_values
    ]
    source_dir = source(load_readings=PARTITION_CHANGE_READINGS + revisions)
    for delivery in (None, None, 1):
        daily_df = merge_load(
            spark, source_dir, output=str(output), delivery=delivery
        ).orderBy("data_referencia")
        assert collect_rows(
            daily_df, "mes", "carga_media_mwmed", "silver_rows", "last_delivery"
        ) == [
            ("06", 2.0, 1, 2),
            ("07", 5.0, 1, 1),
            ("12", 3.0, 1, 3),
        ]


def make_station_snapshot(
    year: int, ingestion_timestamp: str, state: str, *temperatures: str | None
) -> dict:
    lines = [
        f"{year}/01/01;0{hour}00;0;{temperature}"
        for hour, temperature in enumerate(temperatures)
        if temperature is not None
    ]
    return make_station_file(
        make_station_csv(*lines, state=state),
        f"{ingestion_timestamp}.csv",
        year,
        ingestion_timestamp,
    )


@pytest.mark.parametrize(
    "bring_up_to_date",
    [refresh_weather_snapshots, weather_snapshot_merge, weather_silver],
)
def test_refresh_applies_latest_snapshot_to_target_year_only(
    spark, source, output, bring_up_to_date
):
    source_dir = source(
        station_files=[
            make_station_snapshot(2024, "1", "PR", "9"),
            make_station_snapshot(2025, "1", "PR", "1", "2", "3", ""),
        ]
    )
    weather_silver(spark, source_dir, output=str(output))
    other_year_dir = output / "silver/observacoes_horarias/area_carga=S/uf=PR/ano=2024"
    files_before = snapshot_folder(other_year_dir)

    source(
        station_files=[
            make_station_snapshot(2024, "2", "PR", "8"),
            make_station_snapshot(2025, "2", "SP", "1", "5", None, "", "6"),
        ]
    )
    result_df = bring_up_to_date(spark, source_dir, output=str(output), year="2025")
    if bring_up_to_date is not weather_silver:
        changes = set(
            collect_rows(
                result_df, "change_kind", "old_temperatura_ar_c", "new_temperatura_ar_c"
            )
        )
        assert changes == {
            ("updated", 2.0, 5.0),
            ("deleted", 3.0, None),
            ("inserted", None, 6.0),
        }
    daily_rows = collect_rows(
        daily_weather(spark, str(output)), "ano", "area_carga", "temperatura_media_c"
    )
    assert sorted(daily_rows) == [("2024", "S", 9.0), ("2025", "SECO", 4.0)]
    assert files_before and snapshot_folder(other_year_dir) == files_before


@pytest.mark.parametrize("years", [("2024", "2025"), ("2025", "2024")])
def test_deduplicates_across_yearly_archives_regardless_of_processing_order(
    spark, source, output, years
):
    source_dir = source(
        station_files=[
            make_station_file(make_station_csv(f"2024/12/31;2300;0;{y[2:]}"), year=y)
            for y in years
        ]
    )
    for year in years:
        silver_df = weather_silver(spark, source_dir, output=str(output), year=year)
    assert collect_rows(silver_df, "temperatura_ar_c") == [(25.0,)]
