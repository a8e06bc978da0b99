"""Properties of the physical plans that the jobs rely on at scale."""

import re

import pytest

from peakrisk.lake import Lake
from peakrisk.plans.load_patterns import coincident_peak
from peakrisk.plans.load_quality import load_gaps
from peakrisk.plans.reports import level_counts, top_critical_days
from peakrisk.plans.silver_load import load_current, load_rejects
from peakrisk.plans.silver_tables import pruned_table_scan
from peakrisk.plans.silver_weather import station_csv_scan, weather_current
from peakrisk.plans.station_quality import temperature_gap_fill
from peakrisk.sources.snapshots import get_latest_snapshot_files
from peakrisk.sources.station_csv import parse_station_files
from tests.builders import plan_of, collect_rows, make_station_file


def nodes(plan: str) -> list[str]:
    """Return the plan's operator names in execution order."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize("job", [load_current, weather_current])
def test_deduplicates_before_single_shuffle(spark, awkward_source, job):
    steps = [
        node
        for node in nodes(plan_of(job(spark, awkward_source)))
        if node in ("WindowGroupLimit", "Exchange")
    ]
    assert steps == ["WindowGroupLimit", "Exchange", "WindowGroupLimit"]


def test_scoring_scans_each_feed_once_with_column_pruning_and_filter_pushdown(
    spark, awkward_source
):
    plan = plan_of(level_counts(spark, awkward_source))
    assert nodes(plan).count("Scan") == 2
    assert "umidade" not in plan and "mmgd" not in plan
    assert re.search(r"PushedFilters: .*IsNotNull\(codigo_estacao\)", plan)


def test_top_critical_days_avoids_global_sort(spark, awkward_source):
    plan = plan_of(top_critical_days(spark, awkward_source))
    assert "TakeOrderedAndProject" in nodes(plan) and "rangepartitioning" not in plan


@pytest.mark.parametrize("job", [coincident_peak, load_gaps, temperature_gap_fill])
def test_reused_series_is_scanned_once(spark, awkward_source, job):
    result = job(spark, awkward_source)
    result.collect()
    assert plan_of(result).partition("== Initial Plan ==")[0].count("Scan parquet") == 1


def test_files_are_decoded_once(spark, awkward_source):
    lake = Lake(spark, awkward_source)
    assert plan_of(load_rejects(spark, awkward_source)).count("from_json") == 1
    for lines_df in (
        station_csv_scan(spark, awkward_source),
        parse_station_files(lake.station_files(), lake.station_rules()),
    ):
        assert plan_of(lines_df).count("ISO-8859-1") == 1


def test_area_month_scan_prunes_partitions_and_columns(spark, awkward_source, output):
    plan = plan_of(pruned_table_scan(spark, awkward_source, output=str(output)))
    assert re.search(r"PartitionFilters: .*SECO.*2025.*01", plan)
    assert (
        "ReadSchema: struct<codigo_estacao:string,data_hora_utc:timestamp,temperatura_ar_c:double>"
        in plan
    )
    assert pruned_table_scan(spark, str(output), year="1900").isEmpty()
    unfiltered_df = pruned_table_scan(
        spark, str(output), area=None, year=None, month=None
    )
    assert unfiltered_df.count() == weather_current(spark, awkward_source).count()


def test_older_snapshot_files_are_not_read(spark, tmp_path):
    old, new = (
        tmp_path / make_station_file(b"", "SÃO JOSÉ.csv", stamp=stamp)["file_path"]
        for stamp in "12"
    )
    for path in (old, new):
        path.parent.mkdir(parents=True)
        path.write_bytes(b"content")
    files_df = get_latest_snapshot_files(Lake(spark, str(tmp_path)).station_files())
    old.unlink()
    assert collect_rows(files_df) == [
        (new.relative_to(tmp_path).as_posix(), b"content", 7)
    ]
