"""Operators that partition a long series or large group must match the unpartitioned result."""

import itertools
import math
import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from peakrisk.functions.temporal import HOUR_MICROS
from peakrisk.lake import Lake
from peakrisk.operators.joins import salted_join
from peakrisk.operators.percentiles import exact_percentiles
from peakrisk.operators.ranking import with_range_bucket, with_running_total
from peakrisk.operators.series import find_runs, with_previous_row
from peakrisk.operators.versions import (
    build_version_history,
    build_short_series_history,
)
from peakrisk.plans.load_quality import build_revision_history
from tests.builders import at, make_load_reading, collect_rows
from tests.comparison import assert_same_table

START = at("2024-12-30")


@pytest.fixture(scope="module")
def points() -> list[tuple]:
    """Generate three sorted series of skewed length, with runs from one row to many days and gaps up to a week."""
    rng, records = random.Random(1), []
    for key, length in (("", 1), ("cold", 40), ("hot", 1500)):
        ts, value = START, None
        for step in range(length):
            ts += timedelta(
                minutes=rng.choice(
                    [1, 60, 60, 60, 60, 60, 61, 10_000] if step < 900 else [60]
                )
            )
            value = (
                rng.choice([None, 1, 2])
                if rng.random() < (0.3 if step < 900 else 0.01)
                else value
            )
            records.append((key, ts, value))
    return records


@pytest.fixture(scope="module")
def series(spark, points):
    shuffled = [
        (key, str(ts), value)
        for key, ts, value in random.Random(2).sample(points, len(points))
    ]
    df = spark.createDataFrame(shuffled, "key string, instant string, value int")
    return df.withColumn("instant", F.col("instant").cast("timestamp"))


def test_previous_row_is_found_across_day_boundaries(series, points):
    pairs = itertools.pairwise([(None,), *points])
    expected = [
        row + (prev[1:] if prev[0] == row[0] else (None, None)) for prev, row in pairs
    ]
    lagged_df = with_previous_row(series, ["key"], "instant").select(
        *series.columns, "previous.*"
    )
    assert set(collect_rows(lagged_df.toDF(*"abcde"))) == set(
        expected
    ) and lagged_df.count() == len(points)


@pytest.mark.parametrize(("max_gap_hours", "min_hours"), [(None, 0), (1, 0), (1, 3)])
def test_runs_are_merged_across_day_boundaries(
    series, points, max_gap_hours, min_hours
):
    runs = []
    for key, ts, value in points:
        last_run = runs[-1] if runs and runs[-1]["key"] == key else None
        if (
            last_run
            and last_run["value"] == value
            and (ts - last_run["end"]) / timedelta(hours=1)
            <= (max_gap_hours or math.inf)
        ):
            last_run.update(end=ts, count=last_run["count"] + 1)
            continue
        if last_run:
            last_run["next"] = ts
        runs.append(
            {
                "key": key,
                "value": value,
                "start": ts,
                "end": ts,
                "count": 1,
                "next": None,
            }
        )
    expected = [
        tuple(run.values())
        for run in runs
        if run["end"] - run["start"] >= timedelta(hours=min_hours)
    ]

    runs_df = find_runs(
        series,
        ["key"],
        "instant",
        ["value"],
        max_gap_hours and max_gap_hours * HOUR_MICROS,
        min_hours * HOUR_MICROS,
    )
    assert collect_rows(runs_df.orderBy("key", "run_start")) == expected


def test_version_history_matches_short_series_history(series):
    args = (series, ["key"], "instant", ["value"])
    assert_same_table(build_version_history(*args), build_short_series_history(*args))


def test_splitting_skewed_area_preserves_revision_history(spark, source):
    revisions = [
        make_load_reading(
            "2024-01-01T12:00",
            hour // 30 % 2,
            ingested=str(START + timedelta(hours=hour)),
        )
        for hour in range(200)
    ]
    df = Lake(
        spark,
        source(
            load_readings=[*revisions, make_load_reading("2024-01-01T12:00", 5.0, "N")]
        ),
    ).load_readings()
    history_df = build_revision_history(df, short_history=10)
    assert history_df.count() == 8
    assert_same_table(history_df, build_revision_history(df))


def test_salted_join_distributes_hot_key_across_partitions(spark):
    requests_df = spark.range(3_000).selectExpr(
        "id AS request_id", "if(id % 10 = 0, nullif(id, 0), 0) AS key"
    )
    values_df = spark.range(400).selectExpr("id % 20 AS key", "id AS value")
    result = salted_join(requests_df, values_df, ["key"], "request_id")
    assert_same_table(result, requests_df.join(values_df, "key"))
    sizes = [
        size
        for _, size in collect_rows(
            result.select(F.spark_partition_id().alias("task")).groupBy("task").count()
        )
    ]
    assert max(sizes) < sum(sizes) / 2


def test_row_numbers_are_consecutive_across_range_buckets(spark):
    df = with_range_bucket(
        spark.range(200_000).select(F.md5(F.col("id").cast("string")).alias("text")),
        "text",
    )
    assert df.select("range_no").distinct().count() > 1
    result = with_running_total(df, [], "text", F.col("range_no"))
    assert [
        number for _, number in sorted(collect_rows(result, "text", "running_total"))
    ] == list(range(1, 200_001))


@pytest.mark.parametrize("in_memory_limit", [0, 100, 1_000_000])
def test_percentiles_are_exact_regardless_of_in_memory_limit(spark, in_memory_limit):
    rng = random.Random(3)
    percentiles = [1, 7, 50, 95, 100]
    groups = {
        "one": [-2.5],
        "hundred": [float(number) for number in range(100)],
        "copies": [0.0] * 2000 + [1.0] * 100 + [-1.0] * 150,
        "large": [rng.gauss(0, 1) for _ in range(150_000)],
    }
    pairs = list(
        itertools.chain.from_iterable(
            zip(itertools.repeat(key), values) for key, values in groups.items()
        )
    )
    result = exact_percentiles(
        spark.createDataFrame(pairs, "key string, value double"),
        ["key"],
        "value",
        percentiles,
        in_memory_limit,
    )
    assert {key: tuple(stats) for key, *stats in collect_rows(result)} == {
        key: (
            len(values),
            pytest.approx(sum(values) / len(values)),
            [sorted(values)[(p * len(values) - 1) // 100] for p in percentiles],
        )
        for key, values in groups.items()
    }
