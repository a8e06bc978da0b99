import math
import random
from datetime import date, timedelta

import numpy as np
import pyarrow as pa
import pytest

from peakrisk.models.anomalies import anomalous_days
from peakrisk.models.forecasts import critical_day_forecast, load_forecast
from peakrisk.models.isolation_forest import anomaly_scores
from peakrisk.models.kmeans import fit_clusters
from peakrisk.models.sensitivity import cooling_balance_point, temperature_sensitivity
from peakrisk.models.shapes import load_shape_clusters
from peakrisk.storage import materialize
from tests.builders import (
    at,
    make_daily_readings,
    date_range,
    make_load_reading,
    collect_rows,
    write_tables,
)

HOLIDAY = date(2024, 11, 20)
HOLIDAYS = [
    {"holiday_date": HOLIDAY},
    {"holiday_date": HOLIDAY},
    {"holiday_date": None},
]


def is_rest(day: date) -> bool:
    return day.weekday() >= 5 or day == HOLIDAY


def generate_synthetic_days() -> dict[str, dict]:
    """Generate daily (load, temperature) series for three areas with very different base loads.

    Load follows an autocorrelated temperature series and drops on weekends and holidays.
    """
    rng, days_by_area = random.Random(0), {}
    for area, base_load in (("big", 40_000), ("", 500), ("small", 20)):
        temperature_offset, days_by_area[area] = 0.0, {}
        for day in date_range("2024-03-01", 600):
            temperature_offset = 0.9 * temperature_offset + rng.gauss(0, 1.2)
            load = base_load * (
                1 + 0.02 * temperature_offset - 0.1 * is_rest(day) + rng.gauss(0, 0.005)
            )
            if rng.random() < 0.97:
                days_by_area[area][day] = (load, 24 + temperature_offset)
    return days_by_area


def make_input_tables(days_by_area: dict[str, dict]) -> dict[str, list[dict]]:
    return {**make_daily_readings(days_by_area), "holidays": HOLIDAYS}


def test_sensitivity_recovers_known_coefficients_or_returns_nulls(spark, source):
    dates = date_range("2024-11-01", 30)
    days_by_area = {
        "exact": {
            day: (100.0 + 3 * (day.day % 11) - 20 * is_rest(day), float(day.day % 11))
            for day in dates
        },
        "few days": {day: (float(day.day), float(day.day % 4)) for day in dates[:9]},
        "flat load": {day: (7.1, float(day.day)) for day in dates},
        "heat by kind": {day: (float(day.day), 20.1 + is_rest(day)) for day in dates},
        "workdays": {
            day: (float(day.day), float(day.day % 4))
            for day in dates
            if not is_rest(day)
        },
    }
    fits = {
        area: fit
        for area, _, *fit in collect_rows(
            temperature_sensitivity(spark, source(**make_input_tables(days_by_area)))
        )
    }
    assert fits.pop("exact") == pytest.approx([100, 3, -20, 1])
    assert fits.pop("flat load") == pytest.approx([7.1, 0, 0, None])
    assert list(fits.values()) == [[None] * 4] * 3


def test_recovers_balance_point_and_breaks_ties_by_lowest_temperature(spark, source):
    dates = date_range("2024-11-01", 30)
    days_by_area = {
        "hinge": {
            day: (50 + 4 * max(5 + day.day - 21.5, 0.0), 5.0 + day.day) for day in dates
        },
        "two levels": {
            day: (10.0 + day.day % 2, 15.0 + 10 * (day.day % 2)) for day in dates
        },
        "flat load": {day: (7.1, 5.0 + day.day) for day in dates},
        "always cold": {day: (float(day.day), 5.0) for day in dates},
    }
    assert {
        area: fit
        for area, _, *fit in collect_rows(
            cooling_balance_point(spark, source(**make_input_tables(days_by_area)))
        )
    } == {
        "hinge": pytest.approx([21.5, 50, 4, 1]),
        "two levels": pytest.approx([15, 10, 0.1, 1]),
    }


def test_load_forecast_beats_naive_baseline_on_holdout(
    spark, source, sample_source, output, reported
):
    for source_dir in (
        sample_source,
        source(**make_input_tables(generate_synthetic_days())),
    ):
        actual, naive, predicted = np.array(
            sorted(collect_rows(load_forecast(spark, source_dir, output=str(output))))
        )[:, 2:].T
        assert (
            len(actual) >= 100
            and abs(predicted - actual).sum() < 0.5 * abs(naive - actual).sum()
        )
    assert reported("load forecast")["predicted_mean_error_mwmed"] == pytest.approx(
        abs(predicted - actual).mean()
    )

    rescored_df = load_forecast(spark, source_dir, output=str(output), reuse_model=True)
    assert [row[-1] for row in sorted(collect_rows(rescored_df))] == pytest.approx(
        list(predicted)
    )


def test_critical_day_forecast_has_high_roc_auc_on_holdout(spark, source, reported):
    predictions = collect_rows(
        critical_day_forecast(
            spark, source(**make_input_tables(generate_synthetic_days()))
        ),
        "is_critical",
        "probability",
    )
    positive_scores, negative_scores = (
        np.array(
            [probability for label, probability in predictions if label is target_label]
        )
        for target_label in (True, False)
    )
    roc_auc = (positive_scores[:, None] > negative_scores).mean()
    assert min(len(positive_scores), len(negative_scores)) >= 30 and roc_auc > 0.85
    assert reported("critical day forecast")["area_under_roc"] == pytest.approx(
        roc_auc, abs=0.01
    )


@pytest.mark.parametrize(
    ("forecast", "extra_heat"), [(load_forecast, 0), (critical_day_forecast, 15)]
)
def test_forecast_does_not_leak_same_day_or_future_data(
    spark, tmp_path, forecast, extra_heat
):
    cutoff_date = date(2025, 3, 5)
    days_by_area = generate_synthetic_days()
    perturbed_days = {
        area: {
            day: (
                (3 * load, temperature + extra_heat)
                if day >= cutoff_date
                else (load, temperature)
            )
            for day, (load, temperature) in series.items()
        }
        for area, series in days_by_area.items()
    }

    def get_predictions(dir_name: str, days_by_area: dict) -> dict:
        rows = collect_rows(
            forecast(
                spark,
                write_tables(tmp_path / dir_name, **make_input_tables(days_by_area)),
            )
        )
        return {
            (area, day): values[-1] for area, day, *values in rows if day <= cutoff_date
        }

    original = get_predictions("original", days_by_area)
    assert ("big", cutoff_date) in original and get_predictions(
        "changed", perturbed_days
    ) == pytest.approx(original, rel=1e-9)


def test_forecasts_fall_back_to_baseline_without_training_data(spark, source):
    dates = [*date_range("2024-12-01", 14)[::2], *date_range("2025-01-10", 2)]
    source_dir = source(
        **make_input_tables(
            {
                "S": {day: (0.0, 20.0) for day in dates},
                "new": {day: (1.0, 20.0) for day in dates[1:]},
            }
        )
    )
    assert collect_rows(load_forecast(spark, source_dir)) == [
        ("S", date(2025, 1, 11), 0.0, 0.0, 0.0)
    ]
    assert collect_rows(critical_day_forecast(spark, source_dir)) == [
        ("S", date(2025, 1, 11), True, 0.5)
    ]


def make_day_load_readings(area: str, day: date, loads: list[float]) -> list[dict]:
    interval = timedelta(days=1) / len(loads)
    return [
        make_load_reading(str(at(str(day)) + slot * interval), load, area)
        for slot, load in enumerate(loads)
    ]


def make_load_curve(peak_slot: int) -> np.ndarray:
    return 1 + np.exp(-(((np.arange(48) - peak_slot) / 4) ** 2))


def test_clustering_recovers_known_load_shapes_regardless_of_scale(spark, source):
    rng = np.random.default_rng(0)
    peak_slots = [6] * 40 + [18] * 30 + [30] * 20 + [42] * 10
    dates = date_range("2024-01-01", len(peak_slots))
    loads = np.array(
        [
            (make_load_curve(slot) + rng.normal(0, 0.03, 48)) * 10 ** rng.uniform(0, 4)
            for slot in peak_slots
        ]
    )
    readings = [
        reading
        for day, curve in zip(dates, loads)
        for reading in make_day_load_readings("S", day, curve.tolist())
    ]
    for area, invalid_curve in {
        "short": [1.0] * 47,
        "long": [1.0] * 60,
        "zero": [0.0] * 48,
    }.items():
        readings += make_day_load_readings(area, dates[0], invalid_curve)

    cluster_rows = sorted(
        collect_rows(load_shape_clusters(spark, source(load_readings=readings)))
    )
    labels = np.array([row[3] for row in cluster_rows])
    shapes = loads / loads.mean(axis=1, keepdims=True)
    assert labels.tolist() == [1] * 40 + [2] * 30 + [3] * 20 + [4] * 10
    expected_distances = [
        math.dist(shape, shapes[labels == label].mean(axis=0))
        for shape, label in zip(shapes, labels)
    ]
    assert [row[4] for row in cluster_rows] == pytest.approx(expected_distances)


def test_cluster_count_does_not_exceed_distinct_shapes(spark, source):
    curves = [
        make_load_curve(6),
        3.3 * make_load_curve(6),
        0.7 * make_load_curve(6),
        make_load_curve(30),
    ]
    readings = [
        row
        for day, curve in zip(date_range("2024-01-01", 4), curves)
        for row in make_day_load_readings("S", day, curve.tolist())
    ]
    clusters_df = load_shape_clusters(spark, source(load_readings=readings)).orderBy(
        "data_referencia"
    )
    assert collect_rows(clusters_df, "cluster_no", "shape_distance") == [
        (label, pytest.approx(0)) for label in (1, 1, 1, 2)
    ]


def test_kmeans_assigns_single_outlier_its_own_cluster(spark):
    points_df = spark.range(500_000).selectExpr(
        "id", "array(double(CASE WHEN id = 7 THEN 9 ELSE id % 2 END)) AS point"
    )
    clusters = fit_clusters(points_df, ("id",), "point", 4)
    assert sorted(zip(clusters.means[:, 0], clusters.sizes)) == [
        (0, 250_000),
        (1, 249_999),
        (9, 1),
    ]


def test_kmeans_finds_small_distant_cluster_in_noisy_data_and_converges(spark):
    true_labels = np.where(np.arange(200_010) < 10, 3, np.arange(200_010) % 3)
    points = np.array([[0, 0], [9, 0], [0, 9], [300, 300]])[
        true_labels
    ] + np.random.default_rng(0).normal(size=(200_010, 2))
    points_df = spark.createDataFrame(
        pa.table({"id": np.arange(len(points)), "point": points.tolist()})
    )
    clusters = fit_clusters(materialize(points_df), ("id",), "point", 4)
    assert sorted(clusters.sizes) == pytest.approx(
        sorted(np.bincount(true_labels)), rel=1e-3
    )
    assigned_labels, nearest_labels = (
        np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1)
        for centroids in clusters[:2]
    )
    assert np.mean(assigned_labels == nearest_labels) >= 0.99


def test_isolation_forest_fits_on_all_points():
    scores = anomaly_scores(
        np.array([[0.0]] * 999 + [[1.0]]), 3, np.random.default_rng(0)
    )
    average_path_length = 2 * (math.log(999) + np.euler_gamma) - 2 * 999 / 1000
    assert (
        scores[-1] == pytest.approx(2 ** (-1 / average_path_length))
        and scores[:-1].max() < 0.5
    )


def test_injected_anomalies_rank_first_per_area_and_scores_are_deterministic(
    spark, tmp_path
):
    days_by_area = generate_synthetic_days() | {
        "single": {date(2024, 6, 1): (1.0, 1.0)}
    }
    days_by_area["big"][date(2024, 6, 5)] = (22_000.0, 24.0)
    days_by_area["small"][date(2024, 7, 3)] = (20.0, 41.0)
    readings = make_daily_readings(days_by_area)
    scored_df = anomalous_days(spark, write_tables(tmp_path / "first", **readings))

    top_ranked_df = scored_df.where(
        "rank_in_area = 1 AND area_carga IN ('big', 'small')"
    ).orderBy("area_carga")
    assert collect_rows(top_ranked_df, "data_referencia", "is_anomaly") == [
        (date(2024, 6, 5), True),
        (date(2024, 7, 3), True),
    ]
    assert (
        scored_df.count()
        == sum(map(len, days_by_area.values()))
        > 10 * scored_df.where("is_anomaly").count()
    )
    assert scored_df.where("anomaly_score <= 0 OR anomaly_score >= 1").isEmpty()

    reversed_source_dir = write_tables(
        tmp_path / "second", **{name: rows[::-1] for name, rows in readings.items()}
    )
    assert sorted(collect_rows(anomalous_days(spark, reversed_source_dir))) == sorted(
        collect_rows(scored_df)
    )
