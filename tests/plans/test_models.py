"""Test the ML models for holdout accuracy, data leakage and faults injected into synthetic readings."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, when

from cinemetry.jobs.predictions import run_genre_prediction, run_score_prediction
from cinemetry.plans.catalogue.predictions import predict_genres
from cinemetry.plans.telemetry.fleet import (
    cluster_devices_by_climate,
    device_climate_clusters,
)
from cinemetry.plans.telemetry.series import forecast_next_hour, temperature_forecast
from cinemetry.sources.datasets import load
from tests.support import (
    assert_same_rows,
    read_dataset_rows,
    create_df,
    is_rated,
    read_latest_report,
    collect_rows,
    run_sql,
    parse_tags,
)


def test_score_prediction_beats_mean_baseline(spark, sample_data, tmp_path):
    movies = {
        movie["row_id"]: movie for movie in read_dataset_rows(sample_data, "movies")
    }
    train_scores = [
        movie["rating_score"]
        for row_id, movie in movies.items()
        if is_rated(movie) and row_id % 5
    ]
    predictions = collect_rows(
        run_score_prediction(load(spark, sample_data, "movies"), str(tmp_path))
    )
    test_pairs = [
        (pred, movies[row_id]["rating_score"])
        for row_id, subset, pred in predictions
        if subset == "test"
    ]
    y_pred, y_true = np.array(test_pairs).T
    rmse, baseline_rmse = (
        math.sqrt(np.mean((pred - y_true) ** 2))
        for pred in (y_pred, np.mean(train_scores))
    )
    assert rmse <= 0.85 * baseline_rmse
    report = read_latest_report(tmp_path, "predicted_scores")
    assert (report["model_rmse"], report["training_mean_rmse"]) == pytest.approx(
        (rmse, baseline_rmse)
    )


def test_score_prediction_covers_edge_cases_without_label_leakage(
    spark, odd_data, either_scale, tmp_path
):
    rows = read_dataset_rows(odd_data, "movies")
    train_scores = [
        movie["rating_score"]
        for movie in rows
        if is_rated(movie) and movie["row_id"] % 5
    ]
    expected_subsets = {
        m["row_id"]: "test" if is_rated(m) else "unrated"
        for m in rows
        if not (is_rated(m) and m["row_id"] % 5)
    }
    movies_df = load(spark, odd_data, "movies")
    predictions = collect_rows(run_score_prediction(movies_df, str(tmp_path)))
    assert sorted(row[:2] for row in predictions) == sorted(expected_subsets.items())
    assert all(
        min(train_scores) <= pred <= max(train_scores) for *_, pred in predictions
    )
    score = col("rating_score")
    perturbed_df = movies_df.withColumn(
        "rating_score", when(col("row_id") % 5 == 0, score / 7).otherwise(score)
    )
    assert_same_rows(run_score_prediction(perturbed_df, str(tmp_path)), predictions)


def test_genre_prediction_beats_most_frequent_baseline(spark, sample_data, tmp_path):
    genres = {
        movie["row_id"]: parse_tags(movie["genres"])
        for movie in read_dataset_rows(sample_data, "movies")
    }
    [(top_genre, _)] = Counter(
        genre for row_id in genres if row_id % 5 for genre in genres[row_id]
    ).most_common(1)
    predictions = collect_rows(
        run_genre_prediction(load(spark, sample_data, "movies"), str(tmp_path))
    )
    hits = [
        (pred in genres[row_id], top_genre in genres[row_id])
        for row_id, subset, pred in predictions
        if subset == "test"
    ]
    hit_rate, baseline_hit_rate = np.mean(hits, axis=0)
    assert hit_rate >= baseline_hit_rate + 0.3
    report = read_latest_report(tmp_path, "predicted_genres")
    assert (
        report["model_hit_rate"],
        report["commonest_genre_hit_rate"],
    ) == pytest.approx((hit_rate, baseline_hit_rate))


def test_genre_prediction_covers_edge_cases_without_label_leakage(
    spark, odd_data, either_scale, tmp_path
):
    genres = {
        movie["row_id"]: parse_tags(movie["genres"])
        for movie in read_dataset_rows(odd_data, "movies")
    }
    expected_subsets = {
        row_id: "test" if genres[row_id] else "missing"
        for row_id in genres
        if not (genres[row_id] and row_id % 5)
    }
    movies_df = load(spark, odd_data, "movies")
    predictions = collect_rows(run_genre_prediction(movies_df, str(tmp_path)))
    assert sorted(row[:2] for row in predictions) == sorted(expected_subsets.items())
    assert {pred for *_, pred in predictions} <= {
        genre for row_id in genres if row_id % 5 for genre in genres[row_id]
    }
    is_test_row = col("row_id").isin(
        [row_id for row_id, subset in expected_subsets.items() if subset == "test"]
    )
    perturbed_df = movies_df.withColumn(
        "genres", when(is_test_row, "leaked").otherwise(col("genres"))
    )
    assert_same_rows(run_genre_prediction(perturbed_df, str(tmp_path)), predictions)


def test_heavily_duplicated_movie_does_not_bias_other_predictions(spark, sample_data):
    movies_df = load(spark, sample_data, "movies")
    template = next(
        m
        for m in read_dataset_rows(sample_data, "movies")
        if len(parse_tags(m["genres"])) == 3 and m["countries"]
    )
    duplicates_df = create_df(
        spark,
        "movies",
        [template | {"row_id": 10**12 + 5 * i + 1} for i in range(2000)],
    )
    test_df = predict_genres(movies_df.union(duplicates_df)).where("subset = 'test'")
    hits = [
        pred in genres
        for pred, genres in collect_rows(test_df.select("predicted_genre", "genres"))
    ]
    assert np.mean(hits) > 0.55


def test_climate_clusters_are_near_optimal(spark, sample_data):
    actual = collect_rows(device_climate_clusters(spark, str(sample_data)))
    _, expected_means = run_sql(
        sample_data,
        "SELECT device_id, avg(temperature), avg(humidity) FROM sensor_readings "
        "WHERE temperature BETWEEN 15 AND 35 AND humidity BETWEEN 40 AND 80 GROUP BY device_id",
    )
    assert_same_rows([row[:3] for row in actual], expected_means)
    points = np.array([row[1:3] for row in actual])
    points = (points - points.mean(axis=0)) / points.std(axis=0)

    def compute_centroids(labels):
        return np.array(
            [points[labels == label].mean(axis=0) for label in np.unique(labels)]
        )

    def compute_inertia(labels):
        return (
            (
                points
                - compute_centroids(labels)[np.unique(labels, return_inverse=True)[1]]
            )
            ** 2
        ).sum()

    def run_kmeans(labels):
        for _ in range(30):
            labels = (
                ((points[:, None] - compute_centroids(labels)) ** 2)
                .sum(axis=2)
                .argmin(axis=1)
            )
        return labels

    inits = np.random.default_rng(0).integers(4, size=(200, len(points)))
    assert {row[3] for row in actual} == {0, 1, 2, 3}
    assert compute_inertia(np.array([row[3] for row in actual])) <= 1.1 * min(
        compute_inertia(run_kmeans(init)) for init in inits
    )


@pytest.mark.parametrize(
    "temperatures",
    [[20.0], [20.0] * 5, [20.0, 21.0, 21.0], [15.0] * 60 + [35.0, 34.999, 34.998]],
)
def test_up_to_k_distinct_points_get_separate_clusters(spark, temperatures):
    readings = [
        {"device_id": f"d{i}", "temperature": value, "humidity": 50.1}
        for i, value in enumerate(temperatures)
    ]
    actual = {
        (row[1], row[3])
        for row in collect_rows(
            cluster_devices_by_climate(create_df(spark, "sensor_readings", readings))
        )
    }
    assert actual == {
        (value, cluster_id)
        for cluster_id, value in enumerate(sorted(set(temperatures)))
    }


def test_clustering_ignores_rounding_noise_in_constant_feature(spark):
    readings = [
        {"device_id": f"d{i}", "temperature": 16.0 + 6 * (i % 4), "humidity": 50.1}
        for i in range(60)
        for _ in range(1 + i)
    ]
    actual = {
        (row[1], row[3])
        for row in collect_rows(
            cluster_devices_by_climate(create_df(spark, "sensor_readings", readings))
        )
    }
    assert actual == {(16.0, 0), (22.0, 1), (28.0, 2), (34.0, 3)}


def test_forecast_beats_persistence_baseline(spark, sample_data):
    forecast_rows = collect_rows(temperature_forecast(spark, str(sample_data)))
    _, expected = run_sql(
        sample_data,
        """WITH hours AS (
               SELECT device_id, date_trunc('hour', measured_at) AS hour_start, avg(temperature) AS mean
               FROM sensor_readings WHERE temperature BETWEEN 15 AND 35 GROUP BY ALL)
           SELECT device_id, this.hour_start, earlier.mean, this.mean
           FROM hours AS this JOIN hours AS earlier USING (device_id)
           WHERE earlier.hour_start = this.hour_start - INTERVAL 1 HOUR
             AND this.hour_start::DATE = (SELECT max(received_at)::DATE FROM sensor_readings)""",
    )
    assert_same_rows([row[:4] for row in forecast_rows], expected)
    previous, actual, forecast = np.array([row[2:] for row in forecast_rows]).T
    assert np.abs(forecast - actual).mean() <= 0.6 * np.abs(previous - actual).mean()


def test_forecast_has_no_leakage_from_target_or_later_hours(spark, sample_data):
    readings_df = load(spark, sample_data, "sensor_readings")
    cutoff = expr("TIMESTAMP_NTZ '2025-03-30 12:00:00'")
    temperature = col("temperature")
    perturbed_temperature = when(
        col("measured_at") >= cutoff, 50 - temperature
    ).otherwise(temperature)
    original_df, perturbed_df = (
        forecast_next_hour(df).where(col("hour_start") <= cutoff).drop("actual")
        for df in (
            readings_df,
            readings_df.withColumn("temperature", perturbed_temperature),
        )
    )
    assert original_df.where(col("hour_start") == cutoff).count() > 0
    assert_same_rows(perturbed_df, original_df)
