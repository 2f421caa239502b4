"""Test exact means, percentiles, sigma clipping and ridge effects against reference implementations."""

import math
import random
import statistics
from collections import defaultdict
from fractions import Fraction

import numpy as np
import pytest

from cinemetry.operators.clipping import sigma_clip
from cinemetry.operators.distributions import medians, percentiles
from cinemetry.operators.effects import two_way_effects
from cinemetry.operators.means import above_group_mean, rounded_means
from cinemetry.plans.catalogue.directors import adjusted_score_effects
from cinemetry.plans.telemetry.anomalies import clipped_device_baselines
from tests.support import (
    assert_same_rows,
    read_dataset_rows,
    create_df,
    is_rated,
    collect_rows,
    parse_tags,
)


def create_grouped_df(spark, groups):
    return create_df(
        spark,
        "key string, value double",
        [(key, value) for key in groups for value in groups[key]],
    )


def compute_clipped_stats(key, values):
    retained = values
    while len(set(retained)) > 1:
        mean, stddev = statistics.fmean(retained), statistics.stdev(retained)
        inliers = [value for value in retained if abs(value - mean) <= 3 * stddev]
        if inliers == retained:
            break
        retained = inliers
    stddev = statistics.stdev(retained) if len(retained) > 1 else None
    return (
        key,
        len(retained),
        len(values) - len(retained),
        statistics.fmean(retained),
        stddev,
    )


def fit_ridge(rows, factor_a, factor_b):
    levels = sorted(
        {
            level
            for level_a, level_b, _ in rows
            for level in [(factor_a, level_a), (factor_b, level_b)]
        }
    )
    index = {level: i for i, level in enumerate(levels)}
    design = np.zeros((len(rows), len(levels)))
    values = np.array([value for *_, value in rows])
    for row_index, (level_a, level_b, _) in enumerate(rows):
        design[row_index, [index[factor_a, level_a], index[factor_b, level_b]]] = 1
    effects = np.linalg.solve(
        design.T @ design + 5 * np.eye(len(levels)), design.T @ (values - values.mean())
    )
    return [
        (*level, int(design[:, i].sum()), float(values.mean() + effects[i]))
        for level, i in index.items()
    ]


def test_means_round_half_up_from_exact_value(spark):
    groups = {
        "tie": [7.1, 7.1, 7.1, 7.2],
        "tie that doubles miss": [1.0, 1.01],
        "just under": [7.125] * 999 + [7.124999],
        "negative": [-1.0, -1.01],
        "huge": [1e300, 3e300],
    }
    means = {
        key: mean
        for key, _, mean in collect_rows(
            rounded_means(create_grouped_df(spark, groups), ["key"], "value")
        )
    }
    assert means == {
        "tie": 7.13,
        "tie that doubles miss": 1.01,
        "just under": 7.12,
        "negative": -1.01,
        "huge": 2e300,
    }


def test_above_group_mean_excludes_values_equal_to_mean(spark, either_scale):
    groups = {
        "equal": [0.1] * 10,
        "middle": [0.1, 0.7, 0.4],
        "tie": [1.0, 1.01],
        "huge": [1e300, 3e300],
    }
    expected = [
        ("middle", 0.7, 0.4, 0.3),
        ("tie", 1.01, 1.01, 0.01),
        ("huge", 3e300, 2e300, 1e300),
    ]
    assert_same_rows(
        above_group_mean(create_grouped_df(spark, groups), ["key"], "value"), expected
    )


def test_percentiles_and_medians(spark, either_scale):
    rng = random.Random(0)
    groups = {
        str(size): [float(rng.randrange(150)) for _ in range(size)]
        for size in (1, 2, 3, 20, 100, 301)
    }
    df = create_grouped_df(spark, {**groups, "unknown": [None]})
    expected_percentiles = [
        (
            key,
            *[
                sorted(values)[-(-len(values) * percent // 100) - 1]
                for percent in (50, 95)
            ],
        )
        for key, values in groups.items()
    ]
    assert_same_rows(
        percentiles(df, ["key"], "value", {"p50": 50, "p95": 95}), expected_percentiles
    )
    expected_medians = [
        (key, len(values), statistics.median(values)) for key, values in groups.items()
    ]
    assert_same_rows(medians(df, ["key"], "value"), expected_medians)


@pytest.mark.parametrize("most_values_in_a_row", [4096, 20, 0])
def test_sigma_clip_in_row_and_aggregation_paths_match_reference(
    spark, most_values_in_a_row
):
    rng = random.Random(1)
    groups = {
        "single": [20.0],
        "constant": [20.1] * 30,
        "constant after clipping": [20.1] * 30 + [99.0],
        "exactly at the limit": [19.0, 21.0] + [20.0] * 17,
        "one at a time": [rng.gauss(0, 1) for _ in range(40)]
        + [10.0**power for power in range(1, 7)],
    }
    result_df = sigma_clip(
        create_grouped_df(spark, groups),
        ["key"],
        "value",
        most_values_in_a_row=most_values_in_a_row,
    )
    assert_same_rows(
        result_df, [compute_clipped_stats(*group) for group in groups.items()]
    )


@pytest.mark.parametrize("data", ["sample_data", "odd_data"])
def test_device_baselines(spark, request, data):
    data_dir = request.getfixturevalue(data)
    groups = defaultdict(list)
    for reading in read_dataset_rows(data_dir, "sensor_readings"):
        if reading["temperature"] is not None and math.isfinite(reading["temperature"]):
            groups[reading["device_id"]].append(reading["temperature"])
    assert_same_rows(
        clipped_device_baselines(spark, str(data_dir)),
        [compute_clipped_stats(*group) for group in groups.items()],
    )


@pytest.mark.parametrize("most_levels_to_eliminate", [256, 2])
def test_two_way_effects_direct_and_iterative_solvers_match_ridge(
    spark, most_levels_to_eliminate
):
    rng = random.Random(2)
    rows = [
        (f"p{rng.randrange(12)}", str(rng.randrange(3)), rng.uniform(1, 10))
        for _ in range(60)
    ]
    rows += [("apart", "own era", 9.5)] * 500
    df = create_df(spark, "who string, era string, score double", rows)
    result_df = two_way_effects(df, "who", "era", "score", 5, most_levels_to_eliminate)
    assert_same_rows(result_df, fit_ridge(rows, "who", "era"), tolerance=1e-5)


@pytest.mark.parametrize("data", ["sample_data", "odd_data"])
def test_director_and_decade_effects(spark, request, data):
    data_dir = request.getfixturevalue(data)
    rows = [
        (
            parse_tags(movie["directors"])[0],
            str(movie["year"] // 10 * 10),
            movie["rating_score"],
        )
        for movie in read_dataset_rows(data_dir, "movies")
        if is_rated(movie)
        and (movie["year"] or 0) > 0
        and parse_tags(movie["directors"])
    ]
    assert_same_rows(
        adjusted_score_effects(spark, str(data_dir)),
        fit_ridge(rows, "director", "decade"),
    )


def test_means_match_exact_fractions_at_any_magnitude(spark):
    def round_half_up(exact):
        return math.copysign(math.floor(abs(exact) * 100 + Fraction(1, 2)) / 100, exact)

    rng, groups = random.Random(0), {}
    for group_id in range(300):
        base = rng.choice(
            [
                0.005,
                -0.005,
                7.125,
                -7.125,
                1e6 + 0.005,
                1e12 + 0.125,
                1e15,
                rng.random(),
            ]
        )
        candidates = [
            base,
            math.nextafter(base, 0),
            math.nextafter(base, math.inf),
            base + 0.01,
            base - 1,
        ]
        groups[str(group_id)] = rng.choices(candidates, k=rng.randint(1, 4))
    means = {
        key: sum(Fraction(repr(value)) for value in values) / len(values)
        for key, values in groups.items()
    }
    diffs = [
        (key, value, Fraction(repr(value)) - means[key])
        for key in groups
        for value in groups[key]
    ]
    df = create_grouped_df(spark, groups)
    assert_same_rows(
        rounded_means(df, ["key"], "value"),
        [(k, len(groups[k]), round_half_up(means[k])) for k in groups],
        0,
    )
    expected = [
        (key, value, round_half_up(means[key]), round_half_up(diff))
        for key, value, diff in diffs
        if diff > 0
    ]
    assert_same_rows(above_group_mean(df, ["key"], "value"), expected, tolerance=0)
