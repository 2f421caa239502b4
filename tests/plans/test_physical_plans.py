"""Test the physical plan properties that the queries rely on at scale."""

import re

import pytest

from cinemetry.queries import get_named_queries
from tests.support import get_physical_plan

QUERIES = get_named_queries()


@pytest.fixture
def plan_of(spark, sample_data):
    return lambda name: get_physical_plan(QUERIES[name](spark, str(sample_data)))


def test_top_rated_movies_avoids_shuffle_and_pushes_down_filter(plan_of):
    plan = plan_of("top_rated_movies")
    assert "TakeOrderedAndProject" in plan
    assert "Exchange" not in plan
    assert "GreaterThan(rating_score,0.0)" in plan


def test_genre_stats_prunes_columns_and_uses_partial_aggregation(plan_of):
    plan = plan_of("genre_stats")
    assert "ReadSchema: struct<rating_score:double,genres:string>" in plan
    assert "partial_count" in plan


@pytest.mark.parametrize(
    "name",
    ["top_movies_per_genre_decade", "genre_title_words", "top_words_per_language"],
)
def test_top_n_applies_window_group_limit_before_shuffle(plan_of, name):
    assert re.search(r"row_number\(\), \d+, Partial", plan_of(name))


def test_topic_filter_is_pushed_down_and_payloads_are_validated_once(plan_of):
    plan = plan_of("latest_by_device")
    assert "StringStartsWith(topic,edge/sensors/)" in plan
    assert plan.count("isValid") == 1
