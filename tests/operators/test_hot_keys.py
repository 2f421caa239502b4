"""Check that splitting hot keys reduces data skew without changing results."""

import random
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    desc,
    lit,
    repeat,
    sha1,
    spark_partition_id,
    when,
)

from cinemetry.operators.joins import lookup_join, restrict_scan
from cinemetry.operators.sequences import (
    Sequences,
    lead_value,
    max_before,
    previous,
    sum_before,
    total,
)
from cinemetry.operators.skew import find_hot_keys
from tests.support import (
    assert_same_rows,
    create_df,
    get_physical_plan,
    collect_rows,
    settings,
)


@pytest.fixture(scope="module")
def events():
    rng, rows = random.Random(0), []
    for key, count in [
        ("hot", 300),
        ("warm", 40),
        ("cold", 2),
        ("single", 1),
        (None, 30),
    ]:
        value = 0
        for position in range(count):
            value = (
                value
                if rng.random() < 0.7 or 100 < position < 200
                else rng.randrange(3)
            )
            rows.append((key, position // 90, position, value))
    rng.shuffle(rows)
    return rows


def create_sequences(spark, events):
    return Sequences.of(
        create_df(spark, "key string, time int, id int, value bigint", events),
        ["key"],
        ["time", "id"],
    )


def get_sorted_events(events, key):
    return sorted(
        (event for event in events if event[0] == key), key=lambda event: event[1:]
    )


def test_window_functions_match_python_reference(spark, either_scale, events):
    value = col("value")
    actual = (
        create_sequences(spark, events)
        .with_columns(
            previous=previous(value), next=lead_value(value), sum=sum_before(value)
        )
        .with_columns(max=max_before(when(value == 2, col("id"))), total=total(value))
    )
    expected = []
    for key in {event[0] for event in events}:
        ordered = get_sorted_events(events, key)
        values = [event[3] for event in ordered]
        for i, event in enumerate(ordered):
            last_matching_id = max(
                (earlier[2] for earlier in ordered[:i] if earlier[3] == 2), default=None
            )
            lag_and_lead = [None, *values][i], [*values, None][i + 1]
            expected.append(
                (*event, *lag_and_lead, sum(values[:i]), last_matching_id, sum(values))
            )
    assert_same_rows(actual.rows, expected)


@pytest.mark.parametrize("length", [1, 60])
def test_trailing_windows_span_multiple_blocks(spark, as_if_large, events, length):
    filtered = create_sequences(spark, events).where(~col("id").between(50, 120))
    expected = []
    for key in {event[0] for event in events}:
        ordered = [
            event
            for event in get_sorted_events(events, key)
            if not 50 <= event[2] <= 120
        ]
        expected += [
            (*event, [e[2] for e in ordered[max(0, i - length) : i]])
            for i, event in enumerate(ordered)
        ]
    assert_same_rows(
        filtered.with_trailing(length, ids=collect_list("id")).rows, expected
    )


@pytest.mark.parametrize("min_length", [1, 8])
def test_runs_are_merged_across_block_boundaries(
    spark, either_scale, events, min_length
):
    expected = []
    for key in {event[0] for event in events}:
        runs = [
            list(run)
            for _, run in groupby(
                get_sorted_events(events, key), key=lambda event: event[3]
            )
        ]
        expected += [
            (key, run[0][3], run[0][2], run[-1][2], len(run))
            for run in runs
            if len(run) >= min_length
        ]
    actual = create_sequences(spark, events).runs("value", min_length)
    assert_same_rows(
        actual.select(
            "key", "value", "first.id", col("last.id").alias("end"), "length"
        ),
        expected,
    )


@pytest.mark.parametrize(("copies_of_one_row", "has_ties"), [(0, False), (3000, True)])
def test_deduplicates_within_blocks_or_before_shuffle(
    spark, as_if_large, copies_of_one_row, has_ties
):
    rng = random.Random(1)
    keys = ["hot", "hot", None, *"abcdefgh"]
    dedup_keys = [
        (rng.choice(keys), rng.randrange(600), rng.choice([None, 1, 2]))
        for _ in range(6000)
    ]
    dedup_keys += [("hot", 300, 1)] * copies_of_one_row
    df = create_df(
        spark,
        "key string, time int, part int, id int",
        [(*row, i) for i, row in enumerate(dedup_keys)],
    )
    assert find_hot_keys(df, ["key"], ["time"]).has_ties == has_ties

    last_ids = {dedup_key: i for i, dedup_key in enumerate(dedup_keys)}
    expected = []
    for key in set(keys):
        ids = [
            i
            for _, i in sorted(
                (time, i)
                for (row_key, time, _), i in last_ids.items()
                if row_key == key
            )
        ]
        expected += zip(ids, [None, *ids], strict=False)
    deduplicated = Sequences.without_copies(
        df, ["key"], ["time", "id"], same=["time", "part"], prefer=[desc("id")]
    )
    assert_same_rows(
        deduplicated.with_columns(before=previous(col("id"))).rows.select(
            "id", "before"
        ),
        expected,
    )


def create_skewed_df(spark):
    """Create a DataFrame with one hot key whose rows all share a timestamp, as when a backlog arrives at once."""
    key = when(col("id") % 3 == 0, -1).otherwise(col("id") % 5000)
    return spark.range(900_000).select(key.alias("key"), lit(0).alias("time"), "id")


def test_hot_key_blocks_do_not_exceed_task_size(spark):
    df = create_skewed_df(spark)
    blocks = df.groupBy("key", find_hot_keys(df, ["key"], ["time", "id"]).block).count()
    assert blocks.agg(F.max("count")).first()[0] < 900_000 / 8
    assert blocks.where("key >= 0").count() == 5000


def test_uniform_distribution_has_no_hot_keys(spark):
    assert find_hot_keys(create_skewed_df(spark).where("key >= 0"), ["key"]) is None


def test_salted_join_distributes_hot_key_across_partitions(spark):
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, shuffle_join_conf):
        df = create_skewed_df(spark)
        joined = lookup_join(df, df.groupBy("key").count(), ["key"])
        partition_sizes = [
            count
            for _, count in collect_rows(joined.groupBy(spark_partition_id()).count())
        ]
    assert sum(partition_sizes) == 900_000
    assert max(partition_sizes) < 900_000 / 4


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_join_matches_standard_join(spark, either_scale, how):
    df = create_df(
        spark,
        "key int, id int",
        [(key, id_) for id_, key in enumerate([1] * 90 + [2] * 60 + [3, None] * 9)],
    )
    lookup = create_df(
        spark,
        "key bigint, name string",
        [(1, "a"), (1, "b"), (3, "c"), (4, "d"), (None, "e")],
    )
    assert Counter(collect_rows(lookup_join(df, lookup, ["key"], how))) == Counter(
        collect_rows(df.join(lookup, "key", how))
    )


def test_lookup_is_broadcast_only_within_threshold(spark):
    df = spark.range(1_000_000).withColumn("key", col("id") % 100_000)
    lookup = spark.range(100_000).select(
        col("id").alias("key"), sha1(col("id").cast("string")).alias("name")
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "64KB"}):
        assert "Broadcast" in get_physical_plan(
            lookup_join(df, lookup.where("key < 10"), ["key"])
        )
        assert "Broadcast" not in get_physical_plan(lookup_join(df, lookup, ["key"]))


def test_lookup_with_large_uncompressed_size_is_not_broadcast(spark):
    lookup = spark.range(300_000).select(
        col("id").alias("key"), array(repeat(lit("x"), 4096)).alias("titles")
    )
    assert "Broadcast" not in get_physical_plan(
        lookup_join(spark.range(10).toDF("key"), lookup, ["key"])
    )


def test_restrict_scan_keeps_all_joinable_rows(spark):
    df = create_df(spark, "day bigint", [(1,), (2,), (None,), (-5,)])
    assert_same_rows(
        restrict_scan(df, create_df(spark, "day bigint", [(2,), (None,)]), "day"),
        [(2,), (None,)],
    )
    assert_same_rows(restrict_scan(df, create_df(spark, "day bigint", []), "day"), [])
    assert_same_rows(restrict_scan(df, spark.range(5000).toDF("day"), "day"), df)
