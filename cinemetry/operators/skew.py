"""Detect hot keys, which have too many rows for a single task.

Hot keys are detected by sampling, the same way Spark computes range partition boundaries. The sample
only affects how work is distributed: every row is processed, and results do not depend on which keys
are detected.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    aggregate,
    col,
    from_json,
    get,
    lit,
    row_number,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from cinemetry.functions.binding import let
from cinemetry.session import get_shuffle_partitions

# A key is hot when it has this many times the rows of an average shuffle partition. Below that, the
# overhead of splitting outweighs the benefit.
_HOT_KEY_SKEW_FACTOR = 1.5

# Keys with fewer rows than this configured minimum are never split.
MIN_HOT_ROWS_SETTING = "spark.cinemetry.minHotKeyRows"
_DEFAULT_MIN_HOT_ROWS = "40000"

# Blocks are hash-partitioned across tasks, so an even distribution requires many blocks.
_MIN_BLOCKS = 128
_MIN_BLOCKS_PER_HOT_KEY = 3
_SAMPLES_PER_BLOCK = 64

_KEY_HASH = "_key_hash"
_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


@dataclass(frozen=True)
class HotKeys:
    """Column expressions that split the rows of hot keys into blocks.

    The expressions depend only on each row's values, so they are deterministic across task retries.
    Within a key, ``block`` is non-decreasing in sort order, so each block is a contiguous range.
    A non-hot key has a single block. ``has_ties`` indicates that a block is oversized because all its
    rows have the same sort key.
    """

    is_hot: Column
    block: Column
    most_blocks: int
    has_ties: bool


def find_hot_keys(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] = (),
    row_count: int | None = None,
) -> HotKeys | None:
    """Return the hot keys in ``df``, or None if there are none.

    Collects only a few block boundaries per shuffle partition, regardless of input size. Pass
    ``row_count`` if it is known to avoid an extra scan.
    """
    row_count = df.count() if row_count is None else row_count
    hot_threshold, block_size = _get_hot_threshold_and_block_size(
        df.sparkSession, row_count
    )
    if row_count <= hot_threshold:
        return None

    # Cast so that int and bigint keys on opposite sides of a join produce the same hash.
    key_types = dict(df.dtypes)
    key_hash = xxhash64(*[col(key).try_cast(key_types[key]) for key in keys])
    sort_key = struct(key_hash.alias(_KEY_HASH), *order)
    sort_keys = df.select(sort_key.alias("at"))
    bounds_by_key = {
        key: bounds
        for key, bounds in _compute_block_boundaries(sort_keys, block_size).items()
        if len(bounds) * block_size >= hot_threshold
    }
    if not bounds_by_key:
        return None

    all_bounds = [bound for bounds in bounds_by_key.values() for bound in bounds]
    bound_type = sort_keys.schema["at"].dataType.simpleString()
    bounds_array = sort_array(
        from_json(
            lit(f"[{','.join(all_bounds)}]"), f"array<{bound_type}>", _JSON_OPTIONS
        )
    )
    is_hot = key_hash.isin(list(bounds_by_key))
    block = when(
        is_hot,
        _find_block_index(bounds_array, len(all_bounds), sort_key.try_cast(bound_type)),
    ).otherwise(key_hash)
    return HotKeys(
        is_hot,
        block,
        max(map(len, bounds_by_key.values())) + 1,
        has_ties=len(set(all_bounds)) < len(all_bounds),
    )


def get_min_hot_rows(spark: SparkSession) -> int:
    """Return the row count up to which a key is never split across tasks."""
    return int(spark.conf.get(MIN_HOT_ROWS_SETTING, _DEFAULT_MIN_HOT_ROWS))


def _get_hot_threshold_and_block_size(
    spark: SparkSession, row_count: int
) -> tuple[float, int]:
    """Return the hot key threshold and the target block size, both in rows."""
    min_rows = get_min_hot_rows(spark)
    hot_threshold = max(
        min_rows, _HOT_KEY_SKEW_FACTOR * row_count / get_shuffle_partitions(spark)
    )
    return hot_threshold, math.ceil(
        min(
            hot_threshold / _MIN_BLOCKS_PER_HOT_KEY,
            max(min_rows, row_count / _MIN_BLOCKS),
        )
    )


def _compute_block_boundaries(
    sort_keys: DataFrame, block_size: int
) -> dict[int, list[str]]:
    """Return JSON-encoded block boundaries for each key hash, spaced about ``block_size`` rows apart."""
    stride = min(_SAMPLES_PER_BLOCK, block_size)
    key_window = Window.partitionBy(f"at.{_KEY_HASH}").orderBy("at")
    bounds_df = (
        sort_keys.sample(stride / block_size, seed=0)
        .withColumn("is_cut", row_number().over(key_window) % stride == 0)
        .where("is_cut")
        .select(f"at.{_KEY_HASH}", to_json("at", _JSON_OPTIONS))
    )
    bounds_by_key = defaultdict(list)
    for key_hash, bound in bounds_df.collect():
        bounds_by_key[key_hash].append(bound)
    return bounds_by_key


def _find_block_index(bounds: Column, bound_count: int, sort_key: Column) -> Column:
    """Count the sorted ``bounds`` that are less than or equal to ``sort_key``, using binary search."""
    steps = [1 << bit for bit in reversed(range(bound_count.bit_length()))]

    def binary_search(target: Column) -> Column:
        def advance(index: Column, step: Column) -> Column:
            return when(
                get(bounds, index + step - 1) <= target, index + step
            ).otherwise(index)

        return aggregate(lit(steps), lit(0), advance)

    return let(sort_key, binary_search)
