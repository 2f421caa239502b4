"""Approximate distinct counts using HyperLogLog sketches, which can be rolled up from hours to days and weeks."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    when,
    xxhash64,
)

# 2^14 registers: at most 16 KB per sketch, for a standard error of 0.8%.
_REGISTER_BITS = 14


def distinct_count_sketch(value: Column) -> Column:
    """Aggregate the non-null values of any type into a sketch.

    Values are hashed first because the sketch does not support doubles and skips empty strings.
    """
    return hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), _REGISTER_BITS)


def estimate_distinct_count(sketch: Column) -> Column:
    """Estimate the number of distinct values in a sketch.

    An unmerged sketch's estimate depends on insertion order. Merging the sketch with itself removes
    that dependency, making the estimate deterministic for a given set of values.
    """
    return hll_sketch_estimate(hll_union(sketch, sketch))
