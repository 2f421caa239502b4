"""Detect device IDs shared by multiple senders and split their readings by sender.

A sender numbers its readings and emits them at a fixed interval, so all readings since it booted imply
the same start time: ``measured_at - seq * interval``. Each reading is paired with every interval the fleet
uses, votes for the implied start times, and is assigned to the series with the most support. An ID is shared
if its series overlap in time; consecutive series only indicate restarts.

Each reading generates up to three votes per interval, nearly all of which are discarded. To keep shuffles small,
rows are repartitioned first and exploded into votes only in the task that counts them.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    explode,
    floor,
    least,
    lit,
    shiftright,
    try_add,
    try_subtract,
    when,
)

from cinemetry.functions.clock import epoch_seconds
from cinemetry.operators.joins import lookup_join
from cinemetry.operators.ranking import keep_last
from cinemetry.operators.sequences import Sequences, max_before, sum_before
from cinemetry.operators.skew import find_hot_keys, get_min_hot_rows
from cinemetry.plans.telemetry.readings import READING_KEY, has_event_time
from cinemetry.session import task_slots
from cinemetry.sources.datasets import load
from cinemetry.sources.scratch import materialize, stash

# The reporting intervals that senders can be configured with, in seconds.
INTERVALS = (1.0, 10.0, 60.0, 300.0, 600.0, 900.0)

# The slot comes first because Spark sorts fastest when the leading column is numeric.
_SERIES_KEY = ["start_slot", "device_id", "interval_s"]

# A band is a range of adjacent slots that differ only in their low bits. Its key excludes the interval,
# because Spark reshuffles for a window if the data was partitioned by a floating-point column.
_BAND_KEY = ["band", "device_id"]
_BAND_BITS = 7

# A candidate is a (reading, interval) pair. A task needs about 400 MB to process this many.
_CANDIDATES_PER_TASK = 600_000


def split_senders(
    readings: DataFrame,
    intervals: Sequence[float] = INTERVALS,
    jitter_s: float = 0.25,
    min_readings: int = 5,
) -> DataFrame:
    """Return every delivery for shared device IDs, with the ``sender_no`` and ``interval_s`` of its series.

    Series are numbered from 1 in order of their first reading, and a restart begins a new one. ``jitter_s`` is
    the tolerated timestamp jitter. Both columns are null if a reading has no event time or sequence number, or
    matches no series of at least ``min_readings`` readings.
    """
    assigned = materialize(_assign_series(readings, intervals, jitter_s, min_readings))
    series_aggs = [
        F.min("measured_at").alias("begins"),
        F.max("measured_at").alias("ends"),
        F.min("delay").alias("delay"),
    ]
    series = materialize(assigned.groupBy(_SERIES_KEY).agg(*series_aggs))
    # Require overlap in both event and arrival time: a clock may reset to 1970 on restart, or a whole series arrive late.
    arrival_series = series.withColumns(
        {bound: col(bound) + col("delay") for bound in ("begins", "ends")}
    )
    shared_ids = materialize(
        _find_ids_with_overlaps(series).intersect(
            _find_ids_with_overlaps(arrival_series)
        )
    )

    ordered = _order_series_by_start(
        series.join(shared_ids, "device_id", "semi")
    ).with_columns(earlier=sum_before(lit(1)))
    sender_numbers = ordered.rows.select(
        *_SERIES_KEY, (col("earlier") + 1).alias("sender_no")
    )
    shared_readings = lookup_join(assigned, shared_ids, ["device_id"], "semi")
    reading_senders = lookup_join(shared_readings, sender_numbers, _SERIES_KEY).select(
        *READING_KEY, "sender_no", "interval_s"
    )
    deliveries = lookup_join(
        readings.select("reading_id", *READING_KEY), shared_ids, ["device_id"], "semi"
    )
    labeled_deliveries = lookup_join(deliveries, reading_senders, READING_KEY, "left")
    return labeled_deliveries.select(
        "reading_id", "device_id", "sender_no", "interval_s", "seq", "measured_at"
    )


def shared_id_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings of shared device IDs, split into one series per sender."""
    return split_senders(load(spark, data_dir, "sensor_readings"))


def _order_series_by_start(series: DataFrame) -> Sequences:
    return Sequences.of(series, ["device_id"], ["begins", "interval_s", "start_slot"])


def _find_ids_with_overlaps(series: DataFrame) -> DataFrame:
    """Return the device IDs that have a series starting before an earlier one ends."""
    with_prior_end = (
        _order_series_by_start(series)
        .with_columns(busy_until=max_before(col("ends")))
        .rows
    )
    return with_prior_end.where(col("begins") < col("busy_until")).select("device_id")


def _assign_series(
    readings: DataFrame, intervals: Sequence[float], jitter_s: float, min_readings: int
) -> DataFrame:
    """Assign readings to series. An ID's row count affects only the partitioning, not the result."""
    has_complete_key = (
        has_event_time() & col("seq").isNotNull() & col("device_id").isNotNull()
    )
    deliveries = readings.where(has_complete_key).select(*READING_KEY, "received_at")
    is_large = col("count") > get_min_hot_rows(readings.sparkSession)
    id_counts = stash(
        deliveries.groupBy("device_id").count(),
        of_small_ids=F.sum(when(~is_large, col("count"))),
    )
    large_ids = id_counts.rows.where(is_large).select("device_id")
    small_id_rows, large_id_rows = (
        lookup_join(deliveries, large_ids, ["device_id"], how)
        for how in ("anti", "semi")
    )

    # Every downstream key includes the device ID, so small IDs need only this one shuffle.
    by_id = _repartition_for_candidates(
        small_id_rows,
        ["device_id"],
        (id_counts.observed["of_small_ids"] or 0) * len(intervals),
    )
    votes = _generate_votes(
        _build_candidates(_deduplicate_with_delay(by_id), intervals), jitter_s
    )
    assigned = _select_best_votes(_filter_by_support(votes, min_readings))
    return assigned.unionByName(
        _assign_series_by_band(large_id_rows, intervals, jitter_s, min_readings)
    ).drop("support")


def _assign_series_by_band(
    deliveries: DataFrame,
    intervals: Sequence[float],
    jitter_s: float,
    min_readings: int,
) -> DataFrame:
    """Assign readings to series for skewed IDs that are too large for one task.

    Each candidate is shuffled to the band of its slots, or to both at a boundary. Only its best vote is shuffled back.
    """
    deduplicated = stash(_deduplicate_with_delay(deliveries))
    candidate_count = deduplicated.row_count * len(intervals)
    bands = array_distinct(array(*map(_slot_to_band, _start_slots(jitter_s))))
    candidates = (
        _build_candidates(deduplicated.rows, intervals)
        .withColumn("band", explode(bands))
        .dropna(subset="band")
    )
    hot_keys = find_hot_keys(candidates, _BAND_KEY, row_count=candidate_count)

    def generate_band_votes(df: DataFrame) -> DataFrame:
        return _generate_votes(df, jitter_s).where(
            _slot_to_band(col("start_slot")) == col("band")
        )

    by_band = _repartition_for_candidates(
        candidates.where(~hot_keys.is_hot) if hot_keys else candidates,
        _BAND_KEY,
        candidate_count,
    )
    best_votes = _select_best_votes(
        _filter_by_support(generate_band_votes(by_band), min_readings, "band"), "band"
    )
    if hot_keys:
        # Hot bands are also too large for one task. They have few distinct slots, so map-side aggregation is effective.
        votes = generate_band_votes(candidates.where(hot_keys.is_hot))
        support = (
            votes.groupBy(_SERIES_KEY)
            .agg(_compute_support(*_vote_aggregates()))
            .where(col("support") >= min_readings)
        )
        best_votes = best_votes.unionByName(
            _select_best_votes(lookup_join(votes, support, _SERIES_KEY))
        )
    return _select_best_votes(
        _repartition_for_candidates(
            best_votes.drop("band"), READING_KEY, candidate_count
        )
    )


def _repartition_for_candidates(
    df: DataFrame, keys: Sequence[str], candidate_count: int
) -> DataFrame:
    """Repartition ``df`` into enough partitions to process ``candidate_count`` candidates without spilling."""
    return df.repartition(
        max(
            task_slots(df.sparkSession),
            math.ceil(candidate_count / _CANDIDATES_PER_TASK),
        ),
        *keys,
    )


def _deduplicate_with_delay(deliveries: DataFrame) -> DataFrame:
    """Return one row per reading, with the delay of its first delivery."""
    return deliveries.groupBy(*READING_KEY).agg(
        (F.min("received_at") - col("measured_at")).alias("delay")
    )


def _build_candidates(readings: DataFrame, intervals: Sequence[float]) -> DataFrame:
    """Pair each reading with every interval and add its event time as epoch ``seconds``."""
    with_seconds = readings.withColumn("seconds", epoch_seconds(col("measured_at")))
    return with_seconds.withColumn(
        "interval_s", explode(lit([float(interval) for interval in intervals]))
    )


def _start_slots(jitter_s: float) -> list[Column]:
    """Return the start-time slots that a candidate votes for, with null where a vote does not apply.

    It votes for two adjacent slots so that jitter cannot split a series. A clock with one-second resolution
    can jitter by a full second, so a whole-second timestamp also votes for the slot one second later.
    """
    slot = floor((col("seconds") - col("seq") * col("interval_s")) / jitter_s)
    next_second_offsets = [
        when(col("seconds") % 1 == 0, offset)
        for offset in {round(1 / jitter_s)} - {0, 1}
    ]
    return [try_add(slot, offset) for offset in (lit(0), lit(1), *next_second_offsets)]


def _slot_to_band(slot: Column) -> Column:
    return shiftright(slot, _BAND_BITS)


def _generate_votes(candidates: DataFrame, jitter_s: float) -> DataFrame:
    slots = explode(array(*_start_slots(jitter_s)))
    return (
        candidates.withColumn("start_slot", slots)
        .dropna(subset="start_slot")
        .drop("seconds")
    )


def _vote_aggregates() -> list[Column]:
    return [count("*"), F.min("seq"), F.max("seq")]


def _compute_support(vote_count: Column, min_seq: Column, max_seq: Column) -> Column:
    """Cap the vote count at the ``seq`` range: senders that booted together match any interval, one ``seq`` at a time."""
    return least(vote_count, try_add(try_subtract(max_seq, min_seq), lit(1))).alias(
        "support"
    )


def _filter_by_support(
    votes: DataFrame, min_readings: int, *extra_keys: str
) -> DataFrame:
    """Add each series' ``support`` and keep the votes where it is at least ``min_readings``."""
    series_window = Window.partitionBy(*_SERIES_KEY, *extra_keys)
    with_support = votes.select(
        "*", _compute_support(*[agg.over(series_window) for agg in _vote_aggregates()])
    )
    return with_support.where(col("support") >= min_readings)


def _select_best_votes(votes: DataFrame, *extra_keys: str) -> DataFrame:
    """Keep the vote with the highest support for each reading."""
    return keep_last(
        votes, [*READING_KEY, *extra_keys], ["support", "interval_s", "start_slot"]
    )
