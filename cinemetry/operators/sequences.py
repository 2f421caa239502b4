"""Skew-tolerant window functions over ordered rows per key.

A standard window sends all rows of a key to one task. Here hot keys are range-partitioned into blocks
by their sort order, and the window runs within each block. Values from other blocks are carried over
through one summary row per block. Without hot keys this reduces to a standard window::

    Sequences.of(readings, ["device_id"], ["received_at", "reading_id"]).with_columns(
        last_voltage=previous(F.col("voltage")), earlier_readings=sum_before(F.lit(1))
    ).rows
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    collect_list,
    count_if,
    desc,
    greatest,
    inline,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)

from cinemetry.operators.ranking import Order, top_per_group
from cinemetry.operators.skew import HotKeys, find_hot_keys

_BLOCK = "_block"
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class WindowFunction:
    """A window function of ``value`` that can be computed block by block.

    ``over`` applies it within a window. ``summarise`` takes the value and row position and reduces a block to
    one value for the cross-block window. ``combine`` merges the within-block and cross-block results.
    """

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summarise: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def previous(value: Column) -> WindowFunction:
    """Return the previous row's value (lag). ``value`` must not be null."""
    return WindowFunction(
        value, lambda col, window: lag(col).over(window), max_by, coalesce
    )


def lead_value(value: Column) -> WindowFunction:
    """Return the next row's value (lead). ``value`` must not be null."""
    return WindowFunction(
        value, lambda col, window: lead(col).over(window), min_by, coalesce
    )


def sum_before(value: Column) -> WindowFunction:
    """Return the running sum over all preceding rows, or 0 for the first row."""
    return WindowFunction(
        value,
        over=lambda col, window: coalesce(
            F.sum(col).over(window.rowsBetween(*_PRECEDING_FRAME)), lit(0)
        ),
        summarise=lambda col, _: F.sum(col),
        combine=lambda local, carry: local + coalesce(carry, lit(0)),
    )


def max_before(value: Column) -> WindowFunction:
    """Return the running maximum over all preceding rows, ignoring nulls."""
    return WindowFunction(
        value,
        over=lambda col, window: F.max(col).over(window.rowsBetween(*_PRECEDING_FRAME)),
        summarise=lambda col, _: F.max(col),
        combine=greatest,
    )


def total(value: Column) -> WindowFunction:
    """Return the sum over all rows of the key."""
    return WindowFunction(
        value,
        over=lambda col, window: F.sum(col).over(window.rowsBetween(*_UNBOUNDED_FRAME)),
        summarise=lambda col, _: F.sum(col),
        combine=lambda local, carry: coalesce(carry, local),
    )


@dataclass(frozen=True)
class Sequences:
    """Rows partitioned by ``keys`` and sorted by ``order``, which must be unique within each key.

    ``where`` and the ``with_`` methods can be chained. Without hot keys they share a single shuffle.
    With hot keys each ``with_`` method reads its input twice, so materialize the rows between calls.
    """

    _rows: DataFrame
    _keys: tuple[str, ...]
    _order: tuple[str, ...]
    _hot: HotKeys | None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        like: DataFrame | None = None,
        row_count: int | None = None,
    ) -> "Sequences":
        """Build sequences from ``df``.

        ``like`` is an optional proxy with roughly the same keys and order that is cheaper to scan for hot keys.
        """
        hot_keys = find_hot_keys(df if like is None else like, keys, order, row_count)
        return cls._cut(df, keys, order, hot_keys)

    @classmethod
    def without_copies(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        same: Sequence[str],
        prefer: Order = (),
    ) -> "Sequences":
        """Build sequences deduplicated on the ``same`` columns per key, keeping the first row by ``prefer``.

        ``same`` must include the first column of ``order``. Blocks are split on that column, so duplicates
        land in the same block and are dropped without an extra shuffle. If that column has too many ties,
        duplicates are dropped up front instead, in the map tasks.
        """
        row_count = df.count()
        hot_keys = find_hot_keys(df, keys, order[:1], row_count)
        if hot_keys and hot_keys.has_ties:
            deduped_df = top_per_group(
                df, [*same, *keys], prefer or same, 1, place="_copy"
            ).drop("_copy")
            return cls.of(deduped_df, keys, order, like=df, row_count=row_count)
        sequences = cls._cut(df, keys, order, hot_keys)
        dedup_key = struct(*same)
        window = Window.partitionBy(*sequences._block_keys()).orderBy(*same, *prefer)
        flagged_df = sequences._rows.withColumn(
            "_is_copy", lag(dedup_key).over(window).eqNullSafe(dedup_key)
        )
        return replace(
            sequences, _rows=flagged_df.where(~F.col("_is_copy")).drop("_is_copy")
        )

    @classmethod
    def _cut(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        hot_keys: HotKeys | None,
    ) -> "Sequences":
        return cls(
            df.withColumn(_BLOCK, hot_keys.block) if hot_keys else df,
            tuple(keys),
            tuple(order),
            hot_keys,
        )

    @property
    def rows(self) -> DataFrame:
        """The underlying DataFrame, including any added columns."""
        return self._rows.drop(_BLOCK)

    def where(self, condition: Column) -> "Sequences":
        """Filter rows by ``condition``. Subsequent windows see only the matching rows."""
        return replace(self, _rows=self._rows.where(condition))

    def with_columns(self, **functions: WindowFunction) -> "Sequences":
        """Add a column for each of the named window functions."""
        block_window = self._within_block()
        df = self._rows.withColumns(
            {name: fn.over(fn.value, block_window) for name, fn in functions.items()}
        )
        if self._hot is None:
            return replace(self, _rows=df)
        carry_cols = {name: f"_carried_{name}" for name in functions}
        key_window = Window.partitionBy(*self._keys).orderBy(_BLOCK)
        # Wrapping the keys in a struct makes the join null-safe.
        block_key = struct(*self._block_keys()).alias("_block_key")
        carry_df = (
            self._hot_rows()
            .groupBy(*self._block_keys())
            .agg(
                *[
                    fn.summarise(fn.value, self._position()).alias(carry_cols[name])
                    for name, fn in functions.items()
                ]
            )
            .withColumns(
                {
                    carry_cols[name]: fn.over(F.col(carry_cols[name]), key_window)
                    for name, fn in functions.items()
                }
            )
            .select(block_key, *carry_cols.values())
        )
        combined = {
            name: fn.combine(F.col(name), F.col(carry_cols[name]))
            for name, fn in functions.items()
        }
        # Safe to broadcast: one row per block, and the block count scales with cluster size, not data size.
        joined_df = (
            df.select("*", block_key)
            .join(broadcast(carry_df), "_block_key", "left")
            .withColumns(combined)
        )
        return replace(self, _rows=joined_df.select(df.columns))

    def with_trailing(self, window_size: int, **aggregates: Column) -> "Sequences":
        """Add rolling aggregates over the ``window_size`` rows preceding each row."""
        window = self._within_block().rowsBetween(-window_size, -1)
        columns = {
            name: aggregate.over(window) for name, aggregate in aggregates.items()
        }
        if self._hot is None:
            return replace(self, _rows=self._rows.withColumns(columns))
        original_df = self._rows.withColumn("_is_own", lit(True))
        padded_df = original_df.unionByName(
            self._lead_in(window_size).withColumn("_is_own", lit(False))
        )
        return replace(
            self, _rows=padded_df.withColumns(columns).where("_is_own").drop("_is_own")
        )

    def runs(self, label_col: str, min_length: int = 1) -> DataFrame:
        """Return one row per run of consecutive equal values in ``label_col``, which must not be null.

        Each row has the keys, the label, the run's ``length``, and the structs ``first`` and ``last``
        holding the order columns of the run's first and last rows.
        """
        runs = self._runs_within_blocks(label_col)
        meets_min_length = F.col("length") >= min_length
        if self._hot is not None:
            runs = self._stitch(
                runs.where(meets_min_length | F.col("_may_go_on")), label_col
            )
        return runs.where(meets_min_length).select(
            *self._keys, label_col, "first", "last", "length"
        )

    def _runs_within_blocks(self, label_col: str) -> DataFrame:
        """Find the runs in each block by keeping only their boundary rows and pairing each start with its end."""
        block_window = self._within_block()
        flagged_df = self._rows.withColumns(
            {
                "_starts": lag(label_col).over(block_window) != F.col(label_col),
                "_ends": lead(label_col).over(block_window) != F.col(label_col),
                "_number": row_number().over(block_window),
            }
        )
        is_run_start, is_run_end = (
            coalesce(name, lit(True)) for name in ("_starts", "_ends")
        )
        current_row = struct(self._position().alias("position"), "_number", "_ends")
        at_block_boundary = F.col("_starts").isNull() | F.col("_end._ends").isNull()
        return (
            flagged_df.where(is_run_start | is_run_end)
            .withColumn(
                "_end",
                when(is_run_end, current_row).otherwise(
                    lead(current_row).over(block_window)
                ),
            )
            .where(is_run_start)
            .select(
                *self._block_keys(),
                label_col,
                self._position().alias("first"),
                F.col("_end.position").alias("last"),
                (F.col("_end._number") - F.col("_number") + 1)
                .cast("bigint")
                .alias("length"),
                (
                    self._hot.is_hot & at_block_boundary if self._hot else lit(False)
                ).alias("_may_go_on"),
            )
        )

    def _stitch(self, runs: DataFrame, label_col: str) -> DataFrame:
        """Merge runs that span block boundaries. Each block sends at most two runs to the merging task."""
        keys = [*self._keys, "_inner_block"]
        window = Window.partitionBy(*keys).orderBy("first")
        extends_run = (lag(label_col).over(window) == F.col(label_col)) & (
            lag(_BLOCK).over(window) != F.col(_BLOCK)
        )
        return (
            runs.withColumn("_inner_block", when(~F.col("_may_go_on"), F.col(_BLOCK)))
            .withColumn("_is_new", ~extends_run.eqNullSafe(True))
            .withColumn(
                "_run",
                count_if("_is_new").over(
                    window.rowsBetween(Window.unboundedPreceding, 0)
                ),
            )
            .groupBy(*keys, "_run", label_col)
            .agg(
                F.min("first").alias("first"),
                F.max("last").alias("last"),
                F.sum("length").alias("length"),
            )
        )

    def _lead_in(self, window_size: int) -> DataFrame:
        """Return the overlap for each block of a hot key: copies of the ``window_size`` rows preceding it."""
        desc_order = [desc(name) for name in self._order]
        block_tails = top_per_group(
            self._hot_rows(),
            self._block_keys(),
            desc_order,
            window_size,
            place="_from_end",
        )
        value_cols = [
            name for name in self._rows.columns if name not in self._block_keys()
        ]
        window = Window.partitionBy(*self._keys).orderBy(*self._order)
        return (
            block_tails.select(
                *self._block_keys(),
                (lag(_BLOCK).over(window) != F.col(_BLOCK)).alias("_starts_block"),
                collect_list(struct(*value_cols))
                .over(window.rowsBetween(-window_size, -1))
                .alias("_before"),
            )
            .where("_starts_block")
            .select(*self._block_keys(), inline("_before"))
        )

    def _hot_rows(self) -> DataFrame:
        return self._rows.where(self._hot.is_hot)

    def _block_keys(self) -> list[str]:
        """Return the partition columns, block first because Spark sorts fastest on a numeric leading column."""
        return [_BLOCK, *self._keys] if self._hot else list(self._keys)

    def _within_block(self) -> WindowSpec:
        return Window.partitionBy(*self._block_keys()).orderBy(*self._order)

    def _position(self) -> Column:
        return struct(*self._order)
