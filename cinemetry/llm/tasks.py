"""Helpers for running vectorized code on size-bounded Arrow batches inside Spark tasks."""

import os
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

# Vectorized code needs about 20 times the size of its input text in memory.
_SLICE_BYTES = 2 << 20
_SUMS_PER_ROW = 16


def add_library_to_worker_path(spark: SparkSession) -> None:
    """Add this library to the workers' ``PYTHONPATH`` in local mode. On a cluster, use ``--py-files``."""
    context = spark.sparkContext
    root = str(Path(__file__).parents[2])
    paths = context.environment.get("PYTHONPATH", "").split(os.pathsep)
    if context.master.startswith("local") and root not in paths:
        context.environment["PYTHONPATH"] = os.pathsep.join(
            filter(None, [*paths, root])
        )


def bounded_ranges(sizes: np.ndarray, max_size: int) -> Iterator[tuple[int, int]]:
    """Split items into contiguous ranges that each total less than ``max_size``, excluding their last item."""
    boundaries = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // max_size)) + 1
    return pairwise([0, *boundaries.tolist(), len(sizes)])


def iter_text_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Iterate over ``texts`` in slices of about 2 MB, without splitting any individual text."""
    return (
        texts[start:end]
        for start, end in bounded_ranges(
            pc.binary_length(texts).to_numpy(), _SLICE_BYTES
        )
    )


def apply_batch_udf(
    func: Callable[..., pa.Array], return_type: str, *inputs: Column
) -> Column:
    """Apply ``func`` to ``inputs`` as an Arrow UDF."""

    def apply(*arrays: pa.Array) -> pa.Array:
        return func(*arrays)

    return _apply_arrow_udf(apply, return_type, *inputs)


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, text: Column
) -> Column:
    """Apply ``func`` as an Arrow UDF to size-bounded slices of ``text``, which must not be null.

    Results are streamed slice by slice, so a worker never holds the output of a whole batch in memory.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from map(func, iter_text_slices(texts))

    return _apply_arrow_udf(apply, return_type, text)


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each Arrow batch of ``df`` and flatten the results."""
    add_library_to_worker_path(df.sparkSession)
    return df.mapInArrow(
        lambda batches: (result for batch in batches for result in func(batch)), schema
    )


def sum_over_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], np.ndarray], size: int
) -> np.ndarray:
    """Sum the vectors of length ``size`` that ``func`` returns for each batch of ``df``.

    Each task computes a partial sum and Spark aggregates them, so only the total is collected to the driver.
    """
    sum_cols = [f"sum{index}" for index in range(_SUMS_PER_ROW)]
    shape = (-(-size // _SUMS_PER_ROW), _SUMS_PER_ROW)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            sums.reshape(-1)[:size] += func(batch)
        slots = np.flatnonzero(sums.any(axis=1))
        yield pa.record_batch([slots, *sums[slots].T], ["slot", *sum_cols])

    add_library_to_worker_path(df.sparkSession)
    partial_sums = df.mapInArrow(
        sum_partition,
        ", ".join(["slot long", *(f"{name} double" for name in sum_cols)]),
    )
    slots, *sums = partial_sums.groupBy("slot").sum(*sum_cols).toArrow().columns
    total = np.zeros(shape)
    total[slots.to_numpy()] = np.column_stack([column.to_numpy() for column in sums])
    return total.reshape(-1)[:size]


def positions_in(
    values: np.ndarray | pa.Array, lookup: np.ndarray | pa.Array
) -> np.ndarray:
    """Return the index of each value's first occurrence in ``lookup``, or -1 if it is not found."""
    return pc.index_in(values, value_set=pa.array(lookup)).fill_null(-1).to_numpy()


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from named field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _apply_arrow_udf(func: Callable, return_type: str, *inputs: Column) -> Column:
    add_library_to_worker_path(SparkSession.active())
    # Mark the UDF nondeterministic so Spark does not duplicate the call in every filter on its result.
    return arrow_udf(func, return_type).asNondeterministic()(*inputs)
