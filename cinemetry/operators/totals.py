"""Mergeable partial aggregates."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col


@dataclass(frozen=True)
class Totals:
    """Per-column merge rules for partial aggregates. Call an instance to merge them into one row per key.

    ``count`` is the name of the row count column, which is also used to weight ``means``.
    """

    keys: Sequence[str]
    count: str
    sums: Sequence[str] = ()
    minima: Sequence[str] = ()
    maxima: Sequence[str] = ()
    means: Sequence[str] = ()

    def __call__(self, partial_aggregates: DataFrame) -> DataFrame:
        return partial_aggregates.groupBy(*self.keys).agg(
            *[F.sum(name).alias(name) for name in (self.count, *self.sums)],
            *[F.min(name).alias(name) for name in self.minima],
            *[F.max(name).alias(name) for name in self.maxima],
            *[
                (F.sum(col(name) * col(self.count)) / F.sum(self.count)).alias(name)
                for name in self.means
            ],
        )
