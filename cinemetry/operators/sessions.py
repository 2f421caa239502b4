"""Sessionization: group each key's events into sessions separated by an inactivity gap.

Spark's ``session_window`` sorts all events of a key in one task. Here events are first pre-aggregated
into tumbling windows the size of the gap, since events in one such window always share a session.
The merge step then sees one row per key and time window, regardless of skew.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from cinemetry.functions.clock import interval
from cinemetry.operators.totals import Totals


@dataclass(frozen=True)
class Sessions:
    """Builds session rows with ``keys``, ``started_at``, ``ended_at`` and an event count column named by ``count``."""

    keys: Sequence[str]
    gap: timedelta
    count: str

    def find(self, events: DataFrame, time_col: str) -> DataFrame:
        """Sessionize ``events`` by ``time_col``. A session ends when the time to the next event exceeds the gap."""
        bucket = F.window(time_col, f"{self.gap.total_seconds()} seconds").start
        columns = {
            "_stretch": bucket,
            "started_at": col(time_col),
            "ended_at": col(time_col),
            self.count: lit(1),
        }
        return self.join(self._sum_stretches(events.withColumns(columns)))

    def join(self, sessions: DataFrame) -> DataFrame:
        """Merge each key's sessions that overlap or are at most the gap apart."""
        window = Window.partitionBy(*self.keys).orderBy("started_at")
        prev_max_end = F.max("ended_at").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        flagged_df = sessions.withColumn(
            "_after_gap", col("started_at") - prev_max_end > interval(self.gap)
        )
        merged_df = self._sum_stretches(
            flagged_df.withColumn("_stretch", count_if("_after_gap").over(window))
        )
        return merged_df.select(*self.keys, "started_at", "ended_at", self.count)

    def _sum_stretches(self, df: DataFrame) -> DataFrame:
        return Totals(
            [*self.keys, "_stretch"],
            self.count,
            minima=["started_at"],
            maxima=["ended_at"],
        )(df)
