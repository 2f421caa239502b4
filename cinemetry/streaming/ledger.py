"""Deduplication across micro-batches, with no limit on how late a duplicate can arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, floor, struct

from cinemetry.functions.clock import epoch_seconds
from cinemetry.operators.joins import lookup_join, restrict_scan
from cinemetry.sources.scratch import stash
from cinemetry.sources.tables import DailyTableSpec, format_day_partition

_HOUR = "epoch_hour"
_ROW = "whole_row"


class DeduplicatedTable:
    """A stored table that deduplicates on all columns, using null-safe equality.

    Duplicates share the same value in the table's time column, so each batch reads only the matching day
    partitions. Their files are sorted by hour, which lets Parquet skip the other hours. Of the existing rows
    scanned, only those that also appear in the batch are shuffled.
    """

    def __init__(self, spark: SparkSession, output: str, table: DailyTableSpec):
        self._table = table.open(spark, output)
        self._time_column = table.day_of

    def admit(self, df: DataFrame, tag: str) -> DataFrame:
        """Append and return the rows not already in the table. Retrying with the same ``tag`` returns the same rows."""
        time_col = col(self._time_column)
        row_struct = struct(*df.columns).alias(_ROW)
        new_df = df.distinct().withColumn(_HOUR, floor(epoch_seconds(time_col) / 3600))
        if self._table.exists():
            staged = stash(new_df, days=collect_set(format_day_partition(time_col)))
            existing_df = restrict_scan(
                self._table.read(staged.observed["days"]), staged.rows, _HOUR
            )
            duplicates_df = lookup_join(
                existing_df.select(row_struct),
                staged.rows.select(row_struct),
                [_ROW],
                "semi",
            )
            new_df = (
                staged.rows.select("*", row_struct)
                .join(duplicates_df, _ROW, "anti")
                .drop(_ROW)
            )
        return self._table.append(
            new_df.sortWithinPartitions(format_day_partition(time_col), _HOUR), tag
        ).drop(_HOUR)

    def read(self) -> DataFrame:
        """Return all deduplicated rows."""
        return self._table.read().drop(_HOUR)
