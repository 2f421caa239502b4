"""Hourly and daily rollups of each device's measures, updated incrementally for late-arriving readings."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_set,
    count,
    inline,
    lit,
    struct,
)

from cinemetry.functions.clock import day_start, hour_start
from cinemetry.functions.numbers import finite_or_null
from cinemetry.operators.joins import lookup_join
from cinemetry.operators.ranking import keep_first, keep_last
from cinemetry.operators.totals import Totals
from cinemetry.plans.telemetry.readings import (
    ARRIVAL_ORDER,
    NORMAL_RANGES,
    READING_KEY,
    has_event_time,
)
from cinemetry.sources.datasets import load
from cinemetry.sources.scratch import materialize, new_scratch_path, stash
from cinemetry.sources.tables import (
    REVISION,
    KeyedTableSpec,
    KeyedTable,
    format_day_partition,
)

_PERIOD_KEY = ("device_id", "grain", "period_start", "measure")
_PERIOD_TOTALS = Totals(
    _PERIOD_KEY,
    "value_count",
    minima=["min_value"],
    maxima=["max_value"],
    means=["mean_value"],
)

ROLLUPS = KeyedTableSpec(
    "rollups",
    partial(keep_last, keys=_PERIOD_KEY, order=[REVISION]),
    day_of="period_start",
)
COUNTED_READINGS = KeyedTableSpec(
    "counted_readings",
    partial(keep_first, keys=READING_KEY, order=ARRIVAL_ORDER),
    day_of="measured_at",
)


def summarise_hours(readings: DataFrame) -> DataFrame:
    """Compute the count, minimum, maximum and mean of the finite values per device, measure and hour."""
    measure_stats = [
        struct(
            lit(measure).alias("measure"),
            count(value).alias("value_count"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            avg(value).alias("mean_value"),
        )
        for measure, value in (
            (name, finite_or_null(col(name))) for name in NORMAL_RANGES
        )
    ]
    return (
        readings.groupBy(
            "device_id", hour_start(col("measured_at")).alias("period_start")
        )
        .agg(array(*measure_stats).alias("figures"))
        .select(
            "device_id", lit("hour").alias("grain"), "period_start", inline("figures")
        )
    )


def summarise_days(hourly: DataFrame) -> DataFrame:
    """Aggregate hourly rollups into daily rollups. ``hourly`` must include all hourly rows for those days."""
    return _PERIOD_TOTALS(
        hourly.withColumns(
            {"grain": lit("day"), "period_start": day_start(col("period_start"))}
        )
    )


def load_rollups(readings: DataFrame, output: str) -> DataFrame:
    """Merge a batch of readings into the ``rollups`` table and return the table.

    ``counted_readings`` stores the first delivery of each reading. Hours affected by the batch are recomputed
    from that table, and their days from the hourly rollups; other day partitions are not read.
    Batches can therefore arrive out of order, overlap or be replayed.
    """
    spark = readings.sparkSession
    counted_readings = COUNTED_READINGS.open(spark, output)
    rollups = ROLLUPS.open(spark, output)
    is_empty = col("value_count") == 0

    batch = counted_readings.append(readings.where(has_event_time()))
    if rollups.exists():
        hourly, unchanged_hourly = _recompute_affected_hours(
            batch, counted_readings, rollups
        )
        daily = summarise_days(hourly.unionByName(unchanged_hourly))
    else:
        hourly = summarise_hours(counted_readings.read()).where(~is_empty)
        daily = summarise_days(hourly)
    rollups.revise(hourly.unionByName(daily), is_withdrawn=is_empty)
    return rollups.read()


def reading_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly and daily statistics per device and measure, counting redelivered readings once."""
    return load_rollups(
        load(spark, data_dir, "sensor_readings"), new_scratch_path(spark, "rollups")
    )


def _recompute_affected_hours(
    batch: DataFrame, counted_readings: KeyedTable, rollups: KeyedTable
) -> tuple[DataFrame, DataFrame]:
    """Return recomputed rollups for the hours in ``batch``, and stored rollups for the other hours of those days."""
    hour = hour_start(col("measured_at"))
    day = day_start(col("period_start"))
    affected = stash(
        batch.select("device_id", hour.alias("period_start")).distinct(),
        days=collect_set(format_day_partition(day)),
        first_hour=F.min("period_start").cast("string"),
    )
    days = affected.observed["days"]
    first_hour = lit(affected.observed["first_hour"]).cast("timestamp_ntz")

    def filter_to_affected_hours(readings: DataFrame) -> DataFrame:
        recent = readings.where(col("measured_at") >= first_hour).withColumn(
            "period_start", hour
        )
        return lookup_join(recent, affected.rows, affected.rows.columns, "semi")

    def filter_to_affected_days(stored_rollups: DataFrame) -> DataFrame:
        device_days = affected.rows.select("device_id", day.alias("day")).distinct()
        hourly = stored_rollups.where(col("grain") == "hour").withColumn("day", day)
        return lookup_join(hourly, device_days, device_days.columns, "semi")

    unchanged_hourly = rollups.read(days, filter_to_affected_days).join(
        affected.rows, affected.rows.columns, "anti"
    )
    return (
        materialize(
            summarise_hours(counted_readings.read(days, filter_to_affected_hours))
        ),
        unchanged_hourly,
    )
