"""Per-device time series resampling and forecasting."""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    cos,
    count,
    desc,
    explode,
    hour,
    lit,
    regr_slope,
    sequence,
    sin,
    tanh,
    when,
)

from cinemetry.functions.clock import (
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    epoch_micros,
    epoch_seconds,
    from_epoch_micros,
    hour_start,
    micros_between,
)
from cinemetry.functions.numbers import bucket, is_finite
from cinemetry.operators.regression import fit_linear
from cinemetry.operators.sequences import Sequences, lead_value
from cinemetry.plans.telemetry.readings import (
    ARRIVAL_ORDER,
    deduplicate_readings,
    is_normal,
    has_event_time,
)
from cinemetry.sources.datasets import load
from cinemetry.sources.scratch import materialize

_SECONDS_PER_WEEK = 7 * 24 * 3600


def aggregate_hourly_temperatures(readings: DataFrame) -> DataFrame:
    """Average the in-range ``temperature`` values per device and event-time hour."""
    return (
        readings.where(has_event_time() & is_normal("temperature"))
        .groupBy("device_id", hour_start(col("measured_at")).alias("hour_start"))
        .agg(avg("temperature").alias("temperature"))
    )


def resample(
    readings: DataFrame, step_minutes: int = 5, max_gap_minutes: int = 30
) -> DataFrame:
    """Resample each device's temperature to a regular grid, interpolating gaps of up to ``max_gap_minutes``.

    If several readings share a timestamp, the last to arrive is used.
    """
    step_micros = step_minutes * MICROS_PER_MINUTE
    ts = col("at")
    next_ts = col("next_at")
    grid_ts = col("grid")
    temperature = col("temperature")
    valid_readings = readings.where(has_event_time() & is_finite(temperature)).select(
        "device_id",
        epoch_micros(col("measured_at")).alias("at"),
        "temperature",
        *ARRIVAL_ORDER
    )
    arrival_desc = [desc(name) for name in ARRIVAL_ORDER]
    ordered = Sequences.without_copies(
        valid_readings, ["device_id"], ["at"], same=["at"], prefer=arrival_desc
    )
    segments = ordered.with_columns(
        next_at=lead_value(ts), next_value=lead_value(temperature)
    )

    grid_start = -bucket(-ts, step_micros)
    grid_end = when(
        next_ts - ts <= max_gap_minutes * MICROS_PER_MINUTE, next_ts - 1
    ).otherwise(ts)
    interpolated = temperature + (col("next_value") - temperature) * (
        (grid_ts - ts) / (next_ts - ts)
    )
    return (
        segments.rows.where(grid_start <= grid_end)
        .withColumn(
            "grid",
            explode(sequence(grid_start, grid_end, lit(step_micros).cast("bigint"))),
        )
        .select(
            "device_id",
            from_epoch_micros(grid_ts).alias("grid_at"),
            when(grid_ts == ts, temperature)
            .otherwise(interpolated)
            .alias("temperature"),
            (grid_ts != ts).alias("is_interpolated"),
        )
    )


def fit_voltage_trends(
    readings: DataFrame, min_readings: int = 10, min_hours: int = 6
) -> DataFrame:
    """Fit a least-squares line to each device's in-range voltages and evaluate it at the last reading and a week later.

    Uses the gateway's arrival time, because device clocks can be wrong.
    """
    seconds = epoch_seconds(col("received_at"))
    slope = regr_slope("voltage", seconds)
    voltage_now = avg("voltage") + slope * (F.max(seconds) - avg(seconds))
    return (
        deduplicate_readings(readings, "voltage")
        .where(is_normal("voltage"))
        .groupBy("device_id")
        .agg(
            count("*").alias("reading_count"),
            voltage_now.alias("voltage_now"),
            (voltage_now + slope * _SECONDS_PER_WEEK).alias("voltage_in_week"),
            micros_between(F.min("received_at"), F.max("received_at")).alias("span"),
        )
        .where(
            (col("reading_count") >= min_readings)
            & (col("span") >= min_hours * MICROS_PER_HOUR)
        )
        .drop("span")
    )


def forecast_next_hour(readings: DataFrame) -> DataFrame:
    """Forecast each device's hourly mean temperature on the last day, using a model trained on earlier days.

    A single fleet-wide linear model predicts the change from the previous hour. Its features are the time of
    day and the device's own changes lagged by one hour and one day. Each row has the ``previous`` hour's mean,
    the ``actual`` mean and the ``forecast``.
    """
    device_window = Window.partitionBy("device_id").orderBy(
        epoch_micros(col("hour_start"))
    )

    def lag_temperature(hours: int) -> Column:
        return F.max("temperature").over(
            device_window.rangeBetween(
                -hours * MICROS_PER_HOUR, -hours * MICROS_PER_HOUR
            )
        )

    def lag_change(hours: int) -> Column:
        # Dampen with tanh: a change of over one degree is an anomaly whose size does not predict the next change.
        return tanh(
            coalesce(lag_temperature(hours) - lag_temperature(hours + 1), lit(0.0))
        )

    angle = hour("hour_start") * (math.tau / 24)
    features = {
        "sine": sin(angle),
        "cosine": cos(angle),
        "last_change": lag_change(1),
        "yesterday": lag_change(24),
    }
    examples = materialize(
        aggregate_hourly_temperatures(readings)
        .withColumns({"previous": lag_temperature(1), **features})
        .dropna(subset=["previous"])
    )
    day = col("hour_start").cast("date")
    last_day = lit(readings.agg(F.max("received_at").cast("date")).first()[0])
    predicted_change = fit_linear(
        examples.where(day < last_day),
        list(features),
        col("temperature") - col("previous"),
    )
    return examples.where(day == last_day).select(
        "device_id",
        "hour_start",
        "previous",
        col("temperature").alias("actual"),
        (col("previous") + predicted_change).alias("forecast"),
    )


def reading_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each device's temperature to a five-minute grid, interpolating gaps of up to 30 minutes."""
    return resample(load(spark, data_dir, "sensor_readings"))


def voltage_drain_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each device's voltage now and in one week, for planning battery replacements."""
    return fit_voltage_trends(load(spark, data_dir, "sensor_readings"))


def temperature_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one-hour-ahead temperature forecasts for the last day, alongside the actual values."""
    return forecast_next_hour(load(spark, data_dir, "sensor_readings"))
