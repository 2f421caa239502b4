"""Anomaly detection for sensor readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    covar_samp,
    inline,
    isnan,
    lit,
    min_by,
    nanvl,
    sqrt,
    stddev,
    struct,
    try_divide,
    var_pop,
    when,
)

from cinemetry.functions.numbers import finite_or_null, is_finite
from cinemetry.operators.clipping import sigma_clip
from cinemetry.operators.joins import lookup_join
from cinemetry.operators.sequences import sum_before
from cinemetry.plans.telemetry.readings import (
    MEASURED_ORDER,
    NORMAL_RANGES,
    sequence_by_event_time,
    is_normal,
)
from cinemetry.sources.datasets import load


def count_by_range_status(readings: DataFrame) -> DataFrame:
    """Count in-range, missing (null or NaN), below-range and above-range values per device and measure."""
    checks = []
    for measure, (low, high) in NORMAL_RANGES.items():
        value = nanvl(col(measure), lit(None))
        checks.append(
            struct(
                lit(measure).alias("measure"),
                count_if(value.between(low, high)).alias("ok_count"),
                count_if(value.isNull()).alias("missing_count"),
                count_if(value < low).alias("low_count"),
                count_if(value > high).alias("high_count"),
            )
        )
    return (
        readings.groupBy("device_id")
        .agg(array(*checks).alias("checks"))
        .select("device_id", inline("checks"))
    )


def detect_spikes(
    readings: DataFrame,
    window_size: int = 20,
    threshold: float = 5.000001,
    noise_variance: float = 0.05,
) -> DataFrame:
    """Return temperatures whose absolute rolling z-score exceeds ``threshold``.

    The z-score is based on the device's previous ``window_size`` values. ``noise_variance`` is added to
    their variance, so that a 0.1-degree change after a constant run is not flagged.
    """
    temperature = col("temperature")
    z_score = (temperature - col("recent_mean")) / sqrt(
        col("variance") + noise_variance
    )
    return (
        sequence_by_event_time(readings, "temperature")
        .where(is_finite(temperature))
        .with_trailing(
            window_size,
            seen=count("*"),
            recent_mean=avg(temperature),
            variance=var_pop(temperature),
        )
        .rows.where(
            (col("seen") == window_size)
            & (F.abs(z_score) > threshold)
            & ~isnan(z_score)
        )
        .select(
            "reading_id",
            "device_id",
            "measured_at",
            "temperature",
            "recent_mean",
            z_score.alias("z_score"),
        )
    )


def detect_out_of_range_runs(readings: DataFrame) -> DataFrame:
    """Return one row per run of a device's consecutive values on one ``side`` of a measure's normal range.

    Uses gaps and islands: the running count of earlier values not on that side is constant within a run
    and serves as its ID. All measures are processed in one pass, and missing values do not end a run.
    """
    run_ids, violations = {}, []
    for measure, (low, high) in NORMAL_RANGES.items():
        value = finite_or_null(col(measure))
        for side, is_out_of_range in (("low", value < low), ("high", value > high)):
            run_ids[f"{measure}_{side}"] = sum_before((~is_out_of_range).cast("int"))
            violation = struct(
                lit(measure).alias("measure"),
                lit(side).alias("side"),
                col(f"{measure}_{side}").alias("run"),
                value.alias("value"),
            )
            violations.append(when(is_out_of_range, violation))
    peak = when(col("side") == "low", F.min("value")).otherwise(F.max("value"))
    return (
        sequence_by_event_time(readings, *NORMAL_RANGES)
        .with_columns(**run_ids)
        .rows.select("device_id", *MEASURED_ORDER, inline(array(*violations)))
        .where(col("measure").isNotNull())
        .groupBy("device_id", "measure", "side", "run")
        .agg(
            min_by("reading_id", struct(*MEASURED_ORDER)).alias("first_reading_id"),
            F.min("measured_at").alias("started_at"),
            F.max("measured_at").alias("ended_at"),
            count("*").alias("reading_count"),
            peak.alias("peak_value"),
        )
        .select(
            "device_id",
            "measure",
            "first_reading_id",
            "side",
            "started_at",
            "ended_at",
            "reading_count",
            "peak_value",
        )
    )


def detect_flatlines(readings: DataFrame, min_readings: int = 10) -> DataFrame:
    """Return one row per run of at least ``min_readings`` identical temperatures from one device."""
    sequences = sequence_by_event_time(readings, "temperature").where(
        is_finite(col("temperature"))
    )
    return sequences.runs("temperature", min_readings).select(
        "device_id",
        col("first.reading_id").alias("first_reading_id"),
        "temperature",
        col("first.measured_at").alias("started_at"),
        col("last.measured_at").alias("ended_at"),
        col("length").alias("reading_count"),
    )


def compute_baselines(readings: DataFrame) -> DataFrame:
    """Compute each device's baseline temperature and standard deviation after three-sigma clipping."""
    finite = readings.where(is_finite(col("temperature")))
    return sigma_clip(finite, ["device_id"], "temperature").withColumnRenamed(
        "mean", "baseline"
    )


def detect_multivariate_outliers(
    readings: DataFrame, threshold: float = 25.0, min_readings: int = 30
) -> DataFrame:
    """Return readings that are outliers in their device's joint distribution of temperature and humidity.

    The score is the squared Mahalanobis distance from the device's in-range readings. Devices with too
    few of those, or whose measures are constant or nearly collinear, cannot be fitted and are skipped.
    """
    temperature = col("temperature")
    humidity = col("humidity")
    correlation = try_divide(
        covar_samp(temperature, humidity), stddev(temperature) * stddev(humidity)
    )
    device_stats = (
        readings.where(is_normal("temperature") & is_normal("humidity"))
        .groupBy("device_id")
        .agg(
            count("*").alias("fitted"),
            (
                (F.min(temperature) < F.max(temperature))
                & (F.min(humidity) < F.max(humidity))
            ).alias("varies"),
            avg(temperature).alias("temperature_mean"),
            stddev(temperature).alias("temperature_spread"),
            avg(humidity).alias("humidity_mean"),
            stddev(humidity).alias("humidity_spread"),
            correlation.alias("correlation"),
        )
        .where(
            (col("fitted") >= min_readings)
            & col("varies")
            & (F.abs("correlation") <= 0.999)
        )
    )
    x = (temperature - col("temperature_mean")) / col("temperature_spread")
    y = (humidity - col("humidity_mean")) / col("humidity_spread")
    residual = y - col("correlation") * x
    score = x * x + residual * residual / (1 - col("correlation") * col("correlation"))
    output_cols = ["reading_id", "device_id", "temperature", "humidity"]
    finite = readings.where(is_finite(temperature) & is_finite(humidity)).select(
        output_cols
    )
    return (
        lookup_join(finite, device_stats, ["device_id"])
        .where(score > threshold)
        .select(*output_cols, score.alias("outlier_score"))
    )


def reading_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each device's in-range, missing, below-range and above-range values."""
    return count_by_range_status(load(spark, data_dir, "sensor_readings"))


def temperature_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report temperature spikes relative to each device's previous twenty values."""
    return detect_spikes(load(spark, data_dir, "sensor_readings"))


def range_excursions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the periods in which a device's measure stayed outside its normal range."""
    return detect_out_of_range_runs(load(spark, data_dir, "sensor_readings"))


def stuck_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report runs of ten or more identical temperatures from one sensor."""
    return detect_flatlines(load(spark, data_dir, "sensor_readings"))


def clipped_device_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each device's baseline temperature and standard deviation, excluding outliers."""
    return compute_baselines(load(spark, data_dir, "sensor_readings"))


def reading_outlier_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report readings whose combination of temperature and humidity is anomalous for their device."""
    return detect_multivariate_outliers(load(spark, data_dir, "sensor_readings"))
