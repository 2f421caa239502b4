"""Fleet-wide reports on device activity, reading distributions and peer comparisons."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    create_map,
    explode,
    get,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    posexplode,
    stddev_pop,
    struct,
    when,
)

from cinemetry.functions.clock import (
    MICROS_PER_SECOND,
    day_start,
    hour_start,
    micros_between,
)
from cinemetry.functions.numbers import finite_or_null, is_positive
from cinemetry.functions.sketches import estimate_distinct_count, distinct_count_sketch
from cinemetry.operators.clustering import find_centres, nearest_centre
from cinemetry.operators.distributions import medians
from cinemetry.operators.joins import lookup_join
from cinemetry.plans.telemetry.readings import NORMAL_RANGES, is_normal
from cinemetry.plans.telemetry.series import aggregate_hourly_temperatures
from cinemetry.sources.datasets import load
from cinemetry.sources.scratch import materialize, stash

QUANTILE_PERCENTS = (1, 25, 50, 75, 99)

# The reporting interval a device uses when none is configured, in seconds.
_DEFAULT_INTERVAL = 1.0

# Means are rounded to this many places to remove floating-point noise caused by summation order.
_DECIMAL_PLACES = 9


def classify_device_status(
    devices: DataFrame, readings: DataFrame, max_missed_intervals: int = 3
) -> DataFrame:
    """Classify each device as "unregistered", "never_seen", "silent" or "active", as of the latest reading."""
    aggregates = [
        count("*").alias("reading_count"),
        F.max("received_at").alias("last_seen_at"),
    ]
    activity = stash(
        readings.groupBy("device_id").agg(*aggregates),
        now=F.max("last_seen_at").cast("string"),
    )
    now = lit(activity.observed["now"]).cast("timestamp_ntz")
    interval = when(is_positive(col("interval_s")), col("interval_s")).otherwise(
        _DEFAULT_INTERVAL
    )
    idle_seconds = micros_between(col("last_seen_at"), now) / MICROS_PER_SECOND
    status = (
        when(col("interval").isNull(), "unregistered")
        .when(col("last_seen_at").isNull(), "never_seen")
        .when(idle_seconds > max_missed_intervals * col("interval"), "silent")
        .otherwise("active")
    )
    return (
        devices.select("device_id", "site", interval.alias("interval"))
        .join(activity.rows, "device_id", "full")
        .select(
            "device_id", "site", "reading_count", "last_seen_at", status.alias("status")
        )
        .fillna({"reading_count": 0})
    )


def compare_to_site_peers(
    devices: DataFrame, readings: DataFrame, min_devices: int = 3
) -> DataFrame:
    """Compare each device's mean temperature with its site's, over the hours in which both are known.

    A site's hourly baseline is the median of its devices' means, so it is robust to a single faulty sensor.
    """
    sites = devices.where(col("site").isNotNull()).select("device_id", "site")
    means = materialize(
        aggregate_hourly_temperatures(readings).join(sites, "device_id")
    )
    site_medians = medians(means, ["site", "hour_start"], "temperature").where(
        col("value_count") >= min_devices
    )
    return (
        lookup_join(means, site_medians, ["site", "hour_start"])
        .groupBy("device_id", "site")
        .agg(
            count("*").alias("hour_count"),
            avg("temperature").alias("own_temperature"),
            avg("median").alias("site_temperature"),
        )
    )


def estimate_active_devices(readings: DataFrame) -> DataFrame:
    """Return the reading count and approximate distinct device count per arrival hour and day."""
    hour = col("hour")
    periods = create_map(lit("hour"), hour, lit("day"), day_start(hour))
    return (
        readings.groupBy(hour_start(col("received_at")).alias("hour"))
        .agg(
            count("*").alias("readings"),
            distinct_count_sketch(col("device_id")).alias("devices"),
        )
        .select(explode(periods).alias("grain", "period_start"), "readings", "devices")
        .groupBy("grain", "period_start")
        .agg(
            F.sum("readings").alias("reading_count"),
            estimate_distinct_count(hll_union_agg("devices")).alias("device_estimate"),
        )
    )


def estimate_daily_quantiles(readings: DataFrame, accuracy: int = 5000) -> DataFrame:
    """Estimate percentiles per arrival day and measure, with a relative rank error of at most ``1 / accuracy``."""
    probabilities = [percent / 100 for percent in QUANTILE_PERCENTS]
    summaries = [
        struct(
            lit(measure).alias("measure"),
            count(finite_or_null(col(measure))).alias("value_count"),
            percentile_approx(
                finite_or_null(col(measure)), probabilities, accuracy
            ).alias("estimates"),
        )
        for measure in NORMAL_RANGES
    ]
    percent = get(lit(list(QUANTILE_PERCENTS)), "index").alias("pct")
    return (
        readings.groupBy(col("received_at").cast("date").alias("received_on"))
        .agg(array(*summaries).alias("summaries"))
        .select("received_on", inline("summaries"))
        .select("*", posexplode("estimates").alias("index", "estimate"))
        .select("received_on", "measure", percent, "value_count", "estimate")
    )


def cluster_devices_by_climate(readings: DataFrame, k: int = 4) -> DataFrame:
    """Group devices into ``k`` clusters by mean temperature and humidity, numbered coldest first."""
    measures = ("mean_temperature", "mean_humidity")
    rounded = {name: F.round(name, _DECIMAL_PLACES) for name in measures}
    means = stash(
        readings.where(is_normal("temperature") & is_normal("humidity"))
        .groupBy("device_id")
        .agg(
            avg("temperature").alias("mean_temperature"),
            avg("humidity").alias("mean_humidity"),
        ),
        **{name: avg(value) for name, value in rounded.items()},
        **{
            f"{name}_spread": F.round(stddev_pop(value), _DECIMAL_PLACES)
            for name, value in rounded.items()
        },
    )
    scaled = {
        f"scaled_{name}": (value - means.observed[name])
        / (means.observed[f"{name}_spread"] or 1.0)
        for name, value in rounded.items()
    }
    points = means.rows.withColumns(scaled)
    cluster = nearest_centre(list(scaled), find_centres(points, list(scaled), k))
    return points.select("device_id", *measures, cluster.alias("cluster_no"))


def fleet_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each device is active, silent, never seen or unregistered."""
    return classify_device_status(
        load(spark, data_dir, "devices"), load(spark, data_dir, "sensor_readings")
    )


def site_peer_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each device with its site peers to identify miscalibrated sensors."""
    return compare_to_site_peers(
        load(spark, data_dir, "devices"), load(spark, data_dir, "sensor_readings")
    )


def approx_active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct devices reporting in each hour and each day."""
    return estimate_active_devices(load(spark, data_dir, "sensor_readings"))


def approx_reading_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily quantiles of each measure across the fleet."""
    return estimate_daily_quantiles(load(spark, data_dir, "sensor_readings"))


def device_climate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group devices into four climate clusters by mean temperature and humidity."""
    return cluster_devices_by_climate(load(spark, data_dir, "sensor_readings"))
