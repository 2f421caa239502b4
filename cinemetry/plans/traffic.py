"""Request analytics for the visit counter service. Rows with the same ``request_id`` are duplicates."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    explode,
    hll_union_agg,
    lit,
    map_from_arrays,
    when,
)

from cinemetry.functions.clock import hour_start, interval, period_start
from cinemetry.functions.sketches import estimate_distinct_count, distinct_count_sketch
from cinemetry.operators.sequences import Sequences, previous, sum_before
from cinemetry.operators.sessions import Sessions
from cinemetry.sources.datasets import load
from cinemetry.sources.scratch import stash

# Endpoints that increment a counter, mapped to counter names, and the endpoint that only generates CPU load.
VISITS_ENDPOINT = "/api/visits"
COUNTERS = {VISITS_ENDPOINT: "visits", "/api/count": "visit_count"}
LOAD_TEST_ENDPOINT = "/api/compute"

UNKNOWN_REPLICA = "unknown"

# The autoscaler's upper limit.
MAX_REPLICAS = 4


def is_successful() -> Column:
    """Return whether the request completed without an error."""
    return col("error_text").isNull()


def filter_counter_requests(requests: DataFrame) -> DataFrame:
    """Filter to counter requests, including failures and duplicates, and add ``counter_name``."""
    counter_names = map_from_arrays(lit(list(COUNTERS)), lit(list(COUNTERS.values())))
    return requests.where(col("endpoint").isin(*COUNTERS)).withColumn(
        "counter_name", counter_names[col("endpoint")]
    )


def compute_counter_values(requests: DataFrame) -> DataFrame:
    """Compute the ``counter_value`` returned to each counter request: the running count of successful requests.

    A failed request does not increment the counter. It gets 0 on the visits endpoint and null on the other.
    """
    counter_value = when(col("hit") == 1, col("earlier_hits") + 1).when(
        col("counter_name") == COUNTERS[VISITS_ENDPOINT], 0
    )
    with_prior_hits = (
        _sequence_counter_requests(requests)
        .with_columns(earlier_hits=sum_before(col("hit")))
        .rows
    )
    return with_prior_hits.select(
        "request_id", "counter_name", counter_value.alias("counter_value")
    )


def detect_outages(requests: DataFrame, min_failures: int = 3) -> DataFrame:
    """Find runs of at least ``min_failures`` consecutive failed requests to a counter."""
    runs = _sequence_counter_requests(requests).runs("hit", min_failures)
    return runs.where(col("hit") == 0).select(
        "counter_name",
        col("first.request_id").alias("first_request_id"),
        col("first.requested_at").alias("started_at"),
        col("last.requested_at").alias("ended_at"),
        col("length").alias("lost_hits"),
    )


def detect_bursts(
    requests: DataFrame,
    max_gap: timedelta = timedelta(minutes=2),
    min_requests: int = 20,
) -> DataFrame:
    """Find each client's sessions of at least ``min_requests`` load-test requests at most ``max_gap`` apart."""
    load_tests = requests.where(col("endpoint") == LOAD_TEST_ENDPOINT).select(
        "request_id", "client_addr", "requested_at"
    )
    sessions = Sessions(["client_addr"], max_gap, "request_count").find(
        load_tests.distinct(), "requested_at"
    )
    return sessions.where(col("request_count") >= min_requests)


def summarize_replica_load(requests: DataFrame) -> DataFrame:
    """Compute request count, error count, peak requests per minute and load share per hour and replica."""
    per_minute = (
        requests.select(
            "request_id",
            period_start(col("requested_at"), 1).alias("minute"),
            coalesce("served_by", lit(UNKNOWN_REPLICA)).alias("served_by"),
            (~is_successful()).alias("failed"),
        )
        .distinct()
        .groupBy("minute", "served_by")
        .agg(count("*").alias("requests"), count_if("failed").alias("errors"))
    )
    hourly_total = F.sum("request_count").over(Window.partitionBy("hour_start"))
    return (
        per_minute.groupBy(hour_start(col("minute")).alias("hour_start"), "served_by")
        .agg(
            F.sum("requests").alias("request_count"),
            F.sum("errors").alias("error_count"),
            F.max("requests").alias("peak_per_minute"),
        )
        .withColumn("load_share", col("request_count") / hourly_total)
    )


def build_scaling_timeline(requests: DataFrame, active_minutes: int = 5) -> DataFrame:
    """Per minute with traffic, count requests, replicas active in the last ``active_minutes`` and the replica change."""
    is_load_test = col("endpoint") == LOAD_TEST_ENDPOINT
    is_current_minute = col("minutes_later") == 0
    per_minute = stash(
        requests.select(
            "request_id",
            "requested_at",
            "served_by",
            is_load_test.alias("is_load_test"),
        )
        .distinct()
        .groupBy(period_start(col("requested_at"), 1).alias("minute"), "served_by")
        .agg(count("*").alias("requests"), count_if("is_load_test").alias("load_tests"))
        .withColumn("minutes_later", explode(lit(list(range(active_minutes)))))
        .groupBy(
            (
                col("minute") + interval(timedelta(minutes=1)) * col("minutes_later")
            ).alias("minute_start")
        )
        .agg(
            F.sum(when(is_current_minute, col("requests"))).alias("request_count"),
            F.sum(when(is_current_minute, col("load_tests"))).alias("load_test_count"),
            count_distinct("served_by").alias("active_replicas"),
        )
        .where(col("request_count") > 0)
        .withColumn("timeline", lit(0))
    )
    active_replicas = col("active_replicas")
    ordered = Sequences.of(
        per_minute.rows, ["timeline"], ["minute_start"], row_count=per_minute.row_count
    )
    scaling_columns = {
        "replica_change": active_replicas - col("before"),
        "at_maximum": active_replicas >= MAX_REPLICAS,
    }
    return (
        ordered.with_columns(before=previous(active_replicas))
        .rows.withColumns(scaling_columns)
        .drop("timeline", "before")
    )


def estimate_unique_visitors(requests: DataFrame) -> DataFrame:
    """Estimate daily and trailing seven-day distinct clients for each day with a successful visit."""
    daily_sketches = (
        requests.where(
            (col("endpoint") == VISITS_ENDPOINT)
            & is_successful()
            & col("client_addr").isNotNull()
        )
        .groupBy(col("requested_at").cast("date").alias("day"))
        .agg(distinct_count_sketch(col("client_addr")).alias("clients"))
    )
    is_last_day = col("day") == col("visit_date")
    return (
        daily_sketches.withColumn("days_later", explode(lit(list(range(7)))))
        .withColumn("visit_date", date_add("day", "days_later"))
        .groupBy("visit_date")
        .agg(
            F.max(when(is_last_day, col("clients"))).alias("of_day"),
            hll_union_agg("clients").alias("of_week"),
        )
        .where(col("of_day").isNotNull())
        .select(
            "visit_date",
            estimate_distinct_count(col("of_day")).alias("day_visitors"),
            estimate_distinct_count(col("of_week")).alias("week_visitors"),
        )
    )


def visit_running_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the counter value returned to each request."""
    return compute_counter_values(load(spark, data_dir, "api_requests"))


def counter_store_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find counter store outages of three or more consecutive failures, with the number of lost hits."""
    return detect_outages(load(spark, data_dir, "api_requests"))


def load_test_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each client's bursts of 20 or more load-test requests, to distinguish them from real demand."""
    return detect_bursts(load(spark, data_dir, "api_requests"))


def replica_load_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize hourly requests, failures and peak load for each replica."""
    return summarize_replica_load(load(spark, data_dir, "api_requests"))


def autoscaling_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scale-out and scale-in timeline, alongside the load-test traffic meant to trigger scaling."""
    return build_scaling_timeline(load(spark, data_dir, "api_requests"))


def approx_weekly_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct clients of the visit counter per day and trailing week."""
    return estimate_unique_visitors(load(spark, data_dir, "api_requests"))


def _sequence_counter_requests(requests: DataFrame) -> Sequences:
    """Deduplicate and order each counter's requests; ``hit`` is 1 for a success and 0 for a failure."""
    order_by = ["requested_at", "request_id"]
    counter_requests = filter_counter_requests(requests).select(
        "counter_name", *order_by, is_successful().cast("bigint").alias("hit")
    )
    return Sequences.without_copies(
        counter_requests, ["counter_name"], order_by, same=order_by
    )
