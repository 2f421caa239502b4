"""Helpers for creating Spark sessions and reading their configuration."""

import math
import re
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import SparkConf, inheritable_thread_target
from pyspark.sql import SparkSession

# Values from spark-submit or spark-defaults.conf override these defaults.
_DEFAULTS = {"spark.sql.session.timeZone": "UTC"}

_MIN_ROWS_PER_TASK = 50_000

_SIZE_PATTERN = re.compile(r"(-?\d+)([kmgtp]?)b?")


def start_session(app_name: str) -> SparkSession:
    """Start a Spark session for a job.

    The master, resources and object store access are configured by the deployment. Hadoop connectors read
    credentials from the environment, so this library never handles them.
    """
    spark = SparkSession.builder.appName(app_name).getOrCreate()
    submit_conf = SparkConf()
    for key, value in _DEFAULTS.items():
        if not submit_conf.contains(key):
            spark.conf.set(key, value)
    return spark


def create_iteration_session(spark: SparkSession, row_count: int) -> SparkSession:
    """Create a separate session tuned for an iterative algorithm over ``row_count`` rows.

    Adaptive query execution would replan the whole lineage after each step, even though the data size is
    already known. The new session uses a fixed shuffle partition count instead. ``spark`` is not modified.
    """
    iteration_session = spark.newSession()
    inherited_conf = dict(
        spark.conf.getAll.items() - iteration_session.conf.getAll.items()
    )
    overrides = {
        "spark.sql.adaptive.enabled": False,
        "spark.sql.shuffle.partitions": max(
            1,
            min(
                get_shuffle_partitions(spark), math.ceil(row_count / _MIN_ROWS_PER_TASK)
            ),
        ),
        # Let equivalent stages reuse their generated code.
        "spark.sql.codegen.useIdInClassName": False,
    }
    for key, value in (inherited_conf | overrides).items():
        iteration_session.conf.set(key, value)
    return iteration_session


def task_slots(spark: SparkSession) -> int:
    """Return the number of tasks the cluster can run concurrently."""
    return spark.sparkContext.defaultParallelism


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured shuffle partition count, or the number of task slots if that is larger."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return max(
        task_slots(spark),
        int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions")),
    )


def get_executor_count(spark: SparkSession) -> int:
    """Return the number of currently registered executors, which is 1 in local mode."""
    process_count = len(spark.sparkContext._jsc.sc().statusTracker().getExecutorInfos())
    return max(1, process_count - 1)


def get_conf_bytes(spark: SparkSession, key: str) -> int:
    """Parse a size setting such as "10MB" or "-1" into bytes."""
    amount, unit = _SIZE_PATTERN.fullmatch(spark.conf.get(key).strip().lower()).groups()
    return int(amount) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)


def run_concurrently[Result](
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently so that small stages don't leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
