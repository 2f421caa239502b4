"""Job run reports: one JSON line per run, written to both the log and storage."""

import json
import logging
import time
import uuid
from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from cinemetry.sources.filesystem import Location

logger = logging.getLogger("cinemetry.reports")


def reports_folder(output: str, job: str) -> str:
    """Return the directory that holds a job's run reports."""
    return f"{output}/runs/{job}"


def publish_report(
    spark: SparkSession, output: str, job: str, **metrics: object
) -> None:
    """Log a run report and write it to the job's reports directory, which ``spark.read.json`` can read as a table."""
    now = datetime.now(UTC)
    line = json.dumps(
        {"job": job, "finished_at": now.isoformat(), **metrics},
        ensure_ascii=False,
        default=str,
    )
    file_name = f"{now:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}.json"
    (Location(spark, reports_folder(output, job)) / file_name).create_text(line + "\n")
    logger.info("%s", line)


def describe_table(df: DataFrame, preview_rows: int = 5) -> dict:
    """Return a table's field count, schema and first few rows for use in a report."""
    return {
        "field_count": len(df.columns),
        "schema": dict(df.dtypes),
        "preview": [row.asDict() for row in df.take(preview_rows)],
    }


def timed[Result](func: Callable[[], Result]) -> tuple[Result, float]:
    """Call ``func`` and return its result and the elapsed time in seconds."""
    start_time = time.perf_counter()
    result = func()
    return result, time.perf_counter() - start_time
