"""Visit counters aggregated from the request stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cinemetry.operators.totals import Totals
from cinemetry.plans.traffic import filter_counter_requests, is_successful
from cinemetry.sources.datasets import load_stream
from cinemetry.sources.scratch import new_scratch_path
from cinemetry.sources.tables import DailyTableSpec, KeyedTableSpec, StoredTable
from cinemetry.streaming.ledger import DeduplicatedTable
from cinemetry.streaming.runner import run_stream

COUNTERS = KeyedTableSpec("counters", Totals(["counter_name"], "hits"))
COUNTED_REQUESTS = DailyTableSpec("counted_requests", "requested_at")


def run_visit_counters(
    requests: DataFrame, output: str, every: str | None = None
) -> StoredTable:
    """Maintain the ``counters`` table, counting each successful request once even if it is redelivered."""
    spark = requests.sparkSession
    dedup_table = DeduplicatedTable(spark, output, COUNTED_REQUESTS)
    counters_table = COUNTERS.open(spark, output)

    def write_batch(batch_df: DataFrame, tag: str) -> None:
        counters_table.append(
            dedup_table.admit(batch_df, tag).withColumn("hits", lit(1)), tag
        )

    hits_df = (
        filter_counter_requests(requests)
        .where(is_successful())
        .select("request_id", "requested_at", "counter_name")
    )
    run_stream(hits_df, output, "counters", write_batch, every)
    return counters_table


def visit_counter_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all requests and return the final value of each visit counter."""
    return run_visit_counters(
        load_stream(spark, data_dir, "api_requests"),
        new_scratch_path(spark, "counters"),
    ).read()
