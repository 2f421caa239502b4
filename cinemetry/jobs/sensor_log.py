"""Batch jobs on the gateway's message log: derived tables, dead-letter replay and retention.

Stop the gateway before running any job that modifies its tables.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, when

from cinemetry.functions.clock import interval
from cinemetry.operators.ranking import keep_last
from cinemetry.plans.telemetry.history import (
    RETENTION,
    is_recent,
    apply_retention,
    build_state_history,
)
from cinemetry.plans.telemetry.messages import (
    ARRIVAL_ORDER,
    accepted,
    latest_state,
    to_log_records,
    reencode_dead_letters,
    typed_readings,
)
from cinemetry.sources.datasets import load
from cinemetry.sources.scratch import materialize, new_scratch_path, stash
from cinemetry.sources.tables import StoredTable, format_day_partition
from cinemetry.streaming.gateway import GatewayTables


def run_reading_parser(log: DataFrame, output: str) -> DataFrame:
    """Parse the log's payloads into typed columns, then write and return the ``readings`` table."""
    return StoredTable(log.sparkSession, f"{output}/readings").replace(
        typed_readings(log)
    )


def run_state_history(log: DataFrame, output: str) -> DataFrame:
    """Write and return ``state_history``, which holds every version of each device's state with its payload."""
    return StoredTable(log.sparkSession, f"{output}/state_history").replace(
        build_state_history(log)
    )


def replay_dead_letters(tables: GatewayTables) -> DataFrame:
    """Replay messages quarantined only for encoding errors into the log and state tables.

    Returns the repaired log records. Messages are removed from quarantine last, so an interrupted replay
    loses no data. Rerunning it does not duplicate log records.
    """
    dead_letters = tables.quarantine.read()
    repaired = materialize(to_log_records(reencode_dead_letters(dead_letters)))
    repaired_ids = repaired.select("message_id")
    logged_ids = (
        tables.log.read().select("message_id").join(repaired_ids, "message_id", "semi")
    )
    tables.log.append(repaired.join(logged_ids, "message_id", "anti"))
    tables.state.append(latest_state(repaired))
    tables.quarantine.replace(dead_letters.join(repaired_ids, "message_id", "anti"))
    return repaired


def trim_log(tables: GatewayTables, retention: timedelta = RETENTION) -> DataFrame:
    """Trim the log to the records within ``retention`` plus each device's latest record, and return it.

    Only the cutoff day's partition and the latest records of inactive devices are rewritten. Earlier partitions
    are dropped without a rewrite, and later ones are unchanged. The latest records come from the log because
    the state table may lag behind it after a failure.
    """
    log, cutoff = tables.log, F.max("received_at") - interval(retention)
    latest = stash(
        keep_last(
            log.read().select("device_id", *ARRIVAL_ORDER), ["device_id"], ARRIVAL_ORDER
        ),
        cutoff=cutoff.cast("string"),
        day=format_day_partition(cutoff),
    )
    if latest.row_count:
        cutoff = lit(latest.observed["cutoff"]).cast("timestamp_ntz")
        log.trim(
            latest.observed["day"],
            lambda records: apply_retention(records, latest.rows, cutoff),
        )
    return log.read()


def parse_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the accepted messages that contain a measure into typed readings."""
    log = accepted(load(spark, data_dir, "sensor_messages", spread=True))
    return run_reading_parser(log, new_scratch_path(spark, "readings"))


def device_state_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's state changes with their validity intervals."""
    output = new_scratch_path(spark, "history")
    return run_state_history(
        _ingest_message_log(spark, data_dir, output).log.read(), output
    ).drop("payload")


def dead_letter_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejected messages recovered by re-encoding, flagging those that became a device's latest state."""
    tables = GatewayTables(spark, new_scratch_path(spark, "replay"))
    tables.take(load(spark, data_dir, "sensor_messages", spread=True))
    repaired = replay_dead_letters(tables).select("message_id", "device_id", "payload")
    latest = tables.state.read().select("message_id", lit(True).alias("is_latest"))
    return repaired.join(latest, "message_id", "left").fillna({"is_latest": False})


def log_retention_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply one-day retention to the log and label each retained record as "recent" or its device's "latest"."""
    log = trim_log(
        _ingest_message_log(spark, data_dir, new_scratch_path(spark, "retention"))
    )
    retention_reason = when(is_recent(log), "recent").otherwise("latest")
    return log.select(
        "message_id", "device_id", "received_at", retention_reason.alias("kept_as")
    )


def _ingest_message_log(
    spark: SparkSession, data_dir: str, output: str
) -> GatewayTables:
    tables = GatewayTables(spark, output)
    tables.log.append(accepted(load(spark, data_dir, "sensor_messages", spread=True)))
    return tables
