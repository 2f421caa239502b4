"""Device state history, point-in-time lookups and log retention."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from cinemetry.functions.clock import interval
from cinemetry.operators.joins import lookup_join
from cinemetry.operators.sequences import Sequences, lead_value, previous, sum_before
from cinemetry.plans.telemetry.messages import ARRIVAL_ORDER
from cinemetry.sources.scratch import stash

RETENTION = timedelta(hours=24)


def build_state_history(log: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per change of a device's payload, versioned from 1.

    ``valid_to`` is null for the current version. ``log`` is read more than once and should be materialized.
    """
    payload = col("payload")
    changes = stash(
        Sequences.of(
            log.select("device_id", "payload", *ARRIVAL_ORDER),
            ["device_id"],
            ARRIVAL_ORDER,
        )
        .with_columns(previous_payload=previous(payload))
        .rows.where(~payload.eqNullSafe(col("previous_payload")))
        .drop("previous_payload")
    )
    versions = Sequences.of(
        changes.rows, ["device_id"], ARRIVAL_ORDER, row_count=changes.row_count
    ).with_columns(
        earlier_versions=sum_before(lit(1)), valid_to=lead_value(col("received_at"))
    )
    return versions.rows.select(
        "device_id",
        (col("earlier_versions") + 1).alias("version_no"),
        "message_id",
        col("received_at").alias("valid_from"),
        "valid_to",
        "payload",
    )


def state_at(versions: DataFrame, as_of: Column) -> DataFrame:
    """Return the version valid at ``as_of`` for each device that had reported by then."""
    still_valid = col("valid_to").isNull() | (col("valid_to") > as_of)
    return versions.where((col("valid_from") <= as_of) & still_valid)


def is_recent(log: DataFrame, retention: timedelta = RETENTION) -> Column:
    """Return whether a record arrived within ``retention`` of the latest record in ``log``."""
    return (
        col("received_at")
        >= log.agg(F.max("received_at") - interval(retention)).scalar()
    )


def apply_retention(
    records: DataFrame, latest_messages: DataFrame, cutoff: Column
) -> DataFrame:
    """Keep ``records`` received at or after ``cutoff``, plus older ones among the devices' ``latest_messages``."""
    is_expired = col("received_at") < cutoff
    retained_latest = lookup_join(
        records.where(is_expired),
        latest_messages.where(is_expired),
        latest_messages.columns,
        "semi",
    )
    return records.where(~is_expired).unionByName(retained_latest)
