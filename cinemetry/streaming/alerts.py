"""Low-voltage alerts with hysteresis: the close threshold is above the open threshold to prevent flapping."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, lit, struct, when

from cinemetry.functions.numbers import is_finite
from cinemetry.operators.joins import lookup_join, restrict_scan
from cinemetry.operators.ranking import keep_last
from cinemetry.operators.sequences import Sequences, max_before
from cinemetry.plans.telemetry.readings import ARRIVAL_ORDER
from cinemetry.sources.datasets import load_stream
from cinemetry.sources.scratch import (
    MaterializedRows,
    materialize,
    new_scratch_path,
    stash,
)
from cinemetry.sources.tables import (
    REVISION,
    DailyTableSpec,
    KeyedTableSpec,
    KeyedTable,
    StoredTable,
    format_day_partition,
)
from cinemetry.streaming.runner import run_stream

ALERT_OPEN_THRESHOLD = 4.5
ALERT_CLOSE_THRESHOLD = 4.6

ALERTS = KeyedTableSpec(
    "alerts", partial(keep_last, keys=["opened_by"], order=[REVISION])
)
VOLTAGES = DailyTableSpec("voltages", "received_at")
# Per-device state: ``last_arrival`` and the ``open_alert`` at that point.
VOLTAGE_STATE = KeyedTableSpec(
    "voltage_watch", partial(keep_last, keys=["device_id"], order=[REVISION])
)


def run_voltage_alerts(
    readings: DataFrame, output: str, every: str | None = None
) -> StoredTable:
    """Maintain the ``alerts`` table, with one row per low-voltage period of a device.

    In-order readings are processed incrementally from the device's state in ``voltage_watch``, without
    scanning history. A late reading can open, split or close a past alert, so that device's alerts
    are recomputed from the ``voltages`` table, reading only partitions from the first affected day onward.
    """
    spark = readings.sparkSession
    voltages_table, alerts_table, state_table = (
        spec.open(spark, output) for spec in (VOLTAGES, ALERTS, VOLTAGE_STATE)
    )

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        new_df = voltages_table.append(
            batch_df.sortWithinPartitions(
                format_day_partition(col("received_at")), "device_id"
            ),
            tag,
        )
        if state_table.exists():
            devices = _materialize_updated_devices(new_df, state_table)
            arrivals_df = devices.rows
            changes_df = _update_alerts_incrementally(new_df, devices)
            if devices.observed["late"]:
                changes_df = changes_df.unionByName(
                    _recompute_alerts_for_late_data(
                        alerts_table, voltages_table, devices.rows.where("is_late")
                    )
                )
        else:
            history_df = voltages_table.read()
            arrivals_df = _get_arrival_bounds(history_df)
            changes_df = find_alerts(history_df)
        stored_df = alerts_table.revise(
            changes_df, is_withdrawn=col("reading_count") == 0, tag=tag
        )
        open_alerts_df = stored_df.where("closed_at IS NULL").select(
            "device_id", _open_alert_as_reading().alias("open_alert")
        )
        state_df = arrivals_df.select("device_id", "last_arrival").join(
            open_alerts_df, "device_id", "left"
        )
        state_table.revise(state_df, is_withdrawn=lit(False), tag=tag)

    valid_df = readings.where(is_finite(col("voltage"))).select(
        "device_id", *ARRIVAL_ORDER, "voltage"
    )
    run_stream(valid_df, output, "alerts", process_batch, every)
    return alerts_table


def find_alerts(voltages_df: DataFrame, readings: Column | int = 1) -> DataFrame:
    """Detect alerts in finite voltage readings, assuming no alert is open before each device's first row.

    An alert is open at a row if the last preceding voltage outside the hysteresis band was low. An alert's rows,
    including the closing one, share the same preceding recovery. ``readings`` is the reading count per row.
    """
    voltage = col("voltage")
    arrival = struct(*ARRIVAL_ORDER)
    is_low = voltage < ALERT_OPEN_THRESHOLD
    is_recovery = voltage >= ALERT_CLOSE_THRESHOLD
    return (
        Sequences.of(voltages_df, ["device_id"], ARRIVAL_ORDER)
        .with_columns(
            last_low=max_before(when(is_low, arrival)),
            last_recovery=max_before(when(is_recovery, arrival)),
        )
        .rows.where(is_low | (col("last_low") == greatest("last_low", "last_recovery")))
        .groupBy("device_id", "last_recovery")
        .agg(
            F.min(arrival).alias("opening"),
            F.max(when(is_recovery, col("received_at"))).alias("closed_at"),
            F.sum(when(~is_recovery, readings)).alias("reading_count"),
            F.min(voltage).alias("min_voltage"),
        )
        .select(
            col("opening.reading_id").alias("opened_by"),
            "device_id",
            col("opening.received_at").alias("opened_at"),
            "closed_at",
            "reading_count",
            "min_voltage",
        )
    )


def stream_low_voltage_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per alert, from when a device's voltage drops below 4.5 until it recovers to at least 4.6."""
    return run_voltage_alerts(
        load_stream(spark, data_dir, "sensor_readings"),
        new_scratch_path(spark, "alerts"),
    ).read()


def _get_arrival_bounds(voltages_df: DataFrame) -> DataFrame:
    arrival = struct(*ARRIVAL_ORDER)
    return voltages_df.groupBy("device_id").agg(
        F.min(arrival).alias("first_new"), F.max(arrival).alias("last_arrival")
    )


def _materialize_updated_devices(
    new_df: DataFrame, state_table: KeyedTable
) -> MaterializedRows:
    """Materialize the devices in ``new_df``, each with its open alert and an ``is_late`` flag for late readings."""
    arrivals_df = _get_arrival_bounds(new_df)
    state_df = state_table.read(
        narrow=lambda df: lookup_join(
            df, arrivals_df.select("device_id"), ["device_id"], "semi"
        )
    )
    devices_df = arrivals_df.join(
        state_df.withColumnRenamed("last_arrival", "last_known"), "device_id", "left"
    ).withColumns(
        {
            "is_late": (col("first_new") <= col("last_known")).eqNullSafe(True),
            "last_arrival": greatest("last_arrival", "last_known"),
        }
    )
    return stash(devices_df, late=count_if("is_late"))


def _open_alert_as_reading() -> Column:
    """Encode an open alert as a synthetic low reading that summarizes its readings so far."""
    fields = {
        "received_at": "opened_at",
        "reading_id": "opened_by",
        "voltage": "min_voltage",
        "n": "reading_count",
    }
    return struct(*[col(source).alias(name) for name, source in fields.items()])


def _update_alerts_incrementally(
    new_df: DataFrame, devices: MaterializedRows
) -> DataFrame:
    """Return the extended, closed and newly opened alerts for devices with no late readings in ``new_df``."""
    if devices.observed["late"]:
        new_df = lookup_join(
            new_df,
            devices.rows.where("is_late").select("device_id"),
            ["device_id"],
            "anti",
        )
    open_alerts_df = devices.rows.where(
        ~col("is_late") & col("open_alert").isNotNull()
    ).select("device_id", "open_alert.*")
    return find_alerts(
        new_df.withColumn("n", lit(1)).unionByName(open_alerts_df), col("n")
    )


def _recompute_alerts_for_late_data(
    alerts_table: KeyedTable, voltages_table: StoredTable, late_devices_df: DataFrame
) -> DataFrame:
    """Recompute the affected alerts for devices with late data. Their new readings must already be stored.

    Alerts that closed before a device's earliest new reading are unaffected. The rest are recomputed from
    that reading, or from the start of the alert that was open at the time. An alert that no longer
    exists is returned with a ``reading_count`` of 0.
    """
    earliest_df = late_devices_df.select("device_id", col("first_new").alias("start"))
    device_alerts_df = alerts_table.read(
        narrow=lambda df: lookup_join(df, earliest_df, ["device_id"], "semi")
    )
    is_affected = col("closed_at").isNull() | (
        col("closed_at") >= col("start.received_at")
    )
    affected_df = materialize(
        lookup_join(device_alerts_df, earliest_df, ["device_id"])
        .where(is_affected)
        .drop("start")
    )
    alert_start = struct(
        col("opened_at").alias("received_at"), col("opened_by").alias("reading_id")
    )
    replay_starts = stash(
        earliest_df.union(affected_df.select("device_id", alert_start))
        .groupBy("device_id")
        .agg(F.min("start").alias("start")),
        first_day=F.min(format_day_partition(col("start.received_at"))),
    )
    history_df = voltages_table.read(
        [
            day
            for day in voltages_table.days()
            if day >= replay_starts.observed["first_day"]
        ]
    )
    device_voltages_df = lookup_join(
        restrict_scan(history_df, replay_starts.rows, "device_id"),
        replay_starts.rows,
        ["device_id"],
    )
    replay_df = materialize(
        device_voltages_df.where(struct(*ARRIVAL_ORDER) >= col("start")).drop("start")
    )
    tombstones_df = affected_df.withColumn("reading_count", lit(0))
    return keep_last(
        find_alerts(replay_df).unionByName(tombstones_df),
        ["opened_by"],
        ["reading_count"],
    )
