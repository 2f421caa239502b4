"""Streaming query runner with exactly-once writes to stored tables."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame

from cinemetry.sources.scratch import passing_scratch

logger = logging.getLogger("cinemetry.streaming")


def run_stream(
    df: DataFrame,
    output: str,
    name: str,
    write_batch: Callable[[DataFrame, str], object],
    every: str | None = None,
) -> None:
    """Call ``write_batch(batch_df, tag)`` for each micro-batch, checkpointing to ``{output}/checkpoints/{name}``.

    After a failure, Spark replays the last batch with the same rows and the same tag. The tag acts as an
    idempotency key: tables that already committed the batch skip it, and the others write it.
    """

    def write_tagged_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with passing_scratch():
            write_batch(batch_df, f"{query_id}-{batch_id}")
        logger.info("%s: stored micro-batch %d", name, batch_id)

    writer = df.writeStream.option(
        "checkpointLocation", f"{output}/checkpoints/{name}"
    ).foreachBatch(write_tagged_batch)
    query = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    ).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
