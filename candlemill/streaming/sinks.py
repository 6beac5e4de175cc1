"""Streaming sinks that write to the store."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from candlemill.sources.store import Store

BatchHandler = Callable[[DataFrame, str], object]

_NO_DATA_BATCHES_CONF = "spark.sql.streaming.noDataMicroBatches.enabled"


def foreach_batch_writer(
    stream: DataFrame, store: Store, checkpoint_name: str, handler: BatchHandler
) -> DataStreamWriter:
    """Build a writer that passes each micro-batch's new or updated rows to ``handler``. The caller sets the trigger.

    The checkpoint is kept in the store under ``checkpoint_name``, so a restarted stream resumes where it stopped.
    Spark may then replay the last batch, which keeps its original label.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # Batch ids restart with a new checkpoint, so include the query id to keep labels unique.
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        handler(batch, f"{query_id}/{batch_id}")

    checkpoint_path = f"{store.path}/checkpoints/{checkpoint_name}"
    return (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(process_batch)
    )


def run_available_now(spark: SparkSession, writer: DataStreamWriter) -> None:
    """Run a streaming query until it has processed all currently available data."""
    # Rows are written as they change, so a final no-data micro-batch adds nothing. A query copies
    # the session config when it starts, so the setting can be restored right away.
    original_value = spark.conf.get(_NO_DATA_BATCHES_CONF)
    spark.conf.set(_NO_DATA_BATCHES_CONF, "false")
    try:
        query = writer.trigger(availableNow=True).start()
    finally:
        spark.conf.set(_NO_DATA_BATCHES_CONF, original_value)
    query.awaitTermination()
