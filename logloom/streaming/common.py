"""Shared pieces of the streaming jobs: message sources, batch tags and query runners.

Every job is a ``foreachBatch`` over batch operators from ``logloom.plans``: the streaming query
tracks source positions in its checkpoint, and each micro-batch is written under a tag derived from
the checkpoint and the batch id. A replayed batch (after a failure between the write and the
checkpoint commit) finds its tag already committed and writes nothing, so sinks are idempotent.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

MESSAGE_SCHEMA = ("topic string, partition int, offset bigint, msg_key string, value string, "
                  "msg_ts timestamp")
DEFAULT_INTERVAL = "10 seconds"


def message_stream(spark: SparkSession, source: str, fmt: str = "parquet",
                   options: dict[str, str] | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """String messages with their positions: ``topic, partition, offset, msg_key, value, msg_ts``.

    ``fmt="kafka"`` reads a Kafka topic (``options`` holds ``kafka.bootstrap.servers``,
    ``subscribe`` and ``startingOffsets``, e.g. ``earliest``); it needs the Kafka connector on the
    classpath. Any other format reads files of that layout as they arrive in ``source``.
    """
    if fmt == "kafka":
        raw = spark.readStream.format("kafka").options(**(options or {})).load()
        return raw.selectExpr("topic", "partition", "offset", "CAST(key AS STRING) AS msg_key",
                              "CAST(value AS STRING) AS value", "timestamp AS msg_ts")
    reader = spark.readStream.schema(MESSAGE_SCHEMA).options(**(options or {}))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.format(fmt).load(source)


def batch_tag(checkpoint: str, batch_id: int) -> str:
    """A tag naming one micro-batch of one query (stable across restarts of that checkpoint)."""
    digest = hashlib.sha1(checkpoint.encode("utf-8")).hexdigest()[:16]
    return f"b{digest}-{batch_id:012d}"


def start(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
          interval: str | None = None) -> StreamingQuery:
    """Start ``handler`` as a ``foreachBatch`` sink.

    With an ``interval`` such as ``DEFAULT_INTERVAL``, the query takes in what arrives in micro-batches
    until it is stopped. Without, it consumes what is there and ends.
    """
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return writer.trigger(**trigger).start()


def finish(query: StreamingQuery) -> None:
    """Wait for a query that ends by itself; errors in a batch fail the call."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")
