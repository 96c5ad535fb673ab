"""Helpers for `foreachBatch` sinks with exactly-once semantics."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from chartmill.session import bind_to_session, clone_session
from chartmill.sources.tables import Table

STREAM_TAG_PREFIX = "stream-"

_SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"
_MAX_STATE_PARTITIONS = 64

BatchWriter = Callable[[DataFrame, str], None]


class LiveReport(NamedTuple):
    """A running streaming query and its output table."""

    query: StreamingQuery
    published: Table


def limit_state_partitions(stream: DataFrame) -> DataFrame:
    """Bind the stream to a cloned session with a capped number of shuffle partitions.

    A query fixes its shuffle partition count when it first starts, and checkpoints every partition's state in
    each micro-batch. A count tuned for a cluster's batch jobs is far too high for an aggregated report.
    """
    spark = clone_session(stream.sparkSession)
    shuffle_partitions = int(spark.conf.get(_SHUFFLE_PARTITIONS_CONF))
    spark.conf.set(
        _SHUFFLE_PARTITIONS_CONF,
        min(
            shuffle_partitions,
            spark.sparkContext.defaultParallelism,
            _MAX_STATE_PARTITIONS,
        ),
    )
    return bind_to_session(stream, spark)


def start_foreach_batch(
    stream: DataFrame,
    write_batch: BatchWriter,
    checkpoint: str,
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call `write_batch(batch_df, tag)` for each micro-batch, triggered every `interval` or else with `availableNow`.

    A batch replayed after a crash gets the same tag, and table writes are idempotent per tag. The tag includes
    the checkpoint's query id, so a new checkpoint gets distinct tags even though its batch ids restart at 0.
    """

    def write_tagged_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        if query_id is None:
            raise RuntimeError(
                "cannot tell which streaming query this batch belongs to"
            )
        write_batch(batch_df, f"{STREAM_TAG_PREFIX}{query_id}-{batch_id}")

    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint
    )
    triggered_writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    return triggered_writer.foreachBatch(write_tagged_batch).start()
