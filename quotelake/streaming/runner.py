"""Running a stream: drain what is available (or stay resident) and return.

``drain`` starts a query with ``trigger(availableNow=True)``: it processes every
input file present at start, in as many micro-batches as the source's rate
limits produce, commits each to the checkpoint and stops. A scheduled refresh
calls it again later; the checkpoint makes the next run start where this one
stopped. For a resident job pass ``processing_time`` instead.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


#: Seen positions grow with the log, so state lives on disk unless the session names a store.
STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def start(
    stream: DataFrame,
    checkpoint: str,
    foreach_batch: Callable[[DataFrame, int], None] | None = None,
    sink_path: str | None = None,
    output_mode: str = "append",
    processing_time: str | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    conf = stream.sparkSession.conf
    if conf.get(STATE_STORE_CONF, None) is None:
        conf.set(STATE_STORE_CONF, ROCKSDB)
    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    else:
        writer = writer.trigger(availableNow=True)
    if foreach_batch is not None:
        return writer.foreachBatch(foreach_batch).start()
    if sink_path is None:
        raise ValueError("give foreach_batch or sink_path")
    return writer.format("parquet").start(sink_path)


def finish(query: StreamingQuery) -> StreamingQuery:
    """Wait for the end of a query; a failure in a batch is raised here."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
    return query


def drain(stream: DataFrame, checkpoint: str, **kwargs) -> StreamingQuery:
    """Run until all available input is consumed."""
    return finish(start(stream, checkpoint, **kwargs))
