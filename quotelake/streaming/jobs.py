"""The stream jobs: topic log -> history table, topic log -> latest table, and more.

Each job takes a stream of messages, its tables and a checkpoint, so the same
code runs from landed files and from a broker; ``quotelake.plans.loading`` wires
them to a tables folder. By default a job drains the available input and returns;
run it again (same checkpoint) to pick up what landed since.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotelake.operators.decode import history_rows, latest_rows
from quotelake.schemas import POSITION
from quotelake.sinks.tables import BatchTable
from quotelake.sources.topic_log import read_topic_log
from quotelake.streaming import runner
from quotelake.streaming.batches import HistoryAppender, LatestUpserter
from quotelake.streaming.offsets import new_messages

#: Landed files that one micro-batch takes at most, so that a backlog comes in several.
FILES_PER_BATCH = 1000


def topic_stream(
    spark: SparkSession,
    log_paths: Sequence[str],
    topics: Iterable[str] | None,
    max_files_per_trigger: int = FILES_PER_BATCH,
) -> DataFrame:
    """The log (one or more landing locations) as one stream of envelope rows.

    Topics are pruned at the scan, before decoding. Copies of a message landed
    twice are still in it: apply ``new_messages`` after narrowing the rows, so
    that no message value is shuffled.
    """
    topics = list(topics) if topics is not None else None
    streams = [read_topic_log(spark, p, topics, streaming=True, max_files_per_trigger=max_files_per_trigger) for p in log_paths]
    stream = streams[0]
    for s in streams[1:]:
        stream = stream.unionByName(s)
    return stream


def start_history(
    messages: DataFrame,
    table: BatchTable,
    counts: BatchTable,
    checkpoint: str,
    start: DataFrame | None = None,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Decode a stream of messages and append each as a history row (none dropped).

    ``messages`` has the envelope columns, from landed files (``topic_stream``) or a
    broker (``kafka_stream``). With ``processing_time`` the query stays and looks for
    new messages that often; without, it ends once the input is used up.
    """
    rows = new_messages(history_rows(messages, keep=POSITION))
    handler = HistoryAppender(table, counts, start)
    handler.prepare(messages.sparkSession)
    return runner.start(rows, checkpoint, foreach_batch=handler, processing_time=processing_time)


def start_latest(messages: DataFrame, upserter: LatestUpserter, checkpoint: str, processing_time: str | None = None) -> StreamingQuery:
    """Decode a stream of messages and upsert one row per currency into the latest table.

    ``messages`` and ``processing_time`` are as for ``start_history``. A column ``published``
    gives messages a place after all that have none.
    """
    stream = messages.withColumnRenamed("timestamp", "msg_timestamp")
    keep = ("msg_timestamp", *POSITION, *(["published"] if "published" in messages.columns else []))
    upserter.prepare(messages.sparkSession)
    return runner.start(new_messages(latest_rows(stream, keep=keep)), checkpoint, foreach_batch=upserter, processing_time=processing_time)


def run_history(*args, **kwargs) -> None:
    """``start_history``, and wait for its end; a failure is raised here."""
    runner.finish(start_history(*args, **kwargs))


def run_latest(*args, **kwargs) -> None:
    """``start_latest``, and wait for its end; a failure is raised here."""
    runner.finish(start_latest(*args, **kwargs))


def read_history(spark: SparkSession, table: BatchTable) -> DataFrame:
    return table.read(spark).select("currency", "dates", "price", "volume", "market_cap")


def sum_counts(spark: SparkSession, counts: BatchTable) -> DataFrame:
    return counts.read(spark).agg(F.coalesce(F.sum("n_rows"), F.lit(0)).cast("long").alias("n_rows"))
