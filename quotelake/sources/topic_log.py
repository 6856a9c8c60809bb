"""The topic log: messages in the broker's envelope, landed as Parquet.

Batch jobs read it with ``spark.read``; stream jobs read the same files with
``readStream``. Topic selection is applied right at the scan, before anything is
decoded, so Parquet row groups of other topics are skipped (``PushedFilters``)
and a partitioned log (``topic=...`` folders) is pruned.

From a live broker the same jobs take ``kafka_stream``.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.schemas import ENVELOPE, ENVELOPE_NAMES, POSITION


def _stream_location(path: str) -> tuple[str, str | None]:
    """A file stream watches a folder; a single landed file becomes folder + name filter."""
    if "://" not in path and os.path.isfile(path):
        return os.path.dirname(path), os.path.basename(path)
    return path, None


def read_topic_log(
    spark: SparkSession,
    path: str,
    topics: Iterable[str] | None = None,
    streaming: bool = False,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Envelope rows of the log at ``path``, restricted to ``topics`` when given.

    Topics match exactly (``crypto_Bitcoin`` is another topic). A stream starts
    from the earliest landed file and, with a checkpoint, resumes after it.
    """
    if streaming:
        folder, name = _stream_location(path)
        reader = spark.readStream.schema(ENVELOPE)
        if name:
            reader = reader.option("pathGlobFilter", name)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
        df = reader.parquet(folder)
    else:
        df = spark.read.schema(ENVELOPE).parquet(path)
    # a log folder may carry more partition folders (such as a publishing batch)
    df = df.select(*ENVELOPE_NAMES)
    if topics is not None:
        df = df.where(topic_in(topics))
    return df


def topic_in(topics: Iterable[str]) -> Column:
    topics = list(topics)
    if len(topics) == 1:
        return F.col("topic") == F.lit(topics[0])
    return F.col("topic").isin(topics)


def distinct_messages(df: DataFrame) -> DataFrame:
    """One row per log position; copies of a message landed twice are identical.

    Apply it after narrowing to the needed columns, so the shuffle moves only
    those. On a stream it keeps the seen positions as state in the checkpoint.
    """
    return df.dropDuplicates(list(POSITION))


def arrival_order() -> Column:
    """Order in which messages reached the log: message time, then position."""
    return F.struct("timestamp", "topic", "partition", "offset")


def kafka_stream(spark: SparkSession, servers: str, topics: Iterable[str], starting: str = "earliest") -> DataFrame:
    """Envelope rows of ``topics`` from a live broker (needs the Kafka connector)."""
    reader = spark.readStream.format("kafka").options(**kafka_options(servers, topics, starting))
    return reader.load().select(*ENVELOPE_NAMES)


def kafka_options(servers: str, topics: Iterable[str], starting: str = "earliest") -> dict[str, str]:
    """Options for ``readStream.format("kafka")`` over ``topics`` (needs the Kafka connector)."""
    return {
        "kafka.bootstrap.servers": servers,
        "subscribe": ",".join(topics),
        "startingOffsets": starting,
        "failOnDataLoss": "true",
    }
