"""Bringing back what was lost or scattered: unpublished quotes, failed batches, one full history."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.functions.time import utc_day
from quotelake.operators.decode import project_history, with_quote
from quotelake.operators.produce import encode_value, explode_snapshots, publish_messages, routable
from quotelake.plans.common import LATEST_QUOTES, MESSAGES, PRICE_HISTORY, SNAPSHOTS, clean, table
from quotelake.schemas import HISTORY_COLUMNS, QUOTE_NAMES, TRACKED_TOPICS
from quotelake.session import new_work_dir, stored, use_utc
from quotelake.sinks import topic_log
from quotelake.sinks.tables import BatchTable, VersionedTable
from quotelake.sources.snapshots import distinct_snapshots, read_snapshots
from quotelake.sources.tables import table_path
from quotelake.sources.topic_log import read_topic_log
from quotelake.streaming.batches import LatestUpserter
from quotelake.streaming.jobs import run_latest, topic_stream

PUBLISHED = "published_messages"


def full_price_history(spark: SparkSession, root: str) -> DataFrame:
    """One row per asset and quote time from the topic log, landed snapshots and stored history.

    Where several captures hold a quote, the log wins over snapshots and snapshots
    over history; ``source`` names the winner.
    """
    log = project_history(clean(spark, root))
    snapshots = distinct_snapshots(read_snapshots(spark, table_path(root, SNAPSHOTS)))
    place = ("fetched_at", "snapshot_id", "pos")
    elements = with_quote(routable(explode_snapshots(snapshots)).select(*place, encode_value().alias("value")), place)
    landed = project_history(elements.select(*place, "quote.*"), keep=place)
    history = table(spark, root, PRICE_HISTORY).select(*HISTORY_COLUMNS)
    named = [log.withColumn("source", F.lit("log")), landed.withColumn("source", F.lit("snapshot")), history.withColumn("source", F.lit("history"))]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), named)
    price = F.col("price")
    usable = rows.where(F.col("currency").isNotNull() & F.col("dates").isNotNull() & (price > 0) & (price < F.lit(float("inf"))))
    # The greatest wins: by source, then the earliest snapshot element, then the greatest stored values.
    rank = F.struct(
        F.col("source") == "log", F.col("source") == "snapshot",
        -F.unix_micros("fetched_at"), -F.col("snapshot_id"), -F.col("pos"), "price", "volume", "market_cap",
    )
    best = usable.groupBy("currency", "dates").agg(F.max_by(F.struct("price", "volume", "market_cap", "source"), rank).alias("best"))
    return best.select("currency", "dates", "best.*")


def lost_messages(snapshots: DataFrame, log: DataFrame) -> DataFrame:
    """Messages of tracked assets in ``snapshots`` whose quote no message on their topic in ``log`` holds.

    Quotes are compared by their decoded fields, so spelling and other fields do not matter.
    """
    keep = ("snapshot_id", "pos", "fetched_at", "topic", "value")
    due = with_quote(publish_messages(snapshots), keep)
    held = with_quote(log, ("topic",)).select(F.col("topic").alias("on_topic"), F.col("quote").alias("held"))
    same = [F.col("quote")[n].eqNullSafe(F.col("held")[n]) for n in QUOTE_NAMES]
    return due.join(held, reduce(lambda a, b: a & b, same, F.col("topic") == F.col("on_topic")), "left_anti").select(*keep)


def replay_snapshot_log(spark: SparkSession, root: str, day: dt.date | None = None, log_path: str | None = None) -> DataFrame:
    """Publishes the snapshot quotes that never reached the topic log, of one ``day`` or all.

    They are appended to the log at ``log_path`` (default: a new one), which counts as
    part of the published log, so a second run on it finds nothing. Returns what was appended.
    """
    use_utc(spark)
    log_path = log_path or f"{new_work_dir(spark, 'replay_snapshot_log')}/log"
    log = read_topic_log(spark, table_path(root, PUBLISHED))
    if topic_log.has_messages(spark, log_path):
        log = log.unionByName(read_topic_log(spark, log_path))
    snapshots = read_snapshots(spark, table_path(root, SNAPSHOTS))
    if day is not None:
        snapshots = snapshots.where(utc_day("fetched_at") == F.lit(day))
    lost = stored(lost_messages(distinct_snapshots(snapshots), log), "lost-messages")
    topic_log.write_batch(log_path, topic_log.with_positions(lost, log), topic_log.next_batch(spark, log_path))
    return lost.select("snapshot_id", "pos", utc_day("fetched_at").alias("day"), "topic", "value")


def dead_letter_replay(spark: SparkSession, root: str, before_write: Callable | None = None, after_write: Callable | None = None) -> DataFrame:
    """The latest table after a load whose failed batches were replayed from the dead letters.

    ``before_write`` and ``after_write`` are called with each batch's id around the
    load's writes; what they raise counts as a failed write.
    """
    use_utc(spark)
    work = new_work_dir(spark, "dead_letter_replay")
    upserter = LatestUpserter(
        VersionedTable(f"{work}/latest"), start=table(spark, root, LATEST_QUOTES), on_error="dead_letter",
        outcomes=BatchTable(f"{work}/outcomes"), before_write=before_write, after_write=after_write,
    )
    run_latest(topic_stream(spark, [table_path(root, MESSAGES)], TRACKED_TOPICS), upserter, f"{work}/checkpoint")
    upserter.replay_dead_letters(spark)
    return upserter.read(spark)
