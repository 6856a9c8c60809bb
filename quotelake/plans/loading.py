"""Publishing and loading jobs over a tables folder: snapshots -> topics -> tables.

Stream jobs keep their checkpoints and the tables they write in a fresh folder
under the session's ``spark.checkpoint.dir`` (shared storage on a cluster), and
return the resulting table as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from quotelake.operators.decode import history_rows
from quotelake.operators.produce import (
    explode_snapshots,
    filter_assets,
    routable,
    scan_snapshots,
    snapshot_problems,
    encode_value,
)
from quotelake.functions.json import parse_quote, value_text
from quotelake.plans.common import LATEST_QUOTES, MESSAGES, PRICE_HISTORY, SNAPSHOTS, messages, table
from quotelake.schemas import ENVELOPE, POSITION, TRACKED_TOPICS
from quotelake.session import new_work_dir, use_utc
from quotelake.sinks import topic_log
from quotelake.plans.decoding import tracked_latest
from quotelake.sinks.tables import BatchTable, VersionedTable
from quotelake.sources.snapshots import distinct_snapshots, read_snapshots
from quotelake.sources.topic_log import distinct_messages
from quotelake.sources.tables import table_path
from quotelake.streaming.batches import LatestUpserter, PositionRecorder
from quotelake.streaming.jobs import read_history, run_history, run_latest, sum_counts, topic_stream
from quotelake.streaming.offsets import new_messages
from quotelake.streaming.refresh import Publisher, catch_up, start_refresh, stop
from quotelake.streaming.runner import drain

BITCOIN_TOPIC = "crypto_bitcoin"


def _snapshots(spark: SparkSession, root: str, streaming: bool = False) -> DataFrame:
    use_utc(spark)
    return read_snapshots(spark, table_path(root, SNAPSHOTS), streaming=streaming)


# ---------------------------------------------------------------- snapshots


def snapshot_scan(spark: SparkSession, root: str) -> DataFrame:
    """Per distinct snapshot: is its body a JSON array, and how many elements."""
    return scan_snapshots(distinct_snapshots(_snapshots(spark, root)))


def explode_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """One row per element of each snapshot's array body, with its position and JSON."""
    return explode_snapshots(distinct_snapshots(_snapshots(spark, root)))


def asset_filter(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot elements of the tracked assets (exact string id)."""
    items = explode_snapshots(distinct_snapshots(_snapshots(spark, root)), keep=("snapshot_id",))
    return filter_assets(items).select("snapshot_id", "pos", "asset_id")


def route_topic(spark: SparkSession, root: str) -> DataFrame:
    """Each routable element's topic (``crypto_`` + id); elements without a string id are set aside."""
    items = explode_snapshots(distinct_snapshots(_snapshots(spark, root)), keep=("snapshot_id",))
    return routable(items).select("snapshot_id", "pos", "topic")


def encode_message(spark: SparkSession, root: str) -> DataFrame:
    """Each routable element as a UTF-8 JSON message value, nulls and unknown fields kept."""
    items = explode_snapshots(distinct_snapshots(_snapshots(spark, root)), keep=("snapshot_id",))
    return routable(items).select("snapshot_id", "pos", encode_value().alias("value"))


def snapshot_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Snapshots (pos null) and elements that cannot be published, with a reason."""
    return snapshot_problems(distinct_snapshots(_snapshots(spark, root)))


def _publisher(work: str, existing: DataFrame | None = None) -> Publisher:
    """Publishes to the topic log under ``work``, after ``existing`` messages; bad input goes to a table beside it."""

    def write(rows: DataFrame, batch_id: int) -> DataFrame:
        topic_log.write_batch(f"{work}/log", rows, batch_id)
        return topic_log.read_batch(rows.sparkSession, f"{work}/log", batch_id)

    return Publisher(write, BatchTable(f"{work}/snapshot_quarantine"), BatchTable(f"{work}/heads"), existing)


def _publish_stream(spark: SparkSession, root: str, work: str, existing: DataFrame | None) -> str:
    """Publish every landed snapshot not yet published; returns the log folder."""
    stream = distinct_snapshots(_snapshots(spark, root, streaming=True))
    drain(stream, f"{work}/checkpoints/publish", foreach_batch=_publisher(work, existing))
    return f"{work}/log"


def publish_quotes(spark: SparkSession, root: str) -> DataFrame:
    """One message per tracked-asset quote in the landed snapshots, written to a topic log (batch).

    Bad snapshots and elements go to the table ``snapshot_quarantine`` beside the log.
    """
    work = new_work_dir(spark, "publish_quotes")
    _publisher(work)(distinct_snapshots(_snapshots(spark, root)), 0)
    return _read_published(spark, f"{work}/log").select("snapshot_id", "pos", "topic", "value")


def _read_published(spark: SparkSession, log_path: str) -> DataFrame:
    if not topic_log.has_messages(spark, log_path):
        return spark.createDataFrame([], "snapshot_id bigint, pos int, topic string, value binary")
    return topic_log.read_log(spark, log_path)


def publish_topics(spark: SparkSession, root: str) -> DataFrame:
    """Publish the snapshots to an empty topic log, then read the log back decoded."""
    work = new_work_dir(spark, "publish_topics")
    log_path = _publish_stream(spark, root, work, existing=None)
    q = parse_quote(value_text("value"))
    return _read_published(spark, log_path).select(
        "topic", q["id"].alias("id"), q["current_price"].alias("current_price"), q["last_updated"].alias("last_updated")
    )


def snapshot_stream_publish(spark: SparkSession, root: str) -> DataFrame:
    """The publish job as a file stream over landed snapshots; each snapshot published once."""
    work = new_work_dir(spark, "snapshot_stream_publish")
    log_path = _publish_stream(spark, root, work, existing=None)
    # a second run on the same checkpoint finds nothing new and publishes nothing
    _publish_stream(spark, root, work, existing=None)
    return _read_published(spark, log_path).select("snapshot_id", "pos", "topic", "value")


# ---------------------------------------------------------------- topic streams


def _log(root: str) -> list[str]:
    return [table_path(root, MESSAGES)]


def _scan(spark: SparkSession, root: str, topics, job: str) -> DataFrame:
    use_utc(spark)
    work = new_work_dir(spark, job)
    stream = topic_stream(spark, _log(root), topics)
    drain(new_messages(stream), f"{work}/checkpoint", sink_path=f"{work}/out")
    return spark.read.schema(stream.schema).parquet(f"{work}/out")


def topic_scan(spark: SparkSession, root: str) -> DataFrame:
    """The bitcoin topic read as a stream from the earliest offset, one row per position."""
    return _scan(spark, root, [BITCOIN_TOPIC], "topic_scan")


def multi_topic_scan(spark: SparkSession, root: str) -> DataFrame:
    """The four tracked topics read as one stream, one row per position."""
    return _scan(spark, root, TRACKED_TOPICS, "multi_topic_scan")


def foreach_batch(spark: SparkSession, root: str) -> DataFrame:
    """Positions handed to a per-batch callback over the tracked topics' stream."""
    use_utc(spark)
    work = new_work_dir(spark, "foreach_batch")
    seen = BatchTable(f"{work}/delivered", StructType([f for f in ENVELOPE.fields if f.name in POSITION]))
    positions = new_messages(topic_stream(spark, _log(root), TRACKED_TOPICS).select(*POSITION))
    drain(positions, f"{work}/checkpoint", foreach_batch=PositionRecorder(seen))
    return seen.read(spark).select(*POSITION)


def _history(spark: SparkSession, root: str, topics, job: str) -> tuple[BatchTable, BatchTable]:
    use_utc(spark)
    work = new_work_dir(spark, job)
    hist, counts = BatchTable(f"{work}/history"), BatchTable(f"{work}/batch_counts")
    start = table(spark, root, PRICE_HISTORY)
    run_history(topic_stream(spark, _log(root), topics), hist, counts, f"{work}/checkpoint", start=start)
    return hist, counts


def history_load(spark: SparkSession, root: str) -> DataFrame:
    """The bitcoin topic appended to the history table (starting from price_history)."""
    hist, _ = _history(spark, root, [BITCOIN_TOPIC], "history_load")
    return read_history(spark, hist)


def history_load_tracked(spark: SparkSession, root: str) -> DataFrame:
    """All four tracked topics appended to the history table."""
    hist, _ = _history(spark, root, TRACKED_TOPICS, "history_load_tracked")
    return read_history(spark, hist)


def batch_count(spark: SparkSession, root: str) -> DataFrame:
    """Sum of the per-batch row counts the history job reported for the bitcoin topic."""
    _, counts = _history(spark, root, [BITCOIN_TOPIC], "batch_count")
    return sum_counts(spark, counts)


def skip_empty_batch(spark: SparkSession, root: str) -> DataFrame:
    """Per history batch: its id, size and whether a history write was made (never for 0 rows)."""
    _, counts = _history(spark, root, [BITCOIN_TOPIC], "skip_empty_batch")
    return counts.read(spark, with_batch_id=True).select("batch_id", "n_rows", "written")


def _latest_job(spark: SparkSession, root: str, job: str, **upserter_args) -> tuple[str, LatestUpserter]:
    use_utc(spark)
    work = new_work_dir(spark, job)
    upserter = LatestUpserter(VersionedTable(f"{work}/latest"), start=table(spark, root, LATEST_QUOTES), **upserter_args)
    return work, upserter


def latest_load(spark: SparkSession, root: str) -> DataFrame:
    """The four tracked topics upserted into the latest table (merge policy); failed batches go to dead letters."""
    use_utc(spark)
    work = new_work_dir(spark, "latest_load")
    up = LatestUpserter(
        VersionedTable(f"{work}/latest"), start=table(spark, root, LATEST_QUOTES),
        on_error="dead_letter", outcomes=BatchTable(f"{work}/outcomes"),
    )
    run_latest(topic_stream(spark, _log(root), TRACKED_TOPICS), up, f"{work}/checkpoint")
    return up.read(spark)


class _Stopped(RuntimeError):
    """The planned stop of a stream."""


class _StopOnce:
    """Stops the first run of a stream right after a batch's write, before its commit."""

    def __init__(self):
        self.fired = False

    def __call__(self, batch_id: int) -> None:
        if not self.fired:
            self.fired = True
            raise _Stopped(f"stream stopped after writing batch {batch_id}")


def checkpoint_resume(spark: SparkSession, root: str) -> DataFrame:
    """The latest job stopped between a write and its commit, then restarted on its checkpoint."""
    work, up = _latest_job(spark, root, "checkpoint_resume", after_write=_StopOnce())
    checkpoint = f"{work}/checkpoint"
    try:
        run_latest(topic_stream(spark, _log(root), TRACKED_TOPICS), up, checkpoint)
    except StreamingQueryException as stopped:
        if _Stopped.__name__ not in str(stopped):
            raise
    run_latest(topic_stream(spark, _log(root), TRACKED_TOPICS), up, checkpoint)
    run_latest(topic_stream(spark, _log(root), TRACKED_TOPICS), up, checkpoint)  # nothing new: no change
    return up.read(spark)


def batch_error_policy(spark: SparkSession, root: str, before_write=None, after_write=None) -> DataFrame:
    """Each tracked message's destination when failed latest writes go to dead letters.

    ``before_write`` and ``after_write`` are called with each batch's id around the
    write to the latest table; what they raise counts as a failed write.
    """
    use_utc(spark)
    work = new_work_dir(spark, "batch_error_policy")
    schema = StructType([f for f in ENVELOPE.fields if f.name in POSITION] + [StructField("error", StringType())])
    outcomes = BatchTable(f"{work}/outcomes", schema)
    up = LatestUpserter(
        VersionedTable(f"{work}/latest"), start=table(spark, root, LATEST_QUOTES), on_error="dead_letter",
        outcomes=outcomes, before_write=before_write, after_write=after_write,
    )
    run_latest(topic_stream(spark, _log(root), TRACKED_TOPICS), up, f"{work}/checkpoint")
    destination = F.when(F.col("error").isNull(), F.lit("sink")).otherwise(F.lit("dead_letter"))
    return outcomes.read(spark).select(*POSITION, destination.alias("destination"))


def jdbc_append(spark: SparkSession, root: str) -> DataFrame:
    """The bitcoin topic's history rows appended to the history table, no dedup.

    Locally the relational table is a Parquet table appended in place (the JDBC
    writer in ``quotelake.sinks.external`` is the production path).
    """
    use_utc(spark)
    work = new_work_dir(spark, "jdbc_append")
    target = f"{work}/crypto_data"
    table(spark, root, PRICE_HISTORY).select("currency", "dates", "price", "volume", "market_cap").write.mode("append").parquet(target)
    rows = history_rows(messages(spark, root, topics=[BITCOIN_TOPIC]), keep=POSITION)
    distinct_messages(rows).drop(*POSITION).write.mode("append").parquet(target)
    return spark.read.parquet(target)


def keyed_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The tracked assets' latest quotes upserted into latest_quotes (partial update by currency)."""
    use_utc(spark)
    work = new_work_dir(spark, "keyed_upsert")
    target = VersionedTable(f"{work}/latest")
    up = LatestUpserter(target, start=table(spark, root, LATEST_QUOTES))
    up.prepare(spark)
    batch = tracked_latest(spark, root).select(
        "currency", "timestamp", "price", "volume", "market_cap",
        F.lit(None).cast("timestamp").alias("msg_timestamp"), F.lit("").alias("topic"),
        F.lit(0).alias("partition"), F.lit(0).cast("long").alias("offset"),
    )
    # the whole batch carries one arrival rank, later than the stored rows
    batch = batch.withColumn("msg_timestamp", F.current_timestamp())
    up(batch, 0)
    up(batch, 0)  # applying the same batch again changes nothing
    return up.read(spark)


def incremental_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Publish new snapshots, then bring history and latest tables up to date; returns latest.

    The topic log is the landed ``quote_messages`` followed by what this job
    publishes. A second run with nothing new changes neither table.
    """
    use_utc(spark)
    work = new_work_dir(spark, "incremental_refresh")
    existing = messages(spark, root).select("topic", "partition", "offset")
    hist, counts = BatchTable(f"{work}/history"), BatchTable(f"{work}/batch_counts")
    up = LatestUpserter(VersionedTable(f"{work}/latest"), start=table(spark, root, LATEST_QUOTES))
    for _ in range(2):
        log_path = _publish_stream(spark, root, work, existing)
        logs = _log(root) + [log_path]
        bitcoin, tracked = (topic_stream(spark, logs, t) for t in ([BITCOIN_TOPIC], TRACKED_TOPICS))
        run_history(bitcoin, hist, counts, f"{work}/checkpoints/history", start=table(spark, root, PRICE_HISTORY))
        run_latest(tracked, up, f"{work}/checkpoints/latest")
    return up.read(spark)



def resident_refresh(spark: SparkSession, root: str, every: str = "1 second") -> DataFrame:
    """Publishing and both tables as streams that stay up together, stopped once they have caught up.

    Returns the rows of both tables. A resident job calls ``start_refresh`` and ``supervise``.
    """
    use_utc(spark)
    work = new_work_dir(spark, "resident_refresh")
    history = BatchTable(f"{work}/history")
    latest = LatestUpserter(VersionedTable(f"{work}/latest"), start=table(spark, root, LATEST_QUOTES))
    queries = start_refresh(
        _snapshots(spark, root, streaming=True), topic_stream(spark, _log(root), None), work, history, latest,
        [BITCOIN_TOPIC], table(spark, root, PRICE_HISTORY), every,
    )
    try:
        catch_up(queries)
    finally:
        stop(queries)
    rows = [
        df.select(F.lit(name).alias("table_name"), "currency", F.col(time).alias("quote_time"), "price", "volume", "market_cap")
        for name, df, time in (("history", read_history(spark, history), "dates"), ("latest", latest.read(spark), "timestamp"))
    ]
    return rows[0].unionByName(rows[1])
