"""Published messages, previews and empty batches read back against literal rows, and how many table versions stay. All rows are made up."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from quotelake.plans import loading
from quotelake.schemas import ENVELOPE, HISTORY, SNAPSHOT
from quotelake.sinks.tables import BatchTable

T0 = dt.datetime(2025, 11, 1)


def _tables(spark, folder, snapshots=(), messages=()):
    rows = [(i, T0 + dt.timedelta(minutes=5 * i), 200, body, "made up") for i, body in snapshots]
    spark.createDataFrame(rows, SNAPSHOT).write.parquet(f"{folder}/market_snapshots.parquet")
    spark.createDataFrame(list(messages), ENVELOPE).write.parquet(f"{folder}/quote_messages.parquet")
    spark.createDataFrame([], HISTORY).write.parquet(f"{folder}/price_history.parquet")
    return folder


def _quote(asset, price):
    return {"id": asset, "current_price": price, "market_cap": 2.0, "total_volume": 3.0, "last_updated": "2025-11-01T00:00:00Z"}


def test_snapshots_become_messages_of_their_topics(spark, scratch):
    bodies = [
        (1, json.dumps([_quote("bitcoin", 1.5), _quote("dogecoin", 9.0), _quote("tether", None)])),
        (2, json.dumps([{"symbol": "?"}, _quote("bitcoin", 2.5)])),
        (2, json.dumps([{"symbol": "?"}, _quote("bitcoin", 2.5)])),  # landed twice
        (3, "<html>"),
    ]
    root = _tables(spark, scratch, snapshots=bodies)
    sent = loading.publish_quotes(spark, root).collect()
    assert {(r.snapshot_id, r.pos, r.topic, json.loads(bytes(r.value))["current_price"]) for r in sent} == {
        (1, 0, "crypto_bitcoin", 1.5), (1, 2, "crypto_tether", None), (2, 1, "crypto_bitcoin", 2.5)
    }
    assert len(sent) == 3
    when = dt.datetime(2025, 11, 1)
    assert sorted(map(tuple, loading.publish_topics(spark, root).collect()), key=str) == [
        ("crypto_bitcoin", "bitcoin", 1.5, when), ("crypto_bitcoin", "bitcoin", 2.5, when), ("crypto_tether", "tether", None, when)
    ]


def test_log_and_quarantine_read_back(spark, scratch):
    body = json.dumps([_quote("bitcoin", 1.5), 7, _quote("bitcoin", 2.5)])
    snapshots = spark.createDataFrame([(1, T0, 200, body, "f"), (2, T0, 500, None, "f")], SNAPSHOT)
    publish = loading._publisher(scratch)
    publish(snapshots, 0)
    publish(snapshots.withColumn("snapshot_id", F.col("snapshot_id") + 10), 1)
    publish(snapshots.withColumn("snapshot_id", F.col("snapshot_id") + 10), 1)  # delivered again
    log = loading._read_published(spark, f"{scratch}/log").orderBy("offset").collect()
    assert [(r.topic, r.partition, r.offset, r.snapshot_id, r.pos) for r in log] == [
        ("crypto_bitcoin", 0, 0, 1, 0), ("crypto_bitcoin", 0, 1, 1, 2), ("crypto_bitcoin", 0, 2, 11, 0), ("crypto_bitcoin", 0, 3, 11, 2)
    ]
    bad = BatchTable(f"{scratch}/snapshot_quarantine").read(spark).select("snapshot_id", "pos", "reason").collect()
    assert sorted(map(tuple, bad), key=str) == [(1, 1, "not_object"), (11, 1, "not_object"), (12, None, "null_body"), (2, None, "null_body")]


def _batch(spark, i):
    row = (f"asset{i % 3}", T0, float(i), None if i % 2 else float(i), 1.0, T0 + dt.timedelta(seconds=i), "t", 0, i)
    return spark.createDataFrame([row], "currency string, timestamp timestamp, price double, volume double, market_cap double, msg_timestamp timestamp, topic string, partition int, offset long")
