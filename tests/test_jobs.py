"""Jobs over the sf0.01 tables against brute force and against each other."""

import datetime as dt
import json

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from quotelake.operators.decode import latest_rows
from quotelake.operators.latest import latest_per_key
from quotelake.plans import analytics, audits, loading
from quotelake.schemas import TRACKED_TOPICS
from tests.compare import assert_same


@pytest.fixture(scope="module")
def clean_db(spark, sf001, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("clean"))
    audits.clean_quotes(spark, sf001).write.mode("overwrite").parquet(path)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW cq AS SELECT * FROM read_parquet('{path}/*.parquet')")
    return con


def test_log_returns(spark, sf001, clean_db):
    want = clean_db.execute("""
        SELECT * FROM (
          SELECT id, last_updated, lag(last_updated) OVER w AS prev_updated,
                 ln(current_price / lag(current_price) OVER w) AS log_return
          FROM cq WINDOW w AS (PARTITION BY id ORDER BY last_updated)
        ) WHERE prev_updated IS NOT NULL""").df()
    assert_same(analytics.log_returns(spark, sf001), want)


def test_moving_average(spark, sf001, clean_db):
    want = clean_db.execute("""
        SELECT a.id, a.last_updated, count(*) AS n_quotes, avg(b.current_price) AS sma_1h
        FROM cq a JOIN cq b ON a.id = b.id AND b.last_updated <= a.last_updated
             AND b.last_updated > a.last_updated - INTERVAL 1 HOUR
        GROUP BY a.id, a.last_updated""").df()
    assert_same(analytics.moving_average_1h(spark, sf001), want)


def test_price_in_btc(spark, sf001, clean_db):
    want = clean_db.execute("""
        WITH btc AS (SELECT last_updated AS btc_updated, current_price AS btc_price FROM cq WHERE id = 'bitcoin'),
        q AS (SELECT id, last_updated, current_price FROM cq WHERE id <> 'bitcoin')
        SELECT q.id, q.last_updated, btc.btc_updated, btc.btc_price, q.current_price / btc.btc_price AS price_btc
        FROM q ASOF LEFT JOIN btc ON q.last_updated >= btc.btc_updated""").df()
    assert_same(analytics.price_in_btc(spark, sf001), want)


def test_ohlc_5min(spark, sf001, clean_db):
    want = clean_db.execute("""
        SELECT id, time_bucket(INTERVAL 5 MINUTE, last_updated) AS bucket_start,
               arg_min(current_price, last_updated) AS open, max(current_price) AS high,
               min(current_price) AS low, arg_max(current_price, last_updated) AS close,
               count(*) AS n_quotes,
               -- the closing quote's values even when null (wrapped so arg_max keeps nulls)
               arg_max({'v': market_cap}, last_updated).v AS close_market_cap,
               arg_max({'v': total_volume}, last_updated).v AS close_total_volume
        FROM cq GROUP BY 1, 2""").df()
    assert_same(analytics.ohlc_5min(spark, sf001), want)


def test_poll_gaps_and_spikes(spark, sf001, clean_db):
    gaps = clean_db.execute("""
        SELECT * FROM (
          SELECT id, lag(last_updated) OVER w AS gap_start, last_updated AS gap_end,
                 (epoch_us(last_updated) - epoch_us(lag(last_updated) OVER w)) / 1e6 AS gap_seconds
          FROM cq WINDOW w AS (PARTITION BY id ORDER BY last_updated)
        ) WHERE gap_seconds > 600""").df()
    assert_same(analytics.poll_gap_detection(spark, sf001), gaps)
    spikes = clean_db.execute("""
        SELECT id, last_updated, price, prev_price, next_price FROM (
          SELECT id, last_updated, current_price AS price, lag(current_price) OVER w AS prev_price,
                 lead(current_price) OVER w AS next_price
          FROM cq WINDOW w AS (PARTITION BY id ORDER BY last_updated)
        ) WHERE abs(ln(price / prev_price)) > 0.1 AND abs(ln(next_price / price)) > 0.1
            AND abs(ln(next_price / prev_price)) < 0.02""").df()
    assert_same(analytics.price_spike_detection(spark, sf001), spikes)


def test_ema_and_drawdown(spark, sf001, clean_db):
    cq = clean_db.execute("SELECT id, last_updated, current_price FROM cq ORDER BY id, last_updated").df()
    ema_rows, dd_rows = [], []
    for key, g in cq.groupby("id", sort=False):
        e, peak, peak_t, best = None, None, None, (-1.0, None, None)
        for t, p in zip(g["last_updated"], g["current_price"]):
            e = p if e is None else 2 / 13 * p + 11 / 13 * e
            ema_rows.append((key, t, e))
            if peak is None or p > peak:
                peak, peak_t = p, t
            d = 1 - p / peak
            if d > best[0]:
                best = (d, peak_t, t)
        dd_rows.append((key, best[0], best[1], best[2]))
    assert_same(analytics.ema_price(spark, sf001), pd.DataFrame(ema_rows, columns=["id", "last_updated", "ema"]))
    assert_same(
        analytics.max_drawdown(spark, sf001),
        pd.DataFrame(dd_rows, columns=["id", "max_drawdown", "peak_at", "trough_at"]),
    )


def test_dominance_shares_sum_to_one(spark, sf001):
    sums = analytics.market_dominance_daily(spark, sf001).groupBy("day").agg(F.sum("share").alias("s")).toPandas()
    assert np.allclose(sums["s"], 1.0)


def _batch_latest(spark, sf001):
    start = spark.read.parquet(f"{sf001}/latest_quotes.parquet").select(
        "currency", "timestamp", "price", "volume", "market_cap",
        F.lit(0).alias("tier"), F.lit(None).cast("timestamp").alias("msg_timestamp"),
        F.lit(None).cast("string").alias("topic"), F.lit(None).cast("int").alias("partition"),
        F.lit(None).cast("long").alias("offset"),
    )
    log = spark.read.parquet(f"{sf001}/quote_messages.parquet").where(F.col("topic").isin(list(TRACKED_TOPICS)))
    rows = latest_rows(log.withColumnRenamed("timestamp", "msg_timestamp"), keep=("msg_timestamp", "topic", "partition", "offset"))
    rows = rows.withColumn("tier", F.lit(1)).unionByName(start)
    order = F.struct("tier", "msg_timestamp", "topic", "partition", "offset")
    return latest_per_key(rows, "currency", ("timestamp", "price", "volume", "market_cap"), order)


def test_latest_load_matches_batch_merge_and_restart(spark, sf001):
    want = _batch_latest(spark, sf001).toPandas()
    assert_same(loading.latest_load(spark, sf001), want)
    assert_same(loading.checkpoint_resume(spark, sf001), want)


def test_stream_scans_deliver_each_position_once(spark, sf001):
    want = (
        spark.read.parquet(f"{sf001}/quote_messages.parquet")
        .where(F.col("topic").isin(list(TRACKED_TOPICS)))
        .select("topic", "partition", "offset")
        .distinct()
        .toPandas()
    )
    assert_same(loading.foreach_batch(spark, sf001), want)
    assert_same(loading.multi_topic_scan(spark, sf001).select("topic", "partition", "offset"), want)


@pytest.mark.parametrize("failing", [None, "before_write", "after_write"])
def test_each_message_has_one_destination(spark, sf001, failing):
    def fail(batch_id):
        raise IOError("made-up failure of the latest table")

    got = loading.batch_error_policy(spark, sf001, **({failing: fail} if failing else {}))
    want = spark.read.parquet(f"{sf001}/quote_messages.parquet").where(F.col("topic").isin(list(TRACKED_TOPICS)))
    want = want.select("topic", "partition", "offset").distinct().toPandas()
    assert_same(got, want.assign(destination="dead_letter" if failing else "sink"))
