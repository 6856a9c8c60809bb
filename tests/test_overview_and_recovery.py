"""Dashboard and recovery jobs against brute force over the clean quotes, and what must hold on a second run."""

import duckdb
import pytest
from pyspark.sql import functions as F

from quotelake.plans import audits, loading, overview, recovery
from tests.compare import assert_same

OVERVIEW_SQL = """
WITH latest AS (SELECT * FROM q QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_updated DESC) = 1),
ref AS (SELECT l.id, h, (SELECT max_by(current_price, last_updated) FROM q WHERE q.id = l.id AND q.last_updated <= l.last_updated - to_hours(h)) AS p
        FROM latest l, (VALUES (1), (24), (168)) spans(h))
SELECT id, symbol, name, last_updated, current_price AS price, market_cap, total_volume,
  (SELECT max(current_price) FROM q WHERE q.id = l.id AND q.last_updated > l.last_updated - to_hours(24)) AS high_24h,
  (SELECT min(current_price) FROM q WHERE q.id = l.id AND q.last_updated > l.last_updated - to_hours(24)) AS low_24h,
  100 * (current_price / (SELECT p FROM ref WHERE ref.id = l.id AND h = 1) - 1) AS change_1h,
  100 * (current_price / (SELECT p FROM ref WHERE ref.id = l.id AND h = 24) - 1) AS change_24h,
  100 * (current_price / (SELECT p FROM ref WHERE ref.id = l.id AND h = 168) - 1) AS change_7d
FROM latest l
"""

SHARES_SQL = """
WITH d AS (SELECT last_updated::date AS day, id, max_by(total_volume, last_updated) AS day_volume
           FROM q WHERE isfinite(total_volume) GROUP BY ALL)
SELECT *, day_volume / nullif(sum(day_volume) OVER (PARTITION BY day), 0) AS share FROM d
"""

FRESHNESS_SQL = """
WITH hours AS (SELECT unnest(generate_series(date_trunc('hour', min(timestamp)), date_trunc('hour', max(timestamp)) - to_hours(1), to_hours(1))) AS hour_start FROM m),
n AS (SELECT id, hour_start, (SELECT max(last_updated) FROM m WHERE reason = 'ok' AND m.id = ids.id AND last_updated <= timestamp
                              AND timestamp <= hour_start + to_hours(1)) AS newest_quote_at
      FROM hours, (VALUES ('bitcoin'), ('ethereum'), ('solana'), ('tether')) ids(id))
SELECT *, epoch_us(hour_start + to_hours(1) - newest_quote_at) / 1e6 AS age_seconds FROM n
"""


def brute_force(sql, **tables):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name, df in tables.items():
        con.register(name, df.toPandas())
    return con.execute(sql).df()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [(overview.market_overview, OVERVIEW_SQL), (overview.asset_volume_share_daily, SHARES_SQL)])
def test_overview(spark, data_dir, scale, job, sql):
    root = f"{data_dir}/{scale}"
    assert_same(job(spark, root).withColumns({c: F.col(c).cast("timestamp") for c in ("day",) if sql is SHARES_SQL}), brute_force(sql, q=audits.clean_quotes(spark, root)))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_freshness(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    messages = audits.validated(loading.messages(spark, root)).select("id", "timestamp", "last_updated", "reason")
    assert_same(overview.quote_freshness_hourly(spark, root), brute_force(FRESHNESS_SQL, m=messages))


def test_signals_do_not_look_ahead(spark, sf001, scratch):
    whole = overview.bot_backtest(spark, sf001).toPandas()
    assert len(whole) and (whole.n_hits <= whole.n_runs).all() and (whole.n_rose <= whole.n_runs).all()
    log = spark.read.parquet(f"{sf001}/quote_messages.parquet")
    days = sorted(whole.day.unique())
    middle = days[len(days) // 2]
    quotes = audits.validated(log).where(F.col("last_updated") <= F.date_add(F.lit(middle), 1)).select("topic", "partition", "offset")
    log.join(quotes.distinct(), ["topic", "partition", "offset"], "left_semi").write.parquet(f"{scratch}/quote_messages.parquet")
    assert_same(overview.bot_backtest(spark, scratch).where(F.col("day") <= F.lit(middle)), whole[whole.day <= middle])


def test_full_history_is_stable(spark, sf001, scratch):
    full = recovery.full_price_history(spark, sf001)
    full.write.parquet(f"{scratch}/price_history.parquet")
    for name in ("quote_messages", "market_snapshots"):
        spark.read.parquet(f"{sf001}/{name}.parquet").write.parquet(f"{scratch}/{name}.parquet")
    first = spark.read.parquet(f"{scratch}/price_history.parquet")
    assert {r.source for r in first.select("source").distinct().collect()} == {"log", "snapshot", "history"}
    assert first.count() == first.select("currency", "dates").distinct().count()
    assert_same(recovery.full_price_history(spark, scratch), first.toPandas())


def test_lost_quotes_are_published_once(spark, sf001, scratch):
    every = recovery.replay_snapshot_log(spark, sf001).toPandas()
    assert len(every)
    day = every.day.iloc[0]
    assert_same(recovery.replay_snapshot_log(spark, sf001, day, f"{scratch}/log"), every[every.day == day])
    assert_same(recovery.replay_snapshot_log(spark, sf001, log_path=f"{scratch}/log").select("snapshot_id"), every[every.day != day][["snapshot_id"]])
    assert recovery.replay_snapshot_log(spark, sf001, log_path=f"{scratch}/log").count() == 0


@pytest.mark.parametrize("failing", ["before_write", "after_write"])
def test_replayed_dead_letters_give_the_table_of_a_clean_load(spark, sf001, failing):
    def fail(batch_id):
        raise OSError("made-up failure")

    assert_same(recovery.dead_letter_replay(spark, sf001, **{failing: fail}), loading.latest_load(spark, sf001).toPandas())
