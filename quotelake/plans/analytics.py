"""Price analytics over the clean quote set: bars, returns, volatility, rankings.

Per-asset time series are processed in (asset, time bucket) partitions with
carries between buckets (``quotelake.operators.sequence``), so no task holds a
whole asset's history. Aggregations are partial-then-final, so a hot asset or
day costs one row per map task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotelake.functions.time import ceil_time, day_bucket, floor_time, seconds_between, utc_day
from quotelake.operators.quality import clean_quotes as clean_quote_set
from quotelake.operators.sequence import ema, range_window, with_neighbors, with_running
from quotelake.plans.common import LISTINGS, clean, messages, table

_DAY = 86_400
_HOUR = 3_600
_FIVE_MIN = 300


def _series(spark: SparkSession, root: str) -> DataFrame:
    """Clean quotes reduced to what the time-series jobs read, with a day bucket."""
    cq = clean(spark, root).select("id", "last_updated", "current_price", "market_cap", "total_volume")
    return cq.withColumn("_day", day_bucket("last_updated"))


def _bars(cq: DataFrame, bucket: F.Column, name: str) -> DataFrame:
    t = F.col("last_updated")
    return cq.groupBy("id", bucket.alias(name)).agg(
        F.min_by("current_price", t).alias("open"),
        F.max("current_price").alias("high"),
        F.min("current_price").alias("low"),
        F.max_by("current_price", t).alias("close"),
        F.count(F.lit(1)).alias("n_quotes"),
        F.max_by("market_cap", t).alias("close_market_cap"),
        F.max_by("total_volume", t).alias("close_total_volume"),
    )


def ohlc_5min(spark: SparkSession, root: str) -> DataFrame:
    """Open, high, low, close per asset and five-minute interval of quote time."""
    return _bars(_series(spark, root), floor_time("last_updated", _FIVE_MIN), "bucket_start")


def ohlc_daily(spark: SparkSession, root: str) -> DataFrame:
    """Open, high, low, close per asset and UTC day of quote time."""
    return _bars(_series(spark, root), utc_day("last_updated"), "day")


def _log_returns(spark: SparkSession, root: str) -> DataFrame:
    s = _series(spark, root)
    n = with_neighbors(s, ["id"], ["last_updated"], "_day", ["last_updated", "current_price"], prev=True)
    n = n.where(F.col("prev_last_updated").isNotNull())
    return n.select(
        "id", "last_updated", F.col("prev_last_updated").alias("prev_updated"),
        F.log(F.col("current_price") / F.col("prev_current_price")).alias("log_return"),
    )


def log_returns(spark: SparkSession, root: str) -> DataFrame:
    """Log return between each quote and the previous quote of the same asset."""
    return _log_returns(spark, root)


def rolling_volatility_24h(spark: SparkSession, root: str) -> DataFrame:
    """Sample standard deviation of each asset's log returns over the preceding 24 hours."""
    r = _log_returns(spark, root)
    out = range_window(
        r, ["id"], "last_updated", _DAY, 7 * _DAY,
        {"n_returns": "count", "_sd": "stddev_samp"}, "log_return",
    )
    return out.select(
        "id", "last_updated", "n_returns", F.when(F.col("n_returns") >= 2, F.col("_sd")).alias("vol_24h")
    )


def realized_volatility_daily(spark: SparkSession, root: str) -> DataFrame:
    """Square root of the sum of squared log returns per asset and UTC day."""
    r = _log_returns(spark, root)
    return r.groupBy("id", utc_day("last_updated").alias("day")).agg(
        F.count(F.lit(1)).alias("n_returns"), F.sqrt(F.sum(F.col("log_return") * F.col("log_return"))).alias("realized_vol")
    )


def moving_average_1h(spark: SparkSession, root: str) -> DataFrame:
    """Mean price of each asset over the hour of quote time up to each quote."""
    s = _series(spark, root).select("id", "last_updated", "current_price")
    out = range_window(
        s, ["id"], "last_updated", _HOUR, _DAY,
        {"n_quotes": "count", "sma_1h": "avg"}, "current_price",
    )
    return out.select("id", "last_updated", "n_quotes", "sma_1h")


def ema_price(spark: SparkSession, root: str, span: int = 12) -> DataFrame:
    """Exponential moving average of each asset's price, smoothing factor 2 / (span + 1)."""
    s = _series(spark, root).select("id", "last_updated", "current_price")
    return ema(s, "id", "last_updated", "current_price", alpha=2.0 / (span + 1))


def max_drawdown(spark: SparkSession, root: str) -> DataFrame:
    """Largest peak-to-trough fall of each asset's price, with the peak and trough times."""
    s = _series(spark, root).select("id", "last_updated", "current_price", "_day")
    run = with_running(s, ["id"], ["last_updated"], "_day", "current_price", "_peak", how="max")
    run = run.withColumn("_dd", 1 - F.col("current_price") / F.col("_peak"))
    # the greatest drawdown, at its earliest time
    best = run.groupBy("id").agg(
        F.max_by(F.struct("_dd", "last_updated", "_peak"), F.struct("_dd", -F.unix_micros("last_updated"))).alias("b")
    ).select("id", F.col("b._dd").alias("max_drawdown"), F.col("b.last_updated").alias("trough_at"), F.col("b._peak").alias("_m"))
    # the peak: first time the running maximum in force at the trough was reached
    peaks = s.join(best, "id").where(
        (F.col("current_price") == F.col("_m")) & (F.col("last_updated") <= F.col("trough_at"))
    ).groupBy("id").agg(F.min("last_updated").alias("peak_at"))
    return best.join(peaks, "id").select("id", "max_drawdown", "peak_at", "trough_at")


def price_spike_detection(spark: SparkSession, root: str, jump: float = 0.1, agree: float = 0.02) -> DataFrame:
    """Isolated bad ticks: far from both neighbours while the neighbours agree."""
    s = _series(spark, root).select("id", "last_updated", "current_price", "_day")
    n = with_neighbors(s, ["id"], ["last_updated"], "_day", ["current_price"], prev=True, nxt=True)
    p, a, b = F.col("current_price"), F.col("prev_current_price"), F.col("next_current_price")
    spike = (F.abs(F.log(p / a)) > jump) & (F.abs(F.log(b / p)) > jump) & (F.abs(F.log(b / a)) < agree)
    return n.where(a.isNotNull() & b.isNotNull() & spike).select(
        "id", "last_updated", p.alias("price"), a.alias("prev_price"), b.alias("next_price")
    )


def poll_gap_detection(spark: SparkSession, root: str, max_gap_seconds: int = 600) -> DataFrame:
    """Gaps longer than ``max_gap_seconds`` between consecutive quotes of each asset."""
    s = _series(spark, root).select("id", "last_updated", "_day")
    n = with_neighbors(s, ["id"], ["last_updated"], "_day", ["last_updated"], prev=True)
    gap = seconds_between("last_updated", "prev_last_updated")
    return n.where(gap > max_gap_seconds).select(
        "id", F.col("prev_last_updated").alias("gap_start"), F.col("last_updated").alias("gap_end"), gap.alias("gap_seconds")
    )


def twap_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Time-weighted average price per asset and UTC hour; each price holds until the next quote."""
    s = _series(spark, root).select("id", "last_updated", "current_price", "_day")
    n = with_neighbors(s, ["id"], ["last_updated"], "_day", ["last_updated"], nxt=True, prev=False)
    seg = n.where(F.col("next_last_updated").isNotNull()).select(
        "id", F.col("last_updated").alias("t0"), F.col("next_last_updated").alias("t1"), F.col("current_price").alias("p")
    )
    last_us = F.timestamp_micros(F.unix_micros("t1") - 1)
    hours = F.sequence(floor_time("t0", _HOUR), floor_time(last_us, _HOUR), F.expr("INTERVAL 1 HOUR"))
    pieces = seg.select("id", "t0", "t1", "p", F.explode(hours).alias("hour_start"))
    h_end = F.col("hour_start") + F.expr("INTERVAL 1 HOUR")
    overlap = seconds_between(F.least(F.col("t1"), h_end), F.greatest(F.col("t0"), F.col("hour_start")))
    pieces = pieces.withColumn("_s", overlap)
    out = pieces.groupBy("id", "hour_start").agg(
        F.sum(F.col("p") * F.col("_s")).alias("_ps"), F.sum("_s").alias("covered_seconds")
    )
    return out.where(F.col("covered_seconds") > 0).select(
        "id", "hour_start", (F.col("_ps") / F.col("covered_seconds")).alias("twap"), "covered_seconds"
    )


def resample_ffill_5min(spark: SparkSession, root: str) -> DataFrame:
    """Each asset's price on a five-minute grid, the last known quote carried forward."""
    s = _series(spark, root).select("id", "last_updated", "current_price", "_day")
    n = with_neighbors(s, ["id"], ["last_updated"], "_day", ["last_updated"], nxt=True, prev=False)
    # a quote owns the grid points from its own time up to (not including) the next quote
    end = F.coalesce(F.timestamp_micros(F.unix_micros("next_last_updated") - 1), F.col("last_updated"))
    start, stop = ceil_time("last_updated", _FIVE_MIN), floor_time(end, _FIVE_MIN)
    grid = F.when(start <= stop, F.sequence(start, stop, F.expr("INTERVAL 5 MINUTES")))
    out = n.select("id", "last_updated", "current_price", F.explode(grid).alias("t"))
    return out.select(
        "id", "t", F.col("current_price").alias("price"), F.col("last_updated").alias("source_updated"),
        (F.col("last_updated") < F.col("t")).alias("filled"),
    )


def price_in_btc(spark: SparkSession, root: str, base: str = "bitcoin", bucket_seconds: int = 600) -> DataFrame:
    """Every non-``base`` quote priced in ``base``, using the latest base quote at or before it.

    An as-of join as one ordered pass: base quotes and other quotes are merged
    in time order, and each quote takes the running maximum of
    (base time, base price) seen so far. The pass runs per time bucket with the
    carry from earlier buckets, so no task holds more than one bucket of time.
    """
    s = _series(spark, root).select("id", "last_updated", "current_price")
    is_base = F.col("id") == base
    rows = s.select(
        "id", "last_updated", "current_price",
        F.when(is_base, F.lit(0)).otherwise(F.lit(1)).alias("_kind"),
        F.when(is_base, F.struct(F.col("last_updated").alias("t"), F.col("current_price").alias("p"))).alias("_btc"),
        F.floor(F.unix_micros("last_updated") / F.lit(bucket_seconds * 1_000_000)).cast("long").alias("_b"),
    )
    run = with_running(rows, [], ["last_updated", "_kind"], "_b", "_btc", "_asof", how="max")
    out = run.where(F.col("_kind") == 1)
    return out.select(
        "id", "last_updated", F.col("_asof.t").alias("btc_updated"), F.col("_asof.p").alias("btc_price"),
        (F.col("current_price") / F.col("_asof.p")).alias("price_btc"),
    )


def _day_caps(spark: SparkSession, root: str) -> DataFrame:
    """Per (UTC day, id): market cap of the id's latest quote that day with a finite cap."""
    s = _series(spark, root)
    cap = F.col("market_cap")
    s = s.where(cap.isNotNull() & ~F.isnan(cap) & (F.abs(cap) != F.lit(float("inf"))))
    return s.groupBy(utc_day("last_updated").alias("day"), "id").agg(F.max_by("market_cap", "last_updated").alias("day_cap"))


def market_dominance_daily(spark: SparkSession, root: str) -> DataFrame:
    """Each asset's share of total end-of-day market capitalisation."""
    caps = _day_caps(spark, root)
    total = caps.groupBy("day").agg(F.sum("day_cap").alias("_total"))
    return caps.join(total, "day").select("day", "id", "day_cap", (F.col("day_cap") / F.col("_total")).alias("share"))


def _ranked(spark: SparkSession, root: str) -> DataFrame:
    caps = _day_caps(spark, root)
    w = Window.partitionBy("day").orderBy(F.col("day_cap").desc(), F.col("id").asc())
    return caps.withColumn("rank", F.row_number().over(w))


def top_market_cap_daily(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` largest assets by end-of-day market capitalisation, per UTC day."""
    return _ranked(spark, root).where(F.col("rank") <= k).select("day", "rank", "id", "day_cap")


def rank_changes_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily market-cap rank of every asset and its change from the previous calendar day."""
    r = _ranked(spark, root).select("day", "id", "rank")
    prev = r.select(F.date_add("day", 1).alias("day"), "id", F.col("rank").alias("prev_rank"))
    out = r.join(prev, ["day", "id"], "left")
    return out.select("day", "id", "rank", "prev_rank", (F.col("prev_rank") - F.col("rank")).alias("rank_change"))


def category_market_cap_daily(spark: SparkSession, root: str) -> DataFrame:
    """Total end-of-day market capitalisation and asset count per category and UTC day."""
    caps = _day_caps(spark, root)
    cats = table(spark, root, LISTINGS).select(F.col("asset_id").alias("id"), "category")
    out = caps.join(cats, "id", "left").withColumn("category", F.coalesce("category", F.lit("unlisted")))
    return out.groupBy("day", "category").agg(F.count(F.lit(1)).alias("n_assets"), F.sum("day_cap").alias("total_cap"))


def reported_change_check(spark: SparkSession, root: str) -> DataFrame:
    """Each quote's reported 24-hour change against the change computed from the log.

    The reference quote (latest at or before t - 24h) is an as-of lookup done
    as one ordered pass per asset: every quote also enters the sequence 24
    hours after its own time as a candidate, and each quote takes the running
    maximum candidate seen so far.
    """
    reported = "price_change_percentage_24h"
    cq = clean_quote_set(messages(spark, root), extra=((reported, T.DoubleType()),), only=("current_price", reported))
    # kind 0: the quote as a candidate, kind 1: the quote to check
    seq = cq.withColumnRenamed(reported, "reported").select("*", F.explode(F.array(F.lit(0), F.lit(1))).alias("_kind"))
    is_cand = F.col("_kind") == 0
    seq = seq.where(is_cand | F.col("reported").isNotNull()).withColumns({
        "_t": F.when(is_cand, F.col("last_updated") + F.expr("INTERVAL 24 HOURS")).otherwise(F.col("last_updated")),
        "_cand": F.when(is_cand, F.struct(F.col("last_updated").alias("t"), F.col("current_price").alias("p"))),
    }).withColumn("_day", day_bucket("_t"))
    run = with_running(seq, ["id"], ["_t", "_kind"], "_day", "_cand", "_ref", how="max")
    out = run.where((F.col("_kind") == 1) & F.col("_ref").isNotNull())
    computed = 100 * (F.col("current_price") / F.col("_ref.p") - 1)
    return out.select("id", "last_updated", "reported", computed.alias("computed"), (F.col("reported") - computed).alias("diff"))


def stablecoin_peg_deviation(spark: SparkSession, root: str, threshold: float = 0.005) -> DataFrame:
    """Runs of consecutive quotes where a stablecoin is more than ``threshold`` off its peg."""
    pegs = table(spark, root, LISTINGS).where(F.col("peg_usd").isNotNull()).select(F.col("asset_id").alias("id"), "peg_usd")
    s = _series(spark, root).select("id", "last_updated", "current_price", "_day").join(pegs, "id")
    s = s.withColumn("_dev", F.abs(F.col("current_price") / F.col("peg_usd") - 1)).withColumn("_off", F.col("_dev") > threshold)
    n = with_neighbors(s, ["id"], ["last_updated"], "_day", ["_off"], prev=True)
    n = n.withColumn("_start", F.when(F.col("_off") & ~F.coalesce(F.col("prev__off"), F.lit(False)), F.col("last_updated")))
    run = with_running(n, ["id"], ["last_updated"], "_day", "_start", "_episode", how="max")
    ep = run.where(F.col("_off")).groupBy("id", "_episode").agg(
        F.max("last_updated").alias("end_at"), F.count(F.lit(1)).alias("n_quotes"), F.max("_dev").alias("max_abs_deviation")
    )
    return ep.select("id", F.col("_episode").alias("start_at"), "end_at", "n_quotes", "max_abs_deviation")


def approx_distinct_assets_daily(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct assets quoted per UTC day (HyperLogLog++, relative error ``rsd``)."""
    s = _series(spark, root)
    return s.groupBy(utc_day("last_updated").alias("day")).agg(
        F.approx_count_distinct("id", rsd).cast("double").alias("approx_assets")
    )


def approx_price_quantiles_daily(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile price per asset and UTC day."""
    s = _series(spark, root)
    q = F.percentile_approx("current_price", [0.5, 0.95], accuracy)
    out = s.groupBy("id", utc_day("last_updated").alias("day")).agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select("id", "day", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"))


def approx_heavy_topics(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    """Topics carrying at least ``share`` of all distinct messages, with their counts."""
    pos = messages(spark, root).select("topic", "partition", "offset").dropDuplicates()
    per = pos.groupBy("topic").agg(F.count(F.lit(1)).alias("_n"))
    # one row per topic: the total is a window over that small table
    out = per.withColumn("_total", F.sum("_n").over(Window.partitionBy())).where(F.col("_n") >= F.col("_total") * share)
    return out.select("topic", F.col("_n").cast("double").alias("approx_count"))


def sampled_quotes(spark: SparkSession, root: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible Bernoulli sample of clean quotes.

    Each row is kept when a seeded hash of its key falls below ``fraction``, so
    the same seed and input give the same rows whatever the partitioning.
    """
    s = _series(spark, root)
    scale = 1 << 30
    h = F.pmod(F.xxhash64(F.lit(seed), F.col("id"), F.col("last_updated")), F.lit(scale))
    return s.where(h < F.lit(int(fraction * scale))).select("id", "last_updated", "current_price", "market_cap", "total_volume")


# Reference SQL (DuckDB dialect) for the heavy-topic report: exact counts of
# distinct messages, which meet the approximation bounds trivially.
HEAVY_TOPICS_SQL = """
WITH d AS (SELECT DISTINCT topic, "partition", "offset" FROM quote_messages),
c AS (SELECT topic, count(*) AS n FROM d GROUP BY topic)
SELECT topic, CAST(n AS DOUBLE) AS approx_count FROM c WHERE n >= 0.01 * (SELECT sum(n) FROM c)
"""
