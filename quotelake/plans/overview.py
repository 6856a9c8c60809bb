"""What a quote dashboard shows: latest quotes, volume shares, freshness and the bot's record."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotelake.functions.time import ceil_time, floor_time, seconds_between, utc_day
from quotelake.operators.quality import ok_quotes
from quotelake.plans.common import clean, messages
from quotelake.schemas import TRACKED_ASSETS, TRACKED_TOPICS
from quotelake.session import stored

_HOUR = 3_600
_HALF_HOUR = 1_800


def asset_volume_share_daily(spark: SparkSession, root: str) -> DataFrame:
    """Each asset's share of total 24-hour volume at the end of each UTC day.

    A quote's volume covers the 24 hours before it, so only the day's latest counts.
    """
    volume = F.col("total_volume")
    finite = clean(spark, root).where(volume.isNotNull() & ~F.isnan(volume) & (F.abs(volume) != F.lit(float("inf"))))
    daily = finite.groupBy(utc_day("last_updated").alias("day"), "id").agg(F.max_by("total_volume", "last_updated").alias("day_volume"))
    total = F.sum("day_volume").over(Window.partitionBy("day"))
    return daily.select("day", "id", "day_volume", (F.col("day_volume") / F.nullif(total, F.lit(0.0))).alias("share"))


def market_overview(spark: SparkSession, root: str) -> DataFrame:
    """Each asset's latest quote with its 1-hour, 24-hour and 7-day change and 24-hour range.

    The clean quotes are stored once and read twice: for each asset's latest quote,
    then for what lies before it. Both are aggregates, so no task holds an asset's quotes.
    """
    columns = ("symbol", "name", "last_updated", "current_price", "market_cap", "total_volume")
    quotes = stored(clean(spark, root).select("id", *columns), "overview-quotes")
    latest = quotes.groupBy("id").agg(F.max_by(F.struct(*columns), "last_updated").alias("latest"))
    t, at = F.col("latest.last_updated"), F.col("last_updated")

    def price_before(interval: str):
        return F.max_by("current_price", F.when(at <= t - F.expr(f"INTERVAL {interval}"), at))

    recent = F.when(at > t - F.expr("INTERVAL 24 HOURS"), F.col("current_price"))
    before = quotes.select("id", "last_updated", "current_price").join(latest, "id").groupBy("id").agg(
        F.max(recent).alias("high_24h"), F.min(recent).alias("low_24h"),
        price_before("1 HOUR").alias("p_1h"), price_before("24 HOURS").alias("p_24h"), price_before("168 HOURS").alias("p_7d"),
    )
    price = F.col("latest.current_price")
    return latest.join(before, "id").select(
        "id", "latest.symbol", "latest.name", "latest.last_updated", price.alias("price"), "latest.market_cap", "latest.total_volume",
        "high_24h", "low_24h", *[(100 * (price / F.col(f"p_{span}") - 1)).alias(f"change_{span}") for span in ("1h", "24h", "7d")],
    )


def quote_freshness_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Per tracked asset and hour, the age of the newest quote received by the hour's end.

    Messages are reduced to one row per asset and hour; the running maximum goes over those.
    A quote time later than its message is wrong and does not count.
    """
    span = messages(spark, root).agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last"))
    hour = F.expr("INTERVAL 1 HOUR")
    first, last = floor_time("first", _HOUR) + hour, floor_time("last", _HOUR)
    ends = span.select(F.explode(F.when(first <= last, F.sequence(first, last, hour))).alias("hour_end"))
    ids = F.explode(F.array(*[F.lit(a) for a in TRACKED_ASSETS])).alias("id")
    grid = ends.select(ids, "hour_end", F.lit(None).cast("timestamp").alias("newest"), F.lit(True).alias("asked"))

    ok = ok_quotes(messages(spark, root, topics=TRACKED_TOPICS), dedup=False).where(F.col("last_updated") <= F.col("timestamp"))
    received = ok.groupBy("id", ceil_time("timestamp", _HOUR).alias("hour_end")).agg(F.max("last_updated").alias("newest"))
    hours = grid.unionByName(received.withColumn("asked", F.lit(False))).groupBy("id", "hour_end").agg(F.max("newest").alias("newest"), F.max("asked").alias("asked"))
    so_far = Window.partitionBy("id").orderBy("hour_end").rowsBetween(Window.unboundedPreceding, 0)
    return hours.withColumn("newest_quote_at", F.max("newest").over(so_far)).where("asked").select(
        "id", (F.col("hour_end") - hour).alias("hour_start"), "newest_quote_at", seconds_between("hour_end", "newest_quote_at").alias("age_seconds")
    )


def bot_backtest(spark: SparkSession, root: str) -> DataFrame:
    """How often half-hourly signals for the tracked assets would have been right, by day.

    At each half hour the bot looks at the directions of the last two price moves and
    predicts what followed such moves more often so far. Quotes are first reduced to
    the last price of each half hour; the windows go over those.
    """
    quotes = clean(spark, root).where(F.col("id").isin(list(TRACKED_ASSETS)))
    closes = quotes.groupBy("id", ceil_time("last_updated", _HALF_HOUR).alias("end")).agg(F.max_by("current_price", "last_updated").alias("close"))
    by_time = Window.partitionBy("id").orderBy("end")
    p = [F.lag("close", i).over(by_time) for i in range(1, 4)]
    runs = closes.select(
        "id", "end", (F.col("close") > p[0]).cast("long").alias("rose"),
        F.coalesce(F.signum(p[0] - p[1]), F.lit(0.0)).alias("move"), F.coalesce(F.signum(p[1] - p[2]), F.lit(0.0)).alias("move_before"),
    ).where("rose is not null")
    # A run's outcome is known half an hour later, which is when the next run starts at the earliest.
    known = Window.partitionBy("id", "move", "move_before").orderBy("end").rowsBetween(Window.unboundedPreceding, -1)
    predicted = F.coalesce((F.avg("rose").over(known) > 0.5).cast("long"), F.lit(0))
    judged = runs.withColumn("hit", (predicted == F.col("rose")).cast("long"))
    days = judged.groupBy("id", utc_day(F.col("end") - F.expr("INTERVAL 30 MINUTES")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_runs"), F.sum("rose").alias("n_rose"), F.sum("hit").alias("n_hits")
    )
    return days.withColumn("hit_rate", F.col("n_hits") / F.col("n_runs"))
