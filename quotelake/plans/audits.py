"""Data-quality and bookkeeping jobs over the topic log and the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.functions.json import json_object_map, value_text
from quotelake.functions.time import seconds_between
from quotelake.operators.decode import history_rows, parsed_once, with_quote
from quotelake.operators.quality import ok_quotes, validated
from quotelake.operators.sequence import nearest_rank, with_neighbors, with_running
from quotelake.plans.common import LATEST_QUOTES, LISTINGS, PRICE_HISTORY, clean, messages, table
from quotelake.schemas import HISTORY_COLUMNS, POSITION, QUOTE_NAMES, TOPIC_PREFIX
from quotelake.session import new_work_dir
from quotelake.sinks.tables import VersionedTable
from quotelake.sources.topic_log import arrival_order, distinct_messages


def message_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct message with ``reason``: ``ok`` or the first reason it cannot be used.

    Written as a table with a folder per reason: those other than ``reason=ok`` are the
    quarantine, and later jobs can read the usable messages alone.
    """
    reasons = distinct_messages(validated(messages(spark, root), keep=()).select(*POSITION, "reason"))
    path = f"{new_work_dir(spark, 'message_quarantine')}/messages"
    reasons.write.partitionBy("reason").parquet(path)
    return spark.read.schema(reasons.schema).parquet(path)


def clean_quotes(spark: SparkSession, root: str) -> DataFrame:
    """Usable quotes, one per (id, last_updated), resends and re-landed copies collapsed."""
    return clean(spark, root)


def null_field_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per topic: distinct messages and the null count of each decoded quote field."""
    q = with_quote(messages(spark, root), POSITION).withColumnRenamed("quote", "q")
    q = distinct_messages(q.select(*POSITION, *[F.col("q")[n].isNull().alias(n) for n in QUOTE_NAMES]))
    return q.groupBy("topic").agg(
        F.count(F.lit(1)).alias("n_messages"),
        *[F.sum(F.col(n).cast("long")).alias(f"null_{n}") for n in QUOTE_NAMES],
    )


def topic_id_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Messages whose decoded id differs from the id their topic names."""
    log = messages(spark, root)
    q = with_quote(log, POSITION).select(*POSITION, F.col("quote.id").alias("id")).where(F.col("id").isNotNull())
    expected = F.when(F.col("topic").startswith(TOPIC_PREFIX), F.substring(F.col("topic"), len(TOPIC_PREFIX) + 1, 1 << 30))
    return distinct_messages(q.where(expected.isNull() | (expected != F.col("id"))))


def offset_gap_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per topic partition: offset range, distinct offsets present and offsets missing."""
    log = messages(spark, root).select("topic", "partition", "offset")
    per = distinct_messages(log).groupBy("topic", "partition").agg(
        F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"), F.count(F.lit(1)).alias("n_messages")
    )
    return per.withColumn("n_missing", F.col("max_offset") - F.col("min_offset") + 1 - F.col("n_messages"))


def duplicate_message_report(spark: SparkSession, root: str) -> DataFrame:
    """Quotes sent more than once: distinct messages on one topic with byte-identical values.

    Values are grouped by their SHA-256 digest and length, so the grouping
    shuffle carries 36 bytes per message instead of values of up to tens of
    kilobytes; the value bytes of each reported group are fetched once at the
    end by position.
    """
    log = messages(spark, root).where(F.col("value").isNotNull() & (F.length("value") > 0))
    digest = F.struct(F.sha2(F.col("value"), 256).alias("h"), F.length("value").alias("n"))
    d = distinct_messages(log.select(*POSITION, "timestamp", digest.alias("d")))
    groups = d.groupBy("topic", "d").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
        F.min(F.struct("partition", "offset")).alias("_pos"),
    ).where(F.col("n_messages") >= 2)
    values = log.select("topic", "partition", "offset", "value")
    picked = groups.select("topic", "n_messages", "first_timestamp", "last_timestamp",
                           F.col("_pos.partition").alias("partition"), F.col("_pos.offset").alias("offset"))
    out = picked.join(values, ["topic", "partition", "offset"]).dropDuplicates(["topic", "partition", "offset"])
    return out.select("topic", "value", "n_messages", "first_timestamp", "last_timestamp")


_QUOTE_NAME_SET = list(QUOTE_NAMES)


def schema_drift_report(spark: SparkSession, root: str) -> DataFrame:
    """Per top-level field name outside the quote schema: messages carrying it, first seen."""
    log = messages(spark, root)
    keys = F.map_keys(json_object_map(value_text("value")))
    d = distinct_messages(parsed_once(log.select(*POSITION, "timestamp", keys.alias("keys"))).where(F.col("keys").isNotNull()))
    names = d.select("timestamp", F.explode(F.array_distinct("keys")).alias("field"))
    names = names.where(~F.col("field").isin(_QUOTE_NAME_SET))
    return names.groupBy("field").agg(F.count(F.lit(1)).alias("n_messages"), F.min("timestamp").alias("first_seen"))


def symbol_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Ticker symbols (lower-cased) shared by two or more listed assets."""
    listings = table(spark, root, LISTINGS).select(F.lower("symbol").alias("symbol"), "asset_id").distinct()
    out = listings.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n_assets"), F.array_sort(F.collect_list("asset_id")).alias("asset_ids")
    )
    return out.where(F.col("n_assets") >= 2)


def listing_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Quoted ids missing from the asset list, and listed assets never quoted."""
    quoted = clean(spark, root).groupBy("id").agg(F.count(F.lit(1)).alias("n_quotes"))
    listed = table(spark, root, LISTINGS).select(F.col("asset_id").alias("id")).distinct()
    unlisted = quoted.join(listed, "id", "left_anti").select("id", F.lit("unlisted").alias("status"), "n_quotes")
    never = listed.join(quoted, "id", "left_anti").select(
        "id", F.lit("never_quoted").alias("status"), F.lit(0).cast("long").alias("n_quotes")
    )
    return unlisted.unionByName(never)


def topic_compaction(spark: SparkSession, root: str) -> DataFrame:
    """The log as a keyed (compacted) topic keeps it: newest message per topic and key.

    A null value is a tombstone and removes its key. Unkeyed messages are not
    part of a compacted log.
    """
    log = messages(spark, root).where(F.col("key").isNotNull())
    row = F.struct("value", "partition", "offset", "timestamp")
    order = F.struct("timestamp", "partition", "offset")
    last = log.groupBy("topic", "key").agg(F.max_by(row, order).alias("r"))
    return last.where(F.col("r.value").isNotNull()).select(
        "topic", "key", F.col("r.value").alias("value"), F.col("r.partition").alias("partition"),
        F.col("r.offset").alias("offset"), F.col("r.timestamp").alias("timestamp"),
    )


def asset_dimension(spark: SparkSession, root: str) -> DataFrame:
    """One row per quoted id: newest symbol and name, counts, first/last seen, listed flag."""
    cq = clean(spark, root)
    per = cq.groupBy("id").agg(
        F.max_by(F.struct("symbol", "name"), "last_updated").alias("sn"),
        F.count(F.lit(1)).alias("n_quotes"),
        F.min("last_updated").alias("first_seen"),
        F.max("last_updated").alias("last_seen"),
    )
    listed = table(spark, root, LISTINGS).select(F.col("asset_id").alias("id"), F.lit(True).alias("listed")).distinct()
    out = per.join(listed, "id", "left")
    return out.select(
        "id", F.col("sn.symbol").alias("symbol"), F.col("sn.name").alias("name"), "n_quotes",
        "first_seen", "last_seen", F.coalesce("listed", F.lit(False)).alias("listed"),
    )


def history_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Distinct history rows (null equals null) with how often each was stored."""
    h = table(spark, root, PRICE_HISTORY)
    return h.groupBy(*HISTORY_COLUMNS).agg(F.count(F.lit(1)).alias("n_copies"))


def _values_nulls_low():
    """(price, volume, market_cap) as a sort key where null sorts below any value."""
    return F.struct(
        F.col("price").isNotNull().alias("a"), F.col("price").alias("price"),
        F.col("volume").isNotNull().alias("b"), F.col("volume").alias("volume"),
        F.col("market_cap").isNotNull().alias("c"), F.col("market_cap").alias("market_cap"),
    )


def latest_from_history(spark: SparkSession, root: str) -> DataFrame:
    """Latest-table rows rebuilt from history: newest dates per currency, then greatest values."""
    h = table(spark, root, PRICE_HISTORY).where(F.col("currency").isNotNull())
    rank = F.struct(F.col("dates").isNotNull().alias("has"), F.col("dates").alias("d"), _values_nulls_low().alias("v"))
    best = h.groupBy("currency").agg(F.max_by(F.struct("dates", "price", "volume", "market_cap"), rank).alias("r"))
    return best.select(
        "currency", F.col("r.dates").alias("timestamp"), F.col("r.price").alias("price"),
        F.col("r.volume").alias("volume"), F.col("r.market_cap").alias("market_cap"),
    )


def history_idempotent_merge(spark: SparkSession, root: str) -> DataFrame:
    """History keyed by (currency, dates): incoming bitcoin-topic rows win over stored ones.

    Incoming: the bitcoin topic's history rows, the last in arrival order per key.
    Stored: price_history, the greatest (price, volume, market_cap) per key.
    Rows without currency or dates are set aside. The merged table is written and read
    back. Merging again gives the same table.
    """
    values = F.struct("price", "volume", "market_cap")
    log = messages(spark, root, topics=["crypto_bitcoin"])
    incoming = history_rows(log, keep=("timestamp", *POSITION)).where(
        F.col("currency").isNotNull() & F.col("dates").isNotNull()
    )
    inc = incoming.groupBy("currency", "dates").agg(F.max_by(values, arrival_order()).alias("v"), F.lit(1).alias("src"))
    stored = table(spark, root, PRICE_HISTORY).where(F.col("currency").isNotNull() & F.col("dates").isNotNull())
    old = stored.groupBy("currency", "dates").agg(F.max_by(values, _values_nulls_low()).alias("v"), F.lit(0).alias("src"))
    both = inc.unionByName(old)
    merged = both.groupBy("currency", "dates").agg(F.max_by("v", "src").alias("v"))
    target = VersionedTable(f"{new_work_dir(spark, 'history_idempotent_merge')}/history")
    target.write(merged.select("currency", "dates", "v.price", "v.volume", "v.market_cap"), 0)
    return target.read(spark)


def latest_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Each stored latest row against the newest clean quote of its currency in the log."""
    # clean quotes hold one row per (id, last_updated), already the earliest arrival
    newest = clean(spark, root).groupBy("id").agg(
        F.max("last_updated").alias("log_timestamp"),
        F.max_by("current_price", "last_updated").alias("log_price"),
    )
    stored = table(spark, root, LATEST_QUOTES)
    out = stored.join(newest, stored["currency"] == newest["id"], "left")
    newer = F.col("log_timestamp").isNotNull() & (F.col("timestamp").isNull() | (F.col("log_timestamp") > F.col("timestamp")))
    return out.select(
        "currency", F.col("timestamp").alias("table_timestamp"), "log_timestamp", "log_price", newer.alias("newer_in_log")
    )


def stale_assets(spark: SparkSession, root: str, max_age_minutes: int = 15) -> DataFrame:
    """Each listed (not delisted) asset's newest clean quote time and whether it is stale."""
    listed = table(spark, root, LISTINGS).where(F.col("delisted_at").isNull()).select("asset_id")
    last = clean(spark, root).groupBy("id").agg(F.max("last_updated").alias("last_quote_at"))
    ref = messages(spark, root).agg(F.max("timestamp")).scalar()
    out = listed.join(last, listed["asset_id"] == last["id"], "left").withColumn("ref", ref)
    stale = F.col("last_quote_at").isNull() | (
        F.col("last_quote_at") < F.col("ref") - F.expr(f"INTERVAL {int(max_age_minutes)} MINUTES")
    )
    return out.select("asset_id", "last_quote_at", stale.alias("stale"))


def ingest_lag_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per topic: count, min, max, mean and nearest-rank p50 / p99 of message lag in seconds."""
    ok = ok_quotes(messages(spark, root), keep=("timestamp",))
    lags = ok.select("topic", seconds_between("timestamp", "last_updated").alias("lag"))
    basic = lags.groupBy("topic").agg(
        F.count(F.lit(1)).alias("n"), F.min("lag").alias("min_lag"), F.max("lag").alias("max_lag"), F.avg("lag").alias("mean_lag")
    )
    pct = nearest_rank(lags, "topic", "lag", {"p50_lag": (1, 2), "p99_lag": (99, 100)})
    return basic.join(pct, "topic").select("topic", "n", "min_lag", "max_lag", "mean_lag", "p50_lag", "p99_lag")


_OFFSET_BUCKET = 1 << 20


def partition_order_check(spark: SparkSession, root: str) -> DataFrame:
    """Per topic partition: messages whose timestamp steps back from the previous offset's."""
    log = distinct_messages(messages(spark, root).select("topic", "partition", "offset", "timestamp"))
    log = log.withColumn("_b", F.floor(F.col("offset") / _OFFSET_BUCKET))
    n = with_neighbors(log, ["topic", "partition"], ["offset"], "_b", ["timestamp"], prev=True)
    back = seconds_between("prev_timestamp", "timestamp")
    step = F.when(F.col("timestamp") < F.col("prev_timestamp"), back)
    return n.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count(step).alias("n_backsteps"),
        F.coalesce(F.max(step), F.lit(0.0)).alias("max_backstep_seconds"),
    )


def late_quote_report(spark: SparkSession, root: str) -> DataFrame:
    """Usable messages that arrived after a newer quote of the same id (stale overwrites)."""
    ok = ok_quotes(messages(spark, root), keep=("timestamp",))
    ok = ok.withColumn("_day", F.floor(F.unix_micros("timestamp") / F.lit(86_400 * 1_000_000)))
    run = with_running(
        ok, ["id"], ["timestamp", "topic", "partition", "offset"], "_day", "last_updated", "newest_before",
        how="max", include_current=False,
    )
    late = run.where(F.col("newest_before") > F.col("last_updated"))
    return late.select(
        *POSITION, "id", "last_updated", "newest_before",
        seconds_between("newest_before", "last_updated").alias("behind_seconds"),
    )


# Reference SQL (DuckDB dialect, tables registered as views under their names)
# for the jobs above whose result plain SQL can state. Tests compare the jobs
# with these.

OFFSET_GAPS_SQL = """
SELECT topic, "partition", min("offset") AS min_offset, max("offset") AS max_offset,
       count(DISTINCT "offset") AS n_messages,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS n_missing
FROM quote_messages
GROUP BY topic, "partition"
"""

PARTITION_BACKSTEPS_SQL = """
WITH m AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM quote_messages),
s AS (
  SELECT *, lag("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS prev FROM m
)
SELECT topic, "partition", count(*) AS n_messages,
       count(*) FILTER (WHERE "timestamp" < prev) AS n_backsteps,
       coalesce(max((epoch_us(prev) - epoch_us("timestamp")) / 1e6) FILTER (WHERE "timestamp" < prev), 0.0)
         AS max_backstep_seconds
FROM s
GROUP BY topic, "partition"
"""

DUPLICATE_VALUES_SQL = """
WITH d AS (
  SELECT DISTINCT topic, "partition", "offset", value, "timestamp"
  FROM quote_messages WHERE value IS NOT NULL AND octet_length(value) > 0
)
SELECT topic, value, count(*) AS n_messages, min("timestamp") AS first_timestamp, max("timestamp") AS last_timestamp
FROM d
GROUP BY topic, value
HAVING count(*) >= 2
"""

SYMBOL_COLLISIONS_SQL = """
SELECT lower(symbol) AS symbol, count(DISTINCT asset_id) AS n_assets, list_sort(list(DISTINCT asset_id)) AS asset_ids
FROM asset_listings
GROUP BY lower(symbol)
HAVING count(DISTINCT asset_id) >= 2
"""

TOPIC_COMPACTION_SQL = """
WITH d AS (SELECT DISTINCT * FROM quote_messages WHERE key IS NOT NULL),
l AS (
  SELECT *, row_number() OVER (PARTITION BY topic, key ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) AS rn
  FROM d
)
SELECT topic, key, value, "partition", "offset", "timestamp" FROM l WHERE rn = 1 AND value IS NOT NULL
"""

HISTORY_COPIES_SQL = """
SELECT currency, dates, price, volume, market_cap, count(*) AS n_copies
FROM price_history
GROUP BY currency, dates, price, volume, market_cap
"""

LATEST_FROM_HISTORY_SQL = """
SELECT currency, dates AS "timestamp", price, volume, market_cap
FROM price_history
WHERE currency IS NOT NULL
QUALIFY row_number() OVER (
  PARTITION BY currency
  ORDER BY dates DESC NULLS LAST, price DESC NULLS LAST, volume DESC NULLS LAST, market_cap DESC NULLS LAST
) = 1
"""
