"""Schemas, column mappings and the fixed values of the quote data model."""

from __future__ import annotations

from pyspark.sql import types as T

# The assets whose quotes are published and kept in the latest table.
TRACKED_ASSETS = ("bitcoin", "ethereum", "solana", "tether")

# A topic name is this prefix followed by the asset id.
TOPIC_PREFIX = "crypto_"

TRACKED_TOPICS = tuple(TOPIC_PREFIX + a for a in TRACKED_ASSETS)

# The fixed seven-field quote decoded from every message value.
QUOTE_FIELDS = (
    ("id", T.StringType()),
    ("symbol", T.StringType()),
    ("name", T.StringType()),
    ("current_price", T.DoubleType()),
    ("market_cap", T.DoubleType()),
    ("total_volume", T.DoubleType()),
    ("last_updated", T.TimestampType()),
)
QUOTE_NAMES = tuple(n for n, _ in QUOTE_FIELDS)
QUOTE = T.StructType([T.StructField(n, t, True) for n, t in QUOTE_FIELDS])

# Message envelope of the topic log (the message broker's record layout).
ENVELOPE = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)
ENVELOPE_NAMES = tuple(f.name for f in ENVELOPE.fields)

# A message's position in the log; copies landed twice share it.
POSITION = ("topic", "partition", "offset")

# Landed market-API responses.
SNAPSHOT = T.StructType(
    [
        T.StructField("snapshot_id", T.LongType(), True),
        T.StructField("fetched_at", T.TimestampType(), True),
        T.StructField("http_status", T.IntegerType(), True),
        T.StructField("body", T.StringType(), True),
        T.StructField("source_file", T.StringType(), True),
    ]
)

# Quote field -> column of the history table, in table order.
HISTORY_MAPPING = (
    ("id", "currency"),
    ("last_updated", "dates"),
    ("current_price", "price"),
    ("total_volume", "volume"),
    ("market_cap", "market_cap"),
)
HISTORY_COLUMNS = tuple(c for _, c in HISTORY_MAPPING)
HISTORY = T.StructType(
    [
        T.StructField("currency", T.StringType(), True),
        T.StructField("dates", T.TimestampType(), True),
        T.StructField("price", T.DoubleType(), True),
        T.StructField("volume", T.DoubleType(), True),
        T.StructField("market_cap", T.DoubleType(), True),
    ]
)

# Quote field -> column of the latest-quote table, in table order.
LATEST_MAPPING = (
    ("id", "currency"),
    ("last_updated", "timestamp"),
    ("current_price", "price"),
    ("total_volume", "volume"),
    ("market_cap", "market_cap"),
)
LATEST_COLUMNS = tuple(c for _, c in LATEST_MAPPING)
LATEST_VALUE_COLUMNS = ("timestamp", "price", "volume", "market_cap")
LATEST = T.StructType(
    [
        T.StructField("currency", T.StringType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("price", T.DoubleType(), True),
        T.StructField("volume", T.DoubleType(), True),
        T.StructField("market_cap", T.DoubleType(), True),
    ]
)
