"""Shared inputs of the query plans: the tables under one root folder."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from quotelake.operators.quality import clean_quotes as _clean_quotes
from quotelake.session import use_utc
from quotelake.sources.tables import read_table, table_path
from quotelake.sources.topic_log import read_topic_log

MESSAGES = "quote_messages"
SNAPSHOTS = "market_snapshots"
PRICE_HISTORY = "price_history"
LATEST_QUOTES = "latest_quotes"
LISTINGS = "asset_listings"


def messages(spark: SparkSession, root: str, topics: Iterable[str] | None = None, streaming: bool = False) -> DataFrame:
    use_utc(spark)
    return read_topic_log(spark, table_path(root, MESSAGES), topics=topics, streaming=streaming)


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, name)


def clean(spark: SparkSession, root: str) -> DataFrame:
    """The clean quote set of the whole log."""
    return _clean_quotes(messages(spark, root))
