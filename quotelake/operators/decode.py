"""Decoding topic messages into quotes and the two table shapes.

Every function works on a batch or a streaming DataFrame in the envelope
schema. None of them drops a row: a bad value decodes to a null quote.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotelake.functions.json import parse_raw, quote_from_raw, value_text
from quotelake.schemas import HISTORY_MAPPING, LATEST_MAPPING, POSITION, QUOTE_NAMES


def parsed_once(df: DataFrame) -> DataFrame:
    """Pin the decoded columns so later filters cannot re-run the JSON parse.

    Catalyst pushes a filter below the projection that computes its columns by
    substituting their expressions, which would evaluate ``from_json`` once in
    the filter and again in the projection (and once more per reference). A
    one-element ``inline`` generator is a boundary filters stay above, so every
    message is parsed exactly once.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


def decode_values(df: DataFrame, keep: Sequence[str] = POSITION) -> DataFrame:
    """``value`` as UTF-8 text (``value_text``) beside the ``keep`` columns."""
    return df.select(*keep, value_text("value").alias("value_text"))


def with_quote(
    df: DataFrame, keep: Sequence[str], extra: tuple[tuple[str, T.DataType], ...] = (), value: str = "value"
) -> DataFrame:
    """``keep`` columns plus the decoded ``quote`` struct, each value parsed exactly once."""
    texts = df.select(*keep, value_text(value).alias("_text"))
    raw = parsed_once(texts.select(*keep, "_text", parse_raw(F.col("_text"), extra).alias("_raw")))
    return raw.select(*keep, quote_from_raw(F.col("_raw"), F.col("_text"), extra).alias("quote"))


def parse_quotes(df: DataFrame, keep: Sequence[str] = POSITION) -> DataFrame:
    """The decoded ``quote`` struct beside the ``keep`` columns."""
    return with_quote(df, keep)


def flatten_quotes(df: DataFrame, keep: Sequence[str] = POSITION) -> DataFrame:
    """The seven quote fields as columns beside ``keep``; the raw value is dropped.

    The value is parsed once even though seven fields are read from it.
    """
    return parse_quotes(df, keep).select(*keep, *[F.col("quote")[n].alias(n) for n in QUOTE_NAMES])


def project(df: DataFrame, mapping: Sequence[tuple[str, str]], keep: Sequence[str] = ()) -> DataFrame:
    """Select and rename flattened quote fields (``mapping`` is field -> column)."""
    return df.select(*keep, *[F.col(src).alias(dst) for src, dst in mapping])


def project_history(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Flattened quotes as history rows: currency, dates, price, volume, market_cap."""
    return project(df, HISTORY_MAPPING, keep)


def project_latest(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Flattened quotes as latest-table rows: currency, timestamp, price, volume, market_cap."""
    return project(df, LATEST_MAPPING, keep)


def history_rows(messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Envelope rows straight to history rows (decode, flatten, rename)."""
    return project_history(flatten_quotes(messages, keep=tuple(keep)), keep)


def latest_rows(messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Envelope rows straight to latest-table rows."""
    return project_latest(flatten_quotes(messages, keep=tuple(keep)), keep)
