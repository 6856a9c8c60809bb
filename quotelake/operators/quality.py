"""Message validation and the clean quote set that analytics jobs build on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotelake.operators.decode import with_quote
from quotelake.schemas import POSITION, QUOTE_NAMES, TOPIC_PREFIX
from quotelake.sources.topic_log import arrival_order, distinct_messages

# Reasons a message cannot be used, in the order they are tested.
REASONS = ("null_value", "bad_json", "missing_id", "topic_mismatch", "bad_price", "bad_time")
OK = "ok"


def reason_column(empty: Column, topic: Column, quote: Column) -> Column:
    """The first reason that applies to a message (``empty``: value null or empty), or ``ok``."""
    price = quote["current_price"]
    return (
        F.when(empty, F.lit("null_value"))
        .when(quote.isNull(), F.lit("bad_json"))
        .when(quote["id"].isNull(), F.lit("missing_id"))
        .when(topic != F.concat(F.lit(TOPIC_PREFIX), quote["id"]), F.lit("topic_mismatch"))
        .when(
            price.isNull() | F.isnan(price) | (F.abs(price) == F.lit(float("inf"))) | (price <= 0),
            F.lit("bad_price"),
        )
        .when(quote["last_updated"].isNull(), F.lit("bad_time"))
        .otherwise(F.lit(OK))
    )


def validated(
    messages: DataFrame, keep: tuple[str, ...] = ("timestamp",), extra: tuple[tuple[str, T.DataType], ...] = ()
) -> DataFrame:
    """Position, ``keep`` columns, the decoded quote's fields and ``reason`` per message row."""
    flagged = messages.withColumn("_empty", F.col("value").isNull() | (F.length("value") == 0))
    df = with_quote(flagged, (*POSITION, *keep, "_empty"), extra)
    return df.select(
        *POSITION,
        *keep,
        reason_column(F.col("_empty"), F.col("topic"), F.col("quote")).alias("reason"),
        *[F.col("quote")[n].alias(n) for n in (*QUOTE_NAMES, *[e for e, _ in extra])],
    )


def ok_quotes(
    messages: DataFrame,
    keep: tuple[str, ...] = ("timestamp",),
    dedup: bool = True,
    extra: tuple[tuple[str, T.DataType], ...] = (),
) -> DataFrame:
    """Usable messages (reason ``ok``), decoded, one row per position when ``dedup``."""
    df = validated(messages, keep, extra).where(F.col("reason") == OK).drop("reason")
    return distinct_messages(df) if dedup else df


def clean_quotes(
    messages: DataFrame, extra: tuple[tuple[str, T.DataType], ...] = (), only: tuple[str, ...] | None = None
) -> DataFrame:
    """One row per (id, last_updated) among usable messages.

    The fields come from the earliest message in arrival order; ``n_copies``
    counts the distinct usable messages sharing the pair (resends included).
    The position dedup and the pair grouping both aggregate partially before
    their shuffle, and move only the narrow decoded columns.

    ``only`` names the fields wanted beside ``id`` and ``last_updated``. Nothing
    is counted then, so the pair grouping also collapses copies of a message, and
    the quotes are shuffled and sorted once, without their other fields.
    """
    if only is not None:
        usable = ok_quotes(messages, keep=("timestamp",), dedup=False, extra=extra)
        # arrival order within one id, whose usable messages all have the same topic
        first = F.min_by(F.struct(*only), F.struct("timestamp", "partition", "offset"))
        out = usable.groupBy("id", "last_updated").agg(first.alias("_f"))
        return out.select("id", "last_updated", *[F.col("_f")[c].alias(c) for c in only])
    ok = ok_quotes(messages, keep=("timestamp",), extra=extra)
    fields = ("symbol", "name", "current_price", "market_cap", "total_volume", "topic", "partition", "offset")
    fields += tuple(e for e, _ in extra)
    first = F.min_by(F.struct(*[F.col(c) for c in fields]), arrival_order())
    out = ok.groupBy("id", "last_updated").agg(first.alias("_f"), F.count(F.lit(1)).alias("n_copies"))
    return out.select("id", "last_updated", *[F.col("_f")[c].alias(c) for c in fields], "n_copies")
