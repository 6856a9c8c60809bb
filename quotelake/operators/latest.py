"""Reduce quotes to one row per key: the latest-quote table's semantics.

Three policies decide what "latest" means:

* ``merge`` (default): per column, the last non-null value in arrival order.
  This is what a partial-update upsert of each message in turn leaves behind.
* ``replace``: the whole row of the last message in arrival order.
* ``event_time``: the whole row with the greatest quote time (null lowest),
  ties broken by arrival order; a stale quote arriving last never wins.

All three are ``max_by`` aggregates, which Spark computes partially before the
shuffle, so a hot key costs one row per map task, not one task for all its rows.
They are idempotent, so identical copies of a message need no dedup first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

POLICIES = ("merge", "replace", "event_time")

# Sorts below every real time: a null quote time loses to any time.
_NO_TIME = -(2**63)


def latest_per_key(
    df: DataFrame,
    key: str,
    values: Sequence[str],
    order: Column,
    policy: str = "merge",
    time_col: str = "timestamp",
) -> DataFrame:
    """One row per non-null ``key`` holding ``values`` chosen by ``policy``.

    ``order`` is the arrival order, a column whose values are unique per row.
    """
    if policy not in POLICIES:
        raise ValueError(f"policy must be one of {POLICIES}")
    df = df.where(F.col(key).isNotNull())
    if policy == "merge":
        aggs = [F.max_by(F.col(c), F.when(F.col(c).isNotNull(), order)).alias(c) for c in values]
        return df.groupBy(key).agg(*aggs)
    row = F.struct(*[F.col(c) for c in values])
    if policy == "replace":
        rank = order
    else:
        rank = F.struct(F.coalesce(F.unix_micros(F.col(time_col)), F.lit(_NO_TIME)).alias("t"), order.alias("o"))
    return df.groupBy(key).agg(F.max_by(row, rank).alias("_row")).select(key, *[F.col("_row")[c].alias(c) for c in values])


def merge_with_order(
    df: DataFrame, key: str, values: Sequence[str], order: Column
) -> DataFrame:
    """``merge`` keeping, per column, the order value it won with (``<col>__ord``).

    Storing the winning order lets later batches merge into a stored table with
    the same result whatever the batch split or replay: a stored value is
    replaced only by a value that arrived later.
    """
    df = df.where(F.col(key).isNotNull())
    pairs = []
    for c in values:
        ranked = F.when(F.col(c).isNotNull(), F.struct(order.alias("o"), F.col(c).alias("v")))
        pairs.append(F.max_by(ranked, F.when(F.col(c).isNotNull(), order)).alias(f"{c}__pair"))
    out = df.groupBy(key).agg(*pairs)
    cols = [key]
    for c in values:
        cols += [F.col(f"{c}__pair")["v"].alias(c), F.col(f"{c}__pair")["o"].alias(f"{c}__ord")]
    return out.select(*cols)
