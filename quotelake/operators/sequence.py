"""Ordered per-key operations that stay parallel when one key is huge.

A window over a whole key (``partitionBy("id").orderBy(t)``) puts every row of
that key in one task; one asset can hold a third of the data. These helpers
split each key's sequence into buckets (for example UTC days of quote time),
run the window inside ``(key, bucket)``, and carry what crosses a bucket border
from a per-bucket summary. The summary has one row per key and bucket, so the
only per-key window runs over bucket counts, not over data rows.

For neighbours, the summary is joined back on ``(key, bucket)``; the window then
reuses the join's partitioning, so the data is shuffled once. When the summary is
small, adaptive execution turns the join into a broadcast after measuring it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order_struct(order: Sequence[str]) -> Column:
    return F.struct(*[F.col(c) for c in order])


def with_neighbors(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: str,
    cols: Sequence[str],
    prev: bool = True,
    nxt: bool = False,
) -> DataFrame:
    """Add ``prev_<c>`` / ``next_<c>`` for ``cols``: the neighbouring row of the same key in ``order``.

    ``order`` must be unique within a key and must not decrease across buckets.
    """
    keys, part = list(keys), list(keys) + [bucket]
    payload = F.struct(*[F.col(c).alias(c) for c in cols])
    okey = _order_struct(order)
    aggs = []
    if prev:
        aggs.append(F.max_by(payload, okey).alias("_last"))
    if nxt:
        aggs.append(F.min_by(payload, okey).alias("_first"))
    summary = df.groupBy(*part).agg(*aggs)
    ws = Window.partitionBy(*keys).orderBy(bucket)
    carried = []
    if prev:
        carried.append(F.lag("_last").over(ws).alias("_carry_prev"))
    if nxt:
        carried.append(F.lead("_first").over(ws).alias("_carry_next"))
    summary = summary.select(*part, *carried)
    out = df.join(summary, part, "left")
    w = Window.partitionBy(*part).orderBy(*order)
    if prev:
        out = out.withColumn("_p", F.coalesce(F.lag(payload).over(w), F.col("_carry_prev")))
    if nxt:
        out = out.withColumn("_n", F.coalesce(F.lead(payload).over(w), F.col("_carry_next")))
    extra = []
    if prev:
        extra += [F.col("_p")[c].alias(f"prev_{c}") for c in cols]
    if nxt:
        extra += [F.col("_n")[c].alias(f"next_{c}") for c in cols]
    return out.select(*df.columns, *extra)


def with_running(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: str,
    col: str,
    out: str,
    how: str = "max",
    include_current: bool = True,
) -> DataFrame:
    """Add ``out``: the running ``max`` or ``sum`` of ``col`` per key in ``order``.

    With ``include_current=False`` the current row is left out (strictly earlier rows).
    Rows with nothing before them get null for ``max`` and 0 for ``sum``.
    """
    keys, part = list(keys), list(keys) + [bucket]
    agg = {"max": F.max, "sum": F.sum}[how]
    summary = df.groupBy(*part).agg(agg(col).alias("_bucket_agg"))
    ws = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    # the carry enters its bucket as a first row, so rows are sorted once, not for a join and again for the window
    carries = summary.select(*part, agg("_bucket_agg").over(ws).alias("_carry"), F.lit(False).alias("_is_row"))
    both = df.withColumn("_is_row", F.lit(True)).unionByName(carries, allowMissingColumns=True)
    w = Window.partitionBy(*part).orderBy("_is_row", *order)
    value = agg(F.coalesce("_carry", col)).over(w.rowsBetween(Window.unboundedPreceding, 0 if include_current else -1))
    if how == "sum":
        value = F.coalesce(value, F.lit(0))
    return both.withColumn(out, value).where("_is_row").select(*df.columns, out)


def nearest_rank(
    df: DataFrame,
    group: str,
    value: str,
    fractions: dict[str, tuple[int, int]],
) -> DataFrame:
    """Exact nearest-rank percentiles per ``group``, without holding a group in one task.

    ``fractions`` maps an output name to ``(num, den)``: the smallest value such
    that at least ``num/den`` of the group's values are at most it, i.e. the
    ``ceil(n * num / den)``-th smallest. Rows are range-partitioned on
    ``(group, value)``, so a large group spans many tasks; each row's rank is
    its rank within its range partition plus the counts of the group in the
    partitions before it (a small per-partition table).
    """
    ranged = df.select(group, value).where(F.col(value).isNotNull()).repartitionByRange(group, value)
    ranged = ranged.withColumn("_pid", F.spark_partition_id())
    counts = ranged.groupBy(group, "_pid").agg(F.count(F.lit(1)).alias("_c"))
    wc = Window.partitionBy(group).orderBy("_pid")
    counts = counts.select(
        group,
        "_pid",
        F.coalesce(F.sum("_c").over(wc.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
        F.sum("_c").over(Window.partitionBy(group)).alias("_n"),
    )
    local = Window.partitionBy("_pid", group).orderBy(value)
    ranked = ranged.join(counts, [group, "_pid"]).withColumn("_rank", F.row_number().over(local) + F.col("_before"))
    picks = []
    for name, (num, den) in fractions.items():
        target = F.greatest(F.lit(1), F.floor((F.col("_n") * num + (den - 1)) / den))
        picks.append(F.max(F.when(F.col("_rank") == target, F.col(value))).alias(name))
    wanted = None
    for num, den in fractions.values():
        t = F.col("_rank") == F.greatest(F.lit(1), F.floor((F.col("_n") * num + (den - 1)) / den))
        wanted = t if wanted is None else (wanted | t)
    return ranked.where(wanted).groupBy(group).agg(*picks)


def range_window(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    window_seconds: int,
    bucket_seconds: int,
    aggs: dict[str, str | Callable[[Column], Column]],
    value: str,
) -> DataFrame:
    """Aggregates of ``value`` over ``(t - window, t]`` per key, for every row.

    ``aggs`` maps an output column to ``"count"``, ``"avg"`` or ``"stddev_samp"``,
    or to a function of the value column for any other aggregate. If all are
    names, the cost per row does not depend on how many rows a window holds
    (``_merged_window``). Functions read each row's whole window again, so keep
    them for sparse series.

    For functions, rows are split into ``(key, time bucket)`` partitions; each
    bucket also gets the rows of the previous bucket that fall inside the window
    of its first rows (the halo), so the frame is complete without one task per
    key. The halo is ``window / bucket`` of the data; choose ``bucket >= window``.
    """
    if bucket_seconds < window_seconds:
        raise ValueError("bucket_seconds must be at least window_seconds")
    window_us = window_seconds * 1_000_000
    if all(isinstance(fn, str) for fn in aggs.values()):
        return _merged_window(df, keys, time_col, window_us, aggs, value)
    both = _with_halo(df, time_col, window_us, bucket_seconds * 1_000_000)
    w = Window.partitionBy(*keys, "_b").orderBy("_us").rangeBetween(-(window_us - 1), 0)
    out = both
    for name, fn in aggs.items():
        out = out.withColumn(name, (getattr(F, fn) if isinstance(fn, str) else fn)(F.col(value)).over(w))
    return out.where(F.col("_own")).drop("_b", "_own", "_us")


def _with_halo(df: DataFrame, time_col: str, window_us: int, bucket_us: int) -> DataFrame:
    """Each row in its own time bucket ``_b`` (``_own``) and in the next one if windows there reach back to it."""
    us = F.unix_micros(F.col(time_col))
    first, last = (t - F.pmod(t, F.lit(bucket_us)) for t in (us, us + F.lit(window_us - 1)))
    # explode_outer keeps rows without a time
    out = df.select("*", us.alias("_us"), F.explode_outer(F.sequence(first, last, F.lit(bucket_us))).alias("_b"))
    return out.withColumn("_own", F.coalesce(F.col("_b") <= F.col("_us"), F.lit(True)))


def _merged_window(
    df: DataFrame, keys: Sequence[str], time_col: str, window_us: int, aggs: dict[str, str], value: str
) -> DataFrame:
    """``range_window`` for counts, means and standard deviations, at a constant cost per row.

    Time is cut into buckets as long as the window, so a window is the end of
    one bucket and the start of the next. Both parts are running aggregates, one
    forwards and one backwards in time, and are merged per row. Nothing is ever
    subtracted, so one extreme value does not blur the windows after it.
    """
    both = _with_halo(df, time_col, window_us, window_us)
    # the time at which a row enters the windows of its own bucket, or leaves those of the next
    both = both.withColumn("_at", F.when(F.col("_own"), F.col("_us")).otherwise(F.col("_us") + F.lit(window_us)))
    part = Window.partitionBy(*keys, "_b")
    started = part.orderBy("_at").rangeBetween(Window.unboundedPreceding, 0)
    # latest first, as Spark only keeps running aggregates for frames that begin at the first row
    staying = part.orderBy(F.col("_at").desc()).rangeBetween(Window.unboundedPreceding, -1)
    number = F.col(value).cast("double")
    for side, w, v in (("new", started, F.when(F.col("_own"), number)), ("old", staying, F.when(~F.col("_own"), number))):
        both = both.withColumns({
            f"_n_{side}": F.count(v).over(w),
            f"_sum_{side}": F.coalesce(F.sum(v).over(w), F.lit(0.0)),
            f"_var_{side}": F.coalesce(F.var_pop(v).over(w), F.lit(0.0)),
        })
    n_new, n_old = F.col("_n_new"), F.col("_n_old")
    n = n_new + n_old
    apart = F.col("_sum_new") / n_new - F.col("_sum_old") / n_old
    between = F.when((n_new > 0) & (n_old > 0), apart * apart * n_new * n_old / n).otherwise(0.0)
    squares = F.col("_var_new") * n_new + F.col("_var_old") * n_old + between
    merged = {
        "count": n,
        "avg": F.when(n > 0, (F.col("_sum_new") + F.col("_sum_old")) / n),
        "stddev_samp": F.when(n > 1, F.sqrt(squares / (n - 1))),
    }
    return both.where(F.col("_own")).select(*df.columns, *[merged[fn].alias(name) for name, fn in aggs.items()])


def ema(
    df: DataFrame,
    key: str,
    time_col: str,
    value: str,
    alpha: float,
    bucket_seconds: int = 7 * 86_400,
) -> DataFrame:
    """Exponential moving average per key in time order: e1 = v1, ek = a*vk + (1-a)*e(k-1).

    A recurrence has no built-in window function, so it runs in two levels:
    each ``(key, bucket)`` computes its run from a zero start in pandas
    (``applyInPandas``, one bucket per call); a second pass chains the bucket
    ends per key over the small per-bucket table; each row then adds its decayed
    carry-in: ``e = (1-a)^m * carry + local``.
    """
    decay = 1.0 - alpha
    b = F.floor(F.unix_micros(F.col(time_col)) / F.lit(bucket_seconds * 1_000_000)).cast("long")
    base = df.select(key, time_col, value).withColumn("_b", b)
    key_type = df.schema[key].dataType.simpleString()
    local_schema = f"{key} {key_type}, {time_col} timestamp, {value} double, _b long, _m long, _local double"

    def local_run(pdf):
        import numpy as np
        import pandas as pd

        pdf = pdf.sort_values(time_col, kind="stable")
        v = pdf[value].to_numpy(dtype="float64")
        # ewm with adjust=False is the same recurrence; a leading 0 makes it start from zero
        run = pd.Series(np.concatenate([[0.0], v])).ewm(alpha=alpha, adjust=False).mean().to_numpy()[1:]
        pdf = pdf.assign(_m=np.arange(1, len(v) + 1, dtype="int64"), _local=run)
        return pdf[[key, time_col, value, "_b", "_m", "_local"]]

    local = base.groupBy(key, "_b").applyInPandas(local_run, local_schema)
    ends = local.groupBy(key, "_b").agg(
        F.max("_m").alias("_n"),
        F.max_by("_local", "_m").alias("_end"),
        F.min_by(F.col(value), F.col(time_col)).alias("_first"),
    )
    carry_schema = f"{key} {key_type}, _b long, _carry double"

    def chain(pdf):
        pdf = pdf.sort_values("_b", kind="stable")
        carries = []
        carry = float(pdf["_first"].iloc[0])  # e1 = v1 means a carry-in equal to v1
        for n, end in zip(pdf["_n"], pdf["_end"]):
            carries.append(carry)
            carry = decay ** int(n) * carry + float(end)
        return pdf.assign(_carry=carries)[[key, "_b", "_carry"]]

    carries = ends.groupBy(key).applyInPandas(chain, carry_schema)
    out = local.join(carries, [key, "_b"])
    value_col = F.pow(F.lit(decay), F.col("_m").cast("double")) * F.col("_carry") + F.col("_local")
    return out.select(key, time_col, value_col.alias("ema"))
