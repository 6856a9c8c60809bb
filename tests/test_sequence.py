"""Bucketed ordered operations against whole-key brute force (pandas)."""

import datetime as dt
import math
import random
import time

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from quotelake.operators.sequence import ema, nearest_rank, range_window, with_neighbors, with_running

BASE = dt.datetime(2025, 11, 1)


def _series(spark, n=400, seed=3):
    rnd = random.Random(seed)
    rows, seen = [], set()
    for _ in range(n):
        key = rnd.choice(["hot", "hot", "hot", "b", "c"])
        t = BASE + dt.timedelta(seconds=rnd.randrange(0, 5 * 86_400))
        if (key, t) in seen:
            continue
        seen.add((key, t))
        rows.append((key, t, round(rnd.uniform(1, 100), 3)))
    df = spark.createDataFrame(rows, "id string, t timestamp, v double")
    # small buckets (6 hours) so that carries across buckets are exercised
    return df.withColumn("_b", F.floor(F.unix_seconds("t") / 21_600).cast("long")), pd.DataFrame(rows, columns=["id", "t", "v"])


def test_neighbors(spark):
    df, pdf = _series(spark)
    got = with_neighbors(df, ["id"], ["t"], "_b", ["t", "v"], prev=True, nxt=True).toPandas()
    pdf = pdf.sort_values(["id", "t"])
    pdf["prev_v"] = pdf.groupby("id")["v"].shift(1)
    pdf["next_v"] = pdf.groupby("id")["v"].shift(-1)
    m = got.merge(pdf, on=["id", "t"], suffixes=("", "_x"))
    assert len(m) == len(pdf)
    assert np.allclose(m["prev_v"].fillna(-1), m["prev_v_x"].fillna(-1))
    assert np.allclose(m["next_v"].fillna(-1), m["next_v_x"].fillna(-1))


def test_running_max_excluding_current(spark):
    df, pdf = _series(spark)
    got = with_running(df, ["id"], ["t"], "_b", "v", "run", how="max", include_current=False).toPandas()
    pdf = pdf.sort_values(["id", "t"])
    pdf["run_x"] = pdf.groupby("id")["v"].transform(lambda s: s.cummax().shift(1))
    m = got.merge(pdf, on=["id", "t"])
    assert np.allclose(m["run"].fillna(-1), m["run_x"].fillna(-1))


def test_range_window_mean_and_count(spark):
    df, pdf = _series(spark)
    got = range_window(
        df.drop("_b"), ["id"], "t", 3_600, 21_600, {"n": lambda c: F.count(c), "m": lambda c: F.avg(c)}, "v"
    ).toPandas()
    rows = []
    for key, g in pdf.groupby("id"):
        for t in g["t"]:
            w = g[(g["t"] > t - pd.Timedelta(hours=1)) & (g["t"] <= t)]
            rows.append((key, t, len(w), w["v"].mean()))
    want = pd.DataFrame(rows, columns=["id", "t", "n_x", "m_x"])
    m = got.merge(want, on=["id", "t"])
    assert len(m) == len(want)
    assert (m["n"] == m["n_x"]).all() and np.allclose(m["m"], m["m_x"])


def test_ema_matches_recurrence(spark):
    df, pdf = _series(spark)
    got = ema(df.drop("_b"), "id", "t", "v", alpha=2 / 13, bucket_seconds=21_600).toPandas()
    rows = []
    for key, g in pdf.sort_values("t").groupby("id"):
        e = None
        for t, v in zip(g["t"], g["v"]):
            e = v if e is None else 2 / 13 * v + 11 / 13 * e
            rows.append((key, t, e))
    want = pd.DataFrame(rows, columns=["id", "t", "ema_x"])
    m = got.merge(want, on=["id", "t"])
    assert len(m) == len(want) and np.allclose(m["ema"], m["ema_x"])


def test_nearest_rank(spark):
    rnd = random.Random(5)
    rows = [(rnd.choice(["a", "a", "a", "b"]), float(rnd.randrange(0, 50))) for _ in range(500)]
    df = spark.createDataFrame(rows, "g string, x double").repartition(7)
    got = {r.g: (r.p50, r.p99) for r in nearest_rank(df, "g", "x", {"p50": (1, 2), "p99": (99, 100)}).collect()}
    for g in ("a", "b"):
        xs = sorted(x for k, x in rows if k == g)
        n = len(xs)
        assert got[g] == (xs[math.ceil(n / 2) - 1], xs[math.ceil(0.99 * n) - 1])


def test_range_window_reads_dense_series_once(spark):
    """A window of every row so far: frames that are read again for each row would take minutes here."""
    n = 300_000
    df = spark.range(n).select(
        F.lit("a").alias("id"), F.timestamp_millis(F.col("id") * 100).alias("t"), (F.col("id") % 2).cast("double").alias("v")
    )
    start = time.monotonic()
    out = range_window(df, ["id"], "t", 86_400, 7 * 86_400, {"n": "count", "m": "avg", "sd": "stddev_samp"}, "v")
    last = out.orderBy(F.col("t").desc()).first()
    assert time.monotonic() - start < 60
    assert last.n == n and last.m == 0.5 and math.isclose(last.sd, math.sqrt(0.25 * n / (n - 1)))


def test_range_window_by_name_equals_functions(spark):
    df, _ = _series(spark)
    # values that are missing, equal times, and one value far above the others
    df = df.drop("_b").withColumn("v", F.when(F.col("v") > 99, 1e12).when(F.col("v") > 20, F.col("v")))
    df = df.unionByName(df.where("v < 40"))
    by_name = range_window(df, ["id"], "t", 3_600, 21_600, {"n": "count", "m": "avg", "sd": "stddev_samp"}, "v")
    functions = {"n": F.count, "m": F.avg, "sd": F.stddev_samp}
    want = range_window(df, ["id"], "t", 3_600, 21_600, functions, "v")
    got, want = (x.orderBy("id", "t", "v").toPandas() for x in (by_name, want))
    assert len(got) == df.count()
    pd.testing.assert_frame_equal(got, want, rtol=1e-9)


def test_running_max_sorts_rows_once(spark):
    df, _ = _series(spark)
    run = with_running(df, ["id"], ["t"], "_b", "v", "run")
    assert "Join" not in run._jdf.queryExecution().optimizedPlan().toString()
