"""Latest-per-key policies and the replay-safe upsert of the latest table."""

import datetime as dt

from pyspark.sql import functions as F

from quotelake.operators.latest import latest_per_key


def _t(h, m):
    return dt.datetime(2025, 11, 1, h, m)


# (currency, offset, quote time, price, volume): a stale quote arrives last for
# bitcoin; ethereum receives a null update and then the same quote again
ROWS = [
    ("bitcoin", 0, _t(10, 0), 100.0, 10.0),
    ("bitcoin", 1, _t(10, 10), 110.0, None),
    ("bitcoin", 2, _t(10, 5), 105.0, 11.0),
    ("ethereum", 0, _t(10, 0), 20.0, 5.0),
    ("ethereum", 1, _t(10, 5), 21.0, None),
    ("ethereum", 2, _t(10, 5), 21.0, None),
    (None, 3, _t(11, 0), 1.0, 1.0),
]


def _rows(spark):
    df = spark.createDataFrame(ROWS, "currency string, offset long, timestamp timestamp, price double, volume double")
    return df.select(
        "currency", "timestamp", "price", "volume", F.lit(None).cast("double").alias("market_cap"),
        F.lit(_t(12, 0)).alias("msg_timestamp"), F.concat(F.lit("crypto_"), F.coalesce("currency", F.lit("x"))).alias("topic"),
        F.lit(0).alias("partition"), "offset",
    )


def _result(df):
    return {r.currency: (r.timestamp, r.price, r.volume) for r in df.collect()}


def test_policies(spark):
    rows = _rows(spark)
    order = F.struct("msg_timestamp", "topic", "partition", "offset")
    values = ("timestamp", "price", "volume", "market_cap")
    merge = _result(latest_per_key(rows, "currency", values, order, "merge"))
    replace = _result(latest_per_key(rows, "currency", values, order, "replace"))
    event = _result(latest_per_key(rows, "currency", values, order, "event_time"))
    assert merge == {"bitcoin": (_t(10, 5), 105.0, 11.0), "ethereum": (_t(10, 5), 21.0, 5.0)}
    assert replace == {"bitcoin": (_t(10, 5), 105.0, 11.0), "ethereum": (_t(10, 5), 21.0, None)}
    assert event == {"bitcoin": (_t(10, 10), 110.0, None), "ethereum": (_t(10, 5), 21.0, None)}
