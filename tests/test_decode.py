"""Decoding message values: every row kept, each field decoded on its own."""

import datetime as dt
import json

from pyspark.sql import functions as F

from quotelake.functions.json import json_array_items, parse_quote, value_text
from quotelake.operators.decode import flatten_quotes, history_rows, latest_rows
from quotelake.operators.quality import validated
from quotelake.schemas import ENVELOPE

T0 = dt.datetime(2025, 11, 1, 10, 0)


def _messages(spark, values, topic="crypto_bitcoin"):
    rows = [
        (None, None if v is None else v.encode("utf-8") if isinstance(v, str) else v, topic, 0, i, T0, 0)
        for i, v in enumerate(values)
    ]
    return spark.createDataFrame(rows, ENVELOPE)


def _parse(spark, values):
    df = _messages(spark, values).select("offset", parse_quote(value_text("value")).alias("q"))
    return {r.offset: r.q for r in df.collect()}


def test_parse_rules(spark):
    values = [
        '{"id": "bitcoin", "current_price": 100, "market_cap": 1100000000000, "last_updated": "2024-08-07T10:00:00.123456Z"}',
        '{"id": "a", "current_price": "1.5", "total_volume": 3}',
        '{"id": "n", "current_price": NaN, "market_cap": Infinity}',
        '{"ID": "upper"}',
        '{"id": "first", "id": "second"}',
        '{"id": 7, "symbol": {"x": 1}}',
        '{"id": "t", "last_updated": 1723024800}',
        '{"id": "t", "last_updated": "2024-08-07T13:00:00+03:00"}',
        '{"id": "t", "last_updated": "2024-08-07 10:00:00"}',
        '{"id": "t", "last_updated": "soon"}',
        "{}",
        "",
        None,
        "<html><body>busy</body></html>",
        '[{"id": "bitcoin"}]',
        '{"id": "bitcoin", "current_price": 1',
        '{"id": "x", "extra": {"nested": null}, "roi": null}',
    ]
    q = _parse(spark, values)
    assert q[0].id == "bitcoin" and q[0].current_price == 100.0 and q[0].market_cap == 1.1e12
    assert q[0].last_updated == dt.datetime(2024, 8, 7, 10, 0, 0, 123456)
    assert q[1].id == "a" and q[1].current_price is None and q[1].total_volume == 3.0
    assert q[2].current_price != q[2].current_price and q[2].market_cap == float("inf")
    assert q[3] is not None and q[3].id is None
    assert q[4].id == "second"
    assert q[5].id == "7" and q[5].symbol == '{"x":1}'
    for i in (6, 7, 8):
        assert q[i].last_updated == dt.datetime(2024, 8, 7, 10, 0), i
    assert q[9].id == "t" and q[9].last_updated is None
    assert q[10] is not None and all(v is None for v in q[10])
    for i in (11, 12, 13, 14, 15):
        assert q[i] is None, i
    assert q[16].id == "x"


def test_numbers_and_times_given_as_other_types(spark):
    values = [
        '{"id": "n", "current_price": "NaN", "market_cap": "Infinity", "total_volume": 2}',
        '{"id": "t", "last_updated": 1723024800.5}',
        '{"id": "t", "last_updated": "10:00"}',
        '{"id": "t", "last_updated": "1723024800"}',
        '{"id": "t", "last_updated": "2024-08-07T10:00Z"}',
        '{"id": "t", "last_updated": 1e300}',
        '{"id": "t", "last_updated": true}',
    ]
    q = _parse(spark, values)
    assert (q[0].current_price, q[0].market_cap, q[0].total_volume) == (None, None, 2.0)
    assert q[1].last_updated == dt.datetime(2024, 8, 7, 10, 0, 0, 500000)
    assert q[4].last_updated == dt.datetime(2024, 8, 7, 10, 0)
    assert [q[i].last_updated for i in (2, 3, 5, 6)] == [None] * 4 and all(q[i].id == "t" for i in range(1, 7))


def test_text_is_told_from_literals_in_lenient_json(spark):
    # made-up messages that strict parsers reject: a NaN literal, or a repeated name
    values = [
        '{"id": "t", "market_cap": NaN, "last_updated": "1723024800"}',
        '{"id": "t", "market_cap": NaN, "last_updated": 1723024800}',
        '{"id": "t", "market_cap": NaN, "current_price": "NaN", "total_volume" : "Infinity"}',
        '{"id": "s", "id": "t", "current_price": "NaN", "total_volume": null}',
        '{"id": "t", "current_price": "NaN", "current_price": NaN}',
    ]
    q = _parse(spark, values)
    assert all(q[i].id == "t" for i in range(5))
    assert q[0].last_updated is None and q[1].last_updated == dt.datetime(2024, 8, 7, 10, 0)
    assert all(q[i].market_cap != q[i].market_cap for i in range(3))
    assert [(q[i].current_price, q[i].total_volume) for i in (2, 3)] == [(None, None)] * 2
    assert q[4].current_price != q[4].current_price


def test_fields_become_their_columns(spark):
    message = '{"id": "bitcoin", "symbol": "btc", "name": "Bitcoin", "current_price": 1, "market_cap": 2, "total_volume": 3, "last_updated": "2025-11-01T10:00:00Z"}'
    df = _messages(spark, [message, None])
    flat = {r.offset: r.asDict() for r in flatten_quotes(df).collect()}
    place = {"topic": "crypto_bitcoin", "partition": 0}
    assert flat[0] == {**place, "offset": 0, "id": "bitcoin", "symbol": "btc", "name": "Bitcoin", "current_price": 1.0, "market_cap": 2.0, "total_volume": 3.0, "last_updated": T0}
    assert flat[1] == {**place, "offset": 1} | dict.fromkeys(list(flat[0])[3:])
    history = history_rows(df, keep=("offset",)).where("offset = 0").first().asDict()
    assert history == {"offset": 0, "currency": "bitcoin", "dates": T0, "price": 1.0, "volume": 3.0, "market_cap": 2.0}
    latest = latest_rows(df, keep=("offset",)).where("offset = 0").first().asDict()
    assert latest == {"offset": 0, "currency": "bitcoin", "timestamp": T0, "price": 1.0, "volume": 3.0, "market_cap": 2.0}


def test_array_elements_keep_their_json(spark):
    bodies = ['["abc", null, 1.5, {"a": null, "t": [1]}, "{\\"id\\": \\"bitcoin\\"}"]', "[1] junk", "[1],[2]", "[]", "", None, "[1", '{"a": 1}', '[{"id": "x", "v": NaN}]']
    rows = spark.createDataFrame(list(enumerate(bodies)), "n int, body string").select("n", json_array_items("body").alias("items")).collect()
    got = {r.n: r["items"] for r in rows}
    assert [json.loads(i) for i in got[0]] == json.loads(bodies[0])
    assert got[3] == [] and [got[i] for i in (1, 2, 4, 5, 6, 7)] == [None] * 6
    assert json.loads(got[8][0])["id"] == "x"


def test_quarantine_reasons(spark):
    values = [
        None,
        "",
        "not json",
        '{"symbol": "btc"}',
        '{"id": "ethereum", "current_price": 1, "last_updated": "2025-11-01T00:00:00Z"}',
        '{"id": "bitcoin", "current_price": 0, "last_updated": "2025-11-01T00:00:00Z"}',
        '{"id": "bitcoin", "current_price": NaN, "last_updated": "2025-11-01T00:00:00Z"}',
        '{"id": "bitcoin", "current_price": 5}',
        '{"id": "bitcoin", "current_price": 5, "last_updated": "2025-11-01T00:00:00Z"}',
        '{"id": "Bitcoin", "current_price": 5, "last_updated": "2025-11-01T00:00:00Z"}',
    ]
    got = {r.offset: r.reason for r in validated(_messages(spark, values), keep=()).collect()}
    assert [got[i] for i in range(len(values))] == [
        "null_value", "null_value", "bad_json", "missing_id", "topic_mismatch",
        "bad_price", "bad_price", "bad_time", "ok", "topic_mismatch",
    ]


def test_invalid_utf8_is_replaced(spark):
    df = _messages(spark, [b"\xff{}"]).select(value_text("value").alias("t"))
    assert df.first().t == "�{}"


def test_decode_keeps_every_row(spark):
    values = ["x", None, "", '{"id": "bitcoin"}']
    df = _messages(spark, values).select(parse_quote(value_text("value")).alias("q"))
    assert df.count() == len(values)
    assert df.where(F.col("q").isNull()).count() == 3
