"""Vector searches against brute force."""

import numpy as np
from pyspark.sql import functions as F

from quotelake.llm import cross_polytope, exact_search, queries

SCHEMA = "vec_id long, embedding array<float>, rank string"


def odd_vectors():
    draw = np.random.default_rng(1)
    rows = [(i, draw.normal(size=5).astype("float32").tolist(), "clash") for i in range(60)]
    rows += [(100 + i, rows[7][1], None) for i in range(12)]  # the same vector again
    rows += [(200, None, None), (201, [1.0, None, 0.0, 0.0, 0.0], None), (202, [float("nan")] * 5, None), (203, [float("inf")] * 5, None)]
    rows += [(204, [0.0] * 5, None), (None, rows[0][1], None), (7, rows[3][1], None), (205, [1.0, 2.0], None), (210, [2.0, 1.0], None)]
    return rows


def usable(rows):
    return [(i, np.array(v, "float64")) for i, v, _ in rows if i is not None and v and all(x is not None and np.isfinite(x) for x in v)]


def brute(rows, step, k, measure):
    out = []
    for q, a in rows:
        if q % step == 0:
            near = sorted((measure(a, b), i) for i, b in rows if i != q and len(a) == len(b))[:k]
            out += [(q, n + 1, i, s) for n, (s, i) in enumerate(near)]
    return sorted(out)


def test_largest_products_equal_brute_force(spark):
    rows = odd_vectors()
    got = exact_search.largest_products(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 5 == 0, k=4).collect()
    whole = [(i, np.floor(256 * v).astype("int64")) for i, v in usable(rows)]
    expected = brute(whole, 5, 4, lambda a, b: -int(a @ b))
    assert sorted((r.query_id, r["rank"], r.vec_id, -r.score) for r in got) == expected


def test_largest_products_of_given_vectors(spark, sf001):
    vectors = spark.read.parquet(f"{sf001}/embeddings.parquet")
    rows = [(r.vec_id, np.floor(256 * np.array(r.embedding, "float64")).astype("int64")) for r in vectors.collect()]
    got = queries.top_products(spark, sf001).collect()
    assert sorted((r.query_id, r["rank"], r.vec_id, -r.score) for r in got) == brute(rows, 50, 5, lambda a, b: -int(a @ b))


def test_nearest_returns_all_when_there_are_few(spark):
    rows = odd_vectors()
    few = [r for r in rows if r[0] in (5, 7, 8, 101, 102, 204, 205, 210)]
    got = cross_polytope.nearest(spark.createDataFrame(few, SCHEMA), F.col("vec_id") % 5 == 0, k=10).collect()
    kept = [(i, v) for i, v in usable(few) if v.any()]
    expected = brute(kept, 5, 10, lambda a, b: float(np.sqrt(((a - b) ** 2).sum())))
    assert [(r.query_id, r["rank"], r.vec_id) for r in sorted(got)] == [e[:3] for e in expected]
    assert np.allclose([r.score for r in sorted(got)], [e[3] for e in expected])


def test_nearest_finds_nine_in_ten(spark, sf001):
    rows = [(r.vec_id, np.array(r.embedding, "float64")) for r in spark.read.parquet(f"{sf001}/embeddings.parquet").collect()]
    expected = brute(rows, 100, 10, lambda a, b: float(np.sqrt(((a - b) ** 2).sum())))
    got = queries.nearest_vectors(spark, sf001).collect()
    assert len(got) == len(expected)
    found = {(r.query_id, r.vec_id) for r in got} & {(e[0], e[2]) for e in expected}
    assert len(found) >= 0.9 * len(expected)


def test_searches_of_empty_tables(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert exact_search.largest_products(nothing, F.col("vec_id") % 5 == 0).count() == 0
    assert cross_polytope.nearest(nothing, F.col("vec_id") % 5 == 0).count() == 0
