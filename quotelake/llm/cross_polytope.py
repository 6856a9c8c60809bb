"""Approximate nearest neighbours by cross-polytope hashing.

A vector is turned by a pseudo-random rotation and hashed to the signed axis that
it then lies closest to. The rotation flips signs and applies a fast Hadamard
transform, three times. Several tables with rotations of their own, and a few of the
nearest axes for each query, collect candidates, whose distances are then exact.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.llm.vectors import best_by_query, finite, matrix
from quotelake.session import stored

#: Rows of one axis that a task compares at once; larger groups are split.
ROWS_IN_BLOCK = 8192


def _hadamard(x):
    """The normalised Walsh-Hadamard transform of each row; the width is a power of two."""
    import numpy as np

    rows, width, half = len(x), x.shape[1], 1
    while half < width:
        pairs = x.reshape(rows, -1, 2, half)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(rows, width)
        half *= 2
    return x / np.sqrt(width)


def nearest_axes(x, table: int, probes: int):
    """For each row of ``x`` the ``probes`` nearest signed axes in rotation ``table``, nearest first."""
    import numpy as np

    width = 1 << max(0, x.shape[1] - 1).bit_length()
    turned = np.zeros((len(x), width))
    turned[:, : x.shape[1]] = x / np.linalg.norm(x, axis=1, keepdims=True)
    signs = np.random.default_rng(table)
    for _ in range(3):
        turned = _hadamard(turned * signs.choice([-1.0, 1.0], width))
    return np.argsort(-np.concatenate([turned, -turned], axis=1), axis=1, kind="stable")[:, :probes]


def _hashed(tables: int, probes: int):
    def run(batches: Iterator) -> Iterator:
        import numpy as np

        for rows in batches:
            buckets = [None] * len(rows)
            lengths = rows["embedding"].map(len).to_numpy()
            for length in np.unique(lengths):
                of = np.flatnonzero(lengths == length)
                x = matrix(rows["embedding"].iloc[of], "float64")
                axes = np.concatenate([nearest_axes(x, t, probes) + t * (1 << 20) for t in range(tables)], axis=1)
                for i, a in zip(of, axes):
                    buckets[i] = a.astype("int32")
            rows["buckets"] = buckets
            yield rows

    return run


def _compare(k: int):
    """For each query the ``k`` nearest vectors in its own slot (part of an axis); a group holds many slots."""

    def compare(vectors, queries):
        import numpy as np
        import pandas as pd

        found = []
        if len(vectors) and len(queries):
            vectors = vectors.sort_values(["slot", "vec_id"], kind="stable")
            slots, ids, x = vectors["slot"].to_numpy(), vectors["vec_id"].to_numpy(), matrix(vectors["embedding"], "float64")
            starts, ends = np.searchsorted(slots, queries["slot"]), np.searchsorted(slots, queries["slot"], side="right")
            for asked, q, a, b in zip(queries["vec_id"], matrix(queries["embedding"], "float64"), starts, ends):
                distance = np.sqrt(((x[a:b] - q) ** 2).sum(axis=1))
                distance[ids[a:b] == asked] = np.inf
                best = np.argsort(distance, kind="stable")[:k]
                best = best[distance[best] < np.inf]
                found.append((np.full(len(best), asked), ids[a:b][best], distance[best]))
        columns = zip(*found) if found else [[np.zeros(0, "int64")], [np.zeros(0, "int64")], [np.zeros(0)]]
        return pd.DataFrame(dict(zip(["query_id", "vec_id", "score"], map(np.concatenate, columns))))

    return compare


def nearest(vectors: DataFrame, is_query: Column, k: int = 10, tables: int = 24, probes: int = 4) -> DataFrame:
    """About the ``k`` nearest other vectors of each query vector, by Euclidean distance.

    ``vectors`` has ``vec_id`` (long) and ``embedding``. Queries are the rows where
    ``is_query`` holds. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and
    ``score``, the exact distance in double precision; ties go to the smaller id.
    More ``tables`` and ``probes`` find more of the true neighbours and cost more.
    A query that meets fewer than ``k`` vectors is compared with all of them.

    Vectors that are null, zero, or hold null or non-finite components take no part,
    nor do null ids or vectors of another length than the query's. Rows that repeat an
    id are candidates, but never for a query of that id. An empty table gives an empty result.

    All rows of one axis meet in one group, split where it holds many rows; each
    group returns ``k`` rows a query at most.
    """
    usable = finite(F.col("embedding")) & F.exists("embedding", lambda x: x != 0) & F.col("vec_id").isNotNull()
    whole = vectors.where(usable).select("vec_id", "embedding", is_query.alias("asks"))
    kind = whole.schema["embedding"].dataType.simpleString()
    schema = f"vec_id long, embedding {kind}, asks boolean, buckets array<int>"
    index = stored(whole.mapInPandas(_hashed(tables, 1), schema), "axes")
    queries = index.where("asks")
    groups = max(1, index.count() * tables // ROWS_IN_BLOCK)

    def met(probed: DataFrame, entries: DataFrame) -> DataFrame:
        """``k`` nearest per query and group; both sides have ``bucket``. The table of group sizes has a row per axis."""
        parts = F.ceil(F.col("rows") / ROWS_IN_BLOCK).cast("int")
        sizes = F.broadcast(entries.groupBy("bucket").agg(F.count(F.lit(1)).alias("rows")).select("bucket", parts.alias("parts")))
        slot = (F.col("bucket").cast("long") * (1 << 31) + F.col("part")).alias("slot")
        # Slots of a few rows each share a group; a full slot comes near filling one.
        keys = [F.size("embedding").alias("dimensions"), F.pmod(F.xxhash64("slot"), F.lit(groups)).alias("group")]
        values = ["slot", F.col("vec_id").alias("vec_id"), F.col("embedding").alias("embedding")]
        left = entries.join(sizes, "bucket").withColumn("part", F.pmod(F.xxhash64("vec_id"), F.col("parts"))).select("*", slot).select(*keys, *values)
        right = probed.join(sizes, "bucket").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select("*", slot).select(*keys, *values)
        names = ["dimensions", "group"]
        return left.groupBy(*names).cogroup(right.groupBy(*names)).applyInPandas(_compare(k), "query_id long, vec_id long, score double")

    entries = index.select("vec_id", "embedding", F.explode("buckets").alias("bucket"))
    probed = queries.drop("buckets").mapInPandas(_hashed(tables, probes), schema).select("vec_id", "embedding", F.explode("buckets").alias("bucket"))
    order = [F.col("score"), F.col("vec_id")]
    found = stored(best_by_query(met(probed, entries).distinct(), k, *order), "neighbours")
    short = queries.join(found.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id")), "vec_id", "left_anti")
    first_table = entries.where(F.col("bucket") < (1 << 20))
    axes = F.sequence(F.lit(0), (2 * F.pow(2, F.ceil(F.log2(F.size("embedding"))))).cast("int") - 1)
    full = met(short.select("vec_id", "embedding", F.explode(axes).alias("bucket")), first_table)
    both = found.drop("rank").unionByName(full).distinct()
    return best_by_query(both, k, *order).select("query_id", "rank", "vec_id", "score")
