"""Exact nearest vectors by inner product with a vector-approximation file.

Each component of a vector is also kept as the number of the cell it lies in, one
byte. The cells give a lower and an upper bound of any inner product. A search
scans the cells, then reads exact vectors in the order of their upper bounds and
stops when the k-th best exact product is certain: no bound that is left reaches it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.llm.vectors import best_by_query, finite, matrix
from quotelake.session import stored

#: Vectors and queries that one task compares.
VECTORS_IN_BLOCK, QUERIES_IN_BLOCK = 4096, 1024
CELLS = 256


def integer_components(vector: Column, scale: int = 256) -> Column:
    """``floor(scale * x)`` of each component, computed in double precision."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long"))


def _search(k: int, low: float, width: float):
    def search(vectors, queries):
        import numpy as np
        import pandas as pd

        found = []
        columns = ["query_id", "vec_id", "score"]
        if len(vectors) and len(queries):
            vectors = vectors.sort_values("vec_id", kind="stable")
            ids, exact = vectors["vec_id"].to_numpy(), matrix(vectors["components"], "int64")
            cells = np.stack([np.frombuffer(c, dtype="uint8") for c in vectors["cells"]])
            middles = low + (cells + 0.5) * width
            asked, wanted = queries["vec_id"].to_numpy(), matrix(queries["components"], "int64")
            reach = np.abs(wanted).sum(axis=1) * width / 2
            near = wanted.astype("float64") @ middles.T
            slack = 1e-9 * (np.abs(near).max(initial=0.0) + 1.0)
            for q in range(len(asked)):
                upper = near[q] + reach[q] + slack
                upper[ids == asked[q]] = -np.inf
                order = np.argsort(-upper, kind="stable")
                best_ids, best = np.zeros(0, "int64"), np.zeros(0, "int64")
                for at in range(0, len(order), 64):
                    read = order[at : at + 64]
                    read = read[upper[read] > -np.inf]
                    if not len(read) or (len(best) == k and upper[read[0]] < best[-1]):
                        break
                    best_ids = np.concatenate([best_ids, ids[read]])
                    best = np.concatenate([best, exact[read] @ wanted[q]])
                    first = np.lexsort([best_ids, -best])[:k]
                    best_ids, best = best_ids[first], best[first]
                found.append(pd.DataFrame({"query_id": asked[q], "vec_id": best_ids, "score": best}))
        return pd.concat(found, ignore_index=True)[columns] if found else pd.DataFrame({c: np.zeros(0, "int64") for c in columns})

    return search


def largest_products(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The ``k`` largest inner products of each query vector with all other vectors.

    ``vectors`` has ``vec_id`` (long) and ``embedding``, whose components are
    taken as whole numbers (``integer_components``). Queries are the rows where
    ``is_query`` holds. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and
    ``score``; ties go to the smaller id, and fewer rows than ``k`` come back only
    if there are fewer other vectors.

    Null vectors and ids, and vectors with null or non-finite components take no part.
    Vectors of different length are not compared. Rows that repeat an id are all
    candidates, but never for a query of that id. An empty table gives an empty result.

    Queries and vectors meet in blocks: each task holds one block of either and
    returns ``k`` rows a query, so work is shared out evenly whatever the ids.
    """
    whole = vectors.where(finite(F.col("embedding")) & F.col("vec_id").isNotNull()).select(
        "vec_id", is_query.alias("asks"), integer_components(F.col("embedding")).alias("components")
    )
    facts = whole.agg(
        F.count(F.lit(1)).alias("n"), F.count_if("asks").alias("queries"),
        F.min(F.array_min("components")).alias("low"), F.max(F.array_max("components")).alias("high"),
    ).first()
    low = float(facts["low"] or 0)
    width = max(1.0, float(facts["high"] or 0) - low + 1) / CELLS
    cell = F.transform("components", lambda x: F.least(F.floor((x - low) / width), F.lit(CELLS - 1)).cast("int"))
    hexed = F.array_join(F.transform(cell, lambda c: F.lpad(F.hex(c), 2, "0")), "")
    approximated = stored(whole.withColumns({"cells": F.unhex(hexed), "dimensions": F.size("components")}), "cells")
    blocks = max(1, math.ceil(facts["n"] / VECTORS_IN_BLOCK))
    query_blocks = max(1, math.ceil(facts["queries"] / QUERIES_IN_BLOCK))

    def dealt(own: int, other: int, names: tuple[str, str]) -> list[Column]:
        return [
            F.pmod(F.xxhash64("vec_id"), F.lit(own)).cast("int").alias(names[0]),
            F.explode(F.sequence(F.lit(0), F.lit(other - 1))).alias(names[1]),
        ]

    keys = ["dimensions", "block", "query_block"]
    candidates = approximated.select("dimensions", "vec_id", "components", "cells", *dealt(blocks, query_blocks, ("block", "query_block")))
    queries = approximated.where("asks").select("dimensions", "vec_id", "components", *dealt(query_blocks, blocks, ("query_block", "block")))
    found = (
        candidates.groupBy(*keys).cogroup(queries.groupBy(*keys)).applyInPandas(_search(k, low, width), "query_id long, vec_id long, score long")
    )
    return best_by_query(found, k, F.col("score").desc(), F.col("vec_id")).select("query_id", "rank", "vec_id", "score")
