"""Vector columns: which vectors can be searched, and blocks of them as arrays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def finite(vector: Column) -> Column:
    """True for vectors that are not null and hold no null, NaN or infinite component."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~F.coalesce(bad, F.lit(False))


def matrix(column, dtype: str):
    """The arrays of a pandas column as rows of one matrix."""
    import numpy as np

    return np.stack([np.asarray(v, dtype=dtype) for v in column]) if len(column) else np.zeros((0, 0), dtype)


def best_by_query(df, k: int, *order: Column):
    """The first ``k`` rows of each ``query_id`` in ``order``, with their ``rank`` from 1."""
    from pyspark.sql import Window

    ranked = df.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(*order)))
    return ranked.where(F.col("rank") <= k)
