"""Graphs given as tables of edges."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.session import stored

#: Edges that one task handles.
EDGES_IN_TASK = 500_000
#: Tasks that share the edges of a node, so that none handles all of a large one.
SHARES = 32


def _stars(batches: Iterator) -> Iterator:
    """What a task's edges hang together, as an edge from each node to the smallest one that it leads to."""
    import numpy as np
    import pandas as pd

    parts = [edges for edges in batches if len(edges)]
    if not parts:
        return
    edges = pd.concat(parts, ignore_index=True)
    names, ends = np.unique(np.concatenate([edges["node"].to_numpy(), edges["other"].to_numpy()]), return_inverse=True)
    least = np.arange(len(names))
    one, two = ends[: len(edges)], ends[len(edges) :]
    while (apart := least[one] != least[two]).any():
        one, two = least[one[apart]], least[two[apart]]
        np.minimum.at(least, np.maximum(one, two), np.minimum(one, two))
        while (least[least] != least).any():
            least = least[least]
    hung = np.flatnonzero(least != np.arange(len(names)))
    yield pd.DataFrame({"node": names[hung], "other": names[least[hung]]})


def connected_components(edges: DataFrame) -> DataFrame:
    """The connected component of every node that has an edge.

    ``edges`` has ``src`` and ``dst``, in any direction and with any repeats.
    Returns ``id`` and ``component``, the smallest id of the node's component.

    First each task turns the edges that it is dealt, ``EDGES_IN_TASK`` at most, into stars
    round the smallest nodes. Where the edges need more tasks than one, two steps then alternate
    until nothing changes: each node links its larger neighbours to its smallest one, then its
    smaller neighbours. Edges thereby gather in stars round the smallest nodes; a chain of
    n nodes takes about log n rounds. The number of edges never grows. Each round is written
    out and uses as many tasks as there are edges for; the edges of a node are dealt to several
    of them, which exchange only their minima.
    """

    def towards_smallest(pairs: DataFrame) -> DataFrame:
        """``pairs`` with the smallest of each ``node`` and its ``other`` nodes as ``least``."""
        pairs = pairs.withColumn("share", F.pmod(F.xxhash64("other"), F.lit(SHARES))).repartition(tasks, "node", "share")
        least = pairs.groupBy("node", "share").agg(F.min("other").alias("least")).repartition(tasks, "node")
        least = least.withColumn("least", F.least("node", F.min("least").over(Window.partitionBy("node"))))
        return pairs.join(least.repartition(tasks, "node", "share"), ["node", "share"]).drop("share")

    def distinct(pairs: DataFrame) -> DataFrame:
        return pairs.repartition(tasks, "node", "other").distinct()

    larger, smaller = F.greatest("src", "dst").alias("node"), F.least("src", "dst").alias("other")
    links = stored(edges.where(F.col("src") != F.col("dst")).select(larger, smaller).distinct(), "edges")
    dealt = 1 + links.count() // EDGES_IN_TASK
    links = stored(links.repartition(dealt).mapInPandas(_stars, links.schema), "edges")
    tasks = 1 + 2 * links.count() // EDGES_IN_TASK
    state = None
    while dealt > 1:
        both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = towards_smallest(both).where(F.col("other") > F.col("node")).select(F.col("other").alias("node"), F.col("least").alias("other"))
        small = towards_smallest(distinct(large))
        onward = small.where(F.col("other") != F.col("least")).select(F.col("other").alias("node"), F.col("least").alias("other"))
        links = stored(distinct(small.select("node", F.col("least").alias("other")).unionByName(onward)), "edges")
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return links.select(F.col("node").alias("id"), F.col("other").alias("component")).unionByName(
        links.select(F.col("other").alias("id"), F.col("other").alias("component")).distinct()
    )
