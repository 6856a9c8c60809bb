"""The trie of conversations: which of them open alike, how far, and what sharing these openings saves.

Every prefix of a conversation has a key, a running hash of its turns. Tasks gather
their conversations in z-fast tries: only the nodes where conversations part or end are kept,
each under the key at the two-fattest depth of its edge, so that the place where a
conversation leaves the trie is found by a binary search over its depths. Edges are then
expanded to one node per turn, and Spark adds up what tasks have counted for the same key.
A prefix that a third of all conversations share thus reaches the shuffle once a task.

Sums over subtrees need no walk down the tree. A node belongs to its smallest member, so a
conversation owns the nodes from where it leaves all smaller ones to its end, and hands their
sum to each node above.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.session import stored

#: Longer conversations enter a trie in stretches of so many turns.
STRETCH = 4096
#: Turns that a task's trie may refer to before it is passed on and a new one begun.
TURNS_IN_TRIE = 300_000
KEY = ["a", "b"]


def two_fattest(low: int, high: int) -> int:
    """The number in (low, high] that the greatest power of two divides."""
    return high & (-1 << ((low ^ high).bit_length() - 1))


class Edge:
    """The turns after ``low`` up to ``high`` of the conversations below, as in one of them."""

    __slots__ = ("keys", "start", "low", "high", "above", "members", "least")

    def __init__(self, keys, start, low, high, above):
        self.keys, self.start, self.low, self.high, self.above = keys, start, low, high, above
        self.members, self.least = 0, None

    def key(self, depth: int):
        return self.keys[depth - self.start]

    def count(self, members: int, least: int) -> None:
        self.members += members
        self.least = least if self.least is None else min(self.least, least)


class ZFastTrie:
    """Conversations given as the keys of their prefixes, the first at depth ``start``."""

    def __init__(self):
        self.by_handle: dict = {}
        self.by_first: dict = {}
        self.turns = 0

    def _file(self, edge: Edge) -> None:
        self.by_handle[edge.key(two_fattest(edge.low, edge.high))] = edge
        self.by_first[edge.key(edge.low + 1)] = edge

    def _exit(self, keys: list, start: int) -> tuple[Edge | None, Edge | None]:
        """The last edge that ``keys`` follow to its end, and the one that they leave or end on."""
        low, high, last = start, start + len(keys) - 1, None
        end = high
        while low < high:
            depth = two_fattest(low, high)
            edge = self.by_handle.get(keys[depth - start])
            if edge is None:
                high = depth - 1
            else:
                last, low = edge, edge.high
        if last is not None and (last.high > end or last.key(last.high) != keys[last.high - start]):
            return last.above, last
        reached = start if last is None else last.high
        return last, self.by_first.get(keys[reached + 1 - start]) if reached < end else None

    def _split(self, edge: Edge, depth: int) -> Edge:
        del self.by_handle[edge.key(two_fattest(edge.low, edge.high))]
        upper = Edge(edge.keys, edge.start, edge.low, depth, edge.above)
        edge.low, edge.above = depth, upper
        self._file(upper)
        self._file(edge)
        return upper

    def insert(self, keys: list, start: int, conversation: int) -> None:
        above, edge = self._exit(keys, start)
        end = start + len(keys) - 1
        if edge is not None:
            same, other = edge.low + 1, min(edge.high, end) + 1  # the first turn is shared
            while other - same > 1:
                middle = (same + other) // 2
                same, other = (middle, other) if edge.key(middle) == keys[middle - start] else (same, middle)
            above = edge if same == edge.high else self._split(edge, same)
        reached = start if above is None else above.high
        if reached < end:
            above = Edge(keys, start, reached, end, above)
            self._file(above)
            self.turns += len(keys)
        above.count(1, conversation)

    def nodes(self) -> Iterator[tuple]:
        """A row for each turn of each edge: key, size, key of the turn before, depth, members and the smallest of them."""
        for edge in sorted(self.by_first.values(), key=lambda e: -e.high):
            if edge.above is not None:
                edge.above.count(edge.members, edge.least)
            for depth in range(edge.low + 1, edge.high + 1):
                yield (*edge.key(depth), *edge.key(depth - 1)[:2], depth, edge.members, edge.least)


def _tries(batches: Iterator) -> Iterator:
    import pandas as pd

    columns = ["a", "b", "size", "above_a", "above_b", "depth", "n_convs", "conv_id"]
    trie = ZFastTrie()
    for rows in batches:
        for conversation, start, a, b, size in zip(rows["conv_id"].tolist(), rows["start"].tolist(), rows["a"], rows["b"], rows["size"]):
            trie.insert(list(zip(a.tolist(), b.tolist(), size.tolist())), start, conversation)
            if trie.turns > TURNS_IN_TRIE:
                yield pd.DataFrame(trie.nodes(), columns=columns)
                trie = ZFastTrie()
    yield pd.DataFrame(trie.nodes(), columns=columns)


def _id_digests(batches: Iterator) -> Iterator:
    """SHA-256 of the comma-joined ids of each key, from rows sorted by key and id."""
    from hashlib import sha256

    import numpy as np
    import pandas as pd

    key, digest = None, None
    for rows in batches:
        a, b, ids = (rows[c].to_numpy() for c in ("a", "b", "conv_id"))
        cuts = [0, *(np.flatnonzero((a[1:] != a[:-1]) | (b[1:] != b[:-1])) + 1), len(rows)] if len(rows) else []
        done = []
        for i, j in zip(cuts, cuts[1:]):
            text = ",".join(map(str, ids[i:j].tolist())).encode()
            if key == (a[i], b[i]):
                digest.update(b"," + text)
                continue
            if key is not None:
                done.append((*key, digest.hexdigest()))
            key, digest = (a[i], b[i]), sha256(text)
        yield pd.DataFrame(done, columns=["a", "b", "ends_sha256"])
    if key is not None:
        yield pd.DataFrame([(*key, digest.hexdigest())], columns=["a", "b", "ends_sha256"])


def _prefixes(turns: DataFrame) -> DataFrame:
    """The key of every conversation's prefix, by its ``depth``, with the UTF-8 ``size`` of its last text."""
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    turns = turns.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    placed = turns.withColumn("depth", F.row_number().over(order).cast("long"))
    hashed = placed.select("conv_id", "depth", F.octet_length("text").cast("long").alias("size"), *[F.xxhash64(F.lit(k), "depth", "role", "text").alias(k) for k in KEY])
    so_far = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    return hashed.select("conv_id", "depth", "size", *[F.bit_xor(k).over(so_far).alias(k) for k in KEY])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The trie over the turns of all conversations, a row per node.

    ``turns`` has ``conv_id`` (an integer), ``turn`` (their order, null first; ties by role
    and text), ``role`` and ``text``; other columns take no part. ``conversations``
    (``conv_id``) may name more, which have no turns. A node is a distinct sequence of
    ``depth`` turns, the root has none; conversations that start with it are its members.
    Returns ``conv_id`` (the smallest member), ``depth``, ``parent_conv_id`` (null for the root),
    ``n_convs`` (members), ``n_children``, ``n_leaves`` (nodes without children in its
    subtree, itself included), ``saved_bytes`` (text that members after the first need not store
    again, over its subtree) and ``ends_sha256``, a digest of the ids of those that end there.

    Null roles and texts count as empty. Turns without a ``conv_id`` belong to no conversation and
    are left out; repeated rows are further turns. Without conversations the result is empty.
    """
    prefixes = stored(_prefixes(turns), "prefixes")
    known = prefixes.select("conv_id") if conversations is None else prefixes.select("conv_id").unionByName(conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")))
    zero = F.lit(0).cast("long")
    roots = known.distinct().select("conv_id", zero.alias("depth"), zero.alias("size"), *[zero.alias(k) for k in KEY])
    prefixes = stored(prefixes.unionByName(roots), "prefixes")

    # Each stretch starts with the node that the one before ends on.
    stretch = F.expr(f"(depth - 1) div {STRETCH}")
    last = (F.col("depth") > 0) & (F.col("depth") % STRETCH == 0)
    in_stretches = prefixes.withColumn("stretch", F.explode(F.when(last, F.array(stretch, stretch + 1)).otherwise(F.array(stretch))))
    turns_of = F.array_sort(F.collect_list(F.struct("depth", *KEY, "size")))
    paths = in_stretches.groupBy("conv_id", "stretch").agg(turns_of.alias("path")).where(F.size("path") > 1)
    paths = paths.select("conv_id", F.col("path")[0]["depth"].alias("start"), *[F.col("path")[c].alias(c) for c in (*KEY, "size")])
    counted = paths.mapInPandas(_tries, "a long, b long, size long, above_a long, above_b long, depth long, n_convs long, conv_id long")
    same = [F.first(c).alias(c) for c in ("size", "above_a", "above_b", "depth")]
    nodes = counted.groupBy(*KEY).agg(*same, F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id"))
    none = F.lit(None).cast("long")
    root = roots.groupBy(*KEY).agg(F.count(F.lit(1)).alias("n_convs"), F.min("conv_id").alias("conv_id"))
    root = root.withColumns({"size": zero, "above_a": none, "above_b": none, "depth": zero})
    nodes = stored(nodes.unionByName(root), "nodes")

    above = nodes.select(F.col("a").alias("above_a"), F.col("b").alias("above_b"), F.col("conv_id").alias("parent_conv_id"))
    children = nodes.where("depth > 0").groupBy(F.col("above_a").alias("a"), F.col("above_b").alias("b")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = nodes.join(above, ["above_a", "above_b"], "left").join(children, KEY, "left").withColumn("n_children", F.coalesce("n_children", zero))
    nodes = nodes.withColumns({"leaf": (F.col("n_children") == 0).cast("long"), "saved": (F.col("n_convs") - 1) * F.col("size")})
    down = Window.partitionBy("conv_id").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, 0)
    nodes = stored(nodes.withColumns({"own_leaves": F.sum("leaf").over(down), "own_saved": F.sum("saved").over(down)}), "nodes")

    chains = nodes.groupBy("conv_id").agg(F.min("depth").alias("first"), F.sum("leaf").alias("leaves"), F.sum("saved").alias("saved"))
    handed = prefixes.join(chains, "conv_id").where(F.col("depth") < F.col("first"))
    handed = handed.groupBy(*KEY).agg(F.sum("leaves").alias("more_leaves"), F.sum("saved").alias("more_saved"))
    ends = prefixes.groupBy("conv_id").agg(F.max_by(F.struct(*KEY), "depth").alias("end")).select("conv_id", "end.*")
    ends = ends.repartition(*KEY).sortWithinPartitions(*KEY, "conv_id").mapInPandas(_id_digests, "a long, b long, ends_sha256 string")
    return nodes.join(handed, KEY, "left").join(ends, KEY, "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children",
        (F.col("own_leaves") + F.coalesce("more_leaves", zero)).alias("n_leaves"),
        (F.col("own_saved") + F.coalesce("more_saved", zero)).alias("saved_bytes"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
