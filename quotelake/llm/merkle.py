"""A Merkle manifest of a document table: one digest for all of it, and a proof for each row.

Every source has a tree whose leaves ascend by ``doc_id``; the roots of these trees,
ordered by source, are the leaves of one more. To place its leaf, a document needs the
number of smaller ids in its source. No table is sorted for that: each source's ids
are held as bitmaps of 64 ids a word, with a directory of how many ids come before each
word, and a rank is a lookup and a count of bits.

Trees are then reduced in blocks of ``SPAN`` neighbouring nodes, seven levels at once, so
a tree of ten billion leaves takes three shuffles. Blocks have a bounded size whatever the
size of a source, and only digests move, never texts.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.session import stored

ARITY = 3
LEVELS = 7
SPAN = ARITY**LEVELS
#: Bits of a word's number that one level of the directory of counts covers.
DIRECTORY_BITS = 20
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf_digest(*values: Column) -> Column:
    """SHA-256 of the values, each as its length in UTF-8 bytes, a colon and its text; ``-`` for null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _with_counts_before(parts: DataFrame, bits: int) -> DataFrame:
    """``parts`` (``source``, ``part``, ``held``) with the ids ``before`` each part of its source.

    ``part`` has at most ``bits`` bits. Counts run over at most 2 ** ``DIRECTORY_BITS``
    rows at a time; what comes before these is looked up one level further up.
    """
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    if bits <= DIRECTORY_BITS:
        return parts.withColumn("before", F.coalesce(F.sum("held").over(earlier.partitionBy("source")), F.lit(0)))
    parts = parts.withColumn("upper", F.shiftright("part", DIRECTORY_BITS))
    upper = parts.groupBy("source", F.col("upper").alias("part")).agg(F.sum("held").alias("held"))
    upper = _with_counts_before(upper, bits - DIRECTORY_BITS).select(F.col("source").alias("_source"), F.col("part").alias("upper"), F.col("before").alias("_before"))
    within = F.coalesce(F.sum("held").over(earlier.partitionBy("source", "upper")), F.lit(0))
    counted = parts.withColumn("before", within).join(upper, "upper").where(F.col("source").eqNullSafe(F.col("_source")))
    return counted.withColumn("before", F.col("before") + F.col("_before")).drop("upper", "_source", "_before")


def _numbered(sources: DataFrame) -> DataFrame:
    """``sources`` with their number ``tree`` in the order of ``source``, null first."""
    order = F.col("source").asc_nulls_first()
    ranged = stored(sources.repartitionByRange(order).withColumn("range", F.spark_partition_id()), "sources")
    ranges = ranged.groupBy("range").agg(F.count(F.lit(1)).alias("n"))  # a row for each partition
    ranges = ranges.select("range", F.coalesce(F.sum("n").over(Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("first"))
    within = F.row_number().over(Window.partitionBy("range").orderBy(order)) - 1
    return ranged.withColumn("within", within).join(ranges, "range").select("source", "size", (F.col("first") + F.col("within")).alias("tree"))


def _placed(leaves: DataFrame) -> DataFrame:
    """``leaves`` with the number of their ``tree``, its ``size`` and their ``place`` in it."""
    key = F.coalesce("doc_id", F.lit(-(2**63)))
    leaves = leaves.withColumns({"word": F.shiftright(key, 6), "bit": key.bitwiseAND(F.lit(63)).cast("int")})
    bitmaps = leaves.groupBy("source", F.col("word").alias("part")).agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("ids"))
    bitmaps = stored(bitmaps.withColumn("held", F.bit_count("ids").cast("long")), "bitmaps")
    trees = _numbered(bitmaps.groupBy("source").agg(F.sum("held").alias("size"))).withColumnRenamed("source", "_source")
    directory = _with_counts_before(bitmaps, 58).join(trees, F.col("source").eqNullSafe(F.col("_source")))
    directory = directory.select("_source", F.col("part").alias("word"), "ids", "before", "tree", "size")
    smaller = F.bit_count(F.expr("ids & ~shiftleft(-1L, bit)"))
    found = leaves.join(directory, (leaves["word"] == directory["word"]) & leaves["source"].eqNullSafe(directory["_source"]))
    return found.select("doc_id", "source", "leaf", "kept", "tree", "size", (F.col("before") + smaller).alias("place"))


def _levels(rows, node: str) -> list[list[str]]:
    """The digests of a block, level by level up to the block's root."""
    slots = rows.groupby("place")[node].min()  # in the order of places
    nodes, left = slots.tolist(), int(rows["size"].iloc[0])
    levels = [nodes]
    while left > 1 and len(levels) <= LEVELS:
        nodes = [sha256("".join(nodes[i : i + ARITY]).encode()).hexdigest() for i in range(0, len(nodes), ARITY)]
        left = -(-left // ARITY)
        levels.append(nodes)
    return levels


def _reduced(nodes: DataFrame, node: str) -> list[DataFrame]:
    """Tables of nodes from ``nodes`` up to the one that holds a root for each tree, each a block's root of the one before."""

    def root(rows):
        first = rows.iloc[:1]
        return first.assign(place=first["place"] // SPAN, size=-(-first["size"] // SPAN), node=_levels(rows, node)[-1][0])[["tree", "size", "place", "node"]]

    tables = [nodes]
    while True:
        largest = nodes.agg(F.max("size")).first()[0] or 0
        nodes = nodes.select("tree", "size", "place", node).groupBy("tree", F.expr(f"place div {SPAN}"))
        nodes = stored(nodes.applyInPandas(root, "tree long, size long, place long, node string"), "nodes")
        tables.append(nodes)
        node = "node"
        if largest <= SPAN:
            return tables


PROOF = "earlier array<string>, later array<string>, subroot string, root string"


def _proofs(nodes: DataFrame, node: str, above: DataFrame, keep: str) -> DataFrame:
    """The ``keep`` columns of ``nodes`` with their proofs; ``above`` has those of the blocks' roots (``tree``, ``place``)."""
    names = [c.strip().split()[0] for c in keep.split(",")]

    def prove(rows, parents):
        levels, parent = _levels(rows, node), parents.iloc[0]
        upper = list(parent["earlier"]), list(parent["later"])
        earlier, later = [], []
        for at in (rows["place"] % SPAN).tolist():
            left, right = [], []
            for level in levels[:-1]:
                run = at - at % ARITY
                left.append("".join(level[run:at]))
                right.append("".join(level[at + 1 : run + ARITY]))
                at //= ARITY
            earlier.append(left + upper[0])
            later.append(right + upper[1])
        return rows[names].assign(earlier=earlier, later=later, subroot=parent["subroot"], root=parent["root"])

    blocks = nodes.withColumn("block", F.expr(f"place div {SPAN}")).groupBy("tree", "block")
    return blocks.cogroup(above.groupBy("tree", "place")).applyInPandas(prove, f"{keep}, {PROOF}")


def manifest(docs: DataFrame, kept: Column | None = None) -> DataFrame:
    """The place of every document of ``docs`` in one Merkle tree over all of them.

    ``docs`` has the columns ``FIELDS``; others take no part. Returns ``doc_id``,
    ``source``, ``leaf``, ``subroot`` (of its source), ``root`` (of all), its siblings
    level by level as concatenated digests, those ``earlier`` and those ``later`` in its
    run, and ``kept``, a text column of the caller's own.

    Runs of three nodes become the digest of their concatenation until one node remains; a
    lone leaf is its source's root. A null source comes first, a null id before all others.
    Rows that repeat a source and id share a place, which holds the smallest of their
    digests, so that the others do not verify. An empty table gives an empty result.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    leaves = docs.select("doc_id", "source", leaf_digest(*[F.col(c) for c in FIELDS]).alias("leaf"), (F.lit(None) if kept is None else kept).cast("string").alias("kept"))
    trees = _reduced(stored(_placed(leaves), "leaves"), "leaf")
    number = F.lit(trees[-1].count()).cast("long")
    top = _reduced(trees[-1].select(F.lit(0).cast("long").alias("tree"), number.alias("size"), F.col("tree").alias("place"), "node"), "node")

    none = F.array().cast("array<string>")
    above = top[-1].select("tree", "place", none.alias("earlier"), none.alias("later"), F.lit("").alias("subroot"), F.col("node").alias("root"))
    for nodes in reversed(top[:-1]):
        above = _proofs(nodes, "node", above, "tree long, place long, node string").drop("subroot").withColumnRenamed("node", "subroot")
    # A source's root is the only node of its tree.
    above = above.select(F.col("place").alias("tree"), F.lit(0).cast("long").alias("place"), "earlier", "later", "subroot", "root")
    for nodes in reversed(trees[1:-1]):
        above = _proofs(nodes, "node", above, "tree long, place long")
    return _proofs(trees[0], "leaf", above, f"doc_id {kind}, source string, leaf string, kept string")


def siblings(earlier: str = "earlier", later: str = "later") -> Column:
    """A proof's digests in one text, level by level, left to right."""
    return F.array_join(F.zip_with(earlier, later, lambda a, b: F.concat(a, b)), "")


def folded_root(leaf: Column, earlier: str = "earlier", later: str = "later") -> Column:
    """The root that follows from ``leaf`` and a proof; equal to the manifest's if the document is unchanged."""
    return F.aggregate(F.arrays_zip(F.col(earlier).alias("before"), F.col(later).alias("after")), leaf, lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]), 256))
