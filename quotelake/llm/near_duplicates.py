"""Near-duplicate texts: a Jaccard join on word shingles with MinHash bands.

A text's signature holds several groups of minimum hashes. Texts that agree in the
first few hashes of any group, its band, are candidates; how many is set by the
similarity and recall asked for. Groups of candidates are then compared exactly by
their sets of shingles.

Exact copies are one text throughout, and pairs are never written out: tasks
return, for each text, the number of its links and one text that it hangs together with.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.llm.common import WORD
from quotelake.operators.graph import connected_components
from quotelake.session import stored

SHINGLE_WORDS = 5
TRIES, TRIE_DEPTH = 24, 6
#: Texts of one group that a task compares at once; larger groups meet in pairs of blocks.
TEXTS_IN_BLOCK = 1024


def matched_depth(similarity: float, recall: float, tries: int = TRIES, depth: int = TRIE_DEPTH) -> int:
    """The longest common prefix to ask for, shortened from ``depth`` until a pair of
    ``similarity`` is met in some trie with probability ``recall`` at least."""
    while depth > 1 and 1 - (1 - similarity**depth) ** tries < recall:
        depth -= 1
    return depth


def shingle_sets(texts: list[str]) -> list:
    """For each text the sorted distinct 64-bit hashes of its runs of five words.

    A text of fewer words has one shingle of all of them; one without words has none.
    """
    import numpy as np
    import pandas as pd

    split = [t.encode().split() for t in texts]  # at white space of ASCII
    flat = np.array([w for s in split for w in s], dtype=object)
    hashes = pd.util.hash_array(flat, categorize=False) if len(flat) else np.zeros(0, "uint64")
    power = np.array([0x9E3779B97F4A7C15 * (2 * i + 1) % 2**64 | 1 for i in range(SHINGLE_WORDS)], dtype="uint64")
    sets, at = [], 0
    for s in split:
        h, at = hashes[at : at + len(s)], at + len(s)
        n = min(len(h), SHINGLE_WORDS)
        mixed = np.zeros(len(h) - n + 1 if n else 0, dtype="uint64")
        for i in range(n):
            mixed += h[i : i + len(mixed)] * power[i]
        mixed ^= mixed >> np.uint64(32)
        sets.append(np.unique(mixed * np.uint64(0xD6E8FEB86659FD93)))
    return sets


def has_words(text: Column) -> Column:
    return F.coalesce(text.rlike(WORD), F.lit(False))


def text_digest(text: Column) -> Column:
    """What exact copies have in common."""
    return F.unhex(F.substring(F.sha2(text, 256), 1, 32))


def _signatures(batches: Iterator) -> Iterator:
    import numpy as np

    draw = np.random.default_rng(5)
    factors = draw.integers(0, 2**64, (TRIES * TRIE_DEPTH, 1), dtype="uint64") | np.uint64(1)
    terms = draw.integers(0, 2**64, (TRIES * TRIE_DEPTH, 1), dtype="uint64")

    def signature(shingles) -> bytes | None:
        if not len(shingles):
            return None
        least = np.full(len(factors), 2**64 - 1, dtype="uint64")
        for at in range(0, len(shingles), 2048):
            np.minimum(least, (shingles[at : at + 2048] * factors + terms).min(axis=1), out=least)
        # The upper bits of a minimum are nearly all zero; multiplying spreads the lower ones.
        return ((least * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48)).astype("<u2").tobytes()

    for rows in batches:
        for at in range(0, len(rows), 256):
            part = rows.iloc[at : at + 256]
            signed = part[["doc_id", "copy_of"]].copy()
            signed["signature"] = [signature(s) for s in shingle_sets(part["text"].tolist())]
            yield signed


def _roots(linked) -> list[int]:
    """For each row of a symmetric matrix the first row that it hangs together with."""
    import numpy as np

    root = np.full(len(linked), -1)
    for first in range(len(linked)):
        if root[first] >= 0:
            continue
        front = np.array([first])
        root[first] = first
        while len(front):
            front = np.flatnonzero(linked[front].any(axis=0) & (root < 0))
            root[front] = first
    return root.tolist()


def _candidates(least: float):
    """Rows sorted by ``run`` to pairs (``src``, ``dst``) that hold each run's like signatures together."""

    def linked(signatures):
        import numpy as np

        alike = np.zeros((len(signatures), len(signatures)), dtype=bool)
        for i, s in enumerate(signatures):
            alike[i] = (signatures == s).mean(axis=1) >= least
        return alike

    def run(batches: Iterator) -> Iterator:
        import numpy as np
        import pandas as pd

        waiting = None

        def pairs(rows):
            runs = rows["run"].to_numpy()
            texts = rows["copy_of"].to_numpy()
            signatures = np.frombuffer(b"".join(rows["signature"]), dtype="<u2").reshape(len(rows), -1)
            starts = np.flatnonzero(np.r_[True, runs[1:] != runs[:-1]])
            sizes = np.diff(np.r_[starts, len(rows)])
            two = starts[sizes == 2]
            two = two[(signatures[two] == signatures[two + 1]).mean(axis=1) >= least]
            found = [pd.DataFrame({"src": texts[two], "dst": texts[two + 1]})]
            for a, n in zip(starts[sizes > 2], sizes[sizes > 2]):
                root = np.array(_roots(linked(signatures[a : a + n])))
                hung = np.flatnonzero(root != np.arange(n))
                found.append(pd.DataFrame({"src": texts[a + root[hung]], "dst": texts[a + hung]}))
            return pd.concat(found, ignore_index=True)

        for rows in batches:
            if not len(rows):
                continue
            rows = rows if waiting is None else pd.concat([waiting, rows], ignore_index=True)
            last = int((rows["run"].to_numpy() == rows["run"].iloc[-1]).argmax())
            waiting = rows.iloc[last:]
            if last:
                yield pairs(rows.iloc[:last])
        if waiting is not None:
            yield pairs(waiting)

    return run


def _compare(similarity: float):
    def compare(rows):
        import numpy as np

        rows = rows.sort_values("copy_of", ignore_index=True)
        sets = shingle_sets(rows["text"].tolist())
        sizes = np.array([len(s) for s in sets])
        owner = np.repeat(np.arange(len(sets)), sizes)
        _, shingle, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        shared = times[shingle] > 1
        number = np.cumsum(times > 1) - 1
        owner, shingle = owner[shared], number[shingle[shared]]
        common = np.zeros((len(sets), len(sets)), dtype="float32")
        order = np.argsort(shingle, kind="stable")
        owner, shingle = owner[order], shingle[order]
        width = 4096
        for at in range(0, int((times > 1).sum()), width):
            a, b = np.searchsorted(shingle, [at, at + width])
            holds = np.zeros((len(sets), width), dtype="float32")
            holds[owner[a:b], shingle[a:b] - at] = 1
            common += holds @ holds.T
        linked = common >= similarity * (sizes[:, None] + sizes[None, :] - common) - 1e-6
        np.fill_diagonal(linked, False)
        # Two blocks meet in one task, and each block meets itself in a task of its own.
        if rows["block"].nunique() > 1:
            block = rows["block"].to_numpy()
            linked &= block[:, None] != block[None, :]
        rows["links"] = linked.sum(axis=1)
        rows["root"] = rows["copy_of"].to_numpy()[_roots(linked)]
        return rows[["copy_of", "links", "root"]]

    return compare


def near_duplicates(docs: DataFrame, similarity: float = 0.8, recall: float = 0.9999) -> DataFrame:
    """The class of near-duplicates of each document.

    ``docs`` has ``doc_id`` (long) and ``text``. Two texts are linked if the
    Jaccard similarity of their sets of five-word shingles is ``similarity`` or
    more; classes are what links and exact copies hold together. Returns a row per
    document: ``doc_id``, ``copy_of`` (a digest of its text), ``class_id`` (smallest id in the class), ``links`` (other texts
    that its text is linked to, each counted once however many copies it has),
    ``copies`` (documents with its very text, itself included) and ``keep``, true
    for one document of each class.

    ``recall`` is the chance that a pair right at ``similarity`` becomes a
    candidate; likelier pairs are missed far less. Null texts and texts without
    words are each a class of their own. Rows that repeat an id and text count as
    copies, of which one is kept. Null ids belong to their text's class. An empty
    table gives an empty result.
    """
    worded = docs.where(has_words(F.col("text"))).select("doc_id", "text", text_digest(F.col("text")).alias("copy_of"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    signed = stored(worded.mapInPandas(_signatures, f"doc_id {kind}, copy_of binary, signature binary"), "signatures")
    texts = stored(
        signed.where("signature is not null")
        .groupBy("copy_of")
        .agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("copies"), F.first("signature").alias("signature")),
        "texts",
    )

    depth = matched_depth(similarity, recall)
    step = 2 * TRIE_DEPTH
    paths = F.array(*[F.xxhash64(F.lit(t), F.substring("signature", 1 + step * t, 2 * depth)) for t in range(TRIES)])
    entries = texts.select("copy_of", F.explode(paths).alias("path"))
    crowded = entries.groupBy("path").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1")
    met = _in_blocks(entries.join(crowded, "path"), "path").join(texts.select("copy_of", "signature"), "copy_of")
    runs = F.xxhash64("path", "low", "high").alias("run")
    # Signatures agree in a share close to the similarity; 0.2 is over five standard deviations.
    candidates = (
        met.select(runs, "copy_of", "signature").repartition("run").sortWithinPartitions("run").mapInPandas(_candidates(similarity - 0.2), "src binary, dst binary")
    )
    groups = stored(connected_components(candidates), "candidates").withColumnsRenamed({"id": "copy_of"})

    members = groups.join(groups.groupBy("component").agg(F.count(F.lit(1)).alias("texts")), "component")
    # Members grow with the input, so they are never broadcast: the plan is the same at every size.
    bodies = worded.select("copy_of", "text").join(members.hint("merge"), "copy_of").dropDuplicates(["copy_of"])
    compared = stored(
        _in_blocks(bodies, "component").groupBy("component", "low", "high").applyInPandas(_compare(similarity), "copy_of binary, links long, root binary"),
        "links",
    )
    classes = connected_components(compared.select(F.col("copy_of").alias("src"), F.col("root").alias("dst")))
    links = compared.groupBy("copy_of").agg(F.sum("links").alias("links"))
    classed = (
        texts.select("copy_of", "first_id", "copies")
        .join(classes.withColumnRenamed("id", "copy_of"), "copy_of", "left")
        .join(links, "copy_of", "left")
        .withColumn("component", F.coalesce("component", "copy_of"))
    )
    smallest = classed.groupBy("component").agg(F.min("first_id").alias("class_id"), F.min(F.struct(F.col("first_id").isNull(), "first_id", "copy_of")).alias("kept"))
    classed = classed.join(smallest, "component").select(
        "copy_of", "class_id", "copies", F.coalesce("links", F.lit(0)).cast("long").alias("links"), (F.col("kept.copy_of") == F.col("copy_of")).alias("kept_text"), "first_id"
    )
    found = signed.select("doc_id", "copy_of").join(classed, "copy_of")
    wordless = docs.where(~has_words(F.col("text"))).select(
        "doc_id", F.lit(None).cast("binary").alias("copy_of"), F.col("doc_id").alias("class_id"), F.lit(0).cast("long").alias("links"), F.lit(1).cast("long").alias("copies"), F.lit(True).alias("keep")
    )
    keep = F.col("kept_text") & F.col("doc_id").eqNullSafe(F.col("first_id"))
    return found.select("doc_id", "copy_of", "class_id", "links", "copies", keep.alias("keep")).unionByName(wordless)


def _in_blocks(members: DataFrame, group: str) -> DataFrame:
    """``members`` of groups of ``texts`` texts, copied to each pair of blocks (``low``, ``high``) that they are to meet in.

    A group within ``TEXTS_IN_BLOCK`` is one block, which meets itself.
    """
    blocks = F.ceil(F.col("texts") / TEXTS_IN_BLOCK).cast("int")
    block = F.pmod(F.xxhash64("copy_of"), blocks).cast("int")
    return (
        members.withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
        .drop("other", "texts")
    )
