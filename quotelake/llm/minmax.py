"""Near-duplicate documents by min-max hashing.

A text's signature keeps both the smallest and the largest value of its shingles under each
hash function, so half as many functions are evaluated as for as many minima. Bands of the
signature bring similar texts together, estimates from whole signatures part those
that met by chance, and what is left is confirmed on the full sets of shingles.

Groups of texts are linked without writing out pairs (``_links``): a task walks from text to
text and drops each one that it has reached. Groups too large for one task are dealt to
blocks, with a few texts in all of them to hold the blocks together; afterwards only
texts outside a group's largest part still meet the other blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.operators.graph import connected_components
from quotelake.session import stored

SHINGLE_WORDS = 2
#: Pairs at a similarity of 0.8 miss each other in all bands with a chance of one in two million.
BANDS, BAND_VALUES = 28, 4
#: What a task compares at once: texts, and shingles of all of them.
BLOCK_TEXTS, BLOCK_SHINGLES = 1024, 4_000_000
#: About as many texts of a group are in all of its blocks.
SHARED_TEXTS = 16
#: Size of the table of marks that leaves texts without a partner out of the shuffle.
MARKS = 2**27


def shingle_sets(texts: list[str]) -> list:
    """For each text the sorted distinct 64-bit hashes of its pairs of neighbouring words, A-Z lower-cased.

    A single word counts as a shingle; a text without words has none.
    """
    import numpy as np
    import pandas as pd

    split = [t.encode().lower().split() for t in texts]  # bytes: only ASCII is lower-cased and split at
    flat = np.array([w for s in split for w in s], dtype=object)
    hashes = pd.util.hash_array(flat, categorize=False) if len(flat) else np.zeros(0, "uint64")
    sets, at = [], 0
    for s in split:
        h, at = hashes[at : at + len(s)], at + len(s)
        pairs = h[:-1] * np.uint64(0x9E3779B97F4A7C15) + h[1:] if len(h) > 1 else h
        sets.append(np.unique((pairs ^ (pairs >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)))
    return sets


def _signatures(batches: Iterator) -> Iterator:
    from hashlib import blake2b

    import numpy as np

    draw = np.random.default_rng(11)
    functions = BANDS * BAND_VALUES // 2
    factors = draw.integers(0, 2**64, (functions, 1), dtype="uint64") | np.uint64(1)
    terms = draw.integers(0, 2**64, (functions, 1), dtype="uint64")

    def signature(shingles) -> bytes | None:
        if not len(shingles):
            return None
        least, most = np.full(functions, 2**64 - 1, dtype="uint64"), np.zeros(functions, dtype="uint64")
        for at in range(0, len(shingles), 2048):
            values = shingles[at : at + 2048] * factors + terms
            np.minimum(least, values.min(axis=1), out=least)
            np.maximum(most, values.max(axis=1), out=most)
        # The upper bits of extremes are nearly all alike; multiplying spreads the lower ones.
        return ((np.concatenate([least, most]) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48)).astype("<u2").tobytes()

    for rows in batches:
        for at in range(0, len(rows), 256):
            part = rows.iloc[at : at + 256]
            sets = shingle_sets(part["text"].tolist())
            yield part[["doc_id"]].assign(
                n_shingles=[len(s) for s in sets],
                words=[blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets],
                signature=[signature(s) for s in sets],
            )


def _alike_by_signature(least: float):
    def prepare(rows) -> Callable:
        import numpy as np

        signatures = np.frombuffer(b"".join(rows["signature"]), dtype="<u2").reshape(len(rows), -1)
        return lambda one, others: (signatures[others] == signatures[one]).mean(axis=1) >= least

    return prepare


def _alike_by_words(percent: int):
    def prepare(rows) -> Callable:
        import numpy as np

        sets = shingle_sets(rows["text"].tolist())
        sizes = np.array([len(s) for s in sets])
        _, codes = np.unique(np.concatenate(sets), return_inverse=True)
        codes = np.split(codes, np.cumsum(sizes)[:-1])
        marks = np.zeros(sizes.sum(), dtype=bool)

        def alike(one, others):
            close = 100 * np.minimum(sizes[one], sizes[others]) >= percent * np.maximum(sizes[one], sizes[others])
            marks[codes[one]] = True
            common = np.array([np.count_nonzero(marks[codes[i]]) if near else 0 for i, near in zip(others, close)])
            marks[codes[one]] = False
            return 100 * common >= percent * (sizes[one] + sizes[others] - common)

        return alike

    return prepare


def _runs(batches: Iterator) -> Iterator:
    """The rows of each ``run``, from batches sorted by it."""
    import numpy as np
    import pandas as pd

    waiting: list = []
    for rows in batches:
        runs = rows["run"].to_numpy()
        cuts = [0, *(np.flatnonzero(runs[1:] != runs[:-1]) + 1), len(rows)] if len(rows) else []
        for a, b in zip(cuts, cuts[1:]):
            if waiting and waiting[0]["run"].iloc[0] != runs[a]:
                yield pd.concat(waiting, ignore_index=True)
                waiting = []
            waiting.append(rows.iloc[a:b])
    if waiting:
        yield pd.concat(waiting, ignore_index=True)


def _walks(prepare: Callable):
    """For each run of texts, pairs (``src``, ``dst``) that hold together what ``prepare``'s function finds alike."""

    def walk(batches: Iterator) -> Iterator:
        import numpy as np
        import pandas as pd

        sources, targets = [], []
        for rows in _runs(batches):
            ids, alike = rows["id"].to_numpy(), prepare(rows)
            left, front = np.arange(len(rows)), []
            while len(left):
                if not front:
                    front, left = [left[0]], left[1:]
                    continue
                one = front.pop()
                near = alike(one, left)
                found, left = left[near], left[~near]
                front.extend(found)
                sources.extend(ids[[one] * len(found)])
                targets.extend(ids[found])
            if len(sources) > 10_000:
                yield pd.DataFrame({"src": sources, "dst": targets}, dtype="int64")
                sources, targets = [], []
        yield pd.DataFrame({"src": sources, "dst": targets}, dtype="int64")

    return walk


def _blocks(texts: Column, shingles: Column) -> Column:
    return F.greatest(F.ceil(texts / BLOCK_TEXTS), F.ceil(shingles / BLOCK_SHINGLES), F.lit(1)).cast("int")


def _links(members: DataFrame, prepare: Callable) -> DataFrame:
    """Pairs of texts that connect, within each group, all that is alike.

    ``members`` has ``group``, ``id``, ``n_shingles`` and what ``prepare`` looks at.
    """

    def in_runs(rows: DataFrame, *run: str) -> DataFrame:
        rows = rows.withColumn("run", F.xxhash64(*run)).drop("group", "blocks", "block", *run)
        return rows.repartition(tasks, "run").sortWithinPartitions("run").mapInPandas(_walks(prepare), "src long, dst long")

    rows, shingles = members.agg(F.count(F.lit(1)), F.coalesce(F.sum("n_shingles"), F.lit(0))).first()
    tasks = 8 + max(rows // (16 * BLOCK_TEXTS), shingles // (4 * BLOCK_SHINGLES))
    sizes = members.groupBy("group").agg(F.count(F.lit(1)).alias("texts"), F.sum("n_shingles").alias("shingles"))
    sizes = sizes.where("texts > 1").select("group", "texts", _blocks(F.col("texts"), F.col("shingles")).alias("blocks"))
    blocked = members.join(sizes, "group").withColumn("own", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    shared = (F.col("blocks") > 1) & (F.pmod(F.xxhash64("id", F.lit(1)), "texts") < SHARED_TEXTS)
    everywhere = F.sequence(F.lit(0), F.col("blocks") - 1)
    first = blocked.withColumn("block", F.explode(F.when(shared, everywhere).otherwise(F.array("own")))).drop("texts", "own")
    links = stored(in_runs(first, "group", "block"), "links")

    large = blocked.where("blocks > 1").drop("texts")
    if large.isEmpty():
        return links
    parts = connected_components(links).withColumnRenamed("component", "part")
    large = stored(large.join(parts, "id", "left").withColumn("part", F.coalesce("part", "id")), "large-groups")
    largest = large.groupBy("group", "part").agg(F.count(F.lit(1)).alias("n")).groupBy("group").agg(F.max_by("part", "n").alias("largest"))
    apart = large.join(largest, "group").where("part != largest")
    apart_blocks = apart.groupBy("group").agg(_blocks(F.count(F.lit(1)), F.sum("n_shingles")).alias("apart_blocks"))
    large = large.join(apart_blocks, "group")
    every = large.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("apart_blocks") - 1)))
    some = large.join(largest, "group").where("part != largest").drop("largest")
    some = some.withColumn("other", F.pmod(F.xxhash64("id", F.lit(2)), "apart_blocks").cast("int")).withColumn("own", F.explode(everywhere))
    rest = every.unionByName(some).drop("part", "apart_blocks")
    return links.unionByName(stored(in_runs(rest, "group", "own", "other"), "links"))


def _with_marked_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` without most of the rows whose ``doc_id`` is not among ``ids`` (``id``).

    Each id marks one of ``MARKS`` bits. The broadcast table of marks takes 35 MB at most,
    however many ids there are; with very many it leaves nothing out.
    """
    mark = F.pmod(F.xxhash64(F.col("id").cast("long")), F.lit(MARKS))
    words = ids.select(F.shiftright(mark, 15).alias("page"), F.shiftright(mark, 6).bitwiseAND(F.lit(511)).alias("word"), mark.bitwiseAND(F.lit(63)).cast("int").alias("bit"))
    words = words.groupBy("page", "word").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits"))
    pages = words.groupBy("page").agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("words"))
    named = docs.withColumn("mark", F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(MARKS)))
    marked = named.join(F.broadcast(pages), F.shiftright("mark", 15) == F.col("page"))
    bits = F.coalesce(F.element_at("words", F.shiftright("mark", 6).bitwiseAND(F.lit(511))), F.lit(0))
    return marked.where(F.getbit(bits, F.col("mark").bitwiseAND(F.lit(63)).cast("int")) == 1).drop("mark", "page", "words")


def linked_documents(docs: DataFrame, percent: int = 80) -> DataFrame:
    """What each document hangs together with by near-duplicates.

    ``docs`` has ``doc_id`` (an integer) and ``text``; other columns take no part. Two
    documents are linked if their sets of pairs of neighbouring words have at least
    ``percent`` per cent of their union in common. Returns a row per document:
    ``doc_id``, ``n_shingles`` (size of its set), ``component_id`` (smallest id that
    links lead to, its own included) and ``kept``, true where the two are equal.

    Null texts and texts without words are linked with nothing. Rows that repeat an id
    count as one document for links. Rows without an id belong with documents of the same
    words; where none of these has an id, ``component_id`` is null and they are kept.
    An empty table gives an empty result.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    signed = stored(texts.mapInPandas(_signatures, "doc_id long, n_shingles long, words binary, signature binary"), "signatures")
    sets = signed.where("words is not null").groupBy("words")
    sets = stored(sets.agg(F.min("doc_id").alias("id"), F.first("n_shingles").alias("n_shingles"), F.first("signature").alias("signature")), "sets")

    named = sets.where("id is not null")
    size = 2 * BAND_VALUES
    bands = F.array(*[F.xxhash64(F.lit(b), F.substring("signature", 1 + size * b, size)) for b in range(BANDS)])
    entries = named.select("id", F.explode(bands).alias("band"))
    # Texts that meet in several bands are compared in one of them if no others are there.
    met = entries.groupBy("band").agg(F.count(F.lit(1)).alias("texts"), F.bit_xor(F.xxhash64("id")).alias("who")).where("texts > 1")
    met = met.groupBy("texts", "who").agg(F.min("band").alias("band")).select("band")
    members = entries.join(met, "band").withColumnRenamed("band", "group")
    # The share of equal values strays from the similarity by 0.04; 0.2 is five times that.
    candidates = _links(stored(members.join(named.drop("words"), "id"), "candidates"), _alike_by_signature(percent / 100 - 0.2))

    groups = stored(connected_components(candidates), "groups").withColumnRenamed("component", "group")
    groups = groups.join(named.select("id", "n_shingles"), "id")
    bodies = _with_marked_ids(texts, groups.select("id")).join(groups.hint("merge"), F.col("doc_id") == F.col("id")).drop("doc_id")
    confirmed = connected_components(_links(stored(bodies, "bodies"), _alike_by_words(percent)))

    classes = sets.select("words", "id").join(confirmed, "id", "left").select("words", F.coalesce("component", "id").alias("component_id"))
    placed = signed.where("words is not null").join(classes, "words").select("doc_id", "n_shingles", "component_id")
    found = placed.unionByName(signed.where("words is null").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
