"""Mixing document sources to target sizes by entropy balancing.

Every document gets a rate, the number of times the mix should take it. The
rates are those closest to 1 (in relative entropy) whose words add up to the
target of each source and that stay at or below a cap. They have the form
``min(cap, exp(tilt * size))`` with one tilt per source, the solution of a convex
dual problem, which Newton's method finds from sums over all documents. Rates
are then rounded down or up to whole copies: first those of very long documents,
so that the others' rates can be balanced anew to what these leave of the target.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.llm.common import words
from quotelake.session import stored

#: Documents that are rounded together; bounds the array a task holds.
ROUNDED_TOGETHER = 256
#: A document is very long if it has more than so many times the mean size of its source, and more than such a part of the source.
LONG_TIMES_MEAN, LONG_PART = 8, 1 / 1024


def word_count(text: Column) -> Column:
    """Number of words of ``text``; 0 for null."""
    return F.size(words(text)).cast("long")


def source_targets(sized: DataFrame, weights: Sequence[int], cap: int) -> DataFrame:
    """Per source: documents, size and target.

    ``sized`` has ``source`` and ``size``. Sources in code-point order (null
    last) take the weights in turn and share the size of all documents by
    weight. No target exceeds ``cap`` times its source's size: the level
    ``target / weight`` of the others rises until the whole size is given out.
    One row per source, so the windows below run over few rows.
    """
    per_source = sized.groupBy("source").agg(
        F.count(F.lit(1)).alias("documents"),
        F.sum("size").alias("source_size"),
        F.sum(F.col("size").cast("double") * F.col("size")).alias("squares"),
    )
    turn = Window.orderBy(F.col("source").asc_nulls_last())
    picked = F.array(*[F.lit(float(w)) for w in weights])
    per_source = per_source.withColumn("weight", F.get(picked, (F.row_number().over(turn) - 1) % len(weights)))
    most = F.col("source_size") * float(cap)
    by_level = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before, onward = by_level.rowsBetween(Window.unboundedPreceding, -1), by_level.rowsBetween(0, Window.unboundedFollowing)
    levels = per_source.withColumn("most", most).select(
        "*",
        F.sum("source_size").over(Window.partitionBy()).alias("total"),
        F.coalesce(F.sum("most").over(before), F.lit(0.0)).alias("given"),
        F.sum("weight").over(onward).alias("sharing"),
    )
    level = (F.col("total") - F.col("given")) / F.col("sharing")
    fits = F.when(level * F.col("weight") <= F.col("most"), level)
    return (
        levels.withColumn("level", F.max(fits).over(Window.partitionBy()))
        .withColumn("target", F.least("most", F.coalesce(F.col("level"), F.lit(math.inf)) * F.col("weight")))
        .select("source", "documents", "source_size", "squares", "target")
    )


def _rate(cap: int) -> Column:
    return F.least(F.lit(float(cap)), F.exp(F.least(F.lit(700.0), F.col("tilt") * F.col("size") / F.col("scale"))))


def balance(counts: DataFrame, targets: DataFrame, cap: int, tolerance: float = 1e-4) -> DataFrame:
    """``targets`` with the ``tilt`` (per ``scale`` words) that meets each source's target.

    ``counts`` has the number ``n`` of documents per ``source`` and ``size``.
    Sources without words or target get no tilt.
    Each round is one distributed pass over the counts: it
    sums the words that the present tilt would take and their derivative, then
    takes a Newton step, or halves the bracket where the step would leave it.
    The tables hold one row per source and are written out in each round.
    """
    share = F.least(F.lit(1.0), F.col("target") / F.col("source_size"))
    scale = F.col("squares") / F.col("source_size")
    state = stored(
        targets.where("source_size > 0 and target > 0")
        .withColumn("scale", scale)
        .select(
            "*",
            F.lit(0.0).alias("tilt"),
            (F.log(share) * F.col("scale")).alias("low"),
            (F.lit(math.log(cap)) * F.col("scale")).alias("high"),
            F.lit(math.inf).alias("error"),
        ),
        "mix-tilts",
    )
    columns = state.columns
    while (state.agg(F.max("error")).first()[0] or 0.0) > tolerance:
        rate = _rate(cap)
        weight = F.col("n") * F.col("size") * rate
        sums = (
            counts.join(state.select(F.col("source").alias("of"), "tilt", "scale"), F.col("source").eqNullSafe(F.col("of")))
            .groupBy("of")
            .agg(
                F.sum(weight).alias("taken"),
                F.sum(F.when(rate < cap, weight * F.col("size") / F.col("scale")).otherwise(0.0)).alias("slope"),
            )
        )
        excess = F.col("taken") - F.col("target")
        step = F.col("tilt") - excess / F.nullif(F.col("slope"), F.lit(0.0))
        moved = (
            state.join(sums, F.col("source").eqNullSafe(F.col("of")))
            .withColumn("error", F.abs(excess) / F.col("target"))
            .withColumn("low", F.when(excess < 0, F.col("tilt")).otherwise(F.col("low")))
            .withColumn("high", F.when(excess > 0, F.col("tilt")).otherwise(F.col("high")))
        )
        inside = (step > F.col("low")) & (step < F.col("high"))
        # A source at its cap has its solution at the upper end of the bracket itself.
        full = F.col("target") >= F.col("source_size") * cap * (1 - tolerance)
        nearer = F.when(full, F.col("high")).when(inside, step).otherwise((F.col("low") + F.col("high")) / 2)
        moved = moved.withColumn("tilt", F.when(F.col("error") <= tolerance, F.col("tilt")).otherwise(nearer))
        state = stored(moved.select(*columns), "mix-tilts")
    return targets.join(
        state.select(F.col("source").alias("of"), "tilt", "scale"), F.col("source").eqNullSafe(F.col("of")), "left"
    ).drop("of", "squares")


def round_long(counts: DataFrame, plan: DataFrame, cap: int) -> tuple[DataFrame, DataFrame]:
    """Rounds the rates of very long documents, whose errors a group of documents could not make up for.

    Returns their rates per ``source`` and ``size``, which are whole numbers where
    one document has that size, and what is left of the plan for the others: their
    ``source_size``, ``squares`` and ``target``, only for sources with long documents.

    A source that is to grow takes no more of its long documents than planned if the
    others can make up for it, so that none of those is dropped. ``LONG_PART`` bounds
    the array that a task holds for a source.
    """
    mean = F.col("source_size") / F.col("documents")
    long = F.col("size") > F.greatest(LONG_TIMES_MEAN * mean, LONG_PART * F.col("source_size"))
    words = F.col("n") * F.col("size")
    rest = lambda column: F.coalesce(F.sum(F.when(~F.col("long"), column)), F.lit(0))
    per_source = (
        counts.join(plan.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
        .withColumns({"rate": _rate(cap), "long": long})
        .groupBy("source", "documents", "target", F.col("source_size").alias("whole_size"))
        .agg(
            F.sort_array(F.collect_list(F.when(F.col("long"), F.struct("size", "n", "rate"))), asc=False).alias("levels"),
            rest(words).alias("source_size"),
            rest(words.cast("double") * F.col("size")).alias("squares"),
            rest(words * F.col("rate")).alias("planned"),
        )
        .where(F.size("levels") > 0)
        .withColumn("room", F.when(F.col("target") >= F.col("whole_size"), cap * F.col("source_size") - F.col("planned")).otherwise(-1.0))
    )
    start = F.struct(F.lit(0.0).alias("ahead"), F.lit(0.0).alias("taken"), F.array().cast("array<double>").alias("rates"))

    def add(so_far: Column, level: Column) -> Column:
        size, n, rate = level["size"], level["n"], level["rate"]
        wanted = n * rate - so_far["ahead"] / size
        below = F.floor(wanted + 1e-9)
        nearest = F.when((wanted - below) * size <= level["room"], below).otherwise(F.round(wanted))
        copies = F.greatest(n * F.floor(rate), F.least(n * F.ceil(rate), nearest)).cast("double")
        return F.struct(
            (so_far["ahead"] + (copies - n * rate) * size).alias("ahead"),
            (so_far["taken"] + copies * size).alias("taken"),
            F.concat(so_far["rates"], F.array(copies / n)).alias("rates"),
        )

    with_room = F.transform("levels", lambda level: level.withField("room", F.col("room")))
    rounded = stored(per_source.withColumn("rounded", F.aggregate(with_room, start, add)), "mix-long")
    rates = rounded.select("source", F.explode(F.arrays_zip("levels", F.col("rounded.rates").alias("rates"))).alias("one")).select(
        "source", F.col("one.levels.size").alias("size"), F.col("one.rates").alias("whole_rate")
    )
    left = F.greatest(F.lit(0.0), F.least(F.col("target") - F.col("rounded.taken"), F.col("source_size") * float(cap)))
    return rates, rounded.select("source", "documents", "source_size", "squares", left.alias("target"))


def mix(docs: DataFrame, weights: Sequence[int] = (1, 2, 3), cap: int = 3, words_in: Column | None = None) -> DataFrame:
    """How often a mix of the sources takes each document.

    ``docs`` has ``doc_id``, ``source`` and ``text``, or instead of the text whatever
    ``words_in`` computes each document's number of words from. Returns ``row`` (the whole
    document as a struct, so that no column name can clash), ``size`` (words),
    ``source_size``, ``target`` (both of the document's source) and ``copies``,
    0 to ``cap``. Copies are the document's rate rounded down or up. Very long
    documents are rounded first, and the rates of the others are balanced to what is
    left of the source's target. These are rounded in groups of about ``ROUNDED_TOGETHER``,
    longest first: each gets the whole number next to its rate that keeps the group's
    words nearer to plan. The groups depend on ``doc_id`` and size only; reruns agree.

    Null and empty texts have size 0 and any number of copies adds no words.
    Null sources form a source of their own. Repeated rows count as documents.
    An empty table gives an empty result.
    """
    whole = docs.select(F.struct("*").alias("row"), F.col("source").alias("source"), (word_count(F.col("text")) if words_in is None else words_in).alias("size"))
    sized = stored(whole.select("source", "size"), "mix-documents")
    counts = stored(sized.where("size > 0").groupBy("source", "size").agg(F.count(F.lit(1)).alias("n")), "mix-sizes")
    plan = stored(balance(counts, source_targets(sized, weights, cap), cap), "mix-plan")
    long_rates, left = round_long(counts, plan, cap)
    # At most 1 / LONG_PART sizes of each source, so they may be broadcast whatever the input's size.
    long_rates = F.broadcast(long_rates.withColumnsRenamed({"source": "long_of", "size": "long_size"}))
    is_long = F.col("source").eqNullSafe(F.col("long_of")) & (F.col("size") == F.col("long_size"))
    others = balance(counts.join(long_rates, is_long, "left_anti"), left, cap).select(
        F.col("source").alias("left_of"), F.lit(True).alias("anew"), F.col("tilt").alias("new_tilt"), F.col("scale").alias("new_scale")
    )
    tilts = plan.join(others, F.col("source").eqNullSafe(F.col("left_of")), "left").select(
        F.col("source").alias("of"), "documents", "source_size", "target",
        F.when(F.col("anew"), F.col("new_tilt")).otherwise(F.col("tilt")).alias("tilt"),
        F.when(F.col("anew"), F.col("new_scale")).otherwise(F.col("scale")).alias("scale"),
    )
    # Without a tilt nothing is left of the target.
    rate = F.when(F.col("size") == 0, 1.0).when(F.col("whole_rate").isNotNull(), F.col("whole_rate")).when(F.col("tilt").isNull(), 0.0).otherwise(_rate(cap))
    rated = whole.join(stored(tilts, "mix-tilts"), F.col("source").eqNullSafe(F.col("of"))).join(long_rates, is_long, "left").withColumn("rate", rate)
    groups = F.ceil(F.col("documents") / ROUNDED_TOGETHER)
    key = F.xxhash64(F.col("row.doc_id"), F.col("size"))
    together = (
        rated.withColumn("group", F.pmod(key, groups))
        .groupBy("source", "group", "source_size", "target")
        .agg(F.sort_array(F.collect_list(F.struct("size", F.xxhash64("row.doc_id").alias("tie"), "rate", "row")), asc=False).alias("members"))
    )
    start = F.struct(F.lit(0.0).alias("ahead"), F.array().cast("array<int>").alias("copies"))

    def add(so_far: Column, member: Column) -> Column:
        wanted = member["rate"] - so_far["ahead"] / F.greatest(member["size"], F.lit(1))
        copies = F.greatest(F.floor(member["rate"]), F.least(F.ceil(member["rate"]), F.round(wanted))).cast("int")
        return F.struct(
            (so_far["ahead"] + (copies - member["rate"]) * member["size"]).alias("ahead"),
            F.concat(so_far["copies"], F.array(copies)).alias("copies"),
        )

    lean = F.transform("members", lambda m: F.struct(m["size"].alias("size"), m["rate"].alias("rate")))
    copies = F.aggregate(lean, start, add)["copies"]
    return (
        together.withColumn("copies", copies)
        .select("source_size", "target", F.explode(F.arrays_zip("members", "copies")).alias("one"))
        .select("one.members.row", "one.members.size", "source_size", "target", F.col("one.copies").alias("copies"))
    )
