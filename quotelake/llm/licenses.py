"""Finding licence notices in texts by diagonal voting.

The rolling word pairs of all documents are joined to their places in notice
templates. A pair at word ``d`` of a document and ``t`` of a template votes for
the diagonal ``d - t``, the place where the template would start. Diagonals a few
words apart belong to one notice with words put in or left out. A place counts when
enough of the template stands there in its own order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm.common import lower_ascii, words

#: Short names of licences, which count where all of their words stand together, and their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Short names of licences that narrow one of the phrases. They too must stand together, whatever comes before and after.
NAMES = {
    "cc by nc": "cc-by-nc",
    "cc by sa": "cc-by-sa",
}

#: Openings of public licence notices, which may be changed a little, and their labels.
NOTICES = {
    "licensed under the apache license version 2 0": "apache",
    "this work is licensed under the gnu general public license version": "gpl",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license": "gpl",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files": "mit",
    "released under the mit license": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met": "bsd",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "licensed under cc by nc 4 0": "cc-by-nc",
    "licensed under cc by sa 4 0": "cc-by-sa",
    "all rights reserved": "all-rights-reserved",
}

#: Everything of ASCII but digits and letters separates words.
BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: The words that may be put into or left out of a notice, as a share of its word pairs: so far apart may its diagonals lie.
SLACK = 0.25

#: Diagonals of a document that are looked at together.
STRETCH = 64


def _pairs(tokens: str) -> Column:
    """Hashes of each word of column ``tokens`` with the next one, after a 0 that stands for the document itself."""
    following = F.transform(
        F.slice(tokens, 2, F.greatest(F.size(tokens) - 1, F.lit(0))), lambda w, i: F.xxhash64(F.get(F.col(tokens), i), w)
    )
    return F.concat(F.array(F.lit(0).cast("long")), following)


def templates(spark: SparkSession) -> DataFrame:
    """One row per word pair of a template, and one (``template`` -1) that every document meets once."""
    kinds = [(PHRASES, True, True), (NAMES, False, True), (NOTICES, False, False)]
    rows = [(text, label, exact, whole) for known, exact, whole in kinds for text, label in known.items()]
    known = F.array(
        *[
            F.struct(F.lit(i).alias("template"), F.split(F.lit(text), " ").alias("tokens"), F.lit(label).alias("label"), F.lit(exact).alias("exact"), F.lit(whole).alias("whole"))
            for i, (text, label, exact, whole) in enumerate(rows)
        ]
    )
    pairs = spark.range(1).select(F.inline(known)).select("template", "label", "exact", "whole", (F.size("tokens") - 1).alias("pairs"), F.posexplode(_pairs("tokens")).alias("at", "pair"))
    document = (F.col("pair") == 0) & (F.col("template") == 0)
    return pairs.where((F.col("pair") != 0) | document).select(
        "pair",
        F.when(F.col("pair") == 0, -1).otherwise(F.col("template")).alias("template"),
        "label",
        "exact",
        "whole",
        "pairs",
        (F.col("at") - 1).alias("template_at"),
    )


def _in_order(votes: Column) -> Column:
    """How many of ``votes`` (word, template_at) at most stand in the template's order.

    ``ends`` holds, for each length, the least template position at which an ordered
    choice of that length can end.
    """

    def add(ends: Column, vote: Column) -> Column:
        at = vote["template_at"]
        before = F.filter(ends, lambda end: end < at)
        return F.concat(before, F.array(at), F.slice(ends, F.size(before) + 2, F.size(ends)))

    return F.size(F.aggregate(F.array_sort(votes), F.array().cast("array<int>"), add))


def _met(lines: Column, first: Column) -> Column:
    """How many pairs of the template stand in order if it starts at diagonal ``first``, with up to ``apart`` words put in."""
    near = F.filter(lines, lambda d: d["diagonal"].between(first["diagonal"], first["diagonal"] + F.col("apart")))
    places = F.sequence(F.lit(0), F.col("pairs") - 1)
    votes = F.transform(
        near,
        lambda d: F.transform(
            F.filter(places, lambda at: F.getbit(d["voted"], at) == 1),
            lambda at: F.struct((d["diagonal"] + at).alias("word"), at.alias("template_at")),
        ),
    )
    return F.when(F.size(near) == 1, F.bit_count(first["voted"])).otherwise(_in_order(F.flatten(votes)))


def find_licenses(docs: DataFrame, least: float = 0.7) -> DataFrame:
    """Licence notices of every document.

    ``docs`` has ``doc_id`` and ``text``. Returns a row per document: ``doc_id``,
    ``n_words``, ``places`` (start word, label, exact, coverage of each notice
    found, by start) and ``score``, the largest coverage, 0 without any. Phrases,
    which are marked ``exact``, and names must match in full. Of notices at least the
    share ``least`` of their pairs must stand in order, with no more than ``SLACK`` put in
    or left out; where several diagonals would do, the best one is the place.

    Null and empty texts have no words and no places. Repeated rows each give
    their row. An empty table gives an empty result. The template table is made
    from the constants above, so it may be broadcast whatever the input's size.
    """
    tokens = docs.select(
        F.monotonically_increasing_id().alias("document"), "doc_id", words(lower_ascii(F.col("text")), BREAKS).alias("tokens")
    )
    rolling = tokens.select("document", "doc_id", F.size("tokens").alias("n_words"), F.posexplode(_pairs("tokens")).alias("at", "pair"))
    document, notice = ["document", "doc_id", "n_words"], ["template", "label", "exact", "whole", "pairs"]
    votes = (
        rolling.join(F.broadcast(templates(docs.sparkSession)), "pair")
        .select(*document, *notice, (F.col("at") - 1 - F.col("template_at")).alias("diagonal"), F.expr("shiftleft(1L, template_at)").alias("vote"))
        .repartition("document")
    )
    diagonals = votes.groupBy(*document, *notice, "diagonal").agg(F.bit_or("vote").alias("voted"))

    # Each stretch also holds the diagonals that places in it are made of or compared with.
    apart = F.when(F.col("whole"), 0).otherwise(F.floor(F.col("pairs") * SLACK)).cast("int")
    needed = F.when(F.col("whole"), F.col("pairs")).otherwise(F.ceil(F.col("pairs") * least - 1e-9)).cast("int")
    touched = F.sequence(F.floor((F.col("diagonal") - 2 * apart) / STRETCH), F.floor((F.col("diagonal") + apart) / STRETCH))
    stretches = (
        diagonals.withColumn("stretch", F.explode(touched))
        .groupBy(*document, *notice, "stretch")
        .agg(F.bit_or("voted").alias("voted"), F.collect_list(F.struct("diagonal", "voted")).alias("lines"))
        .withColumns({"apart": apart, "needed": needed, "lines": F.when(F.bit_count("voted") >= needed, F.col("lines")).otherwise(F.array())})
    )
    # The most of the template wins, then the most on one diagonal, then the first.
    ranks = F.transform("lines", lambda d: F.struct(_met(F.col("lines"), d).alias("met"), F.bit_count(d["voted"]).alias("own"), (-d["diagonal"]).alias("first")))

    def is_place(rank: Column) -> Column:
        better = F.exists("ranks", lambda r: (F.abs(r["first"] - rank["first"]) <= F.col("apart")) & (r > rank))
        return (F.floor(-rank["first"] / STRETCH) == F.col("stretch")) & (rank["met"] >= F.col("needed")) & ~better

    def place(rank: Column) -> Column:
        return F.struct((-rank["first"]).cast("long").alias("start"), F.col("label").alias("label"), F.col("exact").alias("exact"), (rank["met"] / F.col("pairs")).alias("coverage"))

    found = F.when(F.col("template") >= 0, F.transform(F.filter("ranks", is_place), place)).otherwise(F.array())
    return (
        stretches.withColumn("ranks", ranks)
        .groupBy(*document)
        .agg(F.sort_array(F.flatten(F.collect_list(found))).alias("places"))
        .select("doc_id", F.col("n_words").cast("long").alias("n_words"), "places", F.coalesce(F.array_max(F.transform("places", lambda p: p["coverage"])), F.lit(0.0)).alias("score"))
    )
