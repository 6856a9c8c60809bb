"""Judging page addresses by host and path rules with a sort-merge range join.

A host is written backwards (``www.example.net`` becomes ``net.example.www.``),
so a rule for a host and its subdomains is an interval of keys: those that begin
with the rule's key. Such intervals are nested or apart. Rules and addresses are
dealt into key ranges and sorted together; one sweep over each range keeps a stack
of the rules that are open at the present key.
"""

from __future__ import annotations

import bisect
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.llm.common import lower_ascii

#: Addresses looked at for each range, about, to make the ranges even. They decide nothing else.
SAMPLED_PER_RANGE = 50


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both empty for null or without ``://``."""
    known = F.coalesce(url, F.lit(""))
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    return lower_ascii(F.regexp_extract(known, parts, 1)), F.regexp_extract(known, parts, 2)


def reversed_host(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _sweep(batches: Iterator) -> Iterator:
    """Rows sorted by range and key, rules before addresses, to a verdict for each address."""
    dealt, stack = None, []  # of (key, {path: (rule, verdict)})
    for rows in batches:
        chosen = []
        for part, key, is_url, path, rule, verdict in zip(rows["part"], rows["key"], rows["is_url"], rows["path"], rows["rule"], rows["verdict"]):
            if part != dealt:
                dealt, stack = part, []
            while stack and not key.startswith(stack[-1][0]):
                stack.pop()
            if is_url:
                fitting = [(len(k) + len(p), len(k), r, v) for k, paths in stack for p, (r, v) in paths.items() if path.startswith(p)]
                chosen.append(max(fitting)[2:] if fitting else (None, None))
                continue
            if not stack or stack[-1][0] != key:
                stack.append((key, {}))
            stack[-1][1].setdefault(path, (rule, verdict))
            chosen.append((None, None))
        out = rows[["page_id", "host", "path"]].copy()
        out["rule"] = pd.Series([c[0] for c in chosen], index=out.index, dtype=object)
        out["verdict"] = pd.Series([c[1] for c in chosen], index=out.index, dtype=object)
        yield out[rows["is_url"]]


def judge(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """The rule and verdict for each page address.

    ``pages`` has ``page_id`` and ``url``; ``rules`` has ``host``, ``path`` and
    ``verdict``. A rule fits its host and all subdomains where the path starts
    with the rule's; the longest fitting rule (host and path together, then host)
    wins. Returns ``page_id``, ``host``, ``path``, ``rule`` (host and path of the
    rule, or null) and ``verdict``, which is ``otherwise`` without a rule.

    Null addresses and those without ``://`` have an empty host, which no rule
    fits. Repeated pages each give their row. Of rules with the same host and path,
    the first verdict by name holds. Empty tables give an empty result or no rule.

    A host with very many pages is spread over several ranges; its rules are
    copied into each range that their interval meets.
    """
    host, path = host_and_path(F.col("url"))
    spark = pages.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    urls = pages.select(F.col("page_id"), host.alias("host"), path.alias("path")).withColumn("key", reversed_host(F.col("host")))
    # Each row is drawn by itself, so the sample's size depends neither on the table's nor on its partitions.
    share = ranges * SAMPLED_PER_RANGE / max(1, pages.count())
    keys = sorted(r["key"] for r in urls.select("key").where(F.rand(7) < share).collect())
    borders = keys[SAMPLED_PER_RANGE::SAMPLED_PER_RANGE]

    @F.pandas_udf("int")
    def range_of(key: pd.Series, spread: pd.Series) -> pd.Series:
        """A key between borders has one range; one that equals several borders has as many more."""
        first = [bisect.bisect_left(borders, k) for k in key]
        return pd.Series([a + s % (bisect.bisect_right(borders, k) - a + 1) for a, k, s in zip(first, key, spread)], dtype="int32")

    @F.pandas_udf("array<int>")
    def ranges_met(key: pd.Series) -> pd.Series:
        """Every range that holds keys beginning with ``key``."""
        last = [bisect.bisect_right(borders, k[:-1] + chr(ord(k[-1]) + 1)) for k in key]
        return pd.Series([list(range(bisect.bisect_left(borders, k), b + 1)) for k, b in zip(key, last)])

    columns = ["part", "key", "is_url", "page_id", "host", "path", "rule", "verdict"]
    none = F.lit(None).cast("string")
    points = urls.select(
        range_of("key", F.pmod(F.xxhash64("page_id", "path"), F.lit(1 << 30))).alias("part"),
        "key", F.lit(True).alias("is_url"), "page_id", "host", "path", none.alias("rule"), none.alias("verdict"),
    )
    kind = pages.schema["page_id"].dataType
    opened = rules.withColumn("key", reversed_host(F.col("host"))).select(
        F.explode(ranges_met("key")).alias("part"),
        "key", F.lit(False).alias("is_url"), F.lit(None).cast(kind).alias("page_id"), "host", "path",
        F.concat("host", "path").alias("rule"), "verdict",
    )
    swept = (
        points.unionByName(opened)
        .select(*columns)
        .repartition(ranges, "part")
        .sortWithinPartitions("part", "key", "is_url", "path", "verdict")
        .mapInPandas(_sweep, f"page_id {kind.simpleString()}, host string, path string, rule string, verdict string")
    )
    return swept.withColumn("verdict", F.coalesce("verdict", F.lit(otherwise)))
