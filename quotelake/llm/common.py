"""What several operators of this package share: word patterns and letter case."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: White space of ASCII; everything between two runs of it is a word.
SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character as it is."""
    ascii_only = F.length(text) == F.octet_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def words(text: Column, breaks: str = SPACE) -> Column:
    """The non-empty pieces of ``text`` between matches of ``breaks``; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), breaks), "")
