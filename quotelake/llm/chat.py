"""Chat transcripts from event logs.

Assistants stream their answers: a log holds pieces of messages, later edits and
regenerated answers. This module folds a conversation's events into its final
messages and renders them with turn markers and a loss mask.

Events: ``conv_id``, ``seq`` (their order in the conversation), ``turn`` (the
message they belong to), ``kind``, ``role`` and ``text``.

* ``delta`` adds its text to the message.
* ``edit`` replaces the message's text so far.
* ``regenerate`` discards the message and all later turns; what follows is anew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END, NEW_LINE = "<|im_start|>", "<|im_end|>", "<|nl|>"


def escape(text: Column) -> Column:
    """``text`` without control strings: a bar is put in wherever ``<`` stands before bars."""
    return F.regexp_replace(text, r"<(\|+)", r"<|$1")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"<\|(\|+)", r"<$1")


def final_messages(events: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id`` and ``messages`` (turn, role, text), by turn.

    The log is partitioned by conversation once. An event is void if a later
    event of its conversation regenerates its turn or an earlier one, or if a
    later event edits its turn. Both are running values over the log read
    backwards, so the fold takes one pass however many pieces a message has.

    Null texts are empty and null roles are empty; events of equal ``seq`` are
    ordered by turn and text. Conversations whose events are all void, or that
    hold no event but ``regenerate``, do not appear. Null ids form one conversation.
    """
    latest_first = [F.col("seq").desc(), F.col("turn").desc(), F.col("text").desc()]
    later = Window.partitionBy("conv_id").orderBy(*latest_first).rowsBetween(Window.unboundedPreceding, -1)
    later_in_turn = Window.partitionBy("conv_id", "turn").orderBy(*latest_first).rowsBetween(Window.unboundedPreceding, -1)
    discarded = F.coalesce(F.min(F.when(F.col("kind") == "regenerate", F.col("turn"))).over(later) <= F.col("turn"), F.lit(False))
    edited = F.coalesce(F.max(F.col("kind") == "edit").over(later_in_turn), F.lit(False))
    text = F.coalesce("text", F.lit(""))
    return (
        events.select("conv_id", "seq", "turn", "kind", "role", "text")
        .withColumns({"discarded": discarded, "edited": edited})
        .where(~F.col("discarded") & ~F.col("edited") & F.col("kind").isin("delta", "edit"))
        .groupBy("conv_id", "turn")
        .agg(
            F.coalesce(F.max("role"), F.lit("")).alias("role"),
            F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("seq", text.alias("text")))), lambda e: e["text"]), "").alias("text"),
        )
        .groupBy("conv_id")
        .agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("messages"))
    )


def render(conversations: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """Adds ``formatted`` and ``loss`` to conversations with ``messages``.

    ``formatted`` puts each message between control strings, which cannot occur
    in its escaped text. ``loss`` lists the stretches (``start`` from 0 and
    ``length`` in characters of ``formatted``) on which a model is trained: the
    texts of ``trained_role`` without their markers.
    """
    def head(m: Column) -> Column:
        return F.concat(F.lit(START), F.replace(escape(m["role"]), F.lit("\n"), F.lit(NEW_LINE)), F.lit("\n"))

    parts = F.transform(
        "messages",
        lambda m: F.struct(head(m).alias("head"), escape(m["text"]).alias("body"), (m["role"] == trained_role).alias("trained")),
    )
    tail = END + "\n"
    first = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("loss"))

    def advance(so_far: Column, p: Column) -> Column:
        begin = so_far["at"] + F.length(p["head"])
        stretch = F.array(F.struct(begin.alias("start"), F.length(p["body"]).alias("length")))
        return F.struct(
            (begin + F.length(p["body"]) + len(tail)).alias("at"),
            F.when(p["trained"], F.concat(so_far["loss"], stretch)).otherwise(so_far["loss"]).alias("loss"),
        )

    return (
        conversations.withColumn("_parts", parts)
        .withColumn("formatted", F.array_join(F.transform("_parts", lambda p: F.concat(p["head"], p["body"], F.lit(tail))), ""))
        .withColumn("loss", F.aggregate("_parts", first, advance)["loss"])
        .drop("_parts")
    )


def read_back(formatted: Column) -> Column:
    """The messages (``role``, ``text``) of a rendered conversation."""
    pieces = F.filter(F.split(formatted, r"<\|im_start\|>"), lambda p: p != "")

    def message(piece: Column) -> Column:
        role = F.substring_index(piece, "\n", 1)
        rest = F.substr(piece, F.length(role) + 2)
        text = F.substr(rest, F.lit(1), F.length(rest) - len(END + "\n"))
        return F.struct(unescape(F.replace(role, F.lit(NEW_LINE), F.lit("\n"))).alias("role"), unescape(text).alias("text"))

    return F.transform(pieces, message)


def under_loss(formatted: Column, loss: Column) -> Column:
    """The unescaped texts under the loss mask, in order, as one string."""
    return F.array_join(F.transform(loss, lambda s: unescape(F.substr(formatted, s["start"] + 1, s["length"]))), "")
