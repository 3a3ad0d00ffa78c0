"""Chat turns as one training text per conversation, with Spark expressions only.

A block of turns by one role reads ``<|start|>role<|text|>first<|next|>second<|end|>``.
Inside texts and roles a backslash is doubled and ``<|`` becomes ``<\\|``, so the markers
never occur there and every turn can be read back.

Turns are sorted by number; turns of equal number by role and text, and a missing number
comes first. A null text or role counts as empty, repeated rows stay, and rows without a
conversation id form one conversation. No rows give no conversations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, TEXT, NEXT, END = "<|start|>", "<|text|>", "<|next|>", "<|end|>"


def escape(text: Column) -> Column:
    """Take all markers out of a text, reversibly."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_conversations(turns: DataFrame, learn: str = "assistant") -> DataFrame:
    """Return conv_id, formatted and pieces for every conversation.

    ``pieces`` are the parts of ``formatted`` in order, as (text, loss); training counts a
    loss only on pieces marked so: the texts of role ``learn``.
    """
    blank = F.lit("")
    sorted_turns = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        "turn", F.coalesce("role", blank).alias("role"), F.coalesce("text", blank).alias("text")))).alias("turns"))
    roles = F.transform("turns", lambda t: t["role"])
    beside = sorted_turns.select("conv_id", F.arrays_zip(
        F.col("turns"),
        F.concat(F.array(F.lit(None).cast("string")), F.slice(roles, F.lit(1), F.size("turns") - 1)).alias("before"),
        F.concat(F.slice(roles, F.lit(2), F.size("turns") - 1), F.array(F.lit(None).cast("string"))).alias("after"),
    ).alias("turns"))

    def piece(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def pieces(t: Column) -> Column:
        role = t["turns"]["role"]
        opening = F.when(t["before"] == role, F.lit(NEXT)).otherwise(F.concat(F.lit(START), escape(role), F.lit(TEXT)))
        closing = F.when(t["after"] == role, blank).otherwise(F.lit(END))
        return F.array(piece(opening, F.lit(False)), piece(escape(t["turns"]["text"]), role == learn), piece(closing, F.lit(False)))

    cut = beside.select("conv_id", F.flatten(F.transform("turns", pieces)).alias("pieces"))
    return cut.select("conv_id", F.array_join(F.transform("pieces", lambda p: p["text"]), "").alias("formatted"), "pieces")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as an array of (role, text)."""
    blocks = F.filter(F.split(formatted, r"<\|start\|>"), lambda b: b != "")

    def turns(block: Column) -> Column:
        parts = F.split(F.replace(block, F.lit(END), F.lit("")), r"<\|text\|>")
        return F.transform(F.split(parts[1], r"<\|next\|>"), lambda x: F.struct(unescape(parts[0]).alias("role"), unescape(x).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format every conversation, read it back, and return digests of what was read."""
    formatted = format_conversations(conversations)
    read = formatted.select(
        "conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
        F.array_join(F.transform(F.filter("pieces", lambda p: p["loss"]), lambda p: unescape(p["text"])), "").alias("learned"))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
