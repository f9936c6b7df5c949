"""Training examples from conversations: one for each reply, with all turns before it as context."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Strings that mark turns, and what stands for them inside texts. "&" comes first when escaping, last when reading.
ESCAPES = [("&", "&amp;"), ("<|", "&lt;|"), ("|>", "|&gt;")]


def escape(text: Column) -> Column:
    for mark, instead in ESCAPES:
        text = F.replace(text, F.lit(mark), F.lit(instead))
    return text


def unescape(text: Column) -> Column:
    for mark, instead in reversed(ESCAPES):
        text = F.replace(text, F.lit(instead), F.lit(mark))
    return text


def reply_examples(conversations: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One example per reply of ``trained_role``: ``(conv_id, example, text, loss_start, loss_end)``.

    A turn is written as ``<|role|>``, a newline, the escaped text and a
    newline. ``text`` holds all turns up to the reply, which alone is trained:
    characters ``loss_start`` up to ``loss_end``, counted from 0. Turns after
    the last reply, or a conversation without one, give a last example of all
    turns with a null span, so that no turn is lost.

    Rows are ordered by turn, null first, then by role and text; repeated rows
    are turns of their own. A null role or text counts as empty. Rows with a
    null ``conv_id`` form one conversation.
    """
    empty = F.lit("")
    turns = (conversations.select("conv_id", F.struct("turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text")).alias("t"))
             .groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns")))
    written = turns.select("conv_id", "turns", F.transform("turns", lambda t: F.concat(
        F.lit("<|"), escape(t["role"]), F.lit("|>\n"), escape(t["text"]), F.lit("\n"))).alias("written"))
    last = F.size("turns") - 1
    one = written.select("conv_id", "turns", "written", F.posexplode("turns").alias("example", "t")).where(
        (F.col("t.role") == trained_role) | (F.col("example") == last))
    text = F.array_join(F.slice("written", 1, F.col("example") + 1), "")
    trained = F.col("t.role") == trained_role
    end = F.length("text") - 1
    return one.select("conv_id", "example", "t", text.alias("text")).select(
        "conv_id", "example", "text", F.when(trained, end - F.length(escape(F.col("t.text")))).alias("loss_start"),
        F.when(trained, end).alias("loss_end"))


def read_turns(text: Column) -> Column:
    """The ``(role, text)`` turns of an example's text."""
    parts = F.filter(F.split(text, "<\\|"), lambda p, i: i > 0)
    return F.transform(parts, lambda p: F.struct(
        unescape(F.substring_index(p, "|>", 1)).alias("role"),
        unescape(F.regexp_extract(p, "(?s)\\|>\n(.*)\n$", 1)).alias("text")))


def example_digests(examples: DataFrame) -> DataFrame:
    """Per conversation, read back from its examples: the turns and the trained text, as counts and digests."""
    span = F.col("loss_end") - F.col("loss_start")
    read = examples.select("conv_id", "example", "text", F.when(span.isNotNull(), F.struct(
        "example", unescape(F.substring("text", F.col("loss_start") + 1, span)).alias("text"))).alias("loss"))
    whole = read.groupBy("conv_id").agg(F.max_by("text", "example").alias("text"), F.array_join(
        F.transform(F.sort_array(F.collect_list("loss")), lambda x: x["text"]), "").alias("loss"))
    return whole.withColumn("turns", read_turns(F.col("text"))).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"))
