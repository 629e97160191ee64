"""Chat training examples by prefix-target expansion.

Every assistant turn becomes an example of its own: all turns before it are
context, and only its text is trainable. Turns after the last assistant turn
make one more example without a trainable part, so a conversation can be read
back whole from its examples.

A turn is written as ``<|turn|>role<|text|>text<|end|>``. Inside roles and
texts a backslash is doubled and ``<|`` becomes ``<\\|``, so no text can hold a
marker.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blockledger.llm.tables import sha256_hex

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("<\\|"), F.lit("<|")), F.lit("\\\\"), F.lit("\\"))


def chat_examples(turns: DataFrame) -> DataFrame:
    """conv_id, ``example`` (from 0), ``formatted``, and the loss mask: ``loss_start`` (from 1) and ``loss_length``.

    Turns are ordered by ``turn``, null first; ties by role and text. Null
    roles and texts count as empty, repeated rows as turns of their own, and
    rows with a null conv_id as one conversation. The mask is null in an
    example without a trainable reply.
    """
    conversations = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")))).alias("turns"))
    written = conversations.select(
        "conv_id", F.transform("turns", lambda t: F.struct(
            F.concat(F.lit(TURN), escape(t.role), F.lit(TEXT)).alias("head"), escape(t.text).alias("text"),
            (t.role == "assistant").alias("reply"))).alias("turns"))
    ends = F.filter(F.sequence(F.lit(1), F.size("turns")),
                    lambda i: F.get("turns", i - 1).reply | (i == F.size("turns")))
    last = F.get("turns", F.col("end") - 1)
    context = F.array_join(F.transform(F.slice("turns", 1, F.col("end") - 1),
                                       lambda t: F.concat(t.head, t.text, F.lit(END))), "")
    return (written.select("conv_id", "turns", F.posexplode(ends).alias("example", "end"))
            .select("conv_id", "example", last.alias("last"), F.concat(context, last.head).alias("before"))
            .select("conv_id", "example", F.concat("before", "last.text", F.lit(END)).alias("formatted"),
                    F.when(F.col("last.reply"), F.char_length("before") + 1).alias("loss_start"),
                    F.when(F.col("last.reply"), F.char_length("last.text")).alias("loss_length")))


def turns_of(formatted: Column) -> Column:
    """The turns read back from an example: role and text."""
    parts = F.split(formatted, r"<\|end\|>", -1)
    return F.transform(F.slice(parts, 1, F.size(parts) - 1), lambda part: F.struct(
        unescape(F.substring_index(F.substring(part, len(TURN) + 1, 1 << 30), TEXT, 1)).alias("role"),
        unescape(F.substring_index(part, TEXT, -1)).alias("text")))


def read_back(examples: DataFrame) -> DataFrame:
    """Per conversation, from its examples alone: turns and their digest, trainable characters and their digest."""
    loss = F.coalesce(unescape(F.substring(F.col("formatted"), F.col("loss_start"), F.col("loss_length"))), F.lit(""))
    whole = (examples.withColumn("loss", loss).groupBy("conv_id")
             .agg(F.max_by("formatted", "example").alias("formatted"),
                  F.sum(F.char_length("formatted")).alias("formatted_chars"),
                  F.array_sort(F.collect_list(F.struct("example", "loss"))).alias("losses"))
             .select("conv_id", "formatted_chars", turns_of(F.col("formatted")).alias("turns"),
                     F.array_join("losses.loss", "").alias("loss")))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return whole.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), sha256_hex(told).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"), sha256_hex(F.col("loss")).alias("loss_sha256"),
        "formatted_chars")
