"""Rendered chats without the snapshots that a longer logged conversation contains.

A service that logs a conversation after every turn stores each prefix of it as a
conversation of its own. Every turn gets a running fingerprint of all turns up to
it; a conversation whose last fingerprint occurs inside a longer one is a snapshot
and is dropped by an anti-join. Of equal conversations the smallest id stays. Only
fingerprints are compared; the texts of what remains are shuffled once, to be joined.

Turns are ordered by turn number, nulls first, then by role and a hash of the text.
Exact repeats of a row count once, null role and text as empty strings. A row with
a null conv_id belongs to no conversation and is left out. An empty table gives an
empty result. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newssignal.llm.tables import read_table
from newssignal.session import stored

TURN_START = "<|{role}|>\n"
TURN_END = "\n<|end|>\n"


def _turns(conversations: DataFrame) -> DataFrame:
    return conversations.where(F.col("conv_id").isNotNull()).select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    ).withColumn("mark", F.xxhash64("text"))


def conversation_prefixes(turns: DataFrame) -> DataFrame:
    """conv_id, position, ``last`` and two 64-bit fingerprints of the conversation up to each turn.

    A fingerprint is the XOR of hashes that include the position, so it depends on
    the order of the turns and grows turn by turn.
    """
    distinct = turns.groupBy("conv_id", "turn", "role", "mark").agg(F.min(F.xxhash64(F.lit(1), "text")).alias("mark2"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "mark")
    placed = distinct.select(
        "conv_id", "role", "mark", "mark2", F.row_number().over(order).alias("position"),
        F.lead("mark").over(order).isNull().alias("last"),
    )
    so_far = Window.partitionBy("conv_id").orderBy("position").rowsBetween(Window.unboundedPreceding, 0)
    return placed.select(
        "conv_id", "position", "last",
        F.bit_xor(F.xxhash64("position", "role", "mark")).over(so_far).alias("print"),
        F.bit_xor(F.xxhash64("mark2", "role", "position")).over(so_far).alias("print2"),
    )


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """conv_id, n_turns and ``n_logged``, the equal copies, of conversations that no longer one begins with."""
    prefixes = stored(conversation_prefixes(turns), "prefixes")
    key = ["position", "print", "print2"]
    whole = prefixes.where("last").groupBy(*key).agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_logged")
    )
    inner = prefixes.where(~F.col("last")).select(*key).distinct()
    return whole.join(inner, key, "left_anti").select(
        "conv_id", F.col("position").cast("long").alias("n_turns"), "n_logged"
    )


def render(turns: Column) -> Column:
    """One text from an ordered array of (role, text)."""
    opening, closing = TURN_START.split("{role}")
    return F.array_join(F.transform(turns, lambda t: F.concat(
        F.lit(opening), t["role"], F.lit(closing), t["text"], F.lit(TURN_END)
    )), "")


def collapse_snapshots(conversations: DataFrame) -> DataFrame:
    """conv_id, n_turns, n_logged and the rendered ``text`` of every maximal conversation."""
    turns = _turns(conversations)
    kept = maximal_conversations(turns)
    # an exact repeat of a row vanishes in the set
    texts = turns.join(kept, "conv_id").groupBy("conv_id", "n_turns", "n_logged").agg(
        F.sort_array(F.collect_set(F.struct("turn", "role", "mark", "text"))).alias("turns")
    )
    return texts.select("conv_id", "n_turns", "n_logged", render(F.col("turns")).alias("text"))


def run_chat_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Render every logged conversation that isn't a snapshot of a longer one."""
    return collapse_snapshots(read_table(spark, tables_dir, "conversations"))
