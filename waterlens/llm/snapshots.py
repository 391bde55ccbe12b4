"""Chat formatting: collapse logged snapshots of growing conversations, then render what is left.

A chat log often stores a conversation again after each turn. A running hash over the turns tells which logged
conversations are a beginning of a longer one; only the longest are rendered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Turns are handled in blocks of this many turn numbers, so that a very long conversation is never one group.
TURN_BLOCK = 256


def turn_prefixes(turns: DataFrame) -> DataFrame:
    """A hash of each conversation's beginning up to every turn: conv_id, position, length, hash_a, hash_b.

    Positions count the distinct turn numbers from 1. Messages that share a turn number form one turn together,
    and repeated rows count once. Nulls are values of their own.
    """
    parts = [F.col("role").isNull(), F.col("text").isNull(), "role", "text"]
    said = turns.select("conv_id", "turn", *(F.xxhash64(F.lit(k), *parts).alias(f"hash_{k}") for k in (1, 2))).distinct()
    steps = said.groupBy("conv_id", "turn").agg(F.bit_xor("hash_1").alias("hash_1"), F.bit_xor("hash_2").alias("hash_2"))
    steps = steps.withColumn("block", F.floor(F.col("turn") / TURN_BLOCK))

    inside = Window.partitionBy("conv_id", "block").orderBy("turn")
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = steps.groupBy("conv_id", "block").count()
    blocks = blocks.select("conv_id", "block", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"),
                           F.sum("count").over(Window.partitionBy("conv_id")).alias("length"))
    same_block = F.col("s.conv_id").eqNullSafe(F.col("b.conv_id")) & F.col("s.block").eqNullSafe(F.col("b.block"))
    steps = steps.alias("s").join(blocks.alias("b"), same_block).select(
        "s.*", "length", (F.col("before") + F.row_number().over(
            Window.partitionBy("s.conv_id", "s.block").orderBy("s.turn"))).alias("position"))
    steps = steps.select("conv_id", "block", "turn", "length", "position",
                         *(F.xxhash64("position", f"hash_{k}").alias(f"hash_{k}") for k in (1, 2)))

    xor = steps.groupBy("conv_id", "block").agg(F.bit_xor("hash_1").alias("all_1"), F.bit_xor("hash_2").alias("all_2"))
    xor = xor.select("conv_id", "block", *(F.coalesce(F.bit_xor(f"all_{k}").over(earlier), F.lit(0)).alias(f"before_{k}")
                                           for k in (1, 2)))
    running = inside.rowsBetween(Window.unboundedPreceding, 0)
    steps = steps.select("*", *(F.bit_xor(f"hash_{k}").over(running).alias(f"running_{k}") for k in (1, 2)))
    return steps.alias("s").join(xor.alias("b"), same_block).select(
        "s.conv_id", "position", "length", F.col("running_1").bitwiseXOR(F.col("before_1")).alias("hash_a"),
        F.col("running_2").bitwiseXOR(F.col("before_2")).alias("hash_b"))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """Conversations that no other one continues: conv_id and copies.

    Of equal conversations the smallest conv_id stays; copies counts them all.
    """
    prefixes = turn_prefixes(turns)
    state = ["position", "hash_a", "hash_b"]
    ends = prefixes.where("position = length").groupBy(*state).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("copies"))
    return ends.join(prefixes.where("position < length").select(*state).distinct(), state, "left_anti").select("conv_id", "copies")


def format_chats(turns: DataFrame) -> DataFrame:
    """Render every maximal conversation of ``turns`` (conv_id, turn, role, text) as training text.

    Returns conv_id, part, n_messages, text and copies. A message is ``<|role|>``, a line feed, its text and
    ``<|end|>``; a null role is 'unknown' and a null text is empty. Conversations of up to 256 turn numbers have one
    part; longer ones continue in the next, and joining the parts in order gives the whole. Messages are in turn
    order (a null turn first), those of one turn by role and text; repeated rows count once.
    """
    turns = turns.select("conv_id", F.col("turn").cast("long"), "role", "text")
    message = F.concat(F.lit("<|"), F.coalesce("m.role", F.lit("unknown")), F.lit("|>\n"), F.coalesce("m.text", F.lit("")), F.lit("<|end|>\n"))
    kept = maximal_conversations(turns)
    messages = turns.distinct().alias("t").join(kept.alias("k"), F.col("t.conv_id").eqNullSafe(F.col("k.conv_id")))
    messages = messages.select("t.conv_id", "copies", F.coalesce(F.floor(F.col("turn") / TURN_BLOCK), F.lit(0)).alias("part"),
                               F.struct("turn", "role", "text").alias("m"))
    messages = messages.select("conv_id", "copies", "part", F.struct("m.turn", "m.role", "m.text", message.alias("line")).alias("m"))
    return messages.groupBy("conv_id", "part", "copies").agg(
        F.count("*").alias("n_messages"),
        F.array_join(F.transform(F.array_sort(F.collect_list("m")), lambda m: m["line"]), "").alias("text")).select(
        "conv_id", "part", "n_messages", "text", "copies")
