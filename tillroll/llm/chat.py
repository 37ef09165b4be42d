"""Logged conversations as training texts, without the snapshots that longer logs contain.

Chat services log a conversation after every turn, so a log holds many prefixes of its longest
version. Each turn is hashed with its place, and the running sums of these hashes identify
prefixes. A conversation whose sum is a proper prefix of another one is left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_BLOCK = 256


def _turns(conversations: DataFrame) -> DataFrame:
    rows = conversations.where("conv_id is not null").select(
        "conv_id", F.coalesce("turn", F.lit(-1)).cast("long").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.distinct()


def _sums(*columns: str):
    return [F.sum(c).cast("decimal(38,0)").alias(c) for c in columns]


def maximal_conversations(conversations: DataFrame) -> DataFrame:
    """Conversations that no longer one starts with: ``conv_id`` and ``n_copies``.

    Of equal conversations the smallest id stays, and ``n_copies`` counts them all. See
    ``format_chats`` for nulls and repeated rows.
    """
    hashed = _turns(conversations).select(
        "conv_id", "turn", F.floor(F.col("turn") / _BLOCK).alias("block"),
        F.xxhash64("turn", "role", "text").cast("decimal(20,0)").alias("a"),
        F.xxhash64("text", "role", "turn", F.lit(1)).cast("decimal(20,0)").alias("b"))
    # Sums within blocks of turns, then over block totals, so no task needs a whole long log.
    blocks = hashed.groupBy("conv_id", "block").agg(*_sums("a", "b"))
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = blocks.select("conv_id", "block", F.sum("a").over(earlier).alias("a0"),
                           F.sum("b").over(earlier).alias("b0"))
    inside = (Window.partitionBy("conv_id", "block").orderBy("turn")
              .rangeBetween(Window.unboundedPreceding, -1))
    running = hashed.select("conv_id", "block", F.sum("a").over(inside).alias("a1"),
                            F.sum("b").over(inside).alias("b1"))
    prefixes = (running.join(before, ["conv_id", "block"]).where("a0 is not null or a1 is not null")
                .selectExpr("cast(coalesce(a0, 0) + coalesce(a1, 0) as decimal(38,0)) as a",
                            "cast(coalesce(b0, 0) + coalesce(b1, 0) as decimal(38,0)) as b")
                .distinct())
    whole = (blocks.groupBy("conv_id").agg(*_sums("a", "b"))
             .groupBy("a", "b").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies")))
    return whole.join(prefixes, ["a", "b"], "left_anti").select("conv_id", "n_copies")


def format_chats(conversations: DataFrame, turn_start: str = "<|im_start|>",
                 turn_end: str = "<|im_end|>\n", turns_per_row: int = 4096) -> DataFrame:
    """Maximal conversations rendered as text: conv_id, part, n_turns, n_copies, text.

    ``conversations`` has conv_id, turn, role and text; other columns are not read. Each turn
    reads ``turn_start``, role, line break, text, ``turn_end``. Turn numbers give the order and
    must count alike in all logs of a conversation. A conversation is one row, part 0, unless its
    turn numbers reach ``turns_per_row``. A missing role or text reads as empty, and a missing
    turn number comes first. Rows without conv_id are left out; a repeated row counts once. Rows
    that share a turn number are ordered by role and text.
    """
    kept = maximal_conversations(conversations)
    turn = F.struct("turn", "role", "text")
    part = F.greatest(F.floor(F.col("turn") / turns_per_row), F.lit(0)).cast("int").alias("part")
    shown = F.transform("turns", lambda t: F.concat(
        F.lit(turn_start), t.role, F.lit("\n"), t.text, F.lit(turn_end)))
    return (_turns(conversations).join(kept, "conv_id").groupBy("conv_id", part, "n_copies")
            .agg(F.array_sort(F.collect_list(turn)).alias("turns"))
            .select("conv_id", "part", F.size("turns").alias("n_turns"), "n_copies",
                    F.array_join(shown, "").alias("text")))
