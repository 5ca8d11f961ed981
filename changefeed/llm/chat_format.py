"""Chat transcripts from conversation logs, without cumulative snapshots.

A chat service often logs a conversation again after every turn, so most
logged conversations are the beginning of a longer one. Each turn gets a hash
of everything up to it; a conversation whose last hash is an inner hash of
another one is left out, and of equal conversations the one with the smallest
id stays. The others are rendered in a chat template.

Only column functions, windows and joins are used. Running hashes are built
per block of turns and carried over, so one very long conversation is spread
over many tasks; its transcript comes in parts of ``PART_TURNS`` turns that
join into the whole.

Defined cases: a null role or text counts as empty; repeated rows count once;
turns with the same number are ordered by role and text, a null turn comes
first; rows without a conversation id belong to none and are left out.
Template marks inside a text are broken up with a space.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changefeed.operators.graph import write_table
from changefeed.operators.segmented import row_numbers

PART_TURNS = 512
_KEY = ["n_turns", "hash_a", "hash_b"]


def _turns(conversations: DataFrame) -> DataFrame:
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    return conversations.where(F.col("conv_id").isNotNull()).select(
        "conv_id", F.coalesce(F.col("turn").cast("long"), F.lit(-1)).alias("turn"), role.alias("role"), text.alias("text"))


def _part(turn: Column) -> Column:
    return F.floor(turn / F.lit(PART_TURNS)).cast("long")


def prefix_hashes(conversations: DataFrame) -> DataFrame:
    """For every turn of every conversation, the number of turns up to it and
    two hashes of their roles and texts in order."""
    turns = _turns(conversations).select(
        "conv_id", "turn", F.xxhash64("role", "text").alias("a"), F.xxhash64(F.lit(1), "text", "role").alias("b")).distinct()
    placed = row_numbers(turns.withColumn("part", _part(F.col("turn"))), ["conv_id"], ["turn", "a", "b"],
                         F.col("part"), "n_turns")
    placed = placed.select("conv_id", "part", "n_turns", F.xxhash64("n_turns", "a").alias("a"),
                           F.xxhash64("n_turns", "b").alias("b"))
    so_far = Window.partitionBy("conv_id", "part").orderBy("n_turns").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = placed.groupBy("conv_id", "part").agg(F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b")).select(
        "conv_id", "part", *[F.coalesce(F.bit_xor(c).over(before), F.lit(0)).alias(f"carry_{c}") for c in "ab"])
    running = placed.select("conv_id", "part", "n_turns", *[F.bit_xor(c).over(so_far).alias(c) for c in "ab"])
    return running.join(carried, ["conv_id", "part"]).select(
        "conv_id", "n_turns", *[F.col(c).bitwiseXOR(F.col(f"carry_{c}")).alias(f"hash_{c}") for c in "ab"])


def maximal_conversations(conversations: DataFrame) -> DataFrame:
    """The conversations that are no beginning of a longer one: ``conv_id``,
    ``n_turns`` and ``n_copies``, the number of equal conversations."""
    hashes = write_table(prefix_hashes(conversations), "prefix-hashes")
    lengths = write_table(hashes.groupBy("conv_id").agg(F.max("n_turns").alias("length")), "conversation-lengths")
    marked = hashes.join(lengths, "conv_id")
    inner = marked.where("n_turns < length").select(*_KEY).distinct()
    whole = marked.where("n_turns = length").groupBy(*_KEY).agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_copies"))
    return whole.join(inner, _KEY, "left_anti").select("conv_id", "n_turns", "n_copies")


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Transcripts of the maximal conversations, in parts of bounded length:
    ``conv_id``, ``part``, ``n_turns``, ``n_copies`` and ``transcript``."""
    kept = write_table(maximal_conversations(conversations), "maximal-conversations")

    def rendered(t: Column) -> Column:
        clean = [F.regexp_replace(t[c], r"<\|", "< |") for c in ("role", "text")]
        return F.concat(F.lit("<|im_start|>"), clean[0], F.lit("\n"), clean[1], F.lit("<|im_end|>\n"))

    turns = _turns(conversations).join(kept, "conv_id")
    parts = turns.groupBy("conv_id", _part(F.col("turn")).alias("part")).agg(
        F.first("n_turns").alias("n_turns"), F.first("n_copies").alias("n_copies"),
        F.sort_array(F.collect_set(F.struct("turn", "role", "text"))).alias("turns"))
    return parts.select("conv_id", "part", "n_turns", "n_copies",
                        F.array_join(F.transform("turns", rendered), "").alias("transcript"))
