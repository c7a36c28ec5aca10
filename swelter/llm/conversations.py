"""Chat text from logged conversations, without the snapshots of unfinished ones.

A chat log often stores a conversation again after every turn. Each snapshot is
then the beginning of a longer one. Rolling hashes of the turns so far identify
such beginnings without comparing texts, and only maximal conversations remain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from swelter.llm.tables import read_table


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id`` and ``turns`` (a count) of the conversations that no other one contains from its start.

    Of equal conversations the one with the smallest id stays. Repeated turns
    count once; turns of equal number follow each other by role and text, nulls
    first. A null id is a conversation of its own.
    """
    # A turn's hash holds its place, so the order of turns matters although the hashes are just xor-ed.
    once = turns.select("conv_id", "turn", "role", "text").distinct()
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    # Hash functions skip nulls, so a null gets a value that no text has.
    said = [F.coalesce(c, F.lit("\x00")) for c in ("role", "text")]
    placed = once.select(
        "conv_id", F.row_number().over(in_order).alias("place"), F.xxhash64(*said).alias("said"), F.crc32(F.concat_ws("\x01", *said).cast("binary")).alias("check")
    )
    so_far = Window.partitionBy("conv_id").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    hashed = placed.select(
        "conv_id", "place", F.max("place").over(Window.partitionBy("conv_id")).alias("turns"),
        F.bit_xor(F.xxhash64("place", "said")).over(so_far).alias("prefix"),
        F.bit_xor(F.xxhash64("said", "check", "place")).over(so_far).alias("second"),
    )
    whole = hashed.where("place = turns").groupBy("turns", "prefix", "second").agg(F.min("conv_id").alias("conv_id"))
    begun = hashed.where("place < turns").select(F.col("place").alias("turns"), "prefix", "second").distinct()
    return whole.join(begun, ["turns", "prefix", "second"], "left_anti").select("conv_id", "turns")


def render_conversations(turns: DataFrame) -> DataFrame:
    """One row per maximal conversation: ``conv_id``, ``turns`` and ``text`` with role markers.

    A turn reads ``<|role|>``, its text and ``<|end|>`` on lines of their own.
    Null roles and texts are empty; an empty table gives an empty result.
    """
    kept = maximal_conversations(turns).select(F.col("conv_id").alias("kept_id"), "turns")
    once = turns.select("conv_id", "turn", "role", "text").distinct()
    wanted = once.join(kept, F.col("conv_id").eqNullSafe(F.col("kept_id")))
    said = F.concat(F.lit("<|"), F.coalesce("role", F.lit("")), F.lit("|>\n"), F.coalesce("text", F.lit("")), F.lit("\n<|end|>\n"))
    ordered = F.array_sort(F.collect_list(F.struct(F.col("turn").isNotNull().alias("numbered"), "turn", "role", "text", said.alias("said"))))
    by_conversation = wanted.groupBy("conv_id", "turns").agg(ordered.alias("said"))
    return by_conversation.select("conv_id", "turns", F.array_join("said.said", "").alias("text"))


def format_corpus(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every maximal conversation of the log as chat text."""
    return render_conversations(read_table(spark, source_dir, "conversations"))
