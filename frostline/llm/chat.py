"""Logged conversations as chat training texts, without the snapshots that longer logs repeat."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from frostline.llm.tables import staged

TURN = "<|im_start|>{role}\n{text}<|im_end|>\n"
# Marks like those around a turn get a space inside where a role or text has them, so that no text can end its turn.
MARK = r"<\|(?=[A-Za-z0-9_]+\|>)"


def prefix_hashes(turns: DataFrame) -> DataFrame:
    """conv_id, n_turns, hash_a, hash_b: a hash of the first n turns of each conversation, for every n.

    A turn's hash covers its place, role and text; the hash of a prefix joins those of its
    turns, so each follows from the one before.  Rows that repeat a turn of a conversation
    count once; null is a value of its own.
    """
    rows = turns.select("conv_id", "turn", "role", "text").distinct()
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    numbered = rows.withColumn("n_turns", F.row_number().over(in_order).cast("long"))
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    turn_hash = lambda seed: F.xxhash64(F.lit(seed), "n_turns", F.col("role").isNull(), "role", F.col("text").isNull(),
                                        "text")
    return numbered.select("conv_id", "n_turns", F.bit_xor(turn_hash(1)).over(so_far).alias("hash_a"),
                           F.bit_xor(turn_hash(2)).over(so_far).alias("hash_b"))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """conv_id, n_turns, n_copies of the conversations that no other one repeats and goes on with.

    Of equal conversations the smallest conv_id stays; ``n_copies`` counts them.
    """
    prefixes = staged(prefix_hashes(turns), "prefixes")
    ends = prefixes.groupBy("conv_id").agg(F.max_by(F.struct("n_turns", "hash_a", "hash_b"), "n_turns").alias("end"))
    ends = staged(ends.select("conv_id", "end.*").groupBy("n_turns", "hash_a", "hash_b")
                  .agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies")), "ends")
    longer = prefixes.join(ends.select("conv_id", F.col("n_turns").alias("last")), "conv_id").where("n_turns < last")
    key = ["n_turns", "hash_a", "hash_b"]
    return ends.join(longer.select(*key).distinct(), key, "left_anti").select("conv_id", "n_turns", "n_copies")


def chat_texts(turns: DataFrame) -> DataFrame:
    """conv_id, n_turns, n_copies, text: each maximal conversation as one text.

    ``turns`` has conv_id, turn, role, text.  Turns go by turn number, then role and text; a
    null role is written as unknown and a null text as empty.  A role is one line, and control marks
    inside roles and texts are taken apart (``<|im_end|>`` becomes ``< |im_end|>``).
    """
    kept = maximal_conversations(turns)
    before, between, after = TURN.replace("{role}", "{text}").split("{text}")
    plain = lambda value: F.regexp_replace(value, MARK, "< |")
    line = F.concat(F.lit(before), F.regexp_replace(plain(F.coalesce("role", F.lit("unknown"))), r"[\r\n]+", " "),
                    F.lit(between), plain(F.coalesce("text", F.lit(""))), F.lit(after))
    rows = turns.select("conv_id", "turn", "role", "text").distinct().join(kept, "conv_id")
    parts = F.sort_array(F.collect_list(F.struct("turn", "role", "text", line.alias("line"))))
    return (rows.groupBy("conv_id").agg(F.first("n_turns").alias("n_turns"), F.first("n_copies").alias("n_copies"),
                                        parts.alias("parts"))
            .select("conv_id", "n_turns", "n_copies", F.array_join("parts.line", "").alias("text")))


def chat_format_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every maximal conversation as a chat text."""
    return chat_texts(spark.read.parquet(f"{folder.rstrip('/')}/conversations.parquet"))
