"""Mixing sources to target weights with blocks of a fixed number of words.

Each source's documents, in doc_id order, form one stream of words that is cut into
blocks.  The mix is a list of slots, split over output shards: a multinomial draw says how
many slots of a shard each source gets, and slot t of a source holds the block to which a
pseudorandom permutation of the source's blocks maps t.  A second pass through a source
uses another permutation, so no block is taken twice before all are taken once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.llm.tables import documents, in_batches, one_row_each, running_totals, staged
from frostline.llm.words import MIX, PLAIN_WORDS

WEIGHTS = (5, 2, 1)  # of the sources in code point order, repeating
SHARE = 1.5  # words of the mix for each word of the documents
MOST_REPEATS = 2  # a source gives at most so many times its words
BLOCK_WORDS = 64
SHARD_SLOTS = 1 << 16
# Shards whose slots are drawn together: the driver draws for groups of shards, and a task for the shards of a group.
GROUP_SHARDS = 4096
# Tasks that write out the slots of the shards; beyond it a task has several shards, one after the other.
MOST_TASKS = 1 << 14
SEED = 20_240_917

WORD = r"[^\x20\x09-\x0D]+"


def shared_targets(sizes: list[int], weights: list[float], total: float, most: float = MOST_REPEATS) -> list[float]:
    """``total`` shared by weight; what a source can't take beyond ``most`` times its size goes to the others."""
    targets, active, left = [0.0] * len(sizes), {i for i, n in enumerate(sizes) if n}, total
    while active:
        unit = left / sum(weights[i] for i in active)
        full = {i for i in active if unit * weights[i] > most * sizes[i]}
        for i in full or active:
            targets[i] = most * sizes[i] if full else unit * weights[i]
        if not full:
            break
        left -= sum(targets[i] for i in full)
        active -= full
    return targets


def source_plan(sized: DataFrame, weights: tuple[float, ...], share: float, block_words: int) -> pd.DataFrame:
    """One row per source: source_no, source, source_size, target, n_blocks, n_slots."""
    sums = sized.groupBy("source").agg(F.sum("size").alias("source_size")).collect()
    sums = sorted(sums, key=lambda r: (r.source is None, r.source or ""))
    sizes = [r.source_size for r in sums]
    targets = shared_targets(sizes, [weights[i % len(weights)] for i in range(len(sums))], share * sum(sizes))
    plan = pd.DataFrame({"source_no": range(len(sums)), "source": [r.source for r in sums], "source_size": sizes,
                         "target": targets}).astype({"source_no": "int64", "source_size": "int64", "target": "float64"})
    plan["n_blocks"] = -(-plan["source_size"] // block_words)
    share_taken = plan["target"] / plan["source_size"].clip(lower=1)
    plan["n_slots"] = (share_taken * plan["n_blocks"]).round().astype("int64")
    return plan


def shard_counts(n_slots: np.ndarray, shard_slots: int, seed: int | list[int]) -> np.ndarray:
    """Slots of each source (columns) in each shard (rows): multinomial draws that add up to ``n_slots``.

    No shard has more than ``shard_slots`` slots.
    """
    rng, left = np.random.default_rng(seed), n_slots.astype(np.int64).copy()
    n_shards = int(max(1, -(-left.sum() // shard_slots)))
    counts = np.zeros((n_shards, len(left)), np.int64)
    for shard in range(n_shards):
        open_slots = left.sum() // (n_shards - shard)
        while open_slots:
            drawn = np.minimum(rng.multinomial(open_slots, left / left.sum()), left)
            counts[shard] += drawn
            left -= drawn
            open_slots -= drawn.sum()
    return counts


def permuted(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Where a pseudorandom permutation of range(size), chosen by ``key``, sends each index.

    A Feistel network permutes the next power of four; what falls outside goes through again.
    """
    half = np.ceil(np.log2(np.maximum(size, 2)) / 2).astype(np.uint64)
    low = (np.uint64(1) << half) - np.uint64(1)
    x, todo = index.astype(np.uint64), np.arange(len(index))
    while len(todo):
        left, right = x[todo] >> half[todo], x[todo] & low[todo]
        for step in range(4):
            mixed = (right ^ (key[todo] + np.uint64(step)) * MIX) * MIX
            mixed = (mixed ^ (mixed >> np.uint64(31))) * MIX
            left, right = right, left ^ ((mixed >> np.uint64(33)) & low[todo])
        x[todo] = (left << half[todo]) | right
        todo = todo[x[todo] >= size[todo].astype(np.uint64)]
    return x.astype(np.int64)


def mix_slots(spark: SparkSession, plan: pd.DataFrame, seed: int = SEED) -> DataFrame:
    """shard, position, source_no, block_no of every slot of the mix; the sources of a shard are shuffled.

    Shards grow in number with the mix and not in size.
    """
    counts = shard_counts(plan["n_slots"].to_numpy(), SHARD_SLOTS * GROUP_SHARDS, seed)
    group, at = np.nonzero(counts)
    groups = pd.DataFrame({"shard_group": group, "source_no": plan["source_no"].to_numpy()[at],
                           "n_blocks": plan["n_blocks"].to_numpy()[at],
                           "first": (np.cumsum(counts, axis=0) - counts)[group, at], "n": counts[group, at]})

    def shards(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("source_no")
        number = int(rows["shard_group"].iloc[0])
        counts = shard_counts(rows["n"].to_numpy(), SHARD_SLOTS, [seed, number])
        shard, at = np.nonzero(counts)
        return pd.DataFrame({
            "shard": number * GROUP_SHARDS + shard, "source_no": rows["source_no"].to_numpy()[at],
            "n_blocks": rows["n_blocks"].to_numpy()[at],
            "first": rows["first"].to_numpy()[at] + (np.cumsum(counts, axis=0) - counts)[shard, at],
            "n": counts[shard, at], "before": (np.cumsum(counts, axis=1) - counts)[shard, at],
            "shard_size": counts.sum(axis=1)[shard]})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shard, source_no, n_blocks, slot, in_shard, shard_size = (c.to_numpy() for c in batch.columns)
            turn = slot // n_blocks
            key = (source_no * 1_000_003 + turn + seed).astype(np.uint64)
            position = permuted(in_shard, shard_size, (shard + seed).astype(np.uint64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(position), batch.column(1), pa.array(permuted(slot % n_blocks, n_blocks, key))],
                ["shard", "position", "source_no", "block_no"])

    n_tasks = min(MOST_TASKS, max(1, -(-int(plan["n_slots"].sum()) // SHARD_SLOTS)))
    kinds = "shard long, source_no long, n_blocks long, first long, n long, before long, shard_size long"
    runs = spark.createDataFrame(groups.astype("int64"), "shard_group long, source_no long, n_blocks long, first long, n long")
    slots = runs.groupBy("shard_group").applyInPandas(shards, kinds).repartition(n_tasks, "shard").select(
        "*", F.explode(F.expr("sequence(first, first + n - 1)")).alias("slot")).select(
        "shard", "source_no", "n_blocks", "slot", (F.col("slot") - F.col("first") + F.col("before")).alias("in_shard"), "shard_size")
    return slots.transform(in_batches, run, "shard long, position long, source_no long, block_no long")


def blocks_and_slots(docs: DataFrame, weights: tuple[float, ...], share: float, block_words: int,
                     seed: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The documents as in ``mix_documents``, their parts in blocks (doc_id, source_no, block_no, first, n), and the slots."""
    spark = docs.sparkSession
    n_words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sized = staged(docs.select("doc_id", "source", n_words.alias("size")), "sizes")
    plan = source_plan(sized, weights, share, block_words)
    sources = spark.createDataFrame(plan.astype({"source": object}).where(plan.notna(), None).values.tolist() or [],
                                    "source_no long, source string, source_size long, target double, n_blocks long, "
                                    "n_slots long")
    numbered = sized.join(sources.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name")))
    numbered = numbered.select("doc_id", "source_no", "size", "source_size", "target")
    placed = running_totals(numbered, ["source_no"], "doc_id", "size", "start").where("size > 0")
    block = F.explode(F.sequence(F.floor(F.col("start") / block_words),
                                 F.floor((F.col("start") + F.col("size") - 1) / block_words)))
    first = F.greatest(F.col("block_no") * block_words - F.col("start"), F.lit(0))
    last = F.least((F.col("block_no") + 1) * block_words - F.col("start"), F.col("size"))
    parts = placed.withColumn("block_no", block).select("doc_id", "source_no", "block_no", first.alias("first"),
                                                        (last - first).alias("n"))
    return numbered, parts, mix_slots(spark, plan, seed)


def mix_documents(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
                  block_words: int = BLOCK_WORDS, seed: int = SEED) -> tuple[DataFrame, DataFrame]:
    """The mix of ``docs`` (doc_id, source, text) as two tables.

    * documents: doc_id, source_no, size (words; null text: 0), source_size, target;
    * pieces: doc_id, block_no, first, n, times - the document's words from ``first`` on that
      lie in a block, and how many times the mix takes that block (only blocks that it takes).

    Null is a source of its own and comes last.  Equal input gives an equal mix.  Each doc_id has one row
    in ``docs`` (see ``one_row_each``).
    """
    numbered, parts, slots = blocks_and_slots(docs, weights, share, block_words, seed)
    taken = slots.groupBy("source_no", "block_no").agg(F.count("*").alias("times"))
    # both sides grow with the documents, so neither is broadcast
    return numbered, parts.join(taken.hint("merge"), ["source_no", "block_no"]).select("doc_id", "block_no", "first", "n", "times")


def mixed_shards(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
                 block_words: int = BLOCK_WORDS, seed: int = SEED) -> tuple[DataFrame, DataFrame]:
    """The documents as in ``mix_documents``, and the mix itself, written to a new folder of the work folder.

    The mix has a row for each slot: shard, position (from 0 in each shard), text (the block's words with their
    white space, a line break between documents) and parts (doc_id, n: the words that come from each document).
    """
    numbered, parts, slots = blocks_and_slots(docs, weights, share, block_words, seed)
    use = F.struct("first", "n", "shard", "position")
    uses = (parts.join(slots.hint("merge"), ["source_no", "block_no"])
            .groupBy("doc_id").agg(F.sort_array(F.collect_list(use)).alias("uses")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            uses, texts = batch.column("uses"), []
            first, n, shard, position = uses.flatten().flatten()
            of_row = np.repeat(np.arange(len(batch)), pc.list_value_length(uses).to_numpy())
            row = -1
            for i, a, k in zip(of_row.tolist(), first.to_pylist(), n.to_pylist()):
                if i != row:
                    row, text = i, batch.column("text")[i].as_py().encode()
                    starts, ends = word_bounds(text)
                texts.append(cut_runs(text, starts, ends, [(a, k)]))
            yield pa.RecordBatch.from_arrays([shard, position, batch.column("doc_id").take(pa.array(of_row)), n,
                                              pa.array(texts, pa.binary()).cast(pa.string())],
                                             ["shard", "position", "doc_id", "n", "text"])

    cut = docs.select("doc_id", "text").join(uses, "doc_id").transform(
        in_batches, run, f"shard long, position long, doc_id {docs.schema['doc_id'].dataType.simpleString()}, n long, text string")
    # only blocks that may have words of several documents are shuffled to be joined
    whole = cut.where(F.col("n") == block_words).select("shard", "position", "text", F.array(F.struct("doc_id", "n")).alias("parts"))
    split = (cut.where(F.col("n") < block_words).groupBy("shard", "position")
             .agg(F.sort_array(F.collect_list(F.struct("doc_id", "n", "text"))).alias("cut"))
             .select("shard", "position", F.array_join("cut.text", "\n").alias("text"),
                     F.transform("cut", lambda c: F.struct(c["doc_id"], c["n"])).alias("parts")))
    return numbered, staged(whole.unionByName(split), "mix", compression="zstd")


def source_mix_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the mix; every document with its words, its source's words and target, and its words in the mix."""
    rows, mix = mixed_shards(one_row_each(documents(spark, folder).select("doc_id", "source", "text")))
    taken = mix.select(F.inline("parts")).groupBy("doc_id").agg(F.sum("n").alias("taken"))
    return rows.join(taken, "doc_id", "left").select("doc_id", "size", "source_size", "target",
                                                     F.coalesce("taken", F.lit(0)).alias("taken"), "source_no")


def word_bounds(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of a UTF-8 text start and end, in bytes."""
    space = PLAIN_WORDS[np.frombuffer(text, np.uint8)] == 32
    edges = np.flatnonzero(np.diff(space, prepend=True, append=True))
    return edges[::2], edges[1::2]


def cut_runs(text: bytes, starts: np.ndarray, ends: np.ndarray, parts: list[tuple[int, int]]) -> bytes:
    """The words of ``parts`` (first word, number of words; in order) with the white space of the text.

    Parts that follow each other directly are one run, as in the text.  A line break stands where words
    are left out; the next run keeps its indent if it starts a line.  A run at an end of the text keeps what is there.
    """
    runs: list[list[int]] = []
    for first, n in parts:
        if runs and runs[-1][1] == first:
            runs[-1][1] += n
        else:
            runs.append([first, first + n])
    return b"\n".join(text[text.rfind(b"\n", ends[a - 1], starts[a]) + 1 or starts[a] if a else 0:
                           ends[b - 1] if b < len(ends) else len(text)] for a, b in runs)


def mixed_texts(docs: DataFrame) -> DataFrame:
    """The documents that the mix uses, each with the words that it takes, repeats included, as its text.

    Line breaks, indents and blank lines stay as they are; a line break stands for words that the mix leaves
    out, and between repeats.  All other columns of ``docs`` stay; n_chars, if there is one, follows the new text.
    Rows that repeat a doc_id count once.
    """
    docs = one_row_each(docs)
    _, pieces = mix_documents(docs)
    parts = pieces.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("first", "n", "times"))).alias("parts"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = dict(zip(names, batch.column("row").flatten()))
            texts = []
            for text, taken in zip(columns["text"].cast(pa.large_binary()).to_pylist(), batch.column("parts").to_pylist()):
                starts, ends = word_bounds(text)
                # all blocks that the mix takes, then those that it takes a second time, and so on
                turns = range(max(p["times"] for p in taken))
                texts.append(b"\n".join(cut_runs(text, starts, ends, [(p["first"], p["n"]) for p in taken if p["times"] > k])
                                        for k in turns))
            columns["text"] = pa.array(texts, pa.binary()).cast(pa.string())
            if "n_chars" in columns:
                columns["n_chars"] = pc.utf8_length(columns["text"]).cast(columns["n_chars"].type)
            yield pa.RecordBatch.from_arrays([*columns.values()], names)

    # the input's columns travel as one, so that their names can't clash with those used here
    names = docs.columns
    rows = docs.select(F.struct("*").alias("row")).join(parts, F.col("row.doc_id") == F.col("doc_id"))
    return rows.select("row", "parts").transform(in_batches, run, docs.schema)
