"""The prefix trie of logged conversations, from sorted turn sequences.

Conversations that begin with the same turns lie side by side once their sequences are sorted.
The number of turns that each shares with the one before it is enough to find all members
of a prefix: a sparse table of range minima over these numbers lets every prefix search the
left and the right end of its members by itself.  A node's figures are then differences of running sums.

Sorted sequences are cut into blocks that are worked on apart.  A prefix that reaches over a
block's edge gives a part of its node in each block; parts are sums and minima, and are added up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from frostline.llm.tables import in_batches, staged

# A turn's mark: so many hexadecimal digits of a hash of its role and text.
MARK = 32
# Turns of sequences that are handled at once.
BLOCK_TURNS = 1 << 18
# Characters of joined conversation ids that travel as one row.
PIECE_CHARS = 1 << 20

FIGURES = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
NODES = ("node string, parent string, parent_conv_id long, conv_id long, depth long, "
         + ", ".join(f"{f} long" for f in FIGURES) + ", ends_sha256 string")


def turn_sequences(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """conv_id, marks (those of all turns, joined), chars (the length of each turn's text)."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    mark = F.substring(F.sha2(F.concat(F.length(role).cast("string"), F.lit(" "), role, text), 256), 1, MARK)
    rows = turns.select("conv_id", F.struct("turn", mark.alias("mark"), F.length(text).alias("chars")).alias("part"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    parts = F.sort_array(F.collect_list("part"))
    return (rows.where("conv_id is not null").groupBy("conv_id").agg(parts.alias("parts"))
            .select("conv_id", F.array_join("parts.mark", "").alias("marks"), F.col("parts.chars").alias("chars")))


def joined_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by marks and conv_id, each run of equal marks as rows of joined ids."""
    marks, ids, room = None, [], 0

    def piece() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"marks": [marks], "conv_id": [ids[0]], "n": [len(ids)],
                                           "ids": [",".join(map(str, ids))]})

    for batch in batches:
        for mark, conv_id in zip(batch.column("marks").to_pylist(), batch.column("conv_id").to_pylist()):
            if ids and (mark != marks or room <= 0):
                yield piece()
                ids = []
            if not ids:
                marks, room = mark, PIECE_CHARS
            ids.append(conv_id)
            room -= 20
    if ids:
        yield piece()


def digested_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of pieces sorted by marks and conv_id, the smallest id, the number and the SHA-256 of all ids of equal marks."""
    marks, first, n, digest = None, None, 0, None

    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"marks": [marks], "conv_id": [first], "n": [n],
                                           "ends_sha256": [digest.hexdigest()]})

    for batch in batches:
        for piece in batch.to_pylist():
            if digest and piece["marks"] == marks:
                digest.update(b",")
            else:
                if digest:
                    yield row()
                marks, first, n, digest = piece["marks"], piece["conv_id"], 0, hashlib.sha256()
            digest.update(piece["ids"].encode())
            n += piece["n"]
    if digest:
        yield row()


def distinct_sequences(sequences: DataFrame) -> DataFrame:
    """marks, chars, conv_id (smallest), n (conversations), ends_sha256 (of their ids) for each distinct sequence.

    A digest has to read the ids in order.  Ranges of ids are joined into long pieces first, so the one task
    that digests the ids of a very frequent sequence reads few rows and keeps none.
    """
    order = ["marks", "conv_id"]
    pieces = (sequences.select(*order).repartitionByRange(*order).sortWithinPartitions(*order)
              .transform(in_batches, joined_ids, "marks string, conv_id long, n long, ids string"))
    classes = (pieces.repartition("marks").sortWithinPartitions(*order)
               .transform(in_batches, digested_ids, "marks string, conv_id long, n long, ends_sha256 string"))
    return classes.join(sequences.select("conv_id", "chars"), "conv_id")


class RangeMinimum:
    """A sparse table: level k holds the minimum of the 2**k values from each position on."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while 1 << len(self.levels) <= len(values):
            last, half = self.levels[-1], 1 << (len(self.levels) - 1)
            self.levels.append(np.minimum(last[:-half], last[half:]))

    def least(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """The minimum of the values from ``first`` to ``last``, both included."""
        level = np.frexp(last - first + 1)[1] - 1
        out = np.empty(len(first), self.levels[0].dtype)
        for k, values in enumerate(self.levels):
            at = np.flatnonzero(level == k)
            out[at] = np.minimum(values[first[at]], values[last[at] + 1 - (1 << k)])
        return out

    def right_end(self, at: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """The last position that only values of ``bound`` or more separate from ``at``."""
        at = at.copy()
        for k in range(len(self.levels) - 1, -1, -1):
            values = self.levels[k]
            inside = np.flatnonzero(at + 1 < len(values))
            at[inside[values[at[inside] + 1] >= bound[inside]]] += 1 << k
        return at

    def left_end(self, at: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """The first position from which only values of ``bound`` or more lead to ``at``."""
        at = at.copy()
        for k in range(len(self.levels) - 1, -1, -1):
            inside = np.flatnonzero(at + 1 >= 1 << k)
            at[inside[self.levels[k][at[inside] + 1 - (1 << k)] >= bound[inside]]] -= 1 << k
        return at


def shared_turns(marks: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """How many first turns each sequence but the first has in common with the one before it."""
    sizes = np.diff(starts)
    shared = np.minimum(sizes[1:], sizes[:-1])
    row = np.repeat(np.arange(len(shared)), shared)
    turn = np.arange(len(row)) - np.repeat(np.cumsum(shared) - shared, shared)
    other = marks[starts[row] + turn] != marks[starts[row + 1] + turn]
    np.minimum.at(shared, row[other], turn[other])
    return shared


def prefix_marks(marks: np.ndarray) -> np.ndarray:
    """A hash for each prefix of a sequence, the empty one first."""
    out = [hashlib.sha256().digest()]
    for mark in marks:
        out.append(hashlib.sha256(out[-1] + mark).digest())
    return np.array([d.hex()[:MARK] for d in out], object)


def block_nodes(rows: pa.Table, before: str | None, after: str | None) -> pa.RecordBatch:
    """The nodes, or parts of nodes, of a block of sorted distinct sequences between ``before`` and ``after``."""
    n = len(rows)
    column = lambda name: rows.column(name).to_numpy()
    around = [before or "", *rows.column("marks").to_pylist(), after or ""]
    marks = np.frombuffer("".join(around).encode(), f"S{MARK}")
    bounds = np.cumsum([0, *map(len, around)]) // MARK
    shared = shared_turns(marks, bounds)
    # turns shared with the sequence before, or -1 without one; in a block the first sequence has none before it
    real = np.concatenate([[-1 if before is None else shared[0]], shared[1:-1]])
    following = np.concatenate([shared[1:-1], [-1 if after is None else shared[-1]]])
    local = np.concatenate([[-1], shared[1:-1]])
    starts, sizes = bounds[1:-1], np.diff(bounds)[1:-1]

    chars = np.concatenate([[0], np.cumsum(pc.list_flatten(rows.column("chars")).to_numpy(), dtype=np.int64)])
    starts_here = starts - starts[0]
    up_to = lambda row, depth: chars[starts_here[row] + np.maximum(depth, 0)] - chars[starts_here[row]]
    sums = lambda values: np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    every, copies = np.arange(n), column("n")
    all_chars = up_to(every, sizes)
    n_convs, member_chars = sums(copies), sums(copies * all_chars)
    node_chars, leaves = sums(all_chars - up_to(every, real)), sums(following < sizes)

    # the prefixes of each sequence from the one on that it shares with the sequence before it
    n_prefixes = sizes - np.maximum(local, 0) + 1
    row = np.repeat(every, n_prefixes)
    depth = np.arange(len(row)) - np.repeat(np.cumsum(n_prefixes) - n_prefixes - np.maximum(local, 0), n_prefixes)
    table = RangeMinimum(local)
    left, right = table.left_end(row, depth), table.right_end(row, depth)
    conv_id = RangeMinimum(column("conv_id")).least(left, right)

    open_left, open_right = (left == 0) & (real[0] >= depth), (right == n - 1) & (following[-1] >= depth)
    cut = open_left | open_right
    name = np.full(len(row), None, object)
    for edge, of_edge in ((0, cut & (left == 0)), (n - 1, cut & (left > 0))):
        if of_edge.any():
            deepest = int(depth[of_edge].max())
            name[of_edge] = prefix_marks(marks[starts[edge]:starts[edge] + deepest])[depth[of_edge]]

    by_shared = np.sort(local * n + every)
    branches = lambda last: np.searchsorted(by_shared, depth * n + last, "right")
    members = n_convs[right + 1] - n_convs[left]
    figures = {
        "n_convs": members,
        "n_children": branches(right) - branches(left) + ((sizes[left] > depth) & (real[left] <= depth)),
        "n_leaves": leaves[right + 1] - leaves[left],
        "saved_tokens": (member_chars[right + 1] - member_chars[left] - members * up_to(left, depth - 1)
                         - (node_chars[right + 1] - node_chars[left + 1])
                         - (all_chars[left] - up_to(left, np.maximum(depth - 1, real[left])))),
    }
    ends = np.where(sizes[left] == depth, rows.column("ends_sha256").to_numpy()[left], None)

    new = np.flatnonzero(left == row)  # a prefix that an earlier sequence has is no new node, but the parent of one
    parent = np.maximum(new - 1, 0)
    has_parent = depth[new] > 0
    above = pa.array(conv_id[parent], mask=~has_parent | cut[parent])
    return pa.RecordBatch.from_pydict(
        {"node": pa.array(name[new], pa.string()), "parent": pa.array(np.where(has_parent, name[parent], None), pa.string()),
         "parent_conv_id": above, "conv_id": conv_id[new], "depth": depth[new],
         **{f: values[new] for f, values in figures.items()}, "ends_sha256": pa.array(ends[new], pa.string())})


def trie_parts(sequences: DataFrame, block_turns: int) -> DataFrame:
    """Nodes of all blocks; those with a ``node`` name reach over a block's edge."""
    ranged = staged(sequences.repartitionByRange("marks").withColumn("range_no", F.spark_partition_id()), "sequences")
    edges = ranged.groupBy("range_no").agg(F.min("marks").alias("low"), F.max("marks").alias("high"))
    in_order = Window.orderBy("range_no")  # a row for each range
    edges = staged(edges.select("range_no", "low", "high", F.lag("high").over(in_order).alias("before"),
                                F.lead("low").over(in_order).alias("after")), "edges")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, n_turns, before, range_no = [], 0, None, None

        def block(after: str | None) -> pa.RecordBatch:
            return block_nodes(pa.Table.from_batches(rows), before, after)

        for batch in batches:
            for part in (batch.slice(i, 1) for i in range(len(batch))) if n_turns + len(batch) > block_turns else [batch]:
                first = part.column("marks")[0].as_py()
                if rows and n_turns >= block_turns:
                    yield block(first)
                    before, rows, n_turns = rows[-1].column("marks")[-1].as_py(), [], 0
                elif not rows:
                    before = part.column("before")[0].as_py()
                rows.append(part)
                n_turns += len(part) + len(part.column("chars").flatten())
        if rows:
            yield block(rows[-1].column("after")[-1].as_py())

    n_ranges = max(edges.count(), 1)
    rows = ranged.join(edges, "range_no").select(
        "range_no", "marks", "chars", "conv_id", "n", "ends_sha256",
        F.when(F.col("marks") == F.col("low"), F.col("before")).alias("before"),
        F.when(F.col("marks") == F.col("high"), F.col("after")).alias("after"))
    return rows.repartitionById(n_ranges, F.col("range_no")).sortWithinPartitions("marks").transform(in_batches, run, NODES)


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None,
                      block_turns: int = BLOCK_TURNS) -> DataFrame:
    """A row for each distinct sequence of first turns of ``turns`` (conv_id, turn, role, text), the empty one too.

    * conv_id: the smallest conversation that begins with the sequence; n_convs: how many do;
    * depth: its turns; parent_conv_id: the conv_id of the sequence without the last turn (null for the root);
    * n_children, n_leaves: sequences of one turn more, and sequences from here on that nothing continues;
    * saved_tokens: the characters that needn't be read again from here on if each shared turn is read once;
    * ends_sha256: SHA-256 of the ids, ascending and joined by commas, of the conversations that end here.

    Turns go by number, null first, and then by a hash of role and text; null is an empty role or text.
    A repeated row is a turn of its own, and rows without conv_id are left out.  ``conversations``
    (conv_id) adds conversations that have no turns.  No conversations give no rows.
    """
    sequences = staged(turn_sequences(turns, conversations), "turns")
    nodes = staged(trie_parts(distinct_sequences(sequences), block_turns), "nodes")
    whole, parts = nodes.where("node is null"), nodes.where("node is not null")
    joined = staged(parts.groupBy("node").agg(
        F.max("parent").alias("parent"), F.max("parent_conv_id").alias("parent_conv_id"), F.min("conv_id").alias("conv_id"),
        F.max("depth").alias("depth"), *[F.sum(f).alias(f) for f in FIGURES], F.max("ends_sha256").alias("ends_sha256")),
        "edge-nodes")
    above = joined.select(F.col("node").alias("parent"), F.col("conv_id").alias("of_parent"))
    return whole.unionByName(joined).join(above, "parent", "left").select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "of_parent").alias("parent_conv_id"), *FIGURES,
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
