"""Documents packed into token sequences of one length, each next to documents on the same subject.

Full windows of a long document are sequences by themselves.  What is left of each document goes
to a shard of documents that share their most telling token.  A shard has an inverted index with BM25
weights: a seed document asks it for unused neighbours, which fill the seed's window from the best
one down.  The document that the window cuts is the seed of the next one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.llm.encoding import copied, spaceless_encoder, tokenizer_path
from frostline.llm.tables import documents, in_batches, staged
from frostline.llm.token_files import summed_counts
from frostline.llm.words import text_slices

WINDOW = 4096
# Ids of the documents that share an index.
SHARD_IDS = 1 << 20
# A seed is looked up by so many of its tokens, those with the highest weights.
QUERY_TOKENS = 24
# BM25: how fast repeats of a token stop counting, and how much long documents are marked down.
K1, B = 1.2, 0.75

PIECES = "doc_id long, start long, doc_tokens long, ids binary"


def cut_windows(docs: DataFrame, tokenizer: str, end_id: int, window: int) -> DataFrame:
    """Each text's ids in pieces of ``window`` and a rest, with rows of ``counts``: in how many documents each id is."""
    names = ["doc_id", "start", "doc_tokens", "ids", "counts"]
    kinds = [pa.int64()] * 3 + [pa.binary()] * 2

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, max_bytes=4 << 20):
            ids, _, starts = spaceless_encoder(tokenizer).encode(batch.column("text"))
            ids = np.insert(ids, starts[1:], end_id).astype("<u4")
            ends = starts + np.arange(len(starts))
            sizes = np.diff(ends)
            n_pieces = -(-sizes // window)
            of_doc = np.repeat(np.arange(len(batch)), n_pieces)
            begins = (np.arange(len(of_doc)) - np.repeat(np.cumsum(n_pieces) - n_pieces, n_pieces)) * window
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(of_doc)), pa.array(begins), pa.array(sizes[of_doc]),
                 id_lists(ids, ends[of_doc] + begins), pa.nulls(len(of_doc), pa.binary())], names)
            found = np.unique(np.repeat(np.arange(len(batch)), sizes) << 32 | ids) & 0xFFFFFFFF
            row = [None, None, None, None, np.bincount(found).astype("<i8").tobytes()]
            yield pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds)], names)

    return docs.select(F.col("doc_id").cast("long"), "text").transform(in_batches, run, PIECES + ", counts binary")


def id_lists(ids: np.ndarray, starts: np.ndarray) -> pa.Array:
    """``ids`` cut at ``starts``, as binary values of four bytes an id."""
    ends = np.append(starts, len(ids)) * 4
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(ends), pa.py_buffer(ids)]
                                            ).cast(pa.binary())


class Index:
    """An inverted index of some documents (their ids, and where each starts), weighted with BM25."""

    def __init__(self, ids: np.ndarray, starts: np.ndarray, rarity: np.ndarray, mean_size: float):
        sizes = np.diff(starts)
        self.n = len(sizes)
        keys, times = np.unique(np.repeat(np.arange(self.n), sizes) << 32 | ids, return_counts=True)
        self.docs, self.tokens = keys >> 32, keys & 0xFFFFFFFF
        length = K1 * (1 - B + B * sizes / mean_size)
        self.weights = rarity[self.tokens] * times * (K1 + 1) / (times + length[self.docs])
        self.begins = np.searchsorted(self.docs, np.arange(self.n + 1))

    def invert(self) -> None:
        order = np.argsort(self.tokens, kind="stable")
        self.listed, self.listed_weights = self.docs[order], self.weights[order]
        self.lists = np.concatenate([[0], np.cumsum(np.bincount(self.tokens))])

    def telling(self) -> np.ndarray:
        """The token of the highest weight in each document."""
        best = np.maximum.reduceat(self.weights, self.begins[:-1]) if self.n else np.empty(0)
        at = np.flatnonzero(self.weights == best[self.docs])
        return self.tokens[at[np.unique(self.docs[at], return_index=True)[1]]]

    def neighbours(self, seed: int, unused: np.ndarray) -> np.ndarray:
        """The unused documents that share a query token with the seed, best first."""
        part = slice(self.begins[seed], self.begins[seed + 1])
        tokens = self.tokens[part][np.argsort(-self.weights[part], kind="stable")[:QUERY_TOKENS]]
        at = copied(self.lists[tokens], self.lists[tokens + 1] - self.lists[tokens])
        scores = np.bincount(self.listed[at], self.listed_weights[at], self.n) * unused
        found = np.flatnonzero(scores)
        return found[np.argsort(-scores[found], kind="stable")]


def packing_order(index: Index, sizes: np.ndarray, window: int) -> list[int]:
    """The documents, the first one first, so that each seed is followed by the neighbours that fill its window."""
    index.invert()
    unused, order, next_unused, room = np.ones(index.n, bool), [], 0, window
    seed = 0
    while len(order) < index.n:
        if unused[seed]:  # it starts a window or goes on with one that its neighbours left open
            unused[seed] = False
            order.append(seed)
            room -= sizes[seed]
        if room > 0:
            near = index.neighbours(seed, unused)
            near = near[:int(np.searchsorted(np.cumsum(sizes[near]), room)) + 1]
            unused[near] = False
            order += near.tolist()
            room -= int(sizes[near].sum())
        if room < 0:  # the last document is cut and leads the next window
            seed, room = order[-1], room % window
            continue
        room = room or window
        while next_unused < index.n and not unused[next_unused]:
            next_unused += 1
        seed = next_unused
    return order


def sequence_bounds(total: int, window: int, last: bool) -> np.ndarray:
    """Where sequences start in ``total`` ids, and their end.

    The last ids that fill no window are left over, or at the end of the job cut at powers of two, which need no padding.
    """
    bounds = [*range(0, total + 1, window)]
    rest = total - bounds[-1]
    while last and rest:
        bounds.append(bounds[-1] + (1 << (rest.bit_length() - 1)))
        rest = total - bounds[-1]
    return np.array(bounds)


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 2, window: int = WINDOW,
                   shard_ids: int = SHARD_IDS) -> DataFrame:
    """doc_id, start, doc_tokens, ids, sequence_id, offset: the pieces of ``docs`` (doc_id, text) in their sequences.

    A document is the ids of its text (null: empty) and ``end_id``; each id is in one piece.  ``ids`` are little-endian
    numbers of four bytes, ``start`` counts the document's ids before them, and ``offset`` the sequence's.  A
    sequence holds ``window`` ids, or a smaller power of two at the end of a task.  A repeated row is a
    document of its own.  The index has the document frequencies of all whole documents.
    """
    cut = staged(cut_windows(docs, tokenizer, end_id, window), "windows")
    counts = summed_counts(cut).toPandas()  # no more rows than the vocabulary
    pieces = cut.where("counts is null").drop("counts")
    is_full = F.octet_length("ids") == 4 * window
    rests = pieces.where(~is_full)
    n_docs, n_rests, rest_bytes = pieces.agg(F.count_if(F.col("start") == 0), F.count_if(~is_full),
                                             F.sum(F.when(~is_full, F.octet_length("ids")))).first()
    mean_size = (rest_bytes or 4) / 4 / max(n_rests, 1)
    n_with = np.zeros(int(counts["token"].max()) + 1 if len(counts) else 1)
    n_with[counts["token"].to_numpy()] = counts["n"].to_numpy()
    rarity = np.log1p((n_docs - n_with + 0.5) / (n_with + 0.5))

    def arrays(batch: pa.RecordBatch | pa.Table) -> tuple[np.ndarray, np.ndarray]:
        lists = batch.column("ids").to_pylist()
        return np.frombuffer(b"".join(lists), "<u4"), np.cumsum([0, *map(len, lists)]) // 4

    def find_subjects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = np.where(n_with > 1, rarity, 0)  # a token of one document leads to no other
        for batch in batches:
            subject = Index(*arrays(batch), shared, mean_size).telling()
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(subject)], [*batch.schema.names, "subject"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n_ids, sequence_id = [], 0, TaskContext.get().partitionId() << 32

        def shard(last: bool) -> pa.RecordBatch:
            """Sequences of the rows held; what fills none stays behind."""
            nonlocal held, n_ids, sequence_id
            rows = pa.Table.from_batches(held)
            ids, starts = arrays(rows)
            sizes = np.diff(starts)
            order = np.array(packing_order(Index(ids, starts, rarity, mean_size), sizes, window))
            rows, ids, sizes = rows.take(pa.array(order)), ids[copied(starts[order], sizes[order])], sizes[order]
            ends, bounds = np.cumsum(sizes), sequence_bounds(len(ids), window, last)
            cuts = np.union1d(np.append(0, ends), bounds)
            begins, of_doc = cuts[:-1], np.searchsorted(ends, cuts[:-1], "right")
            number = np.searchsorted(bounds, begins, "right") - 1
            doc_id, start, doc_tokens = (rows.column(c).combine_chunks().take(pa.array(of_doc))
                                         for c in ("doc_id", "start", "doc_tokens"))
            start = pa.array(start.to_numpy() + begins - (ends - sizes)[of_doc])
            out = pa.RecordBatch.from_arrays(
                [doc_id, start, doc_tokens, id_lists(ids, begins), pa.array(sequence_id + number),
                 pa.array(begins - bounds[number])], ["doc_id", "start", "doc_tokens", "ids", "sequence_id", "offset"])
            done = int(np.searchsorted(begins, bounds[-1]))
            held, n_ids = [out.slice(done).select(["doc_id", "start", "doc_tokens", "ids"])], len(ids) - int(bounds[-1])
            sequence_id += len(bounds) - 1
            return out.slice(0, done)

        for batch in batches:
            held.append(batch.select(["doc_id", "start", "doc_tokens", "ids"]))
            n_ids += batch.column("ids").nbytes // 4
            if n_ids >= shard_ids:
                yield shard(last=False)
        if held:
            yield shard(last=True)

    order = ["subject", "doc_id", "start"]
    packed = (rests.transform(in_batches, find_subjects, PIECES + ", subject long").repartitionByRange(*order)
              .sortWithinPartitions(*order).transform(in_batches, pack, PIECES + ", sequence_id long, offset long"))
    full = pieces.where(is_full).select("*", (-1 - F.monotonically_increasing_id()).alias("sequence_id"),
                                        F.lit(0).cast("long").alias("offset"))
    return packed.unionByName(full)


def packing_job(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens: each piece's place, length and checksum."""
    pieces = pack_documents(documents(spark, folder), tokenizer_path("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
