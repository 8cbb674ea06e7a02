"""Two tokenizers' cuts of the same texts, aligned, and how often their tokens end together.

Texts are cut where a token of each tokenizer ends at the same byte; the two tokens that end there
are a link.  Links are counted outside memory: each slice of texts leaves its pair-document records
sorted by the second tokenizer's id, then the first's, in one run for each group of ids.  Runs are stored
with zstd and merged over a heap, which counts every pair.  With all counts of an id side by side its most
frequent partner is known, and a second reading of the runs takes counts back to the documents.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from frostline.llm.encoding import WordEncoder, copied, flags, tokenizer_path
from frostline.llm.tables import documents, in_batches, staged
from frostline.llm.words import text_slices

# Ids of the second tokenizer are dealt into so many groups, each with runs of its own.
RADIXES = 16
# Runs of a group that one task merges.
MERGED_RUNS = 512
COUNTED_PAIRS = 100_000  # that leave a merge at once

TEXTS = "doc_no long, doc_id long, n_a long, n_b long, n_links long, groups string"
RUNS = "radix int, slice_no long, pairs binary, sizes binary, doc_nos binary, of_doc binary, times binary"


@lru_cache(maxsize=1)
def aligner(path_a: str, path_b: str) -> Aligner:
    return Aligner(path_a, path_b)


class Aligner:
    """Aligns words, each with one space before it, for a byte-level BPE (a) and one of pieces with byte fallback (b)."""

    def __init__(self, path_a: str, path_b: str):
        from sentencepiece import SentencePieceProcessor

        self.a, self.b = WordEncoder(path_a), SentencePieceProcessor(model_file=path_b)
        self.a.tokenizer.encode_special_tokens = True  # a control token's name in a text is ordinary text
        # the byte-level alphabet: printable bytes stand for themselves, the others for characters from 256 on
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in plain]
        byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
        size = self.a.tokenizer.get_vocab_size()
        self.bytes_a = [bytes(byte_of.get(c, 0) for c in self.a.tokenizer.id_to_token(i)) for i in range(size)]
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))]
        self.sizes_a, self.sizes_b = (np.array([*map(len, x)], np.int64) for x in (self.bytes_a, self.bytes_b))

    def align(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, pa.Array]:
        """For each word its ids of a and of b, or -1 if they don't spell it; the word, a and b of each link; the groups."""
        self.a._forget()
        places, n_a = self.a._add([" " + w for w in words])
        ids_a = self.a.ids[copied(places, n_a)]
        lists = self.b.encode(words, num_threads=1)
        n_b = np.array([*map(len, lists)], np.int64)
        ids_b = np.array([i for ids in lists for i in ids], np.int64)
        at, listed = np.concatenate([[0], np.cumsum(n_a)]).tolist(), ids_a.tolist()
        right = np.array([(want := (" " + w).encode("utf-8")) == b"".join([self.bytes_b[i] for i in ids])
                          and want == b"".join([self.bytes_a[i] for i in listed[at[k]:at[k + 1]]])
                          for k, (w, ids) in enumerate(zip(words, lists))], bool)

        # one ascending number for each token's word and last byte
        ends, of_word = [], []
        for ids, n, sizes in ((ids_a, n_a, self.sizes_a), (ids_b, n_b, self.sizes_b)):
            of_word.append(np.repeat(np.arange(len(words)), n))
            last = np.cumsum(sizes[ids])
            before = np.concatenate([[0], last])[np.cumsum(n) - n]
            ends.append(of_word[-1] << 32 | (last - np.repeat(before, n)))
        common, at_a, at_b = np.intersect1d(*ends, return_indices=True)
        # tokens in the order in which they are written: by group, the first tokenizer's before the second's
        group = np.concatenate([np.searchsorted(common, e) for e in ends])
        side = np.repeat([0, 1], [len(ids_a), len(ids_b)])
        closes = np.zeros(len(side), bool)
        closes[at_a], closes[len(ids_a) + at_b] = True, True
        order = np.lexsort([side, group, np.concatenate(of_word)])
        signs = pa.array([",", ",", "|", ";"]).take(pa.array((2 * closes + side)[order]))
        ids = pa.array(np.concatenate([ids_a, ids_b])[order].astype(np.int64)).cast(pa.string())
        written = pc.binary_join_element_wise(ids, signs, "").cast(pa.large_string())
        cuts = np.frombuffer(written.buffers()[1], np.int64)[np.concatenate([[0], np.cumsum(n_a + n_b)])]
        groups = pa.LargeStringArray.from_buffers(len(words), pa.py_buffer(cuts), written.buffers()[2])
        return (np.where(right, n_a, -1), np.where(right, n_b, -1), common >> 32, ids_a[at_a].astype(np.int64),
                ids_b[at_b], groups)


def cut_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """A code for each word of ``texts``, where each text's words start, and the words.

    Texts are cut at single spaces between other characters, where every token ends.  A text
    with other spaces is one word.
    """
    lists = pc.split_pattern(pc.fill_null(texts.cast(pa.large_string()), ""), " ")
    starts = lists.offsets.to_numpy().astype(np.int64)
    starts -= starts[0]
    coded = lists.flatten().dictionary_encode()
    codes, words = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), coded.dictionary
    open_start, open_end = (flags(pc.or_(pc.equal(words, ""), pc.not_equal(words, trim(words))))[codes]
                            for trim in (pc.utf8_ltrim_whitespace, pc.utf8_rtrim_whitespace))
    open_start[starts[:-1]] = False
    open_end[starts[1:] - 1] = False
    unsure = np.concatenate([[0], np.cumsum(open_start | open_end)])
    whole = np.flatnonzero(unsure[starts[1:]] > unsure[starts[:-1]])
    words = words.to_pylist()
    if len(whole):
        keep = np.ones(len(codes), bool)
        for a, b in zip(starts[whole].tolist(), starts[whole + 1].tolist()):
            keep[a + 1:b] = False
        codes[starts[whole]] = len(words) + np.arange(len(whole))
        words += texts.take(pa.array(whole)).to_pylist()
        codes, starts = codes[keep], np.concatenate([[0], np.cumsum(keep)])[starts]
    return codes, starts, words


def pair_runs(doc_nos: np.ndarray, of_doc: np.ndarray, pairs: np.ndarray, times: np.ndarray,
              slice_no: int) -> Iterator[dict]:
    """The records (pair, document, times) of a slice, sorted by pair, in a run for each radix of the pair's b."""
    order = np.lexsort([pairs, (pairs >> 32) % RADIXES])
    of_doc, pairs, times = of_doc[order], pairs[order], times[order]
    cuts = np.searchsorted((pairs >> 32) % RADIXES, np.arange(RADIXES + 1))
    for radix, (a, b) in enumerate(zip(cuts, cuts[1:])):
        if b > a:
            distinct, sizes = np.unique(pairs[a:b], return_counts=True)
            docs, at = np.unique(of_doc[a:b], return_inverse=True)
            yield {"radix": radix, "slice_no": slice_no, "pairs": distinct.astype("<i8").tobytes(),
                   "sizes": sizes.astype("<i8").tobytes(), "doc_nos": doc_nos[docs].astype("<i8").tobytes(),
                   "of_doc": at.astype("<i4").tobytes(), "times": times[a:b].astype("<i4").tobytes()}


def align_texts(docs: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """Aligned texts, and between them the runs of their links (rows with a ``radix``)."""
    schema = pa.schema([(c.split()[0], {"long": pa.int64(), "int": pa.int32(), "string": pa.string(),
                                        "binary": pa.binary()}[c.split()[1]]) for c in f"{TEXTS}, {RUNS}".split(", ")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 33
        for batch in text_slices(batches, max_bytes=4 << 20):
            codes, starts, words = cut_words(batch.column("text"))
            n_a, n_b, of_word, a, b, groups = aligner(path_a, path_b).align(words)
            sums = lambda values: np.diff(np.concatenate([[0], np.cumsum(values)])[starts])
            full = flags(pc.fill_null(pc.greater(pc.binary_length(batch.column("text")), 0), False))
            right = full & (sums(n_a[codes] < 0) == 0)
            n_links = np.bincount(of_word, minlength=len(words))
            written = groups.take(pa.array(codes))
            cuts = np.frombuffer(written.buffers()[1], np.int64)[starts]
            written = pa.LargeStringArray.from_buffers(len(batch), pa.py_buffer(cuts), written.buffers()[2])
            written = pc.if_else(pa.array(right), pc.utf8_rtrim(written, characters=";"), "").cast(pa.string())
            doc_nos = number + np.arange(len(batch))
            number += len(batch)
            columns = {"doc_no": pa.array(doc_nos), "doc_id": batch.column("doc_id"), "groups": written,
                       **{k: pa.array(sums(v[codes]) * right) for k, v in (("n_a", n_a), ("n_b", n_b), ("n_links", n_links))}}
            yield pa.RecordBatch.from_arrays(
                [columns.get(f.name, pa.nulls(len(batch), f.type)) for f in schema], schema=schema)

            of_doc = np.repeat(np.arange(len(batch)), np.diff(starts))
            used, times = np.unique((of_doc << 32 | codes)[right[of_doc]], return_counts=True)
            word = used & 0xFFFFFFFF
            link = copied((np.cumsum(n_links) - n_links)[word], n_links[word])
            rows = pair_runs(doc_nos, np.repeat(used >> 32, n_links[word]), (b << 32 | a)[link],
                             np.repeat(times, n_links[word]), int(doc_nos[0]))
            for row in rows:
                yield pa.RecordBatch.from_pylist([row], schema=schema)

    return docs.select(F.col("doc_id").cast("long"), "text").transform(in_batches, run, f"{TEXTS}, {RUNS}")


def merged_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """pair, n: the links of each pair in all runs of a radix and part, which arrive one after the other."""

    def counted(runs: list[Iterator[tuple[int, int]]]) -> Iterator[pa.RecordBatch]:
        pairs, totals = [], []
        for pair, same in groupby(heapq.merge(*runs), key=lambda r: r[0]):
            pairs.append(pair)
            totals.append(sum(n for _, n in same))
            if len(pairs) == COUNTED_PAIRS:
                yield pa.RecordBatch.from_pydict({"pair": pairs, "n": totals})
                pairs, totals = [], []
        yield pa.RecordBatch.from_pydict({"pair": pa.array(pairs, pa.int64()), "n": pa.array(totals, pa.int64())})

    group, runs = None, []
    for batch in batches:
        for i in range(len(batch)):
            row = batch.slice(i, 1).to_pylist()[0]
            if (row["radix"], row["part"]) != group:
                yield from counted(runs)
                group, runs = (row["radix"], row["part"]), []
            sizes = np.frombuffer(row["sizes"], "<i8")
            n = np.add.reduceat(np.frombuffer(row["times"], "<i4"), np.cumsum(sizes) - sizes, dtype=np.int64)
            runs.append(zip(np.frombuffer(row["pairs"], "<i8").tolist(), n.tolist()))
    yield from counted(runs)


def scored_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """doc_no, n_best, count_sum from each run; the counts of its pairs arrive before the runs of a radix and part."""
    group, counts, table = None, [], None
    for batch in batches:
        for key, rows in groupby(range(len(batch)), key=lambda i: (batch.column("radix")[i].as_py(), batch.column("part")[i].as_py())):
            rows = [*rows]
            part = batch.slice(rows[0], len(rows))
            if key != group:
                group, counts, table = key, [], None
            is_count = part.column("pairs").is_null()
            found = part.filter(is_count)
            if len(found):
                counts.append([found.column(c).to_numpy(zero_copy_only=False) for c in ("pair", "n", "is_best")])
            for row in part.filter(pc.invert(is_count)).to_pylist():
                if table is None:
                    table = [np.concatenate(c) for c in zip(*counts)]
                pairs, n, is_best = table
                at = np.repeat(np.searchsorted(pairs, np.frombuffer(row["pairs"], "<i8")), np.frombuffer(row["sizes"], "<i8"))
                doc_nos, times = np.frombuffer(row["doc_nos"], "<i8"), np.frombuffer(row["times"], "<i4").astype(np.int64)
                best, total = np.zeros((2, len(doc_nos)), np.int64)
                of_doc = np.frombuffer(row["of_doc"], "<i4")
                np.add.at(best, of_doc, times * is_best[at])
                np.add.at(total, of_doc, times * n[at])
                yield pa.RecordBatch.from_pydict({"doc_no": doc_nos, "n_best": best, "count_sum": total})


def token_alignment(docs: DataFrame, path_a: str, path_b: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Align the tokens of ``docs`` (doc_id, text) under a byte-level BPE file and a sentencepiece model.

    Returns three tables:

    * texts: doc_no (a number for each row), doc_id, n_a, n_b (tokens), n_links, and groups: the ids between two common
      ends, like ``1,2|3;4|5,6``;
    * links: a_id, b_id, n (how often they end together), is_best (no other a_id ends more often with the b_id);
    * scores: doc_no, n_best (links with ``is_best``), count_sum (the sum of their n).

    Both tokenizers read a space before the text.  Null and empty texts, and texts that either tokenizer doesn't spell
    byte for byte, have no tokens and no row in scores.  A repeated row is a document of its own.
    """
    both = staged(align_texts(docs, path_a, path_b), "alignment", "zstd")
    texts = both.where("radix is null").select(*[c.split()[0] for c in TEXTS.split(", ")])
    runs = both.where("radix is not null").select(*[c.split()[0] for c in RUNS.split(", ")])
    n_parts = -(-(runs.select("slice_no").distinct().count() or 1) // MERGED_RUNS)
    part = F.pmod(F.xxhash64("slice_no"), F.lit(n_parts)).alias("part")

    key = ["radix", "part"]
    partial = (runs.select("radix", part, "pairs", "sizes", "times").repartition(*key).sortWithinPartitions(*key)
               .transform(in_batches, merged_counts, "pair long, n long"))
    b_id = F.shiftright("pair", 32).alias("b_id")
    counts = partial.groupBy("pair").agg(F.sum("n").alias("n")).select("pair", b_id, "n")
    most = F.max("n").over(Window.partitionBy("b_id"))  # no more rows than the first vocabulary
    links = staged(counts.withColumn("is_best", F.col("n") == most), "links")

    needed = links.select((F.col("b_id") % RADIXES).cast("int").alias("radix"),
                          F.explode(F.sequence(*(F.lit(i).cast("long") for i in (0, n_parts - 1)))).alias("part"), "pair", "n", "is_best")
    records = needed.unionByName(runs.select("radix", part, "pairs", "sizes", "doc_nos", "of_doc", "times"), True)
    scores = (records.repartition(*key).sortWithinPartitions(*key, F.col("pair").asc_nulls_last())
              .transform(in_batches, scored_documents, "doc_no long, n_best long, count_sum long")
              .groupBy("doc_no").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")))
    links = links.select(F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF)).alias("a_id"), "b_id", "n", "is_best")
    return texts, links, scores


def alignment_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's tokens under two tokenizers, their common cuts, and how usual its links are."""
    texts, _, scores = token_alignment(documents(spark, folder), tokenizer_path(), tokenizer_path("piece_bpe_32k.model"))
    groups = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    rows = texts.select("doc_no", "doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links",
                        groups.alias("groups_sha256"))
    zero = lambda name: F.coalesce(name, F.lit(0)).alias(name)
    return rows.join(scores, "doc_no", "left").select("doc_id", "n_a", "n_b", "n_groups", "n_links", zero("n_best"),
                                                      zero("count_sum"), "groups_sha256")
