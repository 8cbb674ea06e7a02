"""Benchmark passages in documents: a set join on each window's rarest word, verified word by word.

An item is cut into windows of 13 words.  A document that holds a window has all its
words, so the necessary prefix of the window, in order of rarity, is its rarest word.  Where
that word occurs the window must start a known number of words earlier and fit the
document; then all its words are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.llm.tables import documents, in_batches, one_row_each
from frostline.llm.words import LETTER_WORDS, split_words, text_slices

WINDOW_WORDS = 13
# Benchmark text that is sent to all tasks at once; a larger benchmark is joined in several blocks.
BLOCK_BYTES = 8 << 20
# Candidates that are compared at once inside a task.
CHUNK = 1 << 20

HITS = "doc_id long, n_words long, hits array<struct<first:bigint,end:bigint>>, items array<string>"


class Windows:
    """The distinct windows of some benchmark items as rows of word numbers, padded with -1."""

    def __init__(self, items: list[tuple[str, str]], size: int):
        codes, starts, self.words = split_words(pa.array([t for _, t in items], pa.string()), LETTER_WORDS)
        found: dict[tuple[int, ...], set[str]] = {}
        for (item, _), a, b in zip(items, starts[:-1].tolist(), starts[1:].tolist()):
            for i in range(a, max(b - size, a) + 1 if b > a else a):
                found.setdefault(tuple(codes[i:min(i + size, b)].tolist()), set()).add(item)
        self.items = [sorted(x) for x in found.values()]
        self.lengths = np.array([len(w) for w in found], np.int64)
        self.codes = np.full((len(found), size), -1, np.int64)
        for row, w in zip(self.codes, found):
            row[:len(w)] = w

    def order(self, counts: np.ndarray) -> None:
        """Choose each window's rarest word by the ``counts`` of documents that have it."""
        rarity = np.where(self.codes >= 0, counts[self.codes], np.iinfo(np.int64).max)
        self.place = rarity.argmin(axis=1) if len(self.codes) else np.empty(0, np.int64)
        rare = self.codes[np.arange(len(self.codes)), self.place]
        self.by_word = np.argsort(rare, kind="stable")  # windows in order of their rarest word
        self.n_by_word = np.bincount(rare, minlength=len(self.words))
        self.first_by_word = np.cumsum(self.n_by_word) - self.n_by_word

    def numbered(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The words of ``texts`` by the numbers they have in the benchmark (others -1), and where texts start."""
        codes, starts, distinct = split_words(texts, LETTER_WORDS)
        known = pc.fill_null(pc.index_in(distinct, value_set=self.words), -1).to_numpy(zero_copy_only=False)
        return known.astype(np.int64)[codes] if len(codes) else codes.astype(np.int64), starts

    def found(self, codes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where windows occur: the first word of each occurrence, and the window."""
        places = np.flatnonzero(np.append(self.n_by_word, 0)[codes])
        steps = np.cumsum(self.n_by_word[codes[places]])
        firsts, windows = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        cuts = np.searchsorted(steps, np.arange(0, steps[-1] if len(steps) else 0, CHUNK), "right").tolist()
        for a, b in zip(cuts, [*cuts[1:], len(places)]):
            at = places[a:b]
            n = self.n_by_word[codes[at]]
            nth = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            window = self.by_word[np.repeat(self.first_by_word[codes[at]], n) + nth]
            at = np.repeat(at, n)
            text = np.searchsorted(starts, at, "right") - 1
            first = at - self.place[window]
            fits = (first >= starts[text]) & (first + self.lengths[window] <= starts[text + 1])
            first, window = first[fits], window[fits]
            for k in range(self.codes.shape[1]):
                want = self.codes[window, k]
                same = (want < 0) | (codes[np.minimum(first + k, len(codes) - 1)] == want)
                first, window = first[same], window[same]
            firsts.append(first)
            windows.append(window)
        return np.concatenate(firsts), np.concatenate(windows)


def word_documents(docs: DataFrame, windows: Windows) -> np.ndarray:
    """In how many documents each benchmark word occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(windows.words), np.int64)
        for batch in text_slices(batches):
            codes, starts = windows.numbered(batch.column("text"))
            text = np.repeat(np.arange(len(batch)), np.diff(starts))[codes >= 0]
            total += np.bincount(np.unique(text * len(total) + codes[codes >= 0]) % max(len(total), 1),
                                 minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["word", "n"])

    rows = docs.select("text").transform(in_batches, count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(len(windows.words), np.int64)
    counts[rows["word"].to_numpy(np.int64)] = rows["n"]
    return counts


def block_hits(docs: DataFrame, items: list[tuple[str, str]], size: int) -> DataFrame:
    """The result of ``benchmark_hits`` for the items of one block."""
    windows = Windows(items, size)
    windows.order(word_documents(docs, windows))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            codes, starts = windows.numbered(batch.column("text"))
            first, window = windows.found(codes, starts)
            spans: list[list[dict]] = [[] for _ in range(len(batch))]
            found: list[set[str]] = [set() for _ in range(len(batch))]
            text = np.searchsorted(starts, first, "right") - 1
            for i, a, w in sorted(zip(text.tolist(), (first - starts[text]).tolist(), window.tolist())):
                b = a + int(windows.lengths[w])
                if spans[i] and a <= spans[i][-1]["end"]:
                    spans[i][-1]["end"] = max(b, spans[i][-1]["end"])
                else:
                    spans[i].append({"first": a, "end": b})
                found[i].update(windows.items[w])
            kind = pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(starts)), pa.array(spans, kind),
                 pa.array([sorted(x) for x in found], pa.list_(pa.string()))], ["doc_id", "n_words", "hits", "items"])

    return docs.select(F.col("doc_id").cast("long"), "text").transform(in_batches, run, HITS)


def benchmark_hits(docs: DataFrame, items: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """doc_id, n_words, hits, items for every document of ``docs`` (doc_id, text).

    ``items`` has item_id and text.  ``hits`` are the runs of words that lie inside an occurrence of
    a window of ``size`` words of an item (first, end; an item of fewer words is one window), ``items``
    the item_ids with an occurrence, as strings in order.  Null and empty texts have no words.  Each
    doc_id has one row in ``docs`` (see ``one_row_each``).
    """
    sized = items.select(F.col("item_id").cast("string"), F.coalesce("text", F.lit("")).alias("text"))
    blocks: list[list[tuple[str, str]]] = [[]]
    room = BLOCK_BYTES
    for row in sized.toLocalIterator():
        if room <= 0:
            blocks.append([])
            room = BLOCK_BYTES
        blocks[-1].append((row.item_id or "", row.text))
        room -= len(row.text.encode())
    results = [block_hits(docs, block, size) for block in blocks]
    if len(results) == 1:
        return results[0]
    together = results[0]
    for more in results[1:]:
        together = together.unionByName(more)
    spans = F.array_sort(F.flatten(F.collect_list("hits")))
    merged = F.aggregate(spans, F.lit(None).cast("array<struct<first:bigint,end:bigint>>"), _joined)
    return (together.groupBy("doc_id").agg(F.first("n_words").alias("n_words"), merged.alias("hits"),
                                           F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
            .withColumn("hits", F.coalesce("hits", F.expr("cast(array() as array<struct<first:bigint,end:bigint>>)"))))


def _joined(done, span):
    """``done`` with ``span`` added, or with its last span made longer if they touch."""
    last = F.element_at(done, -1)
    longer = F.struct(last["first"].alias("first"), F.greatest(last["end"], span["end"]).alias("end"))
    return (F.when(done.isNull(), F.array(span))
            .when(span["first"] <= last["end"],
                  F.concat(F.slice(done, F.lit(1), F.size(done) - 1), F.array(longer)))
            .otherwise(F.concat(done, F.array(span))))


def contaminated() -> Column:
    """At least a twentieth of a document's words are hit."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def with_hit_counts(found: DataFrame) -> DataFrame:
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["first"])
    return found.withColumn("n_hit", n_hit)


def contamination_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's words, those that benchmark passages cover, and the items they come from."""
    items = spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet")
    docs = one_row_each(documents(spark, folder).select("doc_id", "text"))
    found = with_hit_counts(benchmark_hits(docs, items))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        contaminated().alias("contaminated"))
