"""Documents whose sets of word shingles are alike, found with R-trees over count vectors.

Shingles are hashed into groups and a document becomes the point of its group counts.  The
sum of the smaller counts of two points bounds the overlap of their sets, and the upper
corner of a tree node does so for all points in it, so most comparisons end there.  What is
left is verified on the sets.

Points of unrelated texts of one length lie close together when many groups are hashed
evenly, so one tree over all documents would hardly prune.  The documents are therefore
first dealt into shards that linked documents share: those that agree in a band of minimum
hashes, and everything connected in this way.  A shard has its own tree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.llm.tables import components, documents, in_batches, in_filter, key_filter, staged
from frostline.llm.words import MIX, shingle_sets, text_slices

SHINGLE_WORDS = 5
# Two documents at the threshold agree in none of the bands with a chance of (1 - 0.75**4)**40, or 3 in 10 million.
BANDS, BAND_HASHES = 40, 4
GROUPS = 64
LEAF_POINTS = 32
# A shard beyond these sizes is cut into blocks, and each pair of blocks is compared in a task of its own.
SHARD_SHINGLES, SHARD_DOCUMENTS = 2_000_000, 8_192
# Text that is cut into shingles at once, in bytes, and sets that are verified at once: what a task holds beside its sets.
SLICE_BYTES, VERIFIED_SETS = 2 << 20, 512

FACTORS = np.random.default_rng(7).integers(1 << 62, (1 << 64) - 1, BANDS * BAND_HASHES, np.uint64) | np.uint64(1)
FEATURES = "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"


def shingle_features(docs: DataFrame) -> DataFrame:
    """For each document its number of shingles, a 128-bit hash of their set, and a hash of each band."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, max_bytes=SLICE_BYTES):
            sets = shingle_sets(batch.column("text"), SHINGLE_WORDS)
            counts = np.array([len(s) for s in sets], np.int64)
            full = np.flatnonzero(counts)
            set_hashes, bands = np.zeros((2, len(sets)), np.uint64), np.zeros((len(sets), BANDS), np.uint64)
            if len(full):
                shingles, starts = np.concatenate(sets), (np.cumsum(counts) - counts)[full]
                for k in range(2):
                    mixed = shingles * FACTORS[k]
                    set_hashes[k, full] = np.add.reduceat((mixed ^ (mixed >> np.uint64(32))) * MIX, starts)
                for band in range(BANDS):
                    key = np.full(len(full), np.uint64(band))
                    for factor in FACTORS[band * BAND_HASHES:(band + 1) * BAND_HASHES]:
                        key = (key ^ np.minimum.reduceat(shingles * factor, starts)) * MIX
                        key ^= key >> np.uint64(29)
                    bands[full, band] = key
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(sets) + 1, dtype=np.int32) * BANDS),
                                             pa.array(bands.ravel().view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts), *(pa.array(h.view(np.int64)) for h in set_hashes), lists],
                ["doc_id", "n_shingles", "set_a", "set_b", "bands"])

    return docs.select(F.col("doc_id").cast("long"), "text").transform(in_batches, run, FEATURES)


class CountTree:
    """A packed R-tree of two levels over the group counts of shingle sets."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets], np.int64)
        top_bits = np.uint64(64 - (GROUPS - 1).bit_length())
        self.points = np.empty((len(sets), GROUPS), np.int32)
        for point, shingles in zip(self.points, sets):
            point[:] = np.bincount((shingles >> top_bits).astype(np.int64), minlength=GROUPS)
        self.leaves = self._packed(np.argsort(self.sizes, kind="stable"))
        self.corners = np.array([self.points[leaf].max(axis=0) for leaf in self.leaves])
        self.smallest = np.array([self.sizes[leaf].min() for leaf in self.leaves])

    def _packed(self, rows: np.ndarray) -> list[np.ndarray]:
        """Halve the points at the coordinate that varies most until they fit a leaf."""
        if len(rows) <= LEAF_POINTS:
            return [rows]
        widest = self.points[rows].var(axis=0).argmax()
        rows = rows[np.argsort(self.points[rows, widest], kind="stable")]
        return self._packed(rows[:len(rows) // 2]) + self._packed(rows[len(rows) // 2:])

    def near(self, i: int) -> np.ndarray:
        """The points whose overlap with point ``i`` may reach the threshold."""
        # 100 * overlap >= 75 * union is the same as 7 * overlap >= 3 * (size + other size)
        bound = np.minimum(self.corners, self.points[i]).sum(axis=1)
        hit = np.flatnonzero(7 * bound >= 3 * (self.sizes[i] + self.smallest))
        if not len(hit):
            return hit
        rows = np.concatenate([self.leaves[k] for k in hit])
        bound = np.minimum(self.points[rows], self.points[i]).sum(axis=1)
        return rows[7 * bound >= 3 * (self.sizes[i] + self.sizes[rows])]


def linking_pairs(sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect the sets as all links together would: one for each two groups that it joins."""
    tree, label, pairs = CountTree(sets), np.arange(len(sets)), []
    for i in range(len(sets)):
        candidates = tree.near(i)
        candidates = candidates[label[candidates] != label[i]]
        for first in range(0, len(candidates), VERIFIED_SETS):
            near = candidates[first:first + VERIFIED_SETS]
            near = near[label[near] != label[i]]
            if not len(near):
                continue
            both = np.concatenate([sets[j] for j in near])
            at = np.minimum(np.searchsorted(sets[i], both), len(sets[i]) - 1)
            sizes = tree.sizes[near]
            overlap = np.add.reduceat(sets[i][at] == both, np.cumsum(sizes) - sizes, dtype=np.int64)
            for j in near[7 * overlap >= 3 * (len(sets[i]) + sizes)].tolist():
                if label[j] != label[i]:
                    label[label == label[j]] = label[i]
                    pairs.append((i, j))
    return pairs


def shards(classes: DataFrame) -> DataFrame:
    """doc_id, shard, block_a, block_b: where the documents are compared.

    Only documents that share a band with another one are in a shard.  A document of a shard
    with several blocks goes to every pair of blocks that has its own.
    """
    keys = classes.select("doc_id", F.explode("bands").alias("band"))
    shared = staged(keys.groupBy("band").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
                    .where("low < high").select("band", "low"), "bands")
    stars = in_filter(keys, [F.col("band")], key_filter(shared, "band")).join(shared, "band").where("doc_id > low")
    members = components(stars.select(F.col("doc_id").alias("a"), F.col("low").alias("b")))
    sized = members.join(classes.select(F.col("doc_id").alias("id"), "n_shingles"), "id")
    n_blocks = F.ceil(F.greatest(F.sum("n_shingles") / SHARD_SHINGLES, F.count("*") / SHARD_DOCUMENTS))
    blocks = members.join(sized.groupBy("component").agg(n_blocks.alias("n_blocks")), "component")
    own = F.pmod(F.xxhash64("id"), F.col("n_blocks"))
    return (blocks.withColumn("own", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_blocks") - 1)))
            .where("own <> other or n_blocks = 1")
            .select(F.col("id").alias("doc_id"), F.col("component").alias("shard"),
                    F.least("own", "other").alias("block_a"), F.greatest("own", "other").alias("block_b")))


def compared(docs: DataFrame, places: DataFrame) -> DataFrame:
    """Links (a, b) between documents of a shard, enough to connect all that are linked."""
    key = ["shard", "block_a", "block_b"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, ids, sets = None, [], []  # of the blocks being read, only the sets are kept

        def links() -> pa.RecordBatch:
            pairs = np.array(linking_pairs(sets) if len(sets) > 1 else [], np.int64).reshape(-1, 2)
            a, b = np.array(ids, np.int64)[pairs].T
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

        for batch in text_slices(batches, max_bytes=SLICE_BYTES):
            groups = zip(*(batch.column(k).to_pylist() for k in key))
            for of, doc_id, shingles in zip(groups, batch.column("doc_id").to_pylist(),
                                            shingle_sets(batch.column("text"), SHINGLE_WORDS)):
                if of != group:
                    if ids:
                        yield links()
                    group, ids, sets = of, [], []
                ids.append(doc_id)
                sets.append(shingles)
        if ids:
            yield links()

    texts = in_filter(docs.select(F.col("doc_id").cast("long"), "text"), [F.col("doc_id")], key_filter(places, "doc_id"))
    dealt = texts.join(places, "doc_id").repartition(*key).sortWithinPartitions(*key)
    return dealt.transform(in_batches, run, "a long, b long")


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, component_id for every document of ``docs`` (doc_id, text).

    Documents are linked if the Jaccard similarity of their sets of five-word shingles is 0.75
    or more; component_id is the smallest doc_id that links lead to.  A text of fewer words
    is one shingle; null, empty and blank texts have none and are linked with nothing.
    """
    features = staged(shingle_features(docs), "features")
    key = ["set_a", "set_b", "n_shingles"]
    classes = staged(features.where("n_shingles > 0").groupBy(*key)
                     .agg(F.min(F.struct("doc_id", "bands")).alias("first")).select(*key, "first.*"), "classes")
    places = staged(shards(classes), "shards")
    linked = components(staged(compared(docs, places), "links"))
    roots = classes.join(linked.withColumnRenamed("id", "doc_id"), "doc_id", "left").select(
        *key, F.coalesce("component", "doc_id").alias("component_id"))
    return features.select("doc_id", *key).join(roots, key, "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its number of shingles and its group of near duplicates."""
    return near_duplicate_groups(documents(spark, folder))
