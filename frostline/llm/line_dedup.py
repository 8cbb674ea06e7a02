"""Lines found in many documents, dropped everywhere: hashes of lines are sorted and streamed, texts stay put.

One row per document and distinct line goes to ranges of (hash, doc_id), so the rows of
a very common line spread over several tasks.  Each task streams its sorted rows: in a
run of one hash every row is the line's first occurrence in another document, so the run's
length counts documents.  Runs at the edges of a range may go on in the next one and are
settled afterwards.  The result is a compressed bitmap of kept lines for each document.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.llm.tables import documents, in_batches, in_filter, key_filter, one_row_each, staged
from frostline.llm.words import byte_table, text_slices, translated

MIN_DOCUMENTS = 10
LOWER = byte_table(b"")


def hashed_lines(docs: DataFrame) -> DataFrame:
    """hash_a, hash_b, doc_id, n_lines, places: for each document and distinct line that isn't blank.

    Lines are equal if they are after white space at both ends is cut and A-Z is lower-cased.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            lists = pc.split_pattern(translated(batch.column("text"), LOWER), "\n")
            starts = lists.offsets.to_numpy().astype(np.int64)
            starts, counts = starts[:-1] - starts[0], np.diff(starts)
            coded = pc.ascii_trim(lists.flatten(), " \t\n\x0b\x0c\r").dictionary_encode()
            distinct = np.asarray(coded.dictionary.to_pandas(), dtype=object)
            rows = pd.DataFrame({"code": coded.indices.to_numpy(zero_copy_only=False),
                                 "doc": np.repeat(np.arange(len(batch)), counts)})
            rows["place"] = (np.arange(len(rows)) - np.repeat(starts, counts)).astype("<u4")
            rows = rows[np.array([x != "" for x in distinct], bool)[rows["code"]]]
            rows = rows.sort_values(["doc", "code"], kind="stable")
            new = (np.diff(rows["doc"], prepend=-1) != 0) | (np.diff(rows["code"], prepend=-1) != 0)
            first, places = np.flatnonzero(new), rows["place"].to_numpy()
            code, doc = rows["code"].to_numpy()[first], rows["doc"].to_numpy()[first]
            hashes = [pd.util.hash_array(distinct, hash_key=k, categorize=False).view(np.int64)[code]
                      for k in ("0123456789123456", "6543219876543210")]
            ends = np.append(first, len(rows)) * 4
            values = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(first),
                                                      [None, pa.py_buffer(ends), pa.py_buffer(places)])
            yield pa.RecordBatch.from_arrays(
                [*map(pa.array, hashes), batch.column("doc_id").take(pa.array(doc)), pa.array(counts[doc]),
                 values.cast(pa.binary())], ["hash_a", "hash_b", "doc_id", "n_lines", "places"])

    return (docs.select(F.col("doc_id").cast("long"), "text")
            .transform(in_batches, run, "hash_a long, hash_b long, doc_id long, n_lines long, places binary"))


def run_lengths(keys: np.ndarray, before: int) -> np.ndarray:
    """The length of each row's run of equal keys, with ``before`` more for the first run."""
    run = np.cumsum(np.append(False, (np.diff(keys, axis=0) != 0).any(axis=1)))
    lengths = np.bincount(run)
    lengths[0] += before
    return lengths[run]


def common_lines(lines: DataFrame, least: int) -> DataFrame:
    """doc_id, n_lines, places of the lines found in at least ``least`` documents."""

    def stream(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # The last run of a batch may go on in the next one.  Its rows wait while they are fewer
        # than ``least``; after that they leave at once and only their number is kept.
        waiting, n_left, first_key, n_first, last_key, n_last = None, 0, None, 0, None, 0
        for batch in batches:
            if not len(batch):
                continue
            rows = batch if waiting is None else pd.concat([waiting, batch], ignore_index=True)
            keys = rows[["hash_a", "hash_b"]].to_numpy()
            found = run_lengths(keys, n_left if tuple(keys[0]) == last_key else 0)
            first_key = first_key or tuple(keys[0])
            if tuple(keys[0]) == first_key:
                n_first = found[0]
            last_key, n_last = tuple(keys[-1]), int(found[-1])
            in_first, in_last = (keys == first_key).all(axis=1), (keys == last_key).all(axis=1)
            yield rows[found >= least].assign(n_docs=None)
            yield rows[in_first & ~in_last & (found < least)].assign(n_docs=1)
            waiting, n_left = (rows[in_last], 0) if n_last < least else (None, n_last)
        if waiting is not None:
            yield waiting.assign(n_docs=1)
        for key in {k for k, n in ((first_key, n_first), (last_key, n_last)) if n >= least}:
            yield pd.DataFrame({"hash_a": [key[0]], "hash_b": [key[1]], "doc_id": None, "n_lines": None,
                                "places": None, "n_docs": least})

    ranged = lines.repartitionByRange("hash_a", "hash_b", "doc_id").sortWithinPartitions("hash_a", "hash_b", "doc_id")
    # n_docs is null in the rows of common lines.  A run at an edge of a range has n_docs: in each of its rows
    # while it is short, and in one row without a document if it is common there
    found = staged(ranged.mapInPandas(stream, "hash_a long, hash_b long, doc_id long, n_lines long, places binary, "
                                              "n_docs long"), "runs")
    edges = found.where("n_docs is not null")
    common = edges.groupBy("hash_a", "hash_b").agg(F.sum("n_docs").alias("n")).where(F.col("n") >= least)
    late = edges.where("doc_id is not null").join(common, ["hash_a", "hash_b"], "left_semi")
    return found.where("n_docs is null").unionByName(late).select("doc_id", "n_lines", "places")


def kept_line_bitmaps(docs: DataFrame, least: int = MIN_DOCUMENTS) -> DataFrame:
    """doc_id, keep: for each document that loses a line, a zlib-compressed bitmap of its lines, 1 for a kept one.

    ``docs`` has doc_id and text.  A line found in at least ``least`` documents is lost in all
    of them; blank lines never are.  Documents without a row keep all lines (null and empty
    texts too).  Each doc_id has one row in ``docs`` (see ``one_row_each``).
    """

    def bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for n, places in zip(batch.column("n_lines").to_pylist(), batch.column("places").to_pylist()):
                bits = np.ones(n, np.uint8)
                bits[np.frombuffer(b"".join(places), "<u4")] = 0
                keep.append(zlib.compress(np.packbits(bits)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(keep, pa.binary())], ["doc_id", "keep"])

    common = common_lines(staged(hashed_lines(docs), "lines"), least)
    by_doc = common.groupBy("doc_id").agg(F.first("n_lines").alias("n_lines"), F.collect_list("places").alias("places"))
    return by_doc.transform(in_batches, bitmaps, "doc_id long, keep binary")


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """doc_id, keep, text: each document of ``docs`` with its bitmap, null if it has none.

    Only texts of documents that have a bitmap (and a few others) are shuffled to meet it.
    """
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    slots = key_filter(bitmaps, "doc_id")
    # a merge join at every size: few bitmaps would be broadcast, and then the plan changes as the table grows
    some = in_filter(rows, [F.col("doc_id")], slots).join(bitmaps.hint("merge"), "doc_id", "left")
    rest = in_filter(rows, [F.col("doc_id")], slots, "left_anti").withColumn("keep", F.lit(None).cast("binary"))
    return some.unionByName(rest)


def kept_lines(text: str, keep: bytes | None) -> list[str]:
    lines = text.split("\n")
    if keep is None:
        return lines
    bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8), count=len(lines))
    return [line for line, bit in zip(lines, bits) if bit]


def line_dedup_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's number of lines and of dropped lines, and the SHA-256 of the lines that stay."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            texts = [x or "" for x in batch.column("text").to_pylist()]
            kept = [kept_lines(t, k) for t, k in zip(texts, batch.column("keep").to_pylist())]
            n_lines = [t.count("\n") + 1 for t in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n_lines, pa.int64()),
                 pa.array([n - len(k) for n, k in zip(n_lines, kept)], pa.int64()),
                 pa.array([hashlib.sha256("\n".join(k).encode()).hexdigest() for k in kept], pa.string())],
                ["doc_id", "n_lines", "n_dropped", "kept_sha256"])

    docs = one_row_each(documents(spark, folder).select("doc_id", "text"))
    bitmaps = staged(kept_line_bitmaps(docs), "bitmaps")
    return apply_bitmaps(docs, bitmaps).transform(
        in_batches, digest, "doc_id long, n_lines long, n_dropped long, kept_sha256 string")
