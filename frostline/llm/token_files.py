"""Token-ID files: documents as range-coded blocks of token ids, in ascending doc_id order.

A folder holds two Parquet tables, which any Hadoop file system takes and which appear
only when Spark has committed them:

* ``frequencies``: token, freq - the coder's table, shared by all blocks;
* ``blocks``: one row per block of whole documents - its number in doc_id order, the
  documents' ids and lengths, the coded word stream, checkpoints, and the CRC-32 of the ids.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.llm.encoding import encoder, tokenizer_path
from frostline.llm.range_coder import Coder, quantised
from frostline.llm.tables import documents, in_batches, running_totals, staged
from frostline.llm.words import text_slices
from frostline.session import work_dir

# A block is closed once it has this many ids; documents aren't split.
BLOCK_IDS = 1 << 19
# Blocks of a range of documents are numbered from (range number) * RANGE_BLOCKS on.
RANGE_BLOCKS = 1 << 32

BLOCK_SCHEMA = ("block_no long, n_ids long, doc_ids binary, doc_lengths binary, stream binary, checkpoints binary, "
                "ids_crc32 long")


def encode_documents(docs: DataFrame, tokenizer: str, end_id: int = 0) -> DataFrame:
    """doc_id, n_ids, ids: the token ids of each whole text (null: empty), ``end_id`` after them.

    Ids are little-endian numbers of two bytes if the vocabulary allows it, else of four.
    Between the documents lie rows with ``counts`` alone: how often each id, from 0 on, occurs in the rows before.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = 2 if encoder(tokenizer).tokenizer.get_vocab_size() <= 1 << 16 else 4
        for batch in text_slices(batches, max_bytes=4 << 20):
            ids, _, starts = encoder(tokenizer).encode(batch.column("text"))
            ids = np.insert(ids, starts[1:], end_id).astype(f"<u{width}")
            ends = starts + np.arange(len(starts))
            values = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(batch),
                                                      [None, pa.py_buffer(ends * width), pa.py_buffer(ids)])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.diff(ends)), values.cast(pa.binary()),
                                              pa.nulls(len(batch), pa.binary())], names)
            row = [None, None, None, np.bincount(ids).astype("<i8").tobytes()]
            yield pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds)], names)

    names, kinds = ["doc_id", "n_ids", "ids", "counts"], [pa.int64(), pa.int64(), pa.binary(), pa.binary()]
    return docs.select(F.col("doc_id").cast("long"), "text").transform(
        in_batches, run, "doc_id long, n_ids long, ids binary, counts binary")


def id_array(n_ids: int, ids: pa.Scalar) -> np.ndarray:
    buffer = ids.as_buffer()
    return np.frombuffer(buffer, f"<u{buffer.size // n_ids}")


def summed_counts(encoded: DataFrame) -> DataFrame:
    """token, n: the sum of the ``counts`` rows; no more rows than the vocabulary."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for counts in batch.column("counts"):
                found = np.frombuffer(counts.as_buffer(), "<i8")
                if len(found) > len(total):
                    total = np.pad(total, (0, len(found) - len(total)))
                total[:len(found)] += found
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["token", "n"])

    rows = encoded.select("counts").where("counts is not null")
    return rows.transform(in_batches, add, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))


def id_frequencies(encoded: DataFrame) -> DataFrame:
    """token, freq: the coder's frequency of each id, from counts over all documents."""
    counts = summed_counts(encoded)
    rows = counts.orderBy("token").toPandas()  # no more rows than the vocabulary
    rows["freq"] = quantised(rows["n"].to_numpy()).astype(np.int64) if len(rows) else []
    return encoded.sparkSession.createDataFrame(rows[["token", "freq"]].astype("int64"), "token long, freq long")


def frequency_array(table: DataFrame) -> np.ndarray:
    rows = table.toPandas()
    freqs = np.zeros(int(rows["token"].max()) + 1 if len(rows) else 1, np.uint64)
    freqs[rows["token"].to_numpy()] = rows["freq"].to_numpy()
    return freqs


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 0) -> None:
    """Encode ``docs`` (doc_id, text) into ``folder``, which must not exist yet.

    Texts are encoded where they are read; only ids are shuffled, to ranges of doc_id.
    """
    spark = docs.sparkSession
    encoded = staged(encode_documents(docs, tokenizer, end_id), "ids")
    id_frequencies(encoded).coalesce(1).write.parquet(f"{folder}/frequencies")
    encoded = encoded.where("counts is null").drop("counts")
    freqs = frequency_array(spark.read.parquet(f"{folder}/frequencies"))
    n_ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    bounds = np.unique(encoded.approxQuantile("doc_id", [i / n_ranges for i in range(1, n_ranges)], 0.2 / n_ranges)
                       or [0]).astype(np.int64).tolist()
    # the number of the doc_id's range: how many bounds lie below it
    range_no = F.expr(f"cast(array_size(filter(array({', '.join(f'{b}L' for b in bounds)}), b -> b < doc_id)) as int)")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, block_no, docs_in, ids_in, n = Coder(freqs), None, [], [], 0

        def block() -> pa.RecordBatch:
            ids = np.concatenate(ids_in)
            stream, checkpoints = coder.encode(ids)
            row = [block_no, len(ids), np.array(docs_in, "<i8").tobytes(), np.array([*map(len, ids_in)], "<i8").tobytes(),
                   stream, checkpoints, zlib.crc32(ids)]
            kinds = [pa.int64(), pa.int64(), *[pa.binary()] * 4, pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds)],
                                              [c.split()[0] for c in BLOCK_SCHEMA.split(", ")])

        for batch in batches:
            numbers = (batch.column(c).to_pylist() for c in ("range_no", "doc_id", "n_ids"))
            for range_no, doc_id, n_ids, ids in zip(*numbers, batch.column("ids")):
                if block_no is None:
                    block_no = range_no * RANGE_BLOCKS
                docs_in.append(doc_id)
                ids_in.append(id_array(n_ids, ids).astype("<u4"))
                n += len(ids_in[-1])
                if n >= BLOCK_IDS:
                    yield block()
                    block_no, docs_in, ids_in, n = block_no + 1, [], [], 0
        if docs_in:
            yield block()

    ranged = encoded.withColumn("range_no", range_no).repartitionById(len(bounds) + 1, F.col("range_no"))
    ranged.sortWithinPartitions("doc_id").transform(in_batches, pack, BLOCK_SCHEMA).write.parquet(f"{folder}/blocks")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, start (ids of all documents before it), ids: each document read back from its block.

    A block whose ids don't have the stored checksum stops the job.
    """
    freqs = frequency_array(spark.read.parquet(f"{folder}/frequencies"))
    blocks = spark.read.parquet(f"{folder}/blocks")

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Coder(freqs)
        for batch in batches:
            for row in (r for i in range(len(batch)) for r in batch.slice(i, 1).to_pylist()):
                ids = coder.decode(row["stream"], row["checkpoints"], row["n_ids"]).astype("<u4")
                if zlib.crc32(ids) != row["ids_crc32"]:
                    raise ValueError(f"block {row['block_no']} is damaged")
                lengths = np.frombuffer(row["doc_lengths"], "<i8")
                ends = np.concatenate([[0], np.cumsum(lengths)])
                values = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(lengths),
                                                          [None, pa.py_buffer(ends * 4), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.frombuffer(row["doc_ids"], "<i8")), pa.array(np.full(len(lengths), row["block_no"])),
                     pa.array(ends[:-1]), values.cast(pa.binary())], ["doc_id", "block_no", "in_block", "ids"])

    places = running_totals(blocks.select("block_no", "n_ids"), [], "block_no", "n_ids", "before")
    decoded = blocks.transform(in_batches, unpack, "doc_id long, block_no long, in_block long, ids binary")
    return (decoded.join(places.select("block_no", "before"), "block_no")
            .select("doc_id", (F.col("before") + F.col("in_block")).alias("start"), "ids"))


def token_files_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files and describe each document as read back from them."""
    return described_tokens(documents(spark, folder))


def described_tokens(docs: DataFrame) -> DataFrame:
    """doc_id, start, n_tokens (with the end id), ids_crc32 of each document, read back from new token files."""
    spark = docs.sparkSession
    target = f"{work_dir(spark)}/tokens-{uuid.uuid4().hex}"
    write_token_files(docs, target, tokenizer_path())
    back = read_token_files(spark, target)
    return back.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                       F.crc32("ids").alias("ids_crc32"))
