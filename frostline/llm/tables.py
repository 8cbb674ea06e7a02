"""Helpers that the corpus operators share: staged tables, small broadcast filters, running totals, components."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from frostline.session import work_dir

# Slots of a key filter: 8 Mi slots are 1 MiB of bits, whatever the input.
FILTER_SLOTS = 1 << 23
SLOTS_PER_ROW = 1 << 15
# Bytes of rows that travel between Spark and a Python worker at once; a longer row travels alone.
BATCH_BYTES = 8 << 20


def staged(df: DataFrame, name: str, compression: str | None = None) -> DataFrame:
    """Write ``df`` to a new folder of the shared work folder and read it back.

    The table cuts the lineage: a lost executor costs no more than the step that
    reads it, and several readers don't compute ``df`` again.
    """
    path = f"{work_dir(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def in_batches(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
               schema: str | StructType) -> DataFrame:
    """``df.mapInArrow(function, schema)`` with batches of about ``BATCH_BYTES`` at most.

    Spark otherwise fills a batch with up to 64 MiB of text, which the executor and the
    worker both hold outside the heap.  The bound is a setting of the session and stays there,
    because Spark reads it when the result is computed.
    """
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return df.mapInArrow(function, schema)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def _slot(*keys: Column) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(FILTER_SLOTS))


def key_filter(rows: DataFrame, *keys: str) -> DataFrame:
    """The hash slots that the keys of ``rows`` fill, as rows of bits.

    At most ``FILTER_SLOTS`` bits (1 MiB), so it may be broadcast whatever the size of ``rows``.
    """
    slots = rows.select(_slot(*map(F.col, keys)).alias("slot"))
    return (slots.groupBy((F.col("slot") / SLOTS_PER_ROW).cast("int").alias("slot_row"))
            .agg(F.bitmap_construct_agg(F.col("slot") % SLOTS_PER_ROW).alias("slot_bits")))


def in_filter(rows: DataFrame, keys: list[Column], slots: DataFrame, how: str = "left_semi") -> DataFrame:
    """Rows whose key may be in the filter (``left_semi``) or surely isn't (``left_anti``).

    A key of the filter's rows always passes; another one passes if it shares a slot,
    so an exact join has to follow.  It saves that join the shuffle of most other rows.
    """
    slot = _slot(*keys)
    byte = F.conv(F.hex(F.substring("slot_bits", ((slot % SLOTS_PER_ROW) / 8).cast("int") + 1, 1)), 16, 10).cast("int")
    hit = F.get(F.array(*[F.lit(1 << i) for i in range(8)]), (slot % 8).cast("int"))
    same = (F.col("slot_row") == (slot / SLOTS_PER_ROW).cast("int")) & (byte.bitwiseAND(hit) > 0)
    return rows.join(F.broadcast(slots), same, how)


def one_row_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each doc_id; of rows that repeat one, that with the smallest text stays (null first).

    Ids alone are shuffled to find the repeated ones.  Only where there are any do texts move, and
    then little more than those of the repeated rows.
    """
    repeated = staged(docs.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1").select("doc_id"), "repeated")
    if repeated.isEmpty():
        return docs
    # a row travels as one column, so that its names can't clash with those of the filter
    rows = docs.select(F.struct("*").alias("row"))
    slots = staged(key_filter(repeated, "doc_id"), "slots")
    order = F.struct(F.col("row.text"), F.to_json("row"))
    single = (in_filter(rows, [F.col("row.doc_id")], slots).groupBy(F.col("row.doc_id").alias("id"))
              .agg(F.min_by("row", order).alias("row")).select("row"))
    return in_filter(rows, [F.col("row.doc_id")], slots, "left_anti").unionByName(single).select("row.*")


def running_totals(rows: DataFrame, group: list[str], order: str, value: str, total: str) -> DataFrame:
    """``rows`` with the sum of ``value`` over the rows of the group that come before in the order of ``order``.

    ``order`` is unique in a group.  No task holds a group: ranges of rows are summed
    apart, and only the sums of the ranges are added up in order.
    """
    keys = [*group, order]
    ranged = staged(rows.repartitionByRange(*keys).withColumn("range_no", F.spark_partition_id()), "ranges")
    sums = ranged.groupBy(*group, "range_no").agg(F.sum(value).alias("range_sum"))
    before = Window.partitionBy(*group).orderBy("range_no").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(*[F.col(g).alias(f"of_{g}") for g in group], F.col("range_no").alias("of_range"),
                          F.coalesce(F.sum("range_sum").over(before), F.lit(0)).alias("range_start"))
    inside = Window.partitionBy("range_no", *group).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    same = F.col("range_no") == F.col("of_range")
    for g in group:
        same = same & F.col(g).eqNullSafe(F.col(f"of_{g}"))
    return (ranged.withColumn(total, F.coalesce(F.sum(value).over(inside), F.lit(0)))
            .join(offsets, same).withColumn(total, F.col(total) + F.col("range_start"))
            .select(*rows.columns, total))


def components(edges: DataFrame) -> DataFrame:
    """Connected components of the undirected ``edges`` (a, b): a row (id, component) for each id in an edge.

    The component is its smallest id.  Each round hangs every id's larger and then its
    smaller neighbours under the smallest id around it, until all edges are stars.
    A hub's edges aren't gathered: the smallest neighbour is a partial aggregate, and
    the join that hands it out is one whose large partitions Spark splits.
    """

    def smallest(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))

    def seal(df: DataFrame) -> tuple[DataFrame, tuple]:
        kept = staged(df.where("a <> b").distinct(), "edges")
        return kept, tuple(kept.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    now, mark = seal(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    while mark[0]:
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = both.join(smallest(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        down = large.where("a > b").distinct()
        low = smallest(down)
        small = down.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(
            low.select("a", F.col("low").alias("b")))
        now, after = seal(small)
        if after == mark:
            break
        mark = after
    roots = now.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return now.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(roots)
