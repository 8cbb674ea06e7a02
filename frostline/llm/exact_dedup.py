"""Exact duplicates by progressive refinement: length, then a prefix hash, then a hash of the full text.

Lengths and prefix hashes are a few bytes a document.  Only documents whose length and
prefix occur more than once are hashed in full, and texts are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.llm.tables import documents, in_filter, key_filter, one_row_each, staged

PREFIX_CHARS = 64


def plain_text(text: str = "text") -> Column:
    """The text (null: empty) with each run of ASCII white space as one space."""
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+", " ")


def duplicate_groups(docs: DataFrame) -> DataFrame:
    """doc_id, keep_id, group_size for each document of ``docs`` (doc_id, text) that has an equal one.

    Texts are compared by ``plain_text``; null equals empty.  The smallest doc_id of a
    group stays.  Documents without an equal one have no row.  Each doc_id has one row in ``docs``
    (see ``one_row_each``).
    """
    text = docs.select("doc_id", plain_text().alias("plain"))
    size = F.length("plain").alias("size")
    prefix = F.xxhash64(F.substring("plain", 1, PREFIX_CHARS)).alias("prefix")
    keys = staged(text.select("doc_id", size, prefix), "prefixes")
    same_size = keys.groupBy("size").count().where("count > 1")
    same_prefix = (keys.join(same_size, "size", "left_semi")
                   .groupBy("size", "prefix").count().where("count > 1"))
    left = in_filter(text, [size, prefix], key_filter(same_prefix, "size", "prefix"))
    hashed = staged(left.select("doc_id", F.sha2("plain", 256).alias("full")), "hashes")
    groups = (hashed.groupBy("full").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
              .where("group_size > 1"))
    return hashed.join(groups, "full").select("doc_id", "keep_id", "group_size")


def exact_dedup_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the one that stays for it, its group's size, and its text's SHA-256."""
    docs = one_row_each(documents(spark, folder).select("doc_id", "text"))
    groups = duplicate_groups(docs)
    rows = docs.select("doc_id", F.sha2(plain_text(), 256).alias("text_sha256")).join(groups, "doc_id", "left")
    keep_id = F.coalesce("keep_id", "doc_id")
    return rows.select("doc_id", keep_id.alias("keep_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"),
                       (keep_id == F.col("doc_id")).alias("kept"), "text_sha256")
