"""A training corpus from raw documents: filter, deduplicate, decontaminate, mix, encode.

Each stage takes (spark, docs, folder), where ``docs`` has the columns of the documents table
and ``folder`` holds the labels and benchmark tables, and works on all that the stage before
kept.  Between stages the documents are written as Parquet and read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from frostline.llm.contamination import benchmark_hits, contaminated, with_hit_counts
from frostline.llm.mixing import mixed_texts
from frostline.llm.near_duplicates import near_duplicate_groups
from frostline.llm.quality import quality_scores
from frostline.llm.tables import documents, staged
from frostline.llm.token_files import described_tokens


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject."""
    labels = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet")
    rejected = quality_scores(docs, labels).where("not keep")
    return docs.join(rejected, "doc_id", "left_anti")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near duplicates the document with the smallest doc_id."""
    others = near_duplicate_groups(docs).where("component_id <> doc_id")
    return docs.join(others, "doc_id", "left_anti")


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without benchmark passages of note."""
    items = spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet")
    hit = with_hit_counts(benchmark_hits(docs, items)).where(contaminated())
    return docs.join(hit, "doc_id", "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The words that the mix takes from each document, at the sources' target weights."""
    return mixed_texts(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token files of the corpus; a row for each document with its place in them."""
    return described_tokens(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix_sources),
    ("token files", encode_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table of ``folder``."""
    docs = documents(spark, folder)
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
