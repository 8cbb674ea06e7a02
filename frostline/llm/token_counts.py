"""Token counts of the sections of documents, from one encoding of each whole document."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.llm.encoding import encoder, tokenizer_path
from frostline.llm.tables import documents, in_batches
from frostline.llm.words import text_slices


def line_starts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The character at which each line of ``texts`` starts, and how many lines each text has.

    A line holds the \\n that ends it.
    """
    lists = pc.split_pattern(pc.fill_null(texts.cast(pa.large_string()), ""), "\n")
    sizes = pc.utf8_length(lists.flatten()).to_numpy(zero_copy_only=False).astype(np.int64) + 1
    counts = np.diff(lists.offsets.to_numpy().astype(np.int64))
    ends = np.cumsum(sizes)
    first = np.cumsum(counts) - counts
    return ends - sizes - np.repeat((ends - sizes)[first], counts), counts


def section_token_counts(docs: DataFrame, tokenizer: str,
                         sections: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]] = line_starts) -> DataFrame:
    """doc_id, section, start, n_tokens for every section of ``docs`` (doc_id, text).

    ``sections`` gives the ascending start characters of each text's sections, the first one 0,
    and their number.  Each text is encoded once and whole; a token belongs to the section that
    holds its first character, also when it reaches into the next one.  So a document's
    counts add up to its tokens.  A null or empty text has one section without tokens.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            _, chars, token_at = encoder(tokenizer, with_chars=True).encode(batch.column("text"))
            starts, counts = sections(batch.column("text"))
            rows = np.arange(len(batch))
            of_section = np.repeat(rows, counts)
            # one ascending key for (document, character), in which each token looks up its section
            wide = int(max(chars.max(initial=0), starts.max(initial=0))) + 1
            at = np.searchsorted(of_section * wide + starts, np.repeat(rows, np.diff(token_at)) * wide + chars, "right")
            number = np.arange(len(starts)) - np.repeat(np.cumsum(counts) - counts, counts)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(of_section)), pa.array(number), pa.array(starts),
                 pa.array(np.bincount(at - 1, minlength=len(starts)))], ["doc_id", "section", "start", "n_tokens"])

    return docs.select(F.col("doc_id").cast("long"), "text").transform(
        in_batches, run, "doc_id long, section long, start long, n_tokens long")


def line_token_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every line of every document."""
    return section_token_counts(documents(spark, folder), tokenizer_path())
