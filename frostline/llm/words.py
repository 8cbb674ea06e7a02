"""Words, word hashes and shingles of whole Arrow batches of texts.

A 256-entry byte table turns separators into spaces and A-Z into a-z in one
pass over the batch's text buffer; Arrow then splits at white space and numpy
works on all words of the batch at once.  UTF-8 bytes above 0x7F pass the
table unchanged, so non-ASCII characters stay whole.
"""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

# ASCII white space: space and \t \n \v \f \r.
WHITE_SPACE = b" \t\n\x0b\x0c\r"
# Text handled at once inside a task, in bytes; a longer single text is handled alone and whole.
SLICE_BYTES = 8 << 20

MIX = np.uint64(0x9E3779B97F4A7C15)


def byte_table(separators: bytes, lower: bool = True) -> np.ndarray:
    """What each byte becomes: separators a space, A-Z lower case if asked, others themselves."""
    table = np.arange(256, dtype=np.uint8)
    if lower:
        table[65:91] += 32
    table[np.frombuffer(separators, np.uint8)] = 32
    return table


# Words are runs of anything but white space.
PLAIN_WORDS = byte_table(WHITE_SPACE)
# Words are runs of letters, digits and non-ASCII characters.
LETTER_WORDS = byte_table(bytes(b for b in range(128) if not chr(b).isalnum()))


def give_back_memory() -> None:
    """Return freed memory to the system: Python workers outlive their tasks and would keep it."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc has it
    if trim:
        trim(0)


def text_slices(batches: Iterator[pa.RecordBatch], text: str = "text",
                max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in pieces of about ``max_bytes`` of text, at least one row each."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        piece = (np.cumsum(sizes, dtype=np.int64) - sizes) // max_bytes
        cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)
        pa.default_memory_pool().release_unused()
    give_back_memory()


def translated(texts: pa.Array, table: np.ndarray) -> pa.Array:
    """``texts`` (null: empty) with every byte looked up in ``table``."""
    texts = pa.concat_arrays([pc.fill_null(texts.cast(pa.large_string()), "")])
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data else np.empty(0, np.uint8)
    return pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets - offsets[0]), pa.py_buffer(table[data]))


def split_words(texts: pa.Array, table: np.ndarray = PLAIN_WORDS) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """All words of ``texts``: a code for each word, where each text's words start (one more at the end), and the
    distinct words that the codes number."""
    if not len(texts):
        return np.empty(0, np.int32), np.zeros(1, np.int64), pa.array([], pa.large_string())
    lists = pc.ascii_split_whitespace(translated(texts, table))
    words = lists.flatten()
    starts = lists.offsets.to_numpy().astype(np.int64)
    starts -= starts[0]
    full = pc.binary_length(words).to_numpy(zero_copy_only=False) > 0
    if not full.all():  # white space at an end of a text leaves an empty word
        starts = np.concatenate([[0], np.cumsum(full)])[starts]
        words = words.filter(pa.array(full))
    coded = words.dictionary_encode()
    return coded.indices.to_numpy(zero_copy_only=False), starts, coded.dictionary


def word_hashes(texts: pa.Array, table: np.ndarray = PLAIN_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash for each word of ``texts``, and where each text's words start."""
    codes, starts, distinct = split_words(texts, table)
    if not len(codes):
        return np.empty(0, np.uint64), starts
    return pd.util.hash_array(np.asarray(distinct.to_pandas(), dtype=object), categorize=False)[codes], starts


def chained(hashes: np.ndarray, first: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` words from each position in ``first``."""
    out = np.full(len(first), np.uint64(length))
    for i in range(length):
        out = (out ^ hashes[first + i]) * MIX
        out ^= out >> np.uint64(29)
    return out


def shingle_sets(texts: pa.Array, size: int = 5, table: np.ndarray = PLAIN_WORDS) -> list[np.ndarray]:
    """The distinct shingles of ``size`` words of each text, as sorted hashes.

    A text of fewer words has one shingle, the whole of it; one without words has none.
    """
    hashes, starts = word_hashes(texts, table)
    counts = np.diff(starts)
    last = np.minimum(np.repeat(starts[1:] - size, counts), len(hashes))  # of the shingles of a word's text
    at = np.arange(len(hashes))
    whole = at <= last
    shingles = np.zeros(len(hashes), np.uint64)
    shingles[whole] = chained(hashes, at[whole], size)
    ends = starts[:-1] + np.maximum(counts - size + 1, 0)
    for length in range(1, size):
        short = np.flatnonzero(counts == length)
        shingles[starts[short]] = chained(hashes, starts[short], length)
        ends[short] = starts[short] + 1
    return [np.unique(shingles[a:b]) for a, b in zip(starts[:-1].tolist(), ends.tolist())]
