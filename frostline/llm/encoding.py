"""Token ids of whole texts, with each token's first character, for Arrow batches.

A byte-level BPE never merges across the space before a word, so a text's ids are
those of its words one after the other.  Each distinct word of a batch is encoded
once by the tokenizer and copied to all its places, which is many times faster than
encoding running text and gives the same ids.  Texts where a cut at a space might
matter (runs of white space) are encoded as they are.  Words are told apart by 64-bit hashes.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from frostline.llm.words import MIX, WHITE_SPACE, byte_table, split_words

# Distinct words that a Python worker remembers between batches; with more it starts afresh.
REMEMBERED_WORDS = 2_000_000
# Words encoded in one call of the tokenizer, and words that it takes as one text.
CALL_WORDS, JOINED_WORDS = 10_000, 100
# Words that may be joined: white space only before them.
JOINABLE = re.compile(r" ?\S+")


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """A file of the tokenizer folder that the environment names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=2)
def encoder(path: str, with_chars: bool = False) -> WordEncoder:
    return WordEncoder(path, with_chars)


def flags(values: pa.Array) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False)


def copied(places: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The positions of runs that start at ``places``, one run after the other."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(places - ends + counts, counts)


class WordEncoder:
    """Encodes batches of texts; ``with_chars`` also gives the first character of each id, which takes longer."""

    separator = "\n"  # has an id of its own between words

    def __init__(self, path: str, with_chars: bool = False):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a worker for each core
        self.tokenizer = Tokenizer.from_file(path)
        self.with_chars = with_chars
        (self.separator_id,) = self.tokenizer.encode(self.separator, add_special_tokens=False).ids
        self._forget()

    def _forget(self) -> None:
        """The remembered words by ascending hash: where a word's ids and first characters lie, and how many."""
        self.keys, self.places, self.counts = np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
        self.ids, self.chars = np.empty(0, np.uint32), np.empty(0, np.int32)

    def _add(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode ``words`` and append their ids; returns where each word's ids lie and how many they are."""
        ids, chars, counts = [self.ids], [self.chars], np.zeros(len(words), np.int64)
        joined = [] if self.with_chars else [i for i, w in enumerate(words) if self._joinable(w)]
        alone = np.ones(len(words), bool)
        alone[joined] = False
        alone = np.flatnonzero(alone).tolist()
        for i in range(0, len(alone), CALL_WORDS):
            some = alone[i:i + CALL_WORDS]
            done = self.tokenizer.encode_batch([words[k] for k in some], add_special_tokens=False)
            lists = [e.ids for e in done]
            counts[some] = [*map(len, lists)]
            ids.append(np.fromiter(chain.from_iterable(lists), np.uint32))
            if self.with_chars:
                chars.append(np.fromiter((a for e in done for a, _ in e.offsets), np.int32))
        for i in range(0, len(joined), CALL_WORDS):
            some = joined[i:i + CALL_WORDS]
            texts = [self.separator.join([words[k] for k in some[j:j + JOINED_WORDS]]) + self.separator
                     for j in range(0, len(some), JOINED_WORDS)]
            done = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
            found = np.concatenate([np.array(e.ids, np.uint32) for e in done])
            ends = np.flatnonzero(found == self.separator_id)
            counts[some] = np.diff(ends, prepend=-1) - 1
            ids.append(np.delete(found, ends))
        order = np.array(alone + joined, np.int64)
        places = np.empty(len(words), np.int64)
        places[order] = np.cumsum(counts[order]) - counts[order] + len(self.ids)
        self.ids, self.chars = np.concatenate(ids), np.concatenate(chars)
        return places, counts

    def _joinable(self, word: str) -> bool:
        return JOINABLE.fullmatch(word) is not None

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray | None, np.ndarray]:
        """All ids of ``texts`` (null: empty), each id's first character in its text, where each text's ids start."""
        if len(self.keys) > REMEMBERED_WORDS or len(self.ids) > 8 * REMEMBERED_WORDS:
            self._forget()
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        # a line break becomes a word of its own; neither it nor the word after it has a space before it
        lists = pc.split_pattern(pc.replace_substring(texts, "\n", " \n "), " ")
        starts = lists.offsets.to_numpy().astype(np.int64)
        starts -= starts[0]
        coded = lists.flatten().dictionary_encode()
        codes = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
        distinct = np.asarray(coded.dictionary.to_pandas(), dtype=object)
        sizes = pc.utf8_length(coded.dictionary).to_numpy(zero_copy_only=False).astype(np.int64)

        is_break = flags(pc.equal(coded.dictionary, "\n"))
        breaks = is_break[codes]
        after_break = np.append(False, breaks[:-1])[:len(codes)]
        last = np.zeros(len(codes), bool)
        last[starts[1:] - 1] = True
        after_break[starts[:-1]] = False
        # a cut at a space or line break is sure where the characters around the white space aren't white space
        trimmed = lambda trim: flags(pc.or_(pc.equal(coded.dictionary, ""), pc.not_equal(coded.dictionary, trim(coded.dictionary))))
        open_end = (trimmed(pc.utf8_rtrim_whitespace) & ~is_break)[codes] & ~last
        open_start = trimmed(pc.utf8_ltrim_whitespace)[codes] & after_break
        unsure = np.cumsum(np.append(0, open_end | (open_start & ~(last & (sizes[codes] == 0)))))
        whole = np.flatnonzero(unsure[starts[1:]] > unsure[starts[:-1]])

        spaced = (~breaks & ~after_break).astype(np.int64)
        spaced[starts[:-1]] = 0
        begins = np.cumsum(sizes[codes] + spaced) - sizes[codes] - spaced
        begins -= np.repeat(begins[starts[:-1]], np.diff(starts))

        if len(whole):  # such a text is encoded as it is, in the place of its first word
            raw_places, raw_counts = self._add(texts.take(pa.array(whole)).to_pylist())
            keep = np.ones(len(codes), bool)
            for a, b in zip(starts[whole].tolist(), starts[whole + 1].tolist()):
                keep[a + 1:b] = False
            heads = np.cumsum(keep)[starts[whole]] - 1
            starts = np.append(0, np.cumsum(keep))[starts]
            codes, spaced, begins = codes[keep], spaced[keep], begins[keep]
            codes[heads] = 0
        used, pieces = np.unique(codes * 2 + spaced, return_inverse=True)
        places, counts = self._looked_up(distinct, used)
        places, counts = places[pieces], counts[pieces]
        if len(whole):
            places[heads], counts[heads] = raw_places, raw_counts
        ends = np.cumsum(counts)
        source = copied(places, counts)
        chars = self.chars[source] + np.repeat(begins, counts) if self.with_chars else None
        return self.ids[source], chars, np.append(0, ends)[starts]

    def _looked_up(self, distinct: np.ndarray, used: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the ids of the words ``used`` lie (twice a word's number, and 1 more with a space before it)."""
        hashes = pd.util.hash_array(distinct, categorize=False)[used >> 1]
        keys = (hashes ^ (used & 1).astype(np.uint64)) * MIX
        at = np.searchsorted(self.keys, keys)
        new = np.ones(len(keys), bool)
        inside = at < len(self.keys)
        new[inside] = self.keys[at[inside]] != keys[inside]
        new = np.flatnonzero(new)
        new = new[np.argsort(keys[new])]
        places, counts = self._add([" " + distinct[k >> 1] if k & 1 else distinct[k >> 1] for k in used[new].tolist()])
        self.keys, self.places, self.counts = (
            np.insert(old, at[new], more) for old, more in
            ((self.keys, keys[new]), (self.places, places), (self.counts, counts)))
        at = np.searchsorted(self.keys, keys)
        return self.places[at], self.counts[at]


class SpacelessEncoder(WordEncoder):
    """For tokenizers that drop white space: every word is encoded by itself."""

    separator = " \x01 "

    def _joinable(self, word: str) -> bool:
        return "\x01" not in word

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, None, np.ndarray]:
        if len(self.keys) > REMEMBERED_WORDS or len(self.ids) > 8 * REMEMBERED_WORDS:
            self._forget()
        codes, starts, distinct = split_words(texts, byte_table(WHITE_SPACE, lower=False))
        places, counts = self._looked_up(np.asarray(distinct.to_pandas(), dtype=object), 2 * np.arange(len(distinct)))
        places, counts = places[codes], counts[codes]
        return self.ids[copied(places, counts)], None, np.concatenate([[0], np.cumsum(counts)])[starts]


@lru_cache(maxsize=1)
def spaceless_encoder(path: str) -> SpacelessEncoder:
    return SpacelessEncoder(path)
