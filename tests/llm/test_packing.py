"""Packed sequences against the tokenizer's ids, on texts made up for these tests."""

import collections
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from frostline.llm import packing
from frostline.llm.encoding import tokenizer_path

PATH = tokenizer_path("word_bpe_49k.json")


def made_up_texts():
    rng = random.Random(2)
    subjects = [[f"{a}{b}" for b in "abcdefghij"] for a in ("river", "stone", "cloud")]
    texts = {i: " ".join(rng.choices(subjects[i % 3], k=rng.randrange(1, 60))) for i in range(120)}
    return texts | {200: None, 201: "", 202: " \n", 203: "one " * 700, 204: "é<|endoftext|>\x01 a\x01b 日本", 205: "same", 206: "same"}


@pytest.mark.parametrize("shard_ids", [100, 1 << 20])
def test_every_id_is_packed_once_without_padding(spark, shard_ids):
    texts = made_up_texts()
    docs = spark.createDataFrame([*texts.items()], "doc_id long, text string")
    docs = docs.withColumns({c: F.lit("x") for c in ("ids", "counts", "start", "subject")})
    rows = packing.pack_documents(docs.repartition(3), PATH, window=128, shard_ids=shard_ids).collect()
    tokenizer = Tokenizer.from_file(PATH)
    found, sequences = collections.defaultdict(list), collections.defaultdict(list)
    for r in rows:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert ids
        found[r.doc_id].append((r.start, ids, r.doc_tokens))
        sequences[r.sequence_id].append((r.offset, len(ids)))
    for doc_id, text in texts.items():
        want = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        pieces = sorted(found.pop(doc_id))
        assert [i for _, ids, _ in pieces for i in ids] == want and {n for *_, n in pieces} == {len(want)}
        assert [s for s, *_ in pieces] == np.cumsum([0] + [len(ids) for _, ids, _ in pieces])[:-1].tolist()
    assert not found
    for parts in sequences.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [o for o, _ in sorted(parts)] == [0, *ends[:-1]]
        assert ends[-1] <= 128 and ends[-1] & (ends[-1] - 1) == 0


def test_windows_hold_one_subject(spark):
    docs = spark.createDataFrame([(i, t) for i, t in made_up_texts().items() if i < 200], "doc_id long, text string")
    rows = packing.pack_documents(docs.coalesce(1), PATH, window=256).collect()
    subjects = collections.defaultdict(collections.Counter)
    for r in rows:
        subjects[r.sequence_id][r.doc_id % 3] += len(r.ids)
    assert sum(max(c.values()) for c in subjects.values()) > 0.8 * sum(sum(c.values()) for c in subjects.values())


def test_neighbours_match_scores_of_all_documents():
    rng = np.random.default_rng(4)
    docs = [rng.integers(0, 40, rng.integers(1, 15)) for _ in range(50)]
    starts, rarity = np.cumsum([0, *map(len, docs)]), rng.random(40) + 0.1
    index = packing.Index(np.concatenate(docs), starts, rarity, 7.0)
    index.invert()
    unused = rng.random(50) < 0.7
    weight = lambda doc, t: rarity[t] * (n := (doc == t).sum()) * 2.2 / (n + 1.2 * (0.25 + 0.75 * len(doc) / 7))
    for seed, doc in enumerate(docs):
        scores = np.array([sum(weight(d, t) for t in set(doc.tolist())) for d in docs]) * unused
        got = index.neighbours(seed, unused)
        assert set(got) == set(np.flatnonzero(scores)) and np.allclose(scores[got], np.sort(scores[got])[::-1])


def test_empty_table(spark):
    assert packing.pack_documents(spark.createDataFrame([], "doc_id long, text string"), PATH).count() == 0
