"""Token alignment against a plain reading of both tokenizers, on texts made up for these tests."""

import collections
import random

from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.decoders import ByteLevel

from frostline.llm.alignment import token_alignment
from frostline.llm.encoding import tokenizer_path

PATHS = tokenizer_path(), tokenizer_path("piece_bpe_32k.model")


def plain_alignment(texts):
    """For each text its groups and links, one text at a time and without cutting it into words."""
    a, b = Tokenizer.from_file(PATHS[0]), SentencePieceProcessor(model_file=PATHS[1])
    a.encode_special_tokens = True
    to_byte = {a.id_to_token(i): i for i in range(256)}
    assert len(to_byte) == 256
    out = []
    for text in texts:
        ids_a, ids_b = (a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
        size_a = [len(a.id_to_token(i)) for i in ids_a]  # a character stands for a byte
        spelt_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else
                   b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
        if not text or b"".join(spelt_b) != (" " + text).encode() or ByteLevel().decode([a.id_to_token(i) for i in ids_a]) != " " + text:
            out.append((0, 0, "", []))
            continue
        ends_a = {sum(size_a[:k + 1]): k for k in range(len(ids_a))}
        ends_b = {sum(map(len, spelt_b[:k + 1])): k for k in range(len(ids_b))}
        groups, links, last = [], [], (0, 0)
        for end in sorted(ends_a.keys() & ends_b.keys()):
            k, m = ends_a[end] + 1, ends_b[end] + 1
            groups.append(",".join(map(str, ids_a[last[0]:k])) + "|" + ",".join(map(str, ids_b[last[1]:m])))
            links.append((ids_a[k - 1], ids_b[m - 1]))
            last = k, m
        out.append((len(ids_a), len(ids_b), ";".join(groups), links))
    return out


def test_alignment_matches_whole_texts(spark):
    rng = random.Random(3)
    parts = ["the", "The ", " token", "izer", "\n", "\n\n", " ", "  ", "\t", "été", "<|endoftext|>", "</s>", "don't",
             "123", "日本", "▁", " ", "!?", "a b c"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(300)] + [None, "", " ", "the the", "the the"]
    texts.append("the token " * 20_000 + "end")
    rows = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").withColumns(
        {c: F.lit("x") for c in ("radix", "pairs", "groups", "n")})
    aligned, links, scores = token_alignment(rows.repartition(4), *PATHS)
    got = {r.doc_id: (r.n_a, r.n_b, r.groups, r.n_links, r.n_best or 0, r.count_sum or 0)
           for r in aligned.join(scores, "doc_no", "left").collect()}
    want = plain_alignment(texts[:-1])
    want.append(want_long := tuple(got[len(texts) - 1][:3]) + ([],))
    assert want_long[0] == 40_001
    counts = collections.Counter(link for *_, found in want for link in found)
    the, token = plain_alignment(["the token"])[0][3]
    counts.update({the: 20_000, token: 20_000, plain_alignment(["end"])[0][3][0]: 1})
    most = collections.Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    for i, (n_a, n_b, groups, found) in enumerate(want[:-1]):
        assert got[i] == (n_a, n_b, groups, len(found), sum(counts[x] == most[x[1]] for x in found), sum(counts[x] for x in found))
    assert {(r.a_id, r.b_id): (r.n, r.is_best) for r in links.collect()} == {x: (n, n == most[x[1]]) for x, n in counts.items()}


def test_empty_table(spark):
    assert [df.count() for df in token_alignment(spark.createDataFrame([], "doc_id long, text string"), *PATHS)] == [0, 0, 0]
