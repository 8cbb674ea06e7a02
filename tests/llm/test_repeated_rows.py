"""Corpus jobs against plain Python on random texts, in which some documents occur in several rows."""

import collections
import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from frostline.llm import contamination, exact_dedup, line_dedup, mixing, personal_data

SPACE = " \t\n\x0b\x0c\r"


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """A folder with a documents table, and its texts by doc_id.  The texts are made up for these tests."""
    rng = random.Random(5)
    lines = ["", " ", "Über uns", "home | about", " HOME | about\t", "é x", "a  b", "a b", "x" * 300]
    rows = [(i, "\n".join(rng.choices(lines, k=rng.randrange(5))) if i % 17 else None, rng.choice(["a", "b", None]))
            for i in range(120)]
    rows += [(200 + i, f"only here {i % 9}\nand {i}", "c") for i in range(9)]
    repeated = [rows[3], rows[17], rows[40], rows[40], (rows[41][0], "\x7f other text", "b"), rows[-1]]
    folder = str(tmp_path_factory.mktemp("corpus"))
    (spark.createDataFrame(rows + repeated, "doc_id long, text string, source string").repartition(5)
     .withColumns({c: F.lit("x") for c in ("row", "id", "slot_row", "slot_bits", "n")})
     .write.parquet(f"{folder}/documents.parquet"))
    texts = {}
    for i, text, source in sorted(rows + repeated, key=lambda r: (r[0], r[1] is not None, r[1] or "")):
        texts.setdefault(i, (text or "", source))
    return folder, texts


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_exact_duplicates(spark, corpus):
    folder, texts = corpus
    plain = {i: re.sub(r"[\x20\x09-\x0D]+", " ", t) for i, (t, _) in texts.items()}
    groups = collections.defaultdict(list)
    for i, text in plain.items():
        groups[text].append(i)
    want = sorted((i, min(groups[t]), len(groups[t]), min(groups[t]) == i, sha(t)) for i, t in plain.items())
    got = exact_dedup.exact_dedup_job(spark, folder).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
    assert sorted(map(tuple, got.collect())) == want


def test_common_lines(spark, corpus):
    folder, texts = corpus
    key = lambda line: "".join(c.lower() if c.isascii() else c for c in line.strip(SPACE))
    found = collections.Counter(k for t, _ in texts.values() for k in {key(x) for x in t.split("\n")} if k)
    want = []
    for i, (text, _) in texts.items():
        kept = [x for x in text.split("\n") if not key(x) or found[key(x)] < 10]
        want.append((i, text.count("\n") + 1, text.count("\n") + 1 - len(kept), sha("\n".join(kept))))
    got = line_dedup.line_dedup_job(spark, folder).select("doc_id", "n_lines", "n_dropped", "kept_sha256")
    assert sorted(map(tuple, got.collect())) == sorted(want)


@pytest.mark.parametrize("block_bytes", [1 << 20, 40])
def test_benchmark_passages(spark, tmp_path, monkeypatch, block_bytes):
    monkeypatch.setattr(contamination, "BLOCK_BYTES", block_bytes)  # the items in one block or in several
    rng = random.Random(3)
    text = lambda most: "".join(rng.choice(["a", "B", "é"]) + rng.choice([" ", "-", "\n"]) for _ in range(rng.randrange(most)))
    items = {f"q{i}": text(17) for i in range(7)} | {"short": "b, É? a A a", "none": " .", "null": None}
    texts = {i: text(60) + (items["q3"] if i % 3 else "") + text(60) for i in range(60)} | {60: None, 61: ""}
    rows = [*texts.items(), (4, texts[4]), (61, "")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(list(items.items()), "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c.isascii() else c for c in t or ""))
    want = []
    for i, words in ((i, split(t)) for i, t in texts.items()):
        hit, found = set(), set()
        for item, passage in ((k, split(t)) for k, t in items.items()):
            n = min(13, len(passage))
            windows = [passage[k:k + n] for k in range(len(passage) - n + 1)] if n else []
            for at in range(len(words) - n + 1):
                if words[at:at + n] in windows:
                    hit |= set(range(at, at + n))
                    found.add(item)
        want.append((i, len(words), len(hit), len(found), sha(",".join(sorted(found))), bool(hit) and 20 * len(hit) >= len(words)))
    got = contamination.contamination_job(spark, str(tmp_path)).select(
        "doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated")
    assert any(w[5] for w in want) and sorted(map(tuple, got.collect())) == want


def test_mix(spark, corpus, monkeypatch):
    folder, texts = corpus
    monkeypatch.setattr(mixing, "SHARD_SLOTS", 3)  # many shards, in several groups
    monkeypatch.setattr(mixing, "GROUP_SHARDS", 2)
    size = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t)) for i, (t, _) in texts.items()}
    got = mixing.source_mix_job(spark, folder).collect()
    assert {r.doc_id: r.size for r in got} == size and len(got) == len(size)
    assert all(r.taken <= 2 * r.size for r in got)
    again = mixing.source_mix_job(spark, folder).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, got))
    for source in {s for _, s in texts.values()}:
        rows = [r for r in got if texts[r.doc_id][1] == source]
        assert {r.source_size for r in rows} == {sum(r.size for r in rows)}
        assert abs(sum(r.taken for r in rows) - rows[0].target) <= 2 * mixing.BLOCK_WORDS


def test_shards_grow_in_number_only(spark, monkeypatch):
    monkeypatch.setattr(mixing, "SHARD_SLOTS", 10)
    monkeypatch.setattr(mixing, "GROUP_SHARDS", 4)
    plan = mixing.pd.DataFrame({"source_no": [0, 1], "n_blocks": [70, 30], "n_slots": [140, 15]})
    slots = mixing.mix_slots(spark, plan).collect()
    by_shard = collections.defaultdict(list)
    for r in slots:
        by_shard[r.shard].append(r.position)
    assert len(by_shard) == 16 and all(sorted(p) == list(range(len(p))) and len(p) <= 10 for p in by_shard.values())
    times = collections.Counter((r.source_no, r.block_no) for r in slots)
    assert [times[0, b] for b in range(70)] == [2] * 70
    assert sum(times[1, b] for b in range(30)) == 15 and max(times[1, b] for b in range(30)) == 1


def test_personal_data(spark, tmp_path):
    # Strings made up of the characters that the patterns look at.
    rng = random.Random(11)
    parts = ["@", ".", "+", "-", " ", "(", ")", "a", "B", "é", "12", "255", "256", "10.0.0.1", "4111111111111111", "+1 555 010 9999",
             "x@y.zz", "0", "7", "\n"]
    texts = {i: "".join(rng.choices(parts, k=rng.randrange(14))) for i in range(3000)}
    luhn = lambda d: sum(int(c) if k % 2 == 0 else sum(divmod(2 * int(c), 10)) for k, c in enumerate(reversed(d))) % 10 == 0
    digits = lambda s: re.sub("[^0-9]", "", s)
    kinds = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda s: 14 <= len(digits(s)) <= 19 and luhn(digits(s))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 10 <= len(digits(s)) <= 15),
    ]
    want = {}
    for i, text in texts.items():
        found = [(m.start(), k, kind, m.end()) for k, (kind, pattern, check) in enumerate(kinds)
                 for m in re.finditer(pattern, text) if check(m[0])]
        want[i] = sha(",".join(f"{kind}:{a}:{b}" for a, _, kind, b in sorted(found)))
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = personal_data.personal_data_job(spark, str(tmp_path)).collect()
    assert {r.doc_id: r.base_sha256 for r in got} == want
