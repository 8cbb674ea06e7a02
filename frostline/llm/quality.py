"""Document quality by co-training: a view of the words and a view of the page's metadata teach each other.

Both views are logistic regressions on the presence of hashed features.  The text view sees
words, word beginnings and word shapes; the metadata view sees source, language and layout
(lengths, lines, shares of capitals, symbols and repeats).  In each round both views score all
unlabelled documents; the other view learns from those that a view is surest of.  At the end both are calibrated on labelled documents that neither has learned from, joined,
and applied to every document.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.llm.tables import documents, in_batches, staged
from frostline.llm.words import WHITE_SPACE, byte_table, give_back_memory, split_words, text_slices

# The classifiers learn from at most so many labelled documents.
MOST_LABELLED = 20_000
# In round n a view teaches the other the n * TAUGHT surest good and bad documents of all, if it is this sure.
ROUNDS, SURE, TAUGHT = 3, 0.98, 500
TAUGHT_WEIGHT = 0.03  # of a document labelled by the other view, beside 1 for a given label
HELD_OUT = 4  # one labelled document in four calibrates
SLOTS = 1 << 20
# A feature counts if its share of good and of bad documents differ by so many standard errors.
LEAST_Z, LEAST_DOCUMENTS = 4.0, 3
STEPS, RATE, SHRINK = 300, 0.5, 1e-4
FIT_ROWS = 512
TICKS = 1 << 20  # entries of the table of texts and features that is filled at once

SHORT_BYTES = 128
CASED_WORDS = byte_table(WHITE_SPACE, lower=False)
PUNCTUATION = "".join(chr(c) for c in range(33, 127) if not chr(c).isalnum())
# Share of capitals, symbols and digits among the bytes of a text.
BYTE_KINDS = {"capitals": range(65, 91), "symbols": [*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)],
              "digits": range(48, 58)}


def _slots(values: pa.Array, kind: str) -> np.ndarray:
    """A feature slot for each string; equal strings of different kinds have different slots."""
    if not len(values):
        return np.empty(0, np.int64)
    key, coded = f"{kind:0<16}"[:16], values.dictionary_encode()
    hashes = pd.util.hash_array(np.asarray(coded.dictionary.to_pandas(), dtype=object), hash_key=key, categorize=False)
    return (hashes % np.uint64(SLOTS)).astype(np.int64)[coded.indices.to_numpy()]


def text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word codes of ``texts``, where each text starts, and the three slots of every distinct word."""
    codes, starts, distinct = split_words(texts, CASED_WORDS)
    plain = pc.utf8_lower(pc.utf8_trim(distinct, characters=PUNCTUATION))
    shape = distinct
    for letters, sign in ((r"\p{Lu}+", "A"), (r"[\p{Ll}\p{Lo}]+", "a"), (r"[0-9]+", "9")):
        shape = pc.replace_substring_regex(shape, letters, sign)
    return codes, starts, np.stack([_slots(plain, "word"), _slots(pc.utf8_slice_codeunits(plain, 0, 4), "begin"),
                                    _slots(shape, "shape")], axis=1)


def metadata_features(batch: pa.RecordBatch, codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A slot for each measure of each row."""
    n_words = np.diff(starts)
    again = np.concatenate([[0], np.cumsum(np.append(False, codes[1:] == codes[:-1]))]) if len(codes) else np.zeros(1)
    texts = pc.fill_null(batch.column("text").cast(pa.large_binary()), b"")
    counts = np.array([np.bincount(np.frombuffer(t.as_buffer(), np.uint8), minlength=128)[:128] if len(t.as_buffer())
                       else np.zeros(128, np.int64) for t in texts]).reshape(-1, 128)
    n_bytes = pc.binary_length(texts).to_numpy(zero_copy_only=False)
    tenths = lambda part, whole: np.round(20 * part / np.maximum(whole, 1)).astype(int)
    log = lambda n: np.round(np.log2(n + 1)).astype(int)
    measures = {"bytes": log(n_bytes), "lines": log(counts[:, 10]), "word_bytes": np.minimum(n_bytes // np.maximum(n_words, 1), 30),
                "line_words": log(n_words / (counts[:, 10] + 1)), "repeats": tenths(again[starts[1:]] - again[starts[:-1]], n_words),
                **{k: tenths(counts[:, list(v)].sum(axis=1), n_bytes) for k, v in BYTE_KINDS.items()}}
    # shares mean little in a few words, so short texts have features of their own
    short = ["short " if n < SHORT_BYTES else "" for n in n_bytes]
    columns = [_slots(pa.array([f"{s}{v}" for s, v in zip(short, values)], pa.string()), name)
               for name, values in measures.items()]
    for name in ("source", "lang"):
        columns.append(_slots(pc.fill_null(batch.column(name).cast(pa.string()), "\0"), name))
    return np.stack(columns, axis=1)


class View:
    """Logistic regression on the presence of features."""

    def __init__(self, rows: list[np.ndarray], good: np.ndarray, weight: np.ndarray):
        """``weight`` says how much each row counts in the fit."""
        n_good, n_bad = weight[good].sum(), weight[~good].sum()
        in_good, in_bad = np.zeros((2, SLOTS))
        for row, label, w in zip(rows, good.tolist(), weight.tolist()):
            np.add.at(in_good if label else in_bad, row, w)
        share = np.minimum((in_good + in_bad) / weight.sum(), 1)
        error = np.sqrt(share * (1 - share) * (1 / n_good + 1 / n_bad)) + 1e-9
        used = (np.abs(in_good / n_good - in_bad / n_bad) >= LEAST_Z * error) & (in_good + in_bad >= LEAST_DOCUMENTS)
        number = (np.cumsum(used) - 1).astype(np.int32)
        rows = [number[row[used[row]]] for row in rows]
        blocks = []  # of rows, since each step makes several arrays of a block's size
        for first in range(0, len(rows), FIT_ROWS):
            part = rows[first:first + FIT_ROWS]
            blocks.append((slice(first, first + len(part)), np.repeat(np.arange(len(part)), [*map(len, part)]), np.concatenate(part)))
        weights, self.bias = np.zeros(used.sum()), float(np.log(n_good / n_bad))
        squares, bias_square = np.full(len(weights), 1e-8), 1e-8
        for _ in range(STEPS):
            sums = np.concatenate([np.bincount(of_row, weights[slots], part.stop - part.start)
                                   for part, of_row, slots in blocks]) + self.bias
            off = (1 / (1 + np.exp(-np.clip(sums, -30, 30))) - good) * weight
            slope = SHRINK * weights
            for part, of_row, slots in blocks:
                slope += np.bincount(slots, off[part][of_row], len(weights)) / len(rows)
            squares += slope ** 2
            bias_square += off.mean() ** 2
            weights -= RATE * slope / np.sqrt(squares)
            self.bias -= RATE * off.mean() / np.sqrt(bias_square)
        self.weights = np.zeros(SLOTS, np.float32)
        self.weights[used] = weights
        self.scale, self.shift = 1.0, 0.0

    def raw(self, rows: list[np.ndarray]) -> np.ndarray:
        return np.array([self.weights[row].sum(dtype=np.float64) for row in rows]) + self.bias

    def calibrate(self, rows: list[np.ndarray], good: np.ndarray) -> None:
        (self.scale,), self.shift = fitted(self.raw(rows)[:, None], good)


def fitted(inputs: np.ndarray, good: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic regression on a few numbers, by Newton's method with a slight pull to 0."""
    x = np.column_stack([inputs, np.ones(len(inputs))])
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w))
        w -= np.linalg.solve(hessian, x.T @ (p - good) + 0.1 * w)
    return w[:-1], float(w[-1])


VIEWS = ["words", "page"]


class Lessons:
    """Features of labelled documents, ``good``, and which ones are ``held`` back to calibrate."""

    def __init__(self, known: pd.DataFrame):
        self.good, self.held = known["good"].to_numpy(bool), known["held"].to_numpy(bool)
        self.rows = {v: [np.frombuffer(x, "<i4") for x in known[v]] for v in VIEWS}

    def enough(self) -> bool:
        return all((self.good[part] == label).any() for part in (self.held, ~self.held) for label in (True, False))

    def _part(self, view: str, mask: np.ndarray) -> list[np.ndarray]:
        return [x for x, m in zip(self.rows[view], mask) if m]

    def model(self, taught: dict[str, pd.DataFrame]) -> QualityModel:
        """Fit each view to the labelled documents and those that the other view has labelled for it."""
        good, held, views = self.good, self.held, []
        for v in VIEWS:
            view = View(self._part(v, ~held) + [np.frombuffer(x, "<i4") for x in taught[v][v]],
                        np.concatenate([good[~held], taught[v]["good"].to_numpy(bool)]),
                        np.repeat([1.0, TAUGHT_WEIGHT], [(~held).sum(), len(taught[v])]))
            view.calibrate(self._part(v, held), good[held])
            views.append(view)
        give_back_memory()
        both = np.column_stack([w.raw(self._part(v, held)) * w.scale + w.shift for w, v in zip(views, VIEWS)])
        return QualityModel(views, *fitted(both, good[held]))


def present_sums(weights: np.ndarray, codes: np.ndarray, starts: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """The weights of all features that a text has, summed for each text; see ``text_features``.

    Texts tick their features off in a table with a column for each weight that isn't 0 and one for all others.
    """
    used = np.flatnonzero(weights)
    width, values = len(used) + 1, np.append(weights[used], 0)
    column = np.full(len(weights), len(used))
    column[used] = np.arange(len(used))
    columns, sums = column[slots], np.zeros(len(starts) - 1)
    step = max(TICKS // width, 1)
    for first in range(0, len(sums), step):
        ends = starts[first:first + step + 1]
        n, part = len(ends) - 1, codes[ends[0]:ends[-1]]
        row = np.repeat(np.arange(n) * width, np.diff(ends))
        ticked = np.zeros(n * width, bool)
        for of_word in columns.T:
            ticked[row + of_word[part]] = True
        seen = np.flatnonzero(ticked)
        sums[first:first + n] = np.bincount(seen // width, values[seen % width], n)
    return sums


class QualityModel:
    """Two calibrated views and how they are joined.  Without views every document is good."""

    def __init__(self, views: list[View], joined: np.ndarray | None = None, shift: float = 0.0):
        self.views, self.joined, self.shift = views, joined, shift

    def scores(self, batch: pa.RecordBatch) -> list[np.ndarray]:
        """The chance that each row is good: by its words, by its metadata, and by both."""
        if not self.views:
            return [np.ones(len(batch))] * 3
        words, page = self.views
        codes, starts, slots = text_features(batch.column("text"))
        raw = [present_sums(words.weights, codes, starts, slots) + words.bias,
               page.weights[metadata_features(batch, codes, starts)].sum(axis=1) + page.bias]
        sure = np.column_stack([r * v.scale + v.shift for r, v in zip(raw, self.views)])
        return [1 / (1 + np.exp(-np.clip(x, -30, 30))) for x in (sure[:, 0], sure[:, 1], sure @ self.joined + self.shift)]


def labelled(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, good (null: not labelled) of every document."""
    marks = labels.groupBy("doc_id").agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    good = (F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)
    known = marks.where("quality is not null").select("doc_id", good.alias("good"))
    return docs.select("doc_id").where("doc_id is not null").join(known, "doc_id", "left")


def learning_features(docs: DataFrame, chosen: DataFrame) -> pd.DataFrame:
    """words and page (feature slots) of the ``chosen`` documents with their other columns; a bounded choice."""
    others = [c for c in chosen.columns if c != "doc_id"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            codes, starts, slots = text_features(batch.column("text"))
            page = metadata_features(batch, codes, starts).astype("<i4")
            words = [np.unique(slots[codes[a:b]]).astype("<i4").tobytes() for a, b in zip(starts[:-1], starts[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(words, pa.binary()), pa.array([p.tobytes() for p in page], pa.binary()),
                 *[batch.column(c) for c in others]], ["doc_id", "words", "page", *others])

    rows = docs.select(F.col("doc_id").cast("long"), "text", "source", "lang").join(F.broadcast(chosen), "doc_id")
    schema = ", ".join(["doc_id long, words binary, page binary", *[f"{c} {chosen.schema[c].dataType.simpleString()}" for c in others]])
    # in one order, so that the model doesn't depend on how the rows were dealt out
    return rows.transform(in_batches, run, schema).toPandas().sort_values(["doc_id", *others], ignore_index=True)


def scored(docs: DataFrame, model: QualityModel) -> DataFrame:
    """doc_id and the chances that it is good: by its words, by its page, and by both."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, model.scores(batch))],
                                             ["doc_id", "text_score", "page_score", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text", "source", "lang").transform(
        in_batches, run, "doc_id long, text_score double, page_score double, score double")


def trained_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Learn from the labels, then let each view label the documents that it is surest of for the other one."""
    marks = staged(labelled(docs, labels), "labels")
    mixed = F.xxhash64("doc_id")
    held = (F.pmod(mixed, F.lit(HELD_OUT)) == 0).alias("held")
    known = marks.where("good is not null").orderBy(mixed, "doc_id").limit(MOST_LABELLED).select("doc_id", "good", held)
    lessons = Lessons(learning_features(docs, known))
    if not lessons.enough():
        return QualityModel([])
    model = lessons.model({v: pd.DataFrame({v: [], "good": []}) for v in VIEWS})
    for turn in range(1, ROUNDS + 1):
        # every text is scored where it is read; only scores are joined
        scores = staged(scored(docs, model).join(marks.where("good is null").select("doc_id"), "doc_id", "left_semi"), "round")
        surest = []
        for learner, score, own in zip(VIEWS[::-1], ("text_score", "page_score"), ("page_score", "text_score")):
            for good, sure in ((True, F.col(score)), (False, 1 - F.col(score))):
                agrees = (F.col(own) >= 0.5) == good  # a page can't show that its words are an insult
                surest.append(scores.where((sure >= SURE) & agrees).orderBy(sure.desc(), mixed, "doc_id").limit(TAUGHT * turn)
                              .select("doc_id", F.lit(learner).alias("learner"), F.lit(good).alias("good")))
        taught = learning_features(docs, reduce(DataFrame.unionByName, surest))
        model = lessons.model({v: taught[taught["learner"] == v] for v in VIEWS})
        del taught
        give_back_memory()
    return model


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, text_score, page_score, score, keep for every document of ``docs`` (doc_id, text, source, lang).

    ``labels`` has doc_id, quality and toxic (0 or 1); a good document has quality and isn't toxic.
    Scores are chances of being good, and ``keep`` is a score of at least a half.  A null text
    counts as empty; without labels of both kinds every score is 1.
    """
    return scored(docs, trained_model(docs, labels)).withColumn("keep", F.col("score") >= 0.5)


def quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of every document."""
    return quality_scores(documents(spark, folder), spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet"))
