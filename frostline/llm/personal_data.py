"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words adjust their score."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.llm.tables import documents, in_batches
from frostline.llm.words import text_slices

# Kinds in the order in which spans with one start are listed.
KINDS = ["email", "ip", "card", "phone", "iban", "national_id"]
BASE_KINDS = KINDS[:4]

DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A run of digits is looked at from its start only: no match can begin inside it.
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Characters of a bank account number by its country.
IBAN_LENGTHS = {
    "AD": 24, "AE": 23, "AL": 28, "AT": 20, "AZ": 28, "BA": 20, "BE": 16, "BG": 22, "BH": 22, "BR": 29, "CH": 21,
    "CR": 22, "CY": 28, "CZ": 24, "DE": 22, "DK": 18, "DO": 28, "EE": 20, "ES": 24, "FI": 18, "FO": 18, "FR": 27,
    "GB": 22, "GE": 22, "GI": 23, "GL": 18, "GR": 27, "GT": 28, "HR": 21, "HU": 28, "IE": 22, "IL": 23, "IS": 26,
    "IT": 27, "JO": 30, "KW": 30, "KZ": 20, "LB": 28, "LI": 21, "LT": 20, "LU": 20, "LV": 21, "MC": 27, "MD": 24,
    "ME": 22, "MK": 19, "MR": 27, "MT": 31, "MU": 30, "NL": 18, "NO": 15, "PK": 24, "PL": 28, "PS": 29, "PT": 25,
    "QA": 29, "RO": 24, "RS": 22, "SA": 24, "SE": 24, "SI": 19, "SK": 24, "SM": 27, "TN": 24, "TR": 26, "UA": 29,
    "VG": 24, "XK": 20,
}
IBAN_START = re.compile(r"(?<![A-Za-z0-9])([A-Z]{2})[0-9]{2}(?= ?[A-Z0-9])")
NATIONAL_ID = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")
NOT_DIGITS = re.compile(r"[^0-9]+")

# How sure a confirmed span is without its context.
SCORES = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.6, "iban": 0.9, "national_id": 0.3}
# Words that raise a span's score when they stand near it, and words that lower it.
CONTEXT = {
    "email": ("mail", "contact", "write"), "ip": ("ip", "address", "host", "login"),
    "card": ("card", "visa", "mastercard", "amex", "credit", "payment"),
    "phone": ("phone", "call", "tel", "mobile", "fax"), "iban": ("iban", "bank", "account", "transfer"),
    "national_id": ("ssn", "social", "security", "taxpayer"),
}
DOUBT = ("example", "sample", "version", "order", "invoice", "isbn")
CONTEXT_CHARS, RAISE, LOWER = 40, 0.3, 0.2
# Spans of the added kinds need this score; the base kinds need only their pattern and check.
LEAST_SCORE = 0.5
WORD = re.compile(r"[a-z]+")


def luhn(digits: str) -> bool:
    """The checksum of payment cards."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def mod_97(iban: str) -> bool:
    """The checksum of bank account numbers: letters count as 10 to 35, the first four characters go last."""
    return int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1


def ibans(text: str) -> Iterator[tuple[int, int]]:
    """Account numbers of their country's length, together or in groups of four, that pass their checksum."""
    end = 0
    for m in IBAN_START.finditer(text):
        length = IBAN_LENGTHS.get(m[1])
        if length is None or m.start() < end:
            continue
        for stop in (m.start() + length, m.start() + length + (length - 1) // 4):
            number = text[m.start():stop]
            groups = number.split(" ")
            whole = len(groups) == 1 or all(len(g) == 4 for g in groups[:-1])
            plain = "".join(groups)
            if (whole and len(plain) == length and plain.isascii() and plain.isalnum() and plain.isupper()
                    and not text[stop:stop + 1].isalnum() and mod_97(plain)):
                end = stop
                yield m.start(), stop
                break


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses, looked for at each @ so that long runs of letters cost nothing."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and (text[start - 1].isascii() and (text[start - 1].isalnum() or text[start - 1] in "._%+-")):
            start -= 1
        found = DOMAIN.match(text, at) if start < at else None
        if found:
            end = found.end()
            yield start, end
        at = text.find("@", max(end, at + 1))


def proposed(text: str) -> Iterator[tuple[str, int, int]]:
    """Spans that fit their pattern and pass its check."""
    for start, end in emails(text):
        yield "email", start, end
    for m in IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            yield "ip", *m.span()
    for m in CARD.finditer(text):
        if 14 <= len(m[0]) and 14 <= len(digits := NOT_DIGITS.sub("", m[0])) <= 19 and luhn(digits):
            yield "card", *m.span()
    if "+" in text:
        for m in PHONE.finditer(text):
            if 10 <= len(NOT_DIGITS.sub("", m[0])) <= 15:
                yield "phone", *m.span()
    for start, end in ibans(text):
        yield "iban", start, end
    for m in NATIONAL_ID.finditer(text):
        yield "national_id", *m.span()


def score(text: str, kind: str, start: int, end: int) -> float:
    """The kind's own score, more with a fitting word nearby, less with a doubtful one."""
    near = f"{text[max(0, start - CONTEXT_CHARS):start]} {text[end:end + CONTEXT_CHARS]}".lower()
    words = set(WORD.findall(near))
    sure = SCORES[kind] + RAISE * bool(words & set(CONTEXT[kind])) - LOWER * bool(words & set(DOUBT))
    return round(min(1.0, max(0.0, sure)), 2)


def spans_of(text: str | None) -> list[dict]:
    """kind, start, end, score of each find, by start and then kind; offsets count characters."""
    text = text or ""
    found = [{"kind": k, "start": a, "end": b, "score": score(text, k, a, b)} for k, a, b in proposed(text)]
    found = [x for x in found if x["kind"] in BASE_KINDS or x["score"] >= LEAST_SCORE]
    return sorted(found, key=lambda x: (x["start"], KINDS.index(x["kind"])))


SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """doc_id, spans (array of kind, start, end, score) for every document of ``docs`` (doc_id, text).

    Null and empty texts have an empty array.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            spans = [spans_of(text) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, SPANS)], ["doc_id", "spans"])

    return docs.select(F.col("doc_id").cast("long"), "text").transform(
        in_batches, run, "doc_id long, spans array<struct<kind:string,start:bigint,end:bigint,score:double>>")


def personal_data_job(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of personal data by kind for every document, its spans with their scores, and a hash of those of the base kinds."""
    found = find_personal_data(documents(spark, folder))
    base = F.filter("spans", lambda s: s["kind"].isin(BASE_KINDS))
    listed = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, BASE_KINDS), F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"), *map(count, KINDS[4:]), F.col("spans.score").alias("scores"))
