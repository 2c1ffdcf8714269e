"""Personal data in texts: patterns propose, checksums confirm, context weighs.

Every kind has a pattern for what it may look like, a test that its digits or
letters must pass, and a score. Words around a span that speak for its kind raise
the score, words that speak against it lower it. All patterns read a text once
from front to back, however long it is and whatever it repeats.
"""

from __future__ import annotations

import re
import string
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "nir", "ssn")
SPANS = "array<struct<start:int,kind:int,end:int,score:double>>"
SURE = 0.6  # score from which a span of the other kinds counts as personal data
CONTEXT_CHARS = 48
CONTEXT_WEIGHT = 0.3

NAME_CHARS = string.ascii_letters + string.digits + "._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# A run of digits that begins no address is passed over as a whole.
IP = re.compile(r"[0-9]++(\.[0-9]++\.[0-9]++\.[0-9]++)?+")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
IBAN = re.compile(r"(?<![A-Za-z0-9])(?=([A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30}))")
NIR = re.compile(r"(?<![0-9])[12]\x20?[0-9]{2}\x20?[0-9]{2}\x20?[0-9]{2}\x20?[0-9]{3}\x20?[0-9]{3}\x20?[0-9]{2}(?![0-9])")
SSN = re.compile(r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])")

# Length of an international bank account number by country.
IBAN_LENGTHS = {
    "AT": 20, "BE": 16, "BG": 22, "CH": 21, "CY": 28, "CZ": 24, "DE": 22, "DK": 18, "EE": 20, "ES": 24, "FI": 18, "FR": 27,
    "GB": 22, "GR": 27, "HR": 21, "HU": 28, "IE": 22, "IS": 26, "IT": 27, "LI": 21, "LT": 20, "LU": 20, "LV": 21, "MC": 27,
    "MT": 31, "NL": 18, "NO": 15, "PL": 28, "PT": 25, "RO": 24, "SE": 24, "SI": 19, "SK": 24, "TR": 26}

# Per kind: score without context, words that speak for it, words that speak against it.
CONTEXT = {
    "email": (0.9, {"email", "mail", "contact", "correo", "courriel"}, {"example", "noreply"}),
    "ip": (0.6, {"ip", "address", "host", "server", "client", "login", "adresse", "servidor"}, {"version", "release", "section", "v"}),
    "card": (0.7, {"card", "credit", "visa", "mastercard", "payment", "karte", "carte", "tarjeta"}, {"isbn", "serial", "order", "tracking", "id"}),
    "phone": (0.7, {"phone", "call", "tel", "mobile", "fax", "telefon", "handy", "téléphone", "teléfono"}, {"score", "degrees"}),
    "iban": (0.9, {"iban", "account", "bank", "konto", "compte", "cuenta"}, set()),
    "nir": (0.6, {"nir", "sécurité", "sociale", "insee"}, {"isbn", "serial", "order"}),
    "ssn": (0.4, {"ssn", "social", "security", "taxpayer"}, {"part", "model", "order"}),
}
_WORDS = re.compile(r"[^\W\d_]+")


def luhn(digits: str) -> bool:
    """Whether every second digit from the right, doubled, and the others add up to a multiple of ten."""
    total = sum(map(int, digits[-1::-2])) + sum((0, 2, 4, 6, 8, 1, 3, 5, 7, 9)[int(d)] for d in digits[-2::-2])
    return total % 10 == 0


def iban_end(text: str, start: int, end: int) -> int | None:
    """End of the account number that begins at ``start``, or None if length or remainder are wrong."""
    length, number, at = IBAN_LENGTHS.get(text[start:start + 2]), "", start
    while length and at < end and len(number) < length:
        number += text[at].strip()
        at += 1
    if not length or len(number) < length or text[at:at + 1].isalnum():
        return None
    return at if int("".join(str(int(c, 36)) for c in number[4:] + number[:4])) % 97 == 1 else None


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        name = text[done:at]
        start = len(name.rstrip(NAME_CHARS)) + done
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        done = domain.end() if domain else at + 1
        at = text.find("@", done)


def _byte(number: str) -> bool:
    number = number.lstrip("0")
    return len(number) < 4 and int(number or 0) < 256


def _proposed(text: str) -> Iterator[tuple[str, int, int]]:
    """Confirmed spans, kind by kind."""
    for start, end in _emails(text):
        yield "email", start, end
    if "." in text:
        for m in IP.finditer(text):
            if m[1] and all(map(_byte, m[0].split("."))):
                yield "ip", *m.span()
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and luhn(digits):
            yield "card", *m.span()
    for m in PHONE.finditer(text):
        if 9 <= sum(map(m[0].count, string.digits)) <= 15:
            yield "phone", *m.span()
    for m in IBAN.finditer(text):
        end = iban_end(text, *m.span(1))
        if end:
            yield "iban", m.start(), end
    for m in NIR.finditer(text):
        digits = m[0].replace(" ", "")
        if int(digits[:13]) % 97 == 97 - int(digits[13:]):
            yield "nir", *m.span()
    for m in SSN.finditer(text):
        yield "ssn", *m.span()


def score(text: str, kind: str, start: int, end: int) -> float:
    """How sure a confirmed span is, from 0 to 1, by the words around it."""
    base, good, bad = CONTEXT[kind]
    around = text[max(0, start - CONTEXT_CHARS):start] + " " + text[end:end + CONTEXT_CHARS // 2]
    words = set(_WORDS.findall(around.lower()))
    return min(1.0, max(0.0, round(base + CONTEXT_WEIGHT * (bool(words & good) - bool(words & bad)), 2)))


def find_spans(text: str) -> list[tuple[int, int, int, float]]:
    """(start, number of the kind, end, score) of all personal data, in that order."""
    return sorted((start, KINDS.index(kind), end, score(text, kind, start, end)) for kind, start, end in _proposed(text))


def _over(find: Callable) -> Callable:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))
        for batch in batches:
            spans = [[dict(zip(("start", "kind", "end", "score"), s)) for s in find(t or "")] for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, types)], names=["id", "found"])
    return scan


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return the id and ``found`` for every row: start, kind (place in ``KINDS``), end and score of each span.

    Places count code points, and ``end`` is exclusive. A null text counts as
    empty and has no spans. Repeated rows give repeated results; other columns are
    ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    found = texts.mapInArrow(_over(find_spans), f"id {texts.schema['id'].dataType.simpleString()}, found {SPANS}")
    return found.withColumnRenamed("id", id_col)


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def count_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return id, a count per base kind, base_sha256 and spans for every row.

    Spans of the base kinds always count, those of the others from a score of
    ``SURE`` on. ``base_sha256`` is the hash of the listed base spans. Nulls,
    repeated rows and other columns are treated as in ``find_personal_data``.
    """
    def of_kind(number: int) -> Column:
        return F.filter("found", lambda s: s["kind"] == number)

    base = F.filter("found", lambda s: s["kind"] < len(BASE_KINDS))
    sure = F.filter("found", lambda s: (s["kind"] < len(BASE_KINDS)) | (s["score"] >= SURE))
    counts = [F.size(of_kind(i)).cast("long").alias(f"n_{kind}") for i, kind in enumerate(BASE_KINDS)]
    return find_personal_data(docs, id_col, text_col).select(
        id_col, *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(sure).alias("spans"))
