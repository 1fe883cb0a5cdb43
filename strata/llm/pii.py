"""Personal data in texts: patterns propose, checksums confirm, nearby words weigh.

Every proposal is a span of code points with a kind and a score.  Card numbers
must pass the Luhn test and account numbers (IBAN) the mod-97 test.  What national ids
and access keys look like is no proof, so words nearby decide whether they are reported.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from strata.llm.tables import texts

#: Kinds whose every confirmed match is reported, in the order of ties.
BASE_KINDS = ("email", "ip", "card", "phone")
#: Kinds reported only from ``min_score`` on.
SCORED_KINDS = ("iban", "national_id", "access_key")
KINDS = BASE_KINDS + SCORED_KINDS

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: Stretches that can hold an address or number; all matches below lie inside one.
NUMERIC = re.compile(r"[0-9+][0-9 ().+-]{6,}")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
IBAN = re.compile(r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)\b")
NATIONAL_ID = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")
ACCESS_KEY = re.compile(r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{16,}")

#: Words before a span that speak for its kind, and words that speak against any.
FOR = {
    "email": {"email", "mail", "contact", "write"},
    "ip": {"ip", "address", "host", "server", "client"},
    "card": {"card", "credit", "debit", "visa", "mastercard", "payment"},
    "phone": {"phone", "call", "tel", "mobile", "fax", "contact"},
    "iban": {"iban", "account", "bank", "transfer", "konto"},
    "national_id": {"ssn", "social", "security", "taxpayer", "identity", "citizen"},
    "access_key": {"key", "secret", "token", "password", "credential", "credentials", "apikey", "bearer"},
}
AGAINST = {"version", "example", "sample", "isbn", "order", "serial"}
PRIOR = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.6, "iban": 0.6, "national_id": 0.4, "access_key": 0.4}
CONTEXT_CHARS, CONTEXT_STEP = 40, 0.2
WORD = re.compile(r"[a-z]+")


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = ord(d) - 48
        if i % 2:
            n = n * 2 - 9 * (n > 4)
        total += n
    return total % 10 == 0


def mod97(account: str) -> bool:
    """Whether the check digits of an IBAN are right."""
    moved = account[4:] + account[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        begin = at
        while begin > done and text[begin - 1] in LOCAL:
            begin -= 1
        found = DOMAIN.match(text, at + 1) if begin < at else None
        if found:
            yield begin, found.end()
            done = found.end()
        at = text.find("@", max(at + 1, done))


def _proposals(text: str) -> Iterator[tuple[int, int, str]]:
    for begin, end in _emails(text):
        yield begin, end, "email"
    for stretch in NUMERIC.finditer(text):
        begin, end = stretch.span()
        for m in IP.finditer(text, begin, end):
            if all(len(part.lstrip("0")) <= 3 and int(part[-4:]) <= 255 for part in m[0].split(".")):
                yield m.start(), m.end(), "ip"
        for m in CARD.finditer(text, begin, end):
            digits = m[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and luhn(digits):
                yield m.start(), m.end(), "card"
        for m in PHONE.finditer(text, begin, end):
            if 9 <= sum("0" <= c <= "9" for c in m[0]) <= 15:
                yield m.start(), m.end(), "phone"
        for m in NATIONAL_ID.finditer(text, begin, end):
            yield m.start(), m.end(), "national_id"
    for m in IBAN.finditer(text):
        found = m[0]
        while len(found) > 14:
            if mod97(found.replace(" ", "")):
                yield m.start(), m.start() + len(found), "iban"
                break
            found = found.rpartition(" ")[0]
    for m in ACCESS_KEY.finditer(text):
        found = m[0]
        if any("0" <= c <= "9" for c in found) and not found.islower() and not found.isupper():
            yield m.start(), m.end(), "access_key"


def find_personal_data(text: str, min_score: float = 0.5) -> list[tuple[int, int, str, float]]:
    """``(start, end, kind, score)`` of all personal data in ``text``, by start and then kind.

    A word for the kind shortly before a span raises its score, one against personal data lowers it.
    Base kinds are reported whatever their score, others from ``min_score`` on.
    """
    found = []
    for begin, end, kind in _proposals(text):
        near = set(WORD.findall(text[max(0, begin - CONTEXT_CHARS) : begin].lower()))
        score = PRIOR[kind] + CONTEXT_STEP * (bool(near & FOR[kind]) - bool(near & AGAINST))
        if kind in BASE_KINDS or score >= min_score:
            found.append((begin, end, kind, min(1.0, score)))
    return sorted(found, key=lambda x: (x[0], KINDS.index(x[2])))


SPAN = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])


def personal_data(
    docs: DataFrame, min_score: float = 0.5, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id, spans`` for each document: its personal data as ``kind, start, end, score``.

    Spans count code points, the end being exclusive.  The scan is linear in the
    text, keeps no state between documents and needs no shuffle.  NULL and empty
    texts have no spans; repeated rows get equal results.
    """
    rows = texts(docs, id_col, text_col)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [
                [{"kind": k, "start": a, "end": b, "score": s} for a, b, k, s in find_personal_data(text.as_py(), min_score)]
                for text in batch.column("text")
            ]
            yield pa.record_batch([batch.column("doc_id"), pa.array(spans, pa.list_(SPAN))], ["doc_id", "spans"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(
        scan, f"doc_id {kind}, spans array<struct<kind: string, start: bigint, end: bigint, score: double>>"
    )
