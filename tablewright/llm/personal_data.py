"""Find personal data in texts by patterns, checksums and the words nearby.

Patterns propose spans.  Where the kind has a checksum, it must hold: Luhn for
card numbers, mod 97 for bank accounts.  A span then starts with the score of
its kind, which words just before it raise or lower.

Plain forms of e-mail and network addresses, card numbers and international
telephone numbers are always kept.  Other forms (a card number within a row of
numbers, a local telephone number, a spelled-out e-mail address, bank account
and social security numbers) need a score of at least ``LEAST``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Kinds of spans, in the order in which they are returned.
KINDS = ("email", "ip", "card", "phone", "iban", "ssn")
#: Other than plain forms need this score.
LEAST = 0.5
#: Characters before a span that are searched for telling words.
NEARBY = 40

SPANS = "array<struct<kind:string,start:long,end:long,score:double,plain:boolean>>"

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile("[0-9]")

#: Patterns of other forms, and the score of a match whose checksum holds.
_OTHER = (
    ("email", 0.6, re.compile(r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64} ?[\[(]at[\])] ?[A-Za-z0-9-]{1,63}(?: ?(?:\.|[\[(]dot[\])]) ?[A-Za-z0-9-]{1,63}){1,8}", re.IGNORECASE)),
    ("card", 0.5, re.compile(r"(?<![0-9])(?:[3-6][0-9]{12,18}|[3-6][0-9]{3}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4}|3[47][0-9]{2}([ -])[0-9]{6}\2[0-9]{5})(?![0-9])")),
    ("phone", 0.3, re.compile(r"(?<![0-9+.-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9]|[.-][0-9])")),
    ("iban", 0.7, re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")),
    ("ssn", 0.3, re.compile(r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])")),
)
#: Words that make a kind likelier (+0.3) when they stand just before a span.
_TELLING = {
    "email": "mail contact write",
    "ip": "ip address host server client",
    "card": "card visa mastercard amex credit debit payment",
    "phone": "phone telephone tel call mobile cell fax contact",
    "iban": "iban account bank transfer",
    "ssn": "ssn social security",
}
#: Words that make personal data of any kind less likely (-0.3).
_MISLEADING = "order invoice isbn version serial tracking part item example"
_WORD = re.compile("[a-z]+")


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def mod_97(account: str) -> bool:
    """Whether the two check digits of an international bank account number hold."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _digits(span: str) -> str:
    return "".join(filter(str.isdigit, span))


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Each domain with the name before it.  Starting at the domain keeps long runs of letters linear."""
    end = 0
    for domain in _DOMAIN.finditer(text):
        at = domain.start()
        low = max(end, text.rfind("@", end, at) + 1)
        name = low + len(text[low:at].rstrip(_LOCAL))
        if name < at:
            end = domain.end()
            yield name, end


def _plain(text: str) -> Iterator[tuple[str, int, int]]:
    if "@" in text:
        for a, b in _emails(text):
            yield "email", a, b
    if not _DIGIT.search(text):
        return
    for m in _IP.finditer(text):
        parts = (p.lstrip("0") for p in m[0].split("."))
        if all(len(p) < 3 or (len(p) == 3 and int(p) <= 255) for p in parts):
            yield "ip", *m.span()
    for m in _CARD.finditer(text):
        digits = _digits(m[0])
        if 16 <= len(digits) <= 19 and luhn(digits):
            yield "card", *m.span()
    for m in _PHONE.finditer(text):
        if 8 <= len(_digits(m[0])) <= 15:
            yield "phone", *m.span()


def _score(kind: str, start: float, text: str, at: int) -> float:
    near = set(_WORD.findall(text[max(0, at - NEARBY) : at].lower()))
    telling = 0.3 * bool(near & set(_TELLING[kind].split()))
    return round(min(1.0, max(0.0, start + telling - 0.3 * bool(near & set(_MISLEADING.split())))), 2)


def personal_data(text: str) -> list[tuple[str, int, int, float, bool]]:
    """``(kind, start, end, score, plain)`` of every span, by kind and place, in code points."""
    found = [(kind, a, b, max(LEAST, _score(kind, 0.7, text, a)), True) for kind, a, b in _plain(text)]
    if "@" in text or "(" in text or "[" in text or _DIGIT.search(text):
        taken = sorted((a, b) for _, a, b, _, _ in found)
        for kind, start, pattern in _OTHER:
            for m in pattern.finditer(text):
                a, b = m.span()
                if kind == "card" and not luhn(_digits(m[0])) or kind == "iban" and not mod_97(m[0].replace(" ", "")):
                    continue
                score = _score(kind, start, text, a)
                if score >= LEAST:
                    found.append((kind, a, b, score, False))
        found = _apart(found) if len(found) > len(taken) else found
    return sorted(found, key=lambda s: (KINDS.index(s[0]), s[1]))


def _apart(found: list[tuple[str, int, int, float, bool]]) -> list[tuple[str, int, int, float, bool]]:
    """The plain spans, and of the others those that touch no span before them in place."""
    plain = sorted((s for s in found if s[4]), key=lambda s: s[1])
    out, end, k = list(plain), 0, 0
    for span in sorted((s for s in found if not s[4]), key=lambda s: (s[1], -s[3])):
        while k < len(plain) and plain[k][1] < span[2]:
            end, k = max(end, plain[k][2]), k + 1
        if span[1] >= end:
            out.append(span)
            end = span[2]
    return out


def find_personal_data(docs: DataFrame) -> DataFrame:
    """The personal data in every whole text.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Returns
    for each row ``doc_id`` and ``spans``: kind, start and end (code points,
    end exclusive), score and whether the form is plain.  A null or empty text
    has no spans.  Repeated rows are searched each.
    """
    fields = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64()), ("plain", pa.bool_())]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ("kind", "start", "end", "score", "plain")
        for batch in batches:
            spans = [[dict(zip(names, s, strict=True)) for s in personal_data(t or "")] for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, fields)], names=["doc_id", "spans"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(search, f"doc_id long, spans {SPANS}")
