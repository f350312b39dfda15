"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words settle the score.

Kinds and how a proposed span is confirmed:

``email``, ``ip``, ``phone``  shape alone (address parts up to 255, 10 to 15 digits)
``card``                      14 to 19 digits that pass the Luhn check
``iban``                      country code with that country's length, mod-97 remainder 1
``ssn``                       nine digits in 3-2-4 groups; no checksum exists, so a context word must stand nearby

A confirmed checksum or shape scores ``CONFIRMED``, a bare shape ``SHAPE``; a
word such as "passport" or "account" within ``NEAR`` characters adds
``CONTEXT``.  Spans from ``THRESHOLD`` on are reported.  All searches take
linear time, whatever the text.

``find`` and ``redact`` are column functions over whole texts.  Positions are
code points, ends exclusive.  Null text has no spans and stays null when
redacted.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructType

from meshcast.llm.words import slices

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "ssn")
CONFIRMED, SHAPE, CONTEXT, THRESHOLD, NEAR = 0.8, 0.3, 0.4, 0.6, 60

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# A match can only begin where a digit run begins, so later digits are not tried again.
ADDRESS = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
IBAN_START = re.compile(r"\b([A-Z]{2})[0-9]{2}")
# Characters of an IBAN by country, with the countries that use the format without being registered.
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV", 22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR",
    27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}
IBAN_RESTS = {country: re.compile(r"(?: ?[A-Z0-9]){%d}\b" % (length - 4))
              for length, countries in IBAN_COUNTRIES.items() for country in countries.split()}
SSN = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")
NEARBY = {
    "iban": re.compile(r"iban|account|bank|konto|cuenta|compte", re.IGNORECASE),
    "ssn": re.compile(r"ssn|social security|tax id|passport", re.IGNORECASE),
}

SPANS = ArrayType(StructType().add("kind", StringType()).add("start", LongType()).add("end", LongType())
                  .add("score", DoubleType()))
ARROW_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()),
                                  ("score", pa.float64())]))


def luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def mod97(account: str) -> bool:
    """IBAN check: country and check digits moved to the end, letters as 10 to 35."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def only_digits(text: str) -> str:
    return "".join(filter(str.isdigit, text))


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Each ``@domain`` with the longest local part to its left that no earlier match has taken."""
    taken = 0
    for m in DOMAIN.finditer(text):
        before = text[taken:m.start()]
        local = len(before) - len(before.rstrip(LOCAL_PART))
        if local:
            yield m.start() - local, m.end()
            taken = m.end()
        else:
            taken = m.start() + 1


def addresses(text: str) -> Iterator[tuple[int, int]]:
    for m in ADDRESS.finditer(text):
        parts = [p.lstrip("0") for p in m[0].split(".")]
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in parts):
            yield m.span()


def cards(text: str) -> Iterator[tuple[int, int]]:
    for m in CARD.finditer(text):
        digits = only_digits(m[0])
        if 14 <= len(digits) <= 19 and luhn(digits):
            yield m.span()


def phones(text: str) -> Iterator[tuple[int, int]]:
    for m in PHONE.finditer(text):
        if 10 <= len(only_digits(m[0])) <= 15:
            yield m.span()


def accounts(text: str) -> Iterator[tuple[int, int, float]]:
    """IBANs.  Words in capitals may stand around one, so only its country tells where it ends."""
    taken = 0
    for m in IBAN_START.finditer(text):
        if m.start() >= taken and m[1] in IBAN_RESTS:
            rest = IBAN_RESTS[m[1]].match(text, m.end())
            if rest and mod97(text[m.start():rest.end()].replace(" ", "")):
                taken = rest.end()
                yield m.start(), taken, CONFIRMED


def with_context(text: str, kind: str, start: int, end: int, score: float) -> float:
    around = text[max(0, start - NEAR):start] + " " + text[end:end + NEAR]
    return min(1.0, score + CONTEXT * bool(NEARBY[kind].search(around)))


def spans(text: str) -> list[tuple[str, int, int, float]]:
    """(kind, start, end, score) of all personal data, by start, then in the order of ``KINDS``."""
    if not text:
        return []
    found = [(kind, *span, CONFIRMED) for kind, search in
             zip(BASE_KINDS, (emails, addresses, cards, phones), strict=True) for span in search(text)]
    weak = [("iban", *span) for span in accounts(text)] + [("ssn", *m.span(), SHAPE) for m in SSN.finditer(text)]
    for kind, start, end, score in weak:
        score = with_context(text, kind, start, end, score)
        if score >= THRESHOLD:
            found.append((kind, start, end, score))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def redacted(text: str, found: list[tuple[str, int, int, float]]) -> str:
    """The text with each span replaced by its kind in angle brackets; overlapping spans become one."""
    out, at, until = [], 0, -1
    for kind, start, end, _ in found:
        if start >= until:
            out += [text[at:start], f"<{kind}>"]
        until = at = max(until, end)
    return "".join([*out, text[at:]])


@F.arrow_udf(SPANS)
def find(texts: pa.Array) -> pa.Array:
    """All spans of each text: array<struct<kind, start, end, score>>."""
    names = ("kind", "start", "end", "score")
    return pa.array([[dict(zip(names, s, strict=True)) for s in spans(t.as_py())] for t in texts], ARROW_SPANS)


@F.arrow_udf(StringType())
def redact(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Each text with its personal data replaced by ``<kind>``."""
    for texts in slices(batches):
        plain = (t.as_py() for t in texts)
        yield pa.array([None if t is None else redacted(t, spans(t)) for t in plain], pa.string())
