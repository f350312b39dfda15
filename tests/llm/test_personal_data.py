"""Personal data: the base kinds against their plain patterns, checksums, context and redaction."""

from __future__ import annotations

import random
import re

from meshcast.llm import personal_data as pii

# Every address, card, account and phone number here is made up for the tests.
PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_luhn(number: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(number)):
        n = int(d) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    found = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == "email" or kind == "ip" and all(int(p) <= 255 for p in m[0].split("."))
                    or kind == "card" and 14 <= len(digits) <= 19 and plain_luhn(digits)
                    or kind == "phone" and 10 <= len(digits) <= 15):
                found.append((kind, *m.span()))
    return sorted(found, key=lambda s: (s[1], list(PLAIN).index(s[0])))


def test_base_kinds_equal_their_plain_patterns():
    rng = random.Random(7)
    alphabets = ["a@.b-", "0123.5 -+", "1.2@a+", "4 -12+()."]
    texts = ["".join(rng.choice(alphabets[i % 4]) for _ in range(rng.randint(0, 60))) for i in range(20000)]
    texts += ["é \U0001f600 jo@ex-ample.org, 4111 1111 1111 1111", "000000255.1.1.1 256.1.1.1", "+1 (555) 010-9999."]
    for text in texts:
        assert [s[:3] for s in pii.spans(text) if s[0] in pii.BASE_KINDS] == plain_spans(text), text


def test_long_texts_take_linear_time():
    for text in ("a" * 2_000_000, "1" * 2_000_000, "1." * 1_000_000, "a@" * 1_000_000, "+1 " * 700_000):
        pii.spans(text)


def test_checksums_and_context():
    kinds = lambda text: [s[0] for s in pii.spans(text)]
    assert "iban" in kinds("to GB82 WEST 1234 5698 7654 32 NOW")
    assert "iban" not in kinds("to GB83 WEST 1234 5698 7654 32 now")
    assert kinds("part 123-45-6789 in stock") == []
    assert kinds("her SSN is 123-45-6789") == ["ssn"]


def test_accounts_among_other_capital_groups():
    german, british, norwegian = "DE89 3704 0044 0532 0130 00", "GB82 WEST 1234 5698 7654 32", "NO93 8601 1117 947"
    found = lambda text: [text[s:e] for kind, s, e, _ in pii.spans(text) if kind == "iban"]
    assert found(f"{german} {british} {norwegian}") == [german, british, norwegian]
    assert found(f"SW19 2AB {british} SW19 2AB") == [british]
    assert found(f"DE89 {german} GB82 {british}") == [german, british]
    assert found(german.replace(" ", "") + " " + british.replace(" ", "")) == [
        german.replace(" ", ""), british.replace(" ", "")]
    assert found(british + "1") == []
    assert pii.redacted(f"{german} {british}", pii.spans(f"{german} {british}")).count("<iban>") == 2


def test_columns_on_null_repeated_and_clashing_rows(spark):
    rows = [(1, "write to jo@ex.org or 10.0.0.1", 5), (1, "write to jo@ex.org or 10.0.0.1", 5), (2, None, None),
            (3, "", 1)]
    df = spark.createDataFrame(rows, "doc_id long, text string, spans int")
    out = df.select("doc_id", "spans", pii.redact("text").alias("clean"), pii.find("text").alias("found")).collect()
    assert [r.clean for r in out if r.doc_id == 1] == ["write to <email> or <ip>"] * 2
    assert {r.doc_id: (r.clean, r.found) for r in out if r.doc_id > 1} == {2: (None, []), 3: ("", [])}
    assert df.limit(0).select(pii.find("text")).count() == 0
