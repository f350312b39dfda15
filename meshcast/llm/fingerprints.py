"""Document fingerprints by consistent weighted sampling, in DataFrame functions alone.

A document is a bag of words weighted by how often each occurs.  For every
sample, each word draws gamma-distributed numbers that depend only on the word
and the sample, and the word with the least value wins.  Two documents have
the same winner with a probability equal to their generalised Jaccard
similarity: the sum of the lesser weights over the sum of the greater ones.

With ``r`` and ``c`` gamma(2, 1) and ``b`` uniform, a word of weight ``w`` has
the value ``c * exp(-r * (t - b + 1))`` where ``t = floor(ln(w) / r + b)``.
``r * (1 - b)`` and ``r * b`` are independent exponentials, so the code draws
those two; a word that occurs once (``t = 0``) then needs one logarithm.

Null text counts as empty, and all texts without words are alike.  White space
at the edges makes no difference.  Rows with
equal keys count as one document that has each word as often as the row with
most of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLES = 48
DIGITS = 4  # hexadecimal, per sample
SPACES = " \t\n\v\f\r"


def _uniform(bits: Column, half: int) -> Column:
    """A number between 0 and 1 from the low (0) or high (1) half of 64 random bits."""
    return (F.shiftrightunsigned(bits, 32 * half).bitwiseAND((1 << 32) - 1) + 0.5) * 2.0**-32


def _value(word: str, weight: str, sample: int) -> Column:
    """The value of a hashed word in one sample; the least one wins."""
    first, second = (F.xxhash64(F.col(word), F.lit(2 * sample + i)) for i in (0, 1))
    gamma = -F.ln(_uniform(first, 0) * _uniform(first, 1))
    before, after = _uniform(second, 0), -F.ln(_uniform(second, 1))  # exp(-r * (1 - b)) and r * b
    r = after - F.ln(before)
    steps = F.floor((F.ln(F.col(weight)) + after) / r)
    once = gamma * before
    return F.when(F.col(weight) == 1, once).otherwise(once * F.exp(-r * steps))


def weighted_words(texts: DataFrame, keys: list[str], text: str) -> DataFrame:
    """(keys, word, weight): the hash of each distinct word and how often it occurs.

    Sorting a text's word hashes puts equal words side by side, so that the
    places where a new word starts give the counts.
    """
    words = F.split(F.trim(F.coalesce(F.col(text), F.lit("")), F.lit(SPACES)), r"\s+")
    hashed = texts.select(*keys, F.sort_array(F.transform(words, lambda w: F.xxhash64(w))).alias("_words"))
    size = F.size("_words")
    new = F.filter(F.sequence(F.lit(0), size), lambda i: (i == 0) | (i == size) | (
        F.get("_words", i) != F.get("_words", i - 1)))
    starts = hashed.select(*keys, "_words", new.alias("_starts"))
    counted = F.transform(F.slice("_starts", 1, F.size("_starts") - 1), lambda at, i: F.struct(
        F.get("_words", at).alias("_word"), (F.get("_starts", i + 1) - at).alias("_weight")))
    return starts.select(*keys, F.explode(counted).alias("_w")).select(*keys, "_w.*")


def fingerprints(texts: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """(keys, fingerprint): one string of ``SAMPLES`` groups of hexadecimal digits per document."""
    winners = weighted_words(texts, keys, text).groupBy(*keys).agg(
        *(F.min(_value("_word", "_weight", i).cast("float")).alias(f"_{i}") for i in range(SAMPLES)))
    part = lambda i: F.lpad(F.hex(F.xxhash64(f"_{i}").bitwiseAND((1 << 4 * DIGITS) - 1)), DIGITS, "0")
    return winners.select(*keys, F.lower(F.concat(*(part(i) for i in range(SAMPLES)))).alias("fingerprint"))


def likeness(a: str, b: str) -> Column:
    """Share of samples in which two fingerprints agree: an estimate of the documents' similarity."""
    at = F.sequence(F.lit(1), F.lit(DIGITS * SAMPLES), F.lit(DIGITS))
    same = F.filter(at, lambda i: F.substring(F.col(a), i, F.lit(DIGITS)) == F.substring(F.col(b), i, F.lit(DIGITS)))
    return F.size(same) / F.lit(float(SAMPLES))
