"""URL filter: rules first, then a classifier over the words inside host names and paths.

Host names join words without spaces ("cheappillsonline").  A unigram model
splits each label into its likeliest words (Viterbi); multinomial naive Bayes
then weighs the words of host and path that it knows, and the url is blocked
when the odds say so.  Word frequencies come from running text
(``common_words``), where words stand apart; counted in urls, a joined name
would be a word of its own and never be split.  The classifier comes from
labelled names.

``judge`` is a column function.  Null urls and texts without ``://`` have an
empty host and path and are allowed unless a rule says otherwise.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructType

from meshcast.llm.site_names import ALLOWED_NAMES, BLOCKED_NAMES
from meshcast.session import stored

REMEMBERED_LABELS = 50_000
RAREST_WORD = 1e-7
LONGEST_WORD = 24
SMOOTHING = 0.5
PRIOR_BLOCKED = 0.2

URL = re.compile(r"://([^/?#]*)([^?#]*)", re.DOTALL)
WORD = re.compile(r"[a-z]+")
# A word of running text, not a part of an address, a file name or a hyphenated name.
TEXT_WORD = r"""(?<![^\s"(])[a-z]++(?=[.,;:!?)"]*+(?:\s|$))"""

RESULT = (StructType().add("host", StringType()).add("path", StringType()).add("rule", StringType())
          .add("verdict", StringType()).add("words", StringType()).add("blocked", DoubleType()))


@dataclass
class UrlJudge:
    """Rules as {"host/path": verdict} and the word models."""

    rules: dict[str, str]
    frequency: Counter[str]
    weights: dict[str, float] = field(default_factory=dict)

    def __post_init__(self) -> None:
        self.by_host: dict[str, list[tuple[str, str]]] = {}
        for rule, verdict in self.rules.items():
            host, slash, path = rule.partition("/")
            self.by_host.setdefault(host, []).append((slash + path, verdict))
        self.total = self.frequency.total() or 1
        self.split_labels: dict[str, list[str]] = {}

    def learn(self, blocked: list[str], allowed: list[str]) -> None:
        """Fits naive Bayes to example names and makes their words known to the segmentation."""
        bad, good = (Counter(w for name in names for w in WORD.findall(name)) for names in (blocked, allowed))
        words = bad | good
        share = lambda counts, w: (counts[w] + SMOOTHING) / (counts.total() + SMOOTHING * len(words))
        self.weights = {w: math.log(share(bad, w) / share(good, w)) for w in words}
        least = max(1, self.total // 10_000)  # else frequent fragments would split rare example words
        for word in words:
            self.frequency[word] = max(self.frequency[word], least)
        self.total = self.frequency.total()

    def cost(self, word: str) -> float:
        """Negative log probability; unknown words get rarer with every letter."""
        seen = self.frequency[word]
        return -math.log(seen / self.total) if seen else math.log(10 * self.total) + 2.5 * len(word)

    def segment(self, label: str) -> list[str]:
        """The likeliest words of a label of letters."""
        if label not in self.split_labels:
            if len(self.split_labels) >= REMEMBERED_LABELS:
                self.split_labels.clear()
            best: list[tuple[float, int]] = [(0.0, 0)]
            for end in range(1, len(label) + 1):
                best.append(min((best[start][0] + self.cost(label[start:end]), start)
                                for start in range(max(0, end - LONGEST_WORD), end)))
            words, end = [], len(label)
            while end:
                words.append(label[best[end][1]:end])
                end = best[end][1]
            self.split_labels[label] = words[::-1]
        return self.split_labels[label]

    def odds(self, words: list[str]) -> float:
        """Probability that a url with these words is unwanted; words without examples say nothing."""
        total = math.log(PRIOR_BLOCKED / (1 - PRIOR_BLOCKED)) + sum(self.weights.get(w, 0.0) for w in words)
        return 1 / (1 + math.exp(-max(-500.0, min(500.0, total))))

    def rule_for(self, host: str, path: str) -> str | None:
        """The longest rule whose host is this one or a parent, and whose path begins this path."""
        found, rest = [], host
        while rest:
            found += [rest + p for p, _ in self.by_host.get(rest, ()) if path.startswith(p)]
            rest = rest.partition(".")[2]
        return max(found, key=len, default=None)

    def judge(self, url: str | None) -> tuple:
        """The fields of ``RESULT``."""
        m = URL.search(url or "")
        host, path = (m[1].translate(LOWER), m[2]) if m else ("", "")
        labels = WORD.findall(host.rpartition(".")[0]) + WORD.findall(path.translate(LOWER))
        words = [w for label in labels for w in self.segment(label)]
        chance, rule = self.odds(words), self.rule_for(host, path)
        verdict = self.rules[rule] if rule else "block" if chance > 0.5 else "allow"
        return host, path, rule, verdict, " ".join(words), chance


LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def common_words(texts: DataFrame, text: str = "text", rarest: float = RAREST_WORD) -> Counter[str]:
    """How often each word occurs in running text, for words that make up at least the share ``rarest`` of it.

    The vocabulary grows with the texts until rarer words would not change a segmentation.
    """
    found = F.regexp_extract_all(F.lower(text), F.lit(TEXT_WORD), F.lit(0))
    counts = stored(texts.select(F.explode(found).alias("word")).filter(F.length("word") <= LONGEST_WORD)
                    .groupBy("word").count(), "word-counts")
    total = counts.agg(F.sum("count")).first()[0] or 0
    kept = counts.filter(F.col("count") >= rarest * total).toArrow()
    return Counter(dict(zip(kept["word"].to_pylist(), kept["count"].to_pylist(), strict=True)))


def trained(rules: dict[str, str], frequency: Counter[str], blocked: list[str] = BLOCKED_NAMES,
            allowed: list[str] = ALLOWED_NAMES) -> UrlJudge:
    """A judge that knows the words of the example names besides the given word frequencies."""
    model = UrlJudge(rules, frequency.copy())
    model.learn(blocked, allowed)
    return model


def judge(spark: SparkSession, url: Column, model: UrlJudge) -> Column:
    """host, path, rule, verdict, words and probability of being unwanted for each url."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf(RESULT)
    def verdicts(urls: pa.Array) -> pa.Array:
        rows = [shared.value.judge(u.as_py()) for u in urls]
        columns = zip(*rows, strict=True) if rows else [()] * len(RESULT)
        kinds = [pa.float64() if isinstance(f.dataType, DoubleType) else pa.string() for f in RESULT]
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], RESULT.names)

    return verdicts(url)
