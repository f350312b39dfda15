"""URL filter: parts, rules, segmentation and verdicts on made-up urls."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from meshcast.llm import url_filter

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


@pytest.fixture(scope="module")
def model():
    return url_filter.trained(RULES, Counter({"the": 900, "of": 500, "en": 300, "example": 900}))


@pytest.mark.parametrize(("url", "host", "path", "rule"), [
    ("https://A.Example.NET/en/x?q#f", "a.example.net", "/en/x", "example.net/en/"),
    ("http://example.net/EN/", "example.net", "/EN/", "net/"),
    ("http://notexample.com/de/", "notexample.com", "/de/", None),
    ("http://a.org/fr/1#x://b", "a.org", "/fr/1", "org/fr/"),
    ("http://a.net", "a.net", "", None),
    ("http://a.net?x=/y", "a.net", "", None),
    ("://", "", "", None), ("a.net/x", "", "", None), (None, "", "", None),
])
def test_parts_and_rules(model, url, host, path, rule):
    got = model.judge(url)
    assert got[:3] == (host, path, rule)
    assert got[3] == (RULES[rule] if rule else "allow")


def test_segments_are_the_likeliest(model):
    for label in ("casinowin", "thespam", "xbetsq", "ofthe"):
        cuts = [c for n in range(len(label)) for c in combinations(range(1, len(label)), n)]
        every = [[label[a:b] for a, b in zip((0, *c), (*c, len(label)), strict=True)] for c in cuts]
        assert sum(map(model.cost, model.segment(label))) == pytest.approx(
            min(sum(map(model.cost, words)) for words in every))


def test_unwanted_names_are_blocked_even_when_joined(model):
    verdict = lambda host: model.judge(f"https://www.{host}.com/page")[3]
    assert {verdict(h) for h in ("cheappillsonline", "casino-win", "freebets", "spamfarm")} == {"block"}
    assert {verdict(h) for h in ("newsdaily", "ththth", "openlibrary", "")} == {"allow"}


def test_column_on_odd_rows(spark, model):
    df = spark.createDataFrame([(1, None), (2, "http://a.org/fr/"), (2, "http://a.org/fr/")], "host long, url string")
    out = df.select("host", url_filter.judge(spark, F.col("url"), model).alias("j")).collect()
    assert [(r.host, r.j.host, r.j.rule) for r in out] == [(1, "", None), (2, "a.org", "org/fr/"), (2, "a.org", "org/fr/")]
    assert df.limit(0).select(url_filter.judge(spark, F.col("url"), model)).count() == 0


def test_joined_hosts_are_split_however_often_they_occur(spark):
    # Made-up texts; the joined host stands in every one of them, as in the urls that are judged.
    text = 'Online shops (cheap) sell pills, see http://cheappillsonline.com/a or cheappillsonline.com: "the well-known".'
    rows = [(1, text), (1, text), (2, None), (3, "")]
    words = url_filter.common_words(spark.createDataFrame(rows, "doc_id long, text string"))
    assert words == Counter({w: 2 for w in ("online", "shops", "cheap", "sell", "pills", "see", "or", "the")})
    judged = url_filter.trained({}, words).judge("http://cheappillsonline.com/")
    assert judged[3:5] == ("block", "cheap pills online")


def test_vocabulary_keeps_words_by_their_share(spark):
    texts = spark.createDataFrame([("the " * 98 + "rare seldom",)] * 3, "text string")
    assert url_filter.common_words(texts, rarest=0.02) == Counter({"the": 294})
    assert url_filter.common_words(texts, rarest=0.01) == Counter({"the": 294, "rare": 3, "seldom": 3})
    assert url_filter.common_words(texts.limit(0)) == Counter()


def test_strong_words_decide_alone_and_common_ones_do_not(model):
    verdict = lambda host: model.judge(f"https://{host}.com/")[3]
    assert {verdict(h) for h in ("porn", "viagra", "malware", "phishing", "casino")} == {"block"}
    assert {verdict(h) for h in ("track", "fast", "cash", "free", "online", "download", "reviews", "delivery")} == {"allow"}


def test_names_outside_the_examples_are_mostly_judged_right():
    blocked, allowed = url_filter.BLOCKED_NAMES, url_filter.ALLOWED_NAMES
    caught = passed = 0
    for k in range(10):
        rest = [[n for i, n in enumerate(names) if i % 10 != k] for names in (blocked, allowed)]
        model = url_filter.trained({}, Counter(), *rest)
        verdict = lambda name, model=model: model.judge(f"http://{name}.com/")[3]
        caught += sum(verdict(n) == "block" for n in blocked[k::10])
        passed += sum(verdict(n) == "allow" for n in allowed[k::10])
    assert caught > 0.7 * len(blocked)
    assert passed > 0.9 * len(allowed)
