"""Quality rules: hand-counted statistics, a plain recount, and compression verdicts."""

from __future__ import annotations

import base64
import random
import re

import zstandard

from meshcast.llm import quality_rules as rules


def recount(text: str) -> tuple:
    """Word statistics straight from their definitions."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = text.split("\n")
    dup = sum(bool(re.search(r"[^\x20\x09-\x0D]", x)) and x in lines[:i] for i, x in enumerate(lines))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dup, len(covered)


def prose(rng: random.Random, n: int) -> str:
    """Made-up prose: random syllable words."""
    parts = ["an", "ter", "ing", "lo", "re", "tion", "ou", "st", "ble", "ni", "ka", "me", "du", "fi"]
    return " ".join("".join(rng.choice(parts) for _ in range(rng.randint(1, 4))) for _ in range(n))


def test_statistics_equal_a_plain_recount():
    rng, compressor = random.Random(3), zstandard.ZstdCompressor(level=3)
    texts = ["", " \n ", "a\n\n\na\na ", "x y z x y z x", "é<b>&　ü |\v#"]
    texts += ["".join(rng.choice("ab \n*") for _ in range(rng.randint(0, 80))) for _ in range(500)]
    for text in texts:
        assert rules.judge(text, compressor)[:5] == recount(text)


def test_repetitive_and_incompressible_texts_go_and_prose_stays(spark):
    rng = random.Random(5)
    noise = base64.b85encode(rng.randbytes(20000)).decode()
    rows = [("prose", prose(rng, 90)), ("long prose", prose(rng, 20000)),
            ("short", "too short"), ("null", None), ("empty", ""),
            ("loop", prose(rng, 60) * 40),
            ("noise", " ".join(noise[i:i + 9] for i in range(0, 20000, 9))),
            ("half noise", prose(rng, 4000) + " " + " ".join(noise[i:i + 9] for i in range(0, 20000, 9)))]
    df = spark.createDataFrame(rows, "name string, text string").withColumn("rules", rules.assess("text"))
    kept = {r.name for r in df.collect() if r.rules.kept}
    assert kept == {"prose", "long prose"}
    assert df.limit(0).count() == 0


def test_learned_bands_reject_junk_that_the_base_rules_keep(spark):
    rng = random.Random(7)
    # Made-up texts: most draw their words from single letters, the junk from few syllables.
    varied = lambda n: " ".join("".join(rng.choices("aeinorstlcdm", k=rng.randint(2, 9))) for _ in range(n))
    texts = [varied(rng.randint(250, 450)) for _ in range(1500)]
    junk = [prose(rng, rng.randint(250, 400)) for _ in range(100)]
    learn_from, fresh = texts[:1200] + junk[:50], texts[1200:]
    copies = [texts[0]] * 3000  # exact copies must not narrow the limits
    bands = rules.learned_bands(spark.createDataFrame([(t,) for t in learn_from + copies + [None, ""]], "text string"))
    rows = [("prose", t) for t in fresh] + [("junk", t) for t in junk[50:]] + [("long", varied(50000))]
    judged = spark.createDataFrame(rows, "name string, text string").select(
        "name", rules.assess("text", bands).alias("new"), rules.assess("text").alias("general")).collect()
    assert all(r.general.kept and not r.new.base_failed for r in judged)
    assert all(r.new.kept == (r.name != "junk") for r in judged)


def test_small_or_empty_corpora_keep_the_general_limits(spark):
    rng = random.Random(8)
    few = spark.createDataFrame([(prose(rng, 100),)] * 50 + [(None,)], "text string")
    for texts in (few, few.limit(0)):
        bands = rules.learned_bands(texts)
        for n in (0, 100, 256, 300, 1024, 5000, 40000, 10**9):
            for ratio in (1.0, 1.2, 1.5, 2.5, 2.8, 3.1, 3.4):
                assert rules.in_band(n, ratio, bands) == rules.in_band(n, ratio)


def test_a_class_full_of_near_copies_is_as_wide_as_its_neighbours():
    usual = {k: (1.9, 2.0, 2.1) for k in range(40, 46)}
    bands = rules.bands_of(usual | {43: (1.7, 1.7, 1.7)})
    assert rules.in_band(int(2 ** (43.5 / 4)), 2.2, bands)
