"""Phrase lookups, phrase scores, asset news and slice plans against plain versions, on made-up headlines."""

from __future__ import annotations

import random
import re

import pytest

from newssignal.operators.phrase_scores import phrase_sentiment
from newssignal.plans.assets import asset_news_panel, asset_scorecard
from tests import builders as B


LEXICON = {"gain": 2.0, "losses": -2.0, "panic": -3.0, "down": -1.0, "bank": 0.5}
PHRASES = [("losses down", 1.5), ("not gain", -1.0), ("not gain at all", -2.5), ("at all costs", 3.0), ("gain", 9.0), ("bank run", None)]
# 4-place scores s / sqrt(s * s + 15) worked out by hand from the sum s of what each headline holds
SCORES = {
    "Losses down": (0.3612, 1), "losses, down!": (0.3612, 1), "losses go down": (-0.6124, 0), "GAIN": (0.4588, 0),
    "not gain": (-0.25, 1), "Not gain at all costs": (-0.5423, 1), "not gain at the bank": (-0.128, 1),
    "losses down down": (0.128, 1), "panic at all costs": (0.0, 1), "losses losses down": (-0.128, 1),
    "losses down": (0.0, 0), "bank run": (0.128, 0), "": (0.0, 0), "!!": (0.0, 0), None: (None, None),
}


def test_phrases_override_their_words(spark):
    articles = B.articles(spark, [{"title": t} for t in SCORES] * 2)
    phrases = spark.createDataFrame(PHRASES, "phrase string, valence double")
    got = phrase_sentiment(articles, B.lexicon(spark, LEXICON), phrases).collect()
    assert {r.title: (r.sentiment, r.phrases) for r in got} == SCORES
    assert len(got) == len(SCORES)


def test_phrase_scores_equal_a_walk_through_the_tokens(spark):
    rng = random.Random(2)
    letters = "abcd"
    lexicon = {t: rng.randrange(-9, 9) / 2 + 0.25 for t in "abc"}
    phrases = {" ".join(rng.choice(letters) for _ in range(rng.randrange(2, 6))): rng.randrange(-9, 9) / 4 for _ in range(25)}
    titles = {" ".join(rng.choice(letters) for _ in range(rng.randrange(12))) for _ in range(300)}
    expected = {}
    for title in titles:
        words, at, total, taken = title.split(), 0, 0.0, 0
        while at < len(words):
            sizes = [n for n in range(5, 1, -1) if at + n <= len(words) and " ".join(words[at:at + n]) in phrases]
            total += phrases[" ".join(words[at:at + sizes[0]])] if sizes else lexicon.get(words[at], 0)
            at, taken = at + (sizes[0] if sizes else 1), taken + bool(sizes)
        expected[title] = pytest.approx(total / (total * total + 15) ** 0.5, abs=5.1e-5), taken
    table = spark.createDataFrame(list(phrases.items()), "phrase string, valence double")
    got = phrase_sentiment(B.articles(spark, [{"title": t} for t in titles]), B.lexicon(spark, lexicon), table)
    assert {r.title: (r.sentiment, r.phrases) for r in got.collect()} == expected


def asset_tables(spark):
    titles = [("Acme and Beta gain", 2), ("ACME PANIC", 2), ("acmeville gain", 2), ("Beta Corp panic", 3), ("Acme gain", 3), ("no name gain", 3)]
    articles = B.articles(spark, [{"title": t, "seendate": f"2023010{d}T080000Z", "domain": f"d{i}.example"} for i, (t, d) in enumerate(titles * 2)])
    bars = B.bars_daily(spark, [(s, f"2023-01-0{d}", 10.0 + d * (-1) ** (d * (s == "B")), 1) for s in "ABC" for d in range(1, 6)])
    names = spark.createDataFrame([("A", "Acme"), ("B", "Beta"), ("B", "beta corp"), ("B", "Acme"), ("C", "Nobody")], "symbol string, name string")
    return articles, B.lexicon(spark, LEXICON), bars, names


def test_an_asset_has_its_own_news_only(spark):
    panel = asset_news_panel(*asset_tables(spark))
    rows = {(r.symbol, r.date.day): (r.articles, r.tone, r.lead_up_down) for r in panel.collect()}
    gain, panic = 0.4588, -0.6124
    assert rows == {
        ("A", 2): (2, pytest.approx(gain + panic), True), ("A", 3): (1, gain, True),
        ("B", 2): (2, pytest.approx(gain + panic), False), ("B", 3): (2, pytest.approx(gain + panic), True),
    }
    assert {r.symbol: tuple(r)[1:] for r in asset_scorecard(panel).collect()} == {"A": (0, 0, 1, 1, 0.5), "B": (1, 0, 1, 0, 0.5)}
