"""Hand-worked golden case: scorecards and feature tables with given scores.

Scores are supplied through a lexicon where each title is one token with its own
valence chosen so the normalised score is the intended value; the expected tables
were worked out by hand with k=2 and year=2023.
"""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from newssignal.operators.outlets import daily_outlet_sentiment, hourly_outlet_sentiment, top_outlets
from newssignal.plans.daily import daily_outlet_scorecard
from tests import builders as B

ARTICLES = [
    ("20221229T090000Z", "old.com", "English", "t8", 0.9),
    ("20221230T090000Z", "old.com", "English", "t9", 0.9),
    ("20221231T090000Z", "old.com", "English", "t10", 0.9),
    ("20230102T080000Z", "a.com", "English", "t1", 0.5),
    ("20230102T114500Z", "a.com", "English", "t2", -0.2),
    ("20230102T120000Z", "b.com", "English", "t3", -0.4),
    ("20230102T130000Z", "b.com", "English", "t1", 0.5),
    ("20230103T070000Z", "a.com", "Spanish", "t4", 0.0),
    ("20230103T090000Z", "a.com", "English", "t4", 0.0),
    ("20230103T100000Z", "b.com", "English", "t6", 0.6),
    ("20230104T080000Z", "burst.com", "English", "t11", 0.2),
    ("20230104T081500Z", "burst.com", "English", "t12", 0.2),
    ("20230104T083000Z", "burst.com", "English", "t13", 0.2),
    ("20230104T100000Z", "a.com", "English", "t5", -0.3),
    ("20230105T060000Z", "a.com", "English", "t7", 0.1),
]


def valence_for(score: float) -> float:
    """Valence whose normalised score s / sqrt(s^2 + 15) equals ``score``."""
    return score * math.sqrt(15.0 / (1.0 - score * score))


@pytest.fixture(scope="module")
def golden(spark):
    arts = B.articles(spark, [
        {"seendate": s, "domain": d, "language": lang, "title": t, "url": f"https://{d}/{i}"}
        for i, (s, d, lang, t, _) in enumerate(ARTICLES)
    ])
    lex = B.lexicon(spark, {t: valence_for(v) for _, _, _, t, v in ARTICLES if v != 0.0})
    daily = B.bars_daily(spark, [
        ("SYN", "2023-01-01", 100.0, 1), ("SYN", "2023-01-02", 110.0, 1), ("SYN", "2023-01-03", 120.0, 1),
        ("SYN", "2023-01-04", 120.0, 1), ("SYN", "2023-01-05", 130.0, 1),
    ])
    hourly = B.bars_hourly(spark, [
        ("SYN", "2023-01-01 11:00:00", 99.0, 98.0, 1), ("SYN", "2023-01-02 11:00:00", 105.0, 106.0, 1),
        ("SYN", "2023-01-03 11:00:00", 115.0, 116.0, 1), ("SYN", "2023-01-04 10:00:00", 119.0, 118.0, 1),
        ("SYN", "2023-01-05 11:00:00", 125.0, 126.0, 1),
    ])
    return arts, lex, daily, hourly


def test_top_outlets_both_grains(golden):
    arts, lex, _, _ = golden
    for buckets in (daily_outlet_sentiment(arts, lex), hourly_outlet_sentiment(arts, lex)):
        got = [(r.domain, r.rank) for r in top_outlets(buckets, 2, 2023).orderBy("rank").collect()]
        assert got == [("a.com", 1), ("b.com", 2)]


def test_daily_scorecard(golden):
    arts, lex, daily, _ = golden
    card = daily_outlet_scorecard(daily_outlet_sentiment(arts, lex), daily, k=2, year=2023)
    got = {r.domain: (r.symbol, r.tn, r.fp, r.fn, r.tp, r.accuracy) for r in card.collect()}
    assert got == {"a.com": ("SYN", 1, 0, 1, 1, 0.67), "b.com": ("SYN", 0, 1, 1, 0, 0.0)}


def test_scorecard_counts_sum_to_panel(golden):
    arts, lex, daily, _ = golden
    card = daily_outlet_scorecard(daily_outlet_sentiment(arts, lex), daily, k=2, year=2023)
    total = card.select(F.sum(F.col("tn") + F.col("fp") + F.col("fn") + F.col("tp"))).first()[0]
    assert total == 5
