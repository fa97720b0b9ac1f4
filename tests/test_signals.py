"""News against later prices: each job agrees with its reference query and with small worked cases."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from newssignal.plans import signals
from newssignal.sources.tables import Tables
from newssignal.operators.outlets import daily_outlet_sentiment
from newssignal.operators.prices import price_features
from tests import builders
from tests.reference import assert_same

CASES = {
    "point_in_time_features": (signals.run_point_in_time_features, signals.POINT_IN_TIME_FEATURES_SQL),
    "tone_strategy_backtest": (signals.run_tone_strategy_backtest, signals.TONE_STRATEGY_BACKTEST_SQL),
    "market_word_scores": (signals.run_market_word_scores, signals.MARKET_WORD_SCORES_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference(spark, data_root, folder, name):
    run, sql = CASES[name]
    tables = f"{data_root}/{folder}"
    assert assert_same(run(spark, tables), tables, sql)


def adjusted(p_values: list[float]) -> list[float]:
    """The adjustment by its definition, for every p-value in the given order."""
    order = sorted(p_values)
    m = len(order)
    return [min(1.0, *(order[j] * m / (j + 1) for j in range(order.index(p), m))) for p in p_values]


def test_screen_matches_a_plain_computation(spark, sf_medium):
    t = Tables(spark, sf_medium)
    got = {(r.symbol, r.domain): r for r in signals.run_outlet_signal_screen(spark, sf_medium).collect()}
    moves = {}
    for r in price_features(t.bars_daily).collect():
        moves.setdefault(r.price_date, []).append((r.symbol, r.lead_up_down))
    counts = {}
    for r in daily_outlet_sentiment(t.articles, t.lexicon).collect():
        for symbol, up in moves.get(r.date, []):
            counts.setdefault((symbol, r.domain), [0, 0, 0, 0])[2 * up + (r.daily_sentiment > 0)] += 1
    counts = {k: c for k, c in counts.items() if sum(c) >= 30}
    assert counts and set(got) == set(counts)
    expected = {}
    for key, (tn, fp, fn, tp) in counts.items():
        assert (got[key].tn, got[key].fp, got[key].fn, got[key].tp, got[key].n) == (tn, fp, fn, tp, tn + fp + fn + tp)
        margins = (tp + fp) * (tn + fn) * (tp + fn) * (tn + fp)
        x = (tn + fp + fn + tp) * (tp * tn - fp * fn) ** 2 / margins if margins else 0.0
        expected[key] = math.erfc(math.sqrt(x / 2))
    assert [got[k].p_value for k in expected] == pytest.approx(list(expected.values()))
    assert [got[k].q_value for k in expected] == pytest.approx(adjusted([got[k].p_value for k in expected]))
    assert all(r.significant == (r.q_value <= 0.05) for r in got.values())


def test_weekend_news_goes_to_the_next_bar_and_late_news_counts_when_fetched(spark):
    def fetched(day: int) -> dt.datetime:
        return dt.datetime(2024, 3, day, 23, tzinfo=dt.timezone.utc)

    news = [("good a", 2), ("good b", 3), ("bad c", 5), ("good a", 9)]
    articles = builders.articles(spark, [
        {"title": t, "seendate": "20240101T000000Z", "fetched_at": fetched(d)} for t, d in news
    ] + [{"title": None, "seendate": "20240101T000000Z", "fetched_at": fetched(4)}])
    lexicon = builders.lexicon(spark, {"good": 2.0, "bad": -3.0})
    closes = [(1, 10.0), (4, 11.0), (5, 12.0), (6, float("nan")), (7, 6.0), (8, 9.0)]
    bars = builders.bars_daily(spark, [("S", f"2024-03-0{d}", c, 1) for d, c in closes])
    rows = signals.point_in_time_features(articles, lexicon, bars).orderBy("date").collect()
    assert [(r.date.day, r.articles) for r in rows] == [(4, 2)]
    held = signals.tone_strategy_backtest(articles, lexicon, bars, cost=0.01).orderBy("date").collect()
    assert [(r.date.day, r.position) for r in held] == [(1, 0), (4, 1), (5, 0), (7, 0)]
    assert held[-1].equity == pytest.approx((1 + 1 / 11 - 0.01) * 0.99)
    assert held[-1].hold_equity == pytest.approx(0.9)
    assert held[-1].peak == pytest.approx(1 + 1 / 11 - 0.01)
