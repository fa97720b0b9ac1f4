"""As-of prices, shifted calls and tone factors against plain versions."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import numpy as np
import pytest

from newssignal.operators.asof import with_last_event
from newssignal.operators.factors import main_directions, row_factors
from newssignal.plans import daily, outlet_signals, prices, signals
from tests import builders

START = dt.datetime(2023, 1, 1)


@pytest.mark.parametrize("block", [3_600, 86_400 * 400])
def test_last_event_before_each_time(spark, block):
    rng = random.Random(1)
    events = [(k, START + dt.timedelta(minutes=rng.randrange(9_000)), rng.choice([None, 1.5, 2.5])) for k in "ab" for _ in range(40)]
    events = list({(k, t): (k, t, v) for k, t, v in events}.values())
    times = [(k, START + dt.timedelta(minutes=rng.randrange(9_500)), i) for i, k in enumerate("abc" * 60)]
    times += [(k, t, 1_000 + i) for i, (k, t, _) in enumerate(events)]
    got = with_last_event(
        spark.createDataFrame(times, "k string, time timestamp, id int"), spark.createDataFrame(events, "k string, time timestamp, price double"),
        ["k"], "price", block,
    ).collect()
    expected = {}
    for k, t, i in times:
        before = [(u, v) for key, u, v in events if key == k and u <= t and v is not None]
        expected[i] = max(before)[1] if before else None
    assert len(got) == len(times)
    assert {r.id: r.price for r in got} == expected


def tables(data_root, folder):
    return f"{data_root}/{folder}"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_returns_around_headlines(spark, data_root, folder):
    hour, day = dt.timedelta(hours=1), dt.timedelta(days=1)
    bars = defaultdict(dict)
    for r in prices.run_hourly_bar_dedup(spark, tables(data_root, folder)).collect():
        if r.close is not None and r.close > 0:
            bars[r.symbol][r.open_time + hour] = r.close
    scores = {r.title: r.sentiment for r in daily.run_headline_base_sentiment(spark, tables(data_root, folder)).collect()}
    sums = defaultdict(list)
    for symbol, closes in bars.items():
        ends = sorted(closes)
        stamps = np.array([e.timestamp() for e in ends])

        def price(t, ends=ends, closes=closes, stamps=stamps):
            return closes[ends[np.searchsorted(stamps, t.timestamp(), side="right") - 1]]

        for r in daily.run_title_dedup(spark, tables(data_root, folder)).select("title", "domain", "seen_ts").collect():
            if scores[r.title] and ends[0] <= r.seen_ts - day and ends[-1] >= r.seen_ts + day:
                sign = 1 if scores[r.title] > 0 else -1
                now = price(r.seen_ts)
                sums[symbol, r.domain].append((sign * (now / price(r.seen_ts - day) - 1), sign * (price(r.seen_ts + day) / now - 1)))
    got = outlet_signals.run_outlet_price_timing(spark, tables(data_root, folder)).collect()
    assert len(got) == len(sums) > 30
    for r in got:
        pairs = sums[r.symbol, r.domain]
        assert r.headlines == len(pairs)
        assert (r.before_return, r.after_return) == pytest.approx(tuple(np.mean(pairs, axis=0)), abs=6e-7)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_shift_is_counted(spark, data_root, folder):
    moves, calls = defaultdict(list), defaultdict(dict)
    for r in sorted(prices.run_price_features(spark, tables(data_root, folder)).collect(), key=lambda r: (r.symbol, r.price_date)):
        moves[r.symbol].append((r.price_date, r.lead_up_down))
    for r in daily.run_daily_outlet_sentiment(spark, tables(data_root, folder)).collect():
        calls[r.domain][r.date] = r.daily_sentiment > 0
    expected = {}
    for symbol, line in moves.items():
        rises = np.array([up for _, up in line])
        for domain, made in calls.items():
            at = [i for i, (date, _) in enumerate(line) if date in made]
            if len(at) >= 30:
                ups = np.array([made[line[i][0]] for i in at])
                hits = np.array([(rises[(np.array(at) + k) % len(line)] == ups).sum() for k in range(len(line))])
                expected[symbol, domain] = (len(at), hits[0], hits.mean(), (hits >= hits[0]).mean())
    got = outlet_signals.run_outlet_shift_test(spark, tables(data_root, folder)).collect()
    assert len(expected) > 3
    assert {(r.symbol, r.domain): tuple(r)[2:] for r in got} == {k: pytest.approx(v) for k, v in expected.items()}
    screened = signals.run_outlet_signal_screen(spark, tables(data_root, folder)).collect()
    assert {(r.symbol, r.domain): r.hits for r in got} == {(r.symbol, r.domain): r.tn + r.tp for r in screened}


def test_directions_equal_a_full_decomposition():
    rng = np.random.default_rng(4)
    matrix = rng.standard_normal((120, 400)) * rng.random(400) ** 4
    calls = []

    def product(block):
        calls.append(block.shape)
        return matrix @ (matrix.T @ block)

    values, scores = main_directions(product, 120, 5)
    left, sizes, _ = np.linalg.svd(matrix, full_matrices=False)
    assert np.allclose(values, sizes[:5], rtol=1e-6)
    assert np.allclose(np.abs(scores), np.abs(left[:, :5] * sizes[:5]), atol=1e-3)
    assert len(calls) < 10


def test_factors_of_a_table_of_low_rank(spark):
    tone = {("d1", "a"): 2.0, ("d2", "a"): 4.0, ("d1", "b"): 1.0, ("d2", "b"): 2.0, ("d3", "c"): 3.0, ("d4", "c"): 0.0}
    cells = spark.createDataFrame([(*k, v) for k, v in tone.items()], "date string, domain string, tone double")
    rows = {r["date"]: tuple(map(abs, tuple(r)[1:])) for r in row_factors(cells, "date", "domain", "tone", 5).collect()}
    assert rows == {k: pytest.approx(v, abs=1e-9) for k, v in {
        "d1": (5**0.5, 0, 0, 0, 0), "d2": (2 * 5**0.5, 0, 0, 0, 0), "d3": (0, 3, 0, 0, 0), "d4": (0, 0, 0, 0, 0),
    }.items()}
    assert row_factors(cells.limit(0), "date", "domain", "tone", 5).collect() == []


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_factors_hold_most_of_the_tone(spark, data_root, folder):
    days = daily.run_daily_outlet_sentiment(spark, tables(data_root, folder)).toPandas()
    matrix = days.pivot(index="date", columns="domain", values="daily_sentiment").fillna(0).sort_index()
    found = outlet_signals.run_outlet_tone_factors(spark, tables(data_root, folder)).toPandas().set_index("date").sort_index()
    assert list(found.index) == list(matrix.index)
    sizes = np.linalg.svd(matrix.to_numpy())[1][:5]
    assert np.allclose((found.to_numpy() ** 2).sum(axis=0), sizes**2, rtol=1e-3)
    unit = found.to_numpy() / sizes
    assert np.allclose(unit.T @ unit, np.eye(5), atol=1e-4)
    assert ((unit.T @ matrix.to_numpy()) ** 2).sum() > 0.999 * (sizes**2).sum()


def test_calls_of_shifts_are_plain_day_numbers(spark):
    rows = spark.createDataFrame([([1, -2, 4], [True, False, False, True])], "made array<int>, moves array<boolean>")
    counted = rows.select(outlet_signals.hits_of_shifts("made", "moves").alias("h")).first().h
    # shifted by 0 to 3 days, the calls hit 3, 2, 0 and 1 times
    assert tuple(counted) == (3, 6, 1)


def test_headlines_of_an_hour_share_a_price_lookup_except_at_the_full_hour(spark):
    def minute(text: str) -> dt.datetime:
        return dt.datetime.fromisoformat(f"2023-01-{text}:00+00:00")

    # made-up bars: the price rises at 12:00 each day, when the bar of 11:00 ends, and the last bar ends at 12:00
    bars = spark.createDataFrame(
        [("S", minute(f"{day:02d}T11:00"), 1.0, float(2**day), 1) for day in range(1, 5)],
        "symbol string, open_time timestamp, open double, close double, volume long",
    )
    lexicon = builders.lexicon(spark, {"good": 2.0})
    articles = builders.articles(spark, [
        {"title": f"good {i}", "domain": f"{i}.test", "language": "English", "seendate": f"202301{seen}Z"}
        for i, seen in enumerate(["03T115959", "03T120000", "03T120001", "02T115959", "02T120000"])
    ])
    found = {r.domain: (r.before_return, r.after_return) for r in outlet_signals.outlet_price_timing(articles, lexicon, bars).collect()}
    assert found == {"0.test": (1.0, 1.0), "1.test": (1.0, 1.0), "4.test": (1.0, 1.0)}
