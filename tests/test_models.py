"""Per-symbol direction models: chronological split, isolation of test rows, degenerate cases."""

from __future__ import annotations

import datetime as dt

import numpy as np

from newssignal.operators.models import direction_model, fit_logistic


def table(spark, symbol, labels, xs):
    start = dt.date(2023, 1, 1)
    rows = [(symbol, start + dt.timedelta(days=i), float(x), bool(y)) for i, (x, y) in enumerate(zip(xs, labels))]
    return spark.createDataFrame(rows, "symbol string, date date, `a.com` double, label boolean")


def scored(df):
    return sorted((r.symbol, str(r.date), round(r.probability, 12), r.prediction)
                  for r in direction_model(df, ["a.com"], "label", "date").collect())


def test_split_and_isolation(spark):
    rng = np.random.default_rng(7)
    xs = rng.normal(size=30)
    labels = (xs + rng.normal(scale=0.5, size=30)) > 0
    base = table(spark, "S", labels, xs)
    out = direction_model(base, ["a.com"], "label", "date").collect()
    assert len(out) == 30 - 24
    assert min(r.date for r in out) == dt.date(2023, 1, 25)
    flipped = labels.copy()
    flipped[24:] = ~flipped[24:]
    a = [(x[0], x[1], x[2]) for x in scored(base)]
    b = [(x[0], x[1], x[2]) for x in scored(table(spark, "S", flipped, xs))]
    assert a == b
    assert scored(base) == scored(base)


def test_constant_labels_and_zero_features(spark):
    const = table(spark, "C", [True] * 12, np.linspace(-1, 1, 12))
    assert all(r.prediction for r in direction_model(const, ["a.com"], "label", "date").collect())
    zeros = table(spark, "Z", [True, False] * 6, [0.0] * 12)
    probs = {round(r.probability, 12) for r in direction_model(zeros, ["a.com"], "label", "date").collect()}
    assert len(probs) == 1


def test_small_symbols_skipped(spark):
    small = table(spark, "T", [True, False] * 4, np.arange(8.0))
    assert direction_model(small, ["a.com"], "label", "date").count() == 0


def test_fit_logistic_separates():
    x = np.array([[-2.0], [-1.0], [-0.5], [0.5], [1.0], [2.0]])
    y = np.array([0, 0, 0, 1, 1, 1], dtype=float)
    b0, w = fit_logistic(x, y)
    p = 1 / (1 + np.exp(-(b0 + x[:, 0] * w[0])))
    assert ((p >= 0.5) == (y == 1)).all()
