"""Mixing rates against a plain solver in memory."""

from __future__ import annotations

import numpy as np
import pytest

from newssignal.llm import source_mixing

MEMBERS = "doc_id long, n_tokens long, shares array<double>"


def members(spark, seed, rows=400):
    rng = np.random.default_rng(seed)
    shares = rng.dirichlet([2.0, 0.3, 0.2], rows)
    tokens = rng.integers(0, 900, rows)
    table = spark.createDataFrame([(i, int(n), s) for i, (n, s) in enumerate(zip(tokens, shares.tolist(), strict=True))], MEMBERS)
    return table, tokens / tokens.sum(), shares


def plain_solution(weights, shares, wanted, evenness, steps=60_000):
    """Accelerated projected gradient descent on the rates themselves."""
    rates = ahead = np.ones(len(weights))
    size = np.linalg.norm(shares.T @ (weights[:, None] * shares), 2) + evenness
    for k in range(steps):
        slope = shares @ (shares.T @ (weights * ahead) - wanted) + evenness * (ahead - 1)
        new = np.clip(ahead - slope / size, 0, source_mixing.MAX_RATE)
        rates, ahead = new, new + k / (k + 3) * (new - rates)
    return rates


@pytest.mark.parametrize("evenness", [1e-2, 1e-3])
def test_rates_equal_those_of_a_plain_solver(spark, evenness):
    table, weights, shares = members(spark, 1)
    rated = source_mixing.mixing_rates(table, {"a": 1.0, "b": 0.03, "c": 0.0}, evenness).orderBy("doc_id").collect()
    expected = plain_solution(weights, shares, np.array([1, 0.03, 0]), evenness)
    expected[weights == 0] = 1
    assert [r.rate for r in rated] == pytest.approx(expected.tolist(), abs=2e-3)
    reached = shares.T @ (weights * expected)
    assert rated[0].distance == pytest.approx(np.linalg.norm(reached - [1, 0.03, 0]), rel=1e-3)


def test_the_default_comes_as_close_as_any_rates(spark):
    table, weights, shares = members(spark, 2)
    turn, reached, distance = source_mixing.fit_rates(table, [1.0, 0.03, 0.0])
    best = shares.T @ (weights * plain_solution(weights, shares, np.array([1, 0.03, 0]), 0.0))
    assert distance <= 1.01 * np.linalg.norm(best - [1, 0.03, 0])
    assert distance == pytest.approx(np.linalg.norm(reached - [1, 0.03, 0]))
    assert np.isfinite(turn).all()


def test_odd_members(spark):
    """Nulls, repeated rows and one very long text: each row gets a rate, equal rows equal ones."""
    texts = [None, "", "good words " * 3, "good words " * 3, "poor " * 200_000]
    docs = spark.createDataFrame([("x", i, t, 9) for i, t in enumerate(texts)], "rate string, doc_id long, text string, shares int")
    labels = spark.createDataFrame([(2, 1, 0), (4, 0, 0), (None, 1, 1), (3, None, None)], "doc_id long, quality int, toxic int")
    model = source_mixing.train_domains(docs, source_mixing.label_domains(labels), ["good", "poor"])
    rated = source_mixing.mixing_rates(source_mixing.domain_members(docs, model), {"good": 0.9, "poor": 0.1}).orderBy("doc_id").collect()
    assert [r.n_tokens for r in rated] == [0, 0, 6, 6, 200_000]
    assert [r.rate for r in rated[:2]] == [1, 1]
    assert rated[2].rate == rated[3].rate > 1 > rated[4].rate
