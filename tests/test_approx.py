"""Approximate and sampling jobs stay within their stated bounds and are reproducible."""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import functions as F

from newssignal.operators import articles as A
from newssignal.operators.outlets import scored_prepared
from newssignal.plans.reports import approx_outlet_reach, approx_sentiment_quantiles, stratified_sample
from newssignal.sources.tables import Tables


def test_reach_error_bound(spark, data_root):
    arts = Tables(spark, f"{data_root}/sf0.1").articles
    got = {(r.domain, r.month): r for r in approx_outlet_reach(arts).collect()}
    rows = A.language_filter(A.valid_seen(arts))
    exact = rows.groupBy("domain", F.trunc(F.to_date("seen_ts"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("title").alias("d"))
    exact = {(r.domain, r.month): r for r in exact.collect()}
    assert set(got) == set(exact)
    within5 = 0
    for k, e in exact.items():
        g = got[k]
        assert g.rows == e.rows and 0 <= g.distinct_titles <= g.rows
        err = abs(g.distinct_titles - e.d)
        assert err <= 0.15 * e.d
        within5 += err <= 0.05 * e.d
    assert within5 >= 0.95 * len(exact)


def test_quantile_rank_bound(spark, data_root):
    t = Tables(spark, f"{data_root}/sf0.01")
    scored = scored_prepared(t.articles, t.lexicon)
    got = {r.domain: r for r in approx_sentiment_quantiles(scored).collect()}
    values = defaultdict(list)
    for r in scored.where(F.col("sentiment").isNotNull()).select("domain", "sentiment").collect():
        values[r.domain].append(float(r.sentiment))
    assert set(got) == set(values)
    for d, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[d].n == n
        for q, v in ((0.5, got[d].p50), (0.9, got[d].p90)):
            target = math.ceil(q * n)
            lo = vs.index(v) + 1
            hi = n - vs[::-1].index(v)
            assert lo <= target + 0.01 * n and hi >= target - 0.01 * n
            if n <= 100:
                assert v == vs[target - 1]


def test_stratified_sample(spark, data_root):
    prepared = A.prepared_articles(Tables(spark, f"{data_root}/sf0.1").articles)
    f = 0.01
    sample = stratified_sample(prepared, f, seed=0)
    again = stratified_sample(prepared.repartition(13), f, seed=0)
    assert sorted(map(repr, sample.collect())) == sorted(map(repr, again.collect()))
    assert sample.select("title").distinct().count() == sample.count()
    n = {r.domain: r["count"] for r in prepared.groupBy("domain").count().collect()}
    k = {r.domain: r["count"] for r in sample.groupBy("domain").count().collect()}
    assert set(k) == set(n)
    for d, nd in n.items():
        assert k[d] >= 1 and abs(k[d] - max(1, nd * f)) <= 0.5
    other = stratified_sample(prepared, f, seed=1)
    assert sorted(map(repr, other.collect())) != sorted(map(repr, sample.collect()))
