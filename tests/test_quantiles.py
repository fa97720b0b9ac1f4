"""Exact rank selection by digit histograms equals sorting each group."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from newssignal.operators.quantiles import exact_rank_value


def test_lower_median_matches_sort(spark):
    rng = random.Random(3)
    rows = [("hot", rng.randint(-5_000_000, 90_000_000_000)) for _ in range(3000)]
    rows += [("ties", 42) for _ in range(7)] + [("one", -17)]
    rows += [("small", v) for v in (5, 1, 3, 1_000_000_000, -2)]
    df = spark.createDataFrame(rows, "g string, v long").repartition(5)
    got = {r.g: r.v for r in exact_rank_value(df, ["g"], "v", F.ceil(F.col("n") / 2)).collect()}
    groups = {}
    for g, v in rows:
        groups.setdefault(g, []).append(v)
    want = {g: sorted(vs)[math.ceil(len(vs) / 2) - 1] for g, vs in groups.items()}
    assert got == want
