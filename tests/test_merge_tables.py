"""Stored tables that take in batches: stops, repeats, second writers, and the jobs that use them."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newssignal.operators.outlets import daily_outlet_sentiment
from newssignal.plans import incremental
from newssignal.session import fresh_folder
from newssignal.sources import storage
from newssignal.sources.merge_tables import MergeStore, Table
from tests import builders as B

SCHEMA = T.StructType([T.StructField("key", T.StringType()), T.StructField("n", T.LongType())])
TABLES = {"sums": Table(SCHEMA, ["key"], lambda rows: rows.groupBy("key").agg(F.sum("n").alias("n")))}


def test_batches_of_any_size_add_up(spark):
    store = MergeStore(spark, fresh_folder(spark, "sums"), TABLES, rows_per_bucket=10)
    rng, total = random.Random(1), Counter()
    for size in (40, 0, 3, 90, 5, 5, 30):
        batch = {rng.choice(["", None, *"abcdefgh"]) if i < 4 else f"k{rng.randrange(99)}": rng.randrange(1, 9) for i in range(size)}
        total.update(batch)
        assert store.commit({"sums": spark.createDataFrame(list(batch.items()), SCHEMA)}) == {"sums": len(batch)}
    assert {r.key: r.n for r in store.read("sums").collect()} == dict(total)
    near = store.near("sums", spark.createDataFrame([("k7",), (None,), ("absent",)], "key string"))
    rows = {r.key: r.n for r in near.collect()}
    assert {k: rows.get(k) for k in ("k7", None)} == {k: total.get(k) for k in ("k7", None)}
    assert len(rows) < len(total) / 2


def test_a_second_writer_of_a_version_fails(spark):
    path = f"{fresh_folder(spark, 'versions')}/1.json"
    storage.write_new_text(spark, path, "first")
    with pytest.raises(Exception, match="already exists"):
        storage.write_new_text(spark, path, "second")
    assert storage.read_text(spark, path) == "first"


NEWS = [("a", "x.example", 3, "good"), ("b", "x.example", 3, "bad"), ("c", "y.example", 4, "good"), (None, "y.example", 4, None)]
LATER = [("a", "y.example", 1, "good"), ("b", "x.example", 5, "bad"), ("c", "y.example", 3, "good"), ("d", "x.example", 3, "bad"), (None, "a.example", 9, None)]


def articles(spark, rows):
    return B.articles(spark, [
        {"title": t and f"{word} {t}", "domain": domain, "seendate": f"2023010{day}T080000Z"} for t, domain, day, word in rows
    ])


def stopped(*_):
    raise RuntimeError("stopped")


def test_a_stopped_merge_loses_nothing(spark, monkeypatch):
    first, later, path = articles(spark, NEWS), articles(spark, LATER), fresh_folder(spark, "titles")
    prepared = [incremental.A.prepared_articles(rows) for rows in (first, later, first.unionByName(later))]

    def table():
        return sorted(map(repr, incremental.read_title_table(spark, path).collect()))

    assert incremental.merge_title_batch(spark, path, prepared[0]) == {"inserted": 4, "replaced": 0}
    before = table()
    with monkeypatch.context() as patch:
        patch.setattr(storage, "write_new_text", stopped)
        with pytest.raises(RuntimeError):
            incremental.merge_title_batch(spark, path, prepared[1])
    assert table() == before
    assert incremental.merge_title_batch(spark, path, prepared[1]) == {"inserted": 1, "replaced": 2}
    assert table() == sorted(map(repr, prepared[2].select(*incremental.MERGED_COLUMNS).collect()))
    assert incremental.merge_title_batch(spark, path, prepared[1]) == {"inserted": 0, "replaced": 0}


def test_outlet_days_change_by_differences(spark):
    lexicon, path = B.lexicon(spark, {"good": 2.0, "bad": -1.0}), fresh_folder(spark, "outlet-days")
    first, later = articles(spark, NEWS), articles(spark, LATER)
    incremental.upsert_outlet_days(spark, path, first, lexicon)
    assert incremental.upsert_outlet_days(spark, path, later, lexicon) == {"titles": 3, "days": 4}
    got = sorted(map(tuple, incremental.read_outlet_days(spark, path).collect()))
    assert got == sorted(map(tuple, daily_outlet_sentiment(first.unionByName(later), lexicon).collect()))
    assert [(str(d), o, n) for d, o, n, _ in got] == [
        ("2023-01-01", "y.example", 1), ("2023-01-03", "x.example", 2), ("2023-01-03", "y.example", 1), ("2023-01-04", "y.example", 1),
    ]
