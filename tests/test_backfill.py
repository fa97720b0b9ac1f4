"""A backfill stopped and restarted any number of times ends equal to the one-shot dataset."""

from __future__ import annotations

from newssignal.plans import datasets, incremental
from newssignal.session import fresh_folder
from newssignal.sources.tables import Tables


def rows(df):
    return sorted(map(repr, df.collect()))


def test_backfill_survives_restarts(spark, data_root):
    tables = Tables(spark, f"{data_root}/sf0.01")
    expected = rows(datasets.article_dataset(tables.articles, "2024-07-01", 60, "day"))
    root = fresh_folder(spark, "backfill-test")
    stops = 0
    while True:
        out = incremental.resumable_daily_backfill(
            spark, tables.articles, root, "2024-07-01", 60, slices_per_job=7, max_jobs=3
        )
        if out is not None:
            break
        stops += 1
    assert stops >= 2
    assert rows(out) == expected
    again = incremental.resumable_daily_backfill(spark, tables.articles, root, "2024-07-01", 60, slices_per_job=7)
    assert rows(again) == expected
