"""Each job agrees with its DuckDB reference query on the sf0.01 and odd tables."""

from __future__ import annotations

import pytest

from newssignal.plans import datasets, reports
from tests.reference import assert_same


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_hourly_dataset_of_a_busy_day(spark, data_root, folder):
    """The default day has no matching article in these tables."""
    tables = f"{data_root}/{folder}"
    sql = datasets.HOURLY_ARTICLE_DATASET_SQL.replace("2024-07-01", "2023-05-25")
    assert assert_same(datasets.run_hourly_article_dataset(spark, tables, "2023-05-25"), tables, sql) > 5


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_outlets_with_a_share_of_the_active_days(spark, data_root, folder):
    """No outlet of these tables is active on most days, so a smaller share is asked for."""
    tables = f"{data_root}/{folder}"
    sql = reports.OUTLET_COVERAGE_FILTER_SQL.replace("0.7 *", "0.1 *")
    found = assert_same(reports.run_outlet_coverage_filter(spark, tables, 0.1), tables, sql)
    assert found < reports.run_outlet_coverage_filter(spark, tables, 0.0).count()


STREAM_CASES = {
    "streaming_bar_ingest": ("run_streaming_bar_ingest", "STREAMING_BAR_INGEST_SQL"),
    "streaming_article_ingest": ("run_streaming_article_ingest", "STREAMING_ARTICLE_INGEST_SQL"),
}


@pytest.mark.parametrize("name", sorted(STREAM_CASES))
def test_stream_matches_reference(spark, data_root, name):
    from newssignal.plans import streams

    run, sql = STREAM_CASES[name]
    tables = f"{data_root}/odd"
    assert_same(getattr(streams, run)(spark, tables), tables, getattr(streams, sql))
