"""Inputs at the edges: constant series, damaged response bodies, late files, names that look like numbers."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from newssignal.functions.numeric import pearson
from newssignal.functions.text import matched_keywords
from newssignal.operators.outlets import outlet_pivot
from newssignal.plans import prices, reports
from newssignal.session import fresh_folder
from newssignal.sources import responses as R
from newssignal.sources.tables import SCHEMAS
from newssignal.streaming import ingest, sentiment

UTC = dt.timezone.utc


@pytest.mark.parametrize("constant", [0.0, 0.3612])
def test_a_constant_series_has_no_correlation(spark, constant):
    pairs = spark.createDataFrame([(constant, float(i)) for i in range(35)], "x double, y double")
    assert pairs.agg(pearson("x", "y")).first()[0] is None
    assert pairs.agg(pearson("y", "x")).first()[0] is None
    assert pairs.agg(pearson("y", "y")).first()[0] == pytest.approx(1.0)


def test_a_value_without_partner_does_not_make_a_series_vary(spark):
    pairs = spark.createDataFrame([(1.0, 1.0), (1.0, 2.0), (5.0, None)], "x double, y double")
    assert pairs.agg(pearson("x", "y")).first()[0] is None


def test_only_whole_bodies_with_article_objects_are_accepted(spark):
    # bodies made up for this test, most of them damaged on purpose
    title = json.dumps({"articles": [{"title": "A \"articles\": null"}]})
    good = ['{"articles": []}', "{}", title, '{"articles": [{"title": "a\tb"}]} \n', '{"query": "x"}']
    bad = [
        '{"articles": []} {"error": 1}', '{"articles": []}garbage}', '{"articles": null}', '{"articles": [null]}',
        '{"articles": []}}', '{"articles": [], "end": 1} }', '{"articles": [', "", "<html></html>",
    ]
    table = spark.createDataFrame(list(enumerate(good + bad)), "response_id long, body string")
    accepted = {r.response_id for r in R.parsed_bodies(table).where("accepted").collect()}
    assert accepted == set(range(len(good)))


def article(title, fetched, seen="20240101T100000Z", domain="a.test"):
    values = {"url": "u", "url_mobile": "", "title": title, "seendate": seen, "socialimage": "", "domain": domain,
              "language": "English", "sourcecountry": "X", "theme": None, "fetched_at": fetched}
    return tuple(values[f.name] for f in SCHEMAS["articles"].fields)


def test_hourly_stream_reads_folders_and_keeps_rows_of_files_that_come_late(spark, tmp_path):
    first = dt.datetime(2024, 1, 1, 10, 30, tzinfo=UTC)
    later = first + dt.timedelta(days=30)
    lexicon = spark.createDataFrame([("good", 2.0)], "token string, valence double")
    root, folder = fresh_folder(spark, "late-files"), f"{tmp_path}/articles.parquet"
    batches = [
        [article("good one", first), article("far ahead", later, "20240131T100000Z")],
        # fetched in time, but its file comes after the hour has passed; the two differ by a microsecond
        [article("good two", first), article("good two", first + dt.timedelta(microseconds=1))],
    ]
    for rows in batches:
        spark.createDataFrame(rows, SCHEMAS["articles"]).coalesce(1).write.mode("append").parquet(folder)
        got = sentiment.streaming_hourly_outlet_sentiment(spark, str(tmp_path), root, lexicon, flush=False)
    assert [(r["date"].hour, r["count"]) for r in got.collect()] == [(10, 3)]


def test_bar_stream_reads_a_table_stored_as_a_folder(spark, tmp_path):
    when = dt.datetime(2024, 1, 1, tzinfo=UTC)
    row = {"symbol": "0005", "open_time": when, "open": 1.0, "close": 2.0, "volume": 3}
    bars = spark.createDataFrame([tuple(row[f.name] for f in SCHEMAS["bars_hourly"].fields)], SCHEMAS["bars_hourly"])
    bars.write.parquet(f"{tmp_path}/bars_hourly.parquet")
    assert ingest.streaming_bar_ingest(spark, str(tmp_path), fresh_folder(spark, "bars")).count() == 1
    assert prices.run_hourly_bar_dedup(spark, str(tmp_path)).first()["symbol"] == "0005"


def test_outlet_names_that_differ_in_case_keep_their_own_columns(spark):
    tone = spark.createDataFrame([(1, "a.test", 1.0), (1, "A.test", 2.0)], "date int, domain string, daily_sentiment double")
    assert tuple(outlet_pivot(tone, ["A.test", "a.test"]).first()) == (1, 2.0, 1.0)


def test_one_keyword_may_be_a_plain_string(spark):
    assert spark.range(1).select(matched_keywords(F.lit("The central bank"), "central bank")).first()[0] == ["central bank"]


def test_rule_impact_of_an_outlet_without_titles_is_null(spark):
    scored = spark.createDataFrame([("a.test", None, None)], "domain string, title string, sentiment double")
    lexicon = spark.createDataFrame([("good", 2.0)], "token string, valence double")
    modifiers = spark.createDataFrame([("not", "negator")], "token string, kind string")
    assert reports.headline_rule_impact(scored, lexicon, modifiers).first()["sign_change_share"] is None


def test_rule_impact_shuffles_headlines_once(spark, sf_small):
    plan = reports.run_headline_rule_impact(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(title") == 1
    assert "SortMergeJoin" not in plan


def test_article_stream_prefers_the_earlier_fetch_whatever_the_order_of_files(spark, tmp_path):
    early, late = (dt.datetime(2024, 1, day, tzinfo=UTC) for day in (1, 2))
    folder, root = f"{tmp_path}/articles.parquet", fresh_folder(spark, "late-copies")
    for rows in ([article("a", late), article("b", early)], [article("a", early), article("b", late)]):
        spark.createDataFrame(rows, SCHEMAS["articles"]).coalesce(1).write.mode("append").parquet(folder)
        got = ingest.streaming_article_ingest(spark, str(tmp_path), root)
    assert sorted((r.title, r.fetched_at.day) for r in got.collect()) == [("a", 1), ("b", 1)]
