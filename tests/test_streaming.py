"""Streaming jobs: restarts do not change results, and results equal the batch definitions.

The archive is split into arrival-ordered files so that each micro-batch takes
one file; the stream is stopped after every batch and restarted from its
checkpoint.
"""

from __future__ import annotations

import time

import pytest
from pyspark.sql import functions as F

from newssignal.functions.numeric import nan_to_null
from newssignal.operators import articles as A
from newssignal.operators.outlets import bucket_sentiment
from newssignal.operators.sentiment import with_base_sentiment
from newssignal.session import fresh_folder
from newssignal.sources import responses as R
from newssignal.sources.tables import Tables
from newssignal.streaming import ingest, sentiment

PARTS = 4


def rows(df):
    return sorted(map(repr, df.collect()))


@pytest.fixture(scope="module")
def stream_dir(spark, data_root, tmp_path_factory):
    """sf0.01 tables with articles, bars and responses split into arrival-ordered files."""
    src = Tables(spark, f"{data_root}/sf0.01")
    out = tmp_path_factory.mktemp("stream-input")
    for name, order in (("articles", "fetched_at"), ("responses", "fetched_at"), ("bars_hourly", "open_time")):
        df = getattr(src, name).withColumn("_q", F.ntile(PARTS).over(
            __import__("pyspark.sql", fromlist=["Window"]).Window.orderBy(order)))
        for q in range(1, PARTS + 1):
            part = df.where(F.col("_q") == q).drop("_q").toPandas()
            part.to_parquet(out / f"{name}-{q}.parquet", index=False, coerce_timestamps="us")
            time.sleep(0.05)
    for name in ("lexicon", "modifiers"):
        getattr(src, name).toPandas().to_parquet(out / f"{name}.parquet", index=False, coerce_timestamps="us")
    return str(out)


@pytest.fixture(scope="module")
def whole(spark, data_root):
    """The same tables unsplit, for the batch definitions."""
    return Tables(spark, f"{data_root}/sf0.01")


def _restarting(run):
    """Run one batch at a time until a run adds nothing new, then once more to completion."""
    for _ in range(PARTS + 1):
        run(True)
    return run(False)


def test_article_ingest(spark, stream_dir, whole):
    root = fresh_folder(spark, "t-article-stream")
    got = _restarting(lambda once: ingest.streaming_article_ingest(spark, stream_dir, root, once=once, max_files=1))
    arts = whole.articles
    expected = ingest.first_arrivals(A.language_filter(A.valid_seen(arts)))
    assert rows(got) == rows(expected.select(*got.columns))
    quarantined = spark.read.parquet(f"{root}/quarantine").count()
    assert quarantined == A.with_seen_ts(arts).where(F.col("seen_ts").isNull()).count()


def test_bar_ingest(spark, stream_dir, whole):
    root = fresh_folder(spark, "t-bar-stream")
    got = _restarting(lambda once: ingest.streaming_bar_ingest(spark, stream_dir, root, once=once, max_files=1))
    bars = whole.bars_hourly.distinct()
    expected = bars.select("symbol", "open_time", nan_to_null("open").alias("open"),
                           nan_to_null("close").alias("close"), "volume")
    assert rows(got) == rows(expected)


def test_response_ingest(spark, stream_dir, whole):
    root = fresh_folder(spark, "t-response-stream")
    got = _restarting(lambda once: ingest.streaming_response_ingest(spark, stream_dir, root, once=once, max_files=1))
    resp = whole.responses
    parsed = R.parsed_bodies(resp).where(F.col("accepted"))
    latest = parsed.groupBy(*ingest.SLICE_KEY).agg(F.max(F.struct("fetched_at", "response_id")).alias("l"))
    ids = latest.select(*ingest.SLICE_KEY, F.col("l.response_id").alias("response_id"))
    expected = ids.join(R.flatten_articles(parsed), "response_id")
    assert rows(got) == rows(expected.select(*got.columns))


def test_hourly_sentiment(spark, stream_dir, whole):
    t = whole
    root = fresh_folder(spark, "t-hourly-stream")
    got = _restarting(lambda once: sentiment.streaming_hourly_outlet_sentiment(
        spark, stream_dir, root, t.lexicon, once=once, max_files=1, flush=not once))
    kept = A.language_filter(A.valid_seen(t.articles)).distinct()
    kept = kept.where(F.col("fetched_at") <= F.date_trunc("hour", "seen_ts") + F.expr("INTERVAL 49 HOURS"))
    expected = bucket_sentiment(with_base_sentiment(kept, t.lexicon), "hour")
    assert rows(got) == rows(expected.select(*got.columns))
    late = spark.read.parquet(f"{root}/late").count()
    assert late > 0


def test_morning_sentiment(spark, stream_dir, whole):
    t = whole
    outlets = [r[0] for r in t.articles.groupBy("domain").count().orderBy(F.desc("count")).limit(5).collect()]
    root = fresh_folder(spark, "t-morning-stream")
    got = _restarting(lambda once: sentiment.streaming_morning_sentiment(
        spark, stream_dir, root, t.lexicon, outlets, once=once, max_files=1))
    won = ingest.first_arrivals(A.language_filter(A.valid_seen(t.articles)))
    morning = won.where(F.col("domain").isin(outlets) & (F.hour("seen_ts") < 12))
    scored = with_base_sentiment(morning, t.lexicon)
    expected = scored.groupBy(F.to_date("seen_ts").alias("join_date")).agg(
        F.sum("sentiment").cast("double").alias("sentiment"), F.count(F.lit(1)).alias("articles"))
    assert rows(got) == rows(expected)


def test_files_may_come_in_any_order(spark, whole, tmp_path):
    """The later half of the archive arrives first: titles still keep the copy that was fetched first."""
    t, root = whole, fresh_folder(spark, "t-late-files")
    outlets = [r[0] for r in t.articles.groupBy("domain").count().orderBy(F.desc("count")).limit(5).collect()]
    late = F.col("fetched_at") >= F.lit("2023-03-01").cast("timestamp")
    for number, part in enumerate((late, ~late)):
        t.articles.where(part).toPandas().to_parquet(tmp_path / f"articles-{number}.parquet", index=False, coerce_timestamps="us")
        time.sleep(0.05)
    won = ingest.first_arrivals(A.language_filter(A.valid_seen(t.articles)))
    got = ingest.streaming_article_ingest(spark, str(tmp_path), f"{root}/titles", max_files=1)
    assert rows(got) == rows(won.select(*got.columns))
    scored = with_base_sentiment(won.where(F.col("domain").isin(outlets) & (F.hour("seen_ts") < 12)), t.lexicon)
    expected = scored.groupBy(F.to_date("seen_ts").alias("join_date")).agg(
        F.sum("sentiment").cast("double").alias("sentiment"), F.count(F.lit(1)).alias("articles"))
    got = sentiment.streaming_morning_sentiment(spark, str(tmp_path), f"{root}/tone", t.lexicon, outlets, max_files=1)
    assert rows(got) == rows(expected)
