"""Edge cases of the building blocks, on small hand-built rows (all invented for the tests)."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from newssignal.functions.numeric import accuracy
from newssignal.operators import articles as A
from newssignal.operators.outlets import bucket_sentiment, top_outlets
from newssignal.operators.prices import intraday_snapshot, price_features
from newssignal.operators.sentiment import headline_base_sentiment, headline_sentiment, rule_scores
from newssignal.sources import responses as R
from newssignal.sources.tables import RESPONSES_SCHEMA
from tests import builders as B

LEX = {"gain": 2.0, "rally": 1.5, "strong": 2.5, "weak": -1.5, "loss": -2.0, "crash": -2.5}


def scores(df):
    return {r.title: r.sentiment for r in df.collect()}


def test_base_scores(spark):
    arts = B.articles(spark, [{"title": t, "seendate": "20230101T000000Z"} for t in
                              ["gain", "gain loss", "steady", None, "GAIN!", "", "  gain\tgain "]])
    got = scores(headline_base_sentiment(arts, B.lexicon(spark, LEX)))
    assert got["gain"] == 0.4588 and got["GAIN!"] == 0.4588
    assert got["gain loss"] == 0.0 and got["steady"] == 0.0 and got[""] == 0.0
    assert got[None] is None
    assert got["  gain\tgain "] == round(4 / math.sqrt(16 + 15), 4)


def test_rule_scores(spark):
    arts = B.articles(spark, [{"title": t, "seendate": "20230101T000000Z"} for t in
                              ["not gain", "very gain", "gain!", "gain", "weak but gain", "GAIN today"]])
    mods = B.modifiers(spark, {"not": "negator", "very": "booster", "slightly": "dampener"})
    got = scores(headline_sentiment(arts, B.lexicon(spark, LEX), mods))
    assert got["not gain"] == -0.3570
    assert got["very gain"] == 0.5095
    assert got["gain!"] == 0.5093
    assert got["gain"] == 0.4588
    s = -1.5 * 0.5 + 2.0 * 1.5
    assert got["weak but gain"] == round(s / math.sqrt(s * s + 15), 4)
    s = 2.0 + 0.733
    assert got["GAIN today"] == round(s / math.sqrt(s * s + 15), 4)


def test_exact_decimal_sums_label_zero_red(spark):
    lex = {"p1": 0.1 * math.sqrt(15 / 0.99), "p2": 0.2 * math.sqrt(15 / 0.96), "n3": -0.3 * math.sqrt(15 / 0.91)}
    arts = B.articles(spark, [{"title": t, "seendate": "20230101T100000Z", "url": t} for t in ["p1", "p2", "n3"]])
    from newssignal.operators.sentiment import with_base_sentiment

    scored = with_base_sentiment(A.valid_seen(arts), B.lexicon(spark, lex))
    row = bucket_sentiment(scored, "day").first()
    assert row.daily_sentiment == 0.0 and row["count"] == 3


def test_seen_time_parsing(spark):
    bad = ["", "unknown", "2023-01-02T11:45:00Z", "20231301T000000Z", "20230102114500Z", "20230230T000000Z",
           "20230102T240000Z", "20230102T114500Z ", None]
    arts = B.articles(spark, [{"seendate": s, "title": "x"} for s in bad + ["20230102T114500Z"]])
    v = A.validate_articles(arts).collect()
    assert [r.problem for r in v[:-1]] == ["bad_seendate"] * len(bad)
    assert v[-1].problem is None and str(v[-1].seen_ts) == "2023-01-02 11:45:00"


def test_keywords(spark):
    arts = B.articles(spark, [{"title": t} for t in
                              ["Fed holds", "FedEx gains", None, "S&P 500 (index) up", "s&p 500 (INDEX)!", "x_fed"]])
    got = [r.title for r in A.keyword_filter(arts, ["fed"]).collect()]
    assert got == ["Fed holds"]
    got = [r.title for r in A.keyword_filter(arts, ["S&P 500 (index)"]).collect()]
    assert sorted(got) == ["S&P 500 (index) up", "s&p 500 (INDEX)!"]
    with pytest.raises(ValueError):
        A.keyword_filter(arts, [])


def test_dedup_keeps_case_and_space_variants(spark):
    titles = ["Market up", "market up", "Market  up", " Market up", "Market up"]
    arts = B.articles(spark, [{"title": t, "seendate": f"2023010{i + 1}T000000Z", "url": f"u{i}"}
                              for i, t in enumerate(titles)])
    once = A.title_dedup(A.valid_seen(arts))
    assert once.count() == 4
    assert {r.url for r in once.where(F.col("title") == "Market up").collect()} == {"u0"}
    assert sorted(map(repr, A.title_dedup(once).collect())) == sorted(map(repr, once.collect()))


def test_slice_boundaries_and_cap(spark):
    rows = [{"seendate": "20230102T000000Z", "title": "edge", "url": "edge"}]
    rows += [{"seendate": f"20230103T{h:02d}{m:02d}00Z", "title": f"t{h}-{m}", "url": f"u{h:02d}{m:02d}",
              "language": "Spanish" if h == 0 else "English"} for h in range(5) for m in range(60)][:251]
    arts = A.valid_seen(B.articles(spark, rows))
    tagged = {r.url: str(r.slice_start) for r in A.tag_slices(arts, "day").collect()}
    assert tagged["edge"] == "2023-01-02 00:00:00"
    capped = A.slice_cap(arts, "day", 250).where(F.col("slice_start") == "2023-01-03").collect()
    assert len(capped) == 250 and "u0000" not in {r.url for r in capped}


def test_ranking_ties_and_year(spark):
    days = [("2023-01-01", "b.com"), ("2023-01-02", "b.com"), ("2023-01-01", "a.com"), ("2023-01-03", "a.com"),
            ("2023-01-05", "c.com"), ("2024-01-01", "c.com"), ("2023-02-01", "c.com")]
    buckets = spark.createDataFrame([(d, dom, 1, 0.0) for d, dom in days],
                                    "date string, domain string, count long, daily_sentiment double"
                                    ).withColumn("date", F.to_date("date"))
    got = [(r.domain, r.rank) for r in top_outlets(buckets, 1, 2023).collect()]
    assert got == [("a.com", 1)]


def test_price_edges(spark):
    both = B.bars_daily(spark, [
        ("X", "2023-01-06", 100.001, 1), ("X", "2023-01-09", 100.004, 1), ("X", "2023-01-10", 101.0, 1),
        ("X", "2023-01-11", 0.0, 1), ("X", "2023-01-12", 5.0, 1), ("X", "2023-01-13", float("nan"), 1),
        ("X", "2023-01-16", 6.0, 1),
        ("Y", "2023-01-01", 1.0, 1), ("Y", "2023-01-02", 2.0, 1), ("Y", "2023-01-03", 3.0, 1),
    ]).repartition(3)
    pf = {(r.symbol, str(r.price_date)): r for r in price_features(both).collect()}
    assert pf[("X", "2023-01-09")].up_down is False
    assert ("X", "2023-01-11") not in pf and ("X", "2023-01-12") not in pf
    assert pf[("X", "2023-01-10")].lead_up_down is False
    assert pf[("Y", "2023-01-02")].up_down is True
    alone = price_features(both.where(F.col("symbol") == "Y")).collect()
    assert sorted(map(repr, alone)) == sorted(repr(v) for k, v in pf.items() if k[0] == "Y")
    hourly = B.bars_hourly(spark, [("X", "2023-01-09 11:00:00", 1.0, 1.0, 1)])
    snap = intraday_snapshot(both, hourly).collect()
    assert len(snap) == 1 and snap[0].up_down is True


def test_accuracy_rounding(spark):
    df = spark.createDataFrame([(5, 8), (23, 40), (2, 3)], "c long, n long")
    got = [r.a for r in df.select(accuracy("c", "n").alias("a")).collect()]
    assert got == [0.62, 0.57, 0.67]


def test_response_bodies(spark, tmp_path):
    bodies = [
        (1, '{"articles": [{"url": "u1", "title": "a\tb", "language": "English"}]}'),
        (2, "Service unavailable"), (3, '{"articles": [{"url": "u'), (4, "{'articles': []}"),
        (5, '{"articles": [{"url": "bad \\q"}]}'), (6, "{}"), (7, '{"articles": []}'),
        (8, '{"articles": [{"url": "u8"}]} trailing'),
    ]
    resp = spark.createDataFrame(
        [(i, None, "day", "q", None, b) for i, b in bodies], RESPONSES_SCHEMA
    )
    arts = R.parse_responses(resp).collect()
    assert [(r.response_id, r.position, r.title) for r in arts] == [(1, 0, "a\tb")]
    rejected = sorted(r.response_id for r in R.rejected_bodies(resp).collect())
    assert rejected == [2, 3, 4, 5, 8]
    empty = spark.createDataFrame([], RESPONSES_SCHEMA)
    assert R.parse_responses(empty).count() == 0
    assert R.parse_responses(empty).columns[:2] == ["response_id", "position"]


def test_response_files(spark, tmp_path):
    folder = tmp_path / "bodies"
    folder.mkdir()
    (folder / "a.json").write_text('{"articles": [\n {"url": "u1", "title": "t\\u00e9"}\n]}\n')
    (folder / "b.json").write_text("<html>error</html>")
    bodies = R.read_response_files(spark, str(folder)).withColumn("response_id", F.lit(1))
    parsed = R.parsed_bodies(bodies)
    got = {r.source_file.rsplit("/", 1)[-1]: r.accepted for r in parsed.collect()}
    assert got == {"a.json": True, "b.json": False}
    assert [r.title for r in R.flatten_articles(parsed).collect()] == ["té"]


def test_validation_side_tables(spark, data_root, tmp_path):
    from newssignal.plans import datasets

    out = str(tmp_path / "validation")
    checked = datasets.run_article_validation(spark, f"{data_root}/sf0.001", out)
    counts = {r.problem: r.rows for r in spark.read.parquet(f"{out}/problem_counts").collect()}
    assert sum(counts.values()) == checked.count()
    assert spark.read.parquet(f"{out}/quarantine").count() == checked.where(F.col("problem").isNotNull()).count()


def test_dedup_with_fewer_columns_keeps_the_same_winner(spark, data_root):
    from newssignal.sources.tables import Tables

    arts = A.valid_seen(Tables(spark, f"{data_root}/odd").articles)
    whole = A.title_dedup(arts)
    for cols in (["title", "seen_ts", "domain"], ["title", "domain", "url"], ["title", "sourcecountry"]):
        want = sorted(whole.select(*cols).collect(), key=str)
        got = sorted(A.title_dedup(arts, columns=cols).collect(), key=str)
        assert got == want, cols


def test_tokens_without_valence_or_kind_are_dropped_before_the_sort(spark, capsys):
    titles = B.articles(spark, [{"title": "not so very good"}, {"title": "plain words only"}, {"title": None}])
    scores = rule_scores(titles, B.lexicon(spark, {"good": 2.0}), B.modifiers(spark, {"not": "negator", "very": "booster"}))
    scores.explain()
    plan = capsys.readouterr().out
    # the plan lists the last step first
    assert plan.index("Window") < plan.index("isnotnull(valence")
    found = {r.title: r.sentiment for r in scores.collect()}
    value = (2.0 + 0.293) * -0.74
    assert float(found["not so very good"]) == round(value / (value**2 + 15) ** 0.5, 4)
    assert found["plain words only"] == 0 and found[None] is None
