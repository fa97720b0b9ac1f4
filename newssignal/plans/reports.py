"""Reports over prepared articles and prices: indices, profiles, lateness, lags.

All of these start from the prepared articles (valid seen time, English,
title-unique) or the outlet-day table and are plain aggregations or windows
partitioned by a small key (outlet, symbol); none collects a group into one
place or passes data through the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newssignal.functions.numeric import nan_to_null, pearson
from newssignal.functions.text import DEFAULT_KEYWORDS, matched_keywords, normalize_title
from newssignal.operators import articles as A
from newssignal.operators.evaluate import CONFUSION_COLUMNS, confusion_counts
from newssignal.operators.outlets import (
    BUCKET_COLUMNS, coverage_filter, daily_outlet_sentiment, hourly_outlet_sentiment, outlet_lifecycle, scored_prepared,
)
from newssignal.operators.prices import hourly_bar_dedup, price_features
from newssignal.operators.quantiles import exact_rank_value
from newssignal.operators.sentiment import sum_scores, with_rule_sentiment_by_title
from newssignal.plans import reference_sql as RS
from newssignal.sources.tables import Tables


def market_sentiment_index(scored: DataFrame) -> DataFrame:
    """Daily all-outlet tone: articles, outlets, exact total, mean and positive share."""
    scored_n = F.count("sentiment")
    out = scored.groupBy(F.to_date("seen_ts").alias("date")).agg(
        F.count(F.lit(1)).alias("articles"),
        F.countDistinct("domain").alias("outlets"),
        sum_scores("sentiment").alias("_total"),
        scored_n.alias("_scored"),
        F.count_if(F.col("sentiment") > 0).alias("_positive"),
    )
    has = F.col("_scored") > 0
    return out.select(
        "date", "articles", "outlets",
        F.col("_total").cast("double").alias("total"),
        F.when(has, F.col("_total").cast("double") / F.col("_scored")).alias("mean"),
        F.when(has, F.col("_positive") / F.col("_scored")).alias("positive_share"),
    )


def sentiment_by_country(scored: DataFrame) -> DataFrame:
    return scored.groupBy(F.to_date("seen_ts").alias("date"), "sourcecountry").agg(
        F.count(F.lit(1)).alias("articles"),
        sum_scores("sentiment").cast("double").alias("total"),
    )


def outlet_monthly_tone(scored: DataFrame) -> DataFrame:
    """Monthly mean tone per outlet and its change from the outlet's previous active month."""
    monthly = scored.groupBy("domain", F.trunc(F.to_date("seen_ts"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("articles"),
        F.avg(F.col("sentiment").cast("double")).alias("mean_tone"),
    )
    prev = F.lag("mean_tone").over(Window.partitionBy("domain").orderBy("month"))
    return monthly.withColumn("change", F.col("mean_tone") - prev)


def keyword_daily_counts(prepared: DataFrame, keywords: Sequence[str] = DEFAULT_KEYWORDS) -> DataFrame:
    rows = prepared.select(
        F.to_date("seen_ts").alias("date"), "domain",
        F.explode(matched_keywords("title", keywords)).alias("keyword"),
    )
    return rows.groupBy("date", "keyword").agg(
        F.count(F.lit(1)).alias("articles"), F.countDistinct("domain").alias("outlets")
    )


def hourly_news_profile(prepared: DataFrame) -> DataFrame:
    per = prepared.groupBy("domain", F.hour("seen_ts").alias("hour")).agg(F.count(F.lit(1)).alias("articles"))
    dom = Window.partitionBy("domain")
    running = dom.orderBy("hour").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.sum("articles").over(dom)
    return per.select(
        "domain", F.col("hour").cast("int").alias("hour"), "articles",
        (F.col("articles") / total).alias("share"),
        (F.sum("articles").over(running) / total).alias("cumulative_share"),
    )


def english_valid(articles: DataFrame) -> DataFrame:
    return A.language_filter(A.valid_seen(articles))


def syndication_report(articles: DataFrame) -> DataFrame:
    """Titles carried by two or more outlets: spread, first outlet and time to spread."""
    rows = english_valid(articles).where(F.col("title").isNotNull())
    out = rows.groupBy("title").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("domain").alias("outlets"),
        F.min(F.struct("seen_ts", "domain")).alias("_first"),
        F.max("seen_ts").alias("last_seen"),
    ).where(F.col("outlets") >= 2)
    spread = F.floor((F.unix_micros("last_seen") - F.unix_micros("_first.seen_ts")) / F.lit(60_000_000))
    return out.select(
        "title", "rows", "outlets",
        F.col("_first.domain").alias("first_domain"),
        F.col("_first.seen_ts").alias("first_seen"),
        "last_seen", spread.cast("bigint").alias("spread_minutes"),
    )


def first_reporter_credit(articles: DataFrame) -> DataFrame:
    report = syndication_report(articles).select("title", "first_domain")
    carriers = english_valid(articles).where(F.col("title").isNotNull()).select("title", "domain").distinct()
    j = carriers.join(report, "title", "inner")
    out = j.groupBy("domain").agg(
        F.count(F.lit(1)).alias("carried"),
        F.count_if(F.col("domain") == F.col("first_domain")).alias("first"),
    )
    return out.withColumn("first_share", F.col("first") / F.col("carried"))


def normalized_title_dedup(articles: DataFrame) -> DataFrame:
    rows = english_valid(articles).where(F.col("title").isNotNull())
    rows = rows.withColumn("norm_title", normalize_title("title"))
    out = rows.groupBy("norm_title").agg(
        F.min(F.struct("seen_ts", "domain", "url", "title")).alias("_w"),
        F.count(F.lit(1)).alias("copies"),
    )
    return out.select("norm_title", "_w.url", "_w.title", "_w.domain", "_w.seen_ts", "copies")


def news_burst_days(outlet_days: DataFrame, window_days: int = 28, factor: float = 3.0,
                    min_count: int = 5) -> DataFrame:
    """Outlet-days with at least ``factor`` x the mean daily count of the previous ``window_days``."""
    day_no = F.datediff("date", F.lit("1970-01-01").cast("date"))
    w = Window.partitionBy("domain").orderBy(day_no).rangeBetween(-window_days, -1)
    df = outlet_days.select(
        "domain", "date", "count",
        (F.coalesce(F.sum("count").over(w), F.lit(0)) / F.lit(float(window_days))).alias("baseline"),
        F.count(F.lit(1)).over(w).alias("_prior_days"),
    )
    keep = (F.col("_prior_days") > 0) & (F.col("count") >= factor * F.col("baseline")) & (F.col("count") >= min_count)
    return df.where(keep).select("domain", "date", "count", "baseline",
                                 (F.col("count") / F.col("baseline")).alias("ratio"))


def late_arrival_report(articles: DataFrame) -> DataFrame:
    """Per seen day: rows, rows over 1 and 7 days late, the largest delay and the lower median delay.

    The exact lower median (rank ceil(n/2)) is found by digit-wise histograms
    (``exact_rank_value``), so a day holding a large share of the archive is
    never sorted in one task.
    """
    rows = A.valid_seen(articles).select(
        F.to_date("seen_ts").alias("date"),
        (F.unix_micros("fetched_at") - F.unix_micros("seen_ts")).alias("delay_us"),
    )
    day_us = 86_400_000_000
    summary = rows.groupBy("date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("delay_us") > day_us).alias("late_1d"),
        F.count_if(F.col("delay_us") > 7 * day_us).alias("late_7d"),
        (F.max("delay_us") / F.lit(3_600_000_000.0)).alias("max_delay_hours"),
    )
    median = exact_rank_value(rows, ["date"], "delay_us", F.ceil(F.col("n") / 2))
    return summary.join(median, "date", "inner").select(
        "date", "rows", "late_1d", "late_7d", "max_delay_hours",
        (F.col("delay_us") / F.lit(60_000_000.0)).alias("median_delay_minutes"),
    )


def hourly_sentiment_reaction(outlet_hours: DataFrame, bars_hourly: DataFrame) -> DataFrame:
    """Each hour's all-outlet tone beside the next hour bar's open-to-close return, per symbol."""
    tone = outlet_hours.groupBy("date").agg(
        F.sum("count").alias("articles"), F.sum("daily_sentiment").cast("double").alias("total")
    )
    bars = hourly_bar_dedup(bars_hourly).where(
        F.col("open").isNotNull() & (F.col("open") > 0) & F.col("close").isNotNull()
    )
    bars = bars.select(
        "symbol", (F.col("open_time") - F.expr("INTERVAL 1 HOUR")).alias("date"),
        (F.col("close") / F.col("open") - 1).alias("next_return"),
    )
    return tone.join(bars, "date", "inner").select("symbol", "date", "articles", "total", "next_return")


def daily_returns(bars_daily: DataFrame) -> DataFrame:
    """(symbol, price_date, close, ret): unrounded close-to-close return per row."""
    w = Window.partitionBy("symbol").orderBy("price_date")
    df = bars_daily.select("symbol", "price_date", nan_to_null("close").alias("close"))
    return df.withColumn("ret", F.try_divide(F.col("close"), F.lag("close").over(w)) - 1)


def sentiment_return_lag_correlation(market: DataFrame, bars_daily: DataFrame, max_lag: int = 5) -> DataFrame:
    """Correlation of daily market tone with returns ``lag`` rows later, per symbol and lag."""
    w = Window.partitionBy("symbol").orderBy("price_date")
    rets = daily_returns(bars_daily)
    lags = list(range(-max_lag, max_lag + 1))
    shifted = rets.select(
        "symbol", "price_date",
        *[(F.lead("ret", L) if L >= 0 else F.lag("ret", -L)).over(w).alias(f"r{i}") for i, L in enumerate(lags)],
    )
    pairs = F.array(*[F.struct(F.lit(L).alias("lag"), F.col(f"r{i}").alias("r")) for i, L in enumerate(lags)])
    rows = shifted.select("symbol", "price_date", F.explode(pairs).alias("x"))
    tone = market.select(F.col("date").alias("price_date"), F.col("mean").alias("m"))
    j = rows.join(tone, "price_date", "inner").select("symbol", "x.lag", "m", "x.r")
    j = j.where(F.col("m").isNotNull() & F.col("r").isNotNull())
    out = j.groupBy("symbol", "lag").agg(
        F.count(F.lit(1)).alias("n"), pearson("m", "r").alias("c"),
    )
    # Every (symbol, lag) pair is reported, with n = 0 when no pair exists.
    grid = rets.select("symbol").distinct().select("symbol", F.explode(F.array(*[F.lit(L) for L in lags])).alias("lag"))
    full = grid.join(out, ["symbol", "lag"], "left")
    return full.select("symbol", F.col("lag").cast("int").alias("lag"),
                       F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
                       F.when(F.col("n") >= 3, F.col("c")).alias("correlation"))


def event_study_returns(market: DataFrame, bars_daily: DataFrame, threshold: float = 0.5,
                        horizons: Sequence[int] = (1, 2, 3, 4, 5)) -> DataFrame:
    """Mean forward returns after strongly positive or negative market-tone days."""
    kind = F.when(F.col("mean") >= threshold, "positive").when(F.col("mean") <= -threshold, "negative")
    events = market.select(F.col("date").alias("price_date"), kind.alias("kind")).where(F.col("kind").isNotNull())
    w = Window.partitionBy("symbol").orderBy("price_date")
    close = nan_to_null("close")
    bars = bars_daily.select("symbol", "price_date", close.alias("close"))
    ahead = bars.select(
        "symbol", "price_date",
        *[(F.try_divide(F.lead("close", h).over(w), F.col("close")) - 1).alias(f"h{h}") for h in horizons],
    )
    fwd = F.array(*[F.struct(F.lit(h).alias("horizon"), F.col(f"h{h}").alias("ret")) for h in horizons])
    rows = ahead.select("symbol", "price_date", F.explode(fwd).alias("x"))
    j = rows.join(events, "price_date", "inner")
    return j.groupBy("symbol", "kind", F.col("x.horizon").cast("int").alias("horizon")).agg(
        F.count("x.ret").alias("events"), F.avg("x.ret").alias("mean_return")
    )


def walk_forward_scorecard(outlet_days: DataFrame, bars_daily: DataFrame, k: int = 10) -> DataFrame:
    """Each month, the k outlets most active in earlier months only, scored within the month.

    Prior activity is carried forward per outlet: each active month's running
    count is spread over the months up to the outlet's next active month with
    ``sequence``, so every (outlet, later month) gets its prior count without any
    join between months and outlets.
    """
    monthly = outlet_days.groupBy("domain", F.trunc("date", "month").alias("m")).agg(F.count(F.lit(1)).alias("days"))
    last_month = monthly.agg(F.max("m")).scalar()
    w = Window.partitionBy("domain").orderBy("m")
    carried = monthly.select(
        "domain", "m",
        F.sum("days").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("prior"),
        F.lead("m").over(w).alias("next_m"),
    )
    first, upto = F.add_months("m", 1), F.coalesce(F.col("next_m"), last_month)
    months = F.when(first <= upto, F.sequence(first, upto, F.expr("INTERVAL 1 MONTH")))
    prior = carried.select("domain", "prior", F.explode(months).alias("month"))
    rank = F.row_number().over(Window.partitionBy("month").orderBy(F.col("prior").desc(), F.col("domain").asc()))
    chosen = prior.withColumn("rank", rank).where(F.col("rank") <= k).select("domain", "month")
    days = outlet_days.withColumn("month", F.trunc("date", "month")).join(chosen, ["domain", "month"], "inner")
    prices = price_features(bars_daily).withColumnRenamed("price_date", "date")
    j = days.join(prices, "date", "inner")
    return confusion_counts(
        j, ["symbol", "month", "domain"], F.col("daily_sentiment") > 0, F.col("lead_up_down")
    ).select("symbol", "month", "domain", *CONFUSION_COLUMNS, "accuracy")


def approx_outlet_reach(articles: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows and an HyperLogLog++ estimate of distinct titles per outlet and month."""
    rows = english_valid(articles)
    out = rows.groupBy("domain", F.trunc(F.to_date("seen_ts"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("title", rsd).alias("_est"),
    )
    return out.select("domain", "month", "rows", F.least(F.col("_est"), F.col("rows")).cast("bigint").alias("distinct_titles"))


def approx_sentiment_quantiles(scored: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile of headline scores per outlet from a bounded-error sketch."""
    s = F.col("sentiment").cast("double")
    q = F.percentile_approx(s, [0.5, 0.9], accuracy)
    out = scored.where(F.col("sentiment").isNotNull()).groupBy("domain").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return out.select("domain", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


# The sample counts each outlet's draws in 2^10 ranges.
DRAW_BITS, RANGE_BITS = 53, 10


def stratified_sample(prepared: DataFrame, fraction: float = 0.01, seed: int = 0) -> DataFrame:
    """``fraction`` of every outlet's rows, rounded, but at least one; reproducible.

    Each row draws a number from a hash of the seed and its title (unique in the
    input), so the choice does not depend on order or partitioning. An outlet keeps
    its smallest draws. How many rows fall in each range of draws is counted first;
    only the range in which the sample ends has to be put in order, so a hot outlet
    is never sorted as a whole.
    """
    draw = F.pmod(F.xxhash64(F.lit(seed), F.coalesce(F.col("title"), F.lit("\u0000null"))), F.lit(1 << DRAW_BITS))
    drawn = prepared.withColumn("_draw", draw).withColumn("_range", F.shiftright("_draw", DRAW_BITS - RANGE_BITS))
    outlet = Window.partitionBy("domain")
    wanted = F.greatest(F.lit(1), F.round(F.sum("_rows").over(outlet) * fraction))
    before = F.sum("_rows").over(outlet.orderBy("_range")) - F.col("_rows")
    ranges = (
        drawn.groupBy("domain", "_range").agg(F.count(F.lit(1)).alias("_rows"))
        .select("domain", "_range", (wanted - before).alias("_left")).where(F.col("_left") > 0)
    )
    place = F.row_number().over(Window.partitionBy("domain", "_range").orderBy("_draw", "title"))
    return (
        drawn.join(ranges, ["domain", "_range"]).withColumn("_place", place)
        .where(F.col("_place") <= F.col("_left")).select(*prepared.columns)
    )


# ----------------------------------------------------------------------------
# Entry points over a folder of input tables.

def _scored(t: Tables, columns: Sequence[str]) -> DataFrame:
    """Scored prepared articles with only ``columns`` (plus ``sentiment``) kept."""
    return scored_prepared(t.articles, t.lexicon, columns)


def run_market_sentiment_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market_sentiment_index(_scored(Tables(spark, tables_dir), BUCKET_COLUMNS))


def run_sentiment_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sentiment_by_country(_scored(Tables(spark, tables_dir), ["title", "seen_ts", "sourcecountry"]))


def run_outlet_monthly_tone(spark: SparkSession, tables_dir: str) -> DataFrame:
    return outlet_monthly_tone(_scored(Tables(spark, tables_dir), BUCKET_COLUMNS))


def run_keyword_daily_counts(spark: SparkSession, tables_dir: str, keywords: Sequence[str] = DEFAULT_KEYWORDS) -> DataFrame:
    prepared = A.prepared_articles(Tables(spark, tables_dir).articles, columns=BUCKET_COLUMNS)
    return keyword_daily_counts(prepared, keywords)


def run_hourly_news_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hourly_news_profile(A.prepared_articles(Tables(spark, tables_dir).articles, columns=["seen_ts", "domain"]))


def run_syndication_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return syndication_report(Tables(spark, tables_dir).articles)


def run_first_reporter_credit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return first_reporter_credit(Tables(spark, tables_dir).articles)


def run_normalized_title_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalized_title_dedup(Tables(spark, tables_dir).articles)


def run_outlet_lifecycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return outlet_lifecycle(daily_outlet_sentiment(t.articles, t.lexicon))


def run_outlet_coverage_filter(spark: SparkSession, tables_dir: str, share: float = 0.7) -> DataFrame:
    t = Tables(spark, tables_dir)
    return coverage_filter(daily_outlet_sentiment(t.articles, t.lexicon), share)


def run_news_burst_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return news_burst_days(daily_outlet_sentiment(t.articles, t.lexicon))


def run_late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_arrival_report(Tables(spark, tables_dir).articles)


def run_hourly_sentiment_reaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return hourly_sentiment_reaction(hourly_outlet_sentiment(t.articles, t.lexicon, keep_decimal=True), t.bars_hourly)


def run_sentiment_return_lag_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return sentiment_return_lag_correlation(market_sentiment_index(_scored(t, BUCKET_COLUMNS)), t.bars_daily)


def run_event_study_returns(spark: SparkSession, tables_dir: str, threshold: float = 0.5) -> DataFrame:
    t = Tables(spark, tables_dir)
    return event_study_returns(market_sentiment_index(_scored(t, BUCKET_COLUMNS)), t.bars_daily, threshold)


def run_walk_forward_scorecard(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    t = Tables(spark, tables_dir)
    return walk_forward_scorecard(daily_outlet_sentiment(t.articles, t.lexicon), t.bars_daily, k)


def run_approx_outlet_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_outlet_reach(Tables(spark, tables_dir).articles)


def run_approx_sentiment_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_sentiment_quantiles(_scored(Tables(spark, tables_dir), BUCKET_COLUMNS))


def run_stratified_article_sample(spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 0) -> DataFrame:
    return stratified_sample(A.prepared_articles(Tables(spark, tables_dir).articles), fraction, seed)


# ----------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what the jobs above return, used by the tests.

MARKET_SENTIMENT_INDEX_SQL = RS.with_ctes(
    *RS.SCORED_CTES,
    """SELECT CAST(seen_ts AS DATE) AS date, count(*) AS articles, count(DISTINCT domain) AS outlets,
       CAST(coalesce(sum(sentiment), 0) AS DOUBLE) AS total,
       CASE WHEN count(sentiment) > 0 THEN CAST(coalesce(sum(sentiment), 0) AS DOUBLE) / count(sentiment) END AS mean,
       CASE WHEN count(sentiment) > 0 THEN count(*) FILTER (WHERE sentiment > 0) / count(sentiment) END AS positive_share
FROM scored GROUP BY 1""",
)

SENTIMENT_BY_COUNTRY_SQL = RS.with_ctes(
    *RS.SCORED_CTES,
    "SELECT CAST(seen_ts AS DATE) AS date, sourcecountry, count(*) AS articles, "
    "CAST(coalesce(sum(sentiment), 0) AS DOUBLE) AS total FROM scored GROUP BY 1, 2",
)

OUTLET_MONTHLY_TONE_SQL = RS.with_ctes(
    *RS.SCORED_CTES,
    """monthly AS (
  SELECT domain, CAST(date_trunc('month', seen_ts) AS DATE) AS month, count(*) AS articles,
         avg(CAST(sentiment AS DOUBLE)) AS mean_tone
  FROM scored GROUP BY 1, 2)""",
    "SELECT *, mean_tone - lag(mean_tone) OVER (PARTITION BY domain ORDER BY month) AS change FROM monthly",
)


KEYWORD_DAILY_COUNTS_SQL = RS.with_ctes(
    RS.VALID_CTE, RS.ENGLISH_CTE, RS.PREPARED_CTE,
    "kw AS (SELECT unnest([" + ", ".join("'" + k.replace("'", "''") + "'" for k in DEFAULT_KEYWORDS) + "]) AS keyword)",
    """hits AS (
  SELECT CAST(seen_ts AS DATE) AS date, keyword, domain FROM prepared, kw
  WHERE regexp_matches(lower(title),
        '(^|[^\\pL\\p{Nd}_])' || regexp_escape(lower(keyword)) || '([^\\pL\\p{Nd}_]|$)'))""",
    "SELECT date, keyword, count(*) AS articles, count(DISTINCT domain) AS outlets FROM hits GROUP BY 1, 2",
)

HOURLY_NEWS_PROFILE_SQL = RS.with_ctes(
    RS.VALID_CTE, RS.ENGLISH_CTE, RS.PREPARED_CTE,
    "per AS (SELECT domain, CAST(hour(seen_ts) AS INTEGER) AS hour, count(*) AS articles FROM prepared GROUP BY 1, 2)",
    """SELECT domain, hour, articles, articles / sum(articles) OVER (PARTITION BY domain) AS share,
       sum(articles) OVER (PARTITION BY domain ORDER BY hour) / sum(articles) OVER (PARTITION BY domain) AS cumulative_share
FROM per""",
)

_SYNDICATION_CTE = """
synd AS (
  SELECT title, count(*) AS rows, count(DISTINCT domain) AS outlets,
         arg_min(domain, (seen_ts, domain)) AS first_domain, min(seen_ts) AS first_seen,
         max(seen_ts) AS last_seen,
         CAST(floor(date_diff('microseconds', min(seen_ts), max(seen_ts)) / 60000000) AS BIGINT) AS spread_minutes
  FROM english WHERE title IS NOT NULL GROUP BY title HAVING count(DISTINCT domain) >= 2)
"""

SYNDICATION_REPORT_SQL = RS.with_ctes(RS.VALID_CTE, RS.ENGLISH_CTE, _SYNDICATION_CTE, "SELECT * FROM synd")

FIRST_REPORTER_CREDIT_SQL = RS.with_ctes(
    RS.VALID_CTE, RS.ENGLISH_CTE, _SYNDICATION_CTE,
    "carriers AS (SELECT DISTINCT title, domain FROM english WHERE title IS NOT NULL)",
    """SELECT c.domain, count(*) AS carried, count(*) FILTER (WHERE c.domain = s.first_domain) AS first,
       count(*) FILTER (WHERE c.domain = s.first_domain) / count(*) AS first_share
FROM carriers c JOIN synd s USING (title) GROUP BY c.domain""",
)

NORMALIZED_TITLE_DEDUP_SQL = RS.with_ctes(
    RS.VALID_CTE, RS.ENGLISH_CTE,
    r"""normed AS (
  SELECT *, regexp_replace(regexp_replace(lower(title), '^[ \t\n\r]+|[ \t\n\r]+$', '', 'g'), '[ \t\n\r]+', ' ', 'g') AS norm_title
  FROM english WHERE title IS NOT NULL)""",
    """SELECT norm_title, arg_min(url, (seen_ts, domain, url, title)) AS url,
       arg_min(title, (seen_ts, domain, url, title)) AS title,
       arg_min(domain, (seen_ts, domain, url, title)) AS domain, min(seen_ts) AS seen_ts, count(*) AS copies
FROM normed GROUP BY norm_title""",
)

OUTLET_LIFECYCLE_SQL = RS.with_ctes(
    *RS.SCORED_CTES, RS.DAILY_BUCKETS_CTE,
    "gaps AS (SELECT *, date_diff('day', lag(date) OVER (PARTITION BY domain ORDER BY date), date) - 1 AS gap FROM buckets)",
    """SELECT domain, min(date) AS first_date, max(date) AS last_date, count(*) AS active_days,
       sum(count) AS articles, CAST(coalesce(max(gap), 0) AS INTEGER) AS longest_gap_days,
       CASE WHEN date_diff('day', max(date), (SELECT max(date) FROM buckets)) > 30 THEN 'ended' ELSE 'active' END AS status
FROM gaps GROUP BY domain""",
)

OUTLET_COVERAGE_FILTER_SQL = RS.with_ctes(
    *RS.SCORED_CTES, RS.DAILY_BUCKETS_CTE,
    """SELECT domain, count(*) AS count, 0.7 * (SELECT count(DISTINCT date) FROM buckets) AS threshold
FROM buckets GROUP BY domain HAVING count(*) >= 0.7 * (SELECT count(DISTINCT date) FROM buckets)""",
)

NEWS_BURST_DAYS_SQL = RS.with_ctes(
    *RS.SCORED_CTES, RS.DAILY_BUCKETS_CTE,
    """w AS (
  SELECT b.domain, b.date, b.count,
         (SELECT coalesce(sum(p.count), 0) FROM buckets p WHERE p.domain = b.domain
            AND p.date >= b.date - 28 AND p.date < b.date) / 28.0 AS baseline,
         (SELECT count(*) FROM buckets p WHERE p.domain = b.domain
            AND p.date >= b.date - 28 AND p.date < b.date) AS prior_days
  FROM buckets b)""",
    "SELECT domain, date, count, baseline, count / baseline AS ratio FROM w "
    "WHERE prior_days > 0 AND count >= 3 * baseline AND count >= 5",
)

LATE_ARRIVAL_REPORT_SQL = RS.with_ctes(
    RS.VALID_CTE,
    """d AS (
  SELECT CAST(seen_ts AS DATE) AS date,
         date_diff('microseconds', seen_ts, CAST(fetched_at AS TIMESTAMP)) AS delay_us
  FROM valid WHERE seen_ts IS NOT NULL)""",
    """SELECT date, count(*) AS rows, count(*) FILTER (WHERE delay_us > 86400000000) AS late_1d,
       count(*) FILTER (WHERE delay_us > 7 * 86400000000) AS late_7d,
       max(delay_us) / 3600000000.0 AS max_delay_hours,
       quantile_disc(delay_us, 0.5) / 60000000.0 AS median_delay_minutes
FROM d GROUP BY date""",
)

HOURLY_SENTIMENT_REACTION_SQL = RS.with_ctes(
    *RS.SCORED_CTES, RS.HOURLY_BUCKETS_CTE,
    "tone AS (SELECT date, sum(count) AS articles, CAST(sum(daily_sentiment) AS DOUBLE) AS total FROM hbuckets GROUP BY date)",
    """bars AS (
  SELECT symbol, CAST(open_time AS TIMESTAMP) - INTERVAL 1 HOUR AS date, close / open - 1 AS next_return
  FROM (SELECT DISTINCT * FROM bars_hourly)
  WHERE NOT (lower(CAST(open AS VARCHAR)) = 'nan') AND open > 0 AND NOT (lower(CAST(close AS VARCHAR)) = 'nan'))""",
    "SELECT symbol, date, articles, total, next_return FROM tone JOIN bars USING (date)",
)


def headline_rule_impact(scored_prepared: DataFrame, lexicon: DataFrame, modifiers: DataFrame) -> DataFrame:
    """Per outlet: mean base and rule-based tone, and the share of headlines whose sign the rules change.

    Shows how much the context rules (negation, degree words, contrast, emphasis)
    move each outlet's tone away from the plain lexicon sum. ``scored_prepared`` holds
    each title at most once, so the rules are applied to its rows in place.
    """
    j = with_rule_sentiment_by_title(scored_prepared.select("title", "domain", "sentiment"), lexicon, modifiers, "rule")
    flipped = F.signum(F.col("sentiment").cast("double")) != F.signum(F.col("rule").cast("double"))
    return j.groupBy("domain").agg(
        F.count(F.lit(1)).alias("articles"),
        F.avg(F.col("sentiment").cast("double")).alias("mean_base"),
        F.avg(F.col("rule").cast("double")).alias("mean_rule"),
        F.try_divide(F.count_if(flipped), F.count("sentiment")).alias("sign_change_share"),
    )


def run_headline_rule_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return headline_rule_impact(_scored(t, BUCKET_COLUMNS), t.lexicon, t.modifiers)

_MARKET_MEAN_CTE = """
market AS (
  SELECT CAST(seen_ts AS DATE) AS date,
         CASE WHEN count(sentiment) > 0 THEN CAST(coalesce(sum(sentiment), 0) AS DOUBLE) / count(sentiment) END AS mean
  FROM scored GROUP BY 1)
"""
_RETURNS_CTE = """
rets AS (
  SELECT symbol, price_date, close,
         row_number() OVER (PARTITION BY symbol ORDER BY price_date) AS i,
         (CASE WHEN lag(close) OVER (PARTITION BY symbol ORDER BY price_date) <> 0
               THEN close / lag(close) OVER (PARTITION BY symbol ORDER BY price_date) END) - 1 AS ret
  FROM (SELECT symbol, price_date,
               CASE WHEN lower(CAST(close AS VARCHAR)) = 'nan' THEN NULL ELSE close END AS close FROM bars_daily))
"""

SENTIMENT_RETURN_LAG_CORRELATION_SQL = RS.with_ctes(
    *RS.SCORED_CTES, _MARKET_MEAN_CTE, _RETURNS_CTE,
    "lags AS (SELECT CAST(unnest(range(-5, 6)) AS INTEGER) AS lag)",
    "grid AS (SELECT DISTINCT symbol, lag FROM rets, lags)",
    """pairs AS (
  SELECT a.symbol, lags.lag, m.mean AS m, b.ret AS r
  FROM rets a JOIN market m ON m.date = a.price_date, lags
  JOIN rets b ON b.symbol = a.symbol AND b.i = a.i + lags.lag
  WHERE m.mean IS NOT NULL AND b.ret IS NOT NULL)""",
    """stats AS (
  SELECT symbol, lag, count(*) AS n, covar_pop(m, r) AS c, var_pop(m) AS vm, var_pop(r) AS vr
  FROM pairs GROUP BY symbol, lag)""",
    """SELECT grid.symbol, grid.lag, coalesce(stats.n, 0) AS n,
       CASE WHEN stats.n >= 3 AND vm > 0 AND vr > 0 THEN greatest(-1.0, least(1.0, c / sqrt(vm * vr))) END AS correlation
FROM grid LEFT JOIN stats USING (symbol, lag)""",
)

EVENT_STUDY_RETURNS_SQL = RS.with_ctes(
    *RS.SCORED_CTES, _MARKET_MEAN_CTE, _RETURNS_CTE,
    """events AS (
  SELECT date, CASE WHEN mean >= 0.5 THEN 'positive' ELSE 'negative' END AS kind
  FROM market WHERE mean >= 0.5 OR mean <= -0.5)""",
    "horizons AS (SELECT CAST(unnest(range(1, 6)) AS INTEGER) AS horizon)",
    """fwd AS (
  SELECT a.symbol, e.kind, h.horizon,
         (CASE WHEN a.close <> 0 THEN b.close / a.close END) - 1 AS ret
  FROM rets a JOIN events e ON e.date = a.price_date CROSS JOIN horizons h
  LEFT JOIN rets b ON b.symbol = a.symbol AND b.i = a.i + h.horizon)""",
    "SELECT symbol, kind, horizon, count(ret) AS events, avg(ret) AS mean_return FROM fwd GROUP BY 1, 2, 3",
)

WALK_FORWARD_SCORECARD_SQL = RS.with_ctes(
    *RS.SCORED_CTES, RS.DAILY_BUCKETS_CTE, *RS.PRICE_FEATURES_CTES,
    "months AS (SELECT DISTINCT CAST(date_trunc('month', date) AS DATE) AS month FROM buckets)",
    """prior AS (
  SELECT m.month, b.domain, count(*) AS prior
  FROM months m JOIN buckets b ON b.date < m.month GROUP BY 1, 2)""",
    """chosen AS (
  SELECT month, domain FROM (
    SELECT *, row_number() OVER (PARTITION BY month ORDER BY prior DESC, domain) AS rk FROM prior)
  WHERE rk <= 10)""",
    """joined AS (
  SELECT pf.symbol, c.month, b.domain, b.daily_sentiment, pf.lead_up_down
  FROM chosen c JOIN buckets b ON b.domain = c.domain AND CAST(date_trunc('month', b.date) AS DATE) = c.month
  JOIN pf ON pf.price_date = b.date)""",
    RS.confusion_select("symbol, month, domain", "daily_sentiment > 0", "lead_up_down", "joined"),
)
