"""Does news lead prices? Features without look-ahead, a backtest, and tests of words and outlets.

News counts from the UTC date it was fetched, so a table built today and one built
later agree on the past. A bar takes the news since the bar before it, which hands
weekend news to the next trading day. For that each bar lists the few dates it
covers, and the dates meet the daily news totals in a plain equi-join.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newssignal.functions.numeric import nan_to_null
from newssignal.functions.text import tokens
from newssignal.operators import articles as A
from newssignal.operators.evaluate import CONFUSION_COLUMNS, adjusted_for_number_of_tests, confusion_counts
from newssignal.operators.joins import broadcast_if_small
from newssignal.operators.outlets import daily_outlet_sentiment
from newssignal.operators.prices import price_features
from newssignal.operators.sentiment import sum_scores, with_base_sentiment_by_title
from newssignal.plans import reference_sql as RS
from newssignal.session import stored
from newssignal.sources.tables import Tables


def news_by_fetch_date(articles: DataFrame, lexicon: DataFrame) -> DataFrame:
    """(date, articles, tone): distinct English titles by the UTC date they were first fetched."""
    rows = A.language_filter(A.valid_seen(articles)).where(F.col("title").isNotNull())
    first = rows.groupBy("title").agg(F.to_date(F.min("fetched_at")).alias("date"))
    return with_base_sentiment_by_title(first, lexicon).groupBy("date").agg(
        F.count(F.lit(1)).alias("articles"), sum_scores().alias("tone")
    )


def news_since_last_bar(bars: DataFrame, news: DataFrame) -> DataFrame:
    """(symbol, price_date, articles, tone): news after the symbol's bar before and up to this one.

    A symbol's first bar has none before it and takes nothing.
    """
    before = F.lag("price_date").over(Window.partitionBy("symbol").orderBy("price_date"))
    covered = bars.select("symbol", "price_date", before.alias("before")).select(
        "symbol", "price_date",
        F.explode_outer(F.when(F.col("before") < F.col("price_date"),
                               F.sequence(F.date_add("before", 1), F.col("price_date")))).alias("date"),
    )
    return covered.join(news, "date", "left").groupBy("symbol", "price_date").agg(
        F.coalesce(F.sum("articles"), F.lit(0)).alias("articles"), sum_scores("tone").alias("tone")
    )


def point_in_time_features(articles: DataFrame, lexicon: DataFrame, bars_daily: DataFrame) -> DataFrame:
    """Per symbol and trading day, the news known by then beside the close and the next move."""
    known = news_since_last_bar(bars_daily, news_by_fetch_date(articles, lexicon))
    return price_features(bars_daily).join(known, ["symbol", "price_date"]).select(
        "symbol", F.col("price_date").alias("date"), "articles", F.col("tone").cast("double").alias("tone"),
        "close", "up_down", "lead_up_down",
    )


def tone_strategy_backtest(articles: DataFrame, lexicon: DataFrame, bars_daily: DataFrame,
                           cost: float = 0.001) -> DataFrame:
    """Growth of holding each asset only after positive tone, beside simply holding it.

    Bars without a positive close are left out; ``cost`` is paid at each change of position.
    """
    bars = bars_daily.select("symbol", "price_date", nan_to_null("close").alias("close")).where(F.col("close") > 0)
    known = news_since_last_bar(bars, news_by_fetch_date(articles, lexicon)).drop("articles")
    by_symbol = Window.partitionBy("symbol").orderBy("price_date")
    so_far = by_symbol.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    position = F.when(F.col("tone") > 0, 1).otherwise(0)
    change = F.col("position") != F.coalesce(F.lag("position").over(by_symbol), F.lit(0))
    held = (
        bars.join(known, ["symbol", "price_date"])
        .withColumn("position", position)
        .withColumn("asset_return", F.lead("close").over(by_symbol) / F.col("close") - 1)
        .withColumn("net_return", F.col("position") * F.col("asset_return") - F.when(change, cost).otherwise(0.0))
        .where(F.col("asset_return").isNotNull())
        .withColumn("equity", F.product(1 + F.col("net_return")).over(so_far))
        .withColumn("hold_equity", F.product(1 + F.col("asset_return")).over(so_far))
    )
    return held.select(
        "symbol", F.col("price_date").alias("date"), F.col("tone").cast("double").alias("tone"), "position",
        "asset_return", "net_return", "equity", "hold_equity",
        F.greatest(F.lit(1.0), F.max("equity").over(so_far)).alias("peak"),
    )


def chi_squared_tail(x: Column) -> Column:
    """Chance that a chi-squared variable with one degree of freedom is at least ``x``."""

    @F.pandas_udf("double")
    def tail(values: pd.Series) -> pd.Series:
        return (values / 2).pow(0.5).map(math.erfc)

    return tail(x)


def outlet_signal_screen(outlet_days: DataFrame, bars_daily: DataFrame, min_days: int = 30,
                         level: float = 0.05) -> DataFrame:
    """Test each outlet's daily tone against each asset's next move, corrected for the number of tests."""
    moves = price_features(bars_daily).select("symbol", F.col("price_date").alias("date"), "lead_up_down")
    counts = confusion_counts(
        outlet_days.join(moves, "date"), ["symbol", "domain"], F.col("daily_sentiment") > 0, F.col("lead_up_down")
    ).withColumn("n", F.col("tn") + F.col("fp") + F.col("fn") + F.col("tp")).where(F.col("n") >= min_days)
    tn, fp, fn, tp = (F.col(c).cast("double") for c in CONFUSION_COLUMNS)
    margins = (tp + fp) * (tn + fn) * (tp + fn) * (tn + fp)
    x = F.try_divide(F.col("n") * F.pow(tp * tn - fp * fn, F.lit(2.0)), margins)
    tests = counts.withColumn("p_value", chi_squared_tail(F.coalesce(x, F.lit(0.0))))
    # read three times: the number of tests, their ranks and the result
    tests = stored(tests.select("symbol", "domain", "n", *CONFUSION_COLUMNS, "p_value"), "outlet-tests")
    return adjusted_for_number_of_tests(tests).withColumn("significant", F.col("q_value") <= level)


def market_word_scores(articles: DataFrame, lexicon: DataFrame, bars_daily: DataFrame,
                       min_days: int = 30) -> DataFrame:
    """How much likelier an asset rises after days with a word in the headlines, as a log odds ratio.

    Words seen on fewer than ``min_days`` dates can't reach that number for any asset
    and leave before they meet the prices.
    """
    titles = A.prepared_articles(articles, columns=["title", "seen_ts"])
    seen = titles.select(F.to_date("seen_ts").alias("date"), F.explode(tokens("title")).alias("word")).distinct()
    seen = stored(seen, "word-days")
    frequent = seen.groupBy("word").agg(F.count(F.lit(1)).alias("dates")).where(F.col("dates") >= min_days)
    moves = price_features(bars_daily).select("symbol", F.col("price_date").alias("date"), "lead_up_down")
    rises = F.count_if(F.col("lead_up_down"))
    scored = (
        seen.join(frequent.select("word"), "word").join(moves, "date")
        .groupBy("symbol", "word").agg(F.count(F.lit(1)).alias("days"), rises.alias("up_days"))
        .where(F.col("days") >= min_days)
        .join(moves.groupBy("symbol").agg(F.count(F.lit(1)).alias("all"), rises.alias("all_up")), "symbol")
    )

    def log_odds(up: str, total: str) -> Column:
        return F.log((F.col(up) + 0.5) / (F.col(total) - F.col(up) + 0.5))

    known = broadcast_if_small(lexicon.select(F.col("token").alias("word"), "valence"))
    return scored.join(known, "word", "left").select(
        "symbol", "word", "days", "up_days",
        F.round(log_odds("up_days", "days") - log_odds("all_up", "all"), 4).alias("score"), "valence",
    )


# ----------------------------------------------------------------------------
# Entry points over a folder of input tables.

def run_point_in_time_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return point_in_time_features(t.articles, t.lexicon, t.bars_daily)


def run_tone_strategy_backtest(spark: SparkSession, tables_dir: str, cost: float = 0.001) -> DataFrame:
    t = Tables(spark, tables_dir)
    return tone_strategy_backtest(t.articles, t.lexicon, t.bars_daily, cost)


def run_outlet_signal_screen(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return outlet_signal_screen(daily_outlet_sentiment(t.articles, t.lexicon), t.bars_daily)


def run_market_word_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return market_word_scores(t.articles, t.lexicon, t.bars_daily)


# ----------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what the jobs above return, used by the tests.

_NEWS_CTES = [
    RS.VALID_CTE, RS.ENGLISH_CTE,
    """firsts AS (
  SELECT title, CAST(min(fetched_at) AT TIME ZONE 'UTC' AS DATE) AS date
  FROM english WHERE title IS NOT NULL GROUP BY title)""",
    *RS.score_ctes("firsts"),
    "news AS (SELECT date, sentiment FROM firsts JOIN scores USING (title))",
]

POINT_IN_TIME_FEATURES_SQL = RS.with_ctes(
    *_NEWS_CTES, *RS.PRICE_FEATURES_CTES,
    """spans AS (
  SELECT symbol, price_date, lag(price_date) OVER (PARTITION BY symbol ORDER BY price_date) AS before FROM bars_daily)""",
    """SELECT pf.symbol, pf.price_date AS date, count(news.date) AS articles,
       CAST(coalesce(sum(sentiment), 0) AS DOUBLE) AS tone, any_value(close) AS close,
       any_value(up_down) AS up_down, any_value(lead_up_down) AS lead_up_down
FROM pf JOIN spans USING (symbol, price_date)
LEFT JOIN news ON news.date > spans.before AND news.date <= price_date
GROUP BY pf.symbol, pf.price_date""",
)

TONE_STRATEGY_BACKTEST_SQL = RS.with_ctes(
    *_NEWS_CTES,
    """bars AS (
  SELECT symbol, price_date, close, lag(price_date) OVER w AS before, lead(close) OVER w / close - 1 AS asset_return
  FROM bars_daily WHERE close > 0 AND lower(CAST(close AS VARCHAR)) <> 'nan'
  WINDOW w AS (PARTITION BY symbol ORDER BY price_date))""",
    """toned AS (
  SELECT symbol, price_date, any_value(asset_return) AS asset_return, coalesce(sum(sentiment), 0) AS tone
  FROM bars LEFT JOIN news ON news.date > before AND news.date <= price_date GROUP BY symbol, price_date)""",
    "placed AS (SELECT *, CASE WHEN tone > 0 THEN 1 ELSE 0 END AS position FROM toned)",
    """paid AS (
  SELECT *, position * asset_return - CASE WHEN position <>
           lag(position, 1, 0) OVER (PARTITION BY symbol ORDER BY price_date) THEN 0.001 ELSE 0 END AS net_return
  FROM placed)""",
    """grown AS (
  SELECT *, product(1 + net_return) OVER w AS equity, product(1 + asset_return) OVER w AS hold_equity
  FROM paid WHERE asset_return IS NOT NULL WINDOW w AS (PARTITION BY symbol ORDER BY price_date))""",
    """SELECT symbol, price_date AS date, CAST(tone AS DOUBLE) AS tone, position, asset_return, net_return, equity,
       hold_equity, greatest(1, max(equity) OVER (PARTITION BY symbol ORDER BY price_date)) AS peak
FROM grown""",
)

MARKET_WORD_SCORES_SQL = RS.with_ctes(
    RS.VALID_CTE, RS.ENGLISH_CTE, RS.PREPARED_CTE, *RS.score_ctes("prepared"), *RS.PRICE_FEATURES_CTES,
    """word_days AS (
  SELECT DISTINCT CAST(seen_ts AS DATE) AS price_date, token AS word FROM prepared JOIN toks USING (title)
  WHERE token <> '')""",
    "base AS (SELECT symbol, count(*) AS n, count(*) FILTER (WHERE lead_up_down) AS u FROM pf GROUP BY symbol)",
    """counted AS (
  SELECT symbol, word, count(*) AS days, count(*) FILTER (WHERE lead_up_down) AS up_days
  FROM pf JOIN word_days USING (price_date) GROUP BY symbol, word HAVING count(*) >= 30)""",
    """SELECT symbol, word, days, up_days,
       round(ln((up_days + 0.5) / (days - up_days + 0.5)) - ln((u + 0.5) / (n - u + 0.5)), 4) AS score, valence
FROM counted JOIN base USING (symbol) LEFT JOIN lexicon ON token = word""",
)
