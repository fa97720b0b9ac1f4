"""Daily outlet tone against next-day price direction.

The flagship question: for each asset and each of the k most active recent
outlets, how often did the sign of the outlet's summed daily headline tone call
the next trading day's price direction?

Plan shape: articles are validated, filtered to English, deduplicated by title
(one shuffle on title), scored against the broadcast lexicon and summed per
(day, outlet) (one shuffle). Outlets are ranked with a distributed top-k and the
k-row list is broadcast to semi-join the outlet-days. Price features are one
window per symbol. The final join is on the date; the top outlets' outlet-days
are k x days rows, so adaptive execution turns it into a broadcast join at run
time while keeping a sort-merge fallback.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newssignal.functions.numeric import pearson
from newssignal.operators import articles as A
from newssignal.plans import reference_sql as RS
from newssignal.operators.evaluate import CONFUSION_COLUMNS, confusion_counts, wilson_interval
from newssignal.operators.outlets import (
    daily_outlet_sentiment, hourly_outlet_sentiment, outlet_activity, restrict_to, top_outlets,
)
from newssignal.operators.prices import next_close, price_features
from newssignal.operators.sentiment import headline_base_sentiment, headline_sentiment
from newssignal.sources.tables import Tables

PANEL_COLUMNS = [
    "symbol", "date", "domain", "count", "daily_sentiment", "sentiment_color",
    "close", "volume", "lead_price", "up_down", "lead_up_down", "day_color",
]


def sentiment_color(c: str = "daily_sentiment"):
    """'green' above zero, otherwise 'red' (neutral is red)."""
    return F.when(F.col(c) > 0, "green").otherwise("red")


def select_symbols(prices: DataFrame, symbols: Sequence[str] | None) -> DataFrame:
    if symbols is None:
        return prices
    return prices.where(F.col("symbol").isin(list(symbols)))


def daily_outlet_panel(outlet_days: DataFrame, bars_daily: DataFrame, k: int = 10, year: int = 2023,
                       symbols: Sequence[str] | None = None) -> DataFrame:
    """Top outlets' outlet-days joined to every symbol's price features of the same date."""
    top = top_outlets(outlet_days, k, year)
    days = restrict_to(outlet_days, top).withColumn("sentiment_color", sentiment_color())
    prices = select_symbols(price_features(bars_daily), symbols).withColumnRenamed("price_date", "date")
    return days.join(prices, "date", "inner").select(*PANEL_COLUMNS)


def daily_outlet_scorecard(outlet_days: DataFrame, bars_daily: DataFrame, k: int = 10, year: int = 2023,
                           symbols: Sequence[str] | None = None) -> DataFrame:
    panel = daily_outlet_panel(outlet_days, bars_daily, k, year, symbols)
    return confusion_counts(
        panel, ["symbol", "domain"], F.col("daily_sentiment") > 0, F.col("lead_up_down")
    ).select("symbol", "domain", *CONFUSION_COLUMNS, "accuracy")


def outlet_accuracy_by_year(panel: DataFrame) -> DataFrame:
    keyed = panel.withColumn("year", F.year("date"))
    return confusion_counts(
        keyed, ["symbol", "domain", "year"], F.col("daily_sentiment") > 0, F.col("lead_up_down")
    ).select("symbol", "domain", "year", *CONFUSION_COLUMNS, "accuracy")


# Thresholds -0.5, -0.4, ..., 0.5 as exact decimals.
SWEEP_THRESHOLDS = [f"{t / 10:.1f}" for t in range(-5, 6)]


def sentiment_threshold_sweep(panel_decimal: DataFrame, thresholds: Sequence[str] = SWEEP_THRESHOLDS) -> DataFrame:
    """Scorecard per threshold t with prediction ``daily_sentiment > t`` compared as decimals.

    The thresholds are a small fixed list, exploded in place (no join), so each
    panel row is evaluated against all of them in the same aggregation.
    """
    grid = F.array(*[F.lit(t).cast("decimal(3,1)") for t in thresholds])
    rows = panel_decimal.withColumn("threshold", F.explode(grid))
    out = confusion_counts(
        rows, ["symbol", "domain", "threshold"],
        F.col("daily_sentiment") > F.col("threshold"), F.col("lead_up_down"),
    )
    return out.select("symbol", "domain", F.col("threshold").cast("double").alias("threshold"),
                      *CONFUSION_COLUMNS, "accuracy")


def accuracy_confidence_interval(scorecard: DataFrame, z: float = 1.96) -> DataFrame:
    w = wilson_interval(scorecard, z)
    return w.select("symbol", "domain", "n", F.col("p").alias("accuracy"), "low", "high",
                    "base_rate", "beats_baseline")


def outlet_return_correlation(outlet_days: DataFrame, bars_daily: DataFrame, min_days: int = 30) -> DataFrame:
    """Pearson correlation of each outlet's daily tone with the next trading day's return."""
    returns = next_close(bars_daily).where(F.col("lead_return").isNotNull())
    j = outlet_days.join(returns.withColumnRenamed("price_date", "date"), "date", "inner")
    out = j.groupBy("symbol", "domain").agg(
        F.count(F.lit(1)).alias("n"),
        pearson("daily_sentiment", "lead_return").alias("correlation"),
        F.avg(F.when(F.col("daily_sentiment") > 0, F.col("lead_return"))).alias("mean_return"),
    ).where(F.col("n") >= min_days)
    return out.select("symbol", "domain", "n", "correlation", "mean_return")


# ----------------------------------------------------------------------------
# Entry points over a folder of input tables.

def run_title_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return A.title_dedup(A.language_filter(A.valid_seen(t.articles)))


def run_headline_base_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return headline_base_sentiment(t.articles, t.lexicon)


def run_headline_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return headline_sentiment(t.articles, t.lexicon, t.modifiers)


def run_daily_outlet_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return daily_outlet_sentiment(t.articles, t.lexicon)


def run_hourly_outlet_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return hourly_outlet_sentiment(t.articles, t.lexicon)


def run_outlet_activity(spark: SparkSession, tables_dir: str, grain: str = "day") -> DataFrame:
    t = Tables(spark, tables_dir)
    buckets = daily_outlet_sentiment(t.articles, t.lexicon) if grain == "day" else hourly_outlet_sentiment(t.articles, t.lexicon)
    return outlet_activity(buckets)


def run_top_outlets(spark: SparkSession, tables_dir: str, k: int = 10, year: int = 2023,
                    grain: str = "day") -> DataFrame:
    t = Tables(spark, tables_dir)
    buckets = daily_outlet_sentiment(t.articles, t.lexicon) if grain == "day" else hourly_outlet_sentiment(t.articles, t.lexicon)
    return top_outlets(buckets, k, year)


def run_daily_outlet_scorecard(spark: SparkSession, tables_dir: str, k: int = 10, year: int = 2023,
                               symbols: Sequence[str] | None = None) -> DataFrame:
    """Flagship: per symbol and top outlet, how often daily tone called the next move."""
    t = Tables(spark, tables_dir)
    return daily_outlet_scorecard(daily_outlet_sentiment(t.articles, t.lexicon), t.bars_daily, k, year, symbols)


def run_daily_outlet_panel(spark: SparkSession, tables_dir: str, k: int = 10, year: int = 2023) -> DataFrame:
    t = Tables(spark, tables_dir)
    panel = daily_outlet_panel(daily_outlet_sentiment(t.articles, t.lexicon), t.bars_daily, k, year)
    return panel.orderBy("symbol", "date", "domain")


def run_named_outlet_panel(spark: SparkSession, tables_dir: str, names: Sequence[str] | None = None,
                           k: int = 10, year: int = 2023) -> DataFrame:
    """The daily panel restricted to hand-picked outlets (default: the two largest top outlets)."""
    t = Tables(spark, tables_dir)
    outlet_days = daily_outlet_sentiment(t.articles, t.lexicon)
    if names is None:
        names = [r["domain"] for r in top_outlets(outlet_days, 2, year).collect()]
    names = list(names)
    panel = daily_outlet_panel(outlet_days, t.bars_daily, k, year)
    return panel.where(F.col("domain").isin(names)).orderBy("symbol", "date", "domain")


def run_outlet_accuracy_by_year(spark: SparkSession, tables_dir: str, k: int = 10, year: int = 2023) -> DataFrame:
    t = Tables(spark, tables_dir)
    panel = daily_outlet_panel(daily_outlet_sentiment(t.articles, t.lexicon), t.bars_daily, k, year)
    return outlet_accuracy_by_year(panel)


def run_sentiment_threshold_sweep(spark: SparkSession, tables_dir: str, k: int = 10, year: int = 2023) -> DataFrame:
    t = Tables(spark, tables_dir)
    days = daily_outlet_sentiment(t.articles, t.lexicon, keep_decimal=True)
    return sentiment_threshold_sweep(daily_outlet_panel(days, t.bars_daily, k, year))


def run_accuracy_confidence_interval(spark: SparkSession, tables_dir: str, k: int = 10, year: int = 2023) -> DataFrame:
    return accuracy_confidence_interval(run_daily_outlet_scorecard(spark, tables_dir, k, year))


def run_outlet_return_correlation(spark: SparkSession, tables_dir: str, min_days: int = 30) -> DataFrame:
    t = Tables(spark, tables_dir)
    return outlet_return_correlation(daily_outlet_sentiment(t.articles, t.lexicon), t.bars_daily, min_days)


# ----------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what the jobs above return, used by the tests.

_TOP_DAILY = RS.top_cte("top", "buckets")
_PANEL_CTE = """
panel AS (
  SELECT pf.symbol, b.date, b.domain, b.count, b.daily_sentiment,
         CASE WHEN b.daily_sentiment > 0 THEN 'green' ELSE 'red' END AS sentiment_color,
         pf.close, pf.volume, pf.lead_price, pf.up_down, pf.lead_up_down, pf.day_color
  FROM buckets b JOIN top USING (domain) JOIN pf ON pf.price_date = b.date)
"""
_PANEL_CTES = [*RS.SCORED_CTES, RS.DAILY_BUCKETS_CTE, _TOP_DAILY, *RS.PRICE_FEATURES_CTES, _PANEL_CTE]

TITLE_DEDUP_SQL = RS.with_ctes(RS.VALID_CTE, RS.ENGLISH_CTE, RS.PREPARED_CTE, "SELECT * FROM prepared")

HEADLINE_BASE_SENTIMENT_SQL = RS.with_ctes(
    *RS.score_ctes("articles"), "SELECT title, CAST(sentiment AS DOUBLE) AS sentiment FROM scores"
)

DAILY_OUTLET_SENTIMENT_SQL = RS.with_ctes(
    *RS.SCORED_CTES, RS.DAILY_BUCKETS_CTE,
    "SELECT date, domain, count, CAST(daily_sentiment AS DOUBLE) AS daily_sentiment FROM buckets",
)

HOURLY_OUTLET_SENTIMENT_SQL = RS.with_ctes(
    *RS.SCORED_CTES, RS.HOURLY_BUCKETS_CTE,
    "SELECT date, domain, count, CAST(daily_sentiment AS DOUBLE) AS daily_sentiment FROM hbuckets",
)

OUTLET_ACTIVITY_SQL = RS.with_ctes(
    *RS.SCORED_CTES, RS.DAILY_BUCKETS_CTE,
    "SELECT domain, CAST(year(max(date)) AS INTEGER) AS max_year, count(*) AS count FROM buckets GROUP BY domain",
)

TOP_OUTLETS_SQL = RS.with_ctes(*RS.SCORED_CTES, RS.DAILY_BUCKETS_CTE, _TOP_DAILY, "SELECT * FROM top")

DAILY_OUTLET_SCORECARD_SQL = RS.with_ctes(
    *_PANEL_CTES, RS.confusion_select("symbol, domain", "daily_sentiment > 0", "lead_up_down", "panel")
)

DAILY_OUTLET_PANEL_SQL = RS.with_ctes(
    *_PANEL_CTES,
    "SELECT symbol, date, domain, count, CAST(daily_sentiment AS DOUBLE) AS daily_sentiment, sentiment_color, "
    "close, volume, lead_price, up_down, lead_up_down, day_color FROM panel",
)

OUTLET_ACCURACY_BY_YEAR_SQL = RS.with_ctes(
    *_PANEL_CTES, "yearly AS (SELECT *, CAST(year(date) AS INTEGER) AS year FROM panel)",
    RS.confusion_select("symbol, domain, year", "daily_sentiment > 0", "lead_up_down", "yearly"),
)

SENTIMENT_THRESHOLD_SWEEP_SQL = RS.with_ctes(
    *_PANEL_CTES,
    "grid AS (SELECT CAST(unnest(range(-5, 6)) AS DECIMAL(3,1)) / 10 AS threshold)",
    "swept AS (SELECT panel.*, grid.threshold FROM panel, grid)",
    "card AS (" + RS.confusion_select("symbol, domain, threshold", "daily_sentiment > threshold",
                                       "lead_up_down", "swept") + ")",
    "SELECT symbol, domain, CAST(threshold AS DOUBLE) AS threshold, tn, fp, fn, tp, accuracy FROM card",
)

ACCURACY_CONFIDENCE_INTERVAL_SQL = RS.with_ctes(
    *_PANEL_CTES,
    "card AS (" + RS.confusion_select("symbol, domain", "daily_sentiment > 0", "lead_up_down", "panel") + ")",
    "base AS (SELECT symbol, domain, tn, fp, fn, tp, tn + fp + fn + tp AS n, (tn + tp) / (tn + fp + fn + tp) AS p FROM card)",
    """SELECT symbol, domain, n, p AS accuracy,
       (p + 1.96 * 1.96 / (2 * n)) / (1 + 1.96 * 1.96 / n)
         - 1.96 * sqrt(p * (1 - p) / n + 1.96 * 1.96 / (4 * n * n)) / (1 + 1.96 * 1.96 / n) AS low,
       (p + 1.96 * 1.96 / (2 * n)) / (1 + 1.96 * 1.96 / n)
         + 1.96 * sqrt(p * (1 - p) / n + 1.96 * 1.96 / (4 * n * n)) / (1 + 1.96 * 1.96 / n) AS high,
       greatest(fn + tp, tn + fp) / n AS base_rate,
       (p + 1.96 * 1.96 / (2 * n)) / (1 + 1.96 * 1.96 / n)
         - 1.96 * sqrt(p * (1 - p) / n + 1.96 * 1.96 / (4 * n * n)) / (1 + 1.96 * 1.96 / n)
         > greatest(fn + tp, tn + fp) / n AS beats_baseline
FROM base""",
)

OUTLET_RETURN_CORRELATION_SQL = RS.with_ctes(
    *RS.SCORED_CTES, RS.DAILY_BUCKETS_CTE, RS.PRICE_FEATURES_CTES[0],
    """nc AS (
  SELECT symbol, price_date, (CASE WHEN close <> 0 THEN lead_price / close END) - 1 AS lead_return
  FROM (SELECT *, lead(close) OVER (PARTITION BY symbol ORDER BY price_date) AS lead_price FROM pf0))""",
    """j AS (
  SELECT nc.symbol, b.domain, CAST(b.daily_sentiment AS DOUBLE) AS s, nc.lead_return AS r
  FROM buckets b JOIN nc ON nc.price_date = b.date WHERE nc.lead_return IS NOT NULL)""",
    """SELECT symbol, domain, count(*) AS n,
       CASE WHEN var_pop(s) > 0 AND var_pop(r) > 0
            THEN greatest(-1.0, least(1.0, covar_pop(s, r) / sqrt(var_pop(s) * var_pop(r)))) END AS correlation,
       avg(r) FILTER (WHERE s > 0) AS mean_return
FROM j GROUP BY symbol, domain HAVING count(*) >= 30""",
)

NAMED_OUTLET_PANEL_SQL = RS.with_ctes(
    *_PANEL_CTES,
    "SELECT symbol, date, domain, count, CAST(daily_sentiment AS DOUBLE) AS daily_sentiment, sentiment_color, "
    "close, volume, lead_price, up_down, lead_up_down, day_color FROM panel "
    "WHERE domain IN (SELECT domain FROM top WHERE rank <= 2)",
)
