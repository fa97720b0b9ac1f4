"""News of each asset: headlines that name it, their tone, and the asset's next move."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newssignal.operators.evaluate import confusion_counts
from newssignal.operators.outlets import BUCKET_COLUMNS, scored_prepared
from newssignal.operators.phrases import with_phrases
from newssignal.operators.prices import price_features
from newssignal.operators.sentiment import sum_scores
from newssignal.session import stored


def asset_headlines(articles: DataFrame, lexicon: DataFrame, names: DataFrame) -> DataFrame:
    """(symbol, title, date, domain, sentiment): English title-unique headlines by the assets they name.

    ``names`` holds (symbol, name); an asset may have several names and a name several assets.
    """
    scored = scored_prepared(articles, lexicon, BUCKET_COLUMNS).select(
        "title", F.to_date("seen_ts").alias("date"), "domain", "sentiment"
    )
    # read twice: to count the words of names and to match the names
    scored = stored(scored.where(F.col("title").isNotNull()), "scored-titles")
    named = with_phrases(scored, "title", names.select("symbol", F.col("name").alias("phrase")))
    return named.dropDuplicates(["title", "symbol"])


def asset_news_panel(articles: DataFrame, lexicon: DataFrame, bars_daily: DataFrame, names: DataFrame) -> DataFrame:
    """Per asset and trading day with news of it: its headlines, their summed tone, and its price directions."""
    days = asset_headlines(articles, lexicon, names).groupBy("symbol", "date").agg(
        F.count(F.lit(1)).alias("articles"), sum_scores().cast("double").alias("tone")
    )
    moves = price_features(bars_daily).select(
        "symbol", F.col("price_date").alias("date"), "close", "up_down", "lead_up_down"
    )
    return days.join(moves, ["symbol", "date"]).select(
        "symbol", "date", "articles", "tone", "close", "up_down", "lead_up_down"
    )


def asset_scorecard(panel: DataFrame) -> DataFrame:
    """Per asset, how often positive tone of its own news came before a rise."""
    return confusion_counts(panel, ["symbol"], F.col("tone") > 0, F.col("lead_up_down"))
