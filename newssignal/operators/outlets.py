"""Outlet-level aggregates: tone per outlet and bucket, activity, ranking, pivots.

Outlet-bucket tone is the heart of every scorecard: prepared (English,
title-unique) articles are scored and grouped by (bucket, domain). The group-by
uses partial aggregation, so the hot outlet is pre-summed inside each map task
before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newssignal.functions.times import bucket_start, check_unit
from newssignal.operators.articles import prepared_articles
from newssignal.operators.joins import bounded_broadcast
from newssignal.operators.sentiment import sum_scores, with_base_sentiment_by_title

# What an outlet-bucket sum needs of each prepared article.
BUCKET_COLUMNS = ["title", "seen_ts", "domain"]


def scored_prepared(articles: DataFrame, lexicon: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Prepared articles (valid seen_ts, English, title-unique) with decimal ``sentiment``.

    ``columns`` (which must include ``title``) limits the kept columns, and with
    them the columns the scan reads.
    """
    return with_base_sentiment_by_title(prepared_articles(articles, columns=columns), lexicon)


def bucket_sentiment(scored: DataFrame, unit: str = "day", keep_decimal: bool = False) -> DataFrame:
    """(date, domain, count, daily_sentiment) per UTC day or hour and outlet.

    ``date`` is a date at day grain and the hour's start timestamp at hour grain.
    The sum is exact; ``keep_decimal`` keeps it as a decimal for further exact sums.
    """
    check_unit(unit)
    bucket = F.to_date("seen_ts") if unit == "day" else bucket_start("seen_ts", "hour")
    total = sum_scores("sentiment")
    out = scored.groupBy(bucket.alias("date"), "domain").agg(
        F.count(F.lit(1)).alias("count"), total.alias("daily_sentiment")
    )
    if not keep_decimal:
        out = out.withColumn("daily_sentiment", F.col("daily_sentiment").cast("double"))
    return out


def daily_outlet_sentiment(articles: DataFrame, lexicon: DataFrame, keep_decimal: bool = False) -> DataFrame:
    return bucket_sentiment(scored_prepared(articles, lexicon, BUCKET_COLUMNS), "day", keep_decimal)


def hourly_outlet_sentiment(articles: DataFrame, lexicon: DataFrame, keep_decimal: bool = False) -> DataFrame:
    return bucket_sentiment(scored_prepared(articles, lexicon, BUCKET_COLUMNS), "hour", keep_decimal)


def outlet_activity(buckets: DataFrame) -> DataFrame:
    """(domain, max_year, count): year of the last active bucket and number of buckets."""
    return buckets.groupBy("domain").agg(
        F.year(F.max("date")).alias("max_year"), F.count(F.lit(1)).alias("count")
    )


def top_outlets(buckets: DataFrame, k: int = 10, year: int | None = 2023) -> DataFrame:
    """(domain, count, rank): the k outlets with most buckets whose last bucket is in ``year``.

    Ties break by domain in binary order. ``orderBy(...).limit(k)`` plans as a
    distributed top-k (each task keeps k rows), so only k rows reach the final
    ranking, which is why a global window is safe there.
    """
    activity = outlet_activity(buckets)
    if year is not None:
        activity = activity.where(F.col("max_year") == year)
    top = activity.orderBy(F.col("count").desc(), F.col("domain").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("count").desc(), F.col("domain").asc()))
    return top.select("domain", "count", rank.cast("int").alias("rank"))


def restrict_to(buckets: DataFrame, outlets: DataFrame) -> DataFrame:
    """Semi-join buckets to a k-bounded outlet list (broadcast: its size is at most k)."""
    return buckets.join(bounded_broadcast(outlets.select("domain")), "domain", "left_semi")


def outlet_names(outlets: DataFrame) -> list[str]:
    """Collect the (k-bounded) outlet names, sorted, to fix pivot columns."""
    return sorted(r["domain"] for r in outlets.select("domain").collect())


def outlet_pivot(buckets: DataFrame, names: Sequence[str], index: str = "date",
                 value: str = "daily_sentiment") -> DataFrame:
    """One row per index value with a bucket of a named outlet; one zero-filled column per name."""
    names = list(names)
    rows = buckets.where(F.col("domain").isin(names)) if names else buckets.limit(0)
    if not names:
        return rows.select(index).distinct()
    # One sum per name: a pivot's columns couldn't be told apart when names differ only in case.
    return rows.groupBy(index).agg(*[
        F.coalesce(F.sum(F.when(F.col("domain") == n, F.col(value))).cast("double"), F.lit(0.0)).alias(n)
        for n in names
    ])


def coverage_filter(buckets: DataFrame, share: float = 0.7) -> DataFrame:
    """(domain, count, threshold): outlets active on at least share x all active days."""
    days = buckets.select("date").distinct().agg(F.count(F.lit(1))).scalar()
    threshold = (F.lit(share) * days).cast("double")
    return (
        outlet_activity(buckets)
        .withColumn("threshold", threshold)
        .where(F.col("count") >= F.col("threshold"))
        .select("domain", "count", "threshold")
    )


def outlet_lifecycle(buckets: DataFrame, ended_after_days: int = 30) -> DataFrame:
    """First/last active day, active days, articles, longest silence and status per outlet."""
    w = Window.partitionBy("domain").orderBy("date")
    gaps = buckets.select(
        "domain", "date", "count",
        (F.datediff("date", F.lag("date").over(w)) - 1).alias("gap"),
    )
    per = gaps.groupBy("domain").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("active_days"),
        F.sum("count").alias("articles"),
        F.coalesce(F.max("gap"), F.lit(0)).cast("int").alias("longest_gap_days"),
    )
    latest = buckets.agg(F.max("date")).scalar()
    status = F.when(F.datediff(latest, F.col("last_date")) > ended_after_days, "ended").otherwise("active")
    return per.select("domain", "first_date", "last_date", "active_days", "articles",
                      "longest_gap_days", status.alias("status"))
