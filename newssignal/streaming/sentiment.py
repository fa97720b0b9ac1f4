"""Streaming tone aggregates: per-hour outlet sums with a lateness limit, and morning tone.

Both keep exact decimal partial sums of each micro-batch, so the final figures are plain
sums over them and do not depend on how the stream was cut into batches, in which order
its files came or how often it was restarted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newssignal.functions.numeric import SCORE_SUM_TYPE
from newssignal.operators import articles as A
from newssignal.operators.sentiment import sum_scores, with_base_sentiment
from newssignal.session import stored
from newssignal.sources.merge_tables import MergeStore, Table
from newssignal.sources.tables import ARTICLE_COLUMNS, SCHEMAS
from newssignal.streaming.ingest import (
    _write_epoch, earlier_epochs, read_epochs, run_batches, table_stream, usable_articles,
)

DEFAULT_LATENESS_HOURS = 48


def _fingerprint():
    """A collision-resistant identity of a whole article row, for exact-repeat detection."""
    # JSON keeps milliseconds only, so the arrival time goes in as a number
    fields = [F.unix_micros(c).alias(c) if c == "fetched_at" else F.col(c) for c in ARTICLE_COLUMNS]
    return F.sha2(F.to_json(F.struct(*fields)), 256)


def hourly_batch(batch: DataFrame, epoch: int, root: str, lexicon: DataFrame,
                 lateness_hours: int = DEFAULT_LATENESS_HOURS) -> None:
    """Split off late rows, drop repeats and add partial hour sums.

    A row is late when it was fetched more than the limit after its hour H ended. That
    depends on the row alone, so files may come in any order.
    """
    spark = batch.sparkSession
    rows = A.language_filter(A.valid_seen(batch)).withColumn("hour", F.date_trunc("hour", "seen_ts"))
    closes = F.col("hour") + F.expr(f"INTERVAL {1 + lateness_hours} HOURS")
    rows = rows.withColumn("closes_at", closes).persist()
    try:
        _write_epoch(rows.where(F.col("fetched_at") > F.col("closes_at")).drop("closes_at"), f"{root}/late", epoch)
        kept = rows.where(F.col("fetched_at") <= F.col("closes_at")).withColumn("fp", _fingerprint())
        kept = kept.dropDuplicates(["fp"])
        seen = earlier_epochs(spark, f"{root}/seen", epoch)
        if seen is not None:
            # a repeat has the same hour, so only the batch's span of hours is read
            span = rows.agg(F.min("hour").alias("first"), F.max("hour").alias("last")).first()
            seen = seen.where(F.col("hour").between(F.lit(span["first"]), F.lit(span["last"])))
            kept = kept.join(seen.select("fp"), "fp", "left_anti")
        kept = kept.persist()
        _write_epoch(kept.select("hour", "fp"), f"{root}/seen", epoch)
        scored = with_base_sentiment(kept.drop("fp"), lexicon)
        partial = scored.groupBy(F.col("hour").alias("date"), "domain").agg(
            F.count(F.lit(1)).alias("count"), sum_scores("sentiment").alias("total")
        )
        _write_epoch(partial, f"{root}/partials", epoch)
        progress = batch.agg(F.max("fetched_at").alias("max_fetched"))
        _write_epoch(progress, f"{root}/progress", epoch)
        kept.unpersist()
    finally:
        rows.unpersist()


def hourly_totals(spark: SparkSession, root: str, lateness_hours: int, every_hour: bool = False) -> DataFrame:
    """Totals of the hours for which the latest fetch is past the limit, or of ``every_hour``.

    They are summed from the partial sums when read, so a row whose file came late counts as well.
    """
    sums = read_epochs(spark, f"{root}/partials").groupBy("date", "domain").agg(
        F.sum("count").alias("count"), F.sum("total").cast("double").alias("daily_sentiment")
    )
    if every_hour:
        return sums
    latest = read_epochs(spark, f"{root}/progress").agg(F.max("max_fetched")).first()[0]
    return sums.where(F.col("date") + F.expr(f"INTERVAL {1 + lateness_hours} HOURS") < F.lit(latest))


def streaming_hourly_outlet_sentiment(spark: SparkSession, tables_dir: str, root: str, lexicon: DataFrame,
                                      lateness_hours: int = DEFAULT_LATENESS_HOURS, once: bool = False,
                                      max_files: int | None = None, flush: bool = True) -> DataFrame:
    """Per-hour outlet counts and tone sums, for hours past the lateness limit.

    With ``flush`` the hours still open when the available input ends are
    returned too, giving the totals after the whole table has streamed.
    """
    run_batches(
        table_stream(spark, tables_dir, "articles", max_files),
        lambda b, e: hourly_batch(b, e, root, lexicon, lateness_hours),
        f"{root}/checkpoint", once,
    )
    totals = hourly_totals(spark, root, lateness_hours, every_hour=flush)
    return totals.select("date", "domain", "count", "daily_sentiment")


MORNING_ORDER = ["fetched_at", "seen_ts", "domain", "url"]


def _first_copies(rows: DataFrame) -> DataFrame:
    first = rows.groupBy("title").agg(F.min(F.struct(*MORNING_ORDER)).alias("copy"))
    return first.select("title", "copy.*")


def _summed_days(rows: DataFrame) -> DataFrame:
    return rows.groupBy("join_date").agg(
        F.sum("total").cast(SCORE_SUM_TYPE).alias("total"), F.sum("articles").alias("articles")
    )


def morning_store(spark: SparkSession, root: str) -> MergeStore:
    """Morning tone per day, beside the copy of each title that it may count."""
    titles = T.StructType([f for f in SCHEMAS["articles"].fields if f.name in ("title", "fetched_at", "domain", "url")])
    titles.add("seen_ts", T.TimestampType())
    days = T.StructType([
        T.StructField("join_date", T.DateType()), T.StructField("total", SCORE_SUM_TYPE), T.StructField("articles", T.LongType()),
    ])
    return MergeStore(spark, f"{root}/morning", {
        "titles": Table(titles, ["title"], _first_copies), "days": Table(days, ["join_date"], _summed_days),
    })


def morning_batch(batch: DataFrame, epoch: int, root: str, lexicon: DataFrame, outlets: Sequence[str],
                  cutoff: int = 12) -> None:
    """Change each day's morning tone by the titles whose first-fetched copy changes with this batch."""
    store = morning_store(batch.sparkSession, root)
    copies = usable_articles(batch, epoch, f"{root}/quarantine").select("title", *MORNING_ORDER)
    changes = stored(store.improved("titles", copies, MORNING_ORDER), "arrived-titles")
    sides = F.array(
        F.struct(F.lit(1).alias("sign"), "seen_ts", "domain"),
        F.struct(F.lit(-1).alias("sign"), F.col("replaced.seen_ts").alias("seen_ts"), F.col("replaced.domain").alias("domain")),
    )
    moves = changes.select("title", F.inline(sides))
    moves = moves.where(F.col("domain").isin(list(outlets)) & (F.hour("seen_ts") < cutoff))
    days = with_base_sentiment(moves, lexicon).groupBy(F.to_date("seen_ts").alias("join_date")).agg(
        sum_scores(F.col("sign") * F.col("sentiment")).cast(SCORE_SUM_TYPE).alias("total"), F.sum("sign").alias("articles")
    )
    store.commit({"titles": changes, "days": stored(days, "morning-changes")})


def streaming_morning_sentiment(spark: SparkSession, tables_dir: str, root: str, lexicon: DataFrame,
                                outlets: Sequence[str], cutoff: int = 12, once: bool = False,
                                max_files: int | None = None) -> DataFrame:
    """Pooled morning tone per day for the listed outlets, updated as (late) articles arrive."""
    run_batches(
        table_stream(spark, tables_dir, "articles", max_files),
        lambda b, e: morning_batch(b, e, root, lexicon, outlets, cutoff),
        f"{root}/checkpoint", once,
    )
    days = morning_store(spark, root).read("days").where(F.col("articles") > 0)
    return days.select("join_date", F.col("total").cast("double").alias("sentiment"), "articles")
