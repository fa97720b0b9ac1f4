"""Incremental maintenance of stored tables: batch merges, upserts and resumable backfills.

Merged tables are stored as parts with a manifest (``sources/merge_tables.py``): a batch is
compared with the stored rows near its keys only, adds what it changes, and becomes visible
in one atomic commit.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newssignal.functions.numeric import SCORE_SUM_TYPE, SCORE_TYPE
from newssignal.functions.text import DEFAULT_KEYWORDS
from newssignal.operators import articles as A
from newssignal.operators.sentiment import sum_scores, with_base_sentiment_by_title
from newssignal.session import fresh_folder, stored
from newssignal.sources import storage
from newssignal.sources.merge_tables import MergeStore, Table
from newssignal.sources.tables import ARTICLE_COLUMNS, ARTICLES_SCHEMA, Tables

SEEN = T.StructField("seen_ts", T.TimestampType())
MERGED_COLUMNS = ARTICLE_COLUMNS + ["seen_ts"]


def title_store(spark: SparkSession, path: str) -> MergeStore:
    """A title-unique article dataset; each title keeps its earliest copy."""
    schema = T.StructType([*ARTICLES_SCHEMA.fields, SEEN])
    return MergeStore(spark, path, {"titles": Table(schema, ["title"], A.title_dedup)})


def merge_title_batch(spark: SparkSession, path: str, batch: DataFrame) -> dict[str, int]:
    """Upsert prepared articles into the dataset at ``path``, which the first batch creates.

    Returns the numbers of inserted and replaced titles. Merging the same batch again inserts
    and replaces nothing and writes no data, so a run that was stopped can be repeated.
    """
    store = title_store(spark, path)
    rest = [c for c in MERGED_COLUMNS if c not in (*A.WINNER_ORDER, "title")]
    copies = A.title_dedup(batch.select(*MERGED_COLUMNS))
    changes = stored(store.improved("titles", copies, [*A.WINNER_ORDER, *rest]), "title-changes")
    replaced = changes.where(F.col("replaced").isNotNull()).count()
    return {"inserted": store.commit({"titles": changes})["titles"] - replaced, "replaced": replaced}


def read_title_table(spark: SparkSession, path: str) -> DataFrame:
    return title_store(spark, path).read("titles").select(*MERGED_COLUMNS)


def _earliest(rows: DataFrame) -> DataFrame:
    first = rows.groupBy("title").agg(F.min(F.struct("seen_ts", "domain", "sentiment")).alias("copy"))
    return first.select("title", "copy.*")


def _summed(rows: DataFrame) -> DataFrame:
    sums = rows.groupBy("date", "domain").agg(F.sum("count").alias("count"), F.sum("total").cast(SCORE_SUM_TYPE).alias("total"))
    return sums.where((F.col("count") != 0) | (F.col("total") != 0))


def outlet_day_store(spark: SparkSession, path: str) -> MergeStore:
    """Outlet-days as sums that batches change by differences, beside the copy of each title that they count."""
    titles = T.StructType([
        T.StructField("title", T.StringType()), SEEN, T.StructField("domain", T.StringType()), T.StructField("sentiment", SCORE_TYPE),
    ])
    days = T.StructType([
        T.StructField("date", T.DateType()), T.StructField("domain", T.StringType()), T.StructField("count", T.LongType()),
        T.StructField("total", SCORE_SUM_TYPE),
    ])
    return MergeStore(spark, path, {
        "titles": Table(titles, ["title"], _earliest), "days": Table(days, ["date", "domain"], _summed),
    })


def upsert_outlet_days(spark: SparkSession, path: str, batch: DataFrame, lexicon: DataFrame) -> dict[str, int]:
    """Add newly fetched articles to the outlet-days at ``path``, which the first batch creates.

    A title counts for the outlet and day of its earliest copy. Where the batch holds a new
    title or an earlier copy, its score moves to that copy's outlet-day; nothing else changes,
    so earlier articles aren't read again. Sums are exact decimals, so the table equals one
    computed from all articles at once. Returns the numbers of changed titles and outlet-days.
    """
    store = outlet_day_store(spark, path)
    copies = A.prepared_articles(batch, columns=["title", "seen_ts", "domain"])
    better = store.improved("titles", copies, ["seen_ts", "domain"])
    changes = stored(with_base_sentiment_by_title(better, lexicon), "winning-copies")
    added = F.struct(F.lit(1).alias("sign"), F.to_date("seen_ts").alias("date"), "domain")
    taken = F.struct(
        F.lit(-1).alias("sign"), F.to_date("replaced.seen_ts").alias("date"), F.col("replaced.domain").alias("domain")
    )
    moves = changes.select("sentiment", F.explode(F.array(added, F.when(F.col("replaced").isNotNull(), taken))).alias("move"))
    moves = moves.where(F.col("move").isNotNull()).groupBy("move.date", "move.domain").agg(
        F.sum("move.sign").alias("count"), sum_scores(F.col("move.sign") * F.col("sentiment")).cast(SCORE_SUM_TYPE).alias("total")
    )
    return store.commit({"titles": changes, "days": stored(moves, "outlet-day-changes")})


def read_outlet_days(spark: SparkSession, path: str) -> DataFrame:
    """(date, domain, count, daily_sentiment) of every outlet-day that has articles."""
    days = outlet_day_store(spark, path).read("days").where(F.col("count") > 0)
    return days.select("date", "domain", "count", F.col("total").cast("double").alias("daily_sentiment"))


# ----------------------------------------------------------------------------
# Resumable backfill of the daily article dataset.

def _slice_rows(articles: DataFrame, start: dt.datetime, end: dt.datetime, keywords, theme, cap) -> DataFrame:
    """Matched, capped, English rows of the day slices in [start, end).

    The text bound on ``seendate`` is a pushed-down Parquet filter (the text sorts
    like the time it encodes), so a slice job skips row groups outside its days.
    """
    lo, hi = start.strftime("%Y%m%dT%H%M%SZ"), end.strftime("%Y%m%dT%H%M%SZ")
    rows = articles.where((F.col("seendate") >= lo) & (F.col("seendate") < hi))
    rows = A.valid_seen(rows).where(
        (F.col("seen_ts") >= F.lit(start).cast("timestamp")) & (F.col("seen_ts") < F.lit(end).cast("timestamp"))
    )
    rows = A.keyword_filter(rows, keywords)
    if theme is not None:
        rows = rows.where(F.col("theme") == F.lit(theme))
    capped = A.slice_cap(A.tag_slices(rows, "day"), "day", cap)
    return A.language_filter(capped)


def resumable_daily_backfill(spark: SparkSession, articles: DataFrame, out_root: str,
                             as_of: str = "2024-07-01", days: int = 200,
                             keywords: Sequence[str] = DEFAULT_KEYWORDS, theme: str | None = "ECON_STOCKMARKET",
                             cap: int | None = 250, slices_per_job: int = 10,
                             max_jobs: int | None = None) -> DataFrame | None:
    """Process day slices and record each; then dedup across slices.

    One job computes ``slices_per_job`` slices into a draft folder, from which each slice moves
    to its own folder in one step. That folder, empty if nothing matched, is the record that
    the slice is done. A restarted run computes only the slices that have none. ``max_jobs``
    stops early (returning None), which is how an interrupted run is exercised.
    """
    if not list(keywords or []):
        raise ValueError("keywords must not be empty")
    end = dt.datetime.fromisoformat(str(as_of)).replace(hour=0, minute=0, second=0, microsecond=0)
    # other settings select other rows, so each set of them has folders of its own
    settings = hashlib.sha256(repr((sorted(keywords), theme, cap)).encode()).hexdigest()[:16]
    root = f"{out_root}/slices-{settings}"
    done = set(storage.names(spark, root))
    starts = [end - dt.timedelta(days=i) for i in range(days, 0, -1)]
    missing = [day for day in starts if f"day={day:%Y-%m-%d}" not in done]
    for job, at in enumerate(range(0, len(missing), slices_per_job)):
        if job == max_jobs:
            return None
        part = missing[at: at + slices_per_job]
        rows = _slice_rows(articles, part[0], part[-1] + dt.timedelta(days=1), keywords, theme, cap)
        rows = rows.withColumn("day", F.to_date("slice_start")).where(F.col("day").isin([day.date() for day in part]))
        draft = fresh_folder(spark, "slice-drafts")
        rows.repartition("day").write.partitionBy("day").parquet(draft)
        filled = set(storage.names(spark, draft))
        for day in part:
            name = f"day={day:%Y-%m-%d}"
            if name in filled:
                storage.move_new(spark, f"{draft}/{name}", f"{root}/{name}")
            else:
                storage.make_folder(spark, f"{root}/{name}")
    wanted = F.col("day").between(F.lit(starts[0].date()), F.lit(starts[-1].date()))
    schema = T.StructType([*articles.schema.fields, SEEN, T.StructField("slice_start", T.TimestampType()), T.StructField("day", T.DateType())])
    slices = spark.read.schema(schema).parquet(root).where(wanted)
    return A.title_dedup(slices).select(*ARTICLE_COLUMNS, "seen_ts", "slice_start")


def run_resumable_daily_backfill(spark: SparkSession, tables_dir: str, out_root: str | None = None,
                                 as_of: str = "2024-07-01", days: int = 200) -> DataFrame:
    t = Tables(spark, tables_dir)
    root = out_root if out_root is not None else fresh_folder(spark, "daily_backfill")
    return resumable_daily_backfill(spark, t.articles, root, as_of, days)
