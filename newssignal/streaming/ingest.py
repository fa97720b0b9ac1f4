"""Streaming ingestion of archive rows, price bars and response bodies.

Every stream is a file-source ``readStream`` with a declared schema, processed
with ``foreachBatch``; the checkpoint location records progress, so a stopped stream
resumes where it left off. Articles and response slices are upserted into stored tables
with atomic commits (``sources/merge_tables.py``), which read only the buckets that a batch
touches; a replayed batch improves nothing there and changes nothing. Other output goes to
a folder named by the epoch number with overwrite, so a replayed epoch replaces its own.
Keyed state lives in these tables rather than in executor memory, so it survives executor
loss and can be as large as the table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newssignal.functions.numeric import nan_to_null
from newssignal.operators import articles as A
from newssignal.session import stored
from newssignal.sources import responses as R
from newssignal.sources import storage
from newssignal.sources.merge_tables import MergeStore, Table
from newssignal.sources.tables import ARTICLE_COLUMNS, SCHEMAS

TITLE_TABLE_COLUMNS = ARTICLE_COLUMNS + ["seen_ts"]


def table_stream(spark: SparkSession, tables_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """Stream one input table from ``tables_dir``: files or folders named ``<name>*.parquet``."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{tables_dir.rstrip('/')}/{name}*.parquet")


def run_batches(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str,
                once: bool = False) -> None:
    """Run a stream through ``handle`` until the available input is processed.

    ``once`` processes a single micro-batch and stops (a stop in the middle of a run).
    """
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(once=True) if once else writer.trigger(availableNow=True)
    writer.start().awaitTermination()


def epoch_path(root: str, epoch: int) -> str:
    return f"{root}/epoch={epoch:012d}"


def earlier_epochs(spark: SparkSession, root: str, epoch: int) -> DataFrame | None:
    """Rows written by epochs before ``epoch`` (None when nothing was written yet)."""
    if not storage.exists(spark, root):
        return None
    df = spark.read.parquet(root)
    return df.where(F.col("epoch") < epoch)


def _write_epoch(df: DataFrame, root: str, epoch: int) -> None:
    df.write.mode("overwrite").parquet(epoch_path(root, epoch))


def read_epochs(spark: SparkSession, root: str, schema_of: DataFrame | None = None) -> DataFrame:
    return spark.read.parquet(root).drop("epoch")


# ----------------------------------------------------------------------------
# Articles: first-arriving copy of each exact title.

def first_arrivals(rows: DataFrame) -> DataFrame:
    """One row per title: smallest fetched_at, then seen_ts, domain, url."""
    rest = [c for c in TITLE_TABLE_COLUMNS if c not in ("fetched_at", "seen_ts", "domain", "url", "title")]
    order = F.struct("fetched_at", "seen_ts", "domain", "url", *rest)
    won = rows.groupBy("title").agg(F.min(order).alias("_w"))
    return won.select(*[F.col("title") if c == "title" else F.col(f"_w.{c}").alias(c) for c in TITLE_TABLE_COLUMNS])


ARRIVAL_ORDER = ["fetched_at", "seen_ts", "domain", "url"]


def usable_articles(batch: DataFrame, epoch: int, quarantine: str, language: str = "English") -> DataFrame:
    """The batch's first copy of each title; rows with a bad seen time go to ``quarantine``."""
    rows = A.with_seen_ts(batch)
    _write_epoch(rows.where(F.col("seen_ts").isNull()).select(*ARTICLE_COLUMNS), quarantine, epoch)
    return first_arrivals(A.language_filter(rows.where(F.col("seen_ts").isNotNull()), language))


def arrival_store(spark: SparkSession, root: str) -> MergeStore:
    schema = T.StructType([*SCHEMAS["articles"].fields, T.StructField("seen_ts", T.TimestampType())])
    return MergeStore(spark, f"{root}/titles", {"titles": Table(schema, ["title"], first_arrivals)})


def ingest_articles_batch(batch: DataFrame, epoch: int, root: str) -> None:
    """Store titles that are new, and copies fetched before the stored one whose file came later."""
    store = arrival_store(batch.sparkSession, root)
    copies = usable_articles(batch, epoch, f"{root}/quarantine")
    store.commit({"titles": stored(store.improved("titles", copies, ARRIVAL_ORDER), "arrived-titles")})


def streaming_article_ingest(spark: SparkSession, tables_dir: str, root: str, once: bool = False,
                             max_files: int | None = None) -> DataFrame:
    """Ingest the archive stream into a title-unique English table under ``root``."""
    run_batches(
        table_stream(spark, tables_dir, "articles", max_files), lambda b, e: ingest_articles_batch(b, e, root),
        f"{root}/checkpoint", once,
    )
    return arrival_store(spark, root).read("titles").select(*TITLE_TABLE_COLUMNS)


# ----------------------------------------------------------------------------
# Hourly bars: one row per symbol and hour.

BAR_COLUMNS = ["symbol", "open_time", "open", "close", "volume"]


def ingest_bars_batch(batch: DataFrame, epoch: int, table: str) -> None:
    """Store this batch's bars not stored before.

    Each epoch is stored partitioned by the bar's UTC month, and the check for
    earlier deliveries reads only the months present in the batch (a list
    bounded by the calendar span of one micro-batch), so the cost of a batch
    does not grow with the length of the stored history.
    """
    spark = batch.sparkSession
    bars = batch.dropDuplicates(["symbol", "open_time"]).select(
        "symbol", "open_time", nan_to_null("open").alias("open"), nan_to_null("close").alias("close"), "volume",
        F.date_format("open_time", "yyyy-MM").alias("month"),
    ).persist()
    try:
        kept = earlier_epochs(spark, table, epoch)
        if kept is not None:
            months = [r["month"] for r in bars.select("month").distinct().collect()]
            earlier = kept.where(F.col("month").isin(months)).select("symbol", "open_time")
            bars = bars.join(earlier, ["symbol", "open_time"], "left_anti")
        bars.write.mode("overwrite").partitionBy("month").parquet(epoch_path(table, epoch))
    finally:
        bars.unpersist()


def streaming_bar_ingest(spark: SparkSession, tables_dir: str, root: str, once: bool = False,
                         max_files: int | None = None) -> DataFrame:
    table = f"{root}/bars"
    run_batches(
        table_stream(spark, tables_dir, "bars_hourly", max_files),
        lambda b, e: ingest_bars_batch(b, e, table),
        f"{root}/checkpoint", once,
    )
    return spark.read.parquet(table).select(*BAR_COLUMNS)


# ----------------------------------------------------------------------------
# Response bodies: the articles of each slice's latest accepted fetch.

SLICE_KEY = ["query", "slice_start", "slice_unit"]


FETCH_ORDER = ["fetched_at", "response_id"]


def _latest_fetches(rows: DataFrame) -> DataFrame:
    last = rows.groupBy(*SLICE_KEY).agg(F.max(F.struct(*FETCH_ORDER, "articles")).alias("fetch"))
    return last.select(*SLICE_KEY, "fetch.*")


def slice_store(spark: SparkSession, root: str) -> MergeStore:
    """The articles of each slice's latest accepted fetch, one row for each slice."""
    fields = [f for f in SCHEMAS["responses"].fields if f.name in (*SLICE_KEY, *FETCH_ORDER)]
    schema = T.StructType([*fields, T.StructField("articles", T.ArrayType(R.ARTICLE_STRUCT))])
    return MergeStore(spark, f"{root}/slices", {"slices": Table(schema, SLICE_KEY, _latest_fetches)})


def ingest_responses_batch(batch: DataFrame, epoch: int, root: str) -> None:
    """Upsert the slices whose accepted bodies are the latest so far; rejected bodies go to a side table.

    A later fetch replaces the earlier one's articles entirely and a rejected body replaces nothing.
    """
    parsed = R.parsed_bodies(batch)
    _write_epoch(parsed.where(~F.col("accepted")).select("response_id", "reason", "body"), f"{root}/rejected", epoch)
    store = slice_store(batch.sparkSession, root)
    latest = _latest_fetches(parsed.where("accepted").select(*SLICE_KEY, *FETCH_ORDER, "articles"))
    store.commit({"slices": stored(store.improved("slices", latest, FETCH_ORDER, largest=True), "fetched-slices")})


def latest_slice_articles(spark: SparkSession, root: str) -> DataFrame:
    slices = slice_store(spark, root).read("slices").withColumn("accepted", F.lit(True))
    return R.flatten_articles(slices, keep=(*SLICE_KEY, "response_id"))


def streaming_response_ingest(spark: SparkSession, tables_dir: str, root: str, once: bool = False,
                              max_files: int | None = None) -> DataFrame:
    run_batches(
        table_stream(spark, tables_dir, "responses", max_files),
        lambda b, e: ingest_responses_batch(b, e, root),
        f"{root}/checkpoint", once,
    )
    return latest_slice_articles(spark, root)
