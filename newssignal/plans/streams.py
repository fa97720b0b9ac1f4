"""Entry points for the streaming jobs: each streams a table folder to completion.

State, checkpoints and outputs go to a fresh folder under the shared storage
root unless ``root`` is given; calling again with the same ``root`` resumes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from newssignal.operators.outlets import hourly_outlet_sentiment, top_outlets
from newssignal.plans import reference_sql as RS
from newssignal.session import fresh_folder, use_utc
from newssignal.sources.tables import Tables
from newssignal.streaming import ingest, sentiment


def _root(spark: SparkSession, root: str | None, name: str) -> str:
    use_utc(spark)
    return root if root is not None else fresh_folder(spark, name)


def run_streaming_article_ingest(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    return ingest.streaming_article_ingest(spark, tables_dir, _root(spark, root, "article_stream"))


def run_streaming_bar_ingest(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    return ingest.streaming_bar_ingest(spark, tables_dir, _root(spark, root, "bar_stream"))


def run_streaming_response_ingest(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    return ingest.streaming_response_ingest(spark, tables_dir, _root(spark, root, "response_stream"))


def run_streaming_hourly_outlet_sentiment(spark: SparkSession, tables_dir: str, root: str | None = None,
                                          lateness_hours: int = 48) -> DataFrame:
    t = Tables(spark, tables_dir)
    return sentiment.streaming_hourly_outlet_sentiment(
        spark, tables_dir, _root(spark, root, "hourly_stream"), t.lexicon, lateness_hours
    )


def run_streaming_morning_sentiment(spark: SparkSession, tables_dir: str, outlets: Sequence[str] | None = None,
                                    root: str | None = None, cutoff: int = 12) -> DataFrame:
    """Morning tone for ``outlets`` (default: the top outlets at hour grain, a k-row list)."""
    t = Tables(spark, tables_dir)
    if outlets is None:
        top = top_outlets(hourly_outlet_sentiment(t.articles, t.lexicon), 10, 2023)
        outlets = [r["domain"] for r in top.collect()]
    return sentiment.streaming_morning_sentiment(
        spark, tables_dir, _root(spark, root, "morning_stream"), t.lexicon, list(outlets), cutoff
    )


# ----------------------------------------------------------------------------
# Reference SQL (DuckDB): the final tables after the whole input has streamed.

STREAMING_BAR_INGEST_SQL = """
SELECT symbol, open_time,
       CASE WHEN lower(CAST(open AS VARCHAR)) = 'nan' THEN NULL ELSE open END AS open,
       CASE WHEN lower(CAST(close AS VARCHAR)) = 'nan' THEN NULL ELSE close END AS close, volume
FROM (SELECT DISTINCT * FROM bars_hourly)
"""

STREAMING_ARTICLE_INGEST_SQL = RS.with_ctes(
    RS.VALID_CTE, RS.ENGLISH_CTE,
    """SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY title ORDER BY fetched_at, seen_ts, domain, url, url_mobile NULLS FIRST, seendate NULLS FIRST,
      socialimage NULLS FIRST, language NULLS FIRST, sourcecountry NULLS FIRST, theme NULLS FIRST) AS rn
  FROM english) WHERE rn = 1""",
)
