"""Article datasets: the collector's output rebuilt as Spark jobs.

The collector asked a search service for keyword- and theme-matched articles one
time slice at a time, got at most 250 per slice, kept the English ones and
removed repeated titles. Here the same dataset is cut from the flat archive (or
from saved response bodies) in one pass: all slices are filtered together, the
cap is a per-slice top-N, and title dedup is one aggregation.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newssignal.functions.text import DEFAULT_KEYWORDS
from newssignal.functions.times import check_unit, unit_interval
from newssignal.operators import articles as A
from newssignal.plans import reference_sql as RS
from newssignal.session import fresh_folder
from newssignal.sources import responses as R
from newssignal.sources import writers
from newssignal.sources.tables import ARTICLE_COLUMNS, RESPONSE_ARTICLE_FIELDS, Tables

DATASET_COLUMNS = ARTICLE_COLUMNS + ["seen_ts", "slice_start"]


def _as_timestamp(value) -> F.Column:
    return F.lit(value).cast("timestamp")


def article_dataset(articles: DataFrame, as_of, n: int, unit: str = "day",
                    keywords: Sequence[str] = DEFAULT_KEYWORDS, theme: str | None = "ECON_STOCKMARKET",
                    cap: int | None = 250, language: str = "English") -> DataFrame:
    """English, title-unique articles over ``n`` slices ending at ``as_of``.

    Rows are matched on keywords and theme, capped per slice to the ``cap``
    newest (before the language filter, as the service capped its answers), then
    filtered to ``language`` and deduplicated by exact title.
    """
    check_unit(unit)
    if isinstance(keywords, str):
        keywords = [keywords]
    if not list(keywords or []):
        raise ValueError("keywords must not be empty")
    end = F.date_trunc(unit, _as_timestamp(as_of))
    start = end - unit_interval(unit, n)
    rows = A.valid_seen(articles.where(A.seen_text_between(start, end))).where((F.col("seen_ts") >= start) & (F.col("seen_ts") < end))
    rows = A.keyword_filter(rows, keywords)
    if theme is not None:
        rows = rows.where(F.col("theme") == F.lit(theme))
    capped = A.slice_cap(A.tag_slices(rows, unit), unit, cap)
    return A.title_dedup(A.language_filter(capped, language)).select(*DATASET_COLUMNS)


def dropped_for_seendate(articles: DataFrame) -> DataFrame:
    """Count of rows left out because seendate is missing or malformed."""
    return A.with_seen_ts(articles).where(F.col("seen_ts").isNull()).agg(F.count(F.lit(1)).alias("rows"))


def response_article_dataset(responses: DataFrame, language: str = "English") -> DataFrame:
    """English, title-unique articles from saved response bodies, with the chosen copy's response_id."""
    flat = R.flatten_articles(R.parsed_bodies(responses))
    rows = A.valid_seen(flat)
    rows = A.language_filter(rows, language)
    ordered = F.struct("seen_ts", "domain", "url", "response_id",
                       *[c for c in RESPONSE_ARTICLE_FIELDS if c not in ("title", "domain", "url")])
    won = rows.groupBy("title").agg(F.min(ordered).alias("_w"))
    cols = RESPONSE_ARTICLE_FIELDS + ["seen_ts", "response_id"]
    return won.select(*[F.col("title") if c == "title" else F.col(f"_w.{c}").alias(c) for c in cols])


def archive_union(articles: DataFrame, responses: DataFrame) -> DataFrame:
    """All archive rows plus every article of every accepted response (union all)."""
    parsed = R.parsed_bodies(responses)
    from_responses = R.flatten_articles(parsed, keep=("response_id", "fetched_at")).select(
        *RESPONSE_ARTICLE_FIELDS, F.lit(None).cast("string").alias("theme"), "fetched_at",
        F.lit("response").alias("source"),
    )
    archive = articles.select(*ARTICLE_COLUMNS, F.lit("archive").alias("source"))
    return archive.unionByName(from_responses)


def slice_coverage_report(responses: DataFrame, cap: int = 250) -> DataFrame:
    """Per slice and query: fetches, accepted bodies, the latest accepted one and its cap status."""
    parsed = R.parsed_bodies(responses)
    latest = F.max_by(
        F.struct("response_id", "n_articles"),
        F.when(F.col("accepted"), F.struct("fetched_at", "response_id")),
    )
    out = parsed.groupBy("slice_unit", "slice_start", "query").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count_if(F.col("accepted")).alias("accepted"),
        latest.alias("_l"),
    )
    has = F.col("accepted") > 0
    articles = F.when(has, F.col("_l.n_articles").cast("bigint"))
    capped = F.when(has, articles >= cap)
    return out.select(
        "slice_unit", "slice_start", "query", "fetches", "accepted",
        F.when(has, F.col("_l.response_id")).alias("latest_id"),
        articles.alias("articles"),
        capped.alias("capped"),
        (F.coalesce(capped, F.lit(False)) | ~has).alias("needs_refetch"),
    )


# ----------------------------------------------------------------------------
# Entry points over a folder of input tables.

DEFAULT_AS_OF = "2024-07-01 00:00:00"


def run_daily_article_dataset(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF,
                              days: int = 200, keywords: Sequence[str] = DEFAULT_KEYWORDS,
                              theme: str | None = "ECON_STOCKMARKET", cap: int | None = 250,
                              out_root: str | None = None) -> DataFrame:
    """Build the dataset, export it as headed CSV in a folder named by the as-of date, read it back."""
    t = Tables(spark, tables_dir)
    ds = article_dataset(t.articles, as_of, days, "day", keywords, theme, cap)
    root = out_root if out_root is not None else fresh_folder(spark, "daily_article_dataset")
    writers.write_parquet(dropped_for_seendate(t.articles), f"{root}/dropped_seendate")
    stamp = dt.datetime.fromisoformat(str(as_of)).strftime("%Y%m%d")
    path = writers.write_csv(ds, f"{root}/output{stamp}", sort_by=["slice_start", "seen_ts", "url"])
    return writers.read_csv(spark, path, ds.schema)


def run_hourly_article_dataset(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF,
                               hours: int = 24, keywords: Sequence[str] = DEFAULT_KEYWORDS,
                               theme: str | None = "ECON_STOCKMARKET", cap: int | None = 250,
                               out_root: str | None = None) -> DataFrame:
    """Hour-slice dataset; exported as CSV named by the run hour when ``out_root`` is given."""
    t = Tables(spark, tables_dir)
    ds = article_dataset(t.articles, as_of, hours, "hour", keywords, theme, cap)
    if out_root is None:
        return ds
    stamp = dt.datetime.fromisoformat(str(as_of)).strftime("%Y%m%d%H")
    path = writers.write_csv(ds, f"{out_root}/output{stamp}", sort_by=["slice_start", "seen_ts", "url"])
    return writers.read_csv(spark, path, ds.schema)


def run_response_article_dataset(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse, flatten, filter and dedup saved responses; write articles and rejects as Parquet."""
    t = Tables(spark, tables_dir)
    root = out_dir if out_dir is not None else fresh_folder(spark, "response_article_dataset")
    writers.write_parquet(R.rejected_bodies(t.responses), f"{root}/rejected")
    path = writers.write_parquet(response_article_dataset(t.responses), f"{root}/articles")
    return spark.read.parquet(path)


def run_parse_responses(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Article rows of accepted bodies; rejected bodies go to a side table."""
    t = Tables(spark, tables_dir)
    root = out_dir if out_dir is not None else fresh_folder(spark, "parse_responses")
    writers.write_parquet(R.rejected_bodies(t.responses), f"{root}/rejected")
    return R.parse_responses(t.responses)


def run_archive_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return archive_union(t.articles, t.responses)


def run_slice_coverage_report(spark: SparkSession, tables_dir: str, cap: int = 250) -> DataFrame:
    t = Tables(spark, tables_dir)
    return slice_coverage_report(t.responses, cap)


def run_articles_csv_roundtrip(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the archive as headed CSV to a fresh folder and read it back with the declared schema."""
    t = Tables(spark, tables_dir)
    path = out_dir if out_dir is not None else fresh_folder(spark, "articles_csv")
    writers.write_csv(t.articles, path)
    return writers.read_csv(spark, path, t.articles.schema)


def run_language_filter(spark: SparkSession, tables_dir: str, language: str = "English") -> DataFrame:
    return A.language_filter(Tables(spark, tables_dir).articles, language)


def run_theme_filter(spark: SparkSession, tables_dir: str, themes: Sequence[str] | None = ("ECON_STOCKMARKET",)) -> DataFrame:
    return A.theme_filter(Tables(spark, tables_dir).articles, themes)


def run_keyword_filter(spark: SparkSession, tables_dir: str, keywords: Sequence[str] = DEFAULT_KEYWORDS,
                       column: str = "title") -> DataFrame:
    return A.keyword_filter(Tables(spark, tables_dir).articles, keywords, column)


def run_time_range_filter(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF,
                          unit: str = "day", n: int | None = None) -> DataFrame:
    return A.time_range_filter(Tables(spark, tables_dir).articles, as_of, unit, n)


def run_slice_cap(spark: SparkSession, tables_dir: str, unit: str = "day", cap: int = 250) -> DataFrame:
    t = Tables(spark, tables_dir)
    return A.slice_cap(A.valid_seen(t.articles), unit, cap)


def run_slice_tagging(spark: SparkSession, tables_dir: str, unit: str = "day") -> DataFrame:
    return A.slice_tagging(Tables(spark, tables_dir).articles, unit)


def run_article_validation(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate every row; rows with a problem are written to a quarantine table."""
    t = Tables(spark, tables_dir)
    checked = A.validate_articles(t.articles)
    root = out_dir if out_dir is not None else fresh_folder(spark, "article_validation")
    writers.write_parquet(checked.where(F.col("problem").isNotNull()), f"{root}/quarantine")
    writers.write_parquet(problem_counts(checked), f"{root}/problem_counts")
    return checked


def problem_counts(validated: DataFrame) -> DataFrame:
    """Rows per problem (null problem = usable rows)."""
    return validated.groupBy("problem").agg(F.count(F.lit(1)).alias("rows"))


# ----------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what the jobs above return, used by the tests.

_ARTICLE_COLS = ", ".join(ARTICLE_COLUMNS)


def _keyword_sql(column: str, keywords: Sequence[str] = DEFAULT_KEYWORDS) -> str:
    alternation = "|".join(k.lower() for k in keywords)
    return (f"coalesce(regexp_matches(lower({column}), "
            f"'(^|[^\\pL\\p{{Nd}}_])(?:{alternation})([^\\pL\\p{{Nd}}_]|$)'), false)")


ARTICLE_VALIDATION_SQL = RS.with_ctes(
    RS.VALID_CTE,
    f"""SELECT {_ARTICLE_COLS}, seen_ts,
       CASE WHEN seen_ts IS NULL THEN 'bad_seendate'
            WHEN title IS NULL OR title = '' THEN 'missing_title'
            WHEN language IS NULL THEN 'missing_language' END AS problem
FROM valid""",
)

LANGUAGE_FILTER_SQL = f"SELECT {_ARTICLE_COLS} FROM articles WHERE language = 'English'\n"

THEME_FILTER_SQL = f"SELECT {_ARTICLE_COLS} FROM articles WHERE theme IN ('ECON_STOCKMARKET')\n"

KEYWORD_FILTER_SQL = f"SELECT {_ARTICLE_COLS} FROM articles WHERE {_keyword_sql('title')}\n"

TIME_RANGE_FILTER_SQL = RS.with_ctes(
    RS.VALID_CTE,
    f"SELECT {_ARTICLE_COLS}, seen_ts FROM valid "
    "WHERE seen_ts >= TIMESTAMP '2024-07-01' - INTERVAL 200 DAY AND seen_ts < TIMESTAMP '2024-07-01'",
)

SLICE_TAGGING_SQL = RS.with_ctes(
    RS.VALID_CTE,
    """SELECT url, domain, seen_ts, date_trunc('day', seen_ts) AS slice_start,
       date_trunc('day', seen_ts) + INTERVAL 1 DAY AS slice_end,
       strftime(date_trunc('day', seen_ts), '%Y%m%d%H%M%S') AS start_text,
       strftime(date_trunc('day', seen_ts) + INTERVAL 1 DAY, '%Y%m%d%H%M%S') AS end_text
FROM valid WHERE seen_ts IS NOT NULL""",
)

SLICE_CAP_SQL = RS.with_ctes(
    RS.VALID_CTE,
    f"""SELECT {_ARTICLE_COLS}, seen_ts, slice_start FROM (
  SELECT *, date_trunc('day', seen_ts) AS slice_start,
         row_number() OVER (PARTITION BY date_trunc('day', seen_ts) ORDER BY seen_ts DESC, url) AS rn
  FROM valid WHERE seen_ts IS NOT NULL) WHERE rn <= 250""",
)


def _dataset_sql(unit: str, n: int, cap: int = 250) -> str:
    return RS.with_ctes(
        RS.VALID_CTE,
        f"""matched AS (
  SELECT *, date_trunc('{unit}', seen_ts) AS slice_start FROM valid
  WHERE seen_ts >= TIMESTAMP '2024-07-01' - INTERVAL {n} {unit.upper()} AND seen_ts < TIMESTAMP '2024-07-01'
    AND {_keyword_sql('title')} AND theme = 'ECON_STOCKMARKET')""",
        f"""capped AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY slice_start ORDER BY seen_ts DESC, url) AS rn FROM matched)
  WHERE rn <= {cap})""",
        """english AS (SELECT * FROM capped WHERE language = 'English')""",
        f"""SELECT {_ARTICLE_COLS}, seen_ts, slice_start FROM (
  SELECT *, row_number() OVER (
    PARTITION BY title ORDER BY seen_ts, domain, url, url_mobile NULLS FIRST, seendate NULLS FIRST,
      socialimage NULLS FIRST, language NULLS FIRST, sourcecountry NULLS FIRST, theme NULLS FIRST,
      fetched_at NULLS FIRST) AS rn
  FROM english) WHERE rn = 1""",
    )


DAILY_ARTICLE_DATASET_SQL = _dataset_sql("day", 200)
HOURLY_ARTICLE_DATASET_SQL = _dataset_sql("hour", 24)

ARTICLES_CSV_ROUNDTRIP_SQL = f"SELECT {_ARTICLE_COLS} FROM articles\n"
