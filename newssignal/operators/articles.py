"""Article preparation: validation, filters, exact-title dedup, time slices and caps.

Everything here is a narrow transformation except ``title_dedup`` (one shuffle on
title, with map-side combining so syndicated titles shrink before the shuffle) and
``slice_cap`` (one shuffle on the slice, with a per-slice top-N limit applied
before the exchange).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newssignal.functions.text import DEFAULT_KEYWORDS, matches_any
from newssignal.functions.times import (
    bucket_start, check_unit, parse_seen_time, slice_text, unit_interval,
)
from newssignal.sources.tables import ARTICLE_COLUMNS

PROBLEM_BAD_SEENDATE = "bad_seendate"
PROBLEM_MISSING_TITLE = "missing_title"
PROBLEM_MISSING_LANGUAGE = "missing_language"


def with_seen_ts(articles: DataFrame) -> DataFrame:
    """Add ``seen_ts``: the strictly parsed seen time, null when malformed."""
    return articles.withColumn("seen_ts", parse_seen_time("seendate"))


def validate_articles(articles: DataFrame) -> DataFrame:
    """One row per input row with ``seen_ts`` and the first ``problem`` that applies."""
    seen = parse_seen_time("seendate")
    problem = (
        F.when(seen.isNull(), F.lit(PROBLEM_BAD_SEENDATE))
        .when(F.col("title").isNull() | (F.col("title") == ""), F.lit(PROBLEM_MISSING_TITLE))
        .when(F.col("language").isNull(), F.lit(PROBLEM_MISSING_LANGUAGE))
    )
    return articles.select(*ARTICLE_COLUMNS, seen.alias("seen_ts"), problem.alias("problem"))


def valid_seen(articles: DataFrame) -> DataFrame:
    """Rows whose seen time parses, with ``seen_ts`` attached."""
    return with_seen_ts(articles).where(F.col("seen_ts").isNotNull())


def language_filter(articles: DataFrame, language: str = "English") -> DataFrame:
    """Rows whose language equals ``language`` exactly (case-sensitive, untrimmed)."""
    return articles.where(F.col("language") == F.lit(language))


def theme_filter(articles: DataFrame, themes: Sequence[str] | None = ("ECON_STOCKMARKET",)) -> DataFrame:
    """Rows whose theme is one of ``themes``; an empty or absent list keeps all rows."""
    if isinstance(themes, str):
        themes = [themes]
    themes = list(themes or [])
    if not themes:
        return articles
    return articles.where(F.col("theme").isin(themes))


def keyword_filter(articles: DataFrame, keywords: Sequence[str] = DEFAULT_KEYWORDS,
                   column: str = "title") -> DataFrame:
    """Rows whose text holds any keyword phrase as whole words, ignoring case."""
    return articles.where(matches_any(column, keywords))


def seen_text_between(start, end):
    """Whether the text of the seen time lies in [start, end): a filter that the Parquet scan can apply.

    The text sorts like the time it stands for. Malformed text may pass, so the parsed time decides.
    """
    form = "yyyyMMdd'T'HHmmss'Z'"
    return (F.col("seendate") >= F.date_format(start, form)) & (F.col("seendate") < F.date_format(end, form))


def time_range_filter(articles: DataFrame, as_of, unit: str = "day", n: int | None = None) -> DataFrame:
    """Rows seen in the ``n`` whole units before ``as_of`` (its partial unit excluded).

    Adds ``seen_ts`` when absent; rows whose seen time does not parse are dropped.
    """
    check_unit(unit)
    if n is None:
        n = 200 if unit == "day" else 24
    df = articles if "seen_ts" in articles.columns else with_seen_ts(articles)
    end = F.date_trunc(unit, F.lit(as_of).cast("timestamp"))
    start = end - unit_interval(unit, n)
    if "seendate" in df.columns:
        df = df.where(seen_text_between(start, end))
    return df.where((F.col("seen_ts") >= start) & (F.col("seen_ts") < end))


# Columns deciding which copy of a title wins, in order: earliest seen, then outlet, then url.
WINNER_ORDER = ["seen_ts", "domain", "url"]


def title_dedup(articles: DataFrame, extra_columns: Sequence[str] = (),
                columns: Sequence[str] | None = None) -> DataFrame:
    """One whole row per exact title: smallest seen_ts, then domain, then url.

    Null titles form one group. Implemented as a ``min`` over a struct whose leading
    fields are the ordering keys: Spark combines copies inside each map task, so a
    title syndicated to thousands of outlets ships one row per task, not per copy.

    ``columns`` keeps only those columns of the winning row. The struct is then cut
    after the last of them in the ordering, which picks the same values (the minimum
    of a prefix is the prefix of the minimum) and lets the scan read only them.
    """
    payload = [c for c in articles.columns if c not in WINNER_ORDER and c != "title"]
    payload += [c for c in extra_columns if c not in payload]
    order = WINNER_ORDER + payload
    out_cols = list(articles.columns) if columns is None else list(columns)
    wanted = [c for c in out_cols if c != "title"]
    if columns is not None:
        order = order[:max([order.index(c) + 1 for c in wanted], default=1)]
    ordered = F.struct(*[F.col(c) for c in order])
    return (
        articles.groupBy("title")
        .agg(F.min(ordered).alias("_w"))
        .select(*[F.col("title") if c == "title" else F.col(f"_w.{c}").alias(c) for c in out_cols])
    )


def prepared_articles(articles: DataFrame, language: str = "English",
                      columns: Sequence[str] | None = None) -> DataFrame:
    """Valid seen time, the requested language, one row per exact title."""
    return title_dedup(language_filter(valid_seen(articles), language), columns=columns)


def tag_slices(articles: DataFrame, unit: str = "day") -> DataFrame:
    """Add ``slice_start`` (UTC truncation of seen_ts) to rows with a seen_ts."""
    return articles.withColumn("slice_start", bucket_start("seen_ts", unit))


def slice_tagging(articles: DataFrame, unit: str = "day") -> DataFrame:
    """Each valid article with its half-open slice and 14-digit slice bounds."""
    df = tag_slices(valid_seen(articles), unit)
    end = F.col("slice_start") + unit_interval(unit)
    return df.select(
        "url", "domain", "seen_ts", "slice_start",
        end.alias("slice_end"),
        slice_text("slice_start").alias("start_text"),
        slice_text(end).alias("end_text"),
    )


def slice_cap(articles: DataFrame, unit: str = "day", cap: int | None = 250) -> DataFrame:
    """Keep the ``cap`` newest rows of each slice (ties by smallest url).

    Input rows need ``seen_ts``; ``slice_start`` is added. The row_number filter is
    planned as a window group limit, so each map task keeps at most ``cap`` rows per
    slice before the shuffle and a hot slice cannot flood one reducer.
    """
    df = articles if "slice_start" in articles.columns else tag_slices(articles, unit)
    if cap is None:
        return df
    w = Window.partitionBy("slice_start").orderBy(F.col("seen_ts").desc(), F.col("url").asc())
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= cap).drop("_rn")
