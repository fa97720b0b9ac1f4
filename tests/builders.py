"""Small hand-built inputs for unit tests (all rows are invented for the tests)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from newssignal.sources.tables import (
    ARTICLES_SCHEMA, BARS_DAILY_SCHEMA, BARS_HOURLY_SCHEMA, LEXICON_SCHEMA, MODIFIERS_SCHEMA,
)

FETCHED = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)


def articles(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Article rows from partial dicts; missing columns get neutral defaults."""
    full = []
    for i, r in enumerate(rows):
        full.append((
            r.get("url", f"https://x{i}.example/{i}"), r.get("url_mobile", ""), r.get("title"),
            r.get("seendate"), r.get("socialimage", ""), r.get("domain", "a.com"),
            r.get("language", "English"), r.get("sourcecountry"), r.get("theme", "ECON_STOCKMARKET"),
            r.get("fetched_at", FETCHED),
        ))
    return spark.createDataFrame(full, ARTICLES_SCHEMA)


def lexicon(spark: SparkSession, pairs: dict[str, float]) -> DataFrame:
    return spark.createDataFrame(list(pairs.items()), LEXICON_SCHEMA)


def modifiers(spark: SparkSession, pairs: dict[str, str]) -> DataFrame:
    return spark.createDataFrame(list(pairs.items()), MODIFIERS_SCHEMA)


def bars_daily(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """(symbol, 'YYYY-MM-DD', close, volume) rows."""
    return spark.createDataFrame(
        [(s, dt.date.fromisoformat(d), c, v) for s, d, c, v in rows], BARS_DAILY_SCHEMA
    )


def bars_hourly(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """(symbol, 'YYYY-MM-DD HH:MM:SS', open, close, volume) rows."""
    return spark.createDataFrame(
        [(s, dt.datetime.fromisoformat(t).replace(tzinfo=dt.timezone.utc), o, c, v) for s, t, o, c, v in rows],
        BARS_HOURLY_SCHEMA,
    )
