"""Declared schemas and readers for the input tables.

Every input is read with an explicit schema, so a missing or retyped column fails
at read time instead of silently changing a result, and Parquet column pruning and
filter pushdown work from the start.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from newssignal.session import use_utc

ARTICLE_COLUMNS = [
    "url", "url_mobile", "title", "seendate", "socialimage",
    "domain", "language", "sourcecountry", "theme", "fetched_at",
]

ARTICLES_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in ARTICLE_COLUMNS[:-1]]
    + [T.StructField("fetched_at", T.TimestampType())]
)

# Fields of one article object inside a search response body.
RESPONSE_ARTICLE_FIELDS = [
    "url", "url_mobile", "title", "seendate", "socialimage",
    "domain", "language", "sourcecountry",
]

RESPONSES_SCHEMA = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("slice_start", T.TimestampType()),
    T.StructField("slice_unit", T.StringType()),
    T.StructField("query", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

BARS_DAILY_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("price_date", T.DateType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
])

BARS_HOURLY_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("open_time", T.TimestampType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
])

LEXICON_SCHEMA = T.StructType([
    T.StructField("token", T.StringType()),
    T.StructField("valence", T.DoubleType()),
])

MODIFIERS_SCHEMA = T.StructType([
    T.StructField("token", T.StringType()),
    T.StructField("kind", T.StringType()),
])

SCHEMAS = {
    "articles": ARTICLES_SCHEMA,
    "responses": RESPONSES_SCHEMA,
    "bars_daily": BARS_DAILY_SCHEMA,
    "bars_hourly": BARS_HOURLY_SCHEMA,
    "lexicon": LEXICON_SCHEMA,
    "modifiers": MODIFIERS_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table from ``<tables_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


@dataclass
class Tables:
    """Lazy handles on the input tables of one folder; the session is pinned to UTC."""

    spark: SparkSession
    tables_dir: str

    def __post_init__(self) -> None:
        use_utc(self.spark)

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    @cached_property
    def articles(self) -> DataFrame:
        return self._read("articles")

    @cached_property
    def responses(self) -> DataFrame:
        return self._read("responses")

    @cached_property
    def bars_daily(self) -> DataFrame:
        return self._read("bars_daily")

    @cached_property
    def bars_hourly(self) -> DataFrame:
        return self._read("bars_hourly")

    @cached_property
    def lexicon(self) -> DataFrame:
        return self._read("lexicon")

    @cached_property
    def modifiers(self) -> DataFrame:
        return self._read("modifiers")
