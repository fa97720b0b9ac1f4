"""Entry points for the price-bar jobs (features, snapshots, cleaning, quality)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newssignal.operators import prices as P
from newssignal.plans import reference_sql as RS
from newssignal.session import fresh_folder
from newssignal.sources import writers
from newssignal.sources.tables import Tables


def run_price_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.price_features(Tables(spark, tables_dir).bars_daily)


def run_next_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.next_close(Tables(spark, tables_dir).bars_daily)


def run_price_history_window(spark: SparkSession, tables_dir: str, symbol: str | None = None,
                             days: int = 1000, as_of=None) -> DataFrame:
    """Last ``days`` days of one symbol; without a symbol, the first symbol in name order."""
    bars = Tables(spark, tables_dir).bars_daily
    if symbol is None:
        symbol = bars.agg(F.min("symbol")).first()[0]
    return P.price_history_window(bars, symbol, days, as_of)


def run_daily_max_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.daily_max_close(Tables(spark, tables_dir).bars_hourly)


def run_hourly_bar_dedup(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean the hourly bars and write them as Parquet partitioned by symbol; return the table."""
    bars = P.hourly_bar_dedup(Tables(spark, tables_dir).bars_hourly)
    path = out_dir if out_dir is not None else fresh_folder(spark, "hourly_bars")
    writers.write_parquet(bars.repartition("symbol").sortWithinPartitions("open_time"), path, ["symbol"])
    # the declared schema keeps a symbol such as 0005 from being read as a number
    cleaned = spark.read.schema(bars.schema).parquet(path)
    return cleaned.select("symbol", "open_time", "open", "close", "volume").orderBy("symbol", "open_time")


def run_bar_quality_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Defect counts per symbol; daily rows with a NaN or zero close are quarantined."""
    t = Tables(spark, tables_dir)
    path = out_dir if out_dir is not None else fresh_folder(spark, "bar_quarantine")
    writers.write_parquet(P.quarantine_bad_closes(t.bars_daily), path)
    return P.bar_quality_report(t.bars_daily, t.bars_hourly)


def run_daily_hourly_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return P.daily_hourly_reconciliation(t.bars_daily, t.bars_hourly)


# ----------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what the jobs above return, used by the tests.

PRICE_FEATURES_SQL = RS.with_ctes(
    *RS.PRICE_FEATURES_CTES,
    "SELECT symbol, price_date, close, volume, lead_price, up_down, lead_up_down, day_color FROM pf",
)

NEXT_CLOSE_SQL = RS.with_ctes(
    RS.PRICE_FEATURES_CTES[0],
    """SELECT symbol, price_date, close, lead_price,
       (CASE WHEN close <> 0 THEN lead_price / close END) - 1 AS lead_return
FROM (SELECT *, lead(close) OVER (PARTITION BY symbol ORDER BY price_date) AS lead_price FROM pf0)""",
)

INTRADAY_SNAPSHOT_SQL = RS.with_ctes(
    *RS.DAILY_DIRECTION_CTES, RS.snapshot_cte(11),
    "SELECT symbol, date, open_11am, close, up_down, day_color FROM snap",
)

DAILY_MAX_CLOSE_SQL = """
SELECT symbol, open_time, open, close,
       coalesce(max(CASE WHEN (lower(CAST(close AS VARCHAR)) = 'nan') THEN NULL ELSE close END) OVER d,
                CASE WHEN bool_and((lower(CAST(close AS VARCHAR)) = 'nan')) OVER d THEN CAST('NaN' AS DOUBLE) END) AS last_price
FROM (SELECT DISTINCT * FROM bars_hourly)
WINDOW d AS (PARTITION BY symbol, CAST(open_time AS DATE))
"""

HOURLY_BAR_DEDUP_SQL = """
SELECT symbol, open_time,
       CASE WHEN (lower(CAST(open AS VARCHAR)) = 'nan') THEN NULL ELSE open END AS open,
       CASE WHEN (lower(CAST(close AS VARCHAR)) = 'nan') THEN NULL ELSE close END AS close, volume
FROM (SELECT DISTINCT * FROM bars_hourly)
"""

BAR_QUALITY_REPORT_SQL = """
WITH d AS (
  SELECT symbol, count(*) AS daily_rows, count(*) FILTER (WHERE (lower(CAST(close AS VARCHAR)) = 'nan')) AS daily_nan_close,
         count(*) FILTER (WHERE close = 0) AS daily_zero_close,
         count(*) FILTER (WHERE volume IS NULL) AS daily_null_volume,
         date_diff('day', min(price_date), max(price_date)) + 1 - count(DISTINCT price_date) AS daily_missing_days
  FROM bars_daily GROUP BY symbol),
h AS (
  SELECT symbol, count(*) AS hourly_rows, count(*) - count(DISTINCT open_time) AS hourly_repeats,
         count(*) FILTER (WHERE (lower(CAST(open AS VARCHAR)) = 'nan')) AS hourly_nan_open
  FROM bars_hourly GROUP BY symbol),
o AS (
  SELECT symbol, count(*) AS days_hourly_only FROM (
    SELECT DISTINCT symbol, CAST(open_time AS DATE) AS price_date FROM bars_hourly
    EXCEPT SELECT symbol, price_date FROM bars_daily) GROUP BY symbol),
s AS (SELECT symbol FROM d UNION SELECT symbol FROM h)
SELECT s.symbol,
       coalesce(daily_rows, 0) AS daily_rows, coalesce(daily_nan_close, 0) AS daily_nan_close,
       coalesce(daily_zero_close, 0) AS daily_zero_close, coalesce(daily_null_volume, 0) AS daily_null_volume,
       coalesce(daily_missing_days, 0) AS daily_missing_days, coalesce(hourly_rows, 0) AS hourly_rows,
       coalesce(hourly_repeats, 0) AS hourly_repeats, coalesce(hourly_nan_open, 0) AS hourly_nan_open,
       coalesce(days_hourly_only, 0) AS days_hourly_only
FROM s LEFT JOIN d USING (symbol) LEFT JOIN h USING (symbol) LEFT JOIN o USING (symbol)
"""

DAILY_HOURLY_RECONCILIATION_SQL = """
WITH h AS (
  SELECT symbol, CAST(open_time AS DATE) AS date, arg_max(close, open_time) AS hourly_close,
         sum(volume) AS hourly_volume, count(*) AS hours
  FROM (SELECT DISTINCT * FROM bars_hourly) GROUP BY 1, 2),
d AS (SELECT symbol, price_date AS date, close AS daily_close, volume AS daily_volume FROM bars_daily)
SELECT coalesce(d.symbol, h.symbol) AS symbol, coalesce(d.date, h.date) AS date,
       daily_close, daily_volume, hourly_close, hourly_volume, hours,
       CASE WHEN d.symbol IS NULL THEN 'hourly_only'
            WHEN h.symbol IS NULL THEN 'daily_only'
            WHEN daily_close = hourly_close AND NOT (lower(CAST(daily_close AS VARCHAR)) = 'nan') AND daily_volume = hourly_volume THEN 'match'
            ELSE 'mismatch' END AS status
FROM d FULL JOIN h ON d.symbol = h.symbol AND d.date = h.date
"""

PRICE_HISTORY_WINDOW_SQL = """
WITH s AS (SELECT min(symbol) AS symbol FROM bars_daily),
b AS (SELECT * FROM bars_daily WHERE symbol = (SELECT symbol FROM s)),
e AS (SELECT max(price_date) AS as_of FROM b)
SELECT symbol, price_date, round(close * 100) / 100 AS close, volume
FROM b, e WHERE price_date > as_of - 1000 AND price_date <= as_of
"""
