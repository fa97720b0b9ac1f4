"""Price-bar operators: row-offset features, snapshots, cleaning and quality checks.

Row offsets (next close, previous close) are windows partitioned by symbol and
ordered by time, so every symbol is processed independently and in parallel;
a symbol holds at most one row per day or hour, which bounds each window
partition by the length of its history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newssignal.functions.numeric import nan_to_null, round_cents


def _by_symbol(order: str = "price_date") -> Window:
    return Window.partitionBy("symbol").orderBy(order)


def price_features(bars_daily: DataFrame) -> DataFrame:
    """Rounded close, next close and current/next direction per symbol and trading day.

    Directions use the rounded closes; rows missing any of close, volume, lead_price,
    up_down or lead_up_down are dropped (each symbol's first and last row among them).
    """
    w = _by_symbol()
    close = round_cents(nan_to_null("close"))
    df = bars_daily.select("symbol", "price_date", close.alias("close"), "volume")
    lead_price = F.lead("close").over(w)
    prev = F.lag("close").over(w)
    df = df.select(
        "*",
        lead_price.alias("lead_price"),
        ((F.try_divide(F.col("close"), prev) - 1) > 0).alias("up_down"),
    ).withColumn("lead_up_down", (F.try_divide(F.col("lead_price"), F.col("close")) - 1) > 0)
    df = df.withColumn("day_color", F.when(F.col("lead_up_down"), "green").otherwise("red"))
    keep = (
        F.col("close").isNotNull() & F.col("volume").isNotNull() & F.col("lead_price").isNotNull()
        & F.col("up_down").isNotNull() & F.col("lead_up_down").isNotNull()
    )
    return df.where(keep)


def next_close(bars_daily: DataFrame) -> DataFrame:
    """Rounded close, next row's rounded close and the simple return to it; all rows kept."""
    w = _by_symbol()
    close = round_cents(nan_to_null("close"))
    df = bars_daily.select("symbol", "price_date", close.alias("close"))
    df = df.withColumn("lead_price", F.lead("close").over(w))
    return df.withColumn("lead_return", F.try_divide(F.col("lead_price"), F.col("close")) - 1)


def price_history_window(bars_daily: DataFrame, symbol: str, days: int = 1000, as_of=None) -> DataFrame:
    """Last ``days`` calendar days of one symbol up to ``as_of`` (default: its latest bar)."""
    rows = bars_daily.where(F.col("symbol") == F.lit(symbol))
    end = F.lit(as_of).cast("date") if as_of is not None else rows.agg(F.max("price_date")).scalar()
    kept = rows.where((F.col("price_date") > F.date_sub(end, days)) & (F.col("price_date") <= end))
    return kept.select("symbol", "price_date", round_cents("close").alias("close"), "volume")


def daily_direction(bars_daily: DataFrame) -> DataFrame:
    """Daily bars with ``up_down`` (unrounded close above the previous row's) and ``day_color``.

    Rows with a null close, volume or up_down are dropped.
    """
    close = nan_to_null("close")
    df = bars_daily.select("symbol", "price_date", close.alias("close"), "volume")
    df = df.withColumn("up_down", F.col("close") > F.lag("close").over(_by_symbol()))
    df = df.withColumn("day_color", F.when(F.col("up_down"), "green").otherwise("red"))
    return df.where(F.col("close").isNotNull() & F.col("volume").isNotNull() & F.col("up_down").isNotNull())


def distinct_hourly(bars_hourly: DataFrame) -> DataFrame:
    """Hourly bars with repeated deliveries collapsed to one row per symbol and hour.

    Repeated rows are identical copies, so any copy will do; ``dropDuplicates`` on
    the key combines them map-side before the shuffle.
    """
    return bars_hourly.dropDuplicates(["symbol", "open_time"])


def bar_at_hour(bars_hourly: DataFrame, hour: int = 11) -> DataFrame:
    """(symbol, date, open_11am): the open of each day's bar starting at ``hour`` UTC."""
    bars = distinct_hourly(bars_hourly.where(F.hour("open_time") == hour))
    return bars.select(
        "symbol", F.to_date("open_time").alias("date"), nan_to_null("open").alias("open_11am")
    ).where(F.col("open_11am").isNotNull())


def intraday_snapshot(bars_daily: DataFrame, bars_hourly: DataFrame, hour: int = 11) -> DataFrame:
    """Per symbol and day: the hour-``hour`` open beside the day's close and direction."""
    daily = daily_direction(bars_daily)
    at_hour = bar_at_hour(bars_hourly, hour)
    joined = at_hour.join(
        daily.withColumnRenamed("price_date", "date"), ["symbol", "date"], "inner"
    )
    return joined.select("symbol", "date", "open_11am", "close", "up_down", "day_color")


def daily_max_close(bars_hourly: DataFrame) -> DataFrame:
    """Each distinct hourly bar with the highest close of its symbol's UTC day.

    NaN closes are ignored unless the whole day is NaN (then NaN).
    """
    bars = distinct_hourly(bars_hourly)
    day = Window.partitionBy("symbol", F.to_date("open_time"))
    best = F.max(nan_to_null("close")).over(day)
    all_nan = F.max(F.isnan("close").cast("int")).over(day) == 1
    last_price = F.when(best.isNotNull(), best).when(all_nan, F.lit(float("nan")))
    return bars.select("symbol", "open_time", "open", "close", last_price.alias("last_price"))


def hourly_bar_dedup(bars_hourly: DataFrame) -> DataFrame:
    """One row per symbol and hour, NaN prices as null, sorted by symbol then hour."""
    bars = distinct_hourly(bars_hourly)
    return bars.select(
        "symbol", "open_time", nan_to_null("open").alias("open"),
        nan_to_null("close").alias("close"), "volume",
    ).orderBy("symbol", "open_time")


def bar_quality_report(bars_daily: DataFrame, bars_hourly: DataFrame) -> DataFrame:
    """Per symbol, counts of the bar defects that change price features."""
    daily = bars_daily.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("daily_rows"),
        F.count_if(F.isnan("close")).alias("daily_nan_close"),
        F.count_if(F.col("close") == 0).alias("daily_zero_close"),
        F.count_if(F.col("volume").isNull()).alias("daily_null_volume"),
        (F.datediff(F.max("price_date"), F.min("price_date")) + 1
         - F.countDistinct("price_date")).alias("daily_missing_days"),
    )
    hourly = bars_hourly.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("hourly_rows"),
        (F.count(F.lit(1)) - F.countDistinct("open_time")).alias("hourly_repeats"),
        F.count_if(F.isnan("open")).alias("hourly_nan_open"),
    )
    hourly_days = bars_hourly.select("symbol", F.to_date("open_time").alias("price_date")).distinct()
    only_hourly = (
        hourly_days.join(bars_daily.select("symbol", "price_date"), ["symbol", "price_date"], "left_anti")
        .groupBy("symbol").agg(F.count(F.lit(1)).alias("days_hourly_only"))
    )
    counts = [
        "daily_rows", "daily_nan_close", "daily_zero_close", "daily_null_volume",
        "daily_missing_days", "hourly_rows", "hourly_repeats", "hourly_nan_open", "days_hourly_only",
    ]
    out = daily.join(hourly, "symbol", "full").join(only_hourly, "symbol", "left")
    return out.select("symbol", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts])


def quarantine_bad_closes(bars_daily: DataFrame) -> DataFrame:
    """Daily rows whose close is NaN or zero, with the reason."""
    reason = F.when(F.isnan("close"), "nan_close").when(F.col("close") == 0, "zero_close")
    return bars_daily.withColumn("reason", reason).where(F.col("reason").isNotNull())


def daily_hourly_reconciliation(bars_daily: DataFrame, bars_hourly: DataFrame) -> DataFrame:
    """Each daily bar beside the day rebuilt from hourly bars, with a match status."""
    bars = distinct_hourly(bars_hourly)
    rebuilt = bars.groupBy("symbol", F.to_date("open_time").alias("date")).agg(
        F.max_by("close", "open_time").alias("hourly_close"),
        F.sum("volume").alias("hourly_volume"),
        F.count(F.lit(1)).alias("hours"),
    )
    daily = bars_daily.select(
        "symbol", F.col("price_date").alias("date"),
        F.col("close").alias("daily_close"), F.col("volume").alias("daily_volume"),
        F.lit(True).alias("_has_daily"),
    )
    j = daily.join(rebuilt, ["symbol", "date"], "full")
    status = (
        F.when(F.col("_has_daily").isNull(), "hourly_only")
        .when(F.col("hours").isNull(), "daily_only")
        .when(
            (F.col("daily_close") == F.col("hourly_close")) & ~F.isnan("daily_close")
            & (F.col("daily_volume") == F.col("hourly_volume")),
            "match",
        )
        .otherwise("mismatch")
    )
    return j.select(
        "symbol", "date", "daily_close", "daily_volume", "hourly_close", "hourly_volume",
        "hours", F.coalesce(status, F.lit("mismatch")).alias("status"),
    )
