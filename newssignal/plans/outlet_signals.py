"""What outlets know: tone before and after price moves, calls against chance, and tone of all outlets in a few columns."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newssignal.operators.asof import with_last_event
from newssignal.operators.factors import row_factors
from newssignal.operators.outlets import BUCKET_COLUMNS, daily_outlet_sentiment, scored_prepared
from newssignal.operators.prices import distinct_hourly, price_features
from newssignal.session import fresh_folder, stored
from newssignal.sources import writers
from newssignal.sources.tables import Tables


def outlet_price_timing(articles: DataFrame, lexicon: DataFrame, bars_hourly: DataFrame) -> DataFrame:
    """Per asset and outlet, the mean return in the day before and the day after its toned headlines.

    Returns count against the headline's tone. A price is the close of the last bar that has
    ended. It depends on asset and time only, so it is looked up once for each time at which
    any headline appeared, however many outlets carried one then. Bars of whole hours leave two
    such times an hour: the full hour, at which a bar ends, and one for the rest.
    """
    day = F.expr("INTERVAL 24 HOURS")
    scored = scored_prepared(articles, lexicon, BUCKET_COLUMNS).where(F.col("sentiment") != 0)
    seen = F.col("seen_ts")
    if bars_hourly.where(F.col("open_time") != F.date_trunc("hour", "open_time")).isEmpty():
        hour = F.date_trunc("hour", seen)
        seen = F.when(seen == hour, hour).otherwise(hour + F.expr("INTERVAL 1 SECOND"))
    headlines = stored(scored.groupBy("domain", seen.alias("seen")).agg(
        F.count(F.lit(1)).alias("headlines"), F.sum(F.signum("sentiment")).alias("signs")
    ), "toned-headlines")
    ended = F.col("open_time") + F.expr("INTERVAL 1 HOUR")
    bars = distinct_hourly(bars_hourly).where((F.col("close") > 0) & ~F.isnan("close")).select(
        "symbol", ended.alias("time"), F.col("close").alias("price")
    )
    spans = bars.groupBy("symbol").agg(F.min("time").alias("first"), F.max("time").alias("last"))
    # assets and times meet by day, not each with each
    days = spans.select("*", F.explode(F.sequence(F.to_date("first"), F.to_date("last"))).alias("day"))
    seen = headlines.select("seen").distinct().withColumn("day", F.to_date("seen")).join(days, "day")
    seen = seen.where((F.col("first") <= F.col("seen") - day) & (F.col("last") >= F.col("seen") + day))
    times = F.array(F.struct(F.lit("p0").alias("point"), (F.col("seen") - day).alias("time")),
                    F.struct(F.lit("p1").alias("point"), F.col("seen").alias("time")),
                    F.struct(F.lit("p2").alias("point"), (F.col("seen") + day).alias("time")))
    priced = with_last_event(seen.select("symbol", "seen", F.inline(times)), bars, ["symbol"], "price")
    p0, p1, p2 = (F.max(F.when(F.col("point") == p, F.col("price"))) for p in ("p0", "p1", "p2"))
    returns = priced.groupBy("symbol", "seen").agg((p1 / p0 - 1).alias("before"), (p2 / p1 - 1).alias("after"))
    count = F.sum("headlines")
    return headlines.join(returns, "seen").groupBy("symbol", "domain").agg(
        count.alias("headlines"),
        F.round(F.sum(F.col("signs") * F.col("before")) / count, 6).alias("before_return"),
        F.round(F.sum(F.col("signs") * F.col("after")) / count, 6).alias("after_return"),
    )


def hits_of_shifts(calls: Column, moves: Column) -> Column:
    """Hits of calls as they are, of all shifts together, and the number of shifts with as many.

    A call is the number of its day, counted from 1 and negative for a fall: plain numbers, as
    Python would hold a day's struct in hundreds of bytes. A shift moves every call by the same number of days, around the end to the beginning.
    One convolution counts the hits of all shifts.
    """

    @F.pandas_udf("hits long, total long, reached long")
    def count(made: pd.Series, rises: pd.Series) -> pd.DataFrame:
        rows = []
        for signed, up in zip(made, rises, strict=True):
            line = np.zeros(len(up))
            line[np.abs(signed) - 1] = np.sign(signed)
            agreement = np.fft.irfft(np.conj(np.fft.rfft(line)) * np.fft.rfft(np.where(up, 1.0, -1.0)), len(up))
            hits = (len(signed) + np.rint(agreement).astype(np.int64)) // 2
            rows.append((hits[0], hits.sum(), (hits >= hits[0]).sum()))
        return pd.DataFrame(rows, columns=["hits", "total", "reached"])

    return count(calls, moves)


def outlet_shift_test(outlet_days: DataFrame, bars_daily: DataFrame, min_calls: int = 30) -> DataFrame:
    """Per asset and outlet, how many shifts in time make its calls hit as often as they did.

    Tone and prices run in streaks, so tests that take days for independent find signals in
    them by chance. Shifted calls keep their streaks and lose only their timing.
    """
    moves = price_features(bars_daily).select("symbol", F.col("price_date").alias("date"), "lead_up_down")
    # an asset's history is one array: a flag for each trading day
    lines = moves.groupBy("symbol").agg(F.sort_array(F.collect_list(F.struct("date", "lead_up_down"))).alias("line"))
    lines = stored(lines.select("symbol", F.col("line.date").alias("dates"), F.col("line.lead_up_down").alias("moves")), "price-lines")
    days = lines.select("symbol", F.posexplode("dates").alias("day", "date"))
    call = F.when(F.col("daily_sentiment") > 0, F.col("day") + 1).otherwise(-1 - F.col("day"))
    calls = outlet_days.join(days, "date").groupBy("symbol", "domain").agg(F.collect_list(call).alias("made"))
    tested = calls.where(F.size("made") >= min_calls).join(lines.select("symbol", "moves"), "symbol").select(
        "symbol", "domain", F.size("made").cast("long").alias("calls"), F.size("moves").alias("shifts"),
        hits_of_shifts("made", "moves").alias("h"),
    )
    return tested.select(
        "symbol", "domain", "calls", "h.hits", (F.col("h.total") / F.col("shifts")).alias("mean_hits"),
        (F.col("h.reached") / F.col("shifts")).alias("p_value"),
    )


def outlet_tone_factors(outlet_days: DataFrame, factors: int = 5) -> DataFrame:
    """(date, factor_1, ...): the daily tone of all outlets condensed into a few columns."""
    return row_factors(outlet_days, "date", "domain", "daily_sentiment", factors)


# ----------------------------------------------------------------------------
# Entry points over a folder of input tables.

def run_outlet_price_timing(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return outlet_price_timing(t.articles, t.lexicon, t.bars_hourly)


def run_outlet_shift_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return outlet_shift_test(daily_outlet_sentiment(t.articles, t.lexicon), t.bars_daily)


def run_outlet_tone_factors(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The factors; the training table (factors beside each asset's price features) goes to ``out_dir``."""
    t = Tables(spark, tables_dir)
    found = outlet_tone_factors(stored(daily_outlet_sentiment(t.articles, t.lexicon), "outlet-days"))
    training = found.join(price_features(t.bars_daily).withColumnRenamed("price_date", "date"), "date")
    writers.write_parquet(training, out_dir if out_dir is not None else fresh_folder(spark, "tone-factors"))
    return found
