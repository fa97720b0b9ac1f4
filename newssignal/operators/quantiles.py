"""Exact order statistics per group without sorting a group in one task.

The value (a long) is located digit by digit: each pass counts rows per
(group, digit) with a map-side-combined aggregation, then a running count over
the digits of each group (at most ``radix`` rows per group) picks the digit
holding the wanted rank and the rank left inside it. Only rows whose higher
digits match are counted in the next pass. A hot group costs the same as any
other: three small histograms instead of a sort of all its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Digit widths for a microsecond delay: minutes, then milliseconds within the
# minute, then microseconds within the millisecond.
MICROS_DIGITS = (60_000_000, 1_000, 1)


def exact_rank_value(df: DataFrame, keys: Sequence[str], value: str, rank: F.Column,
                     digits: Sequence[int] = MICROS_DIGITS) -> DataFrame:
    """(keys..., value): the value at 1-based ``rank`` (a column over keys and ``n``) in ascending order."""
    keys = list(keys)
    rows = df.select(*keys, F.col(value).cast("long").alias("_v"))
    counts = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    target = counts.select(*keys, rank.cast("long").alias("_r"), F.lit(0).cast("long").alias("_base"))
    for i, width in enumerate(digits):
        prev = digits[i - 1] if i > 0 else None
        cur = rows.join(target, keys)
        if prev is not None:
            cur = cur.where(F.floor(F.col("_v") / prev) * prev == F.col("_base"))
        digit = F.floor(F.col("_v") / width) * width
        hist = cur.groupBy(*keys, digit.alias("_d")).agg(F.count(F.lit(1)).alias("_c"), F.first("_r").alias("_r"))
        w = Window.partitionBy(*keys).orderBy("_d").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        hist = hist.withColumn("_upto", F.sum("_c").over(w))
        chosen = hist.where((F.col("_upto") - F.col("_c") < F.col("_r")) & (F.col("_upto") >= F.col("_r")))
        target = chosen.select(*keys, (F.col("_r") - (F.col("_upto") - F.col("_c"))).alias("_r"),
                               F.col("_d").alias("_base")).checkpoint()
    return target.select(*keys, F.col("_base").alias(value))
