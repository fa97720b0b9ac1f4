"""As-of joins: the last event at or before each time, with long time lines split over many tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_SECONDS = 14 * 86_400


def with_last_event(times: DataFrame, events: DataFrame, by: Sequence[str], value: str,
                    block_seconds: int = BLOCK_SECONDS) -> DataFrame:
    """``times`` (``by``, time, ...) with ``value`` of the last event of their key at or before their time.

    ``events`` hold ``by``, time and ``value``; nulls there are no events. ``value`` is null
    where no event came before. A window over a key's whole time line would put it into one
    task. Here each block of time is a task's work, and a small table of one row for each key
    and block carries the last event across the borders.
    """
    carried = [c for c in times.columns if c not in (*by, "time")]
    asked = times.select(*by, "time", F.lit(True).alias("_asked"), F.struct(F.lit(0).alias("_"), *carried).alias("_row"))
    happened = events.where(F.col(value).isNotNull()).select(*by, "time", F.lit(False).alias("_asked"), F.col(value).alias("_value"))
    line = happened.unionByName(asked, allowMissingColumns=True).withColumn(
        "_block", F.floor(F.unix_seconds("time") / block_seconds)
    )
    within = Window.partitionBy(*by, "_block").orderBy("time", "_asked")
    last = F.last("_value", ignorenulls=True)
    seen = line.withColumn("_seen", last.over(within)).where("_asked")

    ends = line.groupBy(*by, "_block").agg(F.max_by("_value", F.when(~F.col("_asked"), F.col("time"))).alias("_value"))
    earlier = Window.partitionBy(*by).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    borders = ends.select(*by, "_block", last.over(earlier).alias("_before"))
    return seen.join(borders, [*by, "_block"]).select(
        *by, "time", *[F.col(f"_row.{c}").alias(c) for c in carried], F.coalesce("_seen", "_before").alias(value)
    )
