"""Time parsing, bucketing and slice bounds, all in UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The archive's seen-time text: 8 digits, 'T', 6 digits, 'Z', e.g. 20230102T114500Z.
SEEN_TIME_PATTERN = r"^[0-9]{8}T[0-9]{6}Z$"
SEEN_TIME_FORMAT = "yyyyMMdd'T'HHmmss'Z'"
# Slice bounds as the search service writes them.
SLICE_BOUND_FORMAT = "yyyyMMddHHmmss"

UNITS = ("day", "hour")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_seen_time(c="seendate") -> Column:
    """Strictly parse seen-time text; anything but a real UTC instant gives null."""
    c = _col(c)
    return F.when(c.rlike(SEEN_TIME_PATTERN), F.try_to_timestamp(c, F.lit(SEEN_TIME_FORMAT)))


def check_unit(unit: str) -> str:
    if unit not in UNITS:
        raise ValueError(f"unit must be one of {UNITS}, got {unit!r}")
    return unit


def unit_interval(unit: str, n: int = 1) -> Column:
    """An interval of ``n`` days or hours."""
    check_unit(unit)
    return F.make_dt_interval(days=F.lit(n)) if unit == "day" else F.make_dt_interval(hours=F.lit(n))


def bucket_start(ts, unit: str) -> Column:
    """Start of the UTC day or hour holding ``ts`` (half-open buckets)."""
    check_unit(unit)
    return F.date_trunc(unit, _col(ts))


def slice_text(ts) -> Column:
    """14-digit slice bound text, yyyyMMddHHmmss."""
    return F.date_format(_col(ts), SLICE_BOUND_FORMAT)
