"""Rounding and NaN handling that match the documented conventions exactly."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Headline scores are kept as exact 4-place decimals so sums cannot flip a sign.
SCORE_TYPE = T.DecimalType(5, 4)
# Sums of scores: wide enough for billions of 4-place scores.
SCORE_SUM_TYPE = T.DecimalType(38, 4)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    c = _col(c)
    return F.when(~F.isnan(c), c)


def round_cents(c) -> Column:
    """Round a price to 2 places, halves away from zero; NaN and null pass through."""
    c = _col(c)
    return F.round(c * 100) / 100


def round_ratio_even(c) -> Column:
    """Round a ratio to 2 places, exact binary halves to even (as NumPy does)."""
    return F.rint(_col(c) * 100) / 100


def accuracy(correct, total) -> Column:
    return round_ratio_even(_col(correct).cast("double") / _col(total))


def pearson(x, y) -> Column:
    """Pearson correlation as an aggregate; null when either side has one value only.

    Built from the numerically stable population (co)variances. Their rounding can
    leave a constant series a tiny variance, so the smallest and largest value decide.
    """
    x, y = _col(x), _col(y)
    x, y = F.when(y.isNotNull(), x), F.when(x.isNotNull(), y)
    denom = F.sqrt(F.var_pop(x) * F.var_pop(y))
    r = F.try_divide(F.covar_pop(x, y), F.when(denom > 0, denom))
    varies = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y)) & r.isNotNull()
    return F.when(varies, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))
