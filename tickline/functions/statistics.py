"""Aggregates over pairs of columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def correlation(a: str, b: str) -> Column:
    """Pearson correlation of two columns; null if either's values are all equal.

    The built-in one fails on such columns, as it divides by their spread.
    """
    varies = (F.min(a) < F.max(a)) & (F.min(b) < F.max(b))
    found = F.try_divide(F.covar_pop(a, b), F.stddev_pop(a) * F.stddev_pop(b))
    # Rounding may leave a perfect correlation just outside its bounds.
    return F.when(varies, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), found)))
