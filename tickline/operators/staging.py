"""Keep expensive computed columns from being recomputed by later filters.

Catalyst pushes a filter below every deterministic projection under it,
substituting each column the filter reads by the expression that computes
it.  For a filter on a parsed-JSON field that means parsing the JSON again
inside the filter, once per reference.  A generator is a boundary the
optimizer does not push through, so ``pin`` re-emits the computed columns
from a one-element ``inline``: downstream filters then read them as plain
columns and each expression runs once per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pin(df: DataFrame, computed: list[str]) -> DataFrame:
    """Return ``df`` with ``computed`` columns evaluated once, below any later filter."""
    others = [c for c in df.columns if c not in computed]
    return df.select(*others, F.inline(F.array(F.struct(*computed))))
