"""tickline: market ticker analytics on Apache Spark.

Raw exchange frames are archived, gated and routed by product, flattened into
quotes with derived features (mid, spread, spread in basis points, top-of-book
size imbalance), loaded into a date-partitioned feature table and rolled up
into OHLCV candles at 1 second and 1, 5 and 15 minutes.  Every step is a
DataFrame -> DataFrame function, so the same code runs as a batch backfill or
inside a Structured Streaming query.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
