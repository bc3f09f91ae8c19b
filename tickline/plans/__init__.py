"""End-to-end batch jobs over the landed tables.

Each job takes ``(spark, folder)``, where ``folder`` holds the landed tables
(``raw_frames``, ``feature_messages``, ``enriched_ticks``, ``legacy_archive``,
``subscriptions``), and returns a DataFrame.  Jobs that write tables write
into a new run folder under ``spark.checkpoint.dir`` and return what they
wrote, read back.
"""
