"""Structured Streaming jobs: ingest fan-out, feature stream, table load, candles and the live relay."""
