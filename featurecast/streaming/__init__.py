"""Structured Streaming support: smoothing of streams, runners with
exactly-once Parquet sinks, per-batch tables and keyed tables."""
