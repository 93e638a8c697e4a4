"""Structured Streaming ingest of raw event messages and live aggregates."""
