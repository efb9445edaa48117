"""Structured Streaming jobs: ingest, side outputs and running aggregates."""
