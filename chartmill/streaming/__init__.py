"""Structured Streaming jobs: continuous ingestion, alerts and live summaries."""
