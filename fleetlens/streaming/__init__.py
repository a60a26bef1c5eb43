"""Structured Streaming jobs: continuous ingestion and live marts."""
