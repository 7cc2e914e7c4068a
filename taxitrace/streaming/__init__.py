"""Structured Streaming jobs: ingest, enrichment and continuously maintained trip tables."""
