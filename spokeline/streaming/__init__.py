"""Structured Streaming jobs: continuous ingestion of landed files and per-load curation."""
