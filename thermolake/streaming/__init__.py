"""Structured Streaming jobs: landing, quarantine, de-duplication, state
upserts, the live enrichment and windowed aggregates."""
