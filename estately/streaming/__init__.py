"""Structured Streaming jobs: scoring, matching, ingestion and sign-up on arrival."""
