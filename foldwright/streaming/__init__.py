"""Structured Streaming jobs for incremental validation and scoring."""
