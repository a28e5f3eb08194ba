"""Structured Streaming jobs: incremental cleaning of landed monthly files."""
