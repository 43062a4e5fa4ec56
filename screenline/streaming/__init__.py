"""Structured Streaming jobs: the incremental archive merge and live fetch health."""
