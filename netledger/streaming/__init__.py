"""Incremental, restartable inventory updates driven by Structured Streaming."""
