"""Continuous bar maintenance from a tick feed (Structured Streaming)."""
