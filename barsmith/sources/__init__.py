"""Readers with declared schemas, cleaning rules and sinks."""
