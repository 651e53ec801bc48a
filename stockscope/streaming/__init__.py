"""Structured Streaming jobs: sources, event parsing, keyed state and idempotent sinks."""
