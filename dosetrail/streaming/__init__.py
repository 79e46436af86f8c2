"""Structured Streaming jobs over a landing tree: incremental loads and live monitors."""
