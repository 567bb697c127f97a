"""Structured Streaming jobs: rating events read as an unbounded stream of files."""
