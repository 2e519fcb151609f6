"""Structured Streaming jobs that keep the fact and its totals current as exports arrive."""
