"""Structured Streaming jobs that incrementally process crawl data and store inserts."""
