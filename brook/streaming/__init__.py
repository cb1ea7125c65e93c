"""Structured Streaming helpers: running queries, sinks and lake-table upserts."""
