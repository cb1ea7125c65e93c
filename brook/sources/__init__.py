"""Readers and writers: stored tables, corpora, CSV, topics and tailed files."""
