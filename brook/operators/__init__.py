"""Reusable DataFrame operators: counting, top-k, ordered scans, quantiles, tokens."""
