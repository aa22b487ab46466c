"""Reusable DataFrame operators: cleaning, tracing, ranking, merging and graphs."""
