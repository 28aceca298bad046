"""Structured Streaming versions of the result load, its validation and module KPIs."""
