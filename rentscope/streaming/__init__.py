"""Structured Streaming versions of the daily job."""
