"""Readers and writers.  Every reader declares its schema."""
