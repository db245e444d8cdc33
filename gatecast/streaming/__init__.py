"""Structured Streaming jobs that update tables from incoming files, with no limit on lateness."""
