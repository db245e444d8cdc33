"""Batch jobs and their queries, with one package per pipeline stage."""
