"""Ingest raw API documents from the landing zone into the warehouse tables."""
