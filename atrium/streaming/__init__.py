"""Structured Streaming ingestion jobs that keep warehouse tables up to date."""
