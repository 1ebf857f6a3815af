"""Streaming jobs that incrementally update warehouse tables from events or log files."""
