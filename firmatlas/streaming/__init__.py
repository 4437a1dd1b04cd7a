"""Structured Streaming jobs that update warehouse tables from late, duplicate and out-of-order records."""
