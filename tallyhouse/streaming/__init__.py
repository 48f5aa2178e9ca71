"""Streaming jobs that update warehouse tables with exactly-once semantics and accept arbitrarily late data."""
