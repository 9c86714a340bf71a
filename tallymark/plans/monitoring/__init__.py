"""Streaming jobs that maintain running totals, windowed aggregates, sessions and alerts."""
