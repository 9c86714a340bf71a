"""Backfill and reporting jobs over the micro-batches of a stored log."""
