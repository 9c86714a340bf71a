"""Streaming jobs that consume and count log records by subscription or partition assignment."""
