"""Resumable counting, offset tracking and auditing for partitioned message logs on PySpark."""

__version__ = "0.1.0"
