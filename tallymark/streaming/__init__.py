"""Structured Streaming jobs.

A *batch* is an interval of arrival time, distinct from a Spark *micro-batch* (called a *delivery*
in folder names and some identifiers). A live job processes about one batch per micro-batch, while
a job catching up on a backlog processes many; the results are the same.
"""
