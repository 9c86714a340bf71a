"""DataFrame transformations shared by streaming jobs and backfills."""

from collections.abc import Callable

from pyspark.sql import DataFrame

Transform = Callable[[DataFrame], DataFrame]
