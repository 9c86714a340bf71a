"""SparkSession setup for the CLI."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default INT96, this type has min/max statistics that let scans skip old records.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Streaming jobs build and compile the same plans every micro-batch; these reduce that overhead.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode rather than on a cluster."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def build_session(
    master: str | None = None, config_overrides: dict | None = None
) -> SparkSession:
    """Get or create a session with the library defaults. Cluster sizing is left to spark-submit."""
    builder = SparkSession.builder.appName("tallymark").config(
        map=DEFAULT_SPARK_CONFIG | (config_overrides or {})
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if (
        is_local_mode(spark)
        and spark.conf.get("spark.sql.shuffle.partitions", None) is None
    ):
        spark.conf.set("spark.sql.shuffle.partitions", os.cpu_count() or 1)
    return spark
