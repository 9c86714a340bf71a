"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014).

The edge count never grows, and the number of iterations is polylogarithmic in the node count. Each
step is materialised to shared storage to truncate lineage, so losing an executor only requires
recomputing the current step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, when

from tallymark.llm.skew import skew_aware_lookup
from tallymark.storage import materialize


def find_connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest node in its component. Roots are omitted.

    ``pairs_df`` has two node columns, in either order. Self-loops, duplicate edges and nulls are
    ignored.
    """
    valid_pairs_df = pairs_df.toDF("a", "b").where(col("a") != col("b"))
    oriented_df = valid_pairs_df.select(
        greatest("a", "b").alias("node"), least("a", "b").alias("other")
    )
    edges_df = materialize(oriented_df.distinct()).rows
    while True:
        symmetric_df = edges_df.union(edges_df.select("other", "node"))
        node_stats_df = materialize(_aggregate_neighbours(symmetric_df)).rows
        if node_stats_df.where("smallest < node AND degree > 1").isEmpty():
            return edges_df.withColumnRenamed("other", "root")
        edges_df = materialize(
            _small_star(materialize(_large_star(symmetric_df, node_stats_df)).rows)
        ).rows


def _aggregate_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(
        F.min("other").alias("smallest"), count("*").alias("degree")
    )


def _large_star(symmetric_df: DataFrame, node_stats_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined_df = skew_aware_lookup(
        symmetric_df.where("other > node"), node_stats_df, ["node"], "degree"
    )
    return joined_df.select("other", least("node", "smallest")).toDF("node", "other")


def _small_star(oriented_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    joined_df = skew_aware_lookup(
        oriented_df, _aggregate_neighbours(oriented_df), ["node"], "degree"
    )
    source_node = when(col("other") == col("smallest"), col("node")).otherwise(
        col("other")
    )
    return joined_df.select(source_node, "smallest").toDF("node", "other").distinct()
