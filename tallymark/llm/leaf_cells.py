"""Compute the support of each field value among the lines in a leaf of the template tree.

A cell is a (position, value) pair within a leaf. Each small leaf is collected into one row and
counted within a task, which avoids shuffling a row per token. Large leaves are counted with a
distributed aggregation and join. Both paths produce the same cells.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    count,
    inline,
    posexplode,
    size,
    sort_array,
    struct,
)

from tallymark.llm.batches import map_in_batches
from tallymark.llm.skew import skew_aware_lookup
from tallymark.storage import materialize

SMALL_LEAF_FIELDS = 1 << 17

_CELLS_TYPE = "array<struct<support: long, place: int, peer: long>>"


def with_frequent_cells(variants: DataFrame) -> DataFrame:
    """Add a ``cells`` column with each distinct line's cells of support > 1, sorted descending.

    ``variants`` must have ``variant``, ``leaf``, ``fields``, ``n_documents`` and ``leaf_lines``
    (the number of lines in the leaf). Each cell has ``support`` (the sum of ``n_documents`` over
    the lines containing it), ``place`` (its position) and ``peer`` (the smallest variant containing
    it). ``place`` and ``peer`` uniquely identify a cell. Lines with no frequent cells are dropped.
    """
    is_small = col("leaf_lines") * size("fields") <= SMALL_LEAF_FIELDS
    small_leaves = variants.where(is_small)
    large_leaves = variants.where(~is_small)
    return _count_cells_in_tasks(small_leaves).unionByName(
        _count_cells_by_join(large_leaves)
    )


def _count_cells_by_join(variants: DataFrame) -> DataFrame:
    cells = variants.select("*", posexplode("fields").alias("place", "value"))
    cell_keys = ["leaf", "place", "value"]
    cell_stats = cells.groupBy(cell_keys).agg(
        F.sum("n_documents").alias("support"),
        count("*").alias("n_variants"),
        F.min("variant").alias("peer"),
    )
    frequent_cells = materialize(cell_stats.where(col("support") > 1)).rows
    cell_list = collect_list(struct("support", "place", "peer"))
    ranked = (
        skew_aware_lookup(cells, frequent_cells, cell_keys, "n_variants")
        .groupBy("variant")
        .agg(sort_array(cell_list, False).alias("cells"))
    )
    return variants.join(ranked.hint("merge"), "variant")


def _count_cells_in_tasks(variants: DataFrame) -> DataFrame:
    line_struct = struct("variant", *variants.drop("variant").columns)
    leaves = variants.groupBy("leaf").agg(
        sort_array(collect_list(line_struct)).alias("lines")
    )
    cells = map_in_batches(
        col("lines"), lambda: _count, f"array<{_CELLS_TYPE}>", slice_size=1 << 11
    )
    ranked = leaves.select(inline(arrays_zip("lines", cells))).toDF("line", "cells")
    return ranked.select("line.*", "cells").where(size("cells") > 0)


def _count(leaves: pa.Array) -> pa.Array:
    """Return the frequent cells of each line. Each leaf's lines must be sorted by variant."""
    lines = leaves.flatten()
    fields = lines.field("fields")
    n_lines = leaves.value_lengths().to_numpy()
    n_fields = fields.value_lengths().to_numpy()
    line_offsets = _offsets(n_lines)
    field_offsets = _offsets(n_fields)
    line_idx = np.repeat(np.arange(len(lines)), n_fields)
    position = (np.arange(len(line_idx)) - field_offsets[line_idx]).astype(np.int32)

    # Use the field offset of each leaf's first line to give every (leaf, position) a unique id.
    position_id = (
        np.repeat(field_offsets[line_offsets[:-1]], n_lines)[line_idx] + position
    )
    keys = (position_id << 32) + fields.flatten().to_numpy()
    _, first_idx, cell_idx = np.unique(keys, return_index=True, return_inverse=True)
    support = np.bincount(
        cell_idx, lines.field("n_documents").to_numpy()[line_idx]
    ).astype(np.int64)[cell_idx]
    peer = lines.field("variant").to_numpy()[line_idx[first_idx]][cell_idx]

    frequent = np.flatnonzero(support > 1)
    frequent = frequent[
        np.lexsort((-position[frequent], -support[frequent], line_idx[frequent]))
    ]
    cells = pa.StructArray.from_arrays(
        [support[frequent], position[frequent], peer[frequent]],
        ["support", "place", "peer"],
    )
    cell_offsets = _offsets(np.bincount(line_idx[frequent], minlength=len(lines)))
    return pa.ListArray.from_arrays(
        line_offsets, pa.ListArray.from_arrays(cell_offsets, cells)
    )


def _offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
