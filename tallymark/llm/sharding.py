"""Sharding by weighted rendezvous hashing (Thaler and Ravishankar, 1998).

Each shard gets an exponentially distributed score from a hash of the record key and the shard id,
with the shard's weight as the rate, and the lowest score wins. Scores are independent across
shards, so adding a shard only moves records into it, and removing one only moves its own records.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_min,
    col,
    lit,
    log,
    shiftrightunsigned,
    struct,
    xxhash64,
    zip_with,
)

from tallymark.llm.expressions import let
from tallymark.llm.skew import with_prefix_sum
from tallymark.storage import Folder

Shards = int | Mapping[int, float]
"""A number of equally weighted shards with ids from 0, or a mapping of shard id to weight."""

UNIFORM_BITS = 52


def shard_for_key(key: Column, shards: Shards) -> Column:
    """Return the shard id for a key. Keys are hashed as strings; all null keys map to one shard."""
    weights = (
        dict.fromkeys(range(shards), 1.0) if isinstance(shards, int) else dict(shards)
    )
    if not weights or not all(0 < weight < math.inf for weight in weights.values()):
        raise ValueError(
            "there must be at least one shard, and every weight must be positive"
        )
    shard_ids = lit(list(weights))
    rates = lit([float(weight) for weight in weights.values()])

    def score_shard(key_hash: Column, shard_id: Column, rate: Column) -> Column:
        high_bits = shiftrightunsigned(xxhash64(key_hash, shard_id), 64 - UNIFORM_BITS)
        uniform = (high_bits + 0.5) / float(1 << UNIFORM_BITS)
        return struct((-log(uniform) / rate).alias("wait"), shard_id.alias("shard"))

    return let(
        xxhash64(key.cast("string")),
        lambda key_hash: array_min(
            zip_with(shard_ids, rates, lambda s, r: score_shard(key_hash, s, r))
        ),
    )["shard"]


def assign_shards(
    df: DataFrame, shards: Shards, key_col: str = "doc_id", tie_cols: Sequence[str] = ()
) -> DataFrame:
    """Add ``shard`` and ``slot``, the row's contiguous zero-based index within its shard.

    Slots are ordered by a hash of the key and ``tie_cols``, giving each shard a deterministic
    pseudorandom order. Rows with equal keys, including null, get the same shard and distinct slots;
    ``tie_cols`` break ties and spread them across tasks. No single task numbers an entire shard.
    """
    identity_cols = [col(name) for name in (key_col, *tie_cols)]
    sharded = df.withColumn("shard", shard_for_key(col(key_col), shards))
    return with_prefix_sum(
        sharded,
        "slot",
        lit(1),
        col("shard"),
        xxhash64(*identity_cols),
        ties=identity_cols,
    )


def find_moved_rows(
    df: DataFrame, old_shards: Shards, new_shards: Shards, key_col: str = "doc_id"
) -> DataFrame:
    """Return the rows that move when resharding, with ``from_shard`` and ``to_shard``."""
    key = col(key_col)
    assigned = df.withColumns(
        {
            "from_shard": shard_for_key(key, old_shards),
            "to_shard": shard_for_key(key, new_shards),
        }
    )
    return assigned.where(col("from_shard") != col("to_shard"))


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write the output of :func:`assign_shards` to new ``shard=N`` partition directories.

    A shard may span multiple files, each holding a contiguous, sorted range of slots.
    """
    sorted_df = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    Folder(assigned.sparkSession, path).write(sorted_df, partition_by=["shard"])
