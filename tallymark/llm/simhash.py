"""Near-duplicate detection using 64-bit SimHash, with Golay-code fuzzy hashing to find candidates.

A fingerprint is split into two 23-bit segments, A and B, and an 18-bit remainder, C. A segment's
fuzzy keys tolerate up to 2 bit errors. For any 3 bit errors, one of these combinations matches:

    fuzzy A, fuzzy B, either half of C    at most 2 in A, 2 in B and 1 in C
    fuzzy A, exact B, and the reverse     2 or 3 in C, which leaves A or B unchanged
    exact B and C, or exact A and C       all 3 in A, or all 3 in B

There are therefore no false negatives, and every key has at least 33 bits. Fingerprints are
deduplicated, joined on their keys and verified by Hamming distance. Hot keys are split into tiles
to spread them across tasks, and each task emits only a spanning forest of the edges it finds.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    flatten,
    greatest,
    inline,
    least,
    lit,
    pmod,
    shiftleft,
    shiftrightunsigned,
    struct,
    transform,
)
from xxhash import xxh64_intdigest

from tallymark.llm.batches import map_in_batches
from tallymark.llm.components import find_connected_components
from tallymark.llm.expressions import let, null_to_empty, positions
from tallymark.llm.golay import INDEX_BITS, WORD_BITS, nearby_codeword_indices
from tallymark.llm.selection import row_key, replicate_documents
from tallymark.llm.skew import skew_aware_lookup
from tallymark.storage import materialize

HASH_SEED = 42
MAX_DISTANCE = 3
TILE_SIDE = 1024

_HALF_BITS = (64 - 2 * WORD_BITS) // 2


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the SimHash of a full text: the bitwise majority of its shingles' XXH64 hashes.

    ASCII letters are lowercased, and every occurrence of a shingle counts. A text shorter than
    ``shingle_words`` words forms a single shingle. A text that is null or has no words hashes to 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def simhash(content: bytes) -> np.int64:
        words = content.lower().split()
        shifted_words = [
            words[offset:] for offset in range(min(shingle_words, len(words)))
        ]
        shingles = map(b" ".join, zip(*shifted_words))
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
        )
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        return np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0]

    def simhash_batch(texts: pa.Array) -> pa.Array:
        return pa.array(map(simhash, texts.to_pylist()), pa.int64())

    return map_in_batches(
        null_to_empty(text).cast("binary"), lambda: simhash_batch, "long"
    )


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each document's id, ``fingerprint`` and ``component_id``, its cluster's smallest id.

    Documents are connected when their fingerprints differ in at most ``max_distance`` bits,
    including texts with no words. A shared id does not connect documents, and ``component_id`` is
    null only if every id in the cluster is null.
    """
    clusters = _assign_clusters(docs, shingle_words, max_distance, id_col, text_col)
    return clusters.select(
        col("key.id").alias(id_col),
        "fingerprint",
        col("first.key.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row per cluster, its representative, even if that row has exact duplicates."""
    clusters = _assign_clusters(docs, shingle_words, max_distance, id_col, text_col)
    representatives = (
        clusters.where(col("key") == col("first.key")).select("key").distinct()
    )
    return replicate_documents(
        docs, row_key(id_col, text_col), representatives.withColumn("copies", lit(1))
    )


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return edges (``a``, ``b``) between distinct ``fingerprint`` values.

    The edges yield the same connected components as the full set of near-duplicate pairs.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"the keys cover distances from 0 to {MAX_DISTANCE} bits")
    keys = explode(lsh_keys(col("fingerprint")))
    keyed = fingerprints.select("fingerprint", keys.alias("key"))
    shared_keys = materialize(keyed.groupBy("key").count().where(col("count") > 1)).rows
    slice_counts = shared_keys.withColumn(
        "slices", ceil(col("count") / TILE_SIDE).cast("int")
    )
    members = skew_aware_lookup(keyed, slice_counts, ["key"], "count")

    # Each pair of a key's slices forms one tile; a key with a single slice gets a single tile.
    slice_id = pmod(F.hash("fingerprint"), col("slices"))
    other_slices = array_remove(positions(greatest("slices", lit(2))), slice_id)
    tiles = (
        members.withColumn("partner", explode(other_slices))
        .groupBy("key", least(slice_id, "partner"), greatest(slice_id, "partner"))
        .agg(collect_list("fingerprint").alias("members"))
    )
    forests = map_in_batches(
        col("members"),
        lambda: lambda batch: _verify_tiles(batch, max_distance),
        "array<struct<a: long, b: long>>",
    )
    return tiles.select(inline(forests))


def lsh_keys(value: Column) -> Column:
    """Return a fingerprint's LSH keys, 69 on average. Fingerprints within 3 bits share a key."""

    def extract_bits(start: int, count: int) -> Column:
        return shiftrightunsigned(value, start).bitwiseAND((1 << count) - 1)

    def pack_key(table: int, high: Column, low: Column) -> Column:
        return shiftleft(high.cast("long"), WORD_BITS) + low + (table << 2 * WORD_BITS)

    a = extract_bits(0, WORD_BITS)
    b = extract_bits(WORD_BITS, WORD_BITS)
    c = extract_bits(2 * WORD_BITS, 2 * _HALF_BITS)

    def build_keys(near_a: Column, near_b: Column) -> Column:
        def keys_for_half(half: int) -> Column:
            c_half = shiftleft(
                extract_bits(2 * WORD_BITS + half * _HALF_BITS, _HALF_BITS), INDEX_BITS
            )
            return flatten(
                transform(
                    near_a,
                    lambda i: transform(
                        near_b, lambda j: pack_key(half, c_half + i, j)
                    ),
                )
            )

        return concat(
            keys_for_half(0),
            keys_for_half(1),
            transform(near_a, lambda i: pack_key(2, i, b)),
            transform(near_b, lambda j: pack_key(3, j, a)),
            array(pack_key(4, c, b), pack_key(5, c, a)),
        )

    return let(
        nearby_codeword_indices(a),
        lambda i: let(nearby_codeword_indices(b), lambda j: build_keys(i, j)),
    )


def _assign_clusters(
    docs: DataFrame, shingle_words: int, max_distance: int, id_col: str, text_col: str
) -> DataFrame:
    """Return each document's ``key``, ``fingerprint`` and cluster representative, ``first.key``."""
    simhash = fingerprint(col(text_col), shingle_words).alias("fingerprint")
    fingerprinted = materialize(
        docs.select(row_key(id_col, text_col).alias("key"), simhash)
    ).rows
    sort_key = struct(col("key.id").isNull().alias("unnamed"), "key")
    distinct_fingerprints = materialize(
        fingerprinted.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), F.count("*").alias("rows")
        )
    ).rows

    components = find_connected_components(
        find_spanning_edges(distinct_fingerprints, max_distance)
    )
    clustered = distinct_fingerprints.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    clustered = materialize(
        clustered.withColumn("root", coalesce("root", "fingerprint"))
    ).rows
    representatives = clustered.groupBy("root").agg(
        F.min("first").alias("first"), F.count("*").alias("members")
    )
    cluster_lookup = materialize(
        skew_aware_lookup(
            clustered.drop("first"), representatives, ["root"], "members"
        ).drop("root")
    ).rows
    return skew_aware_lookup(fingerprinted, cluster_lookup, ["fingerprint"], "rows")


def _verify_tiles(tiles: pa.Array, max_distance: int) -> pa.Array:
    """Compare all pairs within each tile. The first output row holds the batch's spanning forest."""
    members = tiles.flatten().to_numpy()
    sizes = pc.list_value_length(tiles).to_numpy()
    tile_end = np.repeat(np.cumsum(sizes), sizes)
    values, nodes = np.unique(members, return_inverse=True)
    roots = np.arange(len(values))
    left = np.arange(len(members))
    for offset in range(1, sizes.max()):
        left = left[left + offset < tile_end[left]]
        distances = np.bitwise_count(
            (members[left] ^ members[left + offset]).view(np.uint64)
        )
        matches = left[distances <= max_distance]
        roots = _union_components(roots, nodes[matches], nodes[matches + offset])
    is_child = values != values[roots]
    forest = pa.StructArray.from_arrays(
        [values[is_child], values[roots][is_child]], ["a", "b"]
    )
    return pa.ListArray.from_arrays([0, *repeat(len(forest), len(tiles))], forest)


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union each pair of ``left`` and ``right`` nodes and return the root of every node."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
