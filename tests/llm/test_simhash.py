from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql.functions import arrays_overlap, every, expr, xxhash64
from xxhash import xxh64_intdigest

from tallymark.llm import jobs, simhash
from tallymark.llm.components import find_connected_components
from tests.llm.corpus import generate_text, split_words, table, with_conflicting_columns


def reference_simhash(text: str | None) -> int:
    words = split_words(
        "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    )
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def classes(nodes, edges) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_near_duplicate_pairs(
    fingerprints, max_distance: int = 3
) -> list[tuple[int, int]]:
    pairs = combinations(set(fingerprints), 2)
    return [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance]


def signed(value: int) -> int:
    return (value + 2**63) % 2**64 - 2**63


def test_clusters_match_all_pairs_comparison(spark, corpus):
    doc_fingerprints = [
        (row["doc_id"], reference_simhash(row["text"])) for row in corpus.rows
    ]
    fingerprints = [value for _, value in doc_fingerprints]
    components = classes(fingerprints, find_near_duplicate_pairs(fingerprints))

    def min_doc_id(value: int) -> int | None:
        return min(
            (
                i
                for i, v in doc_fingerprints
                if v in components[value] and i is not None
            ),
            default=None,
        )

    expected = Counter(
        (i, f"{value:016x}", min_doc_id(value)) for i, value in doc_fingerprints
    )
    assert (
        Counter(map(tuple, jobs.near_duplicates(spark, corpus.path).collect()))
        == expected
    )


def test_fingerprints_within_three_bits_share_an_lsh_key(spark):
    masks = [
        expr(f"shiftleft(1L, int(shiftright(id, {6 * n}) & 63))") for n in range(3)
    ]
    combinations_df = spark.range(64**3).where(
        (masks[0] <= masks[1]) & (masks[1] <= masks[2])
    )
    fingerprint = xxhash64("id")
    flipped = fingerprint.bitwiseXOR(masks[0].bitwiseOR(masks[1]).bitwiseOR(masks[2]))
    shares_key = arrays_overlap(
        simhash.lsh_keys(fingerprint), simhash.lsh_keys(flipped)
    )
    assert combinations_df.agg(every(shares_key)).first()[0]


@pytest.mark.parametrize("distance", [2, 3])
def test_tiling_a_large_bucket_preserves_connectivity(spark, monkeypatch, distance):
    monkeypatch.setattr(simhash, "TILE_SIDE", 16)
    rng = random.Random(distance)
    base = rng.getrandbits(64)
    fingerprints = {signed(base ^ rng.getrandbits(18) << 46) for _ in range(150)}
    masks = (sum(1 << bit for bit in rng.sample(range(64), n % 5)) for n in range(150))
    fingerprints |= {signed(base ^ mask) for mask in masks}
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    )
    edges = simhash.find_spanning_edges(fingerprints_df, distance).collect()
    assert classes(fingerprints, edges) == classes(
        fingerprints, find_near_duplicate_pairs(fingerprints, distance)
    )


def test_connected_components_handle_chains_stars_nulls_and_self_loops(spark):
    chain = random.Random(0).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((150, n) for n in range(100, 200)),
        (7, None),
        (300, 300),
    ]
    roots = find_connected_components(
        spark.createDataFrame(edges * 2, "x long, y long")
    )
    expected = [(n, 0) for n in range(1, 40)] + [(n, 100) for n in range(101, 200)]
    assert sorted(roots.collect()) == expected


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = generate_text(0, 4_000)
    rows = [
        (None, text),
        (5, text),
        *[(2, f"{text} more")] * 2,
        (2, "apart"),
        (9, None),
    ]
    docs = with_conflicting_columns(
        table(spark, rows + [(n, "a hot copy") for n in range(100, 200)])
    )
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [(2, f"{text} more"), (2, "apart"), (9, None), (100, "a hot copy")]
    assert Counter(row[:2] for row in deduplicated_df.collect()) == Counter(expected)


def test_rejects_unsupported_hamming_distance(spark):
    with pytest.raises(ValueError, match="3 bits"):
        simhash.find_spanning_edges(spark.range(1).toDF("fingerprint"), 4)
