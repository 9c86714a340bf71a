"""Compare block-wise scans and joins with brute-force results on small- and large-input paths."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from tallymark.operators.folds import value_at_max, max_of, lowest, row_count, total
from tallymark.operators.joins import join_ranges, join_side_table
from tallymark.operators.scans import (
    ScanOrder,
    add_row_numbers,
    offset_order,
    aggregate_as_of,
    add_running_aggregates,
)
from tallymark.storage import materialize
from tests.tables import make_df, collect_rows

FACT_SCHEMA = "key string, place bigint, amount bigint"


def generate_boundary_positions(rng: random.Random, n: int) -> list[int]:
    """Return distinct positions clustered around block boundaries across the bigint range."""
    boundaries = [-(2**50), -2048, 0, 2048, 4096, 2**27, 2**33, 2**43, 2**62]
    return sorted({rng.choice(boundaries) + rng.randint(-12, 12) for _ in range(n)})


@pytest.mark.parametrize("stored", [False, True])
def test_running_aggregates(spark, either_size, stored):
    rng = random.Random(1)
    rows_per_key = {"hot": 150, "cold": 3, None: 5}
    facts = [
        (k, p, rng.randint(-9, 9))
        for k, n in rows_per_key.items()
        for p in generate_boundary_positions(rng, n)
    ]
    facts_df = make_df(spark, FACT_SCHEMA, rng.sample(facts, len(facts)))
    result_df = add_running_aggregates(
        materialize(facts_df) if stored else facts_df,
        ["key"],
        offset_order("place"),
        before={
            "sum": total("amount"),
            "at": max_of("place"),
            "was": value_at_max("amount", "at"),
        },
        after={"least": lowest("amount")},
    )

    def expected_row(key, position):
        preceding = [amount for k, p, amount in facts if k == key and p < position]
        following = [amount for k, p, amount in facts if k == key and p > position]
        preceding_aggs = (sum(preceding), preceding[-1]) if preceding else (None, None)
        return key, position, *preceding_aggs, min(following, default=None)

    actual = collect_rows(result_df, "key", "place", "sum", "was", "least")
    assert actual == Counter(expected_row(key, position) for key, position, _ in facts)


def test_row_numbers_are_ordered_by_leading_columns_first(spark, either_size):
    rng = random.Random(2)
    facts = [
        ("k", position, amount)
        for amount in range(7)
        for position in generate_boundary_positions(rng, 20)
    ]
    order = ScanOrder("place", 11, leading=("amount",))
    numbered_df = add_row_numbers(
        make_df(spark, FACT_SCHEMA, reversed(facts)), ["key"], order, "n"
    )
    assert collect_rows(numbered_df) == Counter(
        (*fact, n) for n, fact in enumerate(facts)
    )


def test_aggregate_as_of_handles_duplicate_positions_and_unmatched_keys(
    spark, either_size
):
    rng = random.Random(3)
    facts = [
        ("k", p, rng.randint(1, 99))
        for p in generate_boundary_positions(rng, 80) + [2048] * 40
    ]
    positions = [
        *generate_boundary_positions(rng, 60),
        2048,
        2048,
        10**9,
        -(2**63),
        2**63 - 1,
    ]
    lookups = [
        *(("k", position) for position in positions),
        ("k", None),
        ("other", 0),
        (None, 0),
    ]
    result_df = aggregate_as_of(
        make_df(spark, "key string, wanted bigint", lookups),
        {"at": col("wanted")},
        make_df(spark, FACT_SCHEMA, facts),
        ["key"],
        offset_order("place"),
        below={"n": row_count()},
        onward={"least": lowest("amount")},
    )

    def expected_row(key, position):
        key_facts = [
            (p, amount) for k, p, amount in facts if k == key and position is not None
        ]
        min_amount = min(
            (amount for p, amount in key_facts if p >= position), default=None
        )
        return (
            key,
            position,
            sum(p < position for p, _ in key_facts) or None,
            min_amount,
        )

    actual = collect_rows(result_df, "key", "wanted", "at.n", "at.least")
    assert actual == Counter(expected_row(*lookup) for lookup in lookups)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, as_if_large, how):
    keys = ["hot"] * 900 + [str(number) for number in range(1500)] + [None]
    df = make_df(
        spark, "key string, n bigint", [(key, n) for n, key in enumerate(keys)]
    )
    side_df = make_df(
        spark, "key string, tag int", [("hot", 1), ("hot", 2), ("7", 3), (None, 4)]
    )
    salted_df = join_side_table(df, materialize(side_df), ["key"], how, spread_by="n")
    assert collect_rows(salted_df) == collect_rows(df.join(side_df, "key", how))


def test_salted_join_handles_keys_of_different_integer_types(spark, as_if_large):
    df = make_df(spark, "key int, n bigint", [(1, n) for n in range(50)])
    side_table = materialize(make_df(spark, "key bigint", [(1,), (2**40,)]))
    assert join_side_table(df, side_table, ["key"], spread_by="n").count() == 50


def test_range_join_handles_ranges_of_any_width(spark, either_size):
    rng = random.Random(4)
    offsets = generate_boundary_positions(rng, 120)
    endpoints = generate_boundary_positions(rng, 60)
    ranges = [
        *(tuple(rng.sample(endpoints, 2)) for _ in range(60)),
        (-(2**63), 2**63 - 1),
        (5, 5),
    ]
    partition_schema = "topic string, partition_id bigint"
    joined_df = join_ranges(
        make_df(
            spark,
            f"{partition_schema}, record_offset bigint",
            [("t", 0, o) for o in offsets],
        ),
        make_df(
            spark,
            f"{partition_schema}, from_offset bigint, end_offset bigint",
            [
                ("t", partition_id, *offset_range)
                for offset_range in ranges
                for partition_id in (0, 1)
            ],
        ),
    )
    assert collect_rows(
        joined_df, "record_offset", "from_offset", "end_offset"
    ) == Counter(
        (offset, low, high)
        for offset in offsets
        for low, high in ranges
        if low <= offset < high
    )
