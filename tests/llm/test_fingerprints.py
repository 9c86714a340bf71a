from __future__ import annotations

import statistics

import pytest
from pyspark.sql.functions import col

from tallymark.llm.fingerprints import OnePermutationMinHash
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, split_words, table, values

MINHASH = OnePermutationMinHash()


def jaccard(left: str, right: str) -> float:
    a, b = (
        set(zip(*(split_words(text)[i:] for i in range(5)))) for text in (left, right)
    )
    return len(a & b) / len(a | b)


def estimate_similarities(spark, pairs, minhash=MINHASH) -> list[float]:
    texts = spark.createDataFrame(pairs, "a string, b string")
    fingerprints = texts.select(*(minhash.fingerprint(col(c)).alias(c) for c in "ab"))
    return [
        row[0]
        for row in fingerprints.select(minhash.likeness(col("a"), col("b"))).collect()
    ]


@pytest.mark.parametrize("bits", [1, 4, 16])
def test_jaccard_estimate_is_unbiased(spark, bits):
    sizes = [
        (n_shared, n_unique)
        for n_shared in (6, 12, 60, 900)
        for n_unique in (1, 4, 30, 900)
    ] * 4
    pairs = [
        tuple(
            f"{generate_text(n, n_shared)} {generate_text(base_seed + n, n_unique)}"
            for base_seed in (1000, 2000)
        )
        for n, (n_shared, n_unique) in enumerate(sizes)
    ]
    estimates = estimate_similarities(spark, pairs, OnePermutationMinHash(bits=bits))
    errors = [estimate - jaccard(*pair) for estimate, pair in zip(estimates, pairs)]
    assert abs(statistics.mean(errors)) < 0.02
    # Correcting for random hash collisions amplifies the noise, by a factor of two at one bit.
    assert max(map(abs, errors)) < 0.15 / (1 - 2**-bits)


def test_single_shingle_texts_do_not_match_on_one_hash_collision(spark):
    assert (
        max(
            estimate_similarities(spark, [(f"left{n}", f"right{n}") for n in range(80)])
        )
        < 0.1
    )


def test_fingerprints_cover_edge_cases_and_match_for_equivalent_texts(spark):
    fingerprints = dict(
        zip(EDGE_CASE_TEXTS, values(spark, EDGE_CASE_TEXTS, MINHASH.fingerprint))
    )
    assert {len(fingerprint) for fingerprint in fingerprints.values()} == {256}
    assert (
        fingerprints[None] == fingerprints[""] == fingerprints[" \t\r\n"] == "0" * 256
    )
    assert len(set(fingerprints.values())) == len(fingerprints) - 2
    assert estimate_similarities(spark, [(None, ""), ("A  b\nC", "a b c")]) == [
        1.0,
        1.0,
    ]


def test_fingerprint_plan_has_no_python_udf_or_shuffle(spark, plan_of):
    plan = plan_of(table(spark, [(1, "a")]).select(MINHASH.fingerprint(col("text"))))
    assert "Python" not in plan and "Exchange" not in plan


@pytest.mark.parametrize("settings", [{"bins": 100}, {"bits": 3}])
def test_rejects_settings_that_cannot_be_bit_packed(settings):
    with pytest.raises(ValueError):
        OnePermutationMinHash(**settings)
