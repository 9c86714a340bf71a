from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from tallymark.llm import jobs, mixing
from tests.llm.corpus import generate_text, split_words, table, with_conflicting_columns


def compute_redistributed_targets(sizes: dict) -> dict:
    names = sorted(sizes, key=lambda name: (name is None, name))
    uncapped_weights = {name: (5, 2, 1)[n % 3] for n, name in enumerate(names)}
    targets = {}
    while True:
        remaining = sum(sizes.values()) - sum(targets.values())
        shares = {
            name: remaining * w / sum(uncapped_weights.values())
            for name, w in uncapped_weights.items()
        }
        over_cap = [name for name, share in shares.items() if share > 3 * sizes[name]]
        if not over_cap:
            return targets | shares
        for name in over_cap:
            targets[name] = 3 * sizes[name]
            del uncapped_weights[name]


def assert_meets_targets(usage, rows) -> None:
    sizes = defaultdict(int)
    sampled_words = defaultdict(int)
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    targets = compute_redistributed_targets(sizes)
    assert Counter((row.doc_id, row.size) for row in usage) == Counter(
        (doc_id, len(split_words(text))) for doc_id, text, _ in rows
    )
    for row in usage:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert 0 <= row.taken <= 3 * row.size
        sampled_words[row.source] += row.taken
    assert sampled_words == pytest.approx(targets, abs=0.5)


@pytest.fixture(scope="module")
def skewed(spark):
    sources = ["hot"] * 150 + ["a", "Z", "Z", "é", None] * 6 + ["mid"] * 40
    return [
        (n, generate_text(n, 20 + n % 90), None, source)
        for n, source in enumerate(sources)
    ]


def test_every_source_meets_its_target_word_count(spark, corpus):
    rows = [(row["doc_id"], row["text"], row["source"]) for row in corpus.rows]
    assert_meets_targets(jobs.source_mix(spark, corpus.path).collect(), rows)


def test_excess_redistribution_is_independent_of_partitioning(spark, skewed, plan_of):
    docs = table(spark, skewed)
    weights = mixing.cyclic_weights((5, 2, 1))
    usage_df, repartitioned_usage_df = (
        mixing.plan_mixture(df, weights).usage().selectExpr("key.id AS doc_id", "*")
        for df in (docs, docs.repartition(5))
    )
    usage = usage_df.collect()
    assert_meets_targets(usage, [(n, text, source) for n, text, _, source in skewed])
    assert sorted(usage) == sorted(repartitioned_usage_df.collect())
    assert "Python" not in plan_of(usage_df)


def test_blocks_have_equal_size_and_every_prefix_has_target_proportions(
    spark, skewed, monkeypatch
):
    monkeypatch.setattr(mixing, "MIN_SLOTS", 1)
    weights = {"hot": 3, "mid": 1, None: 0.25}
    mixture = mixing.plan_mixture(
        table(spark, skewed), mixing.named_weights(weights), 0.5, block_words=16
    )
    slots = (
        mixture.pieces.groupBy("slot", "source")
        .sum("n_words")
        .orderBy("slot")
        .collect()
    )
    assert len({slot for slot, _, _ in slots}) == len(slots) > 400
    assert sum(n_words != 16 for _, _, n_words in slots) <= len(weights)
    block_counts = Counter()
    for n, (_, source, _) in enumerate(slots, 1):
        block_counts[source] += 1
        for name, weight in weights.items():
            assert block_counts[name] == pytest.approx(
                n * weight / sum(weights.values()), abs=4
            )


def test_mixture_upsamples_and_downsamples_whole_rows(spark):
    duplicate_rows = [(1, "a b", None, "small")] * 2
    unique_rows = [(n, "c d", None, "big") for n in range(2, 12)]
    docs = with_conflicting_columns(table(spark, duplicate_rows + unique_rows))
    mixed = (
        mixing.plan_mixture(docs, mixing.named_weights({}, default=1.0))
        .documents()
        .collect()
    )
    assert Counter(row.source for row in mixed) == {"small": 6, "big": 6}
    assert set(mixed) <= set(docs.collect())
