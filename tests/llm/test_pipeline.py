from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import generate_text, table


@pytest.mark.parametrize("corpus", ["odd", "empty"], indirect=True)
def test_pipeline_handles_edge_case_and_empty_tables(spark, corpus):
    tokens = corpus_pipeline.run(spark, corpus.path).collect()
    assert bool(tokens) == bool(corpus.rows)
    assert all(row.round_trips and row.n_tokens == len(row.ids) > 0 for row in tokens)


def test_each_stage_consumes_previous_stage_output(spark, folder):
    bodies = {n: generate_text(n, 100) for n in range(28)} | {
        28: generate_text(0, 100).upper()
    }
    rows = [
        (n, f"{bodies[n]}\nAll rights reserved {n}", "en", "ab"[n % 2]) for n in bodies
    ]
    docs = table(spark, [*rows, (29, "12345", "en", "a")])
    results = [docs]
    for name, stage in corpus_pipeline.STAGES:
        results.append((folder / name).save(stage(spark, results[-1], folder.path)))
    assert all(result.dtypes == docs.dtypes for result in results[:-1])

    identified, cleaned, deduplicated, mixed, tokens = (
        result.collect() for result in results[1:]
    )
    assert sorted(row.doc_id for row in identified) == list(range(29))
    assert {row.doc_id: row.text for row in cleaned} == bodies
    assert all(row.n_chars == len(row.text) for row in cleaned)
    assert sorted(row.doc_id for row in deduplicated) == list(range(28))
    assert Counter(row.source for row in mixed) == {"a": 20, "b": 8}
    assert Counter(row.doc_id for row in tokens) == Counter(row.doc_id for row in mixed)


def test_boilerplate_removal_keeps_one_of_many_near_duplicates(spark, folder):
    rows = [
        (n, f"{generate_text(0, 60)} {n}\n{generate_text(1, 60)}", "en", "a")
        for n in range(12)
    ]
    cleaned = corpus_pipeline.drop_boilerplate_lines(
        spark, table(spark, rows), folder.path
    )
    assert [row[:4] for row in cleaned.collect()] == rows[:1]
