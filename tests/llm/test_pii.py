"""All names, addresses, numbers and credentials in this file are synthetic test data."""

from __future__ import annotations

import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, size

from tallymark.llm import jobs, pii
from tallymark.llm.pii.crf import PairwiseCrf
from tallymark.llm.pii.patterns import find_pattern_spans
from tests.llm.corpus import values

FILLER = " It rained all day and nobody came." * 300


def reference_pii_spans(text: str) -> list[tuple[str, int, int]]:
    def extract_digits(match: str) -> list[int]:
        return [int(c) for c in match if c.isdigit()]

    def is_card(match: str) -> bool:
        doubled = [
            2 * d if n % 2 else d for n, d in enumerate(reversed(extract_digits(match)))
        ]
        return (
            16 <= len(doubled) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0
        )

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda m: max(map(int, m.split("."))) <= 255),
        "card": (r"[0-9]([ -]?[0-9])+", is_card),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda m: 8 <= len(extract_digits(m)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        if kind != "email" or "@" in text
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def sample(spark, sample_dir):
    return jobs.read_table(spark, sample_dir, "documents")


@pytest.fixture(scope="module")
def model(sample):
    return pii.fit(pii.bootstrap_examples(sample.where("doc_id % 4 > 0")))


def detect_pii_mentions(spark, model, *texts: str) -> list[list[tuple[str, str]]]:
    detected = values(spark, texts, model.find)
    return [
        [(s.kind, text[s.start : s.end]) for s in spans]
        for text, spans in zip(texts, detected)
    ]


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.sampled_from([*"a@.._ -+(é1", "a@b.c", "256", "1.2", "0001", "4" + "1" * 15])
    )
)
def test_linear_time_search_matches_reference_regexes(fragments):
    assert find_pattern_spans("".join(fragments)) == reference_pii_spans(
        "".join(fragments)
    )


def test_long_character_runs_do_not_cause_excessive_backtracking():
    text = "a" * 500_000 + " " + "1" * 500_000 + ".1.1.1 x@example.com"
    assert find_pattern_spans(text) == [("email", len(text) - 13, len(text))]


def test_report_includes_every_pattern_span(spark, corpus):
    def format_spans(row: dict) -> list[str]:
        return [
            ":".join(map(str, span)) for span in reference_pii_spans(row["text"] or "")
        ]

    def expected_row(row: dict) -> tuple:
        counts = [
            sum(span.startswith(kind) for span in format_spans(row))
            for kind in pii.PATTERN_KINDS
        ]
        return (
            row["doc_id"],
            *counts,
            sha256(",".join(format_spans(row)).encode()).hexdigest(),
        )

    actual = jobs.personal_data_report(spark, corpus.path).collect()
    assert Counter(row[:-1] for row in actual) == Counter(
        map(expected_row, corpus.rows)
    )
    reported = {(row.doc_id, span) for row in actual for span in row.spans.split(",")}
    assert {
        (row["doc_id"], span) for row in corpus.rows for span in format_spans(row)
    } <= reported


def test_context_cue_propagates_to_distant_repeats_and_similar_tokens(spark, model):
    suffix = f"{FILLER} Then Okafor wrote, and OKAFOR signed for the Okafors in London."
    with_cue, without_cue = detect_pii_mentions(
        spark, model, f"Dear Ms. Okafor, hello.{suffix}", suffix
    )
    assert with_cue == [
        ("name", name) for name in ("Okafor", "Okafor", "OKAFOR", "Okafors")
    ]
    assert without_cue == []


def test_detects_mentions_without_capitals_or_digits(spark, model):
    texts = ("password: correcthorse", "my name is john smith", "my name is محمد")
    expected = [
        [("secret", "correcthorse")],
        [("name", "john smith")],
        [("name", "محمد")],
    ]
    assert detect_pii_mentions(spark, model, *texts) == expected


def test_context_cue_propagates_to_lowercase_repeat(spark, model):
    suffix = f"{FILLER} and smith left"
    with_cue, without_cue = detect_pii_mentions(
        spark, model, f"we met Dr. Smith there{suffix}", suffix
    )
    assert with_cue == [("name", "Smith"), ("name", "smith")]
    assert without_cue == []


def test_repeated_mentions_are_labelled_only_if_one_has_a_context_cue(spark, model):
    repeats = "and then Quimby said so. " * 200
    with_cue, without_cue = detect_pii_mentions(
        spark, model, f"{repeats}we met Dr. Quimby there", repeats
    )
    assert with_cue == [("name", "Quimby")] * 201
    assert without_cue == []


def test_detects_secrets_and_nonstandard_numbers_alongside_pattern_matches(
    spark, model
):
    text = (
        '😀 pay with 4111 1111 1111 1111, use token = "3fa9c1d2e4b5a6978812" or call 555-010-9999.'
        f"{FILLER} the card ending in 1111, with 3fa9c1d2e4b5a6978812 again, order 2024"
    )
    assert detect_pii_mentions(spark, model, text)[0] == [
        ("card", "4111 1111 1111 1111"),
        ("card", "1111"),
        ("phone", "555-010-9999"),
        *[("secret", "3fa9c1d2e4b5a6978812")] * 2,
    ]


def test_false_positive_rate_is_low_on_held_out_documents(sample, model):
    clean_df = sample.where("doc_id % 4 = 0 AND NOT text RLIKE '[0-9]'")
    assert (
        clean_df.where(size(model.find(col("text"))) > 0).count()
        <= 0.01 * clean_df.count()
    )


def test_redaction_covers_overlapping_spans(spark, model):
    texts = ["é mail 10.0.0.1@example.com or +49 30 1234567.", "nothing", "", None]
    docs = spark.createDataFrame([(text,) for text in texts], "text string").coalesce(1)
    redacted = docs.select(pii.redact(col("text"), model.find(col("text")))).collect()
    assert [row[0] for row in redacted] == [
        "é mail <EMAIL> or <PHONE>.",
        "nothing",
        "",
        None,
    ]


def test_message_passing_is_exact_on_a_chain():
    rng = np.random.default_rng(0)
    crf = PairwiseCrf(
        *(rng.normal(size=s).astype(np.float32) for s in ((2, 3), (1, 2, 2)))
    )
    chain = [(np.array([0, 1]), np.array([1, 2]))]
    unary = np.exp(crf.unary.T)
    pairwise = np.exp(crf.pairwise[0])
    joint = np.einsum("a,b,c,ab,bc->abc", *unary, pairwise, pairwise)
    exact = (
        np.stack([np.einsum(f"abc->{node}", joint) for node in "abc"], axis=1)
        / joint.sum()
    )
    assert crf.marginals(np.array([[0, 1, 2]]), lambda _: chain) == pytest.approx(
        exact, abs=1e-5
    )
