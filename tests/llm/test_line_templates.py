from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from dataclasses import replace
from itertools import combinations

import pytest

from tallymark.llm import jobs, leaf_cells, line_templates
from tallymark.llm.line_templates import TemplateTree
from tests.llm.corpus import generate_text, split_words, table, with_conflicting_columns

TREE = TemplateTree(min_documents=3)


def test_drops_frequent_lines_and_keeps_unique_lines(spark, corpus):
    def tokenize(line: str) -> tuple:
        words = split_words(line)
        masked = [None if re.search("[0-9]", word) else word for word in words]
        return tuple(masked if 2 * masked.count(None) <= len(words) else words)

    rows = corpus.rows
    docs_by_line = defaultdict(set)
    leaves = defaultdict(set)
    for row in rows:
        for line in filter(None, map(tokenize, (row["text"] or "").split("\n"))):
            docs_by_line[line].add((row["doc_id"], row["text"]))
            leaves[len(line), line[:2]].add(line)
    for leaf in leaves.values():
        for a, b in list(combinations(leaf, 2)) * len(leaf):
            if sum(x == y for x, y in zip(a, b)) >= max(0.7 * len(a), 4):
                docs_by_line[a] = docs_by_line[b] = docs_by_line[a] | docs_by_line[b]

    def build_expected_row(row: dict) -> tuple:
        lines, dropped, original_lines = (row["text"] or "").split("\n"), set(), set()
        for line in lines:
            matching_docs = docs_by_line[tokenize(line)]
            n_texts = len({text for _, text in matching_docs})
            if n_texts >= (2 if sum(map(bool, tokenize(line))) >= 3 else 10):
                if row["doc_id"] == min(matching_docs)[0]:
                    original_lines.add(line)
                if n_texts >= 10 or line not in original_lines:
                    dropped.add(line)
        if original_lines and 2 * len(
            "\n".join(x for x in lines if x not in original_lines)
        ) < len(row["text"]):
            dropped -= original_lines
        retained = [line for line in lines if line not in dropped]
        return (
            row["doc_id"],
            row["text"] and "\n".join(retained),
            len(lines) - len(retained),
        )

    actual = jobs.deduplicated_lines(spark, corpus.path).collect()
    assert Counter(map(tuple, actual)) == Counter(map(build_expected_row, rows))


def test_keeps_infrequent_duplicate_line_only_in_first_document(spark):
    notice = "All rights reserved."
    passage = generate_text(0, 60)
    null_id_line = generate_text(1, 20)
    cases = [
        (1, [notice, "Yes."], [notice, "Yes."]),
        (2, [notice, passage, "Yes."], [passage, "Yes."]),
        (3, [f"{generate_text(0, 59)} edited"], []),
        (None, [notice], []),
    ]
    texts = [
        (
            doc_id,
            *("\n".join([generate_text(100 + n, 90), *lines]) for lines in versions),
        )
        for n, (doc_id, *versions) in enumerate(cases)
    ]
    null_id_rows = [
        (None, f"{null_id_line}\n{generate_text(200 + n, 90)}") for n in range(2)
    ]
    docs = table(spark, [row[:2] for row in texts] + null_id_rows)
    cleaned = [row[:2] for row in TemplateTree().drop_lines(docs).collect()]
    assert {(doc_id, expected_text) for doc_id, _, expected_text in texts} <= set(
        cleaned
    )
    assert sum(null_id_line in text for _, text in cleaned) == 1


def test_drops_template_lines_with_variable_fields(spark):
    def make_boilerplate(n: int) -> list[str]:
        user = generate_text(n % 40, 1)
        return [
            f"{n}:05 page {n} of the archive",
            f"Posted by {user} in the forum {generate_text(100 + n, 1)} with no replies",
            f"{generate_text(7, 50)} {user} {generate_text(8, 50)}",
            "  Share   this\r" if n % 2 else "Share this",
        ]

    def make_content(n: int) -> list[str]:
        same_leaf_line = f"Posted by {generate_text(200 + n, 8)}"
        return [
            generate_text(300 + n, 12),
            "",
            same_leaf_line,
            f"It is {generate_text(n, 1)}",
            f"{n} {n + 1} total",
        ]

    rows = [
        (
            n,
            "\n".join(
                make_boilerplate(n)[:2] + make_content(n) + make_boilerplate(n)[2:]
            ),
        )
        for n in range(80)
    ]
    docs = with_conflicting_columns(table(spark, rows))
    cleaned = TREE.drop_lines(docs)
    assert cleaned.columns == docs.columns
    expected = [(n, "\n".join(make_content(n))) for n in range(80)]
    assert sorted(row[:2] for row in cleaned.collect()) == expected


@pytest.mark.parametrize("shift", [0, 1], ids=["same places", "different places"])
def test_detects_long_template_with_scattered_variable_words(spark, shift):
    def make_line(n: int) -> str:
        words = generate_text(0, 80).split()
        words[2 + n * shift :: 16] = generate_text(100 + n, 5).split()
        return " ".join(words)

    partial_match = f"{generate_text(0, 40)} {generate_text(1, 40)}"
    docs = table(spark, enumerate([*map(make_line, range(12)), partial_match]))
    actual = TemplateTree().recurring_lines(docs).select("doc_id", "n_documents")
    assert sorted(actual.collect()) == [(n, 12) for n in range(12)]


def test_document_frequency_counts_only_distinct_texts(spark):
    rows = [(n, "a copied text\nof two lines") for n in range(5)]
    rows += [(5, "refrain\nrefrain\nrefrain\ntwice"), (6, "twice\nthrice")]
    rows += [(None, "thrice"), (6, "thrice\nthrice")]
    actual = TREE.recurring_lines(table(spark, rows)).select(
        "doc_id", "line", "n_documents"
    )
    assert Counter(actual.collect()) == Counter(
        [(6, 1, 3), (None, 0, 3), (6, 0, 3), (6, 1, 3)]
    )


def test_keep_originals_preserves_content_of_first_near_duplicate(spark):
    footer = "Share this page"
    body = [generate_text(n, 40) for n in range(3)]
    unique_texts = {n: generate_text(100 + n, 40) for n in range(3)}
    near_duplicates = {
        n: "\n".join([*body, generate_text(200 + (n or 0), 3)]) for n in (None, 7, 8, 9)
    }
    docs = table(
        spark,
        [
            (n, f"{text}\n{footer}")
            for n, text in (unique_texts | near_duplicates).items()
        ],
    )
    docs = with_conflicting_columns(docs.union(docs.where("doc_id = 7")))

    def collect_cleaned(tree: TemplateTree) -> set[tuple]:
        rows = (
            tree.drop_lines(docs, count_col="n").select("doc_id", "text", "n").collect()
        )
        return set(map(tuple, rows))

    expected = {n: (n, text, 1) for n, text in unique_texts.items()}
    expected |= {n: (n, text.split("\n")[-1], 4) for n, text in near_duplicates.items()}
    assert collect_cleaned(TREE) == set(expected.values())
    expected_with_original = expected | {7: (7, near_duplicates[7], 1)}
    assert collect_cleaned(replace(TREE, keep_originals=True)) == set(
        expected_with_original.values()
    )


def test_hashes_fields_once_and_only_in_leaves_with_multiple_variants(
    spark, monkeypatch
):
    hash_calls = spark.sparkContext.accumulator(0)
    original_digest = line_templates.xxh32_intdigest

    def counting_digest(token: bytes) -> int:
        hash_calls.add(1)
        return original_digest(token)

    monkeypatch.setattr(line_templates, "xxh32_intdigest", counting_digest)
    footers = ["This page was printed today", "This page was printed yesterday"]
    rows = [
        (n, f"{generate_text(n, 50 + n)}\n\nShare this page\n{footers[n % 2]}")
        for n in range(6)
    ]
    actual = TREE.recurring_lines(table(spark, rows * 2)).select(
        "doc_id", "line", "n_documents"
    )
    assert Counter(actual.collect()) == {
        (n, line, 6): 2 for n in range(6) for line in (2, 3)
    }
    assert hash_calls.value == 10


def test_dissimilar_repeated_lines_in_same_leaf_form_separate_templates(spark):
    lines = ["We use cookies on this site"] * 3 + ["We use flour and some butter"] * 4
    lines += ["We use none of those things"]
    docs = table(
        spark,
        [(n, f"{generate_text(n, 20 + n)}\n{line}") for n, line in enumerate(lines)],
    )
    actual = TREE.recurring_lines(docs).select("doc_id", "line", "n_documents")
    assert sorted(actual.collect()) == [(n, 1, 3 if n < 3 else 4) for n in range(7)]


def test_distinguishes_fields_with_different_malformed_bytes(spark):
    # The malformed bytes are synthetic.
    dissimilar = [
        b"Unlike lines" + (b" " + bytes([byte])) * 4 for byte in (0x85, 0xA0, 0xFF)
    ]
    similar = [
        b"\x85\nAlike lines \xff \xfe \xfd " + word
        for word in (b"one", b"two", b"three")
    ]
    binary_docs = spark.createDataFrame(
        list(enumerate(dissimilar + similar)), "doc_id long, text binary"
    )
    actual = TREE.recurring_lines(
        binary_docs.selectExpr("doc_id", "string(text) AS text")
    )
    expected = [(n, line) for n in (3, 4, 5) for line in (0, 1)]
    assert sorted(actual.select("doc_id", "line").collect()) == expected


@pytest.mark.parametrize(
    "limit", [0, 100, 10**6], ids=["large leaves", "both", "small leaves"]
)
def test_cell_counts_match_for_small_and_large_leaves(spark, monkeypatch, limit):
    monkeypatch.setattr(leaf_cells, "SMALL_LEAF_FIELDS", limit)
    rng = random.Random(1)
    values = [-(2**31), -1, 0, 1, 2**31 - 1]
    rows = [
        (
            rng.getrandbits(64) - 2**63,
            leaf,
            rng.choices(values, k=1 + leaf % 7),
            n_texts,
            leaf,
        )
        for leaf in range(2, 40)
        for n_texts in rng.choices([1, 1, 1, 5], k=leaf)
    ]
    counts_by_cell = defaultdict(dict)
    for variant, leaf, fields, n_texts, _ in rows:
        for position, value in enumerate(fields):
            counts_by_cell[leaf, position, value][variant] = n_texts
    expected = defaultdict(list)
    for (_, position, _), counts in counts_by_cell.items():
        if (support := sum(counts.values())) > 1:
            for variant in counts:
                expected[variant].append((support, position, min(counts)))

    schema = (
        "variant long, leaf long, fields array<int>, n_documents long, leaf_lines long"
    )
    actual = leaf_cells.with_frequent_cells(spark.createDataFrame(rows, schema))
    assert sorted(actual.select("variant", "cells").collect()) == sorted(
        (variant, sorted(cells, reverse=True)) for variant, cells in expected.items()
    )
