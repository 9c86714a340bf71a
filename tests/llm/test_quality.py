from __future__ import annotations

import random
from collections import Counter

from pyspark.sql.functions import assert_true, col, isnull, length

from tallymark.llm import jobs, quality
from tallymark.llm.quality import QualityRule, RuleProfile
from tests.llm.corpus import (
    generate_text,
    split_words,
    table,
    values,
    with_conflicting_columns,
)


def reference_quality_metrics(text: str | None) -> tuple[int, ...]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_report_computes_metrics_for_every_document(spark, corpus, plan_of):
    def expected_row(row: dict) -> tuple:
        n_words, *_, n_repeated = metrics = reference_quality_metrics(row["text"])
        return row["doc_id"], *metrics, n_words < 50 or 2 * n_repeated > n_words

    report = jobs.quality_report(spark, corpus.path)
    actual = report.collect()
    assert Counter(row[:-1] for row in actual) == Counter(
        map(expected_row, corpus.rows)
    )
    assert not any(row.kept and row.base_failed for row in actual)
    assert "Python" not in plan_of(report) and "Exchange" not in plan_of(report)


def test_metrics_match_reference_on_repetitive_texts(spark):
    rng = random.Random(0)
    fragments = ["a", "b", "ab", " ", " ", " ", "\n", "\r", "#", "😀"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 60))) for _ in range(300)]
    assert values(spark, texts, quality.measures) == [
        reference_quality_metrics(text) for text in texts
    ]


def test_filter_decisions_match_quality_labels(spark, sample_dir):
    labels = jobs.read_table(spark, sample_dir, "labels")
    labelled_df = (
        jobs.quality_report(spark, sample_dir)
        .where("NOT base_failed")
        .join(labels, "doc_id")
    )
    assert {(row.quality, row.kept) for row in labelled_df.collect()} == {
        (0, False),
        (1, True),
    }


def test_each_rule_rejects_its_target_defect(spark):
    clean = generate_text(0, 200)
    # Synthetic, deliberately corrupted text, keyed by the rule it should fail.
    texts_by_rule = {
        None: clean,
        "too_short": generate_text(0, 49),
        "repeated_phrases": f"{generate_text(0, 60)} {generate_text(0, 60)}",
        "repeated_lines": "\n".join(
            f"{'z' * 50}\n{generate_text(n, 12)}" for n in range(30)
        ),
        "odd_word_length": " ".join(
            generate_text(n, 4).replace(" ", "") for n in range(60)
        ),
        "symbols": clean.replace(" ", "# "),
        "capitals": clean.upper(),
        "exclamations": clean.replace(" ", "! "),
        "digits": f"{generate_text(0, 20)} {generate_text(0, 80, '0123456789')}",
        "lost_characters": clean.replace("e", "\ufffd"),
        "no_letters": generate_text(0, 80, "-+=~.,"),
    }
    docs = with_conflicting_columns(table(spark, enumerate(texts_by_rule.values())))
    result_df = quality.apply_quality_rules(docs, max_sample_rows=5).orderBy("doc_id")
    assert [row.failed_rule for row in result_df.collect()] == list(texts_by_rule)


def test_rules_are_ordered_by_rejection_rate_per_cost():
    rule_stats = {
        "dear": (0.5, 10.0),
        "idle": (0.0, 0.1),
        "sharp": (0.2, 1.0),
        "useless": (0.0, 5.0),
    }
    profiles = [
        RuleProfile(QualityRule(name, isnull), *stats)
        for name, stats in rule_stats.items()
    ]
    ordered = quality.order_rules_by_efficiency(profiles)
    assert [rule.name for rule in ordered] == ["sharp", "dear", "idle", "useless"]


def test_selectivity_is_measured_on_a_bounded_sample(spark):
    docs = spark.range(5_000).select(col("id").cast("string").alias("text"))
    rule = QualityRule("round", lambda text: text.rlike("[05]$"))
    (profile,) = quality.profile_rules(docs, [rule], max_sample_rows=400)
    assert 0.12 < profile.rejected_share < 0.28
    assert round(profile.rejected_share * 400, 6).is_integer()


def test_rule_evaluation_short_circuits_on_first_failure(spark):
    rules = [
        QualityRule("short", lambda text: length(text) < 3),
        QualityRule("trap", lambda text: assert_true(length(text) >= 3).isNotNull()),
    ]
    failed_rules = values(
        spark, [None, "a", "long"], lambda text: quality.first_failed_rule(text, rules)
    )
    assert failed_rules == ["short", "short", None]
