"""Quality rules, evaluated as a short-circuit cascade using only built-in expressions.

Each rule's cost and rejection rate are profiled on a sample. The rules then run in descending order
of rejections per second, and evaluation stops at the first rule that rejects a document. The order
affects the runtime and which rule is reported, but never which documents are kept.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    coalesce,
    col,
    count,
    count_if,
    get,
    least,
    lit,
    octet_length,
    regexp_count,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from tallymark.llm.expressions import (
    WORD_PATTERN,
    let,
    null_to_empty,
    shingle_hashes,
    with_struct_fields,
    words,
)
from tallymark.llm.sampling import sample_rows
from tallymark.storage import scratch_scope, materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
REPEAT_WINDOW = 3
SYMBOL_PATTERN = r"[#*$%&|<>]"
TIMER_RESOLUTION_SECONDS = 0.001


def count_characters(text: Column, character_class: str) -> Column:
    """Count the code points in a text that match a regex character class."""
    return regexp_count(text, lit(character_class))


def count_duplicate_lines(text: Column) -> Column:
    """Count the non-blank lines that duplicate an earlier line."""
    return let(
        _non_blank_lines(text), lambda lines: size(lines) - size(array_distinct(lines))
    )


def count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by a repeated three-word shingle, including its first occurrence.

    Shingles are sorted by their 64-bit hash, so the cost is O(n log n) even if all are equal.
    """

    def find_repeated_starts(sorted_shingles: Column) -> Column:
        def is_duplicate(shingle: Column, i: Column) -> Column:
            previous = get(sorted_shingles, i - 1)
            following = get(sorted_shingles, i + 1)
            return (shingle["hash"] == previous["hash"]) | (
                shingle["hash"] == following["hash"]
            )

        return sort_array(F.filter(sorted_shingles, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        new_word_counts = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_WINDOW)),
        )
        return aggregate(new_word_counts, lit(0), lambda total, n: total + n)

    shingles = transform(
        shingle_hashes(tokens, REPEAT_WINDOW),
        lambda shingle_hash, start: struct(
            shingle_hash.alias("hash"), start.alias("start")
        ),
    )
    return let(let(sort_array(shingles), find_repeated_starts), count_covered_words)


def measures(text: Column) -> Column:
    """Return a struct of ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``.

    All fields are 0 for a null or empty text.
    """
    text = null_to_empty(text)
    return let(
        words(text),
        lambda tokens: struct(
            size(tokens).cast("long").alias("n_words"),
            _count_word_characters(tokens).cast("long").alias("word_chars"),
            count_characters(text, SYMBOL_PATTERN).cast("long").alias("n_symbols"),
            count_duplicate_lines(text).cast("long").alias("n_dup_lines"),
            count_repeated_words(tokens).cast("long").alias("n_repeat_words"),
        ),
    )


def is_too_short(n_words: Column) -> Column:
    return n_words < MIN_WORDS


def is_repetitive(n_repeat_words: Column, n_words: Column) -> Column:
    return 100 * n_repeat_words.cast("long") > MAX_REPEAT_PERCENT * n_words.cast("long")


def _non_blank_lines(text: Column) -> Column:
    return F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))


def _count_word_characters(tokens: Column) -> Column:
    return F.length(array_join(tokens, ""))


def _has_too_few_words(text: Column) -> Column:
    return is_too_short(size(words(text)))


def _has_repeated_phrases(text: Column) -> Column:
    return let(words(text), lambda w: is_repetitive(count_repeated_words(w), size(w)))


def _has_repeated_lines(text: Column) -> Column:
    """Check whether duplicate lines account for more than 30 percent of the characters."""
    return let(
        _non_blank_lines(text),
        lambda lines: _count_word_characters(array_distinct(lines))
        < 0.7 * _count_word_characters(lines),
    )


def _has_abnormal_word_length(text: Column) -> Column:
    mean_length = let(
        words(text), lambda w: try_divide(_count_word_characters(w), size(w))
    )
    return let(mean_length, lambda length: ~length.between(2, 12))


def _character_ratio_above(
    character_class: str, share: float
) -> Callable[[Column], Column]:
    return lambda text: count_characters(text, character_class) > share * F.length(text)


@dataclass(frozen=True)
class QualityRule:
    """A named rule. ``rejects`` is a predicate on non-null text; a null result counts as a pass."""

    name: str
    rejects: Callable[[Column], Column]


CONTENT_RULES = (
    QualityRule("too_short", _has_too_few_words),
    QualityRule("repeated_phrases", _has_repeated_phrases),
)
STYLE_RULES = (
    QualityRule("repeated_lines", _has_repeated_lines),
    QualityRule("odd_word_length", _has_abnormal_word_length),
    QualityRule("symbols", _character_ratio_above(SYMBOL_PATTERN, 0.04)),
    QualityRule("capitals", _character_ratio_above(r"\p{Lu}", 0.4)),
    QualityRule("exclamations", _character_ratio_above("[!?]", 0.08)),
    QualityRule("digits", _character_ratio_above("[0-9]", 0.4)),
    QualityRule(
        "lost_characters", _character_ratio_above(r"[\x00-\x08\x0E-\x1F\uFFFD]", 0.02)
    ),
    QualityRule("no_letters", lambda text: ~text.rlike(r"\p{L}")),
)
DEFAULT_RULES = CONTENT_RULES + STYLE_RULES


@dataclass(frozen=True)
class RuleProfile:
    """A rule's rejection rate and runtime on the sample, excluding the baseline scan time."""

    rule: QualityRule
    rejected_share: float
    seconds: float

    @property
    def rejection_per_cost(self) -> float:
        return self.rejected_share / self.seconds


def profile_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    text_col: str = "text",
    max_sample_rows: int = 1000,
) -> list[RuleProfile]:
    """Profile each rule separately on one sample of at most ``max_sample_rows`` full documents."""
    with scratch_scope():
        texts = docs.select(null_to_empty(col(text_col)).alias("text"))
        sample = materialize(sample_rows(texts, max_sample_rows)).rows

        def benchmark(predicate: Column) -> tuple[float, float]:
            rate_df = sample.agg(try_divide(count_if(predicate), count("*")))
            start_time = time.perf_counter()
            return rate_df.collect()[0][0] or 0.0, time.perf_counter() - start_time

        # The first scan also warms caches, so use the faster of two scans as the baseline.
        baseline_seconds = min(
            benchmark(octet_length("text") == 0)[1] for _ in range(2)
        )
        results = [benchmark(rule.rejects(col("text"))) for rule in rules]
    return [
        RuleProfile(
            rule,
            rejection_rate,
            max(seconds - baseline_seconds, TIMER_RESOLUTION_SECONDS),
        )
        for rule, (rejection_rate, seconds) in zip(rules, results)
    ]


def order_rules_by_efficiency(profiles: Sequence[RuleProfile]) -> list[QualityRule]:
    """Sort rules by descending rejection rate per second, breaking ties by lowest cost."""
    ranked = sorted(
        profiles, key=lambda profile: (-profile.rejection_per_cost, profile.seconds)
    )
    return [profile.rule for profile in ranked]


def first_failed_rule(text: Column, rules: Sequence[QualityRule]) -> Column:
    """Return the name of the first rule that rejects a text, or null. Later rules are skipped."""
    failures = [when(rule.rejects(null_to_empty(text)), rule.name) for rule in rules]
    return coalesce(*failures, lit(None).cast("string"))


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    text_col: str = "text",
    max_sample_rows: int = 1000,
) -> DataFrame:
    """Add ``failed_rule``: the name of the rule that rejected the document, or null if it passed.

    Null text is treated as empty, which the default rules reject.
    """
    ordered_rules = order_rules_by_efficiency(
        profile_rules(docs, rules, text_col, max_sample_rows)
    )
    return with_struct_fields(
        docs,
        struct(first_failed_rule(col(text_col), ordered_rules).alias("failed_rule")),
    )
