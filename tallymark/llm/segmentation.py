"""Word segmentation of concatenated names, such as "cheapflights", using a unigram model.

The vocabulary grows with the corpus, so it is never collected to the driver. The substrings of each
distinct name are joined to it, and the Viterbi search receives only the matching words.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    length,
    lit,
    log,
    lower,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    substring,
)

from tallymark.llm.batches import map_in_batches
from tallymark.llm.expressions import null_to_empty
from tallymark.llm.skew import skew_aware_lookup
from tallymark.storage import materialize

MAX_NAME_LETTERS = 63
KNOWN_WORD_PROBABILITY = 1e-4
UNKNOWN_WORD_LOG_PROB = math.log(1e-8)
UNKNOWN_LETTER_LOG_PROB = math.log(0.1)


def extract_letter_runs(text: Column) -> Column:
    """Extract lowercased runs of letters, splitting any run longer than a DNS label into chunks."""
    pattern = rf"\p{{L}}{{1,{MAX_NAME_LETTERS}}}"
    return regexp_extract_all(lower(null_to_empty(text)), lit(pattern), 0)


def build_unigram_model(
    texts: DataFrame, text: Column, known_words: Collection[str] = ()
) -> DataFrame:
    """Return each distinct ``word`` in the texts with its ``log_probability``.

    ``known_words`` are always included, with a probability of at least ``KNOWN_WORD_PROBABILITY``.
    """
    occurrences = texts.select(explode(extract_letter_runs(text)).alias("word"))
    counts = materialize(occurrences.groupBy("word").count()).rows
    total = counts.agg(F.sum("count")).first()[0] or 1
    known_words_df = texts.sparkSession.range(1).select(
        explode(lit(sorted(known_words)).cast("array<string>")),
        lit(KNOWN_WORD_PROBABILITY),
    )
    probabilities = counts.select("word", (col("count") / total).alias("share")).union(
        known_words_df
    )
    return probabilities.groupBy("word").agg(
        log(F.max("share")).alias("log_probability")
    )


def segment(names: DataFrame, model: DataFrame) -> DataFrame:
    """Split each distinct ``name`` from :func:`extract_letter_runs` into its most likely ``words``."""
    distinct_names = names.select("name").dropna().distinct()
    name, start = col("name"), col("start")
    substrings = (
        distinct_names.withColumn("start", explode(sequence(lit(1), length(name))))
        .withColumn("end", explode(sequence(start, length(name))))
        .select("name", substring(name, start, col("end") - start + 1).alias("word"))
    )
    word_lookup = materialize(
        substrings.groupBy("word").count().join(model, "word")
    ).rows
    matches = skew_aware_lookup(substrings, word_lookup, ["word"], "count")
    # Add each name as a sentinel that sorts first, so names with no known words are still segmented.
    sentinels = distinct_names.select(
        "name", name.alias("word"), lit(-math.inf).alias("log_probability")
    )
    lexicons = (
        matches.unionByName(sentinels)
        .groupBy("name")
        .agg(
            sort_array(collect_set(struct("log_probability", "word"))).alias("lexicon")
        )
    )
    segmentation = map_in_batches(
        col("lexicon"), lambda: _segment_batch, "array<string>", slice_size=1 << 16
    )
    return lexicons.select("name", segmentation.alias("words"))


def segment_name(name: str, log_probabilities: Mapping[str, float]) -> list[str]:
    """Segment a name with the Viterbi algorithm, penalizing unknown words by their length."""

    def log_probability(word: str) -> float:
        return log_probabilities.get(
            word, UNKNOWN_WORD_LOG_PROB + UNKNOWN_LETTER_LOG_PROB * len(word)
        )

    best: list[tuple[float, list[str]]] = [(0.0, [])]
    for end in range(1, len(name) + 1):
        scores = [
            best[start][0] + log_probability(name[start:end]) for start in range(end)
        ]
        start = scores.index(max(scores))
        best.append((scores[start], [*best[start][1], name[start:end]]))
    return best[-1][1]


def _segment_batch(lexicons: pa.Array) -> pa.Array:
    segmentations = [
        segment_name(
            sentinel["word"],
            {entry["word"]: entry["log_probability"] for entry in entries},
        )
        for sentinel, *entries in lexicons.to_pylist()
    ]
    return pa.array(segmentations, pa.list_(pa.string()))
