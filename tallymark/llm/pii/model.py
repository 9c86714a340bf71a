"""Fit the skip-chain CRF on a bounded sample and apply it to every text without a shuffle."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    concat,
    concat_ws,
    format_string,
    greatest,
    length,
    lit,
    struct,
    substr,
    substring,
    upper,
    when,
)

from tallymark.llm.batches import Worker, map_in_batches, sanitize_utf8
from tallymark.llm.expressions import let
from tallymark.llm.pii.crf import PairwiseCrf, train
from tallymark.llm.pii.graph import GraphBuilder, TokenGraph
from tallymark.llm.pii.patterns import PATTERN_KINDS, Span, find_pattern_spans
from tallymark.llm.sampling import sample_rows

# Rarer features would let the CRF overfit to its examples instead of learning context cues.
MIN_TEXTS_PER_FEATURE = 5

_SPANS_TYPE = "array<struct<kind: string, start: int, end: int, by_pattern: boolean>>"
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct(
        dict(kind=pa.string(), start=pa.int32(), end=pa.int32(), by_pattern=pa.bool_())
    )
)


@dataclass(frozen=True)
class PiiModel:
    """A CRF in which label 0 means "not PII" and the remaining labels correspond to ``kinds``.

    ``features`` is the vocabulary of feature hashes that have their own weights.
    """

    kinds: tuple[str, ...]
    features: np.ndarray
    field: PairwiseCrf

    def find(self, text: Column, min_probability: float = 0.9) -> Column:
        """Return a text's PII spans as structs of ``kind``, ``start``, ``end`` and ``by_pattern``.

        Offsets are in code points and ends are exclusive. All pattern spans are kept, and the CRF
        adds token spans outside them. Spans are sorted by kind (pattern kinds first), then by
        start. A null or empty text has no spans.
        """
        return map_in_batches(
            sanitize_utf8(text), lambda: self._finder(min_probability), _SPANS_TYPE
        )

    def _finder(self, min_probability: float) -> Worker:
        builder = GraphBuilder()
        kind_order = list(dict.fromkeys((*PATTERN_KINDS, *self.kinds)))

        def find_spans(batch: pa.Array) -> pa.Array:
            texts = batch.to_pylist()
            pattern_spans = [find_pattern_spans(text) for text in texts]
            graph = builder.build(texts, pattern_spans)
            marginals = self.field.marginals(
                _columns(graph, self.features), graph.edges
            )
            is_confident = (
                marginals.max(axis=0) >= min_probability
            ) & ~graph.in_pattern
            spans_by_text = [
                [(*span, True) for span in spans] for spans in pattern_spans
            ]
            for text_id, span in _labels_to_spans(
                graph, marginals.argmax(axis=0) * is_confident, self.kinds
            ):
                spans_by_text[text_id].append((*span, False))
            for spans in spans_by_text:
                spans.sort(key=lambda span: (kind_order.index(span[0]), span[1:]))
            return pa.array(spans_by_text, _SPANS_ARROW_TYPE)

        return find_spans


def fit(
    examples: DataFrame, max_examples: int = 1000, max_example_chars: int = 10_000
) -> PiiModel:
    """Train on rows of ``text`` and ``spans``, an array of ``kind``, ``start``, ``end`` structs.

    At most ``max_examples`` rows are sampled. Texts longer than ``max_example_chars`` are skipped,
    so split long annotated texts into passages first. Null ``spans`` are treated as empty. If
    there are no spans at all, the model returns only pattern matches.
    """
    short_df = examples.where(length("text") <= max_example_chars)
    sanitized_df = short_df.select(sanitize_utf8(col("text")).alias("text"), "spans")
    rows = sample_rows(sanitized_df, max_examples).collect()
    texts = [row.text for row in rows]
    spans = [
        [(span.kind, span.start, span.end) for span in row.spans or ()] for row in rows
    ]
    return _fit_in_memory(texts, spans)


def _fit_in_memory(texts: Sequence[str], spans: Sequence[Sequence[Span]]) -> PiiModel:
    kinds = tuple(sorted({kind for text_spans in spans for kind, _, _ in text_spans}))
    graph = GraphBuilder().build(texts, [find_pattern_spans(text) for text in texts])
    unique_features, feature_ids = np.unique(graph.features, return_inverse=True)
    occurrences = np.sort(
        feature_ids.reshape(graph.features.shape) << 32 | graph.owners, axis=None
    )
    doc_frequency = np.bincount(occurrences[np.diff(occurrences, prepend=-1) > 0] >> 32)
    vocabulary = unique_features[doc_frequency >= MIN_TEXTS_PER_FEATURE]
    shape = (len(kinds) + 1, len(graph.features) + len(vocabulary))
    crf = train(
        _columns(graph, vocabulary), graph.edges, graph.marks(spans, kinds), shape
    )
    return PiiModel(kinds, vocabulary, crf)


def _columns(graph: TokenGraph, vocabulary: np.ndarray) -> np.ndarray:
    """Map node features to weight columns. Out-of-vocabulary features share one per template."""
    template_ids = np.arange(len(graph.features))
    # Match on full hashes: with this many tokens, truncated hashes would collide with cue features.
    indices = pc.index_in(graph.features.ravel(), pa.array(vocabulary)).fill_null(
        -len(template_ids)
    )
    vocabulary_columns = len(template_ids) + indices.to_numpy().reshape(
        graph.features.shape
    )
    return np.maximum(vocabulary_columns, template_ids[:, None])


def redact(text: Column, spans: Column) -> Column:
    """Replace each span with a placeholder for its kind, such as ``<EMAIL>``.

    Overlapping spans are merged and use the kind of the first. A null text stays null.
    """

    def redact_span(acc: Column, span: Column) -> Column:
        gap = substring(text, acc["end"] + 1, span["start"] - acc["end"])
        placeholder = when(
            span["start"] >= acc["end"], format_string("<%s>", upper(span["kind"]))
        )
        redacted = concat_ws("", acc["text"], gap, placeholder)
        return struct(
            redacted.alias("text"), greatest(acc["end"], span["end"]).alias("end")
        )

    sorted_spans = array_sort(spans, lambda a, b: a["start"] - b["start"])
    initial = struct(lit("").alias("text"), lit(0).alias("end"))
    return let(
        aggregate(sorted_spans, initial, redact_span),
        lambda acc: concat(acc["text"], substr(text, acc["end"] + 1)),
    )


def _labels_to_spans(
    graph: TokenGraph, labels: np.ndarray, kinds: Sequence[str]
) -> list[tuple[int, Span]]:
    """Merge adjacent nodes with the same label into spans, returned as (text index, span) pairs."""
    left, right = graph.neighbours
    same_label = labels[left] == labels[right]
    is_start, is_end = labels > 0, labels > 0
    is_start[right[same_label]] = is_end[left[same_label]] = False
    text_ids = graph.owners[is_start]
    starts = graph.starts[is_start] - graph.text_starts[text_ids]
    ends = graph.ends[is_end] - graph.text_starts[text_ids]
    spans = zip(
        [kinds[label - 1] for label in labels[is_start]], starts.tolist(), ends.tolist()
    )
    return list(zip(text_ids, spans))
