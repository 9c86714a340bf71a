"""Build the skip-chain graph for a batch of texts with vectorized operations.

A token is a run of letters, digits and underscores. Every token is a node, regardless of case or
script, and provides context for its neighbours' features.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from tallymark.llm.pii.patterns import PATTERN_KINDS, Span

MAX_NEIGHBOUR_GAP = 2
MIN_LINKED_LENGTH = 3
STEM_LENGTH = 5

_LOWER, _UPPER, _DIGIT, _UNDERSCORE = 1, 2, 4, 8
_LENGTH_BUCKETS = (2, 3, 4, 5, 8, 12, 16, 20, 32)
_CASED_SCRIPTS_END = 0x2000
_TOKEN_HASH_BASE = 0x01000193
_FEATURE_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
_TEXT_PADDING = "\n\n\n"


@dataclass(frozen=True)
class TokenGraph:
    """Token nodes in text order. Offsets are batch-wide; each text begins at ``text_starts``.

    ``features`` has one row per template and one column per node. ``words`` and ``stems`` hold ids
    for the distinct words and stems of each text, or -1 where a token is too short to be linked.
    """

    text_starts: np.ndarray
    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    in_pattern: np.ndarray
    features: np.ndarray
    neighbours: tuple[np.ndarray, np.ndarray]
    words: np.ndarray
    stems: np.ndarray

    def edges(self, scores: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return (left, right) node arrays for adjacent, repeated and similar tokens within a text.

        Mentions form a star around the one with the highest score rather than a clique, so any
        two are at most two hops apart and there are no more edges than nodes.
        """
        repeat_edges = _build_star_edges(self.words, scores)
        stems = self.stems.copy()
        stems[repeat_edges[1]] = -1
        return [self.neighbours, repeat_edges, _build_star_edges(stems, scores)]

    def marks(
        self, spans: Sequence[Sequence[Span]], kinds: Sequence[str]
    ) -> np.ndarray:
        """Label each node with the 1-based index in ``kinds`` of its enclosing span, or 0."""
        return _label_tokens(self.text_starts, self.starts, self.ends, spans, kinds)


class GraphBuilder:
    """Builds token graphs. Create one per task to reuse the character lookup tables."""

    def __init__(self) -> None:
        self.folded = np.arange(sys.maxunicode + 1, dtype=np.uint32)
        characters = self.folded.view("U1")
        predicates = [
            np.strings.isupper,
            np.strings.isalpha,
            np.strings.isdecimal,
            lambda c: c == "_",
        ]
        self.classes = np.select(
            [predicate(characters) for predicate in predicates],
            [_UPPER, _LOWER, _DIGIT, _UNDERSCORE],
        ).astype(np.uint8)
        cased = map(chr, range(_CASED_SCRIPTS_END))
        self.folded[:_CASED_SCRIPTS_END] = [
            ord(character.lower()[0]) for character in cased
        ]

    def build(
        self, texts: Sequence[str], pattern_spans: Sequence[Sequence[Span]]
    ) -> TokenGraph:
        """Build the graph for a batch of texts, given each text's pattern spans."""
        codes = np.frombuffer(
            _TEXT_PADDING.join(["", *texts, ""]).encode("utf-32-le"), np.uint32
        )
        text_starts = np.cumsum(
            [len(_TEXT_PADDING), *(len(text) + len(_TEXT_PADDING) for text in texts)]
        )
        classes = self.classes[codes]
        bounds = np.flatnonzero(np.diff(classes > 0)) + 1
        starts, ends = bounds[::2], bounds[1::2]
        tokens_per_text = np.diff(np.searchsorted(starts, text_starts))
        text_ids = np.repeat(np.arange(len(texts)), tokens_per_text)
        class_masks = np.bitwise_or.reduceat(classes, starts)
        nodes = np.arange(len(starts))
        hash_substrings = _SubstringHashes(self.folded[codes])
        word = hash_substrings(starts, ends)
        shape = (
            np.digitize(ends - starts, _LENGTH_BUCKETS) << 8
            | class_masks << 4
            | classes[starts]
        )

        def token_at(offset: int) -> tuple[np.ndarray, np.ndarray]:
            """Return the word hash and shape at ``offset`` from each node, or 0 outside its text."""
            index = np.clip(nodes + offset, 0, len(starts) - 1)
            in_bounds = (index == nodes + offset) & (text_ids[index] == text_ids)
            return word[index] * in_bounds, shape[index] * in_bounds

        (prev3_word, _), (prev2_word, _) = token_at(-3), token_at(-2)
        (prev_word, prev_shape), (_, next_shape) = token_at(-1), token_at(1)
        left_separator = codes[starts - 1] << 16 ^ codes[starts - 2] * (
            classes[starts - 2] == 0
        )
        right_separator = codes[ends] << 16 ^ codes[ends + 1] * (classes[ends + 1] == 0)
        pattern_labels = _label_tokens(
            text_starts, starts, ends, pattern_spans, PATTERN_KINDS
        )
        case_flags = (prev_shape & _UPPER) << 1 | shape & _UPPER
        templates = [
            (pattern_labels,),
            (shape,),
            (word,),
            (prev_word, left_separator),
            (prev2_word, prev_word),
            (prev2_word, case_flags, left_separator),
            (prev3_word, prev2_word, case_flags, left_separator),
            (left_separator, shape),
            (shape, right_separator),
            (prev_shape, left_separator, shape),
            (shape, right_separator, next_shape),
        ]
        features = np.stack(
            [
                _hash_feature(template_id, parts)
                for template_id, parts in enumerate(templates)
            ]
        )

        is_adjacent = starts[1:] - ends[:-1] <= MAX_NEIGHBOUR_GAP
        chain_left = np.flatnonzero(is_adjacent & (codes[starts[1:] - 1] != ord("\n")))
        has_stem = (ends - starts >= STEM_LENGTH) & (class_masks & _DIGIT == 0)
        stem = hash_substrings(starts, np.minimum(starts + STEM_LENGTH, ends))
        return TokenGraph(
            text_starts,
            text_ids,
            starts,
            ends,
            in_pattern=pattern_labels > 0,
            features=features,
            neighbours=(chain_left, chain_left + 1),
            words=_assign_form_ids(text_ids, word, ends - starts >= MIN_LINKED_LENGTH),
            stems=_assign_form_ids(text_ids, stem, has_stem),
        )


class _SubstringHashes:
    """Polynomial hashes (mod 2^32) of arbitrary substrings, computed from a single prefix sum."""

    def __init__(self, codes: np.ndarray) -> None:
        def powers(base: int) -> np.ndarray:
            return np.cumprod(np.full(len(codes), base, np.uint32), dtype=np.uint32)

        self.sums = np.cumsum(codes * powers(_TOKEN_HASH_BASE), dtype=np.uint32)
        self.inverses = powers(pow(_TOKEN_HASH_BASE, -1, 1 << 32))

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self.sums[ends - 1] - self.sums[starts - 1]) * self.inverses[starts]


def _hash_feature(template_id: int, parts: Sequence[np.ndarray]) -> np.ndarray:
    hashes = np.full(len(parts[0]), template_id << 32, np.uint64)
    for part in parts:
        hashes = (hashes + part.astype(np.uint64)) * _FEATURE_HASH_BASE
    return hashes


def _assign_form_ids(
    text_ids: np.ndarray, hashes: np.ndarray, is_linked: np.ndarray
) -> np.ndarray:
    return np.where(
        is_linked, np.unique(text_ids << 32 | hashes, return_inverse=True)[1], -1
    )


def _build_star_edges(
    form_ids: np.ndarray, scores: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Link each node to the highest-scoring node with the same form id. Ties go to the first."""
    nodes = np.flatnonzero(form_ids >= 0)
    groups, scores = form_ids[nodes], scores[nodes]
    max_scores = np.full(len(form_ids), -np.inf, scores.dtype)
    np.maximum.at(max_scores, groups, scores)
    is_max = scores == max_scores[groups]
    hub_by_group = np.full(len(form_ids), len(form_ids))
    np.minimum.at(hub_by_group, groups[is_max], nodes[is_max])
    hubs = hub_by_group[groups]
    return hubs[hubs != nodes], nodes[hubs != nodes]


def _label_tokens(
    text_starts: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    spans: Sequence[Sequence[Span]],
    kinds: Sequence[str],
) -> np.ndarray:
    labels = np.zeros(len(starts), np.intp)
    for offset, text_spans in zip(text_starts, spans):
        for kind, start, end in text_spans:
            if kind in kinds:
                first = np.searchsorted(starts, offset + start)
                labels[first : np.searchsorted(ends, offset + end, "right")] = (
                    kinds.index(kind) + 1
                )
    return labels
