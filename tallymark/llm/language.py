"""Language identification using string-kernel ridge regression.

The kernel counts the character n-grams, up to a maximum length, that two texts share (a blended
spectrum kernel), normalised to 1 for identical texts. A one-vs-rest regression per language is
solved in the span of a small set of landmark texts (the Nyström method). The kernel is an inner
product of binary presence vectors, so the landmarks reduce to a single weight matrix with one row
per n-gram. Scoring a text is then a sum of rows and requires no shuffle.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    lit,
    map_from_arrays,
    row_number,
)

from tallymark.llm.batches import Worker, map_in_batches, sanitize_utf8
from tallymark.llm.expressions import with_struct_fields
from tallymark.llm.sampling import OVERSAMPLING_FACTOR, uniform_hash
from tallymark.storage import scratch_scope, materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 512
MIN_LANDMARKS_PER_LANGUAGE = 2
NUM_FIT_TASKS = 8

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_FIRST_COMBINING_MARK = 0x300


@dataclass(frozen=True)
class SpectrumKernel:
    """Kernel over n-grams of 1 to ``max_length`` characters, identified by 64-bit hashes."""

    max_length: int = 4


class _NgramExtractor:
    """Extracts n-gram sets from texts, ignoring case and mapping digits and punctuation to spaces."""

    def __init__(self, kernel: SpectrumKernel) -> None:
        self.kernel = kernel
        code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
        self.is_letter = np.strings.isalpha(code_points.view("U1"))
        keep_mask = self.is_letter | (code_points >= _FIRST_COMBINING_MARK)
        self.normal_form = np.where(keep_mask, code_points, ord(" ")).astype(np.uint64)

    def of(self, text: str) -> np.ndarray:
        """Return the sorted, distinct n-gram hashes of a text; empty if it has no letters."""
        code_points = np.frombuffer(
            f" {text.lower()} ".encode("utf-32-le"), np.uint32
        ).astype(np.intp)
        if not self.is_letter[code_points].any():
            return np.zeros(0, np.uint64)
        normalised = self.normal_form[code_points]
        hashes = [np.zeros(len(normalised) + 1, np.uint64)]
        for offset in range(self.kernel.max_length):
            hashes.append((hashes[-1][:-1] + normalised[offset:]) * _HASH_MULTIPLIER)
        return _unique_hashes(np.concatenate(hashes[1:]))


class _Landmarks:
    """The sorted ``ngrams`` of all landmarks, and each landmark's indices into them (``places``)."""

    def __init__(self, spectra: list[np.ndarray]) -> None:
        self.ngrams = _unique_hashes(np.concatenate(spectra))
        self.places = [
            _find_ngram_indices(spectrum, self.ngrams) for spectrum in spectra
        ]
        self.norms = np.sqrt([len(spectrum) for spectrum in spectra])

    def kernels(self, spectrum: np.ndarray) -> np.ndarray:
        """Compute the kernel value between a text and each landmark."""
        presence = np.zeros(len(self.ngrams), bool)
        presence[_find_ngram_indices(spectrum, self.ngrams)] = True
        shared_counts = [
            np.count_nonzero(presence.take(indices)) for indices in self.places
        ]
        return shared_counts / self.norms / _norm(spectrum)

    def gram(self) -> np.ndarray:
        return np.stack([self.kernels(self.ngrams[indices]) for indices in self.places])

    def weights(self, dual_coef: np.ndarray) -> np.ndarray:
        """Convert per-landmark dual coefficients to per-n-gram weights."""
        weights = np.zeros((len(self.ngrams), dual_coef.shape[1]))
        for indices, coefficients in zip(self.places, dual_coef / self.norms[:, None]):
            weights[indices] += coefficients
        return weights


def _unique_hashes(hashes: np.ndarray) -> np.ndarray:
    ordered = np.sort(hashes)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def _find_ngram_indices(spectrum: np.ndarray, ngrams: np.ndarray) -> np.ndarray:
    """Return the indices of a text's n-grams in the sorted ``ngrams``, skipping any not found."""
    indices = np.searchsorted(ngrams, spectrum)
    indices = indices[indices < len(ngrams)]
    return indices[ngrams[indices] == spectrum[: len(indices)]]


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _norm(spectrum: np.ndarray) -> float:
    return max(len(spectrum), 1) ** 0.5


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model with one column of weights per language over the landmarks' n-grams."""

    kernel: SpectrumKernel
    languages: tuple[str, ...]
    ngrams: np.ndarray
    weights: np.ndarray

    def predict(self, text: Column) -> Column:
        """Return a struct of ``lang_pred`` and ``score`` for the full text.

        The score is the highest regression output, clipped to [0, 1]; ties go to the language that
        sorts first. Null texts and texts without letters get ``und`` with score 0, as does every
        text if the model has no languages.
        """
        return map_in_batches(
            sanitize_utf8(text),
            self._scorer,
            "struct<lang_pred: string, score: double>",
        )

    def identify(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add ``lang_pred`` and ``score`` to every document."""
        return with_struct_fields(docs, self.predict(col(text_col)))

    def accept(
        self, docs: DataFrame, min_score: float = 0.3, text_col: str = "text"
    ) -> DataFrame:
        """Filter to documents whose predicted language has a score above ``min_score``.

        A model with no languages cannot score texts, so it keeps every text that contains a letter.
        """
        if not self.languages:
            return docs.where(_has_letter(col(text_col)))
        return docs.where(self.predict(col(text_col))["score"] > min_score)

    def _scorer(self) -> Worker:
        extractor = _NgramExtractor(self.kernel)
        labels = pa.array([*self.languages, UNDETERMINED])

        def compute_scores(spectrum: np.ndarray) -> list[float]:
            sums = self.weights.take(
                _find_ngram_indices(spectrum, self.ngrams), axis=0
            ).sum(axis=0)
            return [*sums / _norm(spectrum), -np.inf if len(spectrum) else np.inf]

        def score_batch(texts: pa.Array) -> pa.Array:
            scores = np.array(
                [compute_scores(extractor.of(text)) for text in texts.to_pylist()]
            )
            top_scores = scores[:, :-1].max(axis=1, initial=0).clip(max=1).round(6)
            predictions = labels.take(scores.argmax(axis=1))
            return pa.StructArray.from_arrays(
                [predictions, pa.array(top_scores)], ["lang_pred", "score"]
            )

        return score_batch


def fit(
    labelled_docs: DataFrame,
    text_col: str = "text",
    label_col: str = "lang",
    kernel: SpectrumKernel = SpectrumKernel(),
    max_texts_per_language: int = 1000,
    landmarks: int = 256,
    ridge: float = 0.01,
) -> LanguageModel:
    """Train on a sample of at most ``max_texts_per_language`` distinct full texts per language.

    Rows with a null label or a text without letters are skipped. Landmarks are split evenly across
    languages. Only their n-gram hashes and the normal equations, whose size is independent of the
    sample size, are collected to the driver.
    """
    examples = labelled_docs.select(
        col(label_col).cast("string").alias("label"),
        sanitize_utf8(col(text_col)).alias("text"),
    ).where(col("label").isNotNull() & _has_letter(col("text")))
    counts_df = examples.groupBy("label").agg(approx_count_distinct("text"))
    distinct_counts = dict(counts_df.limit(MAX_LANGUAGES + 1).collect())
    if len(distinct_counts) > MAX_LANGUAGES:
        raise ValueError(
            f"{label_col} has over {MAX_LANGUAGES} values; is it a language column?"
        )
    languages = tuple(sorted(distinct_counts))
    if not languages:
        return LanguageModel(kernel, (), np.zeros(0, np.uint64), np.zeros((0, 0)))

    with scratch_scope():
        sample = materialize(
            _sample_per_language(examples, distinct_counts, max_texts_per_language)
        ).rows
        landmarks_per_language = max(
            landmarks // len(languages), MIN_LANDMARKS_PER_LANGUAGE
        )
        basis = _collect_landmarks(
            sample.where(col("rank") <= landmarks_per_language), kernel
        )
        moments = _compute_normal_equations(sample, kernel, basis, languages)

    ktk, kty = np.hsplit(moments, [len(moments)])
    dual_coef = np.linalg.lstsq(ktk + ridge * basis.gram(), kty)[0]
    return LanguageModel(kernel, languages, basis.ngrams, basis.weights(dual_coef))


def _sample_per_language(
    examples: DataFrame, distinct_counts: dict[str, int], limit: int
) -> DataFrame:
    """Sample up to ``limit`` texts per language, adding their ``rank`` in hash order."""
    counts = map_from_arrays(
        lit(list(distinct_counts)), lit(list(distinct_counts.values()))
    )
    text_hash = uniform_hash("text")
    sampled = examples.where(
        text_hash * counts[col("label")] < OVERSAMPLING_FACTOR * limit
    ).distinct()
    rank = row_number().over(Window.partitionBy("label").orderBy(text_hash))
    return sampled.withColumn("rank", rank).where(col("rank") <= limit)


def _collect_landmarks(landmark_docs: DataFrame, kernel: SpectrumKernel) -> _Landmarks:
    def make_worker() -> Worker:
        extractor = _NgramExtractor(kernel)
        return lambda texts: pa.array(
            [extractor.of(text).tobytes() for text in texts.to_pylist()]
        )

    rows = landmark_docs.select(
        map_in_batches(col("text"), make_worker, "binary")
    ).collect()
    return _Landmarks([np.frombuffer(hashes, np.uint64) for (hashes,) in sorted(rows)])


def _compute_normal_equations(
    sample: DataFrame,
    kernel: SpectrumKernel,
    landmarks: _Landmarks,
    languages: tuple[str, ...],
) -> np.ndarray:
    """Return [KᵀK | KᵀY] for the text-by-landmark kernel matrix K and one-hot labels Y."""
    shape = (len(landmarks.places), len(landmarks.places) + len(languages))

    def accumulate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        extractor = _NgramExtractor(kernel)
        total = np.zeros(shape)
        for batch in batches:
            texts = batch["text"].to_pylist()
            kernel_matrix = np.stack(
                [landmarks.kernels(extractor.of(text)) for text in texts]
            )
            labels = batch["label"].to_pylist()
            targets = [[label == lang for lang in languages] for label in labels]
            total += kernel_matrix.T @ np.hstack([kernel_matrix, targets])
        yield pa.record_batch({"moments": [total.tobytes()]})

    partial_sums = (
        sample.repartition(NUM_FIT_TASKS)
        .mapInArrow(accumulate, "moments binary")
        .collect()
    )
    return sum(np.frombuffer(row.moments).reshape(shape) for row in partial_sums)
