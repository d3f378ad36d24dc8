"""A quality classifier: kernel ridge regression on document statistics, with calibrated scores.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel, which makes the regression
linear. The normal equations are sums over rows, so they are aggregated per partition and only a fixed-size
system is solved. Isotonic regression then calibrates the ridge scores into probabilities.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from factloom.llm.text import (
    is_visible,
    matrix_to_lists,
    map_texts,
    lists_to_matrix,
    span_hashes,
    iter_chunks,
    count_hashes_per_text,
    window_hashes,
    word_spans,
)
from factloom.scratch import materialize, release

_CHARACTER_KINDS = (
    "lower_case",
    "upper_case",
    "digits",
    "punctuation",
    "symbols",
    "spaces",
    "line_breaks",
)
STATISTICS = (
    *_CHARACTER_KINDS,
    "num_words",
    "word_length",
    "short_words",
    "distinct_words",
    "commonest_word",
    "doubled_words",
    "repeated_phrases",
)

_SHORT_WORD_CHARS = 3
_PHRASE_WORDS = 3
_ROWS_PER_BATCH = 1024
_NUM_REDUCE_TASKS = 8
_CALIBRATION_BINS = 1024
# Floor the standard deviation to avoid amplifying near-constant features, and clip outliers to the kernel's range.
_MIN_STDDEV = 0.05
_MAX_Z_SCORE = 4.0


def document_statistics(text: Column | str) -> Column:
    """Compute the ``STATISTICS`` array for each text. Word count and length are log-scaled; the rest are ratios.

    Null and empty texts produce all zeros. Very long texts are processed in chunks, without truncation.
    """
    return map_texts(
        text,
        lambda block: matrix_to_lists(_compute_statistics(block).astype(np.float32)),
        "array<float>",
    )


def _classify_character(character: str) -> int:
    if character.isalpha():
        kind = "upper_case" if character.isupper() else "lower_case"
    elif character.isspace():
        kind = "line_breaks" if character == "\n" else "spaces"
    else:
        kind = (
            "digits"
            if character.isdigit()
            else "punctuation" if character in ".,;:?'\"()-" else "symbols"
        )
    return _CHARACTER_KINDS.index(kind)


def _compute_statistics(texts: list[str]) -> np.ndarray:
    kind_counts = np.zeros((len(texts), len(_CHARACTER_KINDS)))
    kind_counts[:, _CHARACTER_KINDS.index("line_breaks")] = -1
    words = []
    for chunk in iter_chunks(texts):
        flat_indices = chunk.owners * len(_CHARACTER_KINDS) + chunk.each(
            _classify_character, np.uint8
        )
        kind_counts += np.bincount(flat_indices, minlength=kind_counts.size).reshape(
            kind_counts.shape
        )
        codes = chunk.folded(is_visible)
        starts, ends = word_spans(codes)
        words.append(
            (chunk.owners[starts], span_hashes(codes, starts, ends), ends - starts)
        )
    text_ids, hashes, lengths = map(np.concatenate, zip(*words, strict=True))
    num_words = np.bincount(text_ids, minlength=len(texts))

    def mean_per_word(ids: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
        return np.bincount(ids, weights, len(texts)) / np.maximum(num_words, 1)

    word_text_ids, _, word_counts = count_hashes_per_text(text_ids, hashes)
    max_repeats = np.zeros(len(texts), np.int64)
    np.maximum.at(max_repeats, word_text_ids, word_counts - 1)
    phrases = window_hashes(hashes, _PHRASE_WORDS)
    same_text = text_ids[: len(phrases)] == text_ids[_PHRASE_WORDS - 1 :]
    phrase_text_ids, _, phrase_counts = count_hashes_per_text(
        text_ids[: len(phrases)][same_text], phrases[same_text]
    )
    return np.column_stack(
        [
            kind_counts / np.maximum(kind_counts.sum(axis=1, keepdims=True), 1),
            np.log1p(num_words),
            np.log1p(mean_per_word(text_ids, lengths)),
            mean_per_word(text_ids, lengths <= _SHORT_WORD_CHARS),
            mean_per_word(word_text_ids),
            max_repeats / np.maximum(num_words, 1),
            mean_per_word(
                text_ids[1:],
                (hashes[1:] == hashes[:-1]) & (text_ids[1:] == text_ids[:-1]),
            ),
            mean_per_word(phrase_text_ids, phrase_counts - 1),
        ]
    )


@dataclass(frozen=True)
class FourierFeatures:
    """A random Fourier feature map whose dot products approximate a Gaussian kernel on standardised statistics."""

    centre: np.ndarray
    spread: np.ndarray
    frequencies: np.ndarray

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        angles = (
            np.clip(
                (statistics - self.centre) / self.spread, -_MAX_Z_SCORE, _MAX_Z_SCORE
            )
            @ self.frequencies
        )
        return np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(
            self.frequencies.shape[1]
        )


@dataclass(frozen=True)
class QualityModel:
    """Ridge weights and a monotonic calibration curve that maps ``ridge_scores`` to ``probabilities``."""

    features: FourierFeatures
    weights: np.ndarray
    ridge_scores: np.ndarray
    probabilities: np.ndarray

    def score(self, statistics: Column | str) -> Column:
        """Predict the probability of label 1 for each row of a ``document_statistics`` column."""

        @arrow_udf("double")
        def predict_proba(rows: pa.Array) -> pa.Array:
            raw_scores = [
                self.features(lists_to_matrix(batch)) @ self.weights
                for batch in _iter_batches(rows)
            ]
            return pa.array(
                np.interp(
                    np.concatenate(raw_scores), self.ridge_scores, self.probabilities
                )
            )

        return predict_proba(statistics)


def fit_quality_model(
    examples: DataFrame,
    statistics: Column | str = "statistics",
    label: Column | str = "label",
    num_frequencies: int = 192,
    bandwidth: float = 4.0,
    l2_penalty: float = 0.05,
    seed: int = 0,
) -> QualityModel:
    """Fit the model on all examples with a ``label`` of 0 or 1 and non-null ``statistics``, without sampling.

    ``bandwidth`` is the kernel width in standard deviations. Duplicate rows count once per occurrence.
    If there is only one class, every score equals its label; with no examples, every score is 0.5. Rows
    with identical statistics get the same score. Other columns are ignored.
    """
    labelled_df = examples.select(statistics, label).toDF("statistics", "label")
    train_df = materialize(
        labelled_df.filter("statistics IS NOT NULL AND int(label) IN (0, 1)"),
        "quality-examples",
    )

    def compute_moments(values: np.ndarray, labels: np.ndarray) -> np.ndarray:
        return np.concatenate(
            [
                [len(labels), labels.sum()],
                values.sum(axis=0),
                np.square(values).sum(axis=0),
            ]
        )

    count, num_positives, *sums = _sum_over_rows(
        train_df, compute_moments, (2 + 2 * len(STATISTICS),)
    )
    base_rate = num_positives / count if count else 0.5
    mean, mean_square = np.reshape(sums, (2, -1)) / max(count, 1)
    stddev = np.sqrt(np.maximum(mean_square - mean**2, _MIN_STDDEV**2))
    frequencies = np.random.default_rng(seed).normal(
        0, 1 / bandwidth, (len(STATISTICS), num_frequencies)
    )
    feature_map = FourierFeatures(mean, stddev, frequencies)
    num_features = 2 * num_frequencies

    def compute_normal_equations(values: np.ndarray, labels: np.ndarray) -> np.ndarray:
        features = feature_map(values)
        return features.T @ np.column_stack([features, labels - base_rate])

    equations = _sum_over_rows(
        train_df, compute_normal_equations, (num_features, num_features + 1)
    )
    inverse = np.linalg.inv(equations[:, :-1] + l2_penalty * np.eye(num_features))
    weights = inverse @ equations[:, -1]

    def compute_score_histogram(values: np.ndarray, labels: np.ndarray) -> np.ndarray:
        # Use leave-one-out scores, which have a closed form for ridge regression.
        features = feature_map(values)
        leverage = np.sum(features @ inverse * features, axis=1)
        scores = (features @ weights - leverage * (labels - base_rate)) / (1 - leverage)
        bins = np.digitize(
            scores + base_rate, np.linspace(-0.5, 1.5, _CALIBRATION_BINS - 1)
        )
        return np.column_stack(
            [
                np.bincount(bins, terms, _CALIBRATION_BINS)
                for terms in (None, scores, labels)
            ]
        )

    histogram = _sum_over_rows(
        train_df, compute_score_histogram, (_CALIBRATION_BINS, 3)
    )
    release(train_df)
    curve = (
        fit_isotonic_curve(histogram) if count else (np.zeros(1), np.full(1, base_rate))
    )
    return QualityModel(feature_map, weights, *curve)


def fit_isotonic_curve(bins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Run the pool adjacent violators algorithm and return the mean score and mean label of each pool.

    ``bins`` holds rows of (count, score sum, label sum) in ascending score order.
    """
    pools = []
    for pool in bins[bins[:, 0] > 0]:
        while pools and pools[-1][2] / pools[-1][0] >= pool[2] / pool[0]:
            pool = pool + pools.pop()
        pools.append(pool)
    counts, score_sums, label_sums = np.transpose(pools)
    return score_sums / counts, label_sums / counts


def _iter_batches(rows: pa.Array | pa.RecordBatch) -> Iterator:
    return (
        rows.slice(start, _ROWS_PER_BATCH)
        for start in range(0, len(rows), _ROWS_PER_BATCH)
    )


def _sum_over_rows(
    df: DataFrame,
    term_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum ``term_fn(statistics, labels)`` by tree aggregation: per partition, per reduce task, then on the driver."""

    def sum_to_batch(terms: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch({"total": [sum(terms, np.zeros(shape)).tobytes()]})

    def compute_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for rows in (rows for batch in batches for rows in _iter_batches(batch)):
            yield term_fn(
                lists_to_matrix(rows["statistics"]).astype(float),
                rows["label"].cast("double").to_numpy(),
            )

    def deserialize_totals(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
        return (
            np.frombuffer(total.as_py()).reshape(shape)
            for batch in batches
            for total in batch["total"]
        )

    totals_df = (
        df.mapInArrow(
            lambda batches: sum_to_batch(compute_terms(batches)), "total binary"
        )
        .repartition(_NUM_REDUCE_TASKS)
        .mapInArrow(
            lambda batches: sum_to_batch(deserialize_totals(batches)), "total binary"
        )
    )
    return sum(deserialize_totals(totals_df.toArrow().to_batches()), np.zeros(shape))
