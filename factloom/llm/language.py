"""Two-stage language identification: predict the language family, then the language within it.

Both stages use one-vs-one voting among linear support vector machines (SVMs) over hashed character n-grams.
An SVM trained on just two closely related languages can focus on the features that distinguish them.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull

from factloom.llm.frames import sample_per_label, sanitize_text
from factloom.llm.text import (
    matrix_to_lists,
    logistic,
    map_texts,
    collapse_separators,
    iter_chunks,
    window_hashes,
)
from factloom.scratch import materialize, release

UNDETERMINED = "und"

# ISO 639-1 codes by family. An unlisted language is treated as its own family.
FAMILIES = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "malayo-polynesian": ("id", "jv", "ms", "tl"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "tr", "uz"),
    "uralic": ("et", "fi", "hu"),
}

# These three constants limit the model to 64 MB of weights.
MAX_LANGUAGES = 1024
MAX_CLASSIFIERS = 4096
_FEATURE_BITS = 12

_GRAM_LENGTHS = (1, 2, 3)
_MAX_PASSES = 200
_TOLERANCE = 0.01
# A text on an SVM's margin gets a confidence of 0.98.
_CONFIDENCE_SLOPE = 4.0


def _extract_features(texts: list[str]) -> np.ndarray:
    """Return square roots of relative hashed n-gram frequencies: unit vectors, or zero for texts with no letters."""
    counts = np.zeros(len(texts) << _FEATURE_BITS, np.float32)
    for chunk in iter_chunks(texts):
        codes = chunk.folded(str.isalpha)
        keep = collapse_separators(codes)
        codes = codes[keep]
        text_indices = chunk.owners[keep]
        for length in _GRAM_LENGTHS:
            ngrams = (
                window_hashes(codes + length, length) >> (64 - _FEATURE_BITS)
            ).view(np.int64)
            flat_indices = text_indices[: len(ngrams)] << _FEATURE_BITS | ngrams
            counts += np.bincount(
                flat_indices[text_indices[: len(ngrams)] == text_indices[length - 1 :]],
                minlength=len(counts),
            )
    counts = counts.reshape(len(texts), -1)
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def fit_svm(
    features: Sequence[np.ndarray], labels: np.ndarray, cost: float
) -> np.ndarray:
    """Fit a linear hinge-loss SVM by dual coordinate descent (Hsieh et al., 2008) and return its weights.

    Feature rows must be unit vectors and ``labels`` must be 1 or -1. No intercept is fitted.
    """
    weights = np.zeros_like(features[0])
    duals = np.zeros(len(labels))
    rng = np.random.default_rng(0)
    for _ in range(_MAX_PASSES):
        previous_duals = duals.copy()
        for row in rng.permutation(len(labels)):
            dual = min(
                max(duals[row] + 1 - labels[row] * float(features[row] @ weights), 0.0),
                cost,
            )
            if dual != duals[row]:
                weights += float((dual - duals[row]) * labels[row]) * features[row]
                duals[row] = dual
        if np.abs(duals - previous_duals).max() < _TOLERANCE:
            break
    return weights


def _predict_one_vs_one(
    features: np.ndarray, svm_weights: np.ndarray, num_classes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's predicted class and a confidence based on its minimum margin. Confidence breaks vote ties."""
    votes = np.zeros((len(features), num_classes))
    min_margins = np.full((len(features), num_classes), np.inf)
    for (positive, negative), margins in zip(
        combinations(range(num_classes), 2), svm_weights @ features.T, strict=True
    ):
        for class_index, class_margins in ((positive, margins), (negative, -margins)):
            votes[:, class_index] += class_margins > 0
            min_margins[:, class_index] = np.minimum(
                min_margins[:, class_index], class_margins
            )
    confidence = logistic(_CONFIDENCE_SLOPE * min_margins)
    predictions = np.argmax(votes + confidence, axis=1)
    return predictions, confidence[np.arange(len(features)), predictions]


@dataclass(frozen=True)
class LanguageModel:
    """Hierarchical language classifier with one SVM per family pair and one per language pair within a family."""

    families: list[list[str]]
    between: np.ndarray
    within: list[np.ndarray]

    def predict(self, text: Column | str) -> Column:
        """Return a struct with the predicted ``language`` of the full text and a confidence ``score`` from 0 to 1.

        Returns ``und`` with score 0 if the text is null or has no letters, or if the model had no training data.
        Exact ties are broken alphabetically. Each row is classified independently, using only its text.
        """
        return map_texts(text, self._predict, "struct<language: string, score: double>")

    def _predict(self, texts: list[str]) -> pa.Array:
        features = _extract_features(texts)
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.families:
            predicted_family, confidence = _predict_one_vs_one(
                features, self.between, len(self.families)
            )
            has_letters = features.any(axis=1)
            for family_index in np.unique(predicted_family[has_letters]):
                mask = has_letters & (predicted_family == family_index)
                members = self.families[family_index]
                predictions, confidence_within = _predict_one_vs_one(
                    features[mask], self.within[family_index], len(members)
                )
                languages[mask], scores[mask] = (
                    np.array(members, object)[predictions],
                    confidence[mask] * confidence_within,
                )
        return pa.StructArray.from_arrays(
            [pa.array(languages, pa.string()), pa.array(scores)], ["language", "score"]
        )


def fit_language_model(
    examples: DataFrame,
    text_column: str = "text",
    language_column: str = "lang",
    families: Mapping[str, Sequence[str]] = FAMILIES,
    examples_per_side: int = 1500,
    cost: float = 1.0,
) -> LanguageModel:
    """Train all SVMs in parallel, each in a single task on at most ``examples_per_side`` full texts per class.

    Examples are sampled by text hash, and a family's quota is split evenly across its languages.
    Rows with a null language or no letters are ignored, and duplicate texts count once.
    """
    labelled = examples.select(
        sanitize_text(text_column).alias("text"), col(language_column).alias("language")
    )
    valid_examples = labelled.filter(
        isnotnull("language") & col("text").rlike(r"\p{L}")
    )
    features = map_texts(
        "text", lambda batch: matrix_to_lists(_extract_features(batch)), "array<float>"
    )
    sampled_texts = sample_per_label(
        valid_examples, "language", "text", examples_per_side
    )
    sample = materialize(
        sampled_texts.select("language", "rank", features.alias("features")),
        "language-sample",
    )

    languages = sorted(
        row.language
        for row in sample.filter("rank = 1").select("language").take(MAX_LANGUAGES + 1)
    )
    family_by_language = {
        language: ("family", name)
        for name, members in families.items()
        for language in members
    }
    languages_by_family: dict[object, list[str]] = {}
    for language in languages:
        languages_by_family.setdefault(
            family_by_language.get(language, language), []
        ).append(language)
    members = list(languages_by_family.values())
    class_sets = [members, *([[language] for language in family] for family in members)]
    class_pairs = [list(combinations(classes, 2)) for classes in class_sets]
    if len(languages) > MAX_LANGUAGES or sum(map(len, class_pairs)) > MAX_CLASSIFIERS:
        raise ValueError(
            f"a model holds at most {MAX_LANGUAGES} languages and {MAX_CLASSIFIERS} machines"
        )

    svm_weights = _train_pairwise_svms(
        sample,
        [pair for pairs in class_pairs for pair in pairs],
        examples_per_side,
        cost,
    )
    release(sample)
    between, *within = np.split(
        svm_weights, np.cumsum([len(pairs) for pairs in class_pairs])[:-1]
    )
    return LanguageModel(members, between, within)


def _train_pairwise_svms(
    sample: DataFrame,
    class_pairs: list[tuple[list[str], list[str]]],
    examples_per_side: int,
    cost: float,
) -> np.ndarray:
    """Train an SVM per pair of language sets and return one weight row each. The first set is the positive class."""
    assignment_rows = [
        (svm_index, language, sign, max(examples_per_side // len(class_languages), 1))
        for svm_index, pair in enumerate(class_pairs)
        for class_languages, sign in zip(pair, (1, -1), strict=True)
        for language in class_languages
    ]

    def fit(rows: pa.Table) -> pa.Table:
        order = pc.sort_indices(
            rows, [("language", "ascending"), ("rank", "ascending")]
        ).to_pylist()
        features = [rows["features"][index].values.to_numpy() for index in order]
        weights = fit_svm(features, rows["sign"].to_numpy()[order], cost)
        return pa.table(
            {"machine": rows["machine"][:1], "weights": [weights.tobytes()]}
        )

    assignments = sample.sparkSession.createDataFrame(
        assignment_rows, "machine int, language string, sign int, quota int"
    )
    fitted = (
        sample.join(assignments, "language")
        .filter("rank <= quota")
        .groupBy("machine")
        .applyInArrow(fit, "machine int, weights binary")
    )
    svm_weights = np.zeros((len(class_pairs), 1 << _FEATURE_BITS), np.float32)
    for svm_index, weights in fitted.collect():
        svm_weights[svm_index] = np.frombuffer(weights, np.float32)
    return svm_weights
