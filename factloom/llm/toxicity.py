"""A toxicity classifier: a factorization machine (Rendle, 2010) over hashed terms.

Each term has a linear weight and a low-dimensional factor vector. A text's logit is the sum of its term weights
plus the dot product of the factors of each pair of terms. These interactions let an insult and the mention of a
group be toxic together even if each is harmless alone, which a linear model cannot express.

Terms are words and word prefixes; the prefixes approximate stemming. Term counts are capped at three and are not
normalized by text length, so a few toxic words are not diluted in a long text.

Every training term has a row in the parameter table, and sparsity comes only from regularization. If the
vocabulary exceeds the table size (about four million), terms share rows via the hashing trick. None is dropped.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from copy import copy
from dataclasses import dataclass
from itertools import count
from tempfile import TemporaryFile
from typing import BinaryIO, NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, length, struct, xxhash64, zeroifnull

from factloom.llm.frames import sample_per_label, digest_of, sanitize_text
from factloom.llm.near_duplicates import near_duplicate_classes
from factloom.llm.text import (
    expand_counts,
    logistic,
    map_texts,
    span_hashes,
    iter_chunks,
    count_hashes_per_text,
    word_spans,
)
from factloom.operators.skew import join_with_auto_broadcast
from factloom.scratch import materialize, materialize_with_metrics, release

_SHORTEST_PREFIX, _LONGEST_PREFIX = 3, 7
# The largest count that fits in two bits.
_MAX_COUNT = 3
_HASH_BITS, _TABLE_BITS = 56, 22

_ENTRIES_PER_CHUNK = 1 << 20
_BATCH_ROWS = 128
_WEIGHT_RATE, _FACTOR_RATE = 0.15, 0.04
_MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.999
_FACTOR_INIT_STDDEV = 0.02
# Factors are initialized randomly for terms above this document frequency, and to zero for the rest.
_COMMON_SHARE = 0.05
# Factor updates accumulate over a long text, so their combined size is limited to that of this many terms.
_FULL_RATE_TERMS = 256
_RIDGE_PENALTY = 0.3
# Fraction of steps used for penalty warm-up. Enough steps must remain to shrink spurious factors to zero.
_WARM_UP_SHARE = 0.25
# Training has converged once a round improves the loss by less than this relative plus absolute tolerance.
_SETTLED_SHARE, _SETTLED_AMOUNT = 0.01, 1e-5
_BISECTIONS = 32

# An informative term is at least 12 times as frequent in toxic texts, with a likelihood ratio of 3,000 over chance.
_INFORMATIVE_LOG_RATIO = 2.5
_INFORMATIVE_EVIDENCE = 8.0
# Terms are selected in the same iteration if their evidence is strong or close to the best.
_STRONG_EVIDENCE = 12.0
_NEAR_BEST_RATIO = 0.8
# Defer terms below this fraction of the best evidence: words shared by paraphrases of one text also look significant.
_WEAK_TERM_RATIO = 0.1


class _Counts(NamedTuple):
    """A sparse document-term matrix in COO format: ``owners`` are rows, ``terms`` columns and ``times`` counts."""

    owners: np.ndarray
    terms: np.ndarray
    times: np.ndarray
    num_texts: int

    def renumbered(self, term_ids: np.ndarray) -> "_Counts":
        """Replace each entry's term id, dropping entries whose new id is negative."""
        valid_indices = np.flatnonzero(term_ids >= 0)
        return _Counts(
            self.owners[valid_indices],
            term_ids[valid_indices],
            self.times[valid_indices],
            self.num_texts,
        )

    def per_text(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.owners, values, self.num_texts)


def _count_terms(texts: list[str]) -> _Counts:
    """Count the hashed words and prefixes in each text, capping counts at ``_MAX_COUNT``."""
    chunk_counts = []
    for chunk in iter_chunks(texts):
        codes = chunk.folded(str.isalnum)
        starts, ends = word_spans(codes)
        lengths = ends - starts
        word_ids, variant = expand_counts(
            1
            + np.clip(
                lengths - _SHORTEST_PREFIX, 0, _LONGEST_PREFIX - _SHORTEST_PREFIX + 1
            )
        )
        starts = starts[word_ids]
        lengths = np.where(
            variant == 0, lengths[word_ids], _SHORTEST_PREFIX + variant - 1
        )
        chunk_counts.append(
            count_hashes_per_text(
                chunk.owners[starts], span_hashes(codes, starts, starts + lengths)
            )
        )
    text_ids, terms, term_freqs = map(np.concatenate, zip(*chunk_counts, strict=True))
    if len(chunk_counts) > 1:
        indices, _ = expand_counts(np.minimum(term_freqs, _MAX_COUNT))
        text_ids, terms, term_freqs = count_hashes_per_text(
            text_ids[indices], terms[indices] << 64 - _HASH_BITS
        )
    return _Counts(
        text_ids, terms.view(np.int64), np.minimum(term_freqs, _MAX_COUNT), len(texts)
    )


class _Examples:
    """Labelled term counts in a deterministic order, independent of partitioning.

    The data is memory-mapped, so it need not all fit in memory. Each entry packs a term id above a two-bit
    count. ``vocabulary`` maps each term id to its hash, right-shifted by ``shift`` bits.
    """

    def __init__(self, encoded_df: DataFrame, file: BinaryIO) -> None:
        row_metadata = []
        for entries, label, sort_key in encoded_df.toLocalIterator(
            prefetchPartitions=True
        ):
            row_metadata.append((sort_key, label, file.tell() // 8, len(entries) // 8))
            file.write(entries)
        file.flush()
        _, self.labels, self._starts, self._sizes = np.array(sorted(row_metadata)).T
        self.vocabulary = np.zeros(0, np.int64)
        self.shift = 0
        for _, entries in _iter_file_chunks(file):
            self.vocabulary = _distinct(
                np.append(self.vocabulary, entries >> 2 + self.shift)
            )
            if len(self.vocabulary) > 1 << _TABLE_BITS:
                self.shift = _HASH_BITS - _TABLE_BITS
                self.vocabulary = _distinct(self.vocabulary >> self.shift)
        term_index = pd.Index(self.vocabulary)
        for offset, entries in _iter_file_chunks(file):
            indexed_entries = (
                term_index.get_indexer(entries >> 2 + self.shift) << 2
                | entries & _MAX_COUNT
            )
            # A term id is half the size of a hash, so writing in place only overwrites data already read.
            file.seek(4 * offset)
            file.write(indexed_entries.astype(np.int32).tobytes())
        file.flush()
        self._entries = np.asarray(
            np.memmap(file, np.int32, shape=(self._sizes.sum(),))
        )
        self.num_terms = len(self.vocabulary)
        self.rows = np.arange(len(row_metadata))

    def _entries_of(self, row: int) -> np.ndarray:
        return self._entries[self._starts[row] : self._starts[row] + self._sizes[row]]

    def counts(self, rows: np.ndarray) -> _Counts:
        entries = np.concatenate([self._entries_of(row) for row in rows], dtype=np.intp)
        text_ids = np.repeat(np.arange(len(rows)), self._sizes[rows])
        return _Counts(
            text_ids, entries >> 2, (entries & _MAX_COUNT).astype(float), len(rows)
        )

    @contextmanager
    def narrowed(self, term_mask: np.ndarray) -> Iterator["_Examples"]:
        """Yield a copy backed by its own file, with only the terms in ``term_mask``, reindexed in order."""
        term_index = _index_selected_terms(term_mask)
        sizes = []
        with TemporaryFile() as file:
            for counts in map(self.counts, _split_batches(self.rows)):
                filtered = counts.renumbered(term_index[counts.terms])
                file.write(
                    (filtered.terms << 2 | filtered.times.astype(np.intp))
                    .astype(np.int32)
                    .tobytes()
                )
                sizes.append(np.bincount(filtered.owners, minlength=filtered.num_texts))
            file.flush()
            subset = copy(self)
            subset._entries = (
                np.asarray(np.memmap(file, np.int32))
                if file.tell()
                else np.zeros(0, np.int32)
            )
            subset._sizes = np.concatenate(sizes)
            subset._starts = np.cumsum(subset._sizes) - subset._sizes
            subset.vocabulary, subset.num_terms = self.vocabulary[
                term_mask
            ], np.count_nonzero(term_mask)
            yield subset

    def total(self, rows: np.ndarray, transform: np.ufunc = np.positive) -> np.ndarray:
        """Sum ``transform(count)`` for each term over the given rows."""
        totals = np.zeros(self.num_terms)
        for counts in map(self.counts, _split_batches(rows)):
            np.add.at(totals, counts.terms, transform(counts.times))
        return totals


def _iter_file_chunks(file: BinaryIO) -> Iterator[tuple[int, np.ndarray]]:
    """Read a file's int64 entries in bounded chunks, yielding each chunk's starting index and entries."""
    for offset in count(0, _ENTRIES_PER_CHUNK):
        file.seek(8 * offset)
        if not (content := file.read(8 * _ENTRIES_PER_CHUNK)):
            return
        yield offset, np.frombuffer(content, np.int64)


def _distinct(hashes: np.ndarray) -> np.ndarray:
    sorted_hashes = np.sort(hashes)
    return sorted_hashes[np.diff(sorted_hashes, prepend=-1) != 0]


def _split_batches(rows: np.ndarray) -> list[np.ndarray]:
    return np.array_split(rows, math.ceil(len(rows) / _BATCH_ROWS))


@dataclass(frozen=True)
class FactorizationMachine:
    """A bias plus per-term weights and factors. ``vocabulary`` holds term hashes right-shifted by ``shift`` bits."""

    vocabulary: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray
    shift: int = 0

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is toxic. Null and empty texts are scored on the bias alone.

        Every row, including duplicates, is scored independently on its full text, without truncation.
        """

        def predict_proba(texts: list[str]) -> pa.Array:
            counts = _count_terms(texts)
            term_ids = (
                pc.index_in(counts.terms >> self.shift, pa.array(self.vocabulary))
                .fill_null(-1)
                .to_numpy()
            )
            logits, _ = _compute_logits(
                counts.renumbered(term_ids), self.weights, self.factors.T
            )
            return pa.array(logistic(self.bias + logits))

        return map_texts(text, predict_proba, "double")


def _compute_logits(
    counts: _Counts, weights: np.ndarray, factors: np.ndarray
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return per-text logits (without bias) and factor sums. Squaring the sums covers all pairs in linear time."""
    terms, term_freqs = counts.terms, counts.times
    factor_sums = [counts.per_text(term_freqs * factor[terms]) for factor in factors]
    unary_scores = counts.per_text(
        term_freqs
        * (weights[terms] - term_freqs * np.square(factors).sum(axis=0)[terms] / 2)
    )
    return unary_scores + sum(map(np.square, factor_sums)) / 2, factor_sums


def _iter_gradients(
    counts: _Counts,
    errors: np.ndarray,
    factor_sums: list[np.ndarray],
    factors: np.ndarray,
) -> Iterator[np.ndarray]:
    """Yield per-entry gradient contributions, first for the weights and then for each factor dimension."""
    weight_grads = counts.times * errors[counts.owners]
    yield weight_grads
    for factor_sum, factor in zip(factor_sums, factors, strict=True):
        yield weight_grads * (
            factor_sum[counts.owners] - counts.times * factor[counts.terms]
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    examples_per_label: int = 20_000,
    num_factors: int = 8,
    penalty: float = 1.0,
    num_steps: int = 600,
) -> FactorizationMachine:
    """Fit on all terms of up to ``examples_per_label`` documents per label, sampled by a hash of the id.

    Exact and near duplicates are reduced to one example per cluster and label. Spark deduplicates before sampling,
    so duplicates cannot dominate the sample, and then encodes it. Training reads it from a temporary file (eight
    bytes per distinct term per example) and runs in rounds of at least ``num_steps`` until the loss converges.

    Labels that are not 0 or 1, or whose id is null or matches no document, are ignored. Null text counts as empty.
    Unless both labels are present, every text gets the same score, which exceeds 0.5 only if all labels are 1.
    Empty tables also give a constant score. Other columns are ignored.
    """
    labels_df = labels.select(
        col(id_column).alias("id"), col(label_column).cast("int").alias("label")
    )
    valid_labels_df = labels_df.where("id IS NOT NULL AND label IN (0, 1)").distinct()
    texts_df = docs.select(
        col(id_column).alias("id"), sanitize_text(text_column).alias("text")
    )
    labelled_df = materialize(
        join_with_auto_broadcast(texts_df, valid_labels_df, ["id"]).withColumn(
            "digest", digest_of("text")
        ),
        "toxicity-texts",
    )
    deduped_df, population_metrics = materialize_with_metrics(
        _dedup_labelled_examples(labelled_df),
        "toxicity-classes",
        share=zeroifnull(avg("label")),
    )
    sampled_df = join_with_auto_broadcast(
        labelled_df,
        sample_per_label(deduped_df, "label", "id", examples_per_label),
        deduped_df.columns,
    )
    encoded_df, sample_metrics = materialize_with_metrics(
        _encode(sampled_df),
        "toxicity-examples",
        share=zeroifnull(avg("label")),
        size=F.sum(length("entries")),
    )
    vocabulary, shift = np.zeros(0, np.int64), 0
    bias = _logit(sample_metrics["share"])
    parameters = np.zeros((1 + num_factors, 0))
    if sample_metrics["size"] and 0 < sample_metrics["share"] < 1:
        with TemporaryFile() as file:
            examples = _Examples(encoded_df, file)
            vocabulary, shift = examples.vocabulary, examples.shift
            bias, parameters = _train(examples, num_factors, penalty, num_steps)
        # Correct the bias for stratified sampling, which shifts the odds by a known factor.
        bias += _logit(population_metrics["share"]) - _logit(sample_metrics["share"])
    release(labelled_df, deduped_df, encoded_df)
    nonzero_mask = parameters.any(axis=0)
    return FactorizationMachine(
        vocabulary[nonzero_mask],
        bias,
        parameters[0, nonzero_mask],
        parameters[1:, nonzero_mask].T,
        shift,
    )


def _logit(share: float) -> float:
    return math.log((share + 1e-6) / (1 - share + 1e-6))


def _g_statistic(
    toxic_counts: np.ndarray, nontoxic_counts: np.ndarray, share: float
) -> np.ndarray:
    """Return the log-likelihood ratio of the observed counts against an expected toxic fraction of ``share``."""
    totals = toxic_counts + nontoxic_counts
    return toxic_counts * np.log(
        toxic_counts / (totals * share)
    ) + nontoxic_counts * np.log(nontoxic_counts / (totals * (1 - share)))


def _dedup_labelled_examples(labelled_df: DataFrame) -> DataFrame:
    """Return the lowest ``id`` and its ``digest`` for each near-duplicate cluster and ``label``."""
    clusters_df = (
        near_duplicate_classes(labelled_df, "digest")
        .select("digest", "class_id")
        .distinct()
    )
    members_df = (
        labelled_df.groupBy("digest", "label")
        .agg(F.min("id").alias("id"))
        .join(clusters_df, "digest")
    )
    representatives_df = members_df.groupBy("class_id", "label").agg(
        F.min(struct("id", "digest")).alias("first")
    )
    return representatives_df.select("first.*", "label")


def _encode(examples_df: DataFrame) -> DataFrame:
    """Encode each distinct example as packed term counts (``entries``), a ``label`` and a hash sort key (``order``)."""

    def pack_term_counts(texts: list[str]) -> pa.Array:
        counts = _count_terms(texts)
        packed = counts.terms << 2 | counts.times
        per_text = np.split(
            packed, np.searchsorted(counts.owners, np.arange(1, len(texts)))
        )
        return pa.array([entries.tobytes() for entries in per_text], pa.binary())

    columns = (
        map_texts("text", pack_term_counts, "binary"),
        "label",
        xxhash64("text", "label"),
    )
    return examples_df.select(*columns).toDF("entries", "label", "order").distinct()


def _compute_prior_weights(examples: _Examples) -> np.ndarray:
    """Return the scaled log ratio of toxic to non-toxic frequency for informative terms, and 0 for the rest.

    Selection is greedy: the strongest terms are picked first, and toxic texts containing them are removed as covered.
    Rare insults then become significant among the remaining texts, while terms that merely co-occur with a common
    insult do not.
    """
    uncovered_rows, nontoxic_rows = np.flatnonzero(
        examples.labels == 1
    ), np.flatnonzero(examples.labels == 0)
    nontoxic_doc_freqs = examples.total(nontoxic_rows, np.sign) + 1e-9
    toxic_rates = (examples.total(uncovered_rows) + 0.5) / (
        examples.total(uncovered_rows, np.sign).sum() + 1
    )
    log_ratios = np.log(
        toxic_rates
        * (nontoxic_doc_freqs.sum() + 1)
        / (examples.total(nontoxic_rows) + 0.5)
    )
    priors = np.zeros(examples.num_terms)
    while len(uncovered_rows):
        toxic_doc_freqs = examples.total(uncovered_rows, np.sign) + 1e-9
        toxic_term_share = toxic_doc_freqs.sum() / (
            toxic_doc_freqs.sum() + nontoxic_doc_freqs.sum() + 1
        )
        expected_share = max(
            toxic_term_share,
            len(uncovered_rows) / (len(uncovered_rows) + len(nontoxic_rows)),
        )
        above_chance = toxic_doc_freqs > expected_share * (
            toxic_doc_freqs + nontoxic_doc_freqs
        )
        eligible_mask = (
            above_chance
            & (toxic_doc_freqs >= 2)
            & (log_ratios >= _INFORMATIVE_LOG_RATIO)
        )
        evidence = eligible_mask * _g_statistic(
            toxic_doc_freqs, nontoxic_doc_freqs, expected_share
        )
        informative_mask = evidence >= np.clip(
            _NEAR_BEST_RATIO * evidence.max(), _INFORMATIVE_EVIDENCE, _STRONG_EVIDENCE
        )
        informative_mask &= evidence >= _WEAK_TERM_RATIO * evidence.max()
        if not informative_mask.any():
            break
        priors[informative_mask] = log_ratios[informative_mask]
        match_counts = [
            counts.per_text(informative_mask[counts.terms])
            for counts in map(examples.counts, _split_batches(uncovered_rows))
        ]
        uncovered_rows = uncovered_rows[np.concatenate(match_counts) == 0]
    return priors * _fit_weight_scale(examples, priors)


def _fit_weight_scale(examples: _Examples, weights: np.ndarray) -> float:
    """Grid-search for the largest weight scale, up to 1, whose loss is not significantly worse than the best.

    A word and its prefixes are correlated features, so their combined weight can be too high.
    """
    batches = map(examples.counts, _split_batches(examples.rows))
    scores = np.concatenate(
        [counts.per_text(counts.times * weights[counts.terms]) for counts in batches]
    )
    signs = 1 - 2 * examples.labels
    scales = np.geomspace(1, 1 / 256, 17)
    biases = np.linspace(-15, 5, 41)
    losses = np.min(
        [
            [np.logaddexp(0, signs * (bias + scale * scores)).sum() for scale in scales]
            for bias in biases
        ],
        0,
    )
    return scales[losses <= losses.min() + _INFORMATIVE_EVIDENCE].max()


def _train(
    examples: _Examples, num_factors: int, penalty: float, num_steps: int
) -> tuple[float, np.ndarray]:
    """Minimize the regularized logistic loss. Return the bias and one column of weight and factors per term.

    Each term has a lasso penalty scaled to the noise in its gradient, so the many irrelevant terms in a long
    text contribute exactly zero. An informative term's weight is instead regularized towards its prior, so it
    contributes even if it never appears alone in training. Weights are constrained to be non-negative so that
    padding a text cannot offset its toxic terms.

    Training uses an active set: a term at zero is optimal while its gradient is within its penalty, so each round
    computes the full gradient and optimizes only the other terms, with no limit on their number. All-zero factors
    have no gradient, so common terms are initialized randomly, which gives co-occurring terms a gradient too.
    Spurious factors are pruned after each round.
    """
    rng = np.random.default_rng(0)
    num_examples = len(examples.rows)
    priors = _compute_prior_weights(examples)
    penalties = (
        penalty * np.sqrt(examples.total(examples.rows, np.square)) / num_examples
    )
    bias = _logit(examples.labels.mean())
    parameters = np.zeros((1 + num_factors, examples.num_terms))
    weights, factors = parameters[0], parameters[1:]
    weights += priors
    previous_loss = math.inf
    for round_index in count():
        loss, grad_magnitudes = _compute_loss_and_gradient_magnitudes(
            examples, bias, parameters
        )
        loss += penalties @ (weights * (priors == 0) + _lengths(factors))
        loss += _RIDGE_PENALTY / num_examples * np.square(weights - priors).sum() / 2
        if not loss < previous_loss * (1 - _SETTLED_SHARE) - _SETTLED_AMOUNT:
            break
        if round_index:
            previous_loss = loss
        else:
            common_mask = examples.total(examples.rows, np.sign) > max(
                _COMMON_SHARE * num_examples, 1
            )
            factors[:, common_mask] = rng.normal(
                0, _FACTOR_INIT_STDDEV, (num_factors, common_mask.sum())
            )
        active_mask = parameters.any(axis=0) | (grad_magnitudes > penalties)
        start_state = bias, parameters[:, active_mask]
        with examples.narrowed(active_mask) as subset:
            updated_state = _run_proximal_adam(
                subset,
                *start_state,
                priors[active_mask],
                penalties[active_mask],
                num_steps,
                round_index,
            )
            bias, parameters[:, active_mask] = _prune_noise_factors(
                subset, *updated_state, penalties[active_mask]
            )
    if not loss <= previous_loss:
        bias, parameters[:, active_mask] = start_state
    return bias, parameters


def _lengths(columns: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->j", columns, columns))


def _index_selected_terms(term_mask: np.ndarray) -> np.ndarray:
    """Map each term to its index among the selected terms, or -1 if it is not selected."""
    return np.where(term_mask, np.cumsum(term_mask) - 1, -1)


def _compute_loss_and_gradient_magnitudes(
    examples: _Examples, bias: float, parameters: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the mean logistic loss and, for each term at zero, the gradient magnitude along feasible directions."""
    nonzero_mask = parameters.any(axis=0)
    term_index = _index_selected_terms(nonzero_mask)
    weights = parameters[0, nonzero_mask]
    factors = parameters[1:, nonzero_mask]
    factors = factors[factors.any(axis=1)]
    loss = 0.0
    gradient = np.zeros((1 + len(factors), examples.num_terms))
    for batch in _split_batches(examples.rows):
        counts = examples.counts(batch)
        labels = examples.labels[batch]
        logits, factor_sums = _compute_logits(
            counts.renumbered(term_index[counts.terms]), weights, factors
        )
        loss += np.logaddexp(0, (1 - 2 * labels) * (bias + logits)).sum() / len(
            examples.rows
        )
        errors = (logistic(bias + logits) - labels) / len(examples.rows)
        for row, factor_sum in zip(gradient, (1, *factor_sums), strict=True):
            np.add.at(
                row, counts.terms, counts.times * (errors * factor_sum)[counts.owners]
            )
    return loss, np.maximum(-gradient[0], _lengths(gradient[1:]))


def _prune_noise_factors(
    examples: _Examples, bias: float, parameters: np.ndarray, penalties: np.ndarray
) -> tuple[float, np.ndarray]:
    """Zero as many of the smallest-norm factors as minimizes the regularized loss (possibly none) and refit the bias.

    The factor learning rate drops above ``_FULL_RATE_TERMS`` terms, so shrinking thousands of spurious factors to zero
    would take many rounds. A single pass computes exact logits for the top 1, 2, 4, ... factor vectors by norm.
    """
    weights = parameters[0]
    factors = parameters[1:]
    norms = _lengths(parameters[1:])
    if np.count_nonzero(norms) <= _FULL_RATE_TERMS:
        return bias, parameters
    _, tiers = np.frexp(np.argsort(np.argsort(-norms, kind="stable")))
    tier_penalties = np.bincount(tiers, penalties * norms).cumsum()

    def compute_logits_by_tier(counts: _Counts) -> np.ndarray:
        text_ids, terms, term_freqs, num_texts = counts
        tier_counts = _Counts(
            tiers[terms] * num_texts + text_ids,
            terms,
            term_freqs,
            len(tier_penalties) * num_texts,
        )
        contributions = [
            np.square(term_freqs * norms[terms]),
            *(term_freqs * factor[terms] for factor in factors),
        ]
        self_interactions, *factor_sums = (
            tier_counts.per_text(values).reshape(len(tier_penalties), -1).cumsum(axis=0)
            for values in contributions
        )
        return (
            counts.per_text(term_freqs * weights[terms])
            + (sum(map(np.square, factor_sums)) - self_interactions) / 2
        )

    logits = np.hstack(
        [
            compute_logits_by_tier(examples.counts(batch))
            for batch in _split_batches(examples.rows)
        ]
    )
    biases = _fit_biases(logits, examples.labels.mean())
    best_tier = np.argmin(
        tier_penalties
        + np.logaddexp(0, (1 - 2 * examples.labels) * (biases[:, None] + logits)).mean(
            axis=1
        )
    )
    return float(biases[best_tier]), np.vstack(
        [weights, factors * (tiers <= best_tier)]
    )


def _fit_biases(logits: np.ndarray, share: float) -> np.ndarray:
    """Find the optimal bias for each row of logits by bisection, so the mean score equals the toxic ``share``."""
    low = _logit(share) - logits.max(axis=1)
    high = _logit(share) - logits.min(axis=1)
    for _ in range(_BISECTIONS):
        middle = (low + high) / 2
        too_high = logistic(middle[:, None] + logits).mean(axis=1) > share
        low = np.where(too_high, low, middle)
        high = np.where(too_high, middle, high)
    return (low + high) / 2


def _schedule_batches(
    rows: np.ndarray, num_steps: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Return shuffled mini-batches for enough full epochs to reach at least ``num_steps`` steps."""
    num_epochs = math.ceil(num_steps / len(_split_batches(rows)))
    return [
        batch
        for _ in range(num_epochs)
        for batch in _split_batches(rng.permutation(rows))
    ]


def _run_proximal_adam(
    examples: _Examples,
    bias: float,
    start: np.ndarray,
    priors: np.ndarray,
    penalties: np.ndarray,
    num_steps: int,
    round_index: int,
) -> tuple[float, np.ndarray]:
    """Optimize the bias and term parameters using Adam with proximal shrinkage steps.

    The learning rate decays with ``round_index``. The first round warms up the factor penalty so factors can grow.
    """
    labels = examples.labels
    batches = _schedule_batches(
        examples.rows, num_steps, np.random.default_rng(round_index)
    )
    # Pack all parameters into one matrix: a column of weight and factors per term, plus a final column for the bias.
    parameters = np.zeros((len(start), len(priors) + 1))
    parameters[:, :-1], parameters[0, -1] = start, bias
    weights = parameters[0, :-1]
    factors = parameters[1:, :-1]
    gradient, first_moment, second_moment = np.zeros((3, *parameters.shape))
    base_rates = np.array([_WEIGHT_RATE] + [_FACTOR_RATE] * len(factors))[:, None] / (
        1 + round_index
    )
    if round_index:
        base_rates[1:] *= _FULL_RATE_TERMS / max(len(priors), _FULL_RATE_TERMS)
    for step, batch in enumerate(batches):
        counts = examples.counts(batch)
        progress = step / len(batches)
        logits, factor_sums = _compute_logits(counts, weights, factors)
        errors = (logistic(parameters[0, -1] + logits) - labels[batch]) / len(batch)
        for row, entry_grads in zip(
            gradient, _iter_gradients(counts, errors, factor_sums, factors), strict=True
        ):
            row[:] = np.bincount(counts.terms, entry_grads, len(row))
        gradient[0, -1] = errors.sum()

        first_moment += (1 - _MEAN_DECAY) * (gradient - first_moment)
        second_moment += (1 - _SQUARE_DECAY) * (np.square(gradient) - second_moment)
        second_moment[1:] = second_moment[1:].sum(axis=0) / max(len(factors), 1)
        learning_rates = (
            base_rates
            * (1 - progress)
            / (np.sqrt(second_moment / (1 - _SQUARE_DECAY ** (step + 1))) + 1e-5)
        )
        parameters -= learning_rates * first_moment

        weight_rates = learning_rates[0, :-1]
        factor_rates = learning_rates[-1, :-1]
        weights[:] = np.maximum(weights - weight_rates * penalties * (priors == 0), 0)
        weights[:] = priors + (weights - priors) / (
            1 + weight_rates * _RIDGE_PENALTY / len(labels)
        )
        shrinkage = (
            factor_rates
            * penalties
            * (1 if round_index else min(progress / _WARM_UP_SHARE, 1))
        )
        factors *= np.maximum(1 - shrinkage / (_lengths(factors) + 1e-12), 0)
    return float(parameters[0, -1]), parameters[:, :-1]
