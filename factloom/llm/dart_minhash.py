"""Weighted MinHash signatures for texts, using DartMinHash (Christiani, 2020).

Each element has a (weight, rank) plane of random points, called darts, with unit density. Darts are generated
by hashing, so they are identical across sets. A dart hits a weighted set if its weight is below the set's weight
for that element. Darts are hashed to signature coordinates, and each coordinate keeps its lowest-rank dart. Two
sets match in a coordinate with probability ``sum(min(weights)) / sum(max(weights))``.

Only low-rank darts can be selected, so few are generated: about ``k log k`` for ``k`` coordinates, plus one pass
over the ``n`` elements. Hashing every element for every coordinate would cost ``n * k``.
"""

import math

import numpy as np

from factloom.llm.text import (
    expand_counts,
    is_visible,
    mix_hash,
    span_hashes,
    iter_chunks,
    count_hashes_per_text,
    window_hashes,
    word_spans,
)

# Poisson(1) CDF: the probability that a unit area contains at most 0, 1, 2, ... darts.
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(count) for count in range(18)])
_ELEMENTS_PER_BATCH = 1 << 14


def count_shingles(
    texts: list[str], shingle_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, hash and count of each text's distinct shingles. A too-short text is one shingle."""
    words = []
    for chunk in iter_chunks(texts):
        codes = chunk.folded(is_visible)
        starts, ends = word_spans(codes)
        words.append((chunk.owners[starts], span_hashes(codes, starts, ends)))
    text_idx, hashes = map(np.concatenate, zip(*words, strict=True))
    # Zero-pad between texts so that a short text still fills one shingle.
    padded = np.zeros(len(hashes) + shingle_words * len(texts), np.uint64)
    padded[np.arange(len(hashes)) + shingle_words * text_idx] = hashes
    padded_sizes = np.bincount(text_idx, minlength=len(texts)) + shingle_words
    text_idx, positions = expand_counts(
        np.maximum(padded_sizes - 2 * shingle_words + 1, 1)
    )
    return count_hashes_per_text(
        text_idx,
        window_hashes(padded, shingle_words)[
            (np.cumsum(padded_sizes) - padded_sizes)[text_idx] + positions
        ],
    )


def compute_signatures(
    set_ids: np.ndarray, elements: np.ndarray, weights: np.ndarray, num_coordinates: int
) -> np.ndarray:
    """Return one row of dart hashes per set. Sets are numbered from 0 and element weights must be positive."""
    total_weights = np.bincount(set_ids, weights)
    signatures = np.zeros(len(total_weights) * num_coordinates, np.uint64)
    min_ranks = np.full(len(signatures), np.inf)
    is_incomplete = total_weights > 0
    num_darts = num_coordinates * (math.log(num_coordinates) + 2)
    while is_incomplete.any():
        pending = np.flatnonzero(is_incomplete[set_ids])
        for batch in np.array_split(
            pending, math.ceil(len(pending) / _ELEMENTS_PER_BATCH)
        ):
            element_idx, darts, ranks = _generate_darts(
                elements[batch],
                weights[batch],
                num_darts / total_weights[set_ids[batch]],
            )
            cell_idx = set_ids[batch[element_idx]] * num_coordinates + (
                darts % num_coordinates
            ).view(np.int64)
            np.minimum.at(min_ranks, cell_idx, ranks)
            is_min_rank = ranks == min_ranks[cell_idx]
            signatures[cell_idx[is_min_rank]] = darts[is_min_rank]
        is_incomplete &= np.isinf(min_ranks).reshape(-1, num_coordinates).any(axis=1)
        num_darts *= 2
    return signatures.reshape(-1, num_coordinates)


def _hash_to_uniform(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> 11).view(np.int64) / 2.0**53


def _generate_darts(
    elements: np.ndarray, weights: np.ndarray, rank_limits: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the element index, hash and rank of every dart below its element's weight and rank limit.

    Region ``r`` of an element covers weights from ``2**r - 1`` to ``2**(r + 1) - 1``, so even a large weight
    needs few regions. Each region is split along the rank axis into unit areas, each with its own darts.
    """
    element_idx, regions = expand_counts(np.ceil(np.log2(weights + 1)))
    widths = np.ldexp(1.0, regions.astype(np.int32))
    region_idx, rank_steps = expand_counts(np.ceil(rank_limits[element_idx] * widths))
    area_hashes = mix_hash(
        mix_hash(elements[element_idx], regions)[region_idx], rank_steps
    )
    area_idx, dart_numbers = expand_counts(
        np.searchsorted(_POISSON_CDF, _hash_to_uniform(area_hashes))
    )
    darts = mix_hash(area_hashes[area_idx], dart_numbers)
    region_idx = region_idx[area_idx]
    element_idx = element_idx[region_idx]
    widths = widths[region_idx]
    ranks = (rank_steps[area_idx] + _hash_to_uniform(darts)) / widths
    dart_weights = widths * (1 + _hash_to_uniform(mix_hash(darts))) - 1
    hit_idx = np.flatnonzero(
        (ranks < rank_limits[element_idx]) & (dart_weights < weights[element_idx])
    )
    return element_idx[hit_idx], darts[hit_idx], ranks[hit_idx]
