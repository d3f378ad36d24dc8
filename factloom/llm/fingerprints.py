"""Document fingerprints using one-permutation MinHash, as native column expressions with no shuffle.

Each shingle is hashed once. The hash range is split into bins and each bin keeps its minimum hash (Li, Owen
and Zhang, 2012). An empty bin copies the first non-empty bin in its own random probe sequence, known as
optimal densification (Shrivastava, 2017). Only the low bits of each bin are stored (Li and König, 2010).
"""

import operator
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_min,
    array_remove,
    bit_count,
    coalesce,
    concat,
    get,
    greatest,
    lit,
    lower,
    lpad,
    pmod,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from factloom.llm.frames import sanitize_text

# Shingle hashes are odd numbers below this bound, which distinguishes them from the even bin edges.
_HASH_RANGE = 1 << 62
_DIRECT_PROBES = 12


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would recompute it per element."""
    return transform(array(value), lambda bound: body(bound))[0]


def _indices(count: Column | int) -> Column:
    return sequence(lit(0), lit(count) - 1)


def _is_odd(value: Column) -> Column:
    return value.bitwiseAND(1) == 1


@dataclass(frozen=True)
class OnePermutationMinHash:
    """MinHash fingerprints with ``num_bins`` values of ``bits`` bits each, over shingles of ``shingle_words`` words.

    Text is lowercased and split on whitespace. A text with too few words forms a single shingle, so null,
    empty and blank texts share one fingerprint. A fingerprint depends only on the text: identical texts
    and duplicate rows get the same fingerprint regardless of other rows. Runtime is roughly linear
    in the text length.
    """

    num_bins: int = 256
    bits: int = 4
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if (
            self.bits not in (1, 2, 4, 8, 16)
            or self.num_bins.bit_count() != 1
            or self.num_bins * self.bits < 64
        ):
            raise ValueError(
                "bits (up to 16) and num_bins must be powers of two that fill at least 64 bits"
            )

    def fingerprint(self, text: Column | str) -> Column:
        """Compute the fingerprint of a text, packed into an array of 64-bit words."""
        return _let(
            _let(self._bin_minima(self._shingle_hashes(text)), self._densified),
            self._packed,
        )

    def similarity(self, left: Column | str, right: Column | str) -> Column:
        """Estimate the Jaccard similarity (0 to 1) of two texts' shingles from their fingerprints.

        The estimate is corrected for low-bit collisions, which occur with probability ``1 / 2 ** bits``.
        """
        low_bit_mask = (
            int(f"{1:0{self.bits}b}" * (64 // self.bits), 2) if self.bits > 1 else -1
        )

        def count_mismatches(left_word: Column, right_word: Column) -> Column:
            shifted = (
                shiftrightunsigned(left_word.bitwiseXOR(right_word), shift)
                for shift in range(self.bits)
            )
            return bit_count(reduce(Column.bitwiseOR, shifted).bitwiseAND(low_bit_mask))

        match_rate = (
            1
            - aggregate(zip_with(left, right, count_mismatches), lit(0), operator.add)
            / self.num_bins
        )
        collision_prob = 0.5**self.bits
        return greatest((match_rate - collision_prob) / (1 - collision_prob), lit(0.0))

    def _shingle_hashes(self, text: Column | str) -> Column:
        words = array_remove(split(lower(sanitize_text(text)), r"(?U)\s+"), "")

        def hash_shingles(hashes: Column) -> Column:
            def hash_window(start: Column) -> Column:
                full_hash = xxhash64(
                    *(
                        get(hashes, start + offset)
                        for offset in range(self.shingle_words)
                    )
                )
                return shiftrightunsigned(full_hash, 2).bitwiseOR(1)

            return transform(
                _indices(greatest(size(hashes) - self.shingle_words + 1, lit(1))),
                hash_window,
            )

        return _let(transform(words, lambda word: xxhash64(word)), hash_shingles)

    def _bin_minima(self, hashes: Column) -> Column:
        """Return each bin's minimum hash, or null. Sorting hashes with the bin edges puts it right after its edge."""
        edges = sequence(lit(0), lit(_HASH_RANGE), lit(_HASH_RANGE // self.num_bins))
        edge_successors = _let(
            sort_array(concat(hashes, edges)),
            lambda merged: F.filter(
                merged, lambda _, index: ~_is_odd(get(merged, index - 1))
            ),
        )
        return transform(edge_successors, lambda value: when(_is_odd(value), value))

    def _densified(self, minima: Column) -> Column:
        """Fill empty bins from non-empty ones. A bin's probe sequence depends only on its index, not on the text.

        The first probes are direct lookups. The rest of the sequence visits all bins in hash order, so only
        the few non-empty bins of a short text need to be compared. A copied value is rehashed with the
        bin index; otherwise a single low-bit collision would repeat across many bins.
        """
        bin_shift = (_HASH_RANGE // self.num_bins).bit_length() - 1

        def fill_empty_bin(index: Column, non_empty: Column) -> Column:
            probes = (
                pmod(F.hash(index, lit(attempt)), lit(self.num_bins))
                for attempt in range(_DIRECT_PROBES)
            )
            fallbacks = transform(
                non_empty,
                lambda value: struct(
                    xxhash64(index, shiftright(value, bin_shift)), value.alias("value")
                ),
            )
            source_hash = coalesce(
                *(get(minima, probe) for probe in probes), array_min(fallbacks)["value"]
            )
            return xxhash64(source_hash, index)

        return _let(
            F.filter(minima, lambda value: value.isNotNull()),
            lambda non_empty: transform(
                minima,
                lambda min_hash, index: coalesce(
                    shiftright(min_hash, 1), fill_empty_bin(index, non_empty)
                ),
            ),
        )

    def _packed(self, values: Column) -> Column:
        bins_per_word = 64 // self.bits
        mask = 2**self.bits - 1

        def pack_word(word_idx: Column) -> Column:
            def append_bin(acc: Column, offset: Column) -> Column:
                return shiftleft(acc, self.bits).bitwiseOR(
                    get(values, word_idx * bins_per_word + offset).bitwiseAND(mask)
                )

            return aggregate(_indices(bins_per_word), lit(0).cast("long"), append_bin)

        return transform(_indices(self.num_bins // bins_per_word), pack_word)


def to_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as a lowercase hex string."""
    return lower(
        array_join(transform(fingerprint, lambda word: lpad(F.hex(word), 16, "0")), "")
    )
