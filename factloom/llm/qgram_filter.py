"""Approximate passage matching within a maximum edit distance, using a q-gram filter and banded alignment.

If a passage of length n occurs with at most k edits, at least n + 1 - (k + 1) q of its q-grams occur
unchanged (the q-gram lemma). They lie on at most k + 1 adjacent diagonals, where a diagonal is the text
position minus the passage position. Shared q-grams are counted in overlapping bands of diagonals
(Rasmussen, Stoye and Myers, 2006). Only bands that reach this threshold are aligned, with no false negatives.

Passages are sliding windows over an item, one per character offset. Adjacent passages are filtered as a group:
q-grams are counted over their union, and their intersection is aligned first. No passage has more q-gram hits than
the union or fewer edits than the intersection, so individual passages are aligned only in bands that pass both checks.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from factloom.llm.text import (
    expand_counts,
    collapse_separators,
    iter_chunks,
    window_hashes,
)

# Batch size limits that bound the intermediate arrays; larger inputs are split into several batches.
_HITS_AT_ONCE = 1 << 21
_BANDS_AT_ONCE = 1 << 12

_PASSAGES_PER_GROUP = 16
_SENTINEL_CHAR = -1
_ROWS_PER_PRUNING = 8
_ITEM_SPACING = 1_000_003
# Each alignment cell packs two values: edit count * _EDIT_COST + the starting diagonal of its path.
_EDIT_COST = 1 << 12


class Match(NamedTuple):
    """An item passage matched between two character offsets of a text. ``text`` and ``item`` are indices."""

    text: int
    item: int
    start: int
    end: int
    edits: int


def normalised(text: str) -> str:
    """Normalise text for matching: case-fold letters and digits, and collapse separators to a single space."""
    return " ".join(
        "".join(
            character.casefold()[0] if character.isalnum() else " "
            for character in text
        ).split()
    )


@dataclass(frozen=True)
class LeakRule:
    """Leak detection thresholds: a leak is an item passage that matches with an edit rate of at most ``error_rate``.

    Case, punctuation and spacing are ignored. Passages are ``passage_chars`` long (about thirteen words) and
    can start at any character. A shorter item is a single passage. Items under ``shortest_item`` characters,
    including null and empty ones, have no passages because they would match by chance. The edit distance is
    also capped so that at least one q-gram of length ``q`` stays intact in each passage.
    """

    passage_chars: int = 80
    error_rate: float = 0.1
    shortest_item: int = 32
    q: int = 8

    def __post_init__(self) -> None:
        if (
            not 0 < self.q <= self.shortest_item <= self.passage_chars
            or not 0 <= self.error_rate * self.q < 1
        ):
            raise ValueError(
                "need 0 < q <= shortest_item <= passage_chars, and an error_rate below 1 / q"
            )

    def passage_groups(self, item_chars: int) -> list[tuple[int, int, int]]:
        """Group an item's adjacent passages and return (start offset, passage length, passage count) per group."""
        length = min(item_chars, self.passage_chars)
        num_passages = item_chars - length + 1
        group_size = min(_PASSAGES_PER_GROUP, length)
        return [
            (start, length, min(group_size, num_passages - start))
            for start in range(0, num_passages, group_size)
        ]


class PassageIndex:
    """A hash index of item q-grams. Items must be normalised and meet the rule's minimum length.

    Items are concatenated, so each q-gram is indexed once regardless of how many passages overlap it.
    """

    def __init__(self, items: Sequence[str], rule: LeakRule) -> None:
        self._q = q = rule.q
        self._codes = np.frombuffer(
            "".join(items).replace(" ", "\0").encode("utf-32-le"), np.int32
        )
        sizes = np.array([len(item) for item in items])
        groups = [
            (item_id, *group)
            for item_id, item in enumerate(items)
            for group in rule.passage_groups(len(item))
        ]
        self._items, starts, self._lengths, self._group_sizes = np.array(groups).T
        self._starts = (np.cumsum(sizes) - sizes)[self._items] + starts
        self._ends = self._starts + self._group_sizes - 1 + self._lengths
        self._budgets = np.minimum(
            (self._lengths * rule.error_rate + 1e-9).astype(int), self._lengths // q - 1
        )
        self._bounds = self._lengths + 1 - (self._budgets + 1) * q
        self._strip = int(self._budgets.max()) + 1
        self._reach = int((self._ends - self._starts).max()) + 3 * self._strip

        self._item_at, offsets = expand_counts(sizes)
        qgram_starts = np.flatnonzero(offsets + q <= sizes[self._item_at])
        qgrams = window_hashes(self._codes.astype(np.uint64), q)[qgram_starts]
        self._grams = np.sort(qgrams)
        self._places = qgram_starts[np.argsort(qgrams)]
        self._slot_shift = 61 - len(qgrams).bit_length()
        slot_counts = np.bincount(
            (qgrams >> self._slot_shift).view(np.int64),
            minlength=1 << 64 - self._slot_shift,
        )
        self._is_used = slot_counts > 0
        self._slot_starts = np.append(0, np.cumsum(slot_counts)).astype(np.int32)

    def matches(self, texts: list[str]) -> Iterator[Match]:
        """Yield the best match for each passage in each band. Adjacent bands may yield duplicates."""
        # Carry the tail of each chunk into the next to find matches that cross the boundary.
        tail = [np.zeros(0, np.int64)] * 3
        for chunk in iter_chunks(texts):
            folded = chunk.folded(str.isalnum)
            positions = collapse_separators(folded)
            current = (
                folded[positions].view(np.int64),
                chunk.owners[positions],
                chunk.start + positions,
            )
            codes, text_ids, offsets = combined = [
                np.concatenate(parts) for parts in zip(tail, current, strict=True)
            ]
            tail = [values[-self._reach :] for values in combined]
            for bands, shifts in self._promising_passages(codes, text_ids):
                matched, edits, starts, ends = self._align(
                    codes, text_ids, bands, shifts, self._lengths[bands[0]]
                )
                groups, band_text_ids, _ = bands[:, matched]
                text_starts = chunk.text_starts[band_text_ids]
                span = (
                    offsets[starts] - text_starts,
                    offsets[ends - 1] + 1 - text_starts,
                )
                fields = band_text_ids, self._items[groups], *span, edits
                yield from map(Match, *(field.tolist() for field in fields))

    def _promising_passages(
        self, codes: np.ndarray, text_ids: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the band and in-group offset of passages whose group intersection is within the edit limit."""
        for bands in self._promising_bands(codes, text_ids):
            max_shifts = self._group_sizes[bands[0]] - 1
            matched, *_ = self._align(
                codes, text_ids, bands, max_shifts, self._lengths[bands[0]] - max_shifts
            )
            match_indices, shifts = expand_counts(max_shifts[matched] + 1)
            for i in range(0, len(match_indices), _BANDS_AT_ONCE):
                yield bands[:, matched[match_indices[i : i + _BANDS_AT_ONCE]]], shifts[
                    i : i + _BANDS_AT_ONCE
                ]

    def _promising_bands(
        self, codes: np.ndarray, text_ids: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield batches of (group, text index, lowest diagonal) for bands that meet the q-gram threshold."""
        for positions, places in self._shared_grams(codes):
            bands = self._count_in_bands(*self._clustered(positions, places), text_ids)
            yield from (
                bands[:, i : i + _BANDS_AT_ONCE]
                for i in range(0, bands.shape[1], _BANDS_AT_ONCE)
            )

    def _shared_grams(
        self, codes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the text positions and item positions (``places``) of matching q-grams, in overlapping batches."""
        qgrams = window_hashes(codes.view(np.uint64), self._q)
        slots = (qgrams >> self._slot_shift).view(np.int64)
        candidates = np.flatnonzero(self._is_used[slots])
        slot_starts = self._slot_starts[slots[candidates]]
        counts = self._slot_starts[slots[candidates] + 1] - slot_starts
        batch_size = max(
            len(candidates) // (int(counts.sum()) // _HITS_AT_ONCE + 1) + 1, self._reach
        )
        for start in range(0, len(candidates), batch_size):
            indices, entry_offsets = expand_counts(
                counts[start : start + batch_size + self._reach]
            )
            positions = candidates[start + indices]
            entries = slot_starts[start + indices] + entry_offsets
            matched = np.flatnonzero(qgrams[positions] == self._grams[entries])
            yield positions[matched], self._places[entries[matched]]

    def _clustered(
        self, positions: np.ndarray, places: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Filter out the many hits whose bands miss the threshold even when counted over the whole item.

        Items share hashed counters, which avoids a sort. Collisions can only overestimate a count.
        """
        num_buckets = 2 << len(positions).bit_length()
        buckets = (
            (positions - places) // self._strip + self._item_at[places] * _ITEM_SPACING
        ) & num_buckets - 1
        hits = np.bincount(buckets, minlength=num_buckets)
        max_band_hits = hits[buckets] + np.maximum(
            hits[buckets - 1], hits.take(buckets + 1, mode="wrap")
        )
        candidates = np.flatnonzero(max_band_hits >= self._bounds.min())
        return positions[candidates], places[candidates]

    def _count_in_bands(
        self, positions: np.ndarray, places: np.ndarray, text_ids: np.ndarray
    ) -> np.ndarray:
        """Count hits per band and return the bands that meet the q-gram threshold.

        A band is two adjacent strips of k + 1 diagonals, so any k + 1 adjacent diagonals fall within one band.
        Only bands with a hit in their first strip are counted. The preceding strip is aligned as well, because
        an alignment can extend into it through edits alone.
        """
        first_groups = np.searchsorted(self._ends, places + self._q)
        hit_indices, group_offsets = expand_counts(
            np.searchsorted(self._starts, places, "right") - first_groups
        )
        positions = positions[hit_indices]
        groups = first_groups[hit_indices] + group_offsets
        strips = (
            positions - (places[hit_indices] - self._starts[groups]) + self._reach
        ) // self._strip
        shape = (
            len(self._lengths),
            text_ids[-1] + 1,
            (len(text_ids) + self._reach) // self._strip + 2,
        )
        cells, hits = np.unique(
            np.ravel_multi_index((groups, text_ids[positions], strips), shape),
            return_counts=True,
        )
        hits[:-1] += np.where(np.diff(cells) == 1, hits[1:], 0)
        groups, band_text_ids, strips = np.unravel_index(cells, shape)
        bands = np.array(
            [groups, band_text_ids, (strips - 1) * self._strip - self._reach]
        )
        return bands[:, hits >= self._bounds[groups]]

    def _align(
        self,
        codes: np.ndarray,
        text_ids: np.ndarray,
        bands: np.ndarray,
        shifts: np.ndarray,
        lengths: np.ndarray,
    ) -> tuple[np.ndarray, ...]:
        """Run banded alignment and return the index, edit distance and span of each band within its edit limit.

        Aligns ``lengths`` characters, starting at offset ``shifts`` in each band's group. All bands are processed
        together, one character at a time, and are pruned once they exceed the limit. Characters from other texts
        are masked so that they never match.
        """
        groups, band_text_ids, diagonals = bands
        places = self._starts[groups] + shifts
        diagonals = diagonals + shifts
        width = 3 * self._strip
        max_edits = self._budgets[groups]
        text_starts = np.searchsorted(text_ids, band_text_ids)
        text_ends = np.searchsorted(text_ids, band_text_ids, "right")
        diag_offsets = np.arange(width, dtype=np.int32)[:, None]
        costs = np.repeat(diag_offsets, len(groups), axis=1)
        active = np.arange(len(groups))
        for first_row in range(0, lengths.max(), _ROWS_PER_PRUNING):
            positions = (
                diagonals[active]
                + first_row
                + np.arange(_ROWS_PER_PRUNING + width)[:, None]
            )
            in_bounds = (positions >= text_starts[active]) & (
                positions < text_ends[active]
            )
            window = np.where(
                in_bounds, codes.take(positions, mode="clip"), _SENTINEL_CHAR
            ).astype(np.int32)
            for step, row in enumerate(range(first_row, first_row + _ROWS_PER_PRUNING)):
                passage_codes = self._codes.take(places[active] + row, mode="clip")
                new_costs = costs + (
                    window[step : step + width] != passage_codes
                ) * np.int32(_EDIT_COST)
                np.minimum(new_costs[:-1], costs[1:] + _EDIT_COST, out=new_costs[:-1])
                new_costs = (
                    np.minimum.accumulate(new_costs - diag_offsets * _EDIT_COST)
                    + diag_offsets * _EDIT_COST
                )
                costs = np.where(row < lengths[active], new_costs, costs)
            within_limit = costs.min(axis=0) // _EDIT_COST <= max_edits[active]
            costs = costs.compress(within_limit, axis=1)
            active = active[within_limit]
            if not len(active):
                break
        edits, start_offsets = np.divmod(costs.min(axis=0), _EDIT_COST)
        starts = diagonals[active] + start_offsets
        ends = (diagonals + lengths)[active] + costs.argmin(axis=0)
        return (
            active,
            edits,
            np.maximum(starts, text_starts[active]),
            np.minimum(ends, text_ends[active]),
        )
