"""Utilities for processing text as NumPy arrays within a Spark task, in chunks of bounded size."""

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from factloom.llm.frames import sanitize_text

# Keep blocks small enough that a text's index fits in one byte and per-block arrays fit in the CPU cache.
BLOCK_ROWS = 256
BLOCK_BYTES = 1 << 18

_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_WHITE_SPACE = re.compile(r"\s")

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def limit_arrow_batches() -> None:
    """Lower the session's Arrow batch size limit, unless it is already configured.

    With Spark's default, each task would hold several copies of 64 MB of text while reading one block at a time.
    """
    conf = SparkSession.active().conf
    if conf.get(_ARROW_BATCH_SETTING, None) is None:
        conf.set(_ARROW_BATCH_SETTING, 16 * BLOCK_BYTES)


def map_texts(
    text: Column | str, func: Callable[[list[str]], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to a text column through an Arrow UDF. It takes a block of texts and returns one result each."""
    limit_arrow_batches()

    @arrow_udf(return_type)
    def map_blocks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(block) for block in iter_blocks(texts)])

    return map_blocks(sanitize_text(text))


def iter_blocks(texts: pa.Array) -> Iterator[list[str]]:
    """Yield blocks of consecutive texts within the row and byte limits. An oversized text gets its own block."""
    byte_offsets = np.concatenate(
        [[0], np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)]
    )
    start = 0
    while start < len(texts):
        max_stop = (
            np.searchsorted(byte_offsets, byte_offsets[start] + BLOCK_BYTES, "right")
            - 1
        )
        stop = int(np.clip(max_stop, start + 1, start + BLOCK_ROWS))
        yield texts[start:stop].to_pylist()
        start = stop


class TextChunk:
    """A contiguous slice of a block of newline-terminated texts.

    ``owners`` maps each character to the index of its text. ``start`` and ``text_starts`` are the offsets
    of the chunk and of each text within the block.
    """

    def __init__(self, characters: str, start: int, text_starts: np.ndarray) -> None:
        self._codes = np.frombuffer(characters.encode("utf-32-le"), np.uint32).astype(
            np.intp
        )
        self._alphabet = np.flatnonzero(np.bincount(self._codes))
        self.start, self.text_starts = start, text_starts
        lengths = np.diff(np.clip(text_starts - start, 0, len(characters)))
        self.owners = np.repeat(np.arange(len(lengths)), lengths)

    def each(self, func: Callable[[str], int], dtype: type) -> np.ndarray:
        """Map ``func`` over the characters, calling it only once per distinct character."""
        lookup_table = np.zeros(self._alphabet[-1] + 1, dtype)
        lookup_table[self._alphabet] = [func(chr(code)) for code in self._alphabet]
        return lookup_table[self._codes]

    def folded(self, predicate: Callable[[str], bool]) -> np.ndarray:
        """Return the case-folded code point of each character, or 0 where ``predicate`` is false."""
        return self.each(
            lambda character: (
                ord(character.casefold()[0]) if predicate(character) else 0
            ),
            np.uint64,
        )


def iter_chunks(texts: list[str]) -> Iterator[TextChunk]:
    """Yield a block as one chunk, or a very long text as several, splitting after whitespace where possible."""
    joined = "\n".join([*texts, ""])
    text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
    start = 0
    while start < len(joined):
        separator = _WHITE_SPACE.search(
            joined, start + BLOCK_BYTES + BLOCK_ROWS, start + 2 * BLOCK_BYTES
        )
        stop = separator.end() if separator else start + 2 * BLOCK_BYTES
        yield TextChunk(joined[start:stop], start, text_starts)
        start = stop


def is_visible(character: str) -> bool:
    return not character.isspace()


def word_spans(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each run of non-zero codes."""
    boundaries = np.flatnonzero(np.diff(codes != 0, prepend=False, append=False))
    return boundaries[0::2], boundaries[1::2]


def collapse_separators(codes: np.ndarray) -> np.ndarray:
    """Return the indices of all non-zero codes and of the first separator (zero) after each word."""
    keep_mask = codes != 0
    keep_mask[1:] |= codes[:-1] != 0
    return np.flatnonzero(keep_mask)


def mix_hash(values: np.ndarray, salt: np.ndarray | int = 0) -> np.ndarray:
    """Hash unsigned 64-bit values. Different salts give uncorrelated hashes."""
    values = values + (np.atleast_1d(salt).astype(np.uint64) + 1) * _GOLDEN_RATIO_64
    values ^= values >> 30
    values *= _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def span_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a polynomial hash of ``codes[start:end]`` for each span, using prefix sums."""
    powers = np.cumprod(np.full(len(codes), _GOLDEN_RATIO_64))
    inverse_powers = np.cumprod(
        np.full(len(codes), pow(int(_GOLDEN_RATIO_64), -1, 2**64), np.uint64)
    )
    prefix_sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * powers, out=prefix_sums[1:])
    return mix_hash((prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts])


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` values. Only the high bits are well mixed."""
    hashes = np.zeros(max(len(values) - width + 1, 0), np.uint64)
    for shift in range(width):
        hashes += values[shift : shift + len(hashes)]
        hashes *= _GOLDEN_RATIO_64
    return hashes


def count_hashes_per_text(
    text_ids: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, high 56 bits and count of each distinct hash per text, sorted by text index."""
    keys, counts = np.unique(
        text_ids.astype(np.uint64) << 56 | hashes >> 8, return_counts=True
    )
    return (keys >> 56).astype(np.intp), keys & np.uint64(2**56 - 1), counts


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all index pairs ``(i, j)`` with ``j < counts[i]``, as two arrays."""
    counts = counts.astype(np.intp, copy=False)
    outer_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        outer_indices,
        np.arange(len(outer_indices)) - (np.cumsum(counts) - counts)[outer_indices],
    )


def group_by_owner(
    text_ids: np.ndarray, values: np.ndarray | pa.Array, num_texts: int
) -> pa.Array:
    """Group values into one list per text. The input must be sorted by text index."""
    return pa.ListArray.from_arrays(
        np.searchsorted(text_ids, np.arange(num_texts + 1)).astype(np.int32), values
    )


def matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def lists_to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length Arrow lists to a matrix with one row per list."""
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


def logistic(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
