"""Common interface to two tokenizer libraries: ``tokenizers`` for .json files, ``sentencepiece`` for .model.

No BOS or EOS tokens are added, truncation and padding are disabled, and special tokens within a text get
the library's default handling. Each library is required only for its own file type.
"""

import os
import re
from itertools import chain, filterfalse
from typing import NamedTuple

import numpy as np
from pyspark import SparkContext


class WordStarts(NamedTuple):
    """The character offset, first token id and number of preceding tokens for each word in a text.

    A word is a unit that the tokenizer encodes independently: no token crosses a word boundary.
    """

    offsets: np.ndarray
    tokens: np.ndarray
    tokens_before: np.ndarray


def _build_word_starts(
    ids: list[int], spans: list[tuple[int, int]], is_word_start: np.ndarray
) -> tuple[int, WordStarts]:
    offsets = np.array([start for start, _ in spans], np.int64)
    start_idx = np.flatnonzero(is_word_start & (np.diff(offsets, prepend=-1) > 0))
    return len(ids), WordStarts(
        offsets[start_idx], np.array(ids, np.int64)[start_idx], start_idx
    )


class JsonEncoder:
    """Encoder backed by the ``tokenizers`` library.

    The byte-level regex always ends a word where a space or newline follows a non-whitespace character. When
    that regex is used, each worker caches token counts for the pieces between these boundaries, as most recur.
    """

    _GAP = re.compile(r"(?=[ \n])(?<=\S)")
    _MAX_KNOWN_PIECES = 1_000_000
    _LONGEST_KNOWN_PIECE = 32

    def __init__(self, sc: SparkContext, path: str) -> None:
        from tokenizers import Tokenizer, pre_tokenizers

        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        pre_tokenizer = tokenizer.pre_tokenizer
        self.longest_special = max(
            (len(token.content) for token in added_tokens), default=0
        )
        self._ends_words_at_gaps = (
            isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and tokenizer.normalizer is None
            and not any(
                token.rstrip or re.search(r"\s", token.content)
                for token in added_tokens
            )
        )
        self._tokenizer = sc.broadcast(tokenizer)
        self._known_pieces = sc.broadcast({})

    def count(self, texts: list[str]) -> list[int]:
        """Return the token count of each text."""
        if not self._ends_words_at_gaps:
            return self._lengths(texts)
        cache = self._known_pieces.value
        if len(cache) > self._MAX_KNOWN_PIECES:
            # Evict the newer half of the cache, since frequent pieces tend to be inserted early.
            while 2 * len(cache) > self._MAX_KNOWN_PIECES:
                cache.popitem()
        pieces_by_text = [self._GAP.split(text) for text in texts]
        cache_misses = list(
            set(filterfalse(cache.__contains__, chain.from_iterable(pieces_by_text)))
        )
        cache.update(zip(cache_misses, self._lengths(cache_misses), strict=True))
        counts = [sum(map(cache.__getitem__, pieces)) for pieces in pieces_by_text]
        for piece in cache_misses:
            if len(piece) > self._LONGEST_KNOWN_PIECE:
                del cache[piece]
        return counts

    def encode(self, text: str, middle: range) -> tuple[int, WordStarts]:
        """Return the token count and word starts. Offsets are expensive, so starts in ``middle`` may be omitted."""
        first_gap = self._ends_words_at_gaps and self._GAP.search(
            text, middle.start, middle.stop
        )
        if not first_gap:
            return self._encode(text)
        search_start = max(
            min(middle.stop, len(text)) - self._LONGEST_KNOWN_PIECE, first_gap.start()
        )
        tail_start = (
            self._GAP.search(text, search_start, middle.stop) or first_gap
        ).start()
        head_count, head = self._encode(text[: first_gap.start()])
        tail_count, tail = self._encode(text[tail_start:])
        tokens_before_tail = (
            head_count + self.count([text[first_gap.start() : tail_start]])[0]
        )
        shifted_tail = (
            tail.offsets + tail_start,
            tail.tokens,
            tail.tokens_before + tokens_before_tail,
        )
        return tokens_before_tail + tail_count, WordStarts(
            *map(np.append, head, shifted_tail)
        )

    def _encode(self, text: str) -> tuple[int, WordStarts]:
        encoding = self._tokenizer.value.encode(text, add_special_tokens=False)
        return _build_word_starts(
            encoding.ids, encoding.offsets, np.diff(encoding.word_ids, prepend=-1) != 0
        )

    def _lengths(self, texts: list[str]) -> list[int]:
        # Each task has one core, so the library's thread pool would only add contention.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return list(
            map(
                len,
                self._tokenizer.value.encode_batch_fast(
                    texts, add_special_tokens=False
                ),
            )
        )


class PieceEncoder:
    """Encoder backed by a SentencePiece model whose pieces do not span words (the training default)."""

    _SPACE = "▁"

    def __init__(self, sc: SparkContext, path: str) -> None:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        pieces = model.id_to_piece(list(range(len(model))))
        if any(self._SPACE in piece.lstrip(self._SPACE) for piece in pieces):
            raise ValueError(
                f"{path} has pieces that span words, so no boundary in a text is stable"
            )
        self.longest_special = max(map(len, pieces))
        self._opens = np.array([piece.startswith(self._SPACE) for piece in pieces])
        self._is_blank = np.array([piece.endswith(self._SPACE) for piece in pieces])
        self._model = sc.broadcast(model)

    def count(self, texts: list[str]) -> list[int]:
        """Return the token count of each text."""
        return list(map(len, self._model.value.encode(texts, num_threads=1)))

    def encode(self, text: str, middle: range) -> tuple[int, WordStarts]:
        """Return the token count and all word starts, including those in ``middle``."""
        encoding = self._model.value.encode(text, return_type="offset_mapping")
        ids = encoding["ids"]
        return _build_word_starts(
            ids,
            encoding["offsets"],
            self._opens[ids] & ~np.roll(self._is_blank[ids], 1),
        )


Encoder = JsonEncoder | PieceEncoder


def load_encoder(sc: SparkContext, path: str) -> Encoder:
    """Load a vocabulary file and broadcast it, so executors do not need the file."""
    if path.endswith(".json"):
        return JsonEncoder(sc, path)
    if path.endswith(".model"):
        return PieceEncoder(sc, path)
    raise ValueError(f"{path} is neither a .json nor a .model vocabulary")
