"""Synthetic test texts generated from random syllables."""

import random
from collections import Counter

from factloom.llm.corpus import CORPUS_SCHEMAS

DOCUMENTS_SCHEMA = CORPUS_SCHEMAS["documents"]
SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeioué"]

CLASHING_NAMES = (
    "id",
    "row",
    "Size",
    "rank",
    "score",
    "label",
    "node",
    "item",
    "salt",
    "shard",
    "slot",
    "copies",
    "weight",
    "n_tokens",
    "statistics",
    "text_digest",
    "language",
    "start",
    "_cell",
    "a.b",
)


def random_words(
    seed: int, num_words: int, syllables: list[str] = SYLLABLES
) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def random_text(
    seed: int, num_words: int = 100, syllables: list[str] = SYLLABLES
) -> str:
    return " ".join(random_words(seed, num_words, syllables))


def shingles(text: str | None) -> Counter:
    """Count the five-word shingles in a text (pure-Python reference implementation)."""
    words = (text or "").lower().split()
    return Counter(
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )


# Long enough to be processed in multiple chunks.
LONG_TEXT = random_text(1, 110_000)

# Covers nulls in every column; empty, blank and long texts; and duplicate rows, IDs and texts.
EDGE_CASE_DOCUMENTS = [
    (1, random_text(2), "en", "a", 1),
    (1, random_text(2), "en", "a", 1),
    (2, random_text(2), "en", "b", 1),
    (3, random_text(3), None, None, None),
    (3, random_text(4), "fr", "b", 1),
    (None, random_text(5), "fr", "a", 1),
    (None, None, None, None, None),
    (4, None, "en", "a", 0),
    (5, "", "en", "", 0),
    (6, " \n\t ", "fr", "b", 4),
    (7, "12 + 34 😀", "en", "b", 9),
    (-8, LONG_TEXT, "en", "c", 1),
]
