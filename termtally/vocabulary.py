"""Vocabularies and prefixes: the default word list and argument checks."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

# The default vocabulary: 100 common English words.  A word's 0-based position
# in this tuple is its slot in a count vector, so the order is part of the result.
DEFAULT_VOCABULARY: tuple[str, ...] = (
    "the", "be", "to", "of", "and", "a", "in", "that", "have", "i",
    "it", "for", "not", "on", "with", "he", "as", "you", "do", "at", "this", "but", "his", "by", "from",
    "they", "we", "say", "her", "she", "or", "an", "will", "my", "one", "all", "would", "there", "their",
    "what", "so", "up", "out", "if", "about", "who", "get", "which", "go", "me", "when", "make", "can",
    "like", "time", "no", "just", "him", "know", "take", "people", "into", "year", "your", "good", "some",
    "could", "them", "see", "other", "than", "then", "now", "look", "only", "come", "its", "over", "think",
    "also", "back", "after", "use", "two", "how", "our", "work", "first", "well", "way", "even", "new",
    "want", "because", "any", "these", "give", "day", "most", "us",
)

_TERM_RE = re.compile(r"[a-z0-9]+")


def validate_vocabulary(words: Iterable[str]) -> tuple[str, ...]:
    """Return the words as a tuple, or raise ValueError if they can never all match.

    Tokens are lowercase runs of ASCII letters and digits, so a vocabulary word
    outside ``[a-z0-9]+`` could never occur; an empty list or a repeated word
    would make vector slots ambiguous.
    """
    vocab = tuple(words)
    if not vocab:
        raise ValueError("vocabulary is empty")
    seen: set[str] = set()
    for word in vocab:
        if not isinstance(word, str) or not _TERM_RE.fullmatch(word):
            raise ValueError(f"vocabulary word {word!r} is not made of [a-z0-9]")
        if word in seen:
            raise ValueError(f"vocabulary word {word!r} appears twice")
        seen.add(word)
    return vocab


def validate_prefix(prefix: str) -> str:
    """Return the prefix, or raise ValueError if no token could start with it.

    The empty prefix is allowed and matches every token.
    """
    if not isinstance(prefix, str):
        raise ValueError("prefix must be a string")
    if prefix and not _TERM_RE.fullmatch(prefix):
        raise ValueError(f"prefix {prefix!r} has characters outside [a-z0-9]")
    return prefix


def validate_words(words: Sequence[str]) -> tuple[str, ...]:
    """Check a short list of query words (e.g. for term search)."""
    return validate_vocabulary(dict.fromkeys(words))
