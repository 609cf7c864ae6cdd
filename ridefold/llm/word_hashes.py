"""Hashes of all words of many texts at once, computed on their bytes with numpy."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

BLANKS = b" \t\n\x0b\x0c\r"
PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
_LOWER = np.frombuffer(bytes(range(256)).lower(), dtype=np.uint8)
_FACTOR = 0x9E3779B97F4A7C15


def grouped[Text: (bytes, str)](texts: Iterable[Text], size: int = 1 << 20) -> Iterator[list[Text]]:
    """The texts in groups of about ``size`` bytes or characters; a longer text is a group of its own."""
    group, n = [], 0
    for text in texts:
        if group and n + len(text) > size:
            yield group
            group, n = [], 0
        group.append(text)
        n += len(text)
    if group:
        yield group


def hashed_words(texts: list[bytes], separators: bytes = BLANKS) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit hashes of all words, A-Z lower-cased, and how many each text has."""
    is_word = np.ones(256, dtype=bool)
    is_word[list(separators)] = False
    raw = _LOWER[np.frombuffer(b" ".join(texts) + b" ", dtype=np.uint8)]
    inside = is_word[raw]
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    starts, sizes = edges[::2], edges[1::2] - edges[::2]
    if not len(starts):
        return np.empty(0, np.uint64), np.zeros(len(texts), np.int64)
    powers = np.full(int(sizes.max()), _FACTOR, dtype=np.uint64).cumprod(dtype=np.uint64)
    letters = raw[inside].astype(np.uint64) + np.uint64(1)
    first = np.cumsum(sizes) - sizes
    letters *= powers[np.arange(len(letters)) - np.repeat(first, sizes)]
    hashes = np.add.reduceat(letters, first)
    hashes ^= hashes >> np.uint64(29)  # the low bits alone depend on little
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    hashes ^= hashes >> np.uint64(32)
    ends = np.cumsum([len(t) + 1 for t in texts])
    return hashes, np.diff(np.searchsorted(starts, ends), prepend=0)
