"""Vectorised words of many texts at once, for use inside Arrow tasks.

Texts are laid end to end as code points, with a separator between them, and cut
into blocks of bounded size, so memory does not grow with the batch. A text
longer than a block is a block of its own.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

BLOCK_CHARS = 1 << 19
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finaliser)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def blocks(texts: Sequence[str | None], limit: int = BLOCK_CHARS) -> Iterator[tuple[int, list[str]]]:
    """Yield (index of the first text, texts) with about ``limit`` characters each; null becomes empty."""
    first, held, size = 0, [], 0
    for i, text in enumerate(texts):
        text = text if isinstance(text, str) else ""
        if held and size + len(text) > limit:
            yield first, held
            first, held, size = i, [], 0
        held.append(text)
        size += len(text) + 1
    if held:
        yield first, held


def code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of the texts, each followed by one line feed, and the position where each text starts."""
    joined = "\n".join(texts) + "\n"
    chars = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    lengths = np.fromiter((len(t) + 1 for t in texts), dtype=np.int64, count=len(texts))
    return chars, np.concatenate([[0], np.cumsum(lengths)[:-1]])


@dataclass
class Words:
    """Words of a block: where they start and end, their text's index and a 64-bit hash."""

    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    hash: np.ndarray


def words(chars: np.ndarray, text_starts: np.ndarray, inside: np.ndarray) -> Words:
    """Words are the longest runs of positions that ``inside`` marks. No word spans two texts."""
    edge = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]]).astype(np.int8)))
    start, end = edge[::2], edge[1::2]
    if not len(start):
        none = np.empty(0, np.int64)
        return Words(none, none, none, np.empty(0, np.uint64))
    length = end - start
    kept = chars[inside].astype(np.uint64)
    first = np.cumsum(length) - length
    powers = np.cumprod(np.full(int(length.max()), _BASE, np.uint64))
    kept += np.uint64(1)
    kept *= powers[np.arange(len(kept)) - np.repeat(first, length)]
    hashes = mix(np.add.reduceat(kept, first))
    return Words(start, end, np.searchsorted(text_starts, start, side="right") - 1, hashes)


def windows(found: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions (of the first word) and hashes of all runs of ``n`` words within one text."""
    count = len(found.hash) - n + 1
    if count <= 0:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    at = np.flatnonzero(found.text[:count] == found.text[n - 1 :])
    total = np.zeros(len(at), np.uint64)
    for k in range(n):
        total = total * _BASE + found.hash[at + k]
    return at, mix(total)
