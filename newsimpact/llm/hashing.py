"""Hashes of all words and word windows of many texts at once.

Texts are joined into one array of bytes. A running sum of bytes times powers of an odd base gives
the hash of any stretch as a difference, so no loop runs over words or characters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
# Bytes of text that are hashed together; a longer text is a batch of its own.
BATCH_BYTES = 1 << 21

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """At least ``n`` powers of ``base`` modulo 2 ** 64, from 0 on."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        size = max(n, BATCH_BYTES + (1 << 16))
        known = np.full(size, base, np.uint64)
        known[0] = 1
        _powers[base] = known = np.cumprod(known, dtype=np.uint64)
    return known


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of hashes, so that their order and any of their bits look random."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def batches(texts: list[str | None]) -> Iterator[tuple[int, list[bytes]]]:
    """The texts as UTF-8 in groups of bounded size, each with the index of its first."""
    group, size, first = [], 0, 0
    for k, text in enumerate(texts):
        data = text.encode("utf-8", "surrogatepass") if text else b""
        if group and size + len(data) > BATCH_BYTES:
            yield first, group
            group, size, first = [], 0, k
        group.append(data)
        size += len(data) + 1
    if group:
        yield first, group


def sums(data: np.ndarray) -> np.ndarray:
    """Running sums from which ``stretches`` takes hashes."""
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(BASE, len(data))[:len(data)], out=out[1:])
    return out


def words(group: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, ASCII letters in lower case, and each text's number of words."""
    data = LOWER[np.frombuffer(b" ".join([*group, b""]), np.uint8)]
    space = np.concatenate(([True], SPACE[data]))
    starts = np.flatnonzero(space[:-1] & ~space[1:])
    ends = np.flatnonzero(~space[:-1] & space[1:])
    total = sums(data)
    hashes = mix((total[ends] - total[starts]) * powers(INVERSE, len(data))[starts])
    borders = np.cumsum([0] + [len(g) + 1 for g in group])
    return hashes, np.diff(np.searchsorted(starts, borders))


def windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of the ``width`` words from each word on, as far as there are so many."""
    n = max(0, len(hashes) - width + 1)
    whole = np.zeros(n, np.uint64)
    for k in range(width):
        whole += hashes[k:n + k] * np.uint64(pow(INVERSE, k + 1, 1 << 64))
    return mix(whole)


def shingles(group: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of ``width`` words in a row, sorted within each text, and their number.

    A text with fewer words has one shingle of all of them, a text without words has none.
    """
    hashes, counts = words(group)
    n = len(hashes)
    padded = np.concatenate((hashes, np.zeros(width, np.uint64)))
    owner = np.repeat(np.arange(len(group)), counts)
    first = np.cumsum(counts) - counts
    # Words left in the text from each word on, itself included.
    left = (first + counts)[owner] - np.arange(n)
    whole = np.zeros(n, np.uint64)
    for k in range(width):
        whole += np.where(left > k, padded[k:n + k], 0) * np.uint64(pow(INVERSE, k + 1, 1 << 64))
    keep = (left >= width) | ((np.arange(n) == first[owner]) & (counts[owner] < width))
    whole, owner = mix(whole[keep]), owner[keep]
    order = np.lexsort((whole, owner))
    whole, owner = whole[order], owner[order]
    new = np.ones(len(whole), bool)
    new[1:] = (whole[1:] != whole[:-1]) | (owner[1:] != owner[:-1])
    return whole[new], np.bincount(owner[new], minlength=len(group))
