"""Vectorised word and shingle hashing over batches of texts.

A word is a maximal run of characters other than space and the ASCII controls tab to
carriage return. Texts are hashed as UTF-8 bytes with one NumPy pass for many documents,
in slices of bounded size, so a task's memory depends on its longest document only.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

SPACE_PATTERN = r"[\x20\x09-\x0D]+"
SLICE_BYTES = 1 << 20
PIECE_BYTES = 1 << 16

_BASE = 0x9E3779B97F4A7C15 | 3  # odd and 3 modulo 4, so differences of its powers keep their high bits
_INVERSE = pow(_BASE, -1, 1 << 64)
_STEP = np.uint64(0xD6E8FEB86659FD93)
_BYTES = np.random.default_rng(20210104).integers(1, 1 << 63, 256, dtype=np.uint64)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (a bijection)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


@lru_cache(maxsize=4)
def _powers(n_log2: int, base: int) -> np.ndarray:
    out = np.ones(1 << n_log2, np.uint64)
    for k in range(n_log2):
        out[1 << k : 2 << k] = out[: 1 << k] * np.uint64(pow(base, 1 << k, 1 << 64))
    return out


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """Index of the first text and UTF-8 bytes of runs of texts of about `size` bytes; null counts as empty."""
    first, run, total = 0, [], 0
    for i, text in enumerate(texts):
        run.append((text.as_py() or "").encode())
        total += len(run[-1]) + 1
        if total >= size:
            yield first, run
            first, run, total = i + 1, [], 0
    if run:
        yield first, run


def _hash_piece(data: np.ndarray, space: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and first bytes of the words of a piece that ends with a space."""
    edges = np.flatnonzero(np.diff(space, prepend=True))  # a word starts and ends where the flag flips
    starts, ends = edges[::2], edges[1::2]
    n = max(10, int(len(data)).bit_length())
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTES[data] * _powers(n, _BASE)[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _powers(n, _INVERSE)[starts]), starts


def hash_words(texts: list[bytes], piece: int = PIECE_BYTES) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words of `texts` in order, and the offset of each text's first word (one more at the end).

    The bytes are hashed in pieces that end with a space, so a long text needs little more
    memory than its words; a word's hash doesn't depend on its place.
    """
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    space = _SPACE[data]
    spaces = np.flatnonzero(space)
    cuts = spaces[np.searchsorted(spaces, np.arange(piece, len(data), piece))] + 1
    bounds = np.unique([0, *cuts, len(data)])
    found = [_hash_piece(data[a:b], space[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
    starts = np.concatenate([s + a for (_, s), a in zip(found, bounds)])
    text_ends = np.cumsum([len(t) + 1 for t in texts])
    return np.concatenate([h for h, _ in found]), np.concatenate([[0], np.searchsorted(starts, text_ends)])


def hash_windows(words: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `size` words that lie in one text, and the index of each run's first word."""
    if len(words) < size:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    n = len(words) - size + 1
    total = words[:n].copy()
    for k in range(1, size):
        total *= _STEP
        total += words[k : n + k]
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    first = np.flatnonzero(text[:n] == text[size - 1 :])
    return mix(total[first]), first


def shingle_sets(texts: list[bytes], size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a text of fewer words counts as one shingle, one without words as none."""
    words, offsets = hash_words(texts)
    hashes, first = hash_windows(words, offsets, size)
    cuts = np.searchsorted(first, offsets)
    for i in range(len(texts)):
        n = offsets[i + 1] - offsets[i]
        if 0 < n < size:
            total = np.uint64(n)
            for word in words[offsets[i] : offsets[i + 1]]:
                total = np.multiply(total, _STEP) + word
            yield mix(np.array([total], np.uint64))
        else:
            yield np.unique(hashes[cuts[i] : cuts[i + 1]])
