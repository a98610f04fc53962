"""An order of tokenised documents in which those with common telling terms lie close together.

A bounded sample gives the leading directions of its weighted term matrix and a tree of planes
that halve it again and again. Every document gets its path through the tree; below the leaves,
random planes go on splitting, so the order stays fine at any number of documents.
"""

from __future__ import annotations

import numpy as np

SAMPLE_ROWS = 4000
SAMPLE_CHARS = 4000  # of a sampled text's beginning
WIDTH = 16
LEAF_ROWS = 16
FINE_BITS = 20


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


class TopicOrder:
    def __init__(self, docs: list[np.ndarray], size: int):
        r = np.random.default_rng(5)
        sets = [np.unique(d) for d in docs]
        held = np.bincount(np.concatenate(sets), minlength=size) if sets else np.zeros(size, int)
        weight = np.where(held > 1, np.log(len(docs) / np.maximum(held, 1)), 0)[:, None]  # a term of one document relates it to none
        norms = [max(float(np.linalg.norm(weight[s])), 1e-9) for s in sets]
        terms = r.standard_normal((size, WIDTH))
        for _ in range(4):  # subspace iteration
            self.terms = (weight * terms).astype(np.float32)
            rows = np.array([self.terms[s].sum(0) / n for s, n in zip(sets, norms)]).reshape(-1, WIDTH)
            left = np.linalg.qr(rows)[0]
            terms = np.zeros((size, WIDTH))
            for s, n, x in zip(sets, norms, left):
                terms[s] += x / n
            terms = np.linalg.qr(weight * terms)[0]
        self.terms = (weight * terms).astype(np.float32)
        self.depth = max(0, int(np.log2(max(1, len(docs) / LEAF_ROWS))))
        self.planes = np.zeros(((1 << self.depth + 1) - 1, WIDTH), np.float32)
        self.offsets = np.zeros(len(self.planes), np.float32)
        self.centres = np.zeros((1 << self.depth, WIDTH), np.float32)
        self.fine = r.standard_normal((WIDTH, FINE_BITS)).astype(np.float32)
        self.mean = np.zeros(WIDTH, np.float32)
        if docs:
            self.mean = self.vectors(docs).mean(0)
        self._split(0, self.vectors(docs))

    def _split(self, node: int, vectors: np.ndarray) -> None:
        centre = vectors.mean(0) if len(vectors) else np.zeros(WIDTH)
        if node >= len(self.centres) - 1:
            self.centres[node - len(self.centres) + 1] = centre
            return
        values, directions = np.linalg.eigh((vectors - centre).T @ (vectors - centre))
        self.planes[node] = directions[:, -1]
        along = vectors @ self.planes[node]
        self.offsets[node] = np.median(along) if len(along) else 0
        for side in (0, 1):
            self._split(2 * node + 1 + side, vectors[(along > self.offsets[node]) == side])

    def vectors(self, docs: list[np.ndarray]) -> np.ndarray:
        """Directions as seen from the sample's mean, so that a document's length matters little."""
        out = _unit(np.array([self.terms.take(np.unique(d), 0).sum(0) for d in docs], np.float32).reshape(-1, WIDTH))
        return _unit(out - self.mean)

    def places(self, docs: list[np.ndarray]) -> np.ndarray:
        """Each document's place in the order, a number below 2 ** 30."""
        vectors, node = self.vectors(docs), np.zeros(len(docs), np.int64)
        for _ in range(self.depth):
            node = 2 * node + 1 + (np.einsum("ij,ij->i", vectors, self.planes[node]) > self.offsets[node])
        leaf = node - len(self.centres) + 1
        bits = (vectors - self.centres[leaf]) @ self.fine > 0
        return (leaf << FINE_BITS) + bits @ (1 << np.arange(FINE_BITS)[::-1])
