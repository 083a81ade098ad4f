"""Gradient-boosted trees for a yes/no label, fitted on a bounded sample with NumPy.

Fitted trees are flattened into plain node arrays, so that scoring walks all trees of a batch of
rows at once. Features can be constrained to move the score in one direction only.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def quantile_edges(values: np.ndarray, bins: int) -> np.ndarray:
    """Upper edges of at most ``bins`` bins with about equally many values each."""
    return np.unique(np.quantile(values, np.linspace(0, 1, bins + 1)[1:-1], method="lower"))


def to_bins(x: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    """Bin numbers per feature: bin ``b`` holds the values up to ``edges[b]``."""
    return np.stack([np.searchsorted(e, x[:, j], "left") for j, e in enumerate(edges)], 1)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class FlatTrees:
    """Nodes of all trees in shared arrays; a leaf points to itself."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    start: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of the label 1 for each row of features."""
        node = np.broadcast_to(self.roots, (len(x), len(self.roots)))
        rows = np.arange(len(x))[:, None]
        for _ in range(self.depth):
            node = np.where(x[rows, self.feature[node]] <= self.threshold[node], self.left[node], self.right[node])
        return sigmoid(self.start + self.value[node].sum(1))


def fit_trees(x: np.ndarray, y: np.ndarray, signs: list[int], trees: int = 80, depth: int = 3, rate: float = 0.15,
              bins: int = 64, smooth: float = 5.0) -> FlatTrees:
    """Fit boosted trees of ``depth`` levels to the 0/1 labels ``y``.

    ``signs`` holds per feature +1 (the score may only grow with it), -1 (only fall) or 0. A split
    that breaks its sign is not taken, and the midpoint of its two values bounds everything below.
    """
    edges = [quantile_edges(x[:, j], bins) for j in range(x.shape[1])]
    binned = to_bins(x, edges)
    share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    start = float(np.log(share / (1 - share)))
    total, nodes, roots = np.full(len(y), start), [], []

    def grow(rows: np.ndarray, g: np.ndarray, h: np.ndarray, low: float, high: float, level: int) -> int:
        own = len(nodes)
        value = float(np.clip(-g[rows].sum() / (h[rows].sum() + smooth), low, high))
        nodes.append([0, 0.0, own, own, value * rate])
        best = (1e-6, None)
        for j, e in enumerate(edges if level < depth and len(rows) >= 20 else []):
            if len(e):
                gl = np.cumsum(np.bincount(binned[rows, j], g[rows], len(e) + 1))
                hl = np.cumsum(np.bincount(binned[rows, j], h[rows], len(e) + 1))
                gr, hr = gl[-1] - gl[:-1], hl[-1] - hl[:-1]
                gl, hl = gl[:-1], hl[:-1]
                vl, vr = np.clip(-gl / (hl + smooth), low, high), np.clip(-gr / (hr + smooth), low, high)
                gain = -(gl * vl + (hl + smooth) * vl**2 / 2 + gr * vr + (hr + smooth) * vr**2 / 2)
                gain[(signs[j] * (vr - vl) < 0) | (hl < 1e-2) | (hr < 1e-2)] = -np.inf
                k = int(np.argmax(gain))
                before = -(g[rows].sum() * value + (h[rows].sum() + smooth) * value**2 / 2)
                if gain[k] - before > best[0]:
                    best = (gain[k] - before, (j, k, vl[k], vr[k]))
        if best[1]:
            j, k, vl, vr = best[1]
            down, middle = binned[rows, j] <= k, (vl + vr) / 2
            left = (low, middle) if signs[j] > 0 else (middle, high) if signs[j] < 0 else (low, high)
            right = (middle, high) if signs[j] > 0 else (low, middle) if signs[j] < 0 else (low, high)
            nodes[own][:2] = j, float(edges[j][k])
            nodes[own][2] = grow(rows[down], g, h, *left, level + 1)
            nodes[own][3] = grow(rows[~down], g, h, *right, level + 1)
        return own

    for _ in range(trees):
        p = sigmoid(total)
        roots.append(grow(np.arange(len(y)), p - y, p * (1 - p), -np.inf, np.inf, 0))
        f, t, left, right, v = (np.array(c) for c in zip(*nodes[roots[-1]:]))
        node = np.zeros(len(y), int)
        for _ in range(depth):
            node = np.where(x[np.arange(len(y)), f[node]] <= t[node], left[node], right[node]) - roots[-1]
        total = total + v[node]
    f, t, left, right, v = (np.array(c) for c in zip(*nodes))
    return FlatTrees(f, t, left, right, v, np.array(roots), depth, start)
