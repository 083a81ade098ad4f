"""A generalised additive model with pairwise interactions, fitted by cyclic boosting.

Each round visits every feature in turn and adds a tiny tree over that feature's bins to its lookup
table; afterwards the strongest pairs of features get two-way tables in the same manner. A score is
the sum of one table entry per feature and per pair.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from cuvee.llm.boosting import quantile_edges, sigmoid, to_bins


@dataclass
class AdditiveModel:
    start: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pairs: list[tuple[int, int]]
    pair_edges: list[np.ndarray]
    pair_tables: list[np.ndarray]

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of the label 1 for each row of features."""
        total = np.full(len(x), self.start)
        for bins, table in zip(to_bins(x, self.edges).T, self.tables):
            total += table[bins]
        coarse = to_bins(x, self.pair_edges)
        for (a, b), table in zip(self.pairs, self.pair_tables):
            total += table[coarse[:, a], coarse[:, b]]
        return sigmoid(total)


def _cut(g: np.ndarray, h: np.ndarray, smooth: float) -> tuple[float, int]:
    """The best single cut of binned gradients: its gain, and the last bin of the lower part."""
    gl, hl = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
    if not len(gl):
        return 0.0, 0
    gain = gl**2 / (hl + smooth) + (g.sum() - gl) ** 2 / (h.sum() - hl + smooth) - g.sum() ** 2 / (h.sum() + smooth)
    k = int(np.argmax(gain))
    return float(gain[k]), k


def _small_tree(g: np.ndarray, h: np.ndarray, smooth: float) -> np.ndarray:
    """Step values per bin of a tree with up to three leaves."""
    parts = [(0, len(g))]
    for _ in range(2):
        cuts = [(*_cut(g[a:b], h[a:b], smooth), a, b) for a, b in parts]
        gain, k, a, b = max(cuts)
        if gain > 0:
            parts.remove((a, b))
            parts += [(a, a + k + 1), (a + k + 1, b)]
    step = np.zeros(len(g))
    for a, b in parts:
        step[a:b] = -g[a:b].sum() / (h[a:b].sum() + smooth)
    return step


def _quadrants(g: np.ndarray, h: np.ndarray, smooth: float) -> tuple[float, np.ndarray]:
    """The best four-leaf tree over a two-way grid, one cut on each axis: its gain and values."""
    cg, ch = g.cumsum(0).cumsum(1), h.cumsum(0).cumsum(1)
    best = (0.0, np.zeros_like(g))
    for i in range(g.shape[0] - 1):
        for j in range(g.shape[1] - 1):
            gs = np.array([[cg[i, j], cg[i, -1] - cg[i, j]], [cg[-1, j] - cg[i, j], cg[-1, -1] - cg[i, -1] - cg[-1, j] + cg[i, j]]])
            hs = np.array([[ch[i, j], ch[i, -1] - ch[i, j]], [ch[-1, j] - ch[i, j], ch[-1, -1] - ch[i, -1] - ch[-1, j] + ch[i, j]]])
            gain = float((gs**2 / (hs + smooth)).sum())
            if gain > best[0]:
                step = -gs / (hs + smooth)
                rows, cols = np.arange(g.shape[0]) > i, np.arange(g.shape[1]) > j
                best = (gain, step[rows.astype(int)][:, cols.astype(int)])
    return best


def fit_additive(x: np.ndarray, y: np.ndarray, rounds: int = 150, rate: float = 0.1, bins: int = 64,
                 pairs: int = 6, pair_bins: int = 8, pair_rounds: int = 30, smooth: float = 5.0) -> AdditiveModel:
    """Fit the tables to 0/1 labels ``y``."""
    width = x.shape[1]
    edges = [quantile_edges(x[:, j], bins) for j in range(width)]
    binned = to_bins(x, edges)
    share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    start = float(np.log(share / (1 - share)))
    total, tables = np.full(len(y), start), [np.zeros(len(e) + 1) for e in edges]
    for _ in range(rounds):
        for j, table in enumerate(tables):
            p = sigmoid(total)
            step = rate * _small_tree(np.bincount(binned[:, j], p - y, len(table)),
                                      np.bincount(binned[:, j], p * (1 - p), len(table)), smooth)
            table += step
            total += step[binned[:, j]]

    pair_edges = [quantile_edges(x[:, j], pair_bins) for j in range(width)]
    coarse = to_bins(x, pair_edges)
    sizes = [len(e) + 1 for e in pair_edges]

    def grid(a: int, b: int) -> tuple[float, np.ndarray]:
        p, cell, shape = sigmoid(total), coarse[:, a] * sizes[b] + coarse[:, b], (sizes[a], sizes[b])
        count = sizes[a] * sizes[b]
        return _quadrants(np.bincount(cell, p - y, count).reshape(shape),
                          np.bincount(cell, p * (1 - p), count).reshape(shape), smooth)

    ranked = sorted(((grid(a, b)[0], a, b) for a in range(width) for b in range(a)), reverse=True)
    chosen = [(a, b) for gain, a, b in ranked[:pairs] if gain > 0]
    pair_tables = [np.zeros((sizes[a], sizes[b])) for a, b in chosen]
    for _ in range(pair_rounds):
        for (a, b), table in zip(chosen, pair_tables):
            step = rate * grid(a, b)[1]
            table += step
            total += step[coarse[:, a], coarse[:, b]]
    return AdditiveModel(start, edges, tables, chosen, pair_edges, pair_tables)
