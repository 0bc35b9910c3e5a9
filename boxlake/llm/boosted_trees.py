"""Gradient-boosted trees for a yes/no label, kept as flat NumPy node arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

TREES, DEPTH, BINS, RATE, RIDGE = 60, 3, 32, 0.2, 1.0


@dataclass
class Forest:
    """Complete binary trees: node i of a tree has the children 2i + 1 and 2i + 2.

    Rows above a node's threshold go right; the last level holds values.
    """
    base: float
    feature: np.ndarray    # (trees, inner nodes)
    threshold: np.ndarray  # (trees, inner nodes)
    value: np.ndarray      # (trees, leaves)

    def probability(self, x: np.ndarray) -> np.ndarray:
        margin, rows = np.full(len(x), self.base), np.arange(len(x))
        for feature, threshold, value in zip(self.feature, self.threshold, self.value, strict=True):
            node = np.zeros(len(x), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            margin += value[node - len(feature)]
        return 1 / (1 + np.exp(-margin))


def _best_split(binned, gradient, hessian, edges, signs, low, high):
    """The split with the largest gain whose two values keep the order that ``signs`` asks for."""
    best = (1e-9, 0, BINS)
    g_all, h_all = gradient.sum(), hessian.sum()
    for f in range(binned.shape[1]):
        g = np.cumsum(np.bincount(binned[:, f], gradient, BINS))[:-1]
        h = np.cumsum(np.bincount(binned[:, f], hessian, BINS))[:-1]
        left = np.clip(-g / (h + RIDGE), low, high)
        right = np.clip(-(g_all - g) / (h_all - h + RIDGE), low, high)
        gain = g * g / (h + RIDGE) + (g_all - g) ** 2 / (h_all - h + RIDGE) - g_all ** 2 / (h_all + RIDGE)
        gain[(signs[f] * (right - left) < 0) | (h < 1) | (h_all - h < 1)] = 0
        at = int(np.argmax(gain[:len(edges[f])])) if len(edges[f]) else 0
        if len(edges[f]) and gain[at] > best[0]:
            best = (gain[at], f, at)
    return best


def fit(x: np.ndarray, y: np.ndarray, signs: np.ndarray) -> Forest:
    """Fit trees to 0/1 labels.

    ``signs`` holds +1 or -1 for a feature whose growth may only raise or only
    lower the probability, else 0. Without rows of both labels the forest
    returns their share (one half without rows).
    """
    share = (y.sum() + 0.5) / (len(y) + 1)
    base = float(np.log(share / (1 - share)))
    inner, leaves = 2 ** DEPTH - 1, 2 ** DEPTH
    count = TREES if 0 < y.sum() < len(y) else 0
    forest = Forest(base, np.zeros((count, inner), np.int64), np.full((count, inner), np.inf),
                    np.zeros((count, leaves)))
    edges = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, BINS)[1:-1])) for f in range(x.shape[1])] if count else []
    binned = np.stack([np.searchsorted(e, x[:, f], "left") for f, e in enumerate(edges)], 1) if count else None
    margin = np.full(len(y), base)
    for tree in range(count):
        p = 1 / (1 + np.exp(-margin))
        gradient, hessian = p - y, p * (1 - p)
        node, bounds = np.zeros(len(y), np.int64), {0: (-np.inf, np.inf)}
        for i in range(inner):
            here, (low, high) = node == i, bounds[i]
            gain, f, at = _best_split(binned[here], gradient[here], hessian[here], edges, signs, low, high)
            bounds[2 * i + 1] = bounds[2 * i + 2] = (low, high)
            right = np.zeros(len(y), bool)
            if at < BINS:
                forest.feature[tree, i], forest.threshold[tree, i] = f, edges[f][at]
                right = here & (binned[:, f] > at)
                values = [float(np.clip(-gradient[m].sum() / (hessian[m].sum() + RIDGE), low, high))
                          for m in (here & ~right, right)]
                middle = sum(values) / 2
                if signs[f]:
                    below, above = (2 * i + 1, 2 * i + 2) if signs[f] > 0 else (2 * i + 2, 2 * i + 1)
                    bounds[below], bounds[above] = (low, middle), (middle, high)
            node[here] = 2 * i + 1
            node[right] = 2 * i + 2
        for leaf in range(leaves):
            here, (low, high) = node == inner + leaf, bounds[inner + leaf]
            if here.any():
                step = np.clip(-gradient[here].sum() / (hessian[here].sum() + RIDGE), low, high)
                forest.value[tree, leaf] = RATE * step
                margin[here] += RATE * step
    return forest
