"""Gradient-boosted trees for a 0/1 target, kept as flat numpy node arrays.

Every tree is a complete binary tree in heap order: node i has the children 2i+1
and 2i+2, so scoring is ``depth`` array look-ups for all rows at once. A feature
may be constrained to a direction: splits against it are refused and the values
of later nodes stay between the bounds that earlier splits set.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Trees:
    feature: np.ndarray  # (trees, inner nodes)
    threshold: np.ndarray  # (trees, inner nodes); rows above it go right
    value: np.ndarray  # (trees, leaves)
    base: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of the target for each row of ``x``."""
        total = np.full(len(x), self.base)
        rows = np.arange(len(x))
        inner = self.feature.shape[1]
        for feature, threshold, value in zip(self.feature, self.threshold, self.value, strict=True):
            node = np.zeros(len(x), np.int64)
            for _ in range((inner + 1).bit_length() - 1):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += value[node - inner]
        return 1 / (1 + np.exp(-total))


def fit_trees(x: np.ndarray, y: np.ndarray, directions: list[int], trees: int = 40, depth: int = 3,
              rate: float = 0.2, bins: int = 32, smooth: float = 1.0, least: float = 5.0) -> Trees:
    """Boost logistic-loss trees on quantile bins.

    ``directions`` holds -1, 0 or 1 for each column. ``least`` is the smallest
    hessian sum of a child. With one class only, every row gets its (smoothed) share.
    """
    n, width = x.shape
    cuts = [np.unique(np.quantile(x[:, j], np.linspace(0, 1, bins + 1)[1:-1])) for j in range(width)]
    binned = np.stack([np.searchsorted(c, x[:, j], side="left") for j, c in enumerate(cuts)], 1)
    share = (y.sum() + 0.5) / (n + 1)
    base = float(np.log(share / (1 - share)))
    inner, leaves = 2**depth - 1, 2**depth
    out_feature = np.zeros((trees, inner), np.int64)
    out_threshold = np.full((trees, inner), np.inf)
    out_value = np.zeros((trees, leaves))
    margin = np.full(n, base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-margin))
        grad, hess = y - p, p * (1 - p)
        node = np.zeros(n, np.int64)
        low, high = np.full(inner + leaves, -np.inf), np.full(inner + leaves, np.inf)
        for i in range(inner):
            rows = np.flatnonzero(node == i)
            split = _best_split(binned[rows], grad[rows], hess[rows], cuts, directions, low[i], high[i],
                                smooth, least, bins)
            left, right = 2 * i + 1, 2 * i + 2
            low[[left, right]], high[[left, right]] = low[i], high[i]
            if split is None:
                node[rows] = left
                continue
            j, cut, middle = split
            out_feature[t, i], out_threshold[t, i] = j, cuts[j][cut]
            if directions[j] > 0:
                high[left] = low[right] = middle
            elif directions[j] < 0:
                low[left] = high[right] = middle
            node[rows] = np.where(binned[rows, j] > cut, right, left)
        g = np.bincount(node - inner, grad, leaves)
        h = np.bincount(node - inner, hess, leaves)
        out_value[t] = rate * np.clip(g / (h + smooth), low[inner:], high[inner:])
        margin += out_value[t][node - inner]
    return Trees(out_feature, out_threshold, out_value, base)


def _best_split(binned, grad, hess, cuts, directions, low, high, smooth, least, bins):
    """(feature, cut, middle value) with the largest gain that its direction allows, or None."""
    best, found = 1e-9, None
    all_g, all_h = grad.sum(), hess.sum()
    for j, edges in enumerate(cuts):
        if not len(edges):
            continue
        g = np.bincount(binned[:, j], grad, bins + 1).cumsum()[: len(edges)]
        h = np.bincount(binned[:, j], hess, bins + 1).cumsum()[: len(edges)]
        left = np.clip(g / (h + smooth), low, high)
        right = np.clip((all_g - g) / (all_h - h + smooth), low, high)

        def fall(value, gs, hs):
            return value * gs - 0.5 * (hs + smooth) * value**2

        whole = np.clip(all_g / (all_h + smooth), low, high)
        gain = fall(left, g, h) + fall(right, all_g - g, all_h - h) - fall(whole, all_g, all_h)
        allowed = (h >= least) & (all_h - h >= least) & (directions[j] * (right - left) >= 0)
        gain = np.where(allowed, gain, 0)
        cut = int(gain.argmax())
        if gain[cut] > best:
            best, found = gain[cut], (j, cut, (left[cut] + right[cut]) / 2)
    return found
