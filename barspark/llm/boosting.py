"""Gradient-boosted trees for small labelled tables, usable in numpy and as SQL."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# A tree is a leaf's value or (feature, threshold, tree for values up to it, tree for larger ones).
Tree = float | tuple


@dataclass(frozen=True)
class BoostedTrees:
    """Trees whose values add up to the log-odds of label 1."""

    trees: tuple[Tree, ...]

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        return sum((_values(t, x) for t in self.trees), np.zeros(len(x)))

    def sql(self, features: list[str]) -> str:
        """The log-odds as a SQL expression over the given feature expressions."""
        def branch(tree: Tree) -> str:
            if not isinstance(tree, tuple):
                return f"{tree:.6f}D"
            feature, threshold, low, high = tree
            return f"if({features[feature]} <= {threshold!r}D, {branch(low)}, {branch(high)})"

        return "(" + " + ".join(map(branch, self.trees)) + ")"


def _values(tree: Tree, x: np.ndarray) -> np.ndarray:
    if not isinstance(tree, tuple):
        return np.full(len(x), tree)
    feature, threshold, low, high = tree
    out, left = np.empty(len(x)), x[:, feature] <= threshold
    out[left], out[~left] = _values(low, x[left]), _values(high, x[~left])
    return out


def fit(x: np.ndarray, y: np.ndarray, rounds: int = 40, depth: int = 3, rate: float = 0.3,
        ridge: float = 1.0) -> BoostedTrees:
    """Fit labels 0 and 1 by second-order boosting of the logistic loss."""
    cuts = [np.unique(np.quantile(col, np.linspace(0, 1, 33), method="lower"))[:-1] for col in x.T]
    codes = [np.searchsorted(c, col, side="left") for c, col in zip(cuts, x.T, strict=True)]

    def grow(rows: np.ndarray, grad: np.ndarray, curve: np.ndarray, left: int) -> Tree:
        g, h = grad[rows].sum(), curve[rows].sum()
        best = (1e-3, None, None)
        for f, cut in enumerate(cuts if left else []):
            gl = np.cumsum(np.bincount(codes[f][rows], grad[rows], len(cut) + 1))[:-1]
            hl = np.cumsum(np.bincount(codes[f][rows], curve[rows], len(cut) + 1))[:-1]
            gain = gl**2 / (hl + ridge) + (g - gl) ** 2 / (h - hl + ridge) - g**2 / (h + ridge)
            if len(gain) and gain.max() > best[0]:
                best = (gain.max(), f, int(gain.argmax()))
        _, f, at = best
        if f is None:
            return float(rate * g / (h + ridge))
        low = codes[f][rows] <= at
        return (f, float(cuts[f][at]), grow(rows[low], grad, curve, left - 1), grow(rows[~low], grad, curve, left - 1))

    trees, odds = [], np.zeros(len(y))
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-odds))
        trees.append(grow(np.arange(len(y)), y - p, p * (1 - p), depth))
        odds += _values(trees[-1], x)
    return BoostedTrees(tuple(trees))
