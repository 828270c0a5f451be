"""Gradient-boosted trees with monotonic constraints, flattened into numpy arrays.

Fitting takes a bounded sample of labelled rows; scoring is a few array lookups
per tree level and runs inside tasks.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

BINS = 48


@dataclass
class TreeEnsemble:
    """Nodes of all trees in one array each. A leaf points to itself."""

    roots: list[int] = field(default_factory=list)
    feature: list[int] = field(default_factory=list)
    threshold: list[float] = field(default_factory=list)
    left: list[int] = field(default_factory=list)
    right: list[int] = field(default_factory=list)
    value: list[float] = field(default_factory=list)
    depth: int = 0
    start: float = 0.0

    def add(self) -> int:
        at = len(self.feature)
        for values, new in ((self.feature, 0), (self.threshold, np.inf), (self.left, at), (self.right, at), (self.value, 0.0)):
            values.append(new)
        return at

    def margins(self, x: np.ndarray) -> np.ndarray:
        feature, threshold, left, right, value = (np.array(v) for v in (self.feature, self.threshold, self.left, self.right, self.value))
        total = np.full(len(x), self.start)
        rows = np.arange(len(x))
        for root in self.roots:
            at = np.full(len(x), root)
            for _ in range(self.depth):
                at = np.where(x[rows, feature[at]] <= threshold[at], left[at], right[at])
            total += value[at]
        return total

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Probabilities of label 1."""
        return 1 / (1 + np.exp(-self.margins(x)))


def fit_trees(x: np.ndarray, y: np.ndarray, direction: np.ndarray, trees: int = 60, depth: int = 3, rate: float = 0.2, least_rows: int = 10) -> TreeEnsemble:
    """Fits label 1 against 0 by logistic loss, both labels weighing the same.

    ``direction`` holds, per feature, 1 where the score may only rise with the
    feature, -1 where it may only fall, else 0: a split against it is refused,
    and the middle of a constrained split bounds all leaves below it.
    """
    model = TreeEnsemble(depth=depth)
    if len(np.unique(y)) < 2:
        model.start = 8.0 if len(y) == 0 or y[0] else -8.0
        return model
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in x.T]
    bins = np.stack([np.searchsorted(e, column, "left") for e, column in zip(edges, x.T)], 1)
    weight = np.where(y == 1, 0.5 / y.mean(), 0.5 / (1 - y.mean()))
    total = np.zeros(len(y))

    def grow(rows: np.ndarray, level: int, low: float, high: float) -> int:
        node = model.add()
        g, h = slope[rows], curve[rows]
        leaf = lambda a, b: np.clip(a / (b + 1.0), low, high)
        best = (1e-6, None)
        for f in range(x.shape[1]) if level < depth and len(rows) >= 2 * least_rows else ():
            b = bins[rows, f]
            sums = [np.cumsum(np.bincount(b, weights=w, minlength=len(edges[f]) + 1))[:-1] for w in (g, h, np.ones(len(rows)))]
            if not len(sums[0]):
                continue
            gl, hl, nl = sums
            gr, hr = g.sum() - gl, h.sum() - hl
            left, right = leaf(gl, hl), leaf(gr, hr)
            part = lambda v, a, b: v * a - 0.5 * (b + 1.0) * v * v
            gain = part(left, gl, hl) + part(right, gr, hr) - part(leaf(g.sum(), h.sum()), g.sum(), h.sum())
            gain[(nl < least_rows) | (len(rows) - nl < least_rows) | (direction[f] * (right - left) < 0)] = 0
            k = int(np.argmax(gain))
            if gain[k] > best[0]:
                best = (gain[k], (f, k, left[k], right[k]))
        if best[1] is None:
            model.value[node] = rate * float(leaf(g.sum(), h.sum()))
            total[rows] += model.value[node]
            return node
        f, k, left, right = best[1]
        middle = (left + right) / 2
        bounds = {0: ((low, high), (low, high)), 1: ((low, middle), (middle, high)), -1: ((middle, high), (low, middle))}[int(direction[f])]
        goes_left = bins[rows, f] <= k
        model.feature[node], model.threshold[node] = f, float(edges[f][k])
        model.left[node] = grow(rows[goes_left], level + 1, *bounds[0])
        model.right[node] = grow(rows[~goes_left], level + 1, *bounds[1])
        return node

    for _ in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, curve = weight * (y - p), weight * p * (1 - p)
        model.roots.append(grow(np.arange(len(y)), 0, -4.0, 4.0))
    return model
