"""Modularity clusters of one graph that fits into a task, with the move rules of :mod:`cellqc.operators.clustering`."""

from __future__ import annotations

from itertools import count

import numpy as np
import pandas as pd

LEAST_RISE = 1e-9


def _mixed(nodes: np.ndarray, salt: int) -> np.ndarray:
    x = (nodes.astype(np.uint64) + np.uint64(salt + 1)) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(31))


def _summed(a: np.ndarray, b: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs in order and the sum of their weights."""
    order = np.lexsort((b, a))
    a, b = a[order], b[order]
    first = np.flatnonzero(np.r_[True, (a[1:] != a[:-1]) | (b[1:] != b[:-1])])
    return a[first], b[first], np.add.reduceat(weight[order], first)


class _Moves:
    """Each node's best community under given labels, its gain over staying, and the modularity but for a constant."""

    def __init__(self, src: np.ndarray, dst: np.ndarray, weight: np.ndarray, n: int, resolution: float) -> None:
        self.degree = np.bincount(src, weight, n)
        self.total = self.degree.sum()
        between = src != dst  # a node's own loop leads into no community
        self.src, self.dst, self.weight = src[between], dst[between], weight[between]
        self.n, self.resolution = n, resolution

    def rate(self, label: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
        size = np.bincount(label, self.degree, self.n)
        penalty = self.resolution * self.degree / self.total
        stay = -penalty * (size[label] - self.degree)
        best, rise = label.copy(), np.zeros(self.n)
        if len(self.src):
            node, near, into = _summed(self.src, label[self.dst], self.weight)
            own = near == label[node]
            gain = into - penalty[node] * (size[near] - np.where(own, self.degree[node], 0))
            stay[node[own]] = gain[own]
            order = np.lexsort((_mixed(near, 0), gain, node))
            last = order[np.flatnonzero(np.r_[node[1:] != node[:-1], True])]  # each node's greatest gain
            best[node[last]], rise[node[last]] = near[last], gain[last]
        rise = np.where(best == label, 0, (rise - stay) / self.total)
        return best, np.where(rise > LEAST_RISE, rise, 0), stay.sum() / self.total


def _settled(moves: _Moves, level: int) -> np.ndarray:
    """Labels after hashed moves until none raises the modularity; a round that does not is taken back and halved."""
    label, halvings = np.arange(moves.n), 1
    best, rise, quality = moves.rate(label)
    for turn in count():
        if not rise.any():
            return label
        leader = int(np.argmax(rise))
        moving = (rise > 0) & (_mixed(np.arange(moves.n), 1000 * level + turn) % np.uint64(2 ** min(halvings, 62)) == 0)
        moving[leader] = rise[leader] > 0
        trial = np.where(moving, best, label)
        rated = moves.rate(trial)
        if rated[2] > quality + LEAST_RISE:
            label, (best, rise, quality), halvings = trial, rated, max(halvings - 1, 1)
        elif moving.sum() > 1:
            halvings += 1
        else:
            return label


def clusters(src: np.ndarray, dst: np.ndarray, weight: np.ndarray, n: int, resolution: float) -> np.ndarray:
    """The smallest member of each node's cluster; nodes are numbered from 0 and edges given in both directions."""
    label, edges = np.arange(n), (src, dst, weight)
    for level in count():
        found = _settled(_Moves(*edges, n, resolution), level)
        label = found[label]
        if (found == np.arange(n)).all():
            break
        edges = _summed(found[edges[0]], found[edges[1]], edges[2])
    inside = label[src] == label[dst]
    a, b = src[inside], dst[inside]
    piece = np.arange(n)
    while True:  # connected pieces: the smallest id among neighbours, then the id that this id has
        lower = piece.copy()
        np.minimum.at(lower, a, piece[b])
        lower = lower[lower]
        if (lower == piece).all():
            return piece
        piece = lower


def cluster_group(edges: pd.DataFrame, resolution: float) -> pd.DataFrame:
    """``node, cluster_id`` from one graph's ``src, dst, weight``."""
    names, numbers = np.unique(np.concatenate([edges["src"], edges["dst"]]), return_inverse=True)
    src, dst = numbers[: len(edges)], numbers[len(edges) :]
    found = clusters(src, dst, edges["weight"].to_numpy(float), len(names), resolution)
    return pd.DataFrame({"node": names, "cluster_id": names[found]})
