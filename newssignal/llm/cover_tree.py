"""Cover trees for exact inner-product search within a tile of vectors.

Every vector of length below M gets one more entry, sqrt(M² - |x|²), so that all lie on a
sphere and near means a large inner product. A node is one vector with the others that it
covers; its radius is the distance to the farthest of them, and halves from level to level.
A query q (with 0 as its further entry) and a covered vector x then satisfy
q·c - |q| r <= q·x <= q·c + |q| r, where c is the node's vector and r its radius.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np


@dataclass
class CoverTree:
    """Vectors in the order of the tree: the children of a node stand side by side."""

    order: np.ndarray  # place in the input of each node's vector
    radius: np.ndarray
    first: np.ndarray  # children of node i: first[i] to last[i]
    last: np.ndarray


def _cells(distance: np.ndarray, point: int, members: np.ndarray, radius: float) -> list[tuple[int, np.ndarray]]:
    """Centres at least ``radius`` apart that cover ``members``, ``point`` first, each with the members nearest to it."""
    centres, nearest, owner = [point], distance[point, members], np.zeros(len(members), int)
    while nearest[far := int(nearest.argmax())] > radius:
        owner_distance = distance[members[far], members]
        closer = owner_distance < nearest
        nearest, owner = np.where(closer, owner_distance, nearest), np.where(closer, len(centres), owner)
        # a centre is a node of its own and no longer a member
        owner[far], nearest[far] = -1, -1
        centres.append(int(members[far]))
    by_owner = np.argsort(owner, kind="stable")
    bounds = np.searchsorted(owner[by_owner], np.arange(len(centres) + 1))
    return [(c, members[by_owner[bounds[i]: bounds[i + 1]]]) for i, c in enumerate(centres)]


def build(vectors: np.ndarray) -> CoverTree:
    """The cover tree of the rows of ``vectors``; its first node covers all."""
    squares = (vectors**2).sum(axis=1)
    lift = np.sqrt(squares.max() - squares)
    distance = squares[:, None] + squares - 2 * (vectors @ vectors.T) + (lift[:, None] - lift) ** 2
    distance = np.sqrt(np.maximum(distance, 0))
    order, radius, first, last = [0], [], [], []
    waiting = [np.arange(1, len(vectors))]
    for node, members in enumerate(waiting):
        point = order[node]
        reach = float(distance[point, members].max()) if len(members) else 0.0
        radius.append(reach)
        first.append(len(order))
        while len(members) and reach > 0:
            reach /= 2
            (_, members), *others = _cells(distance, point, members, reach)
            order += [c for c, _ in others]
            waiting += [cell for _, cell in others]
            reach = float(distance[point, members].max()) if len(members) else 0.0
        # vectors equal to the node's own
        order += members.tolist()
        waiting += [members[:0]] * len(members)
        last.append(len(order))
    return CoverTree(np.array(order), np.array(radius), np.array(first), np.array(last))


def search(
    tree: CoverTree, vectors: np.ndarray, ids: np.ndarray, allowed: np.ndarray, query: np.ndarray,
    windows: np.ndarray, k: int,
) -> list[list[tuple[int, int]]]:
    """For each window (lowest, highest score) the ``k`` best allowed vectors as (-score, id).

    ``vectors``, ``ids`` and ``allowed`` follow the order of the tree. The node with the best
    bound comes first. A node is skipped when all it covers lies outside every window or
    below the k scores already found there; what is left is scored exactly.
    """
    length = float(np.sqrt(query @ query))
    found: list[list[tuple[int, int]]] = [[] for _ in windows]
    need = windows[:, 0].astype(np.float64)
    top = float(windows[:, 1].max())

    def visit(start: int, end: int) -> None:
        scores = vectors[start:end] @ query
        good = np.flatnonzero(allowed[start:end] & (scores >= need.min()) & (scores <= top))
        for w, (_, highest) in enumerate(windows):
            hits = good[(scores[good] >= need[w]) & (scores[good] <= highest)]
            if len(hits) > k:
                least = np.partition(scores[hits], len(hits) - k)[len(hits) - k]
                hits = hits[scores[hits] >= least]
            if len(hits):
                fresh = list(zip((-scores[hits]).astype(np.int64).tolist(), ids[start + hits].tolist(), strict=True))
                found[w] = heapq.nsmallest(k, found[w] + fresh)
                if len(found[w]) == k:
                    need[w] = max(need[w], -found[w][-1][0])
        inner = np.flatnonzero(tree.last[start:end] > tree.first[start:end])
        if len(inner):
            spread = tree.radius[start + inner] * length * (1 + 1e-9) + 1e-3
            for node, score, more in zip((start + inner).tolist(), scores[inner].tolist(), spread.tolist(), strict=True):
                if score - more <= top:
                    heapq.heappush(nodes, (-score - more, node, score - more))

    nodes: list[tuple[float, int, float]] = []
    visit(0, 1)
    while nodes:
        bound, node, lowest = heapq.heappop(nodes)
        if -bound < need.min():
            break
        if ((need <= -bound) & (windows[:, 1] >= lowest)).any():
            visit(int(tree.first[node]), int(tree.last[node]))
    return found
