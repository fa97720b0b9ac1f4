"""Deep-shallow sorting of texts that share long beginnings, and what it tells about repeats.

Multikey quicksort orders the texts by a few bytes at a time down to a shallow depth. Groups
that still agree there have long common prefixes, on which it would compare the same bytes
again and again. A blind trie orders these: it holds only the depths at which its texts part
and the bytes there, so placing a text takes one walk and one comparison with one other text.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Sequence

# Bytes that quicksort compares at once, and the depth at which the trie takes over.
STEP = 4
SHALLOW = 32


def common_prefix(a: bytes, b: bytes, start: int = 0) -> int:
    """Number of equal bytes at the beginning; ``start`` are known to be equal."""
    end = min(len(a), len(b))
    differs = int.from_bytes(a[start:end]) ^ int.from_bytes(b[start:end])
    return end - (differs.bit_length() + 7) // 8


class _Branch:
    """A place where texts part: ``ways`` leads on by their next byte (empty where a text ends)."""

    __slots__ = ("depth", "ways")

    def __init__(self, depth: int, ways: dict[bytes, _Branch | list[int]]):
        self.depth, self.ways = depth, ways


def _blind_order(texts: Sequence[bytes], group: list[int], depth: int) -> list[int]:
    """The texts of ``group``, which agree up to ``depth``, in order."""
    top: _Branch | list[int] = [group[0]]
    for new in group[1:]:
        text, node = texts[new], top
        # blind: bytes between the branches aren't looked at
        while isinstance(node, _Branch):
            way = node.ways.get(text[node.depth: node.depth + 1])
            node = next(iter(node.ways.values())) if way is None else way
        other = texts[node[0]]
        same = common_prefix(text, other, depth)
        if same == len(text) == len(other):
            node.append(new)
            continue
        above, node = None, top
        while isinstance(node, _Branch) and node.depth < same:
            above, node = node, node.ways[text[node.depth: node.depth + 1]]
        key = text[same: same + 1]
        if isinstance(node, _Branch) and node.depth == same:
            node.ways[key] = [new]
            continue
        branch = _Branch(same, {other[same: same + 1]: node, key: [new]})
        if above is None:
            top = branch
        else:
            above.ways[text[above.depth: above.depth + 1]] = branch
    order, waiting = [], [top]
    while waiting:
        node = waiting.pop()
        if isinstance(node, _Branch):
            waiting += [node.ways[key] for key in sorted(node.ways, reverse=True)]
        else:
            order += node
    return order


def deep_shallow_order(texts: Sequence[bytes], known: int = 0, shallow: int = SHALLOW) -> list[int]:
    """Places of ``texts`` in ascending order; all are known to agree in their first ``known`` bytes."""
    order: list[int] = []
    # groups in order, the next on top, each with the depth to which it agrees (None: its texts are equal)
    waiting: list[tuple[list[int], int | None]] = [(list(range(len(texts))), known)]
    while waiting:
        group, depth = waiting.pop()
        if depth is None or len(group) < 2:
            order += group
        elif depth >= known + shallow:
            order += _blind_order(texts, group, depth)
        else:
            parts: dict[int, list[int]] = {-1: [], 0: [], 1: []}
            pivot = texts[group[len(group) // 2]][depth: depth + STEP]
            for i in group:
                key = texts[i][depth: depth + STEP]
                parts[(key > pivot) - (key < pivot)].append(i)
            ended = len(pivot) < STEP
            waiting += [(parts[1], depth), (parts[0], None if ended else depth + STEP), (parts[-1], depth)]
    return order


def longest_shared(before: Sequence[bytes], after: Sequence[bytes], least: int, known: int = 0) -> list[tuple[int, int]]:
    """How far each place's surroundings recur at another place, as bytes before and after it.

    ``before`` holds the bytes before each place, the nearest first, and ``after`` those from
    it on, of which the first ``known`` are equal everywhere. Two places share a string of at
    least ``least`` bytes when their common prefixes on both sides add up to that. For each
    place the result is the farthest reach of such strings on either side, or (0, 0).

    Places join in falling order of their common prefix after them, as the suffix order gives
    it. A joined set is kept in the order of ``before``, where the best partner is a neighbour,
    and the smaller set moves into the larger, so no pairs are listed.
    """
    reach = [(0, 0)] * len(after)
    order = deep_shallow_order(after, known)
    rank = [0] * len(before)
    for place, i in enumerate(by_before := deep_shallow_order(before)):
        rank[i] = place
    shared = [common_prefix(after[a], after[b], known) for a, b in zip(order, order[1:], strict=False)]
    sets = {i: [rank[i]] for i in order}
    head = list(range(len(after)))
    for at in sorted(range(len(shared)), key=lambda j: -shared[j]):
        small, large = _head(head, order[at]), _head(head, order[at + 1])
        if len(sets[small]) > len(sets[large]):
            small, large = large, small
        head[small] = large
        members = sets[large]
        for r in sets.pop(small):
            place = bisect(members, r)
            for other in members[max(place - 1, 0): place + 1]:
                a, b = by_before[r], by_before[other]
                back = common_prefix(before[a], before[b])
                if back + shared[at] >= least:
                    for i in (a, b):
                        reach[i] = max(reach[i][0], back), max(reach[i][1], shared[at])
            members.insert(place, r)
    return reach


def _head(head: list[int], i: int) -> int:
    while head[i] != i:
        head[i] = i = head[head[i]]
    return i
