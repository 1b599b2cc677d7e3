"""Deep-shallow sorting of strings with long common beginnings.

Multikey quicksort splits the strings eight bytes at a time down to a shallow
depth. Strings that still agree there usually agree for long, and are ordered
by a blind trie: it keeps only the depths at which strings part, so inserting
one costs a walk over a few branches and a single full comparison.
"""

from __future__ import annotations

from collections.abc import Sequence

STEP = 8
SHALLOW_BYTES = 32


def common_length(a: bytes, b: bytes, known: int = 0) -> int:
    """Length of the longest common beginning; the first ``known`` bytes are known to agree."""
    low, high = known, min(len(a), len(b))
    if a[low:high] == b[low:high]:
        return high
    while high - low > 1:
        middle = (low + high) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle
    return low


class BlindTrie:
    """Branches are ``[depth, children]`` with children by byte (-1: the string ended); leaves are indices."""

    def __init__(self, strings: Sequence[bytes], known: int):
        self.strings, self.known, self.root = strings, known, None

    def _byte(self, index: int, depth: int) -> int:
        text = self.strings[index]
        return text[depth] if depth < len(text) else -1

    def insert(self, index: int) -> None:
        if self.root is None:
            self.root = [index]
            return
        node = self.root[0]
        while isinstance(node, tuple):
            depth, children = node
            node = children.get(self._byte(index, depth)) or next(iter(children.values()))
            node = node[0]
        shared = common_length(self.strings[index], self.strings[node], self.known)
        slot = self.root
        while isinstance(slot[0], tuple) and slot[0][0] < shared:
            slot = slot[0][1][self._byte(index, slot[0][0])]
        here = slot[0]
        if isinstance(here, tuple) and here[0] == shared:
            same = here[1].get(self._byte(index, shared))
            if same is None:
                here[1][self._byte(index, shared)] = [index]
            else:
                same.append(index)
        elif not isinstance(here, tuple) and self.strings[here] == self.strings[index]:
            slot.append(index)
        else:
            slot_copy = list(slot)
            slot[:] = [(shared, {self._byte(node, shared): slot_copy, self._byte(index, shared): [index]})]

    def ordered(self) -> list[int]:
        out, open_slots = [], [self.root]
        while open_slots:
            slot = open_slots.pop()
            if isinstance(slot[0], tuple):
                open_slots += [slot[0][1][byte] for byte in sorted(slot[0][1], reverse=True)]
            else:
                out += slot
        return out


def sorted_order(strings: Sequence[bytes], shallow: int = SHALLOW_BYTES) -> list[int]:
    """Indices of ``strings`` in ascending order; equal strings keep no particular order."""
    out: list[int] = []
    parts = [(list(range(len(strings))), 0)]
    while parts:
        group, depth = parts.pop()
        if len(group) < 2:
            out += group
        elif depth >= shallow:
            trie = BlindTrie(strings, depth)
            for index in group:
                trie.insert(index)
            out += trie.ordered()
        else:
            keys = [strings[i][depth : depth + STEP] for i in group]
            pivot = keys[len(keys) // 2]
            parts.append(([i for i, k in zip(group, keys, strict=True) if k > pivot], depth))
            same = [i for i, k in zip(group, keys, strict=True) if k == pivot]
            parts.append((same, depth + STEP if len(pivot) == STEP else shallow))
            parts.append(([i for i, k in zip(group, keys, strict=True) if k < pivot], depth))
    return out
