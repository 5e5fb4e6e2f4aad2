"""A vocabulary as a minimal acyclic transducer from terms to their positions.

Equal endings of terms share their states, and each arc carries the number of terms
that come before those behind it, so that the sum along a term's path is its position
in the sorted vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np


@dataclass
class Transducer:
    """Arcs sorted by ``state << 8 | byte``, with the state each leads to and what it adds."""

    arcs: np.ndarray
    targets: np.ndarray
    adds: np.ndarray
    finals: np.ndarray
    start: int

    def follow(self, data: np.ndarray, begins: np.ndarray, ends: np.ndarray, states: np.ndarray, sums: np.ndarray) -> np.ndarray:
        """Position of each term ``data[begin:end]``, read on from the given states and sums; -1 for unknown terms.

        All terms advance together, one byte a step, and unknown ones leave early.
        """
        found = np.full(len(begins), -1, np.int64)
        known = (begins < ends) & (states >= 0)
        term, at, ends, states, sums = (x[known] for x in (np.arange(len(begins)), begins, ends, states, sums))
        while len(term):
            arc = states << 8 | data[at]
            slot = np.minimum(np.searchsorted(self.arcs, arc), len(self.arcs) - 1)
            known = self.arcs[slot] == arc
            term, at, ends, slot, sums = (x[known] for x in (term, at + 1, ends, slot, sums))
            states, sums = self.targets[slot], sums + self.adds[slot]
            done = at == ends
            accepted = done & self.finals[states]
            found[term[accepted]] = sums[accepted]
            term, at, ends, states, sums = (x[~done] for x in (term, at, ends, states, sums))
        return found

    def enter(self, prefix: bytes) -> tuple[int, int]:
        """State and sum after a prefix; state -1 if no term starts with it."""
        state, total = self.start, 0
        for byte in prefix:
            arc = state << 8 | byte
            slot = int(np.searchsorted(self.arcs, arc))
            if slot == len(self.arcs) or self.arcs[slot] != arc:
                return -1, 0
            state, total = int(self.targets[slot]), total + int(self.adds[slot])
        return state, total


def build(terms: Iterable[bytes]) -> Transducer:
    """Transducer of distinct terms, which must come in ascending order.

    Only the path of the last term is open.  A state that no later term can extend is
    closed: it becomes the known state with the same arcs, or a new one.
    """
    closed: dict[tuple, int] = {}
    sizes: list[int] = []  # terms that can be read on from each closed state

    def close(node: list) -> int:
        signature = tuple(node)
        state = closed.get(signature)
        if state is None:
            state = closed[signature] = len(sizes)
            sizes.append(node[0] + sum(sizes[child] for child in node[2::2]))
        return state

    path: list[list] = [[False]]  # of each open state: whether a term ends there, then byte and target by turns
    last = b""
    for term in terms:
        shared = next((i for i, (a, b) in enumerate(zip(last, term)) if a != b), min(len(last), len(term)))
        while len(path) > shared + 1:
            node = path.pop()
            path[-1] += (last[len(path) - 1], close(node))
        path += ([False] for _ in range(len(term) - shared))
        path[-1][0] = True
        last = term
    while len(path) > 1:
        node = path.pop()
        path[-1] += (last[len(path) - 1], close(node))
    start = close(path[0])

    arcs, targets, adds = [], [], []
    for signature, state in closed.items():
        before = int(signature[0])
        for byte, target in zip(signature[1::2], signature[2::2]):
            arcs.append(state << 8 | byte)
            targets.append(target)
            adds.append(before)
            before += sizes[target]
    finals = np.fromiter((signature[0] for signature in closed), bool, len(closed))
    return Transducer(np.array(arcs, np.int64), np.array(targets, np.int64), np.array(adds, np.int64), finals, start)
