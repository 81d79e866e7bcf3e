"""A double-array trie over byte strings (Aoe, "An efficient digital search algorithm", 1989)."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import groupby

import numpy as np

# This sentinel never occurs in valid UTF-8, so it terminates every trie traversal.
STOP_BYTE = 0xFF


@dataclass(frozen=True)
class DoubleArrayTrie:
    """A trie with transitions to ``target = base[state] + byte`` if ``check[target] == state``.

    The root is state 0. ``value`` is -1 for non-terminal states.
    """

    base: np.ndarray
    check: np.ndarray
    value: np.ndarray

    @classmethod
    def of(cls, entries: Mapping[bytes, int]) -> DoubleArrayTrie:
        """Build the trie breadth-first, using first-fit allocation for each node's children."""
        occupied = bytearray(b"\1" * 256)
        bases, parents, values = {}, {}, {}
        queue = deque([(0, 0, sorted(entries))])
        search_from = {True: 256, False: 256}
        while queue:
            state, depth, keys = queue.popleft()
            if keys and len(keys[0]) == depth:
                values[state], keys = entries[keys[0]], keys[1:]
            children = {
                byte: list(group)
                for byte, group in groupby(keys, lambda key: key[depth])
            }
            if not children:
                continue
            # A single child fits any free slot, so use a separate cursor to fill the gaps left
            # by nodes with multiple children.
            has_single_child = len(children) == 1
            bases[state] = _find_free_base(
                occupied, list(children), search_from[has_single_child]
            )
            search_from[has_single_child] = bases[state] + min(children)
            for byte, group in children.items():
                child = bases[state] + byte
                occupied[child], parents[child] = 1, state
                queue.append((child, depth + 1, group))
        size = len(occupied) + 256
        return cls(
            _to_dense_array(bases, size, 0),
            _to_dense_array(parents, size, -1),
            _to_dense_array(values, size, -1),
        )

    def matches(
        self, data: np.ndarray, starts: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield ``(length, matching starts, values)`` for the keys found at ``starts`` in ``data``,
        in order of increasing length. ``data`` must end with ``STOP_BYTE``."""
        state, length = np.zeros(len(starts), np.int32), 0
        while len(starts):
            next_state = self.base.take(state) + data[length:].take(starts)
            active = np.flatnonzero(self.check.take(next_state) == state)
            starts = starts[active]
            state = next_state[active]
            length = length + 1
            values = self.value.take(state)
            terminal = np.flatnonzero(values >= 0)
            yield length, starts[terminal], values[terminal]


def _find_free_base(occupied: bytearray, labels: list[int], slot: int) -> int:
    """Return the smallest base mapping all labels to free slots, the first at or after ``slot``."""
    while True:
        occupied.extend(bytes(max(0, slot + 512 - len(occupied))))
        if not any(occupied[slot - labels[0] + label] for label in labels):
            return slot - labels[0]
        slot += 1


def _to_dense_array(entries: Mapping[int, int], size: int, default: int) -> np.ndarray:
    array = np.full(size, default, np.int32)
    array[list(entries)] = list(entries.values())
    return array
