"""A double-array trie over bytes. Each transition is two array lookups, so it can be vectorized across positions."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import groupby

import numpy as np

_BYTE_VALUES = 256


@dataclass(frozen=True)
class DoubleArray:
    """State s transitions on byte b to ``t = base[s] + b`` if ``check[t] == s``. State 0 is the root."""

    base: np.ndarray
    check: np.ndarray
    values: np.ndarray  # the value of the key that ends in each state, or -1

    @classmethod
    def of(cls, entries: Mapping[bytes, int]) -> "DoubleArray":
        occupied = bytearray(b"\1") + bytes(2 * _BYTE_VALUES)
        states = {}
        stack = [(0, -1, 0, sorted(entries))]
        # Last allocated slot per child count. The search resumes there, as earlier gaps are unlikely to fit.
        resume_at = {}
        while stack:
            state, parent, depth, keys = stack.pop()
            value = entries[keys.pop(0)] if keys and len(keys[0]) == depth else -1
            children = {
                byte: list(child_keys)
                for byte, child_keys in groupby(keys, lambda key: key[depth])
            }
            base = 0
            if children:
                min_byte = min(children)
                slot = occupied.index(0, max(resume_at.get(len(children), 0), min_byte))
                while any(occupied[slot - min_byte + byte] for byte in children):
                    slot = occupied.index(0, slot + 1)
                resume_at[len(children)], base = slot, slot - min_byte
                occupied.extend(bytes(max(base + 3 * _BYTE_VALUES - len(occupied), 0)))
            states[state] = base, parent, value
            for byte, child_keys in children.items():
                occupied[base + byte] = 1
                stack.append((base + byte, state, depth + 1, child_keys))
        table = np.full((3, len(occupied)), -1, np.int32)
        table[:, list(states)] = np.array(list(states.values())).T
        return cls(*table)

    def find_all(
        self, data: np.ndarray, limits: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Find all keys in ``data`` that end at or before ``limits[start]``. Yield (length, starts, values) per length."""
        starts = np.arange(len(data))
        states = np.zeros(len(data), np.int32)
        length = 0
        while len(starts):
            next_states = self.base[states] + data[starts + length]
            length += 1
            has_transition = self.check[next_states] == states
            starts = starts[has_transition]
            states = next_states[has_transition]
            values = self.values[states]
            yield length, starts[values >= 0], values[values >= 0]
            within_limit = starts + length < limits[starts]
            starts = starts[within_limit]
            states = states[within_limit]
