"""Double-array tries over sequences of numbers, walked from many places at once.

A state is a slot of two arrays. From state ``s`` the symbol ``c`` leads to slot
``base[s] + c`` if ``check`` holds ``s`` there, and nowhere otherwise (Aoe, 1989).
"""

from __future__ import annotations

import numpy as np

#: The state of a walk that has left the trie, and the one where walks start.
LOST, ROOT = 0, 1
_TRIES = 64


class DoubleArrayTrie:
    def __init__(self, sequences: np.ndarray):
        """``sequences`` has a row of symbols from 1 on for each sequence, filled up with 0."""
        self.symbols = int(sequences.max(initial=0)) + 1
        self.base = np.zeros(2 * self.symbols + 2, np.int32)
        self.check = np.full(2 * self.symbols + 2, -1, np.int32)
        self._random = np.random.default_rng(0)
        #: the state in which each sequence ends
        self.ends = np.full(len(sequences), ROOT, np.int64)
        for level in range(sequences.shape[1]):
            going = np.flatnonzero(sequences[:, level])
            edges, which = np.unique(self.ends[going] * self.symbols + sequences[going, level], return_inverse=True)
            self.ends[going] = self._placed(edges // self.symbols, edges % self.symbols)[which]

    def _grow(self, more: int) -> None:
        self.base = np.append(self.base, np.zeros(more, np.int32))
        self.check = np.append(self.check, np.full(more, -1, np.int32))

    def _placed(self, parents: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Slots for new edges, which are sorted by parent. States with many edges choose
        first; where none of some random places has room for all, the arrays grow. States
        with one edge fit into any gap. The last ``symbols`` slots stay free, so that no
        step leads out of the arrays."""
        starts = np.flatnonzero(np.r_[True, parents[1:] != parents[:-1]][:len(parents)])
        counts = np.diff(np.r_[starts, len(parents)])
        slots = np.zeros(len(parents), np.int64)
        many = np.flatnonzero(counts > 1)
        for k in many[np.argsort(-counts[many], kind="stable")]:
            edges = slice(starts[k], starts[k] + counts[k])
            own = symbols[edges]
            room = len(self.check) - self.symbols
            bases = self._random.integers(2, room, _TRIES) if room > 2 else np.zeros(0, np.int64)
            for symbol in (own[0], own[-1], own[len(own) // 2]):
                bases = bases[self.check[bases + symbol] < 0]
            fits = bases[(self.check[bases[:, None] + own] < 0).all(axis=1) & (bases + own[-1] < room)]
            if not len(fits):
                fits = [room]
                self._grow(self.symbols)
            slots[edges] = fits[0] + own
            self.base[parents[edges]] = fits[0]
            self.check[slots[edges]] = parents[edges]
        single = starts[counts == 1]
        gaps = np.flatnonzero(self.check[self.symbols + 2:-self.symbols] < 0) + self.symbols + 2
        if len(gaps) < len(single):
            self._grow(len(single) - len(gaps))
            gaps = np.flatnonzero(self.check[self.symbols + 2:-self.symbols] < 0) + self.symbols + 2
        slots[single] = gaps[:len(single)]
        self.base[parents[single]] = slots[single] - symbols[single]
        self.check[slots[single]] = parents[single]
        return slots

    def step(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Advance every state by its symbol; 0 stands for a symbol that no sequence has."""
        slots = self.base[states] + symbols
        return np.where(self.check[slots] == states, slots, LOST)
