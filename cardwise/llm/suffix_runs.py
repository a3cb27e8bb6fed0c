"""Sorted, front-coded runs of suffixes, and their merge in a loser tree.

Every string carries the length of the prefix that it shares with its predecessor. When
two strings meet in the tree and their known prefixes differ in length, the lengths alone
decide; if they are equal, the comparison starts behind them. No byte that is known to be
shared is read again (Ng and Kakehi, 2008).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator


def common_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """Length of the common prefix, of which ``known`` bytes need no look."""
    size = min(len(a), len(b))
    differ = int.from_bytes(a[known:size]) ^ int.from_bytes(b[known:size])
    return size - (differ.bit_length() + 7) // 8


def front_coded(strings: list[bytes]) -> tuple[list[int], list[bytes]]:
    """Shared prefix lengths and the remaining bytes of sorted strings."""
    shared = [0, *map(common_prefix, strings[:-1], strings[1:])][:len(strings)]
    return shared, [s[n:] for s, n in zip(strings, shared)]


def decoded(shared: Iterable[int], rests: Iterable[bytes]) -> Iterator[tuple[int, bytes]]:
    """Each string and its shared prefix length, built up from the one before."""
    last = b""
    for n, rest in zip(shared, rests):
        last = last[:n] + rest
        yield n, last


def merged(runs: list[Iterator[tuple[int, bytes]]]) -> Iterator[tuple[int, int, bytes]]:
    """Merge runs of shared prefix lengths and strings, reading each only as far as the
    merge has come. Yields each string's run, the length of the prefix it shares with the
    one yielded before, and the string."""
    leaves = 1 << max(0, len(runs) - 1).bit_length()
    ended = (-1, b"")
    firsts = [next(run, ended) for run in runs] + [ended] * (leaves - len(runs))
    heads = [string for _, string in firsts]
    known = [min(n, 0) for n, _ in firsts]  # shared with the last winner; -1 once a run has ended

    def play(a: int, b: int) -> tuple[int, int]:
        """The winner and the loser."""
        if known[a] != known[b]:
            return (a, b) if known[a] > known[b] else (b, a)
        if known[a] < 0:
            return a, b
        x, y = heads[a], heads[b]
        n = common_prefix(x, y, known[a])
        if n == len(x) or n < len(y) and x[n] < y[n]:
            known[b] = n
            return a, b
        known[a] = n
        return b, a

    losers = [0] * leaves
    winners = [0] * leaves + list(range(leaves))
    for node in range(leaves - 1, 0, -1):
        winners[node], losers[node] = play(winners[2 * node], winners[2 * node + 1])
    best = winners[1] if leaves > 1 else 0
    while known[best] >= 0:
        yield best, known[best], heads[best]
        known[best], heads[best] = next(runs[best], ended)
        node = (best + leaves) >> 1
        while node:
            other = losers[node]
            if known[best] < known[other]:
                best, losers[node] = other, best
            elif known[best] == known[other]:
                best, losers[node] = play(best, other)
            node >>= 1
