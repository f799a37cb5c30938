"""Phrases and their counts as a weighted acyclic automaton over words.

Phrases that end alike share states, and every state knows how many phrases it leads to. Adding these numbers up along a
path gives a phrase's rank in sorted order, under which its count is stored, so counts don't keep states apart.
"""

from __future__ import annotations

import heapq
import pickle
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

Phrase = tuple[str, ...] | tuple[bytes, ...]


class CountAutomaton:
    """Built in one pass over sorted `(phrase, count)` pairs."""

    def __init__(self, items: Iterable[tuple[Phrase, int]] = ()) -> None:
        self.arcs: list[dict[str | bytes, int]] = []      # per state: word -> next state, in sorted order
        self.accepts: list[bool] = []
        self.sizes: list[int] = []                # per state: how many phrases lead on from here, its own end included
        self.counts: list[int] = []
        known: dict[tuple, int] = {}
        path: list[tuple[dict[str, int], bool]] = [({}, False)]    # the states of the last phrase, still open
        last: Phrase = ()
        for phrase, count in items:
            shared = 0
            while shared < min(len(last), len(phrase)) and last[shared] == phrase[shared]:
                shared += 1
            self._close(path, last, shared, known)
            path.extend(({}, False) for _ in phrase[shared:])
            path[-1] = (path[-1][0], True)
            self.counts.append(count)
            last = phrase
        self._close(path, last, 0, known)
        self.start = self._state(*path[0], known)

    def _close(self, path: list[tuple[dict[str, int], bool]], last: Phrase, keep: int, known: dict[tuple, int]) -> None:
        """Fix the open states beyond the first `keep` words: no later phrase can change them."""
        while len(path) > keep + 1:
            state = self._state(*path.pop(), known)
            path[-1][0][last[len(path) - 1]] = state

    def _state(self, arcs: dict[str, int], accepts: bool, known: dict[tuple, int]) -> int:
        key = (accepts, *arcs.items())
        if key not in known:
            known[key] = len(self.arcs)
            self.arcs.append(arcs)
            self.accepts.append(accepts)
            self.sizes.append(accepts + sum(self.sizes[state] for state in arcs.values()))
        return known[key]

    def __iter__(self) -> Iterator[tuple[Phrase, int]]:
        """All phrases in sorted order, each with its count."""
        counts = iter(self.counts)
        stack: list[tuple[Phrase, int]] = [((), self.start)]
        while stack:
            phrase, state = stack.pop()
            if self.accepts[state]:
                yield phrase, next(counts)
            stack.extend(((*phrase, word), after) for word, after in reversed(self.arcs[state].items()))

    def compose(self, wanted: CountAutomaton) -> Iterator[tuple[Phrase, int]]:
        """The counts of those phrases that `wanted` accepts too; both are walked at once, shared beginnings only once."""
        stack: list[tuple[Phrase, int, int, int]] = [((), self.start, wanted.start, 0)]
        while stack:
            phrase, state, other, rank = stack.pop()
            if self.accepts[state] and wanted.accepts[other]:
                yield phrase, self.counts[rank]
            if len(wanted.arcs[other]) == 0:
                continue
            rank += self.accepts[state]
            for word, after in self.arcs[state].items():
                if word in wanted.arcs[other]:
                    stack.append(((*phrase, word), after, wanted.arcs[other][word], rank))
                rank += self.sizes[after]

    def to_bytes(self) -> bytes:
        return pickle.dumps((self.arcs, self.accepts, self.sizes, self.counts, self.start), protocol=5)

    @classmethod
    def from_bytes(cls, data: bytes) -> CountAutomaton:
        out = cls.__new__(cls)
        out.arcs, out.accepts, out.sizes, out.counts, out.start = pickle.loads(data)
        return out


def union(automata: Iterable[CountAutomaton], least: int = 1) -> CountAutomaton:
    """One automaton with the summed counts of all; phrases that sum up to less than `least` are left out."""
    merged = groupby(heapq.merge(*automata, key=itemgetter(0)), key=itemgetter(0))
    sums = ((phrase, sum(count for _, count in same)) for phrase, same in merged)
    return CountAutomaton((phrase, n) for phrase, n in sums if n >= least)
