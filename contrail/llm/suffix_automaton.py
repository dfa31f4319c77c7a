"""Generalised suffix automata over words, which read many stretches of text at once.

A suffix automaton is the smallest graph that reads every run of consecutive
words of the sequences it was built from.  Building takes time in proportion to
their length.  For matching, its edges become one sorted array.  Texts are
cut into short stretches that advance together, one word per step; each carries
along the longest run of words that ends there and also stands in a sequence.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

#: Words in each of the stretches that are read side by side.
_STRETCH = 128


class SuffixAutomaton:
    """Reads every run of consecutive words of ``sequences`` (arrays of 64-bit word hashes)."""

    def __init__(self, sequences: Iterable[np.ndarray]):
        self._next: list[dict[int, int]] = [{}]
        self._link = [-1]
        self._length = [0]
        for sequence in sequences:
            last = 0
            for word in sequence.tolist():
                last = self._extend(last, word)
        edges = [(s, w, t) for s, row in enumerate(self._next) for w, t in row.items()]
        sources = np.array([e[0] for e in edges], np.int64)
        words = np.array([e[1] for e in edges], np.uint64)
        self.vocabulary, codes = np.unique(words, return_inverse=True)
        keys = sources * max(1, len(self.vocabulary)) + codes
        order = np.argsort(keys)
        self._keys = keys[order]
        self._targets = np.array([e[2] for e in edges], np.int64)[order]
        #: For each state, the one of its longest proper suffix elsewhere, and the length of its longest run.
        self.link = np.maximum(np.array(self._link, np.int64), 0)
        self.length = np.array(self._length, np.int64)

    def _extend(self, last: int, word: int) -> int:
        """Append ``word`` to the sequence that ends in state ``last``; return its new last state."""
        nexts, link, length = self._next, self._link, self._length
        known = nexts[last].get(word)
        if known is not None and length[known] == length[last] + 1:
            return known
        if known is None:
            state = len(nexts)
            nexts.append({})
            link.append(0)
            length.append(length[last] + 1)
            at = last
            while at >= 0 and word not in nexts[at]:
                nexts[at][word] = state
                at = link[at]
            if at >= 0:
                link[state] = self._split(at, word)
            return state
        return self._split(last, word)

    def _split(self, at: int, word: int) -> int:
        """The state whose longest run is that of ``at`` plus ``word``, cloned from a longer one if need be."""
        nexts, link, length = self._next, self._link, self._length
        target = nexts[at][word]
        if length[target] == length[at] + 1:
            return target
        clone = len(nexts)
        nexts.append(dict(nexts[target]))
        link.append(link[target])
        length.append(length[at] + 1)
        link[target] = clone
        while at >= 0 and nexts[at].get(word) == target:
            nexts[at][word] = clone
            at = link[at]
        return clone

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k not in ("_next", "_link", "_length")}

    def encode(self, hashes: np.ndarray) -> np.ndarray:
        """Each word's place in the automaton's vocabulary, or -1."""
        if not len(self.vocabulary):
            return np.full(len(hashes), -1, np.int64)
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == hashes, at, -1)

    def matches(self, codes: np.ndarray, first: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
        """For each word, the state and length of the longest known run that ends with it, of ``longest`` words at most.

        ``first`` marks words that begin a text; runs do not reach back beyond them.
        """
        count, lead = -(-len(codes) // _STRETCH), longest - 1
        pad = (lead, count * _STRETCH - len(codes))
        codes = np.pad(codes, pad, constant_values=-1)
        restart = np.pad(first, pad, constant_values=True) | (codes < 0)
        states, lengths = np.zeros((2, count, _STRETCH), np.int64)
        state, length = np.zeros((2, count), np.int64)
        begin = np.arange(count) * _STRETCH
        for step in range(lead + _STRETCH if count else 0):  # each stretch starts early enough for a whole run
            word, anew = codes[begin + step], restart[begin + step]
            state[anew] = length[anew] = 0
            waiting = np.flatnonzero(word >= 0)
            while len(waiting):
                keys = state[waiting] * len(self.vocabulary) + word[waiting]
                at = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
                found = self._keys[at] == keys
                state[waiting[found]] = self._targets[at[found]]
                length[waiting[found]] += 1
                waiting = waiting[~found]  # these go on with a shorter run; the empty one knows every word
                state[waiting] = self.link[state[waiting]]
                length[waiting] = self.length[state[waiting]]
            over = np.flatnonzero(length > longest)
            shorter = self.link[state[over]]
            state[over] = np.where(self.length[shorter] >= longest, shorter, state[over])
            length[over] = longest
            if step >= lead:
                states[:, step - lead], lengths[:, step - lead] = state, length
        size = len(codes) - sum(pad)
        return states.ravel()[:size], lengths.ravel()[:size]
