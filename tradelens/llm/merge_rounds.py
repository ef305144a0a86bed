"""Byte-pair merges on many words at once, in rounds over flat numpy arrays.

All symbols of all distinct words lie in one array. A round looks up the rank of every
neighbouring pair, takes the smallest per word, merges its leftmost place in all words at
the same time, and closes the gaps. Words without a known pair leave the arrays. Where no
pair with the merged symbol ranks before the merge, order can't matter and the round merges
every place of the pair in the word.
"""

from __future__ import annotations

import numpy as np

NONE = np.int32(2**31 - 1)


class PairRanks:
    """Rank and merged symbol of pairs of symbols, in a hash table of parallel arrays."""

    def __init__(self, left: np.ndarray, right: np.ndarray, rank: np.ndarray, merged: np.ndarray):
        keys = left.astype(np.uint64) << np.uint64(32) | right.astype(np.uint64)
        self.bits = max(4, int(4 * max(len(keys), 1)).bit_length())
        self.keys = np.full(1 << self.bits, 2**64 - 1, np.uint64)
        self.rank = np.full(1 << self.bits, NONE, np.int32)
        self.merged = np.zeros(1 << self.bits, np.int32)
        best = np.full(int(max(left.max(initial=0), right.max(initial=0), merged.max(initial=0))) + 1, NONE, np.int64)
        np.minimum.at(best, left, rank)
        np.minimum.at(best, right, rank)
        free = best[merged] > rank
        self.free = np.zeros(1 << self.bits, bool)
        waiting, self.probes = np.arange(len(keys)), 0
        while len(waiting):
            slot = self._slot(keys[waiting], self.probes)
            empty = self.keys[slot] == 2**64 - 1
            self.keys[slot[empty]] = keys[waiting[empty]]
            mine = self.keys[slot] == keys[waiting]
            for into, values in ((self.rank, rank), (self.merged, merged), (self.free, free)):
                into[slot[mine]] = values[waiting[mine]]
            waiting, self.probes = waiting[~mine], self.probes + 1

    def _slot(self, keys: np.ndarray, probe: int) -> np.ndarray:
        return ((keys * np.uint64(0x9E3779B97F4A7C15) ^ keys >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(64 - self.bits)).astype(np.int64) + probe & (1 << self.bits) - 1

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The slot of each pair, or -1."""
        keys = left.astype(np.uint64) << np.uint64(32) | right.astype(np.uint64)
        slot = self._slot(keys, 0)
        held = self.keys[slot]
        found = np.where(held == keys, slot, -1)
        open_ = np.flatnonzero((held != keys) & (held != 2**64 - 1))
        for probe in range(1, self.probes):
            if not len(open_):
                break
            slot = self._slot(keys[open_], probe)
            held = self.keys[slot]
            hit = held == keys[open_]
            found[open_[hit]] = slot[hit]
            open_ = open_[~hit & (held != 2**64 - 1)]
        return found


def merge(symbols: np.ndarray, begin: np.ndarray, pairs: PairRanks) -> tuple[np.ndarray, np.ndarray]:
    """Merge each word symbols[begin[i]:begin[i + 1]] to the end. Returns (symbols, begin) alike."""
    n = len(begin) - 1
    word = np.repeat(np.arange(n), np.diff(begin))
    symbols = symbols.astype(np.int64)
    slot = np.full(len(symbols), -1)
    fresh = np.arange(len(symbols))
    done_words, done_symbols = [], []
    while len(symbols):
        # ranks of the pairs that the last round changed; a pair needs its right neighbour in the same word
        fresh = fresh[fresh < len(symbols) - 1]
        inner = word[fresh] == word[fresh + 1]
        slot[fresh] = -1
        fresh = fresh[inner]
        slot[fresh] = pairs.find(symbols[fresh], symbols[fresh + 1])
        slot[-1] = -1
        rank = np.where(slot >= 0, pairs.rank[slot], NONE)
        starts = np.flatnonzero(np.concatenate(([True], word[1:] != word[:-1])))
        sizes = np.diff(np.append(starts, len(word)))
        least = np.minimum.reduceat(rank, starts)
        ended = np.repeat(least == NONE, sizes)
        hit = np.flatnonzero((rank == np.repeat(least, sizes)) & ~ended)
        # leftmost hit of each word, and all hits where order can't matter, every other one in a run
        first = np.concatenate(([True], word[hit[1:]] != word[hit[:-1]])) if len(hit) else np.zeros(0, bool)
        run = np.concatenate(([True], np.diff(hit) != 1)) if len(hit) else first
        place = np.arange(len(hit)) - np.flatnonzero(run)[np.cumsum(run) - 1] if len(hit) else hit
        leader_free = pairs.free[slot[hit]]
        hit = hit[first | leader_free & (place % 2 == 0) & _same_as_first(slot[hit], first)]
        symbols[hit] = pairs.merged[slot[hit]]
        keep = ~ended
        keep[hit + 1] = False
        if ended.any():
            done_words.append(word[ended])
            done_symbols.append(symbols[ended])
        changed = np.zeros(len(symbols), bool)
        changed[hit] = True
        changed[np.maximum(hit - 1, 0)] = True
        before = hit - 1
        before = before[before >= 0]
        # the left neighbour may itself be the dropped half of another merge; then its start changed anyway
        changed[before[~keep[before]] - 1] = True
        symbols, word, slot, fresh = symbols[keep], word[keep], slot[keep], np.flatnonzero(changed[keep])
    if not done_words:
        return symbols, np.zeros(n + 1, np.int64)
    word, symbols = np.concatenate(done_words), np.concatenate(done_symbols)
    by = np.argsort(word, kind="stable")
    return symbols[by], np.concatenate(([0], np.cumsum(np.bincount(word, minlength=n))))


def _same_as_first(slot: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Whether a hit is the same pair as the first hit of its word."""
    return slot == slot[np.flatnonzero(first)[np.cumsum(first) - 1]] if len(slot) else first


def gather(values: np.ndarray, begin: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lists values[begin[i]:begin[i + 1]] for i in ``chosen``, end to end, and where each begins."""
    size = np.diff(begin)[chosen]
    at = np.concatenate(([0], np.cumsum(size)))
    return values[np.arange(at[-1]) + np.repeat(begin[:-1][chosen] - at[:-1], size)], at
