"""Counts of n-grams in a compact trie level: the contexts, and behind each one what follows it.

An n-gram is one number: its context, then its last element in the lowest bits. Contexts and
the pointers to their followers are rising numbers, kept in Elias-Fano form. A look-up finds
the context, then searches for the last element among that context's followers only.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

#: Look-ups that are worked on at a time, which bounds their memory.
SLICE = 1 << 16
#: Steps of a quantised frequency for each doubling, so that it is off by 0.04% at most.
STEPS = 1024


def first_not_below(values: np.ndarray, wanted: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Per look-up, the first place from ``start`` on that holds ``wanted`` or more; ``end`` if none does. Each range is sorted."""
    while (unsure := np.flatnonzero(start < end)).size:
        middle = (start[unsure] + end[unsure]) >> 1
        below = values[middle] < wanted[unsure]
        start[unsure[below]] = middle[below] + 1
        end[unsure[~below]] = middle[~below]
    return start


@lru_cache(maxsize=1)
def places_of_ones() -> np.ndarray:
    """For every 16 bits, the places of their ones in ascending order, then those of their zeros."""
    bits = np.arange(1 << 16)[:, None] >> np.arange(16) & 1
    return np.argsort(1 - bits, axis=1, kind="stable").astype(np.uint8)


class RisingNumbers:
    """Sorted whole numbers in Elias-Fano form.

    The low bits are stored as they are. The high bits are a row of bits in which each number
    is a one, and each step of the high part by one is a zero: two or three bits a number.
    """

    def __init__(self, values: np.ndarray):
        self.size = len(values)
        apart = int(values[-1]) // self.size if self.size else 0
        kind = next(k for k in (np.uint8, np.uint16, np.uint32, np.uint64) if apart < 1 << (8 * np.dtype(k).itemsize))
        self.shift = np.uint64(min(8 * np.dtype(kind).itemsize, 63))
        self.low = (values & np.uint64((1 << int(self.shift)) - 1)).astype(kind)
        high = (values >> self.shift).astype(np.int64)
        self.highest = int(high[-1]) if self.size else 0
        bits = np.zeros(-(-(self.highest + self.size + 1) // 16) * 16, bool)
        bits[high + np.arange(self.size)] = True
        self.bits = np.packbits(bits, bitorder="little").view("<u2")
        # How many ones, and how many zeros, stand before each 16 bits.
        self.ones = np.concatenate(([0], np.cumsum(np.bitwise_count(self.bits), dtype=np.int32)))
        self.zeros = (np.arange(len(self.ones)) * 16 - self.ones).astype(np.int32)
        self.ones = self.ones.astype(np.int32)

    def place(self, number: np.ndarray, one: bool) -> np.ndarray:
        """Where in the row of bits the one, or the zero, with this number (from 0) stands."""
        before = self.ones if one else self.zeros
        word = np.searchsorted(before, number.astype(np.int32), "right") - 1
        bits = self.bits[word]
        return word * 16 + places_of_ones()[bits if one else ~bits, number - before[word]]

    def at(self, index: np.ndarray) -> np.ndarray:
        """The numbers with these indices."""
        return (self.place(index, True) - index).astype(np.uint64) << self.shift | self.low[index]

    def successor(self, wanted: np.ndarray) -> np.ndarray:
        """The index of the first number that is not below each of ``wanted``; ``size`` if there is none."""
        high = (wanted >> self.shift).astype(np.int64)
        inside = np.minimum(high, self.highest)
        # Numbers with this high part stand between two zeros.
        end = self.place(inside, False) - inside
        start = np.where(inside > 0, self.place(np.maximum(inside - 1, 0), False) - inside + 1, 0)
        found = first_not_below(self.low, wanted & np.uint64((1 << int(self.shift)) - 1), start, end)
        return np.where(high > self.highest, self.size, found)


def quantised(counts: np.ndarray) -> np.ndarray:
    """Frequencies, 1 or more, as 16 bits on a scale of equal ratios."""
    return (np.rint(np.log2(counts) * STEPS) + 1).astype(np.uint16)


def frequencies(codes: np.ndarray) -> np.ndarray:
    """Undo ``quantised``; 0 stands for an n-gram that never occurs."""
    return np.where(codes > 0, np.exp2((codes.astype(float) - 1) / STEPS), 0.0)


class TrieLevel:
    """What is known of n-grams of one length: ``values``, 1 or more, by distinct ascending ``keys``.

    The lowest ``last_bits`` bits of a key, 32 at most, are the last element.
    """

    def __init__(self, keys: np.ndarray, values: np.ndarray, last_bits: int):
        self.last_bits, self.values = np.uint64(last_bits), values
        contexts = keys >> self.last_bits
        first = np.flatnonzero(np.diff(contexts, prepend=contexts[:1] + np.uint64(1)))
        self.contexts = RisingNumbers(contexts[first])
        self.pointers = RisingNumbers(np.append(first, len(keys)).astype(np.uint64))
        self.last = (keys & np.uint64((1 << last_bits) - 1)).astype(np.uint8 if last_bits <= 8 else np.uint32)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The values of ascending ``keys``; 0 for those that the trie does not hold."""
        found = np.zeros(len(keys), self.values.dtype)
        for at in range(0, len(keys) if len(self.values) else 0, SLICE):
            part = keys[at:at + SLICE]
            asked, which = np.unique(part >> self.last_bits, return_inverse=True)
            context = np.minimum(self.contexts.successor(asked), self.contexts.size - 1)
            known = self.contexts.at(context) == asked
            start, end = (self.pointers.at(context + i).astype(np.int64) for i in (0, 1))
            end = np.where(known, end, start)[which]
            last = (part & np.uint64((1 << int(self.last_bits)) - 1)).astype(self.last.dtype)
            place = first_not_below(self.last, last, start[which], end.copy())
            hit = np.flatnonzero(place < end)
            hit = hit[self.last[place[hit]] == last[hit]]
            found[at + hit] = self.values[place[hit]]
        return found
