"""Sorted runs of suffixes: front coding, and merging by loser trees that never re-compare known prefixes."""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def common_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """Length of the common prefix of two strings that agree in the first ``known`` bytes."""
    end = min(len(a), len(b))
    differing = int.from_bytes(a[known:end]) ^ int.from_bytes(b[known:end])
    return end - (differing.bit_length() + 7) // 8


def front_code(run: list[bytes]) -> tuple[bytes, np.ndarray, np.ndarray]:
    """What each string of a sorted run adds to the prefix it shares with the one before: (bytes, lengths, shared)."""
    shared = [0] * min(1, len(run)) + [common_prefix(a, b) for a, b in zip(run, run[1:])]
    rest = [s[n:] for s, n in zip(run, shared)]
    return b"".join(rest), np.array([len(r) for r in rest], np.uint32), np.array(shared, np.uint32)


def read_run(data: bytes, lengths: np.ndarray, shared: np.ndarray) -> tuple[list[bytes], list[int]]:
    """The strings of a front-coded run, and the prefix each shares with the one before."""
    out, last, at = [], b"", 0
    for length, n in zip(lengths.tolist(), shared.tolist()):
        last = last[:n] + data[at:at + length]
        at += length
        out.append(last)
    return out, shared.tolist()


def merge_runs(runs: list[tuple[list[bytes], list[int]]]) -> Iterator[tuple[int, int, int]]:
    """Merge sorted runs: yields (run, place in it, prefix shared with the string before).

    Each string in the tree carries the length of the prefix it shares with the last winner.
    Of two, the one that shares more comes first; only if both share as much are they
    compared, and only behind that prefix.
    """
    count = len(runs)
    if not count:
        return
    heads = [r[0][0] if r[0] else None for r in runs]
    place, shared = [0] * count, [0] * count

    def beats(a: int, b: int) -> bool:
        """Whether run ``a`` comes before run ``b``; the loser then carries what it shares with the winner."""
        if heads[a] is None or heads[b] is None:
            return heads[b] is None
        if shared[a] != shared[b]:
            return shared[a] > shared[b]
        n = common_prefix(heads[a], heads[b], shared[a])
        first = heads[a][n:n + 1] < heads[b][n:n + 1] or (heads[a][n:n + 1] == heads[b][n:n + 1] and a < b)
        shared[b if first else a] = n
        return first

    losers, winners = [0] * count, [0] * count + list(range(count))
    for node in range(count - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if beats(a, b) else (b, a)
    winner = winners[1] if count > 1 else 0
    while heads[winner] is not None:
        yield winner, place[winner], shared[winner]
        strings, prefixes = runs[winner]
        place[winner] = at = place[winner] + 1
        heads[winner], shared[winner] = (strings[at], prefixes[at]) if at < len(strings) else (None, 0)
        node = (winner + count) >> 1
        while node:
            if not beats(winner, losers[node]):
                winner, losers[node] = losers[node], winner
            node >>= 1


def pack(value: object) -> bytes:
    """A compressed copy of anything picklable, with its length in front."""
    data = pickle.dumps(value, protocol=5)
    return len(data).to_bytes(8) + pa.compress(data, "zstd", asbytes=True)


def unpack(data: bytes) -> object:
    return pickle.loads(pa.decompress(data[8:], int.from_bytes(data[:8]), "zstd", asbytes=True))
