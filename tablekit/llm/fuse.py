"""Binary-fuse filters: compact immutable sets of 64-bit keys that may err only towards "present".

A key's one-byte fingerprint equals the xor of three table cells, one in each of three neighbouring
segments.  An absent key passes with a chance of 1 in 256.  A filter takes about 9 bits per key.
"""

from __future__ import annotations

import numpy as np

from tablekit.llm.common import mixed

_HEADER = np.dtype([("seed", "<u8"), ("segments", "<u4"), ("length", "<u4")])


def _places(keys: np.ndarray, seed: int, segments: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The three cells (3 x n) and the fingerprint of every key."""
    h = mixed(keys.astype(np.uint64) + np.uint64(seed))
    first = ((h >> np.uint64(32)) * np.uint64(segments)) >> np.uint64(32)
    low = mixed(h + np.uint64(1))
    within = [(low >> np.uint64(21 * i)) & np.uint64(length - 1) for i in range(3)]
    cells = np.stack([(first + np.uint64(i)) * np.uint64(length) + within[i] for i in range(3)]).astype(np.int64)
    return cells, (h & np.uint64(255)).astype(np.uint8)


def build_filter(keys: np.ndarray) -> bytes:
    """Filter over ``keys`` (64-bit integers; repeats and an empty array are fine)."""
    keys = np.unique(keys.astype(np.uint64))
    n = len(keys)
    length = 1 << max(2, min(18, int(np.log(max(n, 2)) / np.log(3.33) + 2.25)))
    room = max(1.125, 0.875 + 0.25 * np.log(1e6) / np.log(max(n, 2))) * n
    segments = max(1, int(np.ceil(room / length)) - 2)
    for seed in range(1, 1000):
        if seed % 10 == 0:
            segments += 1 + segments // 10
        seed = int(mixed(np.array([seed]))[0])
        cells, marks = _places(keys, seed, segments, length)
        size = (segments + 2) * length
        # Peel: a key that is alone in a cell can be settled last; taking it away frees others.
        uses, keys_in = np.bincount(cells.ravel(), minlength=size), np.zeros(size, np.int64)
        for row in cells:
            np.bitwise_xor.at(keys_in, row, np.arange(n))
        alone, rounds = np.flatnonzero(uses == 1), []
        while len(alone):
            who, at = np.unique(keys_in[alone], return_index=True)
            rounds.append((who, alone[at]))
            gone = cells[:, who]
            np.subtract.at(uses, gone.ravel(), 1)
            np.bitwise_xor.at(keys_in, gone.ravel(), np.tile(who, 3))
            alone = np.unique(gone)
            alone = alone[uses[alone] == 1]
        if sum(len(who) for who, _ in rounds) < n:
            continue
        table = np.zeros(size, np.uint8)
        for who, own in reversed(rounds):
            at = cells[:, who]
            table[own] = marks[who] ^ table[at[0]] ^ table[at[1]] ^ table[at[2]]
        return np.array([(seed, segments, length)], _HEADER).tobytes() + table.tobytes()
    raise RuntimeError("no filter found for these keys")


def might_contain(filter_: bytes, keys: np.ndarray) -> np.ndarray:
    """Whether each key may be in the set; never False for a key that is."""
    seed, segments, length = np.frombuffer(filter_, _HEADER, 1)[0].item()
    table = np.frombuffer(filter_, np.uint8, offset=_HEADER.itemsize)
    cells, marks = _places(keys, seed, segments, length)
    return table[cells[0]] ^ table[cells[1]] ^ table[cells[2]] == marks
