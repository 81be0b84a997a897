"""Binary fuse filters: static sets of 64-bit keys in about 9 bits a key, built once and never changed.

Every key has a slot in each of three neighbouring segments, and the XOR of the
slots' bytes is the key's fingerprint. A key of the set is always found; another
one is found with probability 1 / 256.
"""

from __future__ import annotations

import math

import numpy as np

SPREAD, STIR = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def _layout(keys: int) -> tuple[int, int]:
    """Segment length and number of starting segments for so many keys; the factors are the published ones for three slots."""
    n = max(keys, 2)
    length = 1 << max(2, min(18, math.floor(math.log(n) / math.log(3.33) + 2.25)))
    slots = n * max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(n)) + 8
    return length, max(1, math.ceil(slots / length) - 2)


def _places(keys: np.ndarray, seed: int, total: int) -> tuple[np.ndarray, np.ndarray]:
    """The three slots and the fingerprint of each key."""
    length, starts = _layout(total)
    h = (keys ^ (np.uint64(seed + 1) * SPREAD)) * STIR
    h = (h ^ (h >> np.uint64(32))) * SPREAD
    h ^= h >> np.uint64(29)
    first = ((h >> np.uint64(32)) * np.uint64(starts)) >> np.uint64(32)
    inner = np.stack([h, h >> np.uint64(18), (h * STIR) >> np.uint64(40)]) & np.uint64(length - 1)
    slots = (first + np.arange(3, dtype=np.uint64)[:, None]) * np.uint64(length) + inner
    return slots.astype(np.int64), ((h * SPREAD) >> np.uint64(56)).astype(np.uint8)


def build(keys: np.ndarray) -> tuple[int, int, bytes]:
    """The number of distinct keys, the seed that worked and the filter's bytes."""
    keys = np.unique(keys.astype(np.uint64))
    length, starts = _layout(len(keys))
    for seed in range(1000):
        slots, prints = _places(keys, seed, len(keys))
        if (order := _peel(slots, (starts + 2) * length)) is not None:
            table = np.zeros((starts + 2) * length, dtype=np.uint8)
            for own, free in reversed(order):
                # The free slot is still zero, so the XOR over all three leaves what it has to hold.
                table[free] = prints[own] ^ np.bitwise_xor.reduce(table[slots[:, own]], axis=0)
            return len(keys), seed, table.tobytes()
    raise RuntimeError(f"no seed gives a filter for {len(keys)} keys")


def _peel(slots: np.ndarray, size: int) -> list[tuple[np.ndarray, np.ndarray]] | None:
    """Layers of keys, each with a slot that no key of its own or a later layer shares; None if some keys stay entangled."""
    number = np.arange(slots.shape[1])
    uses, keys_at = np.zeros(size, dtype=np.int64), np.zeros(size, dtype=np.int64)
    for s in slots:
        np.add.at(uses, s, 1)
        np.bitwise_xor.at(keys_at, s, number)
    layers, left = [], slots.shape[1]
    free = np.flatnonzero(uses == 1)
    while len(free):
        own, at = np.unique(keys_at[free], return_index=True)
        layers.append((own, free[at]))
        left -= len(own)
        for s in slots[:, own]:
            np.subtract.at(uses, s, 1)
            np.bitwise_xor.at(keys_at, s, own)
        touched = np.unique(slots[:, own])
        free = touched[uses[touched] == 1]
    return None if left else layers


def may_contain(keys: np.ndarray, total: int, seed: int, table: bytes) -> np.ndarray:
    slots, prints = _places(keys.astype(np.uint64), seed, total)
    return np.bitwise_xor.reduce(np.frombuffer(table, dtype=np.uint8)[slots], axis=0) == prints
