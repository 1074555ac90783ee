"""Rolling hashes over all byte windows of a text, as array operations.

The hash of bytes x[i:j] is the sum of T[x[m]] * B**(i-m) modulo 2**64, with a random
number T for each byte value and an odd base B. It does not depend on where the bytes
stand, and running sums give it for any range.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes that are hashed at a time, which bounds the memory.
BLOCK = 1 << 20
BYTE_VALUES = np.random.default_rng(20_240_501).integers(1, 1 << 63, 256).astype(np.uint64) * np.uint64(2) + np.uint64(1)
BASE = 0x9E3779B97F4A7C15


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


UP = _powers(BASE, BLOCK + 4096)
DOWN = _powers(pow(BASE, -1, 1 << 64), BLOCK + 4096)


def joined_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in one array, and the offsets of the texts in it; null is empty."""
    array = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(array.buffers()[1], np.int64)[array.offset:array.offset + len(array) + 1]
    data = np.frombuffer(array.buffers()[2] or b"", np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def running_sums(block: np.ndarray) -> np.ndarray:
    """Sums from which ``range_hashes`` takes the hash of any range of ``block``."""
    return np.concatenate((np.zeros(1, np.uint64), np.cumsum(BYTE_VALUES[block] * DOWN[:len(block)], dtype=np.uint64)))


def range_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return scramble((sums[ends] - sums[starts]) * UP[starts])


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The hash of each range of ``data``; ranges are in order, don't overlap and may have any length."""
    out, i = np.empty(len(starts), np.uint64), 0
    while i < len(starts):
        a = int(starts[i])
        j = int(np.searchsorted(ends, a + BLOCK, "right"))
        if j > i:
            out[i:j] = range_hashes(running_sums(data[a:ends[j - 1]]), starts[i:j] - a, ends[i:j] - a)
        else:  # one range longer than a block
            j = i + 1
            parts = (int(running_sums(data[b:min(b + BLOCK, ends[i])])[-1]) * pow(BASE, a - b, 1 << 64)
                     for b in range(a, int(ends[i]), BLOCK))
            out[i:j] = scramble(np.array([sum(parts) % (1 << 64)], np.uint64))
        i = j
    return out


def window_hashes(sums: np.ndarray, width: int) -> np.ndarray:
    """The hash of every run of ``width`` bytes."""
    return scramble((sums[width:] - sums[:-width]) * UP[:len(sums) - width])


def scramble(hashes: np.ndarray) -> np.ndarray:
    """Spread each hash over all its bits."""
    hashes = (hashes ^ hashes >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ hashes >> np.uint64(32)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` values in a row."""
    least, span = values, 1
    while span * 2 <= width:
        least, span = np.minimum(least[:-span], least[span:]), span * 2
    count = len(values) - width + 1
    return np.minimum(least[:count], least[width - span:width - span + count])
