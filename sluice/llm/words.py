"""Words of a text as 64-bit ids, for operators that compare texts word by word.

Words are the runs of characters other than space, tab, line feed, vertical tab, form
feed and carriage return.  All of these are single bytes in UTF-8, so texts travel to
the tasks as binary columns and are never decoded: word bounds and ids come from a few
vector operations over the bytes of a text.  Two different words share an id with a
chance of about one in 2**64.
"""

from __future__ import annotations

import numpy as np

SEED = 20_231
POWER = np.uint64(0x9E3779B97F4A7C15)


def _byte_codes(fold_case: bool) -> np.ndarray:
    """A random 64-bit code for every byte value; A-Z take the codes of a-z if folded."""
    codes = np.random.default_rng(SEED).integers(0, 2**64, 256, np.uint64)
    if fold_case:
        codes[65:91] = codes[97:123]
    return codes


EXACT, FOLDED = _byte_codes(False), _byte_codes(True)
SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])


class _Powers:
    """Powers of an odd number modulo 2**64 and their inverses, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def of(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < length:
            size = max(length, 2 * len(self.up), 1 << 16)
            inverse = np.uint64(pow(int(POWER), -1, 2**64))
            self.up, self.down = (np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64),
                                                                         np.full(size - 1, x, np.uint64)]))
                                  for x in (POWER, inverse))
        return self.up, self.down


_POWERS = _Powers()


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole value (a bijection)."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte offsets of the words in a text given as an array of bytes."""
    edge = np.ones(len(data) + 2, bool)
    edge[1:-1] = SPACE[data]
    cuts = np.flatnonzero(edge[1:] != edge[:-1])
    return cuts[::2], cuts[1::2]


def word_ids(data: np.ndarray, codes: np.ndarray = EXACT) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, start offsets and end offsets of the words in a text given as bytes."""
    starts, ends = word_bounds(data)
    up, down = _POWERS.of(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(codes[data] * up[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts]), starts, ends


def span_hashes(ids: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the ids from each start up to its end."""
    up, down = _POWERS.of(len(ids) + 1)
    sums = np.zeros(len(ids) + 1, np.uint64)
    np.cumsum(mix(ids) * up[:len(ids)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def windows(ids: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every run of ``size`` consecutive ids, in order.

    Hashes of runs of 1, 2, 4, ... ids are combined by the binary digits of ``size``,
    so the number of vector operations grows with the logarithm of the size.
    """
    n = len(ids) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total, done, weight, part, step, factor = np.zeros(n, np.uint64), 0, 1, ids, 1, int(POWER)
    while True:
        if size & step:
            total += np.uint64(weight) * part[done:done + n]
            weight, done = weight * factor % 2**64, done + step
        if done == size:
            return mix(total)
        part = part[:-step] + np.uint64(factor) * part[step:]
        factor, step = factor * factor % 2**64, step * 2


def text_bytes(column) -> list[np.ndarray]:
    """The texts of an Arrow binary column as arrays of bytes, without copies; null is empty."""
    import pyarrow as pa

    offsets = np.frombuffer(column.buffers()[1], np.int64 if pa.types.is_large_binary(column.type) else np.int32,
                            len(column) + 1, column.offset * (8 if pa.types.is_large_binary(column.type) else 4))
    data = column.buffers()[2]
    data = np.empty(0, np.uint8) if data is None else np.frombuffer(data, np.uint8)
    there = column.is_valid().to_numpy(zero_copy_only=False)
    return [data[a:b] if ok else data[:0] for a, b, ok in zip(offsets[:-1], offsets[1:], there)]
