"""Hashes of many spans of many texts at once, with numpy.

Texts are laid end to end in buffers of about a megabyte. A polynomial prefix
sum modulo 2^64 then gives the hash of any span in constant time.
"""

from __future__ import annotations

import numpy as np

BUFFER_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def buffers(texts, limit: int = BUFFER_BYTES):
    """Yield (row numbers, bytes, starts, ends): texts in UTF-8, each followed by one space.

    Null texts count as empty. A text longer than ``limit`` has a buffer of its own.
    """
    rows, parts, size = [], [], 0
    for row, text in enumerate(texts):
        part = text.encode("utf-8", "replace") if isinstance(text, str) else b""
        if parts and size + len(part) > limit:
            yield _joined(rows, parts)
            rows, parts, size = [], [], 0
        rows.append(row)
        parts.append(part)
        size += len(part) + 1
    if parts:
        yield _joined(rows, parts)


def _joined(rows, parts):
    lengths = np.fromiter(map(len, parts), np.int64, len(parts))
    ends = np.cumsum(lengths + 1) - 1
    data = np.frombuffer(b" ".join(parts) + b" ", np.uint8)
    return np.array(rows), data, ends - lengths, ends


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class SpanHash:
    """Hashes of spans of one buffer; equal bytes have equal hashes in every buffer."""

    _powers = np.ones(1, np.uint64)
    _inverses = np.ones(1, np.uint64)

    def __init__(self, data: np.ndarray):
        n = len(data) + 1
        if len(SpanHash._powers) < n:
            for name, base in (("_powers", BASE), ("_inverses", INVERSE)):
                steps = np.full(max(n, BUFFER_BYTES + 2), base, np.uint64)
                steps[0] = 1
                setattr(SpanHash, name, np.cumprod(steps, dtype=np.uint64))
        values = mixed(np.arange(1, 257, dtype=np.uint64))[data]
        self.sums = np.zeros(n, np.uint64)
        np.cumsum(values * SpanHash._powers[: n - 1], out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * SpanHash._inverses[starts])


def runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate(([False], mask, [False])).astype(np.int8)))
    return edges[::2], edges[1::2]


def byte_grams(data: np.ndarray, size: int, bits: int) -> np.ndarray:
    """A bucket of ``bits`` bits for each run of ``size`` bytes (at most 4), by its first byte."""
    n = max(0, len(data) - size + 1)
    code = np.full(n, size, np.uint32)
    for i in range(size):
        code = (code * np.uint32(0x01000193)) ^ data[i : i + n]
    return (code * np.uint32(0x9E3779B1)) >> np.uint32(32 - bits)


def fixed_grams(hashes: SpanHash, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` bytes of a buffer."""
    n = len(hashes.sums) - size
    return mixed((hashes.sums[size:] - hashes.sums[:n]) * SpanHash._inverses[:n]) if n > 0 else np.zeros(0, np.uint64)
