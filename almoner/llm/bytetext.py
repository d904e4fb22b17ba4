"""Texts of an Arrow batch as byte arrays, cut and hashed without a Python loop per word.

Functions work on *slices*: some consecutive texts of a batch as one ``uint8``
array with the offsets of each text. White space means the six ASCII
characters 0x20 and 0x09 to 0x0D, letters A-Z are lower-cased where asked, and
all other bytes stay as they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19

SPACE = np.zeros(256, bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BYTE_CODES = np.random.default_rng(20240607).integers(1, 2**63, 256, dtype=np.uint64)
_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 2**64)
_powers = {}


def slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, row after the last, bytes, offsets) for runs of texts
    of about ``max_bytes`` together. A null text is empty; a longer text has
    a slice of its own and is never cut."""
    column = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, values = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(values, np.uint8) if values else np.zeros(0, np.uint8)
    i = 0
    while i < len(column):
        j = max(i + 1, int(np.searchsorted(ends, ends[i] + max_bytes, "right")) - 1)
        yield i, j, data[ends[i]:ends[j]], ends[i:j + 1] - ends[i]
        i = j


def _power_table(base: int, size: int) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64, kept and grown on demand."""
    table = _powers.get(base)
    if table is None or len(table) < size:
        size = max(size, SLICE_BYTES + 1)
        table = np.full(size, base, np.uint64)
        table[0] = 1
        table = _powers[base] = np.cumprod(table)
    return table


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that their low bits can index a table."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of each span ``data[start:end]``, equal for equal bytes."""
    codes = _BYTE_CODES[LOWER] if lower else _BYTE_CODES
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(codes[data] * _power_table(_MULTIPLIER, len(data) + 1)[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power_table(_INVERSE, len(data) + 1)[starts])


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words between white space, and each text's count of them."""
    solid = ~SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.empty(len(data), bool)
    before[:1], before[1:] = False, solid[:-1]
    starts = np.flatnonzero(solid & (~before | edge[:-1]))
    after = np.empty(len(data), bool)
    after[-1:], after[:-1] = False, solid[1:]
    ends = np.flatnonzero(solid & (~after | edge[1:])) + 1
    return starts, ends, np.diff(np.searchsorted(starts, offsets))


def sums_by_text(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sums of consecutive runs of ``values``, ``counts`` long each (0 for an empty run)."""
    total = np.concatenate([np.zeros(1, values.dtype), np.cumsum(values)])
    ends = np.cumsum(counts)
    return total[ends] - total[ends - counts]
