"""Texts of an Arrow batch as flat numpy arrays.

A block holds the UTF-8 bytes of some whole texts end to end.  Words, their
hashes and their owners are then arrays too, so a task works on millions of
words without making a Python object for each.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

# Texts are grouped into blocks of about this many bytes; a longer text is a
# block of its own.
BLOCK_BYTES = 1 << 20

_STEP = 4096
_FACTOR = 0x9E3779B97F4A7C15 | 3


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit moves all output bits."""
    x = values.astype(np.uint64)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base & 0xFFFFFFFFFFFFFFFF, np.uint64)
    if count:
        out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64))
_INVERSE = pow(_FACTOR, -1, 1 << 64)
_LOW, _LOW_INVERSE = _powers(_FACTOR, _STEP), _powers(_INVERSE, _STEP)

#: The ASCII white space that ends a word: space and 0x09 to 0x0D.
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

_TO_LOWER = np.arange(256, dtype=np.uint8)
_TO_LOWER[65:91] += 32


@dataclass
class Block:
    """Some whole texts: ``data`` their bytes, text ``i`` being
    ``data[bounds[i]:bounds[i + 1]]``; ``first`` is the batch row of text 0."""

    first: int
    data: np.ndarray
    bounds: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.bounds) - 1

    def lowered(self) -> Block:
        """The same texts with A to Z in lower case."""
        return Block(self.first, _TO_LOWER[self.data], self.bounds)

    @cached_property
    def _sums(self) -> np.ndarray:
        size = len(self.data)
        padded = np.zeros(-(-size // _STEP) * _STEP, np.uint64)
        padded[:size] = _BYTE_VALUE[self.data]
        grid = padded.reshape(-1, _STEP)
        grid *= _LOW
        grid *= _powers(pow(_FACTOR, _STEP, 1 << 64), len(grid))[:, None]
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(padded[:size], out=sums[1:])
        return sums

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each byte span; equal bytes have equal hashes."""
        back = _powers(pow(_INVERSE, _STEP, 1 << 64), len(self.data) // _STEP + 1)
        value = self._sums[ends] - self._sums[starts]
        value *= _LOW_INVERSE[starts % _STEP]
        value *= back[starts // _STEP]
        value += (ends - starts).astype(np.uint64)
        return mix(value)

    def spans(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Runs of bytes where ``inside`` holds, never across texts: starts,
        ends, and ``rows + 1`` bounds that tell which runs each text has."""
        size = len(self.data)
        edge = np.zeros(size + 1, bool)
        edge[self.bounds] = True
        before = np.empty(size, bool)
        before[:1] = True
        np.logical_not(inside[:-1], out=before[1:])
        starts = np.flatnonzero(inside & (before | edge[:-1]))
        after = np.empty(size, bool)
        after[-1:] = True
        np.logical_not(inside[1:], out=after[:-1])
        ends = np.flatnonzero(inside & (after | edge[1:])) + 1
        return starts, ends, np.searchsorted(starts, self.bounds)

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``spans`` of the words between ASCII white space."""
        return self.spans(~IS_SPACE[self.data])


def owners(bounds: np.ndarray) -> np.ndarray:
    """For runs with these per-text bounds, the text each belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def blocks(column: pa.Array, size: int = BLOCK_BYTES) -> Iterator[Block]:
    """Whole texts of an Arrow string column in row order, NULL as empty."""
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    if not len(column):
        return
    _, at, data = column.buffers()
    bounds = np.frombuffer(at, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(bounds, bounds[row] + size, "right")) - 1
        end = min(max(end, row + 1), len(column))
        yield Block(row, data[bounds[row] : bounds[end]], bounds[row : end + 1] - bounds[row])
        row = end
