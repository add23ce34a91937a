"""Word and shingle hashes of many texts at once, in numpy.

Texts arrive as Arrow binary columns (UTF-8). A block of texts is hashed over its
bytes with running sums, so the cost per word does not depend on a vocabulary and
memory is bounded by the block (a longer text is a block of its own).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 19

_SPACES = np.zeros(256, dtype=bool)
_SPACES[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15
_STEPS = np.array([0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3,
                   0x589965CC75374CC3, 0x1D8E4E27C47D124F, 0xEB44ACCAB455D165, 0x2545F4914F6CDD1D], dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class _Powers:
    """Powers of the base and of its inverse modulo 2**64, as long as the longest block so far."""

    up = down = np.ones(1, dtype=np.uint64)

    @classmethod
    def get(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(n, BLOCK_BYTES + 1)
            made = []
            for base in (_BASE, pow(_BASE, -1, 1 << 64)):
                factors = np.full(size, base, dtype=np.uint64)
                factors[0] = 1
                made.append(np.multiply.accumulate(factors))
            cls.up, cls.down = made
        return cls.up[:n], cls.down[:n]


@dataclass
class Block:
    """Consecutive texts of a column. Text ``i`` has the words ``first[i]`` to ``first[i + 1]``."""

    row: int  #: position of the first text in the column
    hashes: np.ndarray  #: one 64-bit hash per word
    first: np.ndarray
    starts: np.ndarray  #: byte positions of the words, counted from the first text's start
    ends: np.ndarray
    texts: np.ndarray  #: byte positions of the texts, counted likewise

    def __len__(self) -> int:
        return len(self.first) - 1

    def shingles(self, width: int) -> Iterator[np.ndarray]:
        """Per text: a hash for each run of ``width`` words, in order; one for all words of a shorter text."""
        n = len(self.hashes) - width + 1
        if n > 0:
            runs = self.hashes[:n] * _STEPS[0]
            for k in range(1, width):
                runs += self.hashes[k:n + k] * _STEPS[k]
            runs = mix(runs)
        for a, b in zip(self.first[:-1].tolist(), self.first[1:].tolist(), strict=True):
            if b - a >= width:
                yield runs[a:b - width + 1]
            elif b > a:
                yield mix((self.hashes[a:b] * _STEPS[:b - a]).sum(keepdims=True) + np.uint64(b - a))
            else:
                yield self.hashes[:0]


def buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and bytes of a binary column; nulls are empty."""
    if column.null_count:
        column = column.fill_null(b"")
    kind = np.int64 if pa.types.is_large_binary(column.type) else np.int32
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros(1, dtype=np.int64), np.zeros(0, dtype=np.uint8)
    offsets = np.frombuffer(offsets, dtype=kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    return offsets, np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)


def cut(offsets: np.ndarray, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``block_bytes``, or of one longer text."""
    row, rows = 0, len(offsets) - 1
    while row < rows:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + block_bytes, side="right")) - 1)
        yield row, min(end, rows)
        row = end


def word_edges(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and each text's first word. No word spans two texts."""
    inside = ~_SPACES[data]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[cuts] = inside[cuts]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    ends[cuts - 1] = inside[cuts - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets)


def blocks(column: pa.Array, plain: np.ndarray | None = None) -> Iterator[Block]:
    """Hashed words of a binary column: lower-cased A-Z, split at ASCII white space.

    ``plain`` maps each byte to another before that, e.g. punctuation to a space.
    """
    offsets, data = buffers(column)
    for row, end in cut(offsets):
        part, at = data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        if plain is not None:
            part = plain[part]
        starts, ends, first = word_edges(part, at)
        up, down = _Powers.get(len(part) + 1)
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum((_LOWER[part] + np.uint64(1)) * up[:-1], out=sums[1:])
        yield Block(row, mix((sums[ends] - sums[starts]) * down[starts]), first, starts, ends, at)
