"""Vectorised words and hashes over batches of UTF-8 texts.

Texts are handled as one byte array with offsets, as Arrow holds them. Any span is
hashed in constant time from prefix sums: with ``B`` an odd base, the hash of symbols
``s..e`` is ``(P[e] - P[s]) / B**s`` modulo 2**64, where ``P`` sums ``code[i] * B**i``.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
BYTE_CODES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
LOWER_CODES = BYTE_CODES.copy()
LOWER_CODES[65:91] = BYTE_CODES[97:123]
IS_WORD = np.ones(256, bool)
IS_WORD[[9, 10, 11, 12, 13, 32]] = False

BLOCK_BYTES = 1 << 20
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


class Block(NamedTuple):
    """Consecutive texts of a batch: rows ``first..last``, their bytes and offsets."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Byte spans of all words, and the first word of each text (one more than texts)."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def blocks(column: pa.Array | pa.ChunkedArray, max_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Split a text or binary column into blocks of about ``max_bytes``; null is empty.

    A text is never split: one longer than ``max_bytes`` is a block of its own.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks)
    if pa.types.is_string(column.type):
        column = column.cast(pa.large_string())
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    held = column.buffers()[2]
    data = np.frombuffer(held, np.uint8) if held is not None and held.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        last = int(np.searchsorted(offsets, offsets[row] + max_bytes, "right")) - 1
        last = min(max(last, row + 1), row + 32768, len(column))
        yield Block(row, last, data[offsets[row] : offsets[last]], offsets[row : last + 1] - offsets[row])
        row = last


def mix(x: np.ndarray) -> np.ndarray:
    """Spread a 64-bit value over all its bits (the SplitMix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """``B**i`` and its inverse for ``i`` below ``n`` at least."""
    if len(_powers["up"]) < n:
        size = 1 << max(21, int(n).bit_length())
        for name, base in (("up", BASE), ("down", pow(BASE, -1, 2**64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps)
    return _powers["up"], _powers["down"]


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in order; sorting is several times as fast as ``np.unique``."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])[: len(values)]]


def prefix_sums(codes: np.ndarray) -> np.ndarray:
    """``P`` of the module's description, one longer than ``codes``."""
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * powers(len(codes))[0][: len(codes)], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each span, equal for equal spans wherever they start."""
    return mix((sums[ends] - sums[starts]) * powers(len(sums))[1][starts])


def find_words(block: Block) -> Words:
    """Words: runs of bytes other than space and the control characters 9 to 13."""
    inside = IS_WORD[block.data]
    texts = block.offsets[:-1][block.offsets[:-1] < len(inside)]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    opens[texts] = inside[texts]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    before = texts[texts > 0] - 1
    closes[before] = inside[before]
    starts = np.flatnonzero(opens)
    return Words(starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, block.offsets))


def word_hashes(block: Block, words: Words, codes: np.ndarray = BYTE_CODES) -> np.ndarray:
    """A hash of each word's bytes; ``LOWER_CODES`` ignores the case of A to Z."""
    return span_hashes(prefix_sums(codes[block.data]), words.starts, words.ends)


def gram_hashes(symbols: np.ndarray, n: int) -> np.ndarray:
    """Hash of the ``n`` symbols from each position, as far as there are ``n``."""
    if len(symbols) < n:
        return np.zeros(0, np.uint64)
    total = np.zeros(len(symbols) - n + 1, np.uint64)
    for i in range(n):
        total = total * np.uint64(BASE) + symbols[i : len(symbols) - n + 1 + i]
    return mix(total)


def positions(firsts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``first, first + 1, ...`` (``count`` of them) for each pair, in one array."""
    total = int(counts.sum())
    return np.repeat(firsts - (np.cumsum(counts) - counts), counts) + np.arange(total)
