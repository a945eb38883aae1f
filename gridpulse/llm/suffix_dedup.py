"""Duplicate passages by a suffix array over bytes.

Suffixes are sorted by a merge sort that compares two of them in logarithmic time: the
hashes of their prefixes, read off one table of polynomial prefix sums, lead a binary
search to the length they have in common, and the next byte decides. In the sorted order
equal 100-byte strings are neighbours; their bytes are then compared in full, so a hash
collision can't pass. All but the first start of each string are repeated, and every
byte under a repeated string is removed.

Only suffixes at the edges of repeated passages need sorting; ``repeats`` settles the
insides of copies by run. Null texts are empty. Texts shorter than the width, rows
without an id and cuts that would split a character: see ``remove_repeats``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridpulse.llm.repeats import covered, repeated_windows
from gridpulse.llm.tables import map_batches
from gridpulse.llm.text import BYTE_CODES, Block, blocks, positions, powers, prefix_sums

WIDTH, GRAM = 100, 32


def read_bytes(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return BYTE_CODES[block.data], block.data, block.offsets


def common_prefix(sums: np.ndarray, a: np.ndarray, b: np.ndarray, width: int) -> np.ndarray:
    """How many symbols the suffixes at ``a`` and ``b`` share, ``width`` at most."""
    down = powers(len(sums))[1]
    scale_a, scale_b, base_a, base_b = down[a], down[b], sums[a], sums[b]
    low, high = np.zeros(len(a), np.int64), np.full(len(a), width)
    while (low < high).any():
        middle = (low + high + 1) // 2
        same = (sums[a + middle] - base_a) * scale_a == (sums[b + middle] - base_b) * scale_b
        low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
    return low


def suffix_order(data: np.ndarray, sums: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Indexes of ``starts`` in the order of the ``width`` bytes from each.

    The first 16 bytes are compared as numbers; suffixes that share them are merged in
    runs that double in length, every suffix finding its place in the other run by
    binary search.
    """
    lead = [np.zeros(len(starts), np.uint64) for _ in range(2)]
    for i in range(16):
        lead[i // 8] = lead[i // 8] << np.uint64(8) | data[starts + i]
    order = np.lexsort(lead[::-1])
    high, low = lead[0][order], lead[1][order]
    heads = np.flatnonzero(np.append(True, (high[1:] != high[:-1]) | (low[1:] != low[:-1])))
    sizes = np.diff(np.append(heads, len(order)))
    first, size = np.repeat(heads, sizes), np.repeat(sizes, sizes)
    length = 1
    while len(at := np.flatnonzero(size > length)):
        place, end = at - first[at], size[at]
        own = place // length * length
        left = place // length % 2 == 0
        other = np.where(left, own + length, own - length)
        low, high = np.minimum(other, end), np.minimum(other + length, end)
        mine, base = starts[order[at]], low.copy()
        while len(live := np.flatnonzero(low < high)):
            middle = (low[live] + high[live]) // 2
            a, b = starts[order[first[at[live]] + middle]], mine[live]
            same = common_prefix(sums, a, b, width)
            tie = same == width
            inside = np.minimum(same, width - 1)
            before = np.where(tie, ~left[live], data[a + inside] < data[b + inside])
            low[live], high[live] = np.where(before, middle + 1, low[live]), np.where(before, high[live], middle)
        merged = first[at] + np.minimum(own, np.where(left, own, other)) + place - own + low - base
        order[merged] = order[at]
        length *= 2
    return order


def equal_neighbours(data: np.ndarray, starts: np.ndarray, width: int, part: int = 10_000) -> np.ndarray:
    """For sorted suffixes, whether each has the same ``width`` bytes as the one before."""
    steps, same = np.arange(width), np.zeros(len(starts), bool)
    for i in range(1, len(starts), part):
        a, b = starts[i : i + part], starts[i - 1 : i - 1 + len(starts[i : i + part])]
        near = np.flatnonzero((data[a] == data[b]) & (data[a + width - 1] == data[b + width - 1]))
        same[i + near] = (data[a[near, None] + steps] == data[b[near, None] + steps]).all(axis=1)
    return same


def later_copies(held: dict) -> np.ndarray:
    """Which windows of the contexts equal a window that starts earlier."""
    context = held["context"]
    offsets = np.frombuffer(context.buffers()[1], np.int32)[context.offset : context.offset + len(context) + 1]
    data = np.frombuffer(context.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    starts = positions((offsets[:-1] - offsets[0]).astype(np.int64), held["n"])
    doc, place = np.repeat(held["doc_id"], held["n"]), positions(held["start"], held["n"])
    codes, seed = BYTE_CODES, 0
    while True:
        sums = prefix_sums(codes[data])
        order = suffix_order(data, sums, starts, WIDTH)
        same = equal_neighbours(data, starts[order], WIDTH)
        hashed = common_prefix(sums, starts[order[1:]], starts[order[:-1]], WIDTH) == WIDTH
        if np.array_equal(same[1:], hashed):
            break
        seed += 1  # two different strings had one hash: sort again with others
        codes = np.random.default_rng(seed).integers(1, 2**63, 256, dtype=np.uint64)
    group = np.cumsum(~same)
    ranked = np.lexsort((place[order], doc[order], group))
    later = np.zeros(len(order), bool)
    later[order[ranked[1:]]] = group[ranked[1:]] == group[ranked[:-1]]
    return later


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` of each row of ``docs``.

    ``kept`` holds the bytes that stay; a cut may fall within a character. A text shorter
    than the width loses nothing, nor does a row without an id. Rows that repeat an id
    count as one document.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    spans = repeated_windows(
        texts.where("doc_id is not null"), read_bytes, later_copies, WIDTH, GRAM, keep_first=True
    )

    def cut(batch: pa.RecordBatch) -> Iterator[dict]:
        lists = batch.column("spans")
        for block in blocks(batch.column("text")):
            here = lists[block.first : block.last]
            counts = np.nan_to_num(np.asarray(here.value_lengths().to_numpy(zero_copy_only=False), float)).astype(int)
            text = np.repeat(np.arange(len(here)), counts)
            gone = covered(here.flatten(), text, block.offsets, len(block.data), WIDTH)
            opens = gone & np.append(True, ~gone[:-1])[: len(gone)]
            opens[block.offsets[:-1][np.diff(block.offsets) > 0]] = gone[block.offsets[:-1][np.diff(block.offsets) > 0]]
            removed, n_spans = (
                np.diff(np.append(0, np.cumsum(x, dtype=np.int64))[block.offsets]) for x in (gone, opens)
            )
            lengths = np.diff(block.offsets)
            kept = np.append(0, np.cumsum(lengths - removed)).astype(np.int32)
            yield {
                "doc_id": batch.column("doc_id")[block.first : block.last],
                "n_bytes": lengths,
                "n_removed": removed,
                "n_spans": n_spans,
                "kept": pa.Array.from_buffers(
                    pa.binary(), len(lengths), [None, pa.py_buffer(kept), pa.py_buffer(block.data[~gone].tobytes())]
                ),
            }

    joined = texts.join(spans, "doc_id", "left").select("doc_id", "text", "spans")
    return map_batches(joined, cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
