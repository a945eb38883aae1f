"""Periodic runs: stretches of a text that say the same words over and over.

A run is a stretch of words with a smallest period that no neighbouring word extends. Each
run holds a Lyndon word as long as its period that is the longest from its place, under
one of two opposite orders of the words. The first phase of Baier's suffix sorting finds
the longest Lyndon word from each place; common extensions to both sides give the run.

Every word of a run with ``min_exponent`` periods stands at least so many times in it, so
texts are first cut at rarer words. What is left are few words of texts without runs.

Null texts and texts without words have no runs and become empty. Repeated rows are
judged one by one, and other columns than ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridpulse.llm.tables import map_batches
from gridpulse.llm.text import Block, Words, blocks, find_words, mix, positions, prefix_sums, span_hashes, word_hashes

MIN_LENGTH, MIN_EXPONENT = 6, 4
SPREAD = np.uint64(0x9E3779B97F4A7C15)
COLLAPSED = "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


def lyndon_lengths(ranks: list[int]) -> list[int]:
    """Length of the longest Lyndon word from each place, for ranks ``0, 1, 2, ...``.

    Places are grouped by the Lyndon word found so far, in its order, and groups are
    taken from the highest down. The nearest lower place before a word of the group grows
    by it; places that grow alike form a new group right above their old one.
    """
    n, top = len(ranks), max(ranks, default=-1)
    lengths, group = [1] * n, list(ranks)
    members: list[list[int]] = [[] for _ in range(top + 1)]
    for i, rank in enumerate(ranks):
        members[rank].append(i)
    below, above = list(range(-1, top)), list(range(1, top + 2))  # neighbours in the order of groups
    done, before = bytearray(n), list(range(-1, n - 1))
    current = top
    while current >= 0:
        taken = [i for i in members[current] if group[i] == current]
        for i in taken:
            done[i] = 1
        grows: dict[int, int] = {}
        for i in taken:
            j = before[i]
            while j >= 0 and done[j]:
                before[i] = j = before[j]
            if j >= 0:
                grows[j] = grows.get(j, 0) + 1
        alike: dict[tuple[int, int], list[int]] = {}
        for j, times in grows.items():
            lengths[j] += times * lengths[taken[0]]
            alike.setdefault((times, group[j]), []).append(j)
        for key in sorted(alike, reverse=True) if len(alike) > 1 else alike:
            old, new = key[1], len(members)
            members.append(alike[key])
            for j in alike[key]:
                group[j] = new
            below.append(old)
            above.append(above[old])
            below[above[old]] = above[old] = new
        current = below[current]
    return lengths


def repeated_stretches(hashes: np.ndarray, texts: np.ndarray, times: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places that may lie in a run, and the stretch of neighbours that each belongs to."""
    at, stretch = np.arange(len(hashes)), texts
    while len(at):
        keys = mix(hashes[at] + stretch.astype(np.uint64) * SPREAD)
        order = np.argsort(keys)
        heads = np.flatnonzero(np.append(True, keys[order][1:] != keys[order][:-1]))
        counts = np.diff(np.append(heads, len(keys)))
        keep = np.empty(len(at), bool)
        keep[order] = np.repeat(counts >= times, counts)
        left, old = at[keep], stretch[keep]
        opens = np.append(True, (left[1:] != left[:-1] + 1) | (old[1:] != old[:-1]))[: len(left)]
        stretch = np.cumsum(opens) - 1
        long = np.bincount(stretch) >= length if len(left) else np.zeros(0, bool)
        stays = long[stretch]
        few = stays.sum() > 0.9 * len(at)
        at, stretch = left[stays], stretch[stays]
        if few:
            break
    return at, stretch


def common_extension(sums: np.ndarray, a: np.ndarray, b: np.ndarray, room: np.ndarray, step: int) -> np.ndarray:
    """How many symbols from ``a`` and ``b`` on agree, forwards or (``step`` -1) backwards, up to ``room``."""
    low, high = np.zeros(len(a), np.int64), room.copy()
    while (open_ := low < high).any():
        middle = (low + high + 1) // 2
        spans = [(x, x + middle) if step > 0 else (x - middle, x) for x in (a, b)]
        same = span_hashes(sums, *spans[0]) == span_hashes(sums, *spans[1])
        low = np.where(open_ & same, middle, low)
        high = np.where(open_ & ~same, middle - 1, high)
    return low


def stretch_runs(symbols: np.ndarray, length: int, exponent: int) -> Iterator[tuple[int, int, int]]:
    """Runs ``start, length, period`` of a sequence of symbols."""
    n = len(symbols)
    ranks = np.unique(symbols, return_inverse=True)[1]
    periods = np.array(lyndon_lengths(ranks.tolist()) + lyndon_lengths((ranks.max() - ranks).tolist()))
    places = np.tile(np.arange(n), 2)
    ends = places + periods
    after = (ends < n) & (symbols[np.minimum(ends, n - 1)] == symbols[places])
    before = (places > 0) & (symbols[places - 1] == symbols[ends - 1])
    likely = (after | before) & (periods * exponent <= n)
    places, ends, periods = places[likely], ends[likely], periods[likely]
    sums = prefix_sums(symbols)
    firsts = places - common_extension(sums, places, ends, places, -1)
    lasts = ends + common_extension(sums, places, ends, n - ends, 1)
    big = lasts - firsts >= np.maximum(length, exponent * periods)
    found = zip(*(x[big].tolist() for x in (firsts, lasts, periods, places)), strict=True)
    roots = {(first, last, period): place for first, last, period, place in found}
    for first, last, period in sorted(roots):
        differs = first + np.flatnonzero(symbols[first : last - period] != symbols[first + period : last])
        if len(differs):  # equal hashes of unequal stretches
            place = roots[first, last, period]
            first = max(differs[differs < place].tolist(), default=first - 1) + 1
            last = min(differs[differs >= place].tolist(), default=last - period) + period
        if last - first >= max(length, exponent * period):
            yield first, last - first, period


def block_runs(block: Block, words: Words, length: int, exponent: int) -> np.ndarray:
    """``text, start, length, period`` of all runs of a block, by text, start and period."""
    hashes = word_hashes(block, words)
    texts = np.repeat(np.arange(len(block.offsets) - 1), np.diff(words.first))
    at, stretch = repeated_stretches(hashes, texts, exponent, length)
    runs = []
    for part in np.split(at, np.flatnonzero(np.diff(stretch)) + 1) if len(at) else []:
        text = texts[part[0]]
        first = part[0] - words.first[text]
        runs += [(text, first + start, size, period) for start, size, period in stretch_runs(hashes[part], length, exponent)]
    return np.array(sorted(runs), np.int64).reshape(-1, 4)


def joined_words(block: Block, words: Words, kept: np.ndarray) -> pa.Array:
    """The kept words of each text with one space between them."""
    texts = np.repeat(np.arange(len(block.offsets) - 1), np.diff(words.first))[kept]
    starts, widths = words.starts[kept], words.ends[kept] - words.starts[kept] + 1
    widths[np.append(texts[1:] != texts[:-1], True)[: len(texts)]] -= 1
    data = np.append(block.data, np.uint8(32))[positions(starts, widths)]
    ends = np.cumsum(widths)
    spaces = ends[:-1][texts[1:] == texts[:-1]] - 1
    data[spaces] = 32
    sizes = np.bincount(texts, widths, len(block.offsets) - 1).astype(np.int64)
    offsets = pa.py_buffer(np.append(0, np.cumsum(sizes)).astype(np.int32))
    return pa.StringArray.from_buffers(len(sizes), offsets, pa.py_buffer(data.tobytes()))


def collapse_runs(docs: DataFrame, min_length: int = MIN_LENGTH, min_exponent: int = MIN_EXPONENT) -> DataFrame:
    """``doc_id, runs, collapsed``: the runs of each text, and its words without the repeats.

    Runs have ``min_length`` words and ``min_exponent`` (two at least) periods or more; they
    are in order of start and period. Of each run the first period stays, unless another
    run drops it.
    """
    if min_exponent < 2:
        raise ValueError("a run has two periods at least")

    def run(batch: pa.RecordBatch) -> Iterator[dict]:
        for block in blocks(batch.column("text")):
            words = find_words(block)
            text, start, length, period = block_runs(block, words, min_length, min_exponent).T
            first = words.first[text] + start
            edges = np.zeros(len(words.starts) + 1, np.int64)
            np.add.at(edges, first + period, 1)
            np.add.at(edges, first + length, -1)
            counts = np.bincount(text, minlength=len(block.offsets) - 1)
            runs = pa.StructArray.from_arrays([pa.array(x) for x in (start, length, period)], ["start", "length", "period"])
            yield {
                "doc_id": batch.column("doc_id")[block.first : block.last],
                "runs": pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)), pa.int32()), runs),
                "collapsed": joined_words(block, words, np.flatnonzero(np.cumsum(edges)[:-1] == 0)),
            }

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), run, COLLAPSED)
