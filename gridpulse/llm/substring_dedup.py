"""Repeated word passages by prefix-partitioned suffix trees.

Suffixes are dealt out by variable-length prefixes: a prefix that too many suffixes share
is made longer until its group fits the memory given to one tree; a prefix of a single
suffix is dropped at once. Each group's suffix tree is built from its sorted leaves and
the lengths that neighbours share. An internal node as deep as the window is a repeated
passage, and all leaves below it are its starts. Every word of every occurrence is
removed.

``repeats`` settles the insides of copies by run, so the trees hold the edges of repeated
passages. Null texts have no words; texts shorter than the window and rows without an id
lose nothing. Rows that repeat an id are copies of each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridpulse.llm.repeats import covered, repeated_windows
from gridpulse.llm.tables import map_batches
from gridpulse.llm.text import Block, blocks, find_words, positions, prefix_sums, span_hashes, word_hashes

WIDTH, GRAM = 35, 10
TREE_LEAVES = 50_000


def read_words(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    words = find_words(block)
    hashes = word_hashes(block, words)
    return hashes, hashes, words.first


def deep_leaves(symbols: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Leaves below internal nodes of depth ``width`` in the suffix tree of ``starts``.

    Leaves are sorted by their symbols; a run of neighbours that share ``width`` symbols
    is such a node.
    """
    rows = np.ascontiguousarray(symbols[starts[:, None] + np.arange(width)])
    order = np.argsort(rows.view(np.dtype((np.void, rows.itemsize * width))).reshape(-1))
    shared = (rows[order[1:]] == rows[order[:-1]]).all(axis=1)
    deep = np.zeros(len(starts), bool)
    deep[order[1:][shared]] = deep[order[:-1][shared]] = True
    return deep


def repeated_leaves(symbols: np.ndarray, starts: np.ndarray, width: int, budget: int = TREE_LEAVES) -> np.ndarray:
    """Which of the ``width``-symbol strings at ``starts`` occur at two of them or more."""
    repeated, live = np.zeros(len(starts), bool), np.arange(len(starts))
    sums, length = prefix_sums(symbols), 1
    while len(live):
        keys = span_hashes(sums, starts[live], starts[live] + length)
        order = np.argsort(keys, kind="stable")
        keys, live = keys[order], live[order]
        heads = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        sizes = np.diff(np.append(heads, len(live)))
        size = np.repeat(sizes, sizes)
        if length == width:  # a passage with more starts than a tree holds is one deep node
            repeated[live[size > 1]] = True
            break
        ready = np.flatnonzero((sizes > 1) & (sizes <= budget))
        group = np.cumsum(sizes[ready]) // budget
        for part in np.split(ready, np.flatnonzero(np.diff(group)) + 1) if len(ready) else []:
            leaves = live[positions(heads[part], sizes[part])]
            repeated[leaves] = deep_leaves(symbols, starts[leaves], width)
        live = live[size > budget]
        length = min(2 * length, width)
    return repeated


def shared_windows(held: dict) -> np.ndarray:
    """Which windows of the contexts occur in another one."""
    context = held["context"]
    offsets = np.frombuffer(context.buffers()[1], np.int32)[context.offset : context.offset + len(context) + 1]
    symbols = np.frombuffer(context.buffers()[2], np.uint64)[offsets[0] // 8 : offsets[-1] // 8]
    return repeated_leaves(symbols, positions((offsets[:-1] - offsets[0]).astype(np.int64) // 8, held["n"]), WIDTH)


def remove_passages(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_removed, kept`` of each row; ``kept`` joins words by one space."""
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    spans = repeated_windows(
        texts.where("doc_id is not null"), read_words, shared_windows, WIDTH, GRAM, keep_first=False
    )

    def cut(batch: pa.RecordBatch) -> Iterator[dict]:
        lists = batch.column("spans")
        for block in blocks(batch.column("text")):
            words = find_words(block)
            here = lists[block.first : block.last]
            counts = np.nan_to_num(np.asarray(here.value_lengths().to_numpy(zero_copy_only=False), float)).astype(int)
            text = np.repeat(np.arange(len(here)), counts)
            gone = covered(here.flatten(), text, words.first, len(words.starts), WIDTH)
            removed = np.diff(np.append(0, np.cumsum(gone, dtype=np.int64))[words.first])

            # Each kept word with a space after it, but for a text's last.
            starts, lengths = words.starts[~gone], (words.ends - words.starts)[~gone] + 1
            owner = np.repeat(np.arange(len(here)), np.diff(words.first))[~gone]
            places = positions(starts, lengths)
            ends = np.cumsum(lengths) - 1
            joined = np.append(block.data, np.uint8(32))[places]
            joined[ends] = 32
            last = ends[np.append(owner[1:] != owner[:-1], True)[: len(owner)]]
            sizes = np.bincount(owner, weights=lengths, minlength=len(here)).astype(np.int64)
            sizes -= sizes > 0
            offsets = np.append(0, np.cumsum(sizes)).astype(np.int32)
            yield {
                "doc_id": batch.column("doc_id")[block.first : block.last],
                "n_words": np.diff(words.first),
                "n_removed": removed,
                "kept": pa.Array.from_buffers(
                    pa.string(), len(here), [None, pa.py_buffer(offsets), pa.py_buffer(np.delete(joined, last).tobytes())]
                ),
            }

    joined = texts.join(spans, "doc_id", "left").select("doc_id", "text", "spans")
    return map_batches(joined, cut, "doc_id long, n_words long, n_removed long, kept string")
