"""Near-duplicate documents by SuperMinHash signatures.

A document is the set of its five-word shingles. In a SuperMinHash signature each
shingle visits the slots in an order of its own, with a rank that rises by one at every
step. Ranks of one shingle never meet in a slot, so the estimate varies less than with
independent hashes; and once every slot holds a rank below the current step, later steps
can't change it, and the text is done. Long texts take a few steps.

A text of fewer words is one shingle. Null texts and texts without words have no shingle
and are linked with nothing; so are rows without an id. Repeated rows are one document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridpulse.llm.similarity import SKETCH, similar_groups
from gridpulse.llm.tables import map_batches, written
from gridpulse.llm.text import LOWER_CODES, Block, blocks, distinct, find_words, gram_hashes, mix, positions, word_hashes

SHINGLE_WORDS = 5
PERCENT = 75
N_BANDS, BAND_SLOTS = 42, 6  # misses a pair at the threshold once in 4,000, at 80 % once in 300,000
ITEM_BITS = 48


def shingle_sets(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of all texts of a block, text by text, and each text's count."""
    words = find_words(block)
    hashes = word_hashes(block, words, LOWER_CODES)
    n_words = np.diff(words.first)
    counts = np.maximum(n_words - SHINGLE_WORDS + 1, 0)
    grams = gram_hashes(hashes, SHINGLE_WORDS)[positions(words.first[:-1], counts)]
    texts = np.repeat(np.arange(len(counts)), counts)
    short = np.flatnonzero((n_words > 0) & (counts == 0))
    whole = [mix(gram_hashes(hashes[words.first[i] : words.first[i + 1]], n_words[i]) + np.uint64(n_words[i])) for i in short]
    grams, texts = np.concatenate([grams, *whole]), np.concatenate([texts, short])
    keys = distinct(texts.astype(np.uint64) << np.uint64(ITEM_BITS) | grams >> np.uint64(64 - ITEM_BITS))
    sizes = np.bincount((keys >> np.uint64(ITEM_BITS)).astype(np.int64), minlength=len(counts))
    return keys & np.uint64(2**ITEM_BITS - 1), sizes


def superminhash(items: np.ndarray, sizes: np.ndarray, n_slots: int) -> np.ndarray:
    """Signatures (one row of slots each) of consecutive sets of ``sizes`` items.

    At step ``j`` an item draws a slot among those it hasn't visited (a Fisher-Yates
    shuffle) and offers it the rank ``j`` plus a random fraction.
    """
    signature = np.full((len(sizes), n_slots), np.iinfo(np.uint64).max, np.uint64)
    flat = signature.reshape(-1)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    order: np.ndarray | None = None
    draws: list[np.ndarray] = []
    for j in range(n_slots):
        value = mix(items + np.uint64((j + 1) * 0x9E3779B97F4A7C15 % 2**64))
        drawn = (j + ((value & np.uint64(0xFFFFFFFF)) * np.uint64(n_slots - j) >> np.uint64(32))).astype(np.int64)
        if order is None:  # the first steps follow the swaps back
            slot = drawn.copy()
            for i in range(j - 1, -1, -1):
                slot[draws[i] == slot] = i
            draws.append(drawn)
        else:
            rows = np.arange(len(items))
            slot = order[rows, drawn].astype(np.int64)
            order[rows, drawn] = order[:, j]
        np.minimum.at(flat, owner * n_slots + slot, np.uint64(j << 32) | value >> np.uint64(32))
        open_sets = signature.max(axis=1) >= np.uint64((j + 1) << 32)
        stay = open_sets[owner]
        if not stay.all():
            items, owner = items[stay], owner[stay]
            draws = [d[stay] for d in draws]
            order = None if order is None else order[stay]
        if not len(items):
            break
        if order is None and j == 7:
            order = np.tile(np.arange(n_slots, dtype=np.uint16), (len(items), 1))
            rows = np.arange(len(items))
            for i, drawn in enumerate(draws):
                order[rows, drawn], order[:, i] = order[:, i].copy(), order[rows, drawn]
            draws = []
    return signature


def band_keys(signature: np.ndarray, n_bands: int, band_slots: int) -> np.ndarray:
    """A key for each band of slots of each signature; keys of different bands differ."""
    keys = np.tile(np.arange(1, n_bands + 1, dtype=np.uint64), (len(signature), 1))
    for i in range(band_slots):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + signature[:, i : n_bands * band_slots : band_slots])
    return keys


def lists(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """An Arrow list column from flat unsigned values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values.reshape(-1).view(np.int64)))


def sketch(docs: DataFrame) -> DataFrame:
    """Size, digest and band keys of each document's shingle set."""

    def run(batch: pa.RecordBatch) -> Iterator[dict]:
        for block in blocks(batch.column("text")):
            items, sizes = shingle_sets(block)
            ends = np.concatenate([[0], np.cumsum(sizes)])
            keys = band_keys(superminhash(items, sizes, N_BANDS * BAND_SLOTS), N_BANDS, BAND_SLOTS)
            sums = [np.concatenate([[np.uint64(0)], np.cumsum(mix(items + np.uint64(s)))]) for s in (1, 2)]
            digests = [(s[ends[1:]] - s[ends[:-1]]).view(np.int64) for s in sums]
            yield {
                "id": batch.column("doc_id")[block.first : block.last],
                "n": sizes,
                "digest_a": digests[0],
                "digest_b": digests[1],
                "bands": lists(keys, np.arange(len(sizes) + 1) * N_BANDS),
            }

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), run, SKETCH)


def load_shingles(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``id, held``: the full shingle sets of the documents in ``ids``."""

    def run(batch: pa.RecordBatch) -> Iterator[dict]:
        for block in blocks(batch.column("text")):
            items, sizes = shingle_sets(block)
            yield {
                "id": batch.column("id")[block.first : block.last],
                "held": lists(items, np.concatenate([[0], np.cumsum(sizes)])),
            }

    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text").join(ids, "id", "left_semi")
    return map_batches(texts, run, "id long, held array<long>")


def near_duplicates(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` of each document.

    Documents are linked if 100 times the common shingles are at least ``percent`` times
    those of either. ``component_id`` is the smallest id that links lead to.
    """
    sketches = written(sketch(docs), "sketches")
    groups = similar_groups(sketches, lambda ids: load_shingles(docs, ids), percent)
    component = F.coalesce("component_id", "id")
    return sketches.select("id", "n").join(groups, "id", "left").select(
        F.col("id").alias("doc_id"),
        F.col("n").alias("n_shingles"),
        component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"),
    )


def keep_first(docs: DataFrame) -> DataFrame:
    """One document of each group of near duplicates, with all its columns."""
    dropped = near_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
