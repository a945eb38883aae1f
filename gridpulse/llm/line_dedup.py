"""Fuzzy line deduplication by MinHash.

A line is the set of its eight-character shingles, without regard to the case of A to Z.
One-permutation MinHash signatures are cut into bands; lines that share a band are
compared on their full shingle sets; distributed union-find joins linked lines. Of each
component the line that comes first, by document id and line number, stays.

Lines without a word always stay and are never compared. Null texts stay null, and rows
without an id stay as they are. Rows that repeat an id count as one document. A document
that loses all its lines is itself a copy: its text becomes empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridpulse.llm.decontamination import LOWER, UPPER
from gridpulse.llm.near_dedup import band_keys, lists
from gridpulse.llm.similarity import linked_groups
from gridpulse.llm.tables import map_batches, written
from gridpulse.llm.text import BYTE_CODES, LOWER_CODES, Block, blocks, distinct, find_words, mix, positions, prefix_sums, span_hashes

SHINGLE_CHARS = 8
PERCENT = 80
CUT_ROWS = 256  # documents that a task holds as Python strings at a time
N_BANDS, BAND_SLOTS = 10, 4  # misses a pair at the threshold once in 190, at 90 % once in 43,000


class Lines(NamedTuple):
    """Byte spans of all lines of a block, the text and number of each, and if it has a word."""

    starts: np.ndarray
    ends: np.ndarray
    texts: np.ndarray
    numbers: np.ndarray
    worded: np.ndarray


def find_lines(block: Block) -> Lines:
    breaks = np.flatnonzero(block.data == 10)
    starts = np.sort(np.concatenate([block.offsets[:-1], breaks + 1]))
    ends = np.sort(np.concatenate([breaks, block.offsets[1:]]))
    counts = np.searchsorted(breaks, block.offsets[1:]) - np.searchsorted(breaks, block.offsets[:-1]) + 1
    words = find_words(block).starts
    worded = np.searchsorted(words, ends) > np.searchsorted(words, starts)
    numbers = positions(np.zeros(len(counts), np.int64), counts)
    return Lines(starts, ends, np.repeat(np.arange(len(counts)), counts), numbers, worded)


def line_shingles(block: Block, sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of up to 65,536 lines, line by line, and each line's count."""
    chars = np.append(np.flatnonzero(block.data & 0xC0 != 0x80), len(block.data))
    first, last = np.searchsorted(chars, starts), np.searchsorted(chars, ends)
    counts = np.maximum(last - first - SHINGLE_CHARS + 1, 1)
    at = positions(first, counts)
    until = np.minimum(at + SHINGLE_CHARS, np.repeat(last, counts))
    lines = np.repeat(np.arange(len(counts), dtype=np.uint64), counts)
    keys = distinct(lines << np.uint64(48) | span_hashes(sums, chars[at], chars[until]) >> np.uint64(16))
    sizes = np.bincount((keys >> np.uint64(48)).astype(np.int64), minlength=len(counts))
    return keys & np.uint64(2**48 - 1), sizes


def one_permutation_minhash(items: np.ndarray, sizes: np.ndarray, n_slots: int) -> np.ndarray:
    """Signatures of consecutive sets: an item competes in one slot only.

    Empty slots borrow from filled ones, in an order that all signatures share.
    """
    empty = np.iinfo(np.uint64).max
    signature = np.full((len(sizes), n_slots), empty, np.uint64)
    slots = ((items & np.uint64(0xFFFFFFFF)) * np.uint64(n_slots) >> np.uint64(32)).astype(np.int64)
    np.minimum.at(signature.reshape(-1), np.repeat(np.arange(len(sizes)) * n_slots, sizes) + slots, items)
    filled = signature != empty
    rows, columns = np.nonzero(~filled)
    step = np.uint64(0)
    while len(rows):
        step += np.uint64(1)
        lender = (mix(columns.astype(np.uint64) << np.uint64(32) | step) % np.uint64(n_slots)).astype(np.int64)
        found = filled[rows, lender]
        signature[rows[found], columns[found]] = signature[rows[found], lender[found]]
        rows, columns = rows[~found], columns[~found]
    return signature


def sketch_lines(docs: DataFrame) -> DataFrame:
    """A row for each distinct line: its sketch and its first place, ``at``."""

    def run(batch: pa.RecordBatch) -> Iterator[dict]:
        ids = np.asarray(batch.column("doc_id"))
        for block in blocks(batch.column("text")):
            lines = find_lines(block)
            worded = np.flatnonzero(lines.worded)
            sums = prefix_sums(LOWER_CODES[block.data])
            hashes = span_hashes(sums, lines.starts[worded], lines.ends[worded])
            owners = ids[block.first + lines.texts[worded]]
            order = np.lexsort((lines.numbers[worded], owners, hashes))
            picked = order[np.append(True, hashes[order][1:] != hashes[order][:-1])[: len(order)]]
            for part in np.split(picked, np.arange(65_536, len(picked), 65_536)):
                chosen = worded[part]
                items, sizes = line_shingles(block, sums, lines.starts[chosen], lines.ends[chosen])
                keys = band_keys(one_permutation_minhash(items, sizes, N_BANDS * BAND_SLOTS), N_BANDS, BAND_SLOTS)
                yield {
                    "id": hashes[part].view(np.int64),
                    "n": sizes,
                    "bands": lists(keys, np.arange(len(part) + 1) * N_BANDS),
                    "doc_id": owners[part],
                    "line": lines.numbers[chosen],
                }

    named = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    found = map_batches(named, run, "id long, n long, bands array<long>, doc_id long, line long")
    return found.groupBy("id", "n").agg(F.min(F.struct("doc_id", "line")).alias("at"), F.first("bands").alias("bands"))


def load_lines(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``id, held``: the lines ``id, at`` with A to Z in lower case."""
    by_doc = wanted.groupBy("at.doc_id").agg(F.collect_list(F.struct("at.line", "id")).alias("lines"))
    texts = docs.select(F.col("doc_id").cast("long"), "text").join(by_doc, "doc_id")
    split = texts.select(F.split("text", "\n").alias("split"), "lines")

    def pick(line: Column) -> Column:
        held = F.translate(F.get("split", line["line"].cast("int")), UPPER, LOWER)
        return F.struct(line["id"].alias("id"), held.alias("held"))

    picked = F.transform("lines", pick)
    return split.select(F.inline(picked)).dropDuplicates(["id"])


def text_shingles(lines: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distinct shingles of lines in lower case, and each line's count, block by block."""
    for block in blocks(lines):
        yield line_shingles(block, prefix_sums(BYTE_CODES[block.data]), block.offsets[:-1], block.offsets[1:])


def as_shingles(members: DataFrame) -> DataFrame:
    """``members`` with the lines in ``held`` turned into arrays of their distinct shingles."""

    def run(batch: pa.RecordBatch) -> Iterator[dict]:
        first = 0
        for items, sizes in text_shingles(batch.column("held")):
            part = batch.slice(first, len(sizes))
            first += len(sizes)
            held = lists(items, np.append(0, np.cumsum(sizes)))
            yield {c: held if c == "held" else part.column(c) for c in batch.schema.names}

    schema = ", ".join(f"{c} {'array<long>' if c == 'held' else kind}" for c, kind in members.dtypes)
    return map_batches(members, run, schema)


def similar_lines(pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose lines ``held_a, held_b`` have similar sets of shingles."""

    def keys(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        parts = list(text_shingles(lines))
        sizes = np.concatenate([n for _, n in parts])
        owners = np.repeat(np.arange(len(sizes), dtype=np.uint64) << np.uint64(48), sizes)
        return owners | np.concatenate([items for items, _ in parts]), sizes

    def run(batch: pa.RecordBatch) -> Iterator[dict]:
        for block in blocks(batch.column("held_a")):
            part = batch.slice(block.first, block.last - block.first)
            (keys_a, n_a), (keys_b, n_b) = keys(part.column("held_a")), keys(part.column("held_b"))
            both = np.sort(np.concatenate([keys_a, keys_b]))
            shared = both[1:][both[1:] == both[:-1]] >> np.uint64(48)
            common = np.bincount(shared.astype(np.int64), minlength=len(n_a))
            similar = pa.array((100 + percent) * common >= percent * (n_a + n_b))
            yield {c: part.column(c).filter(similar) for c in ("a", "b")}

    return map_batches(pairs, run, "a long, b long")


def kept_lines(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``doc_id, lines``: the numbers of the lines that stay, of those with a word."""
    sketches = written(sketch_lines(docs), "line-sketches")
    groups = linked_groups(
        sketches.drop("at"),
        lambda ids: load_lines(docs, sketches.join(ids, "id").select("id", "at")),
        percent,
        as_items=as_shingles,
        compare=similar_lines,
    )
    places = sketches.select("id", "at")
    linked = places.join(groups, "id")
    first = linked.groupBy("component_id").agg(F.min("at").alias("first"))
    copies = linked.join(first, "component_id").where("at > first").select("id")
    return places.join(copies, "id", "left_anti").groupBy("at.doc_id").agg(F.collect_list("at.line").alias("lines"))


def deduplicate_lines(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``docs`` with ``text`` cut to the lines that stay, and how many there were.

    Adds ``n_lines`` and ``n_removed`` (lines with a word) in place of columns so named.
    """
    columns = [c for c in docs.columns if c not in ("text", "n_lines", "n_removed")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, CUT_ROWS) for b in batches for i in range(0, b.num_rows, CUT_ROWS)):
            texts, totals, cuts = [], [], []
            rows = zip(batch.column("text").to_pylist(), batch.column("_id").to_pylist(), batch.column("_lines").to_pylist(), strict=True)
            for text, doc_id, kept in rows:
                lines = (text or "").split("\n")
                worded = [bool(line.strip(" \t\n\v\f\r")) for line in lines]
                stay = set(kept or [])
                left = [x for i, x in enumerate(lines) if not worded[i] or doc_id is None or i in stay]
                totals.append(sum(worded))
                cuts.append(len(lines) - len(left))
                changed = "" if not any(x.strip(" \t\n\v\f\r") for x in left) else "\n".join(left)
                texts.append(changed if cuts[-1] else text)
            held = {c: batch.column(c) for c in columns}
            yield pa.RecordBatch.from_pydict(
                {**held, "text": pa.array(texts, pa.string()), "n_lines": pa.array(totals, pa.int64()), "n_removed": pa.array(cuts, pa.int64())}
            )

    kept = kept_lines(docs, percent).select(F.col("doc_id").alias("_id"), F.col("lines").alias("_lines"))
    joined = docs.join(kept, F.col("doc_id") == F.col("_id"), "left").withColumn("_id", F.col("doc_id"))
    schema = docs.select(*columns, "text", F.lit(0).cast("long").alias("n_lines"), F.lit(0).cast("long").alias("n_removed")).schema
    return joined.mapInArrow(run, schema)
