"""Passages that occur more than once: finding where an exact comparison is needed.

Every window of a fixed width is named after the least hash among its short grams. Equal
windows have the same name, so only windows of one name need comparing, and consecutive
windows mostly share one and form a run. Runs of equal content are settled as one row:
copies cost a row for every few dozen symbols, not one for each. What is left are runs
of one name but different content, at the edges of repeated passages. Their text is
fetched and compared window by window by the caller's structure.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridpulse.llm.tables import map_batches, map_partitions, written
from gridpulse.llm.text import Block, blocks, positions, prefix_sums, span_hashes

# States of a run. A witness is known to be repeated but shows its content to others; a
# periodic run, whose name recurs within its windows, may repeat itself.
PLAIN, REPEATED, WITNESS, PERIODIC = 0, 1, 2, 3
COMPARED_WINDOWS = 200_000

# Symbols of a block (codes to hash, and what to compare) and the first one of each text.
Reader = Callable[[Block], tuple[np.ndarray, np.ndarray, np.ndarray]]


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` consecutive values."""
    least, size, n = values, 1, len(values) - width + 1
    while 2 * size <= width:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    return np.minimum(least[:n], least[width - size : width - size + n])


def window_runs(codes: np.ndarray, first: np.ndarray, width: int, gram: int) -> dict[str, np.ndarray]:
    """Runs of windows of one name: ``name, digest, text, start, n, state``.

    ``start`` counts from the block's first symbol.
    """
    starts = positions(first[:-1], np.maximum(np.diff(first) - width + 1, 0))
    if not len(starts):
        return {k: np.zeros(0, np.int64) for k in ("name", "digest", "text", "start", "n", "state")}
    sums, at = prefix_sums(codes), np.arange(len(codes) - gram + 1)
    grams = span_hashes(sums, at, at + gram)
    names = sliding_min(grams, width - gram + 1)[starts]
    opens = np.append(True, (names[1:] != names[:-1]) | (starts[1:] != starts[:-1] + 1))
    heads = np.flatnonzero(opens)
    counts = np.diff(np.append(heads, len(starts)))
    pieces = -(-counts // width)  # in monotonous text a name can last
    heads = np.repeat(heads, pieces) + positions(np.zeros(len(heads), np.int64), pieces) * width
    counts = np.diff(np.append(heads, len(starts)))
    begin, inside = starts[heads], counts + width - gram
    same = grams[positions(begin, inside)] == np.repeat(names[heads], inside)
    times = np.add.reduceat(same, np.cumsum(inside) - inside, dtype=np.int64)
    return {
        "name": names[heads].view(np.int64),
        "digest": span_hashes(sums, begin, begin + counts - 1 + width).view(np.int64),
        "text": np.searchsorted(first, begin, "right") - 1,
        "start": begin,
        "n": counts,
        "state": np.where(times > 1, PERIODIC, PLAIN),
    }


def settle(runs: dict[str, np.ndarray], keep_first: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group runs of equal content: an order, each group's first run in it, and new states.

    With ``keep_first`` the first run of a group stays and later ones are repeated; else
    all runs of a group of two are, and the first also bears witness for its content.
    """
    order = np.lexsort([runs[k] for k in ("start", "doc_id", "n", "digest", "name")])
    a, b = order[1:], order[:-1]
    heads = np.append(True, np.any([runs[k][a] != runs[k][b] for k in ("name", "digest", "n")], axis=0))[: len(order)]
    states = np.where(heads, runs["state"][order], REPEATED)
    if not keep_first:
        group = np.cumsum(heads) - 1
        states[heads & (np.bincount(group, minlength=1)[group] > 1)] = WITNESS
    return order, heads, states


def find_runs(docs: DataFrame, read: Reader, width: int, gram: int, keep_first: bool) -> DataFrame:
    """Runs of all texts; each batch settles its own copies before the shuffle."""

    def run(batch: pa.RecordBatch) -> Iterator[dict]:
        ids, found = np.asarray(batch.column("doc_id")), []
        for block in blocks(batch.column("text")):
            codes, _, first = read(block)
            runs = window_runs(codes, first, width, gram)
            text = runs.pop("text")
            found.append(runs | {"doc_id": ids[block.first + text], "start": runs["start"] - first[text]})
        runs = {k: np.concatenate([x[k] for x in found]) for k in ("name", "digest", "doc_id", "start", "n", "state")}
        order, _, state = settle(runs, keep_first)
        yield {k: v[order] for k, v in runs.items()} | {"state": state.astype(np.int8)}

    schema = "name long, digest long, doc_id long, start long, n long, state byte"
    return map_batches(docs, run, schema)


def compare_runs(runs: DataFrame, keep_first: bool) -> DataFrame:
    """``name, doc_id, start, n, state`` of runs that are repeated or still open."""

    def run(table: pa.Table) -> Iterator[dict]:
        held = {c: table[c].to_numpy() for c in table.column_names}
        done = held["state"] == REPEATED
        yield {k: held[k][done] for k in ("name", "doc_id", "start", "n", "state")}
        held = {k: v[~done] for k, v in held.items()}
        order, heads, state = settle(held, keep_first)
        name = held["name"][order]
        kinds = np.cumsum(np.append(True, name[1:] != name[:-1])[: len(name)]) - 1
        contested = np.bincount(kinds[heads], minlength=1)[kinds] > 1 if len(kinds) else heads
        wanted = (state == REPEATED) | (heads & (contested | (state != PLAIN)))
        yield {k: held[k][order][wanted] for k in ("name", "doc_id", "start", "n")} | {"state": state[wanted].astype(np.int8)}

    # Settled runs need no company, so a common passage's copies spread over all tasks.
    deal = F.when(F.col("state") == REPEATED, F.xxhash64("doc_id", "start")).otherwise(F.col("name"))
    return map_partitions(runs.repartition(deal), run, "name long, doc_id long, start long, n long, state byte")


def fetch_contexts(texts: DataFrame, runs: DataFrame, read: Reader, width: int) -> DataFrame:
    """The runs with ``context``, the symbols that their windows cover."""

    def run(batch: pa.RecordBatch) -> Iterator[dict]:
        lists = batch.column("runs")
        for block in blocks(batch.column("text")):
            _, symbols, first = read(block)
            here = lists[block.first : block.last]
            flat = here.flatten()
            name, start, n, state = (flat.field(i) for i in range(4))
            text = np.repeat(np.arange(len(here)), np.asarray(here.value_lengths()))
            lengths = np.asarray(n) + width - 1
            data = symbols[positions(first[text] + np.asarray(start), lengths)].tobytes()
            offsets = np.append(0, np.cumsum(lengths) * symbols.itemsize).astype(np.int32)
            yield {
                "name": name,
                "doc_id": batch.column("doc_id").take(pa.array(block.first + text)),
                "start": start,
                "n": n,
                "state": state,
                "context": pa.Array.from_buffers(
                    pa.binary(), len(text), [None, pa.py_buffer(offsets), pa.py_buffer(data)]
                ),
            }

    listed = runs.groupBy("doc_id").agg(F.collect_list(F.struct("name", "start", "n", "state")).alias("runs"))
    schema = "name long, doc_id long, start long, n long, state byte, context binary"
    return map_batches(texts.join(listed, "doc_id").select("doc_id", "text", "runs"), run, schema)


def repeated_windows(
    docs: DataFrame, read: Reader, resolve: Callable[[dict], np.ndarray], width: int, gram: int, keep_first: bool
) -> DataFrame:
    """``doc_id, spans`` of texts with repeated windows.

    A span (``start``, ``n``) stands for ``n`` windows from a symbol on. ``docs`` has
    ``doc_id, text``. ``resolve`` gets contexts that share names and says which of their
    windows are repeated.
    """

    def run(table: pa.Table) -> Iterator[dict]:
        table = table.sort_by("name").combine_chunks()
        names, n = table["name"].to_numpy(), table["n"].to_numpy()
        # Whole names at a time, so that memory follows the largest name or the budget.
        ends = np.append(np.flatnonzero(names[1:] != names[:-1]) + 1, len(names))
        load = np.cumsum(n)[ends - 1] // COMPARED_WINDOWS
        stops = ends[np.append(load[1:] != load[:-1], True)]
        for first, last in zip(np.append(0, stops[:-1]).tolist(), stops.tolist(), strict=True):
            yield compare(table.slice(first, last - first))

    def compare(table: pa.Table) -> dict:
        held = {c: table[c].to_numpy() for c in ("doc_id", "start", "n", "state")}
        n, context = held["n"], table["context"].combine_chunks()
        held["context"] = context.chunk(0) if isinstance(context, pa.ChunkedArray) else context
        repeated = resolve(held) & np.repeat(held["state"] != WITNESS, n)
        owner = np.repeat(np.arange(len(n)), n)
        place = positions(held["start"], n)
        opens = repeated & np.append(True, ~repeated[:-1] | (owner[1:] != owner[:-1]))[: len(repeated)]
        heads = np.flatnonzero(opens)
        counts = np.diff(np.append(np.cumsum(repeated)[heads] - 1, repeated.sum()))
        return {"doc_id": held["doc_id"][owner[heads]], "start": place[heads], "n": counts}

    marks = written(compare_runs(find_runs(docs, read, width, gram, keep_first), keep_first), "window-runs")
    contexts = fetch_contexts(docs, marks.where(F.col("state") != REPEATED), read, width)
    resolved = map_partitions(contexts.repartition("name"), run, "doc_id long, start long, n long")
    known = marks.where(F.col("state").isin(REPEATED, WITNESS)).select("doc_id", "start", "n")
    return known.unionByName(resolved).groupBy("doc_id").agg(F.collect_list(F.struct("start", "n")).alias("spans"))


def covered(spans: pa.StructArray, text: np.ndarray, first: np.ndarray, total: int, width: int) -> np.ndarray:
    """Which of a block's ``total`` symbols lie in the windows of ``spans``."""
    depth = np.zeros(total + 1, np.int64)
    start = first[text] + np.asarray(spans.field(0))
    np.add.at(depth, start, 1)
    np.subtract.at(depth, start + np.asarray(spans.field(1)) + width - 1, 1)
    return np.cumsum(depth[:-1]) > 0
