"""Packing documents into sequences of fixed length, as a cutting-stock problem.

Documents are cut into full sequences and one shorter rest. The rests' lengths form a
histogram, and column generation solves the linear program over patterns (which lengths
share a sequence): the duals price the lengths, a knapsack by dynamic programming finds
the pattern that improves most, and so on to the optimum. Rounded down, the patterns
take nearly all rests; the few left are packed largest first. Each rest then finds its
place from its rank among those of its length. Short rests of equal length share places
that they fill to the last token, so that texts of a few tokens leave no padding.

The program sees the histogram alone, whose size doesn't depend on the data. Null and
empty texts are one end token. Ties in length are ranked by a hash and the id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridpulse.llm.tables import map_batches
from gridpulse.llm.text import blocks, positions
from gridpulse.llm.tokens import encoder, with_ends

SEQUENCE = 2048
GRAIN = 16  # the plan counts in this many tokens
RANK_PARTS, FULL_PARTS = 64, 4096  # pieces of one length are ranked in parts; most are full sequences


def cut_documents(docs: DataFrame, tokenizer_json: str, size: int = SEQUENCE) -> DataFrame:
    """``doc_id, start, length, ids, doc_tokens``: each document's pieces of up to ``size`` tokens.

    ``ids`` holds the piece's ids as little-endian unsigned 32-bit numbers.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def run(batch: pa.RecordBatch) -> Iterator[dict]:
        for block in blocks(batch.column("text")):
            ids, counts = with_ends(*encoder(shared.value).encode(block))
            n_pieces = -(-counts // size)
            rows = np.repeat(np.arange(len(counts)), n_pieces)
            starts = positions(np.zeros(len(counts), np.int64), n_pieces) * size
            lengths = np.minimum(counts[rows] - starts, size)
            offsets = np.append(0, np.cumsum(lengths) * 4).astype(np.int32)
            data = pa.py_buffer(ids.astype("<u4").tobytes())
            yield {
                "doc_id": batch.column("doc_id").take(pa.array(block.first + rows)),
                "start": starts,
                "length": lengths,
                "ids": pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(offsets), data]),
                "doc_tokens": counts[rows],
            }

    schema = "doc_id long, start long, length long, ids binary, doc_tokens long"
    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), run, schema)


def best_pattern(sizes: np.ndarray, values: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """How many of each size (ascending) fit the capacity at the highest value (a knapsack)."""
    best, choice = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    fitting = np.searchsorted(sizes, np.arange(capacity + 1), "right")
    for room in range(int(sizes[0]), capacity + 1):
        totals = values[: fitting[room]] + best[room - sizes[: fitting[room]]]
        choice[room] = np.argmax(totals)
        best[room] = totals[choice[room]]
    pattern, room = np.zeros(len(sizes)), capacity
    while choice[room] >= 0:
        pattern[choice[room]] += 1
        room -= sizes[choice[room]]
    return best[capacity], pattern


def solve_patterns(
    sizes: np.ndarray, demand: np.ndarray, capacity: int, tolerance: float = 3e-3, max_steps: int = 2000
) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (rows) and how often to use each, to hold ``demand`` rests of each size.

    A revised simplex method over the patterns. It ends when the duals prove that no
    solution needs fewer sequences by more than ``tolerance`` of them, or after
    ``max_steps``; any basis on the way holds all rests.
    """
    n = len(sizes)
    # Uneven extra demand, far below one rest, keeps the method from cycling.
    demand = demand + 1e-4 * (1 + np.random.default_rng(7).random(n))
    basis = np.diag((capacity // sizes).astype(float))
    cost, inverse = np.ones(n), np.diag(1 / np.diag(basis))
    for step in range(1, max_steps):
        if step % 50 == 0:
            inverse = refined(basis, inverse)
        amounts, duals = times_vector(inverse, demand), times_vector(inverse.T, cost)
        value, entering, price = 0.0, np.zeros(n), 0.0
        if duals.min() < -1e-7:
            entering[np.argmin(duals)] = -1.0  # room for more of a size than there are
        else:
            value, entering = best_pattern(sizes, np.maximum(duals, 0), capacity)
            price = 1.0
            if value <= 1 + tolerance:
                break
        change = times_vector(inverse, entering)
        usable = change > 1e-7
        if not usable.any():
            break
        steps = np.where(usable, np.maximum(amounts, 0) / np.where(usable, change, 1), np.inf)
        leaving = int(np.argmin(steps))
        basis[:, leaving], cost[leaving] = entering, price
        row = inverse[leaving] / change[leaving]
        inverse = inverse - np.outer(change, row)
        inverse[leaving] = row
    used = cost > 0
    return basis.T[used], np.maximum(times_vector(refined(basis, inverse), demand), 0)[used]


# These matrices are small: NumPy's own loops beat a threaded linear algebra library,
# whose threads would compete with Spark's on the driver.
def times_vector(matrix: np.ndarray, vector: np.ndarray) -> np.ndarray:
    return np.einsum("ij,j->i", matrix, vector)


def refined(matrix: np.ndarray, inverse: np.ndarray) -> np.ndarray:
    """``inverse`` without the rounding errors that updates have left (a Newton step)."""
    return 2 * inverse - np.einsum("ij,jk->ik", inverse, np.einsum("ij,jk->ik", matrix, inverse))


def plan_sequences(demand: np.ndarray) -> list[tuple[dict[int, int], int]]:
    """Patterns and whole numbers of sequences that hold all rests.

    ``demand[i]`` rests have the size ``i + 1``; a sequence has room for ``len(demand)``.
    A pattern maps ``i`` to a count.
    """
    left, plan = demand.astype(np.int64), []
    kinds = np.flatnonzero(left)
    if len(kinds):
        for pattern, amount in zip(*solve_patterns(kinds + 1, left[kinds].astype(float), len(left)), strict=True):
            counts = {int(kinds[i]): int(pattern[i]) for i in np.flatnonzero(pattern)}
            times = min(int(amount), *(int(left[i]) // n for i, n in counts.items()))
            if times > 0:
                plan.append((counts, times))
                for i, n in counts.items():
                    left[i] -= n * times
    while left.any():
        room, counts = len(demand), {}
        for i in np.flatnonzero(left)[::-1]:
            if n := min(int(left[i]), room // (int(i) + 1)):
                counts[int(i)] = n
                room -= n * (int(i) + 1)
        times = min(int(left[i]) // n for i, n in counts.items())
        plan.append((counts, times))
        for i, n in counts.items():
            left[i] -= n * times
    return plan


def place_rests(counts: np.ndarray, size: int, grain: int) -> tuple[np.ndarray, list[tuple]]:
    """How many places of each number of grains are needed, and which rests go to which.

    ``counts[k]`` rests have the length k. ``grain`` short rests of one length k fill k grains
    to the last token, so they share a place. A row ``length, from, to, share, grains, first``
    says that the rests with these ranks go, ``share`` to a place, to places from ``first`` on.
    """
    demand, rows = np.zeros(size // grain, np.int64), []
    for length in map(int, np.flatnonzero(counts)):
        n = int(counts[length])
        together = n - n % grain if length <= size // grain else 0
        for start, end, share, grains in ((0, together, grain, length), (together, n, 1, -(-length // grain))):
            if end > start:
                rows.append((length, start, end, share, grains, int(demand[grains - 1])))
                demand[grains - 1] += (end - start) // share
    return demand, rows


def pack(pieces: DataFrame, size: int = SEQUENCE, grain: int = GRAIN) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have ``doc_id, start, length``."""
    spark = pieces.sparkSession
    # Rests too long to share a place count as the next multiple of ``grain``.
    kind = F.when(F.col("length") <= size // grain, F.col("length")).otherwise(F.ceil(F.col("length") / grain) * grain)
    n_parts = F.when(F.col("length") == size, FULL_PARTS).otherwise(RANK_PARTS)
    part = F.pmod(F.xxhash64("doc_id", "start"), n_parts).cast("int")
    sized = pieces.withColumn("_kind", kind.cast("int")).withColumn("_part", part)

    counts = sized.groupBy("_kind", "_part").agg(F.count("*").alias("n")).toPandas()
    counts = counts.sort_values(["_kind", "_part"])
    counts["before"] = counts.groupby("_kind")["n"].cumsum() - counts["n"]
    ranks = spark.createDataFrame(
        [tuple(map(int, r)) for r in counts[["_kind", "_part", "before"]].to_numpy()], "_kind int, _part int, _before long"
    )
    demand, placed = place_rests(np.bincount(counts["_kind"], weights=counts["n"], minlength=1), size, grain)
    places = spark.createDataFrame(placed, "_kind int, _low long, _high long, _share long, _grains int, _place long")
    rows, first = [], 0
    filled = np.zeros(len(demand), np.int64)
    for pattern, times in plan_sequences(demand):
        for i, n in pattern.items():
            rows.append((i + 1, int(filled[i]), int(filled[i] + n * times), n, first))
            filled[i] += n * times
        first += times
    plan = spark.createDataFrame(rows, "_grains int, _from long, _to long, _each long, _first long")

    within = F.row_number().over(Window.partitionBy("_kind", "_part").orderBy("doc_id", "start")) - 1
    ranked = sized.withColumn("_within", within).join(F.broadcast(ranks), ["_kind", "_part"])
    ranked = ranked.withColumn("_rank", F.col("_before") + F.col("_within"))
    put = ranked.join(F.broadcast(places), "_kind").where("_rank >= _low and _rank < _high")
    put = put.withColumn("_place", F.expr("_place + (_rank - _low) div _share"))
    put = put.join(F.broadcast(plan), "_grains").where("_place >= _from and _place < _to")
    put = put.withColumn("sequence_id", F.expr("_first + (_place - _from) div _each"))
    in_sequence = Window.partitionBy("sequence_id").orderBy(F.desc("_grains"), "_place", "_kind", "_rank")
    offset = F.coalesce(F.sum("length").over(in_sequence.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return put.withColumn("offset", offset).select(*pieces.columns, "sequence_id", "offset")
