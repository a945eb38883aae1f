"""The prefix trie of conversations, built by van Emde Boas recursion.

Conversations that begin with the same turns share nodes. Sequences are cut at half their
depth, the part before the cut gets a name, and both halves are cut again, all at once,
until single turns are left. Names are 128 bits of hashes over the names of halves, so
equal prefixes get equal names wherever they stand. Totals of subtrees then go the other
way: those of the lower tries hanging from a cut are added to the nodes above it, up to
the last cut, with twice the depth each time.

Every step works on single turns with keys of their own: neither a very long conversation
nor a first turn that most conversations share lands in one task.

A null role or text is an empty one. Turns come in the order of ``turn``, null first, and
equal ones in an order of their own that doesn't change. Repeated rows are repeated turns.
Rows without ``conv_id`` are left out, and so are other columns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridpulse.functions.frames import dense_index
from gridpulse.llm.tables import written

MEMBER_BLOCK = 256


class Trie(NamedTuple):
    """``nodes`` (a row each, named ``x, y``) and ``ends``: the node in which each conversation ends."""

    nodes: DataFrame
    ends: DataFrame


def name(*parts: str) -> list[Column]:
    """The name ``x, y`` of what ``parts`` name."""
    return [F.xxhash64(F.lit(seed), *parts).alias(c) for seed, c in ((1, "x"), (2, "y"))]


def numbered_turns(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """``conv_id, d, n, x, y, size``: the ``d``-th of ``n`` turns, and turn 0 of each conversation."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text"))
    plain = turns.where("conv_id is not null").select(F.col("conv_id").cast("long"), "turn", role, text)
    hashed = plain.select("conv_id", "turn", *name("role", "text"), F.length("text").cast("long").alias("size"))
    order = [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("x"), F.col("y")]
    indexed = dense_index(written(hashed, "turns"), order)
    first = indexed.groupBy("conv_id").agg(F.min("index").alias("first"), F.count("*").alias("n"))
    own = indexed.join(first, "conv_id").select("conv_id", (F.col("index") - F.col("first") + 1).alias("d"), "n", "x", "y", "size")
    if conversations is not None:
        named = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")).distinct()
        first = named.join(first, "conv_id", "full")
    zero = F.lit(0).cast("long")
    roots = first.select("conv_id", zero.alias("d"), F.coalesce("n", zero).alias("n"), *(zero.alias(c) for c in ("x", "y", "size")))
    return written(own.unionByName(roots), "turns")


def cut_prefixes(turns: DataFrame) -> DataFrame:
    """``conv_id, d, x, y``: the name of the first ``d`` turns, for every ``d`` up to one beyond the last."""
    longest = turns.agg(F.max("n")).first()[0] or 0
    halves = [turns.select("conv_id", F.col("d").alias("b"), "x", "y")]
    while 2 ** len(halves) <= longest + 1:
        left = F.col("b") % 2 == 0
        sides = [F.max(F.when(side, F.col(c))).alias(c + i) for i, side in (("1", left), ("2", ~left)) for c in ("x", "y")]
        pairs = halves[-1].groupBy("conv_id", F.shiftright("b", 1).alias("b")).agg(F.count("*").alias("held"), *sides)
        halves.append(written(pairs.where("held = 2").select("conv_id", "b", *name("x1", "y1", "x2", "y2")), "halves"))
    zero = F.lit(0).cast("long")
    pieces = turns.where("d = 0").select("conv_id", zero.alias("b"), zero.alias("px"), zero.alias("py"))
    for half in reversed(halves):
        # The upper part of each piece has the piece's prefix; the lower one also has the upper part in its own.
        upper = half.where("b % 2 = 0").select("conv_id", F.shiftright("b", 1).alias("b"), "x", "y")
        x, y = name("px", "py", "x", "y")
        above = F.struct((F.col("b") * 2).alias("b"), "px", "py")
        below = F.when(F.col("x").isNotNull(), F.struct((F.col("b") * 2 + 1).alias("b"), x.alias("px"), y.alias("py")))
        pieces = pieces.join(upper, ["conv_id", "b"], "left").select("conv_id", F.explode(F.array(above, below)).alias("p"))
        pieces = pieces.where("p is not null").select("conv_id", "p.*")
    return pieces.select("conv_id", F.col("b").alias("d"), F.col("px").alias("x"), F.col("py").alias("y"))


def trie_paths(turns: DataFrame) -> DataFrame:
    """``turns`` with the name ``x, y`` of the node that each leads to, and of its parent ``px, py``."""
    names = written(cut_prefixes(turns), "prefixes")
    columns, none = ["n", "size", "x", "y", "px", "py"], F.lit(None).cast("long")
    parts = [
        turns.select("conv_id", "d", "n", "size"),
        names.select("conv_id", (F.col("d") - 1).alias("d"), "x", "y"),
        names.select("conv_id", "d", F.col("x").alias("px"), F.col("y").alias("py")),
    ]
    parts = [p.select("conv_id", "d", *(c if c in p.columns else none.alias(c) for c in columns)) for p in parts]
    joined = parts[0].unionByName(parts[1]).unionByName(parts[2]).groupBy("conv_id", "d")
    return written(joined.agg(*(F.max(c).alias(c) for c in columns)).where("n is not null"), "paths")


def grafted_totals(nodes: DataFrame, paths: DataFrame, values: list[str]) -> DataFrame:
    """``x, y`` and the sums of ``values`` over each node's subtree."""
    deepest = nodes.agg(F.max("d")).first()[0] or 0
    sums, columns = [F.sum(v).alias(v) for v in values], ["x", "y", "px", "py", "d", "conv_id", *values]
    totals, half = nodes.select(columns), 1
    while half <= deepest:
        # Roots of the lower tries of this depth, gathered by the node that they hang from.
        lower = totals.where(F.col("d") % (2 * half) == half).groupBy("px", "py", "d").agg(F.min("conv_id").alias("conv_id"), *sums)
        lower = lower.select("conv_id", (F.floor(F.col("d") / half) - 1).alias("part"), *values)
        upper = paths.where(f"d div {half} % 2 = 0 and n >= (d div {half} + 1) * {half}").withColumn("part", F.expr(f"d div {half}"))
        raised = upper.join(lower, ["conv_id", "part"]).groupBy("x", "y").agg(
            *(F.min(c).alias(c) for c in ("px", "py", "d", "conv_id")), *sums
        )
        totals = totals.unionByName(written(raised.select(columns), "totals"))
        half *= 2
    return totals.groupBy("x", "y").agg(*sums)


def build_trie(turns: DataFrame, conversations: DataFrame | None = None) -> Trie:
    """The trie of ``turns`` (``conv_id, turn, role, text``).

    ``conversations`` may list ids of conversations without turns: they end in the root. A
    node's ``conv_id`` is the smallest that passes it; with its ``depth`` that is unique.
    ``n_convs`` pass it, ``n_leaves`` of the nodes below (or itself) have no children, and
    ``saved_tokens`` characters needn't be stored or read again in its subtree, because
    conversations share them.
    """
    paths = trie_paths(numbered_turns(turns, conversations))
    named = paths.groupBy("x", "y").agg(
        *(F.min(c).alias(c) for c in ("px", "py", "d", "conv_id", "size")), F.count("*").alias("n_convs")
    )
    named = written(named, "nodes")
    children = named.where("d > 0").groupBy(F.col("px").alias("x"), F.col("py").alias("y")).agg(F.count("*").alias("n_children"))
    nodes = named.join(children, ["x", "y"], "left").fillna(0, ["n_children"])
    nodes = nodes.withColumns(
        {"n_leaves": (F.col("n_children") == 0).cast("long"), "saved_tokens": (F.col("n_convs") - 1) * F.col("size")}
    )
    nodes = written(nodes, "nodes")
    totals = grafted_totals(nodes, paths, ["n_leaves", "saved_tokens"])
    parents = named.select(F.col("x").alias("px"), F.col("y").alias("py"), F.col("conv_id").alias("parent_conv_id"))
    result = nodes.drop("n_leaves", "saved_tokens").join(totals, ["x", "y"]).join(parents, ["px", "py"], "left")
    columns = ["conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    return Trie(result.select("x", "y", F.col("d").alias("depth"), *columns), paths.where("d = n").select("x", "y", "conv_id"))


def member_digests(ends: DataFrame) -> DataFrame:
    """``x, y, ends_sha256``: SHA-256 of the ids of the conversations that end in each node.

    Ids are written in decimal, in order, with commas between them. They arrive in blocks
    and are hashed as they come, so a node may have any number of them.
    """
    block = F.floor(F.col("conv_id") / MEMBER_BLOCK).alias("block")
    ids = F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")
    blocks = ends.groupBy("x", "y", block).agg(ids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held = None, hashlib.sha256()
        for batch in batches:
            found = []
            for x, y, ids in zip(*(batch.column(c).to_pylist() for c in ("x", "y", "ids")), strict=True):
                if (x, y) != current:
                    if current:
                        found.append((*current, held.hexdigest()))
                    current, held = (x, y), hashlib.sha256(ids.encode())
                else:
                    held.update(f",{ids}".encode())
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found, strict=True)], ["x", "y", "ends_sha256"])
        if current:
            columns = [pa.array([v]) for v in (*current, held.hexdigest())]
            yield pa.RecordBatch.from_arrays(columns, ["x", "y", "ends_sha256"])

    dealt = blocks.repartition("x", "y").sortWithinPartitions("x", "y", "block").select("x", "y", "ids")
    return dealt.mapInArrow(run, "x long, y long, ends_sha256 string")
