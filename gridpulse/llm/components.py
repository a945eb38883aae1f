"""Connected components of a graph held in a table, by distributed union-find.

Every task first joins what its own share of the links connects, so that rounds only have to
follow links between shares. A round hooks every node's neighbours to the smallest of them,
first among larger nodes, then among smaller ones (large-star and small-star). Trees flatten
in a number of rounds that grows with the logarithm of the largest component. Shares hold
about a million links however many there are, and minima are aggregated before the shuffle,
so what a task holds doesn't grow with the largest component.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridpulse.llm.tables import map_partitions, written

SHARE_LINKS = 1 << 20  # links that a task joins, 16 MB


def joined_shares(links: DataFrame) -> DataFrame:
    """Pairs ``a, b`` that connect the same ids: each with the smallest one its share of the links leads to."""

    def run(table: pa.Table) -> Iterator[dict]:
        for first in range(0, table.num_rows, SHARE_LINKS):
            pairs = [np.asarray(table.column(c)[first : first + SHARE_LINKS]) for c in ("a", "b")]
            ids, places = np.unique(np.concatenate(pairs), return_inverse=True)
            least = smallest_linked(*np.split(places, 2), len(ids))
            hooked = np.flatnonzero(least < np.arange(len(ids)))
            yield {"a": ids[hooked], "b": ids[least[hooked]]}

    return map_partitions(links.select("a", "b"), run, "a long, b long")


def smallest_linked(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` nodes the smallest one that the links ``a, b`` lead to."""
    least = np.arange(n)
    while True:
        top_a, top_b = least[a], least[b]
        apart = top_a != top_b
        if not apart.any():
            return least
        a, b, top_a, top_b = a[apart], b[apart], top_a[apart], top_b[apart]
        np.minimum.at(least, np.maximum(top_a, top_b), np.minimum(top_a, top_b))
        while (least[least] != least).any():
            least = least[least]


def connected_components(links: DataFrame) -> DataFrame:
    """``id, component_id`` for each id in the pairs ``a, b``; the component's smallest id.

    Ids without a link don't appear. Repeated and reversed pairs and loops do no harm.
    """
    edges = written(links.select("a", "b"), "links")
    while True:
        shares = edges.coalesce(edges.count() // SHARE_LINKS + 1)
        edges = written(joined_shares(shares), "joined-links")
        if is_flat(edges):
            tops = edges.select(F.col("b").alias("id"), F.col("b").alias("component_id")).distinct()
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component_id")).unionByName(tops)
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.unionByName(least.where("m < a").select("a", F.col("m").alias("b"))).distinct()
        root = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(root, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        edges = written(small.where("a <> b").distinct(), "links")


def is_flat(edges: DataFrame) -> bool:
    """Whether each ``a`` stands in one pair only and is no other's ``b``."""
    ends = edges.select("a", F.lit(1).alias("up")).unionByName(edges.select(F.col("b").alias("a"), F.lit(0).alias("up")))
    nodes = ends.groupBy("a").agg(F.sum("up").alias("ups"), F.min("up").alias("least"))
    return nodes.where("ups > 1 or ups > least").isEmpty()
