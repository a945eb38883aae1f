"""The conversation trie, compared with one built from nested prefixes."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from gridpulse.llm import queries

TURNS = "conv_id int, turn int, role string, text string, depth int"


def expected_nodes(convs: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members: dict[tuple, list[int]] = defaultdict(list)
    for conv, turns in sorted(convs.items()):
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
    found = set()
    for path, held in members.items():
        children = [p for p in members if len(p) == len(path) + 1 and p[: len(path)] == path]
        below = [p for p in members if p[: len(path)] == path]
        leaves = [p for p in below if not any(len(q) == len(p) + 1 and q[: len(p)] == p for q in members)]
        saved = sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p)
        ends = ",".join(str(c) for c in held if len(convs[c]) == len(path))
        parent = members[path[:-1]][0] if path else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        found.add((held[0], len(path), parent, len(held), len(children), len(leaves), saved, digest))
    return found


def test_trie_equals_nested_prefixes(spark):
    chosen = random.Random(11)
    # Made-up turns: few distinct ones, so that many conversations share a beginning.
    said = [("user", "hi"), ("user", ""), ("bot", "hi"), ("bot", "naïve"), ("", "x" * 50)]
    convs = {i * 3: chosen.choices(said[: chosen.randint(1, 5)], k=chosen.randint(0, 9)) for i in range(120)}
    convs |= {1000 + i: [("user", "hi")] * 21 for i in range(600)} | {5: [("bot", "hi")] * 40}
    rows = [(c, t, *turn, 1) for c, turns in convs.items() for t, turn in enumerate(turns)]
    rows = [(c, None if t == 0 else t, role or None, text or None, x) for c, t, role, text, x in rows]
    chosen.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in convs] * 2, "conv_id long")
    found = queries.trie_nodes(spark.createDataFrame(rows, TURNS), ids).collect()
    assert len(found) == len(set(map(tuple, found)))
    assert set(map(tuple, found)) == expected_nodes(convs)


def test_tables_with_odd_rows(spark):
    rows = [(None, 1, "user", "lost", 0), (7, 2, "bot", "yes", 0), (7, 1, None, None, 0), (7, 2, "bot", "yes", 0)]
    turns = spark.createDataFrame(rows, TURNS)
    found = queries.trie_nodes(turns, turns.select("conv_id")).collect()
    assert set(map(tuple, found)) == expected_nodes({7: [("", ""), ("bot", "yes"), ("bot", "yes")]})
    assert queries.trie_nodes(turns.limit(0), turns.limit(0).select("conv_id")).collect() == []
