"""Periodic runs, compared with a search over all periods."""

from __future__ import annotations

import random

import numpy as np
import pytest

from gridpulse.llm import periodic_runs


def is_lyndon(word: list[int]) -> bool:
    return all(word < word[i:] for i in range(1, len(word)))


def all_runs(words: list[str], length: int, exponent: int) -> list[tuple[int, int, int]]:
    """Every stretch that repeats with some period, without those of multiples of its period."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // exponent + 1):
        start = 0
        for i in range(period, len(words) + 1):
            if i == len(words) or words[i] != words[i - period]:
                if i - start >= exponent * period:
                    found.setdefault((start, i - start), period)
                start = i - period + 1
    return sorted((s, n, p) for (s, n), p in found.items() if n >= length)


def made_up_words(chosen: random.Random) -> list[str]:
    """Words over a small vocabulary, with repeated stretches in them."""
    words = chosen.choices("ab" if chosen.random() < 0.5 else "abcde", k=chosen.randint(0, 40))
    for _ in range(chosen.randint(0, 3)):
        part = chosen.choices("abcxyz", k=chosen.randint(1, 6)) * chosen.randint(2, 7)
        at = chosen.randint(0, len(words))
        words[at:at] = part[: chosen.randint(1, len(part))]
    return words


def test_lyndon_lengths():
    chosen = random.Random(5)
    for _ in range(400):
        ranks = chosen.choices(range(chosen.choice([1, 2, 3, 6])), k=chosen.randint(0, 24))
        ranks = np.unique(ranks, return_inverse=True)[1].tolist() if ranks else []
        longest = [max(j - i for j in range(i + 1, len(ranks) + 1) if is_lyndon(ranks[i:j])) for i in range(len(ranks))]
        assert periodic_runs.lyndon_lengths(ranks) == longest


@pytest.mark.parametrize(("length", "exponent"), [(6, 4), (2, 2), (9, 3)])
def test_runs_and_collapsed_texts(spark, length, exponent):
    chosen = random.Random(length)
    texts = [made_up_words(chosen) for _ in range(400)] + [["a"] * 3000, ["x", "y"] * 900 + ["z"]]
    rows = [(i, chosen.choice([" ", "\n \t"]).join(words)) for i, words in enumerate(texts)]
    found = periodic_runs.collapse_runs(spark.createDataFrame(rows, "doc_id long, text string"), length, exponent)
    for row in found.collect():
        words = texts[row.doc_id]
        runs = all_runs(words, length, exponent)
        assert [tuple(r) for r in row.runs] == runs
        dropped = {i for start, size, period in runs for i in range(start + period, start + size)}
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_tables_with_odd_rows(spark):
    rows = [(1, "go go go go go go", 5), (1, "go go go go go go", 5), (2, None, 6), (None, "  ", 7), (3, "é ü x", 0)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, runs int")
    found = periodic_runs.collapse_runs(docs).collect()
    assert sorted((r.doc_id or 0, len(r.runs), r.collapsed) for r in found) == [
        (0, 0, ""), (1, 1, "go"), (1, 1, "go"), (2, 0, ""), (3, 0, "é ü x")
    ]
    assert periodic_runs.collapse_runs(docs.limit(0)).collect() == []
    with pytest.raises(ValueError, match="two periods"):
        periodic_runs.collapse_runs(docs, 6, 1)
