"""Benchmark passages in texts, compared with a search for each window."""

from __future__ import annotations

import random
import re

from gridpulse.llm import decontamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def lower(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(docs: list[tuple], items: list[tuple], size: int) -> set[tuple]:
    found = set()
    for doc_id, text in docs:
        words, hits, held = lower(text), set(), set()
        for item_id, item in items:
            own = lower(item)
            n = min(size, len(own))
            windows = {tuple(own[i : i + n]) for i in range(len(own) - n + 1)} if n else set()
            at = [i for i in range(len(words) - n + 1) if tuple(words[i : i + n]) in windows]
            hits |= {j for i in at for j in range(i, i + n)}
            held |= {item_id} if at else set()
        if hits:
            found.add((doc_id, tuple(sorted(hits)), tuple(sorted(held))))
    return found


def test_every_window_is_found(spark):
    chosen = random.Random(6)
    # Made-up words with signs whose lower case depends on what stands around them.
    said = ["ΟΔΟΣ", "Σ", "ΑΣ", "ς", "İstanbul", "A", "a", "Straße", "b-c", "É", "é"]

    def text(n: int) -> str:
        return "".join(chosen.choice(said) + chosen.choice([" ", ", ", "\n", " . "]) for _ in range(n))

    items = [(i, text(chosen.choice([0, 1, 3, 12]))) for i in range(12)] + [(99, None), (100, "ΤΟΥ ΟΔΟΣ " * 6)]
    docs = [(i, text(chosen.randint(0, 60))) for i in range(150)] + [(200, None), (201, "ΤΟΥ ΟΔΟΣ " * 6)]
    docs += [(300 + i, f"{text(5)} {item or ''} {text(5)}") for i, item in items]
    found = decontamination.find_leaks(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"), 4
    )
    result = {(r.doc_id, tuple(r.hit_words), tuple(sorted(r.item_ids))) for r in found.collect()}
    assert result == expected(docs, items, 4)
    assert {r[1] for r in result if r[0] == 201} == {tuple(range(12))}
