"""Candidates among sets that share a crowded bucket, against all pairs."""

from __future__ import annotations

import random
from itertools import combinations

from gridpulse.llm import similarity
from gridpulse.llm.similarity import alike_differences

PERCENT = 80


def similar(a: set, b: set) -> bool:
    return 100 * len(a & b) >= PERCENT * len(a | b)


def candidates(spark, sets: list[set]) -> tuple[set, set]:
    """Pairs that ``alike_differences`` finds, and similar pairs that the centre, set 0, doesn't link."""
    linked = [similar(s, sets[0]) for s in sets]
    parts = [0 if near else i for i, near in enumerate(linked)]
    members = [(i, len(s), parts[i], 0, len(sets[0])) for i, s in enumerate(sets) if i]
    members = spark.createDataFrame(members, "id long, n long, part long, hub long, n_hub long")
    held = spark.createDataFrame([(i, sorted(s)) for i, s in enumerate(sets)], "id long, held array<long>")
    found = {tuple(sorted((r.a, r.b))) for r in alike_differences(members, held, PERCENT).collect()}
    apart = {(a, b) for a, b in combinations(range(1, len(sets)), 2) if parts[a] != parts[b] and similar(sets[a], sets[b])}
    return found, apart


def changed(items: set, share: float, pool: range, rng: random.Random) -> set:
    """``items`` with about ``share`` of them replaced, lost or joined by others of ``pool``."""
    kept = {x for x in items if rng.random() > share}
    return kept | set(rng.sample(pool, int(len(items) * share * rng.random() * 1.5)))


def test_no_similar_pair_is_missed(spark):
    rng = random.Random(5)
    for pool in (range(100, 160), range(100, 2_000)):  # few other items meet often, many seldom
        sets = [set(range(60))]
        for _ in range(60):
            sets.append(changed(rng.choice(sets), rng.choice((0.03, 0.08, 0.15)), pool, rng))
        found, apart = candidates(spark, sets)
        assert apart and apart <= found


def test_far_copies_with_changes_of_their_own_make_no_pairs(spark):
    rng = random.Random(6)
    centre = set(range(200))
    near = [changed(centre, 0.03, range(1_000, 10**6), rng) for _ in range(150)]
    far = [set(rng.sample(range(200), 165)) | set(rng.sample(range(1_000, 10**6), 35)) for _ in range(150)]
    found, apart = candidates(spark, [centre, *near, *far])
    assert not apart and len(found) < 300


def test_linked_centres_are_one(spark, monkeypatch):
    """Forty near copies of one set fill two crowded buckets, each with a centre of its own."""
    rng = random.Random(7)
    root = set(range(400))
    near = [root, *(changed(root, 0.02, range(1_000, 10**6), rng) for _ in range(39))]
    far = [set(rng.sample(range(400), 300)) | set(rng.sample(range(1_000, 10**6), 100)) for _ in range(20)]
    twin = far[0] - {min(far[0])}  # similar to a set that is far from both centres
    sets = dict(enumerate([*near, *far, twin]))
    # What only sets 0 and 1 share makes them the most central ones of bands 1 and 2.
    bands = {i: [1, 2] for i in sets} | {0: [1, *range(10, 30)], 1: [2, *range(10, 30)]}
    sketches = spark.createDataFrame(
        [(i, len(s), i, i, bands[i]) for i, s in sets.items()], "id long, n long, digest_a long, digest_b long, bands array<long>"
    )
    held = spark.createDataFrame([(i, sorted(s)) for i, s in sets.items()], "id long, held array<long>")
    compared = []
    find = similarity.alike_differences
    monkeypatch.setattr(similarity, "alike_differences", lambda m, *rest: compared.append(m.select("id", "hub").collect()) or find(m, *rest))
    groups = {r.id: r.component_id for r in similarity.similar_groups(sketches, lambda ids: held.join(ids, "id"), PERCENT).collect()}
    assert groups == {i: 0 if i < 40 else 40 if i in (40, 60) else i for i in sets}
    (pairs,) = compared
    assert len(pairs) == len({r.id for r in pairs}) == len(sets) - 1


def test_bucket_of_two_is_compared_once(spark, monkeypatch):
    counts = {}

    def written(df, name, write=similarity.written):
        held = write(df, name)
        counts[name] = held.count()
        return held

    monkeypatch.setattr(similarity, "written", written)
    sketches = spark.createDataFrame([(i, 20, [7, 100 + i]) for i in (1, 2)], "id long, n long, bands array<long>")
    held = spark.createDataFrame([(i, list(range(10 * i, 10 * i + 20))) for i in (1, 2)], "id long, held array<long>")
    groups = similarity.linked_groups(sketches, lambda ids: held.join(ids, "id"), PERCENT)
    assert groups.count() == 0
    assert (counts["band-members"], counts["mixed-buckets"]) == (2, 0)
