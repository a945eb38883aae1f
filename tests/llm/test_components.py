"""Connected components of graphs made up for the tests."""

from __future__ import annotations

import random

import pytest

from gridpulse.llm import components


@pytest.fixture
def tables(monkeypatch):
    """Names of the tables that a search writes."""
    names = []

    def written(df, name, write=components.written):
        names.append(name)
        return write(df, name)

    monkeypatch.setattr(components, "written", written)
    return names


def chains(spark, lengths):
    """Paths through shuffled ids, with a loop and a reversed pair, and the smallest id each leads to."""
    ids = random.Random(7).sample(range(-1000, 1000), sum(lengths))
    links, expected = [], {}
    for n in lengths:
        path, ids = ids[:n], ids[n:]
        links += [*zip(path, path[1:], strict=False), (path[1], path[0]), (path[0], path[0])]
        expected |= dict.fromkeys(path, min(path))
    return spark.createDataFrame(links, "a long, b long").repartition(8), expected


def test_links_of_one_share_take_no_round(spark, tables):
    links, expected = chains(spark, [2, 3, 40])
    assert {r.id: r.component_id for r in components.connected_components(links).collect()} == expected
    assert tables == ["links", "joined-links"]


def test_rounds_follow_links_between_shares(spark, tables, monkeypatch):
    monkeypatch.setattr(components, "SHARE_LINKS", 8)
    links, expected = chains(spark, [2, 3, 40])
    found = [tuple(r) for r in components.connected_components(links).collect()]
    assert sorted(found) == sorted(expected.items())
    assert len(tables) > 2
