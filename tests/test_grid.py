"""Calibration, time error, witnesses and backfill, compared with plain loops over the rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from statistics import mean, median

import pytest

from gridpulse.config import ARCHIVE_COLUMNS
from gridpulse.operators.disturbances import witnesses
from gridpulse.operators.grid import grid_time_error, station_calibration
from gridpulse.plans import archive as archive_plans
from gridpulse.session import new_work_folder
from gridpulse.sinks.archive import backfill_archive, write_archive_batch
from gridpulse.sources.archive import archive_scan

START = dt.datetime(2026, 3, 1, 22)
NAN = float("nan")
READINGS = "station string, event_ts timestamp, frequency_hz double, dev_abs_hz double"


def at(seconds: float) -> dt.datetime:
    return START + dt.timedelta(seconds=seconds)


def made_up_readings(seed: int, n: int, span: int) -> list[tuple]:
    """One station sends most rows; some have no station, no time or an impossible frequency."""
    chosen = random.Random(seed)
    rows = []
    for _ in range(n):
        hz = chosen.choice([round(chosen.uniform(49.8, 50.2), 4)] * 12 + [45.0, 55.0, 44.9, NAN, None])
        second = chosen.choice([chosen.randint(0, span), chosen.randint(0, span // 60) * 60, chosen.uniform(0, span)])
        when = at(round(second, 3)) if chosen.random() > 0.02 else None
        rows.append((chosen.choice(["HUB", "HUB", "HUB", "hub", "A", "B ", None]), when, hz, chosen.choice([0.0, 0.02, 0.1, NAN, None])))
    return rows


def possible(rows: list[tuple]) -> list[tuple]:
    return [r for r in rows if r[1] and r[2] is not None and 45 <= r[2] <= 55]


def minute(ts: dt.datetime) -> dt.datetime:
    return ts.replace(second=0, microsecond=0)


def test_calibration_compares_each_station_with_the_median(spark):
    rows = made_up_readings(1, 1500, 9000)
    minutes = defaultdict(lambda: defaultdict(list))
    for station, ts, hz, _ in possible(rows):
        if station is not None:
            minutes[minute(ts)][station].append(hz)
    compared = defaultdict(list)
    for held in minutes.values():
        if len(held) >= 3:
            for station, values in held.items():
                compared[station].append((mean(values), median(map(mean, held.values()))))
    found = {r.station: r for r in station_calibration(spark.createDataFrame(rows, READINGS)).collect()}
    assert found.keys() == compared.keys() and len(found) == 4
    for station, pairs in compared.items():
        assert found[station].n_minutes == len(pairs)
        assert found[station].mean_hz == pytest.approx(mean(p[0] for p in pairs), abs=1e-9)
        assert found[station].grid_hz == pytest.approx(mean(p[1] for p in pairs), abs=1e-9)


def test_time_error_fills_gaps_over_days(spark):
    rows = made_up_readings(2, 200, 20_000)
    rows += [("A", at(s), 50.1, 0.1) for s in (7199, 7200, 3 * 86_400 + 7195, 6 * 86_400 + 7200, 6 * 86_400 + 9000)]
    held = defaultdict(list)
    for _, ts, hz, _ in possible(rows):
        held[minute(ts)].append(hz)
    days, now, total = {}, min(held), 0.0
    while now <= max(held):
        hz = median(held[now]) if now in held else hz
        n, n_filled, gained, _ = days.get(now.date(), (0, 0, 0.0, 0.0))
        total += 60 * (hz - 50) / 50
        days[now.date()] = (n + 1, n_filled + (now not in held), gained + 60 * (hz - 50) / 50, total)
        now += dt.timedelta(minutes=1)
    found = grid_time_error(spark.createDataFrame(rows, READINGS)).orderBy("day").collect()
    assert [r.day for r in found] == list(days)
    assert [(r.n_minutes, r.n_filled) for r in found] == [d[:2] for d in days.values()]
    assert [x for r in found for x in r[3:]] == pytest.approx([x for d in days.values() for x in d[2:]], abs=1e-9)


def test_witnesses_equal_a_search_of_all_readings(spark):
    rows = made_up_readings(3, 1500, 9000)
    chosen = random.Random(5)
    found = []
    for i in range(80):
        start = chosen.choice([chosen.randint(0, 9000), chosen.randint(0, 150) * 60, 90_000 + i])
        found.append((chosen.choice(["HUB", "A", "quiet", None]), at(start + i / 1000), at(start + i / 1000 + chosen.choice([0, 60, 400]))))
    near, expected = dt.timedelta(seconds=60), {}
    for station, start, end in found:
        others = [r for r in possible(rows) if r[0] != station and start - near <= r[1] <= end + near]
        n_off = sum(r[3] is not None and r[3] >= 0.02 for r in others)
        expected[station, start, end] = (len(others), n_off, mean(r[2] for r in others) if others else None)
    result = witnesses(spark.createDataFrame(found, "station string, start_ts timestamp, end_ts timestamp"), spark.createDataFrame(rows, READINGS))
    result = {tuple(r[:3]): tuple(r[3:]) for r in result.collect()}
    assert result.keys() == expected.keys()
    for key, (n, n_off, hz) in expected.items():
        assert result[key][:2] == (n, n_off)
        assert result[key][2] == (None if hz is None else pytest.approx(hz, abs=1e-12))


@pytest.mark.parametrize("query", ["station_calibration", "grid_time_error", "disturbance_witnesses"])
def test_empty_and_whole_tables(spark, data_dir, query):
    folder = str(data_dir / "sf0.001")
    assert getattr(archive_plans, query)(spark, folder).count() > 0
    nothing = spark.createDataFrame([], READINGS)
    assert station_calibration(nothing).isEmpty() and grid_time_error(nothing).isEmpty()


def test_backfill_adds_what_is_missing_once(spark, data_dir):
    rows = archive_plans.archive(spark, str(data_dir / "sf0.001")).select(*ARCHIVE_COLUMNS)
    work = new_work_folder(spark, "backfill-test")
    held = rows.where("event_date < '2026-03-10'")
    write_archive_batch(held, f"{work}/archive")
    repeated = rows.unionByName(rows)
    added = backfill_archive(repeated, f"{work}/archive", f"{work}/first")
    missing = rows.subtract(held)
    assert missing.count() == added.count() > 0 and missing.exceptAll(added).isEmpty()
    after = archive_scan(spark, f"{work}/archive").select(*ARCHIVE_COLUMNS)
    assert after.count() == held.count() + added.count() and rows.subtract(after).isEmpty()
    assert backfill_archive(repeated, f"{work}/archive", f"{work}/second").isEmpty()
