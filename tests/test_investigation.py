"""Disturbances, alert context and archive compaction, compared with plain loops over the rows."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from gridpulse.config import ARCHIVE_COLUMNS
from gridpulse.operators.disturbances import disturbances, off_nominal
from gridpulse.plans import alerts as alert_plans
from gridpulse.plans import archive as archive_plans
from gridpulse.plans import feed
from gridpulse.sinks.archive import compact_archive
from gridpulse.session import new_work_folder

START = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
NAN = float("nan")


def at(seconds: float) -> dt.datetime:
    return (START + dt.timedelta(seconds=seconds)).replace(tzinfo=None)


def sequential(rows: list[tuple]) -> list[tuple]:
    """Disturbances by walking through each station's readings in order."""
    found, stations = [], defaultdict(list)
    for station, ts, hz, dev in rows:
        stations[station].append((ts, hz, dev))
    for station, held in stations.items():
        current: list[tuple] = []
        for row in [*sorted(held), None]:
            if current and (row is None or (row[0] - current[-1][0]).total_seconds() >= 120):
                hz = [r[1] for r in current]
                found.append((station, current[0][0], current[-1][0], len(current), min(hz), max(hz), max(r[2] for r in current)))
                current = []
            current += [row] if row else []
    return found


def test_disturbances_equal_a_walk_through_the_readings(spark):
    chosen = random.Random(2)
    rows = []
    for i in range(4000):  # one station sends most readings, some hours are one long disturbance
        station = chosen.choice(["HUB", "HUB", "HUB", "A", None])
        second = chosen.choice([chosen.uniform(0, 200_000), chosen.randint(0, 900) * 10, 3600 * chosen.randint(0, 5)])
        rows.append((station, at(round(second, 3)), 50 + chosen.uniform(0.02, 0.2), chosen.uniform(0.02, 0.2)))
    df = spark.createDataFrame(rows, "station string, event_ts timestamp, frequency_hz double, dev_abs_hz double")
    found = disturbances(df).select("station", "start_ts", "end_ts", "n_readings", "min_hz", "max_hz", "max_dev_abs_hz")
    assert sorted(map(tuple, found.collect()), key=str) == sorted(sequential(rows), key=str)


def test_off_nominal_leaves_out_what_cannot_be_judged(spark):
    rows = [(at(0), 50.1, 0.1), (None, 50.1, 0.1), (at(0), NAN, 0.1), (at(0), 50.1, NAN), (at(0), 60.0, 10.0), (at(0), 50.0, None), (at(0), 50.01, 0.01), (at(0), 55.0, 5.0)]
    df = spark.createDataFrame(rows, "event_ts timestamp, frequency_hz double, dev_abs_hz double")
    assert [r.frequency_hz for r in off_nominal(df).collect()] == [50.1, 55.0]


def test_disturbances_of_the_feed(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    readings = off_nominal(feed.readings(spark, folder)).select("station", "event_ts", "frequency_hz", "dev_abs_hz")
    found = feed.frequency_disturbances(spark, folder).select("station", "start_ts", "end_ts", "n_readings", "min_hz", "max_hz", "max_dev_abs_hz")
    assert sorted(map(tuple, found.collect()), key=str) == sorted(sequential(readings.collect()), key=str)


def test_every_alert_with_a_station_and_a_time_has_a_context(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    found = alert_plans.alert_context(spark, folder)
    alerts = alert_plans.alert_documents(spark, folder).where("station is not null and alert_ts is not null")
    ids = ["topic", "partition", "offset", "station", "alert_ts"]
    assert found.select(ids).exceptAll(alerts.select(ids)).isEmpty() and alerts.select(ids).exceptAll(found.select(ids)).isEmpty()
    assert found.where("n_readings > 0").count() > 0


def test_compaction_counts_copies_and_keeps_the_rest(spark):
    day = START.date()
    same = (at(5), day, "g", "s", "A", "d", 50.0, 0.0, 0.0, 0.0, NAN, None, "raw", "in")
    minus = (*same[:7], -0.0, *same[8:])
    rows = [same, minus, same, (*same[:4], "a", *same[5:]), (*same[:4], "A ", *same[5:]), (*same[:13], "in2"), (None, None, *same[2:]), (None, None, *same[2:])]
    fields = dict(event_ts="timestamp", event_date="date", frequency_hz="double", deviation_hz="double", dev_abs_hz="double", abs_deviation_mhz="double", phase_deg="double", dt="double")
    names = ["event_ts", "event_date", "grid", "source", "station", "d", "frequency_hz", "deviation_hz", "dev_abs_hz", "abs_deviation_mhz", "phase_deg", "dt", "source_ts_raw", "ingest_ts"]
    archive = spark.createDataFrame(rows, ", ".join(f"{n} {fields.get(n, 'string')}" for n in names))
    target = new_work_folder(spark, "compact")
    compact_archive(archive, target, rows_per_file=3)
    found = spark.read.parquet(target)
    copies = Counter((r.station, r.ingest_ts, r.event_ts is None, r.copies) for r in found.collect())
    assert copies == Counter([("A", "in", False, 3), ("a", "in", False, 1), ("A ", "in", False, 1), ("A", "in2", False, 1), ("A", "in", True, 2)])


def test_compacted_archive_has_few_files_and_all_rows(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    found = archive_plans.archive_compact(spark, folder)
    original = archive_plans.archive(spark, folder).select(*ARCHIVE_COLUMNS)
    assert found.agg(F.sum("copies")).first()[0] == original.count()
    once = found.select(*ARCHIVE_COLUMNS)
    assert once.count() == once.distinct().count() == original.distinct().count()
    assert once.exceptAll(original).isEmpty()
    files = found.select(F.input_file_name().alias("file"), "event_date").groupBy("event_date").agg(F.count_distinct("file").alias("n"))
    assert files.agg(F.max("n")).first()[0] == 1
