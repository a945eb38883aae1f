"""Streaming jobs equal their batch forms; the archive prunes date folders."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from gridpulse.plans import feed, jobs, payloads
from gridpulse.session import new_work_folder
from gridpulse.sinks.archive import write_archive_batch
from gridpulse.sources.archive import archive_scan
from gridpulse.sources.tables import read_table


def _same(a, b, cols):
    a, b = a.select(*cols), b.select(*cols)
    return a.count() == b.count() and a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_threshold_stream_equals_batch(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    cols = ["partition", "offset", "alert_type", "severity", "reason", "station"]
    assert _same(jobs.threshold_alerts(spark, folder), feed.threshold_alert_rows(spark, folder), cols)


def test_rule_stream_equals_batch_cooldown(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    cols = ["partition", "offset", "seq", "alert_type"]
    assert _same(jobs.rule_alerts(spark, folder), feed.alert_cooldown(spark, folder), cols)


def test_ingest_stream_equals_batch(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    cols = ["payload_id", "kind", "dlq_reason", "frequency_hz", "event_ts", "station"]
    assert _same(jobs.ingest_payloads(spark, folder), payloads.ingest_batch(spark, folder), cols)


def test_archive_job_keeps_each_reading_once(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    archived = jobs.archive_telemetry(spark, folder)
    assert archived.groupBy("partition", "offset").count().filter(F.col("count") > 1).count() == 0
    assert _same(archived, feed.telemetry_readings_query(spark, folder), ["partition", "offset", "event_date", "frequency_hz"])


def test_archive_date_filter_prunes_folders(spark, data_dir):
    target = new_work_folder(spark, "prune-test")
    write_archive_batch(read_table(spark, str(data_dir / "sf0.001"), "telemetry_archive"), target)
    day = dt.date(2026, 3, 5)
    scanned = archive_scan(spark, target).filter(F.col("event_date") == F.lit(day))
    plan = scanned._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_date" in plan and "2026-03-05" in plan
    assert scanned.filter(F.col("event_date") != F.lit(day)).count() == 0
    nulls = archive_scan(spark, target).filter(F.col("event_date").isNull()).count()
    assert nulls == read_table(spark, str(data_dir / "sf0.001"), "telemetry_archive").filter(F.col("event_date").isNull()).count()


def test_model_alert_stream_equals_batch_scoring(spark, data_dir):
    from gridpulse.operators import model as M
    from gridpulse.plans import archive

    folder = str(data_dir / "sf0.001")
    trained = archive.train(spark, folder)
    batch = M.model_alerts(M.score(trained.model, M.scorable(M.with_features(feed.readings(spark, folder)))))
    cols = ["partition", "offset", "severity", "reason", "station"]
    assert _same(jobs.ml_alerts(spark, folder), batch, cols)
