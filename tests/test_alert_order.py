"""The rule job on files in no order, and the documents that alerts become."""

from __future__ import annotations

import datetime as dt
import json
import math

import pytest
from pyspark.sql import functions as F

from gridpulse.plans import feed, jobs
from gridpulse.streaming import jobs as J

KEYS = ["partition", "offset", "seq"]


@pytest.fixture(scope="module")
def unordered(spark, data_dir, tmp_path_factory):
    """The telemetry feed in three files, dealt out by the hash of their offsets."""
    folder = str(tmp_path_factory.mktemp("unordered"))
    rows = spark.read.parquet(f"{data_dir}/sf0.001/telemetry_feed.parquet")
    rows.repartition(3, F.xxhash64("offset")).write.parquet(f"{folder}/telemetry_feed.parquet")
    return J.StreamInput(folder=f"{folder}/telemetry_feed.parquet", max_per_trigger=1)


def test_files_in_any_order_give_the_alerts_of_one_pass(spark, unordered, data_dir, tmp_path):
    jobs.run_rule_alerts(spark, unordered, f"{tmp_path}/out", f"{tmp_path}/chk")
    alerts = jobs.read_batches(spark, f"{tmp_path}/out/alerts")
    found = sorted(map(tuple, alerts.select(KEYS).collect()))
    assert found == sorted(map(tuple, feed.alert_cooldown(spark, f"{data_dir}/sf0.001").select(KEYS).collect()))
    J.release_rule_alerts(spark, f"{tmp_path}/out", f"{tmp_path}/chk")  # nothing new: nothing changes
    assert jobs.read_batches(spark, f"{tmp_path}/out/alerts").count() == len(found)
    # The topic and the index hold the same documents.
    topic = spark.read.parquet(f"{tmp_path}/out/topics/frequency.alerts").select("value")
    index = spark.read.parquet(f"{tmp_path}/out/index/frequency-alerts").select("document")
    documents = sorted(r.document for r in alerts.collect())
    assert documents == sorted(r.value for r in topic.collect()) == sorted(r.document for r in index.collect())


def test_records_within_the_delay_are_judged_in_order(spark, unordered, data_dir, tmp_path):
    month = 40 * 86_400
    for query in J.start_rule_alerts(spark, unordered, f"{tmp_path}/out", f"{tmp_path}/chk", max_delay_sec=month):
        J.run_to_end(query)
    assert jobs.read_batches(spark, f"{tmp_path}/out/alerts").count() == 0
    J.release_rule_alerts(spark, f"{tmp_path}/out", f"{tmp_path}/chk")
    alerts = jobs.read_batches(spark, f"{tmp_path}/out/alerts").select(KEYS)
    assert sorted(map(tuple, alerts.collect())) == sorted(map(tuple, feed.alert_cooldown(spark, f"{data_dir}/sf0.001").select(KEYS).collect()))


MADE_UP = [  # telemetry made up for the test: second, value
    (0, '{"@timestamp": 5.0, "n": 7.0, "grid": null, "frequency_hz": 50.3, "deviation_hz": 0.01}'),
    (1, '{"@timestamp": [], "station": "S", "source": ["a"], "frequency_hz": {"b": 1, "a": 2.50}}'),
    (2, '{"@timestamp": "2026-03-01T00:00:00Z", "n": "T", "frequency_hz": 50.0}'),
    (3, '{"n": "U", "frequency_hz": "nan", "deviation_hz": 0.06}'),
    (4, "[1]"),
    (5, None),
]


def test_documents_and_dead_letters_of_made_up_records(spark, tmp_path):
    start = dt.datetime(2026, 3, 1, 0, 5, tzinfo=dt.timezone.utc)
    rows = [(None, v and v.encode(), "t", 0, i, start + dt.timedelta(seconds=i), 0) for i, v in MADE_UP]
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/telemetry_feed.parquet")
    spark.createDataFrame(rows[:0], schema).write.parquet(f"{tmp_path}/telemetry_foreign.parquet")
    documents = {(r.offset, r.seq): json.loads(r.value) for r in jobs.rule_alert_documents(spark, str(tmp_path)).collect()}
    common = {"event_type": "grid_alert", "detector": "python_rules"}
    assert documents[0, 1] == common | {
        "@timestamp": 5.0, "alert_generated_at": "2026-03-01T00:05:00+00:00", "alert_type": "FREQ_OUT_OF_BAND",
        "reason": "Fuori banda [49.9, 50.1] Hz: 50.3", "severity": 3, "grid": None, "station": 7.0, "source": None,
        "frequency_hz": 50.3, "deviation_hz": 0.01, "abs_deviation_hz": 0.01, "raw": json.loads(MADE_UP[0][1]),
    }
    assert documents[1, 1] == common | {
        "@timestamp": "2026-03-01T00:05:01+00:00", "alert_generated_at": "2026-03-01T00:05:01+00:00", "alert_type": "DATA_BAD_TYPE",
        "reason": 'frequency_hz non numerico: {"b":1,"a":2.5}', "severity": 4, "grid": "unknown", "station": "S", "source": ["a"],
        "raw": json.loads(MADE_UP[1][1]),
    }
    assert documents[2, 1] == common | {
        "@timestamp": "2026-03-01T00:00:00Z", "alert_generated_at": "2026-03-01T00:05:02+00:00", "alert_type": "STALE_EVENT",
        "reason": "Evento vecchio di 302s (>60s)", "severity": 3, "grid": "unknown", "station": "T", "source": None,
        "event_timestamp": "2026-03-01T00:00:00Z", "age_sec": 302.0, "raw": json.loads(MADE_UP[2][1]),
    }
    assert math.isnan(documents[3, 1]["frequency_hz"]) and documents[3, 1]["alert_type"] == "FREQ_DEVIATION_CRIT"
    dead = jobs.rule_dead_letters(spark, str(tmp_path)).orderBy("offset").collect()
    assert [(r.offset, r.dlq_reason, r.message) for r in dead] == [(4, "json_parse_fail", "[1]"), (5, "json_parse_fail", None)]


def test_threshold_documents_hold_the_alerts_fields(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    alerts = {(r.partition, r.offset): r for r in jobs.threshold_alerts(spark, folder).collect()}
    documents = jobs.threshold_alert_documents(spark, folder).collect()
    assert len(documents) == len(alerts)
    for row in documents:
        alert, found = alerts[row.partition, row.offset], json.loads(row.value)
        raw = {k: v for k, v in alert.raw.asDict().items() if v is not None}
        assert found.pop("raw") == raw or math.isnan(raw["deviation_hz"])
        for name, column in (("@timestamp", "event_ts"), ("alert_generated_at", "alert_generated_at")):
            time = alert[column]
            assert found.pop(name, None) == (time and time.isoformat(timespec="milliseconds") + "Z")
        names = ["event_type", "detector", "alert_type", "reason", "severity", "grid", "station", "source"]
        assert found == {n: alert[n] for n in names if alert[n] is not None}
