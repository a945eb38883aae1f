"""Documents that ingest publishes, compared with values written by hand."""

from __future__ import annotations

import datetime as dt
import json

from gridpulse.plans import jobs

COMMON = {
    "@version": "1", "ingest_ts": "2026-03-05T12:00:01.250Z",
    "event_type": "grid_frequency", "grid": "continental_europe", "source": "netzfrequenzmessung",
}
RECEIVED = {"@timestamp": "2026-03-05T12:00:01.250Z"}
READ = {"source_ts_raw": "05.03.2026 12:00:00", "n": "A", "d": "x", "phase_deg": 1.5, "dt": 0.5}
GOOD = "<r><z>05.03.2026 12:00:00</z><n>A</n><d>x</d><p>1.5</p><dt>0,5</dt><f0>49.0</f0><f1>49.5</f1><f<f_864>50.5</f_864></r>"
REPAIRED = GOOD.replace("<f<f_", "<f_")
EMPTY = "<r><z>05.03.2026 12:00:00</z><n>A</n><d>x</d><p>1.5</p><dt>0,5</dt></r>"


def test_every_member_of_every_kind(spark, tmp_path):
    received = dt.datetime(2026, 3, 5, 12, 0, 1, 250999, tzinfo=dt.timezone.utc)
    rows = [(i, received, m) for i, m in enumerate([GOOD, EMPTY, "<r><n>", "__CURL_FAIL__", None])]
    df = spark.createDataFrame(rows, "payload_id bigint, received_ts timestamp, message string")
    df.write.parquet(f"{tmp_path}/payloads.parquet")
    found = {(r.payload_id, r.kind, r.topic): json.loads(r.value) for r in jobs.ingest_documents(spark, str(tmp_path)).collect()}
    time = {"@timestamp": "2026-03-05T12:00:00.000Z"}
    measured = READ | {"frequency_hz": 50.5, "deviation_hz": 0.5, "abs_deviation_mhz": 500.0}
    z = {"z": READ["source_ts_raw"]}
    assert found == {
        (0, "telemetry", "frequency.telemetry"): COMMON | time | measured | {"stream": "telemetry"},
        (0, "raw", "frequency.raw"): COMMON | time | measured | z
        | {"f0": 49.0, "f1": 49.5, "f_dyn_code": "864", "f_dyn": 50.5, "message": REPAIRED, "event": {"original": REPAIRED}},
        (1, "dlq", "frequency.dlq"): COMMON | time | READ | z
        | {"dlq_reason": "missing_frequency", "tags": ["missing_frequency"], "message": EMPTY, "event": {"original": EMPTY}},
        (2, "dlq", "frequency.dlq"): COMMON | RECEIVED
        | {"dlq_reason": "xml_parse_fail", "tags": ["_xmlparsefailure", "parse_fail"], "message": "<r><n>", "event": {"original": "<r><n>"}},
        (3, "dlq", "frequency.dlq"): COMMON | RECEIVED | {"dlq_reason": "fetch_fail", "tags": ["fetch_fail"], "message": "__CURL_FAIL__"},
        (4, "dlq", "frequency.dlq"): COMMON | RECEIVED | {"dlq_reason": "fetch_fail", "tags": ["fetch_fail"]},
    }
