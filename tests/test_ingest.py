"""Payload validation, repair, parsing and routing on small made-up payloads."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gridpulse.operators.ingest import collector_records, ingest_records, parse_payloads
from gridpulse.sources.payloads import PAYLOAD_SCHEMA

RECEIVED = dt.datetime(2026, 3, 5, 12, 0, 0, tzinfo=dt.timezone.utc)

# Every payload below is invented for the test: well-formed readings, broken
# tags, fetch-failure sentinels and malformed documents.
EXAMPLE = (
    "<r><z>05.03.2024 10:00:01</z><n>S1</n><d>D0</d><p>12.5</p><dt>-3,5</dt>"
    "<f2>49.990</f2><f<f_864>50.012</f_864></r>"
)
PAYLOADS = {
    1: EXAMPLE,
    2: "ok line\n__CURL_FAIL__ timeout",
    3: "   \n\t ",
    4: "<r><f2>50.000</f2></r> trailing",
    5: "<x><f2>50</f2></x>",
    6: "<r><f_1>-5</f_1><f2>49.99</f2></r>",
    7: "<r><f2>0</f2><f1>50</f1></r>",
    8: "<r><dt>1,5s</dt><dt>2</dt><f2>50</f2></r>",
    9: "<r><dt>abc</dt><f2>50</f2></r>",
    10: "<r><z>31.02.2024 10:00:01</z><f2>50.01</f2></r>",
    11: None,
    12: "",
    13: "__CURL_FAIL__\r\n",
    14: '<?xml version="1.0"?>\n<r><f1>49,990</f1><f0>50.005</f0></r>',
    15: "<x><f_7>50.2</f_7></x>",
    16: "<r><f2>50.000</f2>",
    17: "<r><!-- <f_12>50.1</f_13> --><f_5> 49.5 </f_5></r>",
    18: "<r><n>A &amp; B</n><f2>50</f2></r>",
    19: "<r><f2>50</f2></r><r><f2>51</f2></r>",
    20: "<r><f2>50</f2></r><!-- after -->",
    21: "<!DOCTYPE r><r><f2>50</f2></r>",
    22: "<r><!-- inside is fine --><f2>50</f2><![CDATA[x]]></r>\n",
}


@pytest.fixture(scope="module")
def parsed(spark):
    rows = [(pid, RECEIVED, msg) for pid, msg in PAYLOADS.items()]
    df = spark.createDataFrame(rows, PAYLOAD_SCHEMA)
    return {r.payload_id: r for r in parse_payloads(df).collect()}


def test_outcomes(parsed):
    outcome = {pid: r.outcome for pid, r in parsed.items()}
    assert outcome == {
        1: "ok", 2: "fetch_fail", 3: "xml_parse_fail", 4: "xml_parse_fail", 5: "missing_frequency",
        6: "ok", 7: "ok", 8: "ok", 9: "ok", 10: "ok", 11: "fetch_fail", 12: "fetch_fail",
        13: "fetch_fail", 14: "ok", 15: "ok", 16: "xml_parse_fail", 17: "ok", 18: "ok",
        19: "xml_parse_fail", 20: "xml_parse_fail", 21: "xml_parse_fail", 22: "ok",
    }


def test_example_reading(parsed):
    r = parsed[1]
    assert (r.frequency_hz, r.f_dyn_code, r.dt) == (50.012, "864", -3.5)
    assert r.deviation_hz == 50.012 - 50.0
    assert r.abs_deviation_mhz == abs(50.012 - 50.0) * 1000.0
    assert r.repaired == EXAMPLE.replace("<f<f_864>", "<f_864>")
    assert r.event_ts == dt.datetime(2024, 3, 5, 10, 0, 1)


def test_frequency_precedence_and_sign(parsed):
    assert parsed[6].frequency_hz == 49.99 and parsed[6].f_dyn_code is None
    assert parsed[7].frequency_hz == 0.0
    assert parsed[14].frequency_hz == 50.005  # f1 has a decimal comma, so f0 is used
    assert parsed[15].frequency_hz == 50.2 and parsed[15].f_dyn_code == "7"
    assert parsed[17].f_dyn_code == "5" and parsed[17].f_dyn == 49.5


def test_dt_rules(parsed):
    assert parsed[8].dt == 1.5
    assert parsed[9].dt == 0.0
    assert parsed[6].dt is None


def test_bad_source_time_keeps_receipt_time(parsed):
    r = parsed[10]
    assert r.source_ts_raw == "31.02.2024 10:00:01"
    assert r.event_ts == parsed[6].event_ts  # both the receipt time


def test_entities_decoded(parsed):
    assert parsed[18].n == "A & B"


def test_records_laws(spark):
    rows = [(pid, RECEIVED, msg) for pid, msg in PAYLOADS.items()]
    records = ingest_records(parse_payloads(spark.createDataFrame(rows, PAYLOAD_SCHEMA)))
    kinds = {k: n for k, n in records.groupBy("kind").count().collect()}
    assert kinds["telemetry"] == kinds["raw"]
    assert kinds["raw"] + kinds["dlq"] == len(PAYLOADS)
    dlq = records.filter(F.col("kind") == "dlq").select("payload_id", "original").collect()
    assert all(r.original is None for r in dlq if r.payload_id in (2, 11, 12, 13))


def test_collector_records(spark):
    payloads = {
        1: "<r><z>z1</z><n>S</n><f1>49,99</f1><f2>1e3</f2><p>+1</p><dt>.5</dt><f<f_864>50.1</f_864></r>",
        2: "<r><f2> 5</f2></r>",
        3: "<r><f2>5",
        4: "__CURL_FAIL__",
    }
    rows = [(pid, RECEIVED.replace(microsecond=123000), msg) for pid, msg in payloads.items()]
    out = {r.payload_id: r for r in collector_records(spark.createDataFrame(rows, PAYLOAD_SCHEMA)).collect()}
    assert set(out) == {1, 2, 3}
    a = out[1]
    assert (a.f1, a.f2, a.phase_deg, a.dt, a.f_864) == (49.99, None, None, None, 50.1)
    assert (a.z, a.n, a.d, a.ts_utc) == ("z1", "S", "", "2026-03-05T12:00:00Z")
    assert out[2].f2 is None
    assert (out[3].z, out[3].f2) == ("", None)


def test_published_telemetry_decodes_back(spark, data_dir):
    from gridpulse.operators.ingest import routed_documents
    from gridpulse.operators.telemetry import telemetry_decode, telemetry_readings
    from gridpulse.sources.tables import table_path

    payloads = spark.read.schema(PAYLOAD_SCHEMA).parquet(table_path(str(data_dir / "sf0.001"), "payloads"))
    records = ingest_records(parse_payloads(payloads)).persist()
    docs = routed_documents(records).filter(F.col("topic") == "frequency.telemetry")
    decoded = telemetry_readings(
        telemetry_decode(docs.select(F.col("value").cast("binary").alias("value")), carry=())
    ).select("event_ts", "station", "frequency_hz", "deviation_hz", "dt", "phase_deg", "source_ts_raw")
    original = records.filter(F.col("kind") == "telemetry").select(
        F.date_trunc("millisecond", "event_ts").alias("event_ts"), "station", "frequency_hz", "deviation_hz",
        "dt", "phase_deg", "source_ts_raw",
    )
    assert decoded.count() == original.count()
    assert decoded.exceptAll(original).count() == 0
    records.unpersist()
