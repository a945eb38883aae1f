"""Payload routing and parsing against a plain-Python reading of the rules."""

from __future__ import annotations

import datetime as dt
import math
import re
from xml.dom import minidom
from xml.parsers.expat import ExpatError

import pyarrow.parquet as pq
import pytest

from gridpulse.plans import payloads as P

WS = " \t\n\r\f\x0b"
DECIMAL = re.compile(rf"[{WS}]*[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?[{WS}]*")
LEADING = re.compile(rf"[{WS}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)")
DYNAMIC = re.compile(rf"<f_([0-9]+)>[{WS}]*([0-9]+(?:\.[0-9]+)?)[{WS}]*</f_\1>")
SOURCE = re.compile(r"[0-9]{2}\.[0-9]{2}\.[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}")


def _text(node) -> str:
    if node.nodeType in (node.TEXT_NODE, node.CDATA_SECTION_NODE):
        return node.data
    return "".join(_text(c) for c in node.childNodes)


def _document(text: str):
    body = text.lstrip(" \t\r\n")
    if not body:
        return None
    try:
        doc = minidom.parseString(body.encode("utf-8"))
    except ExpatError:
        return None
    top = [c for c in doc.childNodes]
    if doc.doctype is not None or len(top) != 1 or top[0].nodeType != top[0].ELEMENT_NODE:
        return None
    return top[0]


def _decimal(s):
    return float(s.strip(WS)) if s is not None and DECIMAL.fullmatch(s) else None


def expected(message, received):
    """Outcome and derived fields of one payload, read straight from the rules."""
    if message is None or message == "" or any(line.startswith("__CURL_FAIL__") for line in message.split("\n")):
        return {"outcome": "fetch_fail"}
    repaired = re.sub(r"<f<f_([0-9]+)>", r"<f_\1>", message)
    m = DYNAMIC.search(repaired)
    root = _document(repaired)
    if root is None:
        return {"outcome": "xml_parse_fail", "repaired": repaired, "f_dyn_code": m.group(1) if m else None}
    fields = {}
    for tag in ("z", "p", "dt", "n", "d", "f0", "f1", "f2"):
        value = None
        if root.tagName == "r":
            child = next((c for c in root.childNodes if c.nodeType == c.ELEMENT_NODE and c.tagName == tag), None)
            if child is not None:
                value = _text(child) or None
        fields[tag] = value
    f_dyn = float(m.group(2)) if m else None
    freq = next((v for v in (f_dyn, _decimal(fields["f2"]), _decimal(fields["f1"]), _decimal(fields["f0"])) if v is not None), None)
    dt_text = fields["dt"]
    if dt_text is None:
        dt_value = None
    else:
        lead = LEADING.match(dt_text.replace(",", "."))
        dt_value = float(lead.group(1)) if lead else 0.0
    z = fields["z"]
    event_ts = received
    if z is not None and SOURCE.fullmatch(z):
        try:
            event_ts = dt.datetime.strptime(z, "%d.%m.%Y %H:%M:%S").replace(tzinfo=dt.timezone.utc)
        except ValueError:
            pass
    return {
        "outcome": "ok" if freq is not None else "missing_frequency",
        "repaired": repaired,
        "fields": fields,
        "f_dyn_code": m.group(1) if m else None,
        "frequency_hz": freq,
        "dt": dt_value,
        "event_ts": event_ts,
    }


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_payload_queries_match_plain_reading(spark, data_dir, scale):
    folder = str(data_dir / scale)
    table = pq.read_table(f"{folder}/payloads.parquet").to_pylist()
    want = {r["payload_id"]: expected(r["message"], r["received_ts"]) for r in table}

    route = {r.payload_id: r.outcome for r in P.payload_route(spark, folder).collect()}
    assert route == {k: v["outcome"] for k, v in want.items()}

    fields = {r.payload_id: r for r in P.xml_fields(spark, folder).collect()}
    assert set(fields) == {k for k, v in want.items() if v["outcome"] in ("ok", "missing_frequency")}
    for pid, r in fields.items():
        assert r.asDict() == {"payload_id": pid, **want[pid]["fields"]}, pid

    freq = {r.payload_id: r for r in P.frequency_select(spark, folder).collect()}
    for pid, r in freq.items():
        assert r.frequency_hz == want[pid]["frequency_hz"], pid
        if r.frequency_hz is not None:
            assert r.deviation_hz == r.frequency_hz - 50.0
    for r in P.dt_normalize(spark, folder).collect():
        assert r.dt == want[r.payload_id]["dt"], r.payload_id
    for r in P.dynamic_frequency(spark, folder).collect():
        assert r.f_dyn_code == want[r.payload_id]["f_dyn_code"], r.payload_id
    for r in P.source_time(spark, folder).collect():
        expected_ts = want[r.payload_id]["event_ts"].astimezone(dt.timezone.utc).replace(tzinfo=None)
        assert r.event_ts == expected_ts, r.payload_id
    for r in P.dead_letters(spark, folder).collect():
        w = want[r.payload_id]
        assert r.dlq_reason == w["outcome"] and r.original == w.get("repaired"), r.payload_id


STRICT = re.compile(r"-?[0-9]+(\.[0-9]+)?")


def _strict(s: str):
    s = s.replace(",", ".")
    return float(s) if STRICT.fullmatch(s) else None


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_collector_records_match_plain_reading(spark, data_dir, scale):
    folder = str(data_dir / scale)
    want = {}
    for r in pq.read_table(f"{folder}/payloads.parquet").to_pylist():
        message = r["message"]
        if message is None or message == "" or any(line.startswith("__CURL_FAIL__") for line in message.split("\n")):
            continue
        root = _document(message.replace("<f<f_864>", "<f_864>"))
        usable = root is not None and root.tagName == "r"

        def field(tag):
            if not usable:
                return ""
            child = next((c for c in root.childNodes if c.nodeType == c.ELEMENT_NODE and c.tagName == tag), None)
            return _text(child) if child is not None else ""

        want[r["payload_id"]] = (
            r["received_ts"].astimezone(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"),
            field("z"), field("n"), field("d"),
            _strict(field("f1")), _strict(field("f2")), _strict(field("p")), _strict(field("dt")), _strict(field("f_864")),
        )
    got = {r.payload_id: tuple(r)[1:] for r in P.collector_records_query(spark, folder).collect()}
    assert got == want


def test_dead_letter_summary_matches_plain_reading(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    groups: dict = {}
    for r in pq.read_table(f"{folder}/payloads.parquet").to_pylist():
        outcome = expected(r["message"], r["received_ts"])["outcome"]
        if outcome == "ok":
            continue
        ts = r["received_ts"].astimezone(dt.timezone.utc).replace(tzinfo=None)
        key = (ts.date(), outcome)
        n, first, last = groups.get(key, (0, ts, ts))
        groups[key] = (n + 1, min(first, ts), max(last, ts))
    got = {(r.day, r.dlq_reason): (r.n, r.first_received, r.last_received) for r in P.dead_letter_summary(spark, folder).collect()}
    assert got == groups


def test_payload_threshold_alerts_match_plain_reading(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    want = {}
    for r in pq.read_table(f"{folder}/payloads.parquet").to_pylist():
        e = expected(r["message"], r["received_ts"])
        if e["outcome"] != "ok":
            continue
        dev = e["frequency_hz"] - 50.0
        if not (math.isnan(dev) or abs(dev) >= 0.02):
            continue
        crit = math.isnan(dev) or abs(dev) >= 0.05
        text = "NaN" if math.isnan(dev) else f"{dev:,.6f}"
        want[r["payload_id"]] = (
            "FREQ_DEVIATION_CRIT" if crit else "FREQ_DEVIATION_WARN", 3 if crit else 2, f"Deviazione alta: {text} Hz"
        )
    got = {r.payload_id: (r.alert_type, r.severity, r.reason) for r in P.payload_threshold_alerts(spark, folder).collect()}
    assert got == want
