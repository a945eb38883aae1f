"""Rule detector edge cases on made-up telemetry events."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from gridpulse.operators.events import event_decode, valid_events
from gridpulse.operators.rules import rule_detect, rule_inputs

from helpers import CLOCK, iso, records

FRESH = iso(CLOCK)
OLD61 = iso(CLOCK - dt.timedelta(seconds=61))
OLD60 = iso(CLOCK - dt.timedelta(seconds=60))
OLD60_5 = iso(CLOCK - dt.timedelta(seconds=60, milliseconds=500))
FUTURE = iso(CLOCK + dt.timedelta(seconds=300))

# (event, expected [(alert_type, severity)]) -- events are made up for the test.
CASES = [
    ({"frequency_hz": 50.0, "@timestamp": FRESH}, []),
    ({"frequency_hz": 50.02, "@timestamp": FRESH}, [("FREQ_DEVIATION_WARN", 2)]),
    ({"frequency_hz": 49.98, "@timestamp": FRESH}, [("FREQ_DEVIATION_WARN", 2)]),
    ({"frequency_hz": 50.05, "@timestamp": FRESH}, [("FREQ_DEVIATION_WARN", 2)]),
    ({"frequency_hz": 49.95, "@timestamp": FRESH}, [("FREQ_DEVIATION_WARN", 2)]),
    ({"frequency_hz": 50.0, "deviation_hz": 0.05, "@timestamp": FRESH}, [("FREQ_DEVIATION_CRIT", 4)]),
    ({"frequency_hz": 50.1, "@timestamp": FRESH}, [("FREQ_DEVIATION_CRIT", 4)]),
    ({"frequency_hz": 49.9, "@timestamp": FRESH}, [("FREQ_DEVIATION_CRIT", 4)]),
    ({"frequency_hz": 50.2, "@timestamp": FRESH}, [("FREQ_OUT_OF_BAND", 4), ("FREQ_DEVIATION_CRIT", 4)]),
    ({"frequency_hz": 50.2, "deviation_hz": 0.0, "@timestamp": FRESH}, [("FREQ_OUT_OF_BAND", 3)]),
    (
        {"frequency_hz": 50.2, "@timestamp": OLD61},
        [("FREQ_OUT_OF_BAND", 4), ("FREQ_DEVIATION_CRIT", 4), ("STALE_EVENT", 3)],
    ),
    ({"frequency_hz": 45.0, "@timestamp": FRESH}, [("FREQ_OUT_OF_BAND", 4), ("FREQ_DEVIATION_CRIT", 4)]),
    ({"frequency_hz": 55.0, "@timestamp": FRESH}, [("FREQ_OUT_OF_BAND", 4), ("FREQ_DEVIATION_CRIT", 4)]),
    ({"frequency_hz": 60.0, "@timestamp": OLD61}, [("FREQ_OUTLIER_HARD", 5)]),
    ({"@timestamp": OLD61}, [("DATA_MISSING_FIELD", 4)]),
    ({"frequency_hz": None, "@timestamp": OLD61}, [("DATA_MISSING_FIELD", 4)]),
    ({"frequency_hz": "abc", "@timestamp": FRESH}, [("DATA_BAD_TYPE", 4)]),
    ({"frequency_hz": "49,9", "@timestamp": FRESH}, [("DATA_BAD_TYPE", 4)]),
    ({"frequency_hz": "", "@timestamp": FRESH}, [("DATA_BAD_TYPE", 4)]),
    ({"frequency_hz": [50], "@timestamp": FRESH}, [("DATA_BAD_TYPE", 4)]),
    ({"frequency_hz": "50.03", "deviation_hz": "abc", "@timestamp": FRESH}, [("FREQ_DEVIATION_WARN", 2)]),
    ({"frequency_hz": True, "@timestamp": FRESH}, [("FREQ_OUTLIER_HARD", 5)]),
    ({"frequency_hz": "nan", "@timestamp": FRESH}, []),
    ({"frequency_hz": 50.0, "@timestamp": OLD60}, []),
    ({"frequency_hz": 50.0, "@timestamp": FUTURE}, []),
    ({"frequency_hz": 50.0, "@timestamp": OLD60_5}, [("STALE_EVENT", 3)]),
    ({"frequency_hz": 50.0, "ts": OLD61}, [("STALE_EVENT", 3)]),
    ({"frequency_hz": 50.0, "@timestamp": "junk", "ts": OLD61}, []),
    ({"frequency_hz": 50.0, "@timestamp": "", "ts": OLD61}, [("STALE_EVENT", 3)]),
]


def test_rule_cases(spark):
    events = valid_events(event_decode(records(spark, [c[0] for c in CASES])))
    got = {}
    for r in rule_detect(events).orderBy("offset", "seq").collect():
        got.setdefault(r.offset, []).append((r.alert_type, r.severity))
    for i, (event, expected) in enumerate(CASES):
        assert got.get(i, []) == expected, (i, event)


def test_reasons(spark):
    events = valid_events(
        event_decode(
            records(
                spark,
                [
                    {"frequency_hz": 60.0, "@timestamp": FRESH},
                    {"frequency_hz": 50.2, "deviation_hz": 0.0, "@timestamp": FRESH},
                    {"frequency_hz": 49.971, "@timestamp": FRESH},
                    {"frequency_hz": 50.0, "@timestamp": OLD60_5},
                    {"frequency_hz": [50], "@timestamp": FRESH},
                    {"@timestamp": FRESH},
                ],
            )
        )
    )
    reasons = [r.reason for r in rule_detect(events).orderBy("offset", "seq").collect()]
    assert reasons == [
        "Frequenza impossibile: 60.0 Hz",
        "Fuori banda [49.9, 50.1] Hz: 50.2",
        f"Deviazione alta: {49.971 - 50.0} Hz",
        "Evento vecchio di 60s (>60s)",
        "frequency_hz non numerico: [50]",
        "Manca frequency_hz",
    ]


def test_identity_and_invalid_values(spark):
    values = [
        {"n": "S1", "grid": "g"},
        {"station": "S2"},
        {"n": None},
        {},
        {"n": 7, "station": "S3"},
        "[1, 2]",
        '{"n": NaN}',
        '{"n": "cut',
        None,
        "",
    ]
    decoded = event_decode(records(spark, values))
    assert decoded.filter(F.col("ev").isNull()).count() == 5
    rows = {r.offset: r for r in rule_inputs(valid_events(decoded)).collect()}
    assert (rows[0].grid, rows[0].station, rows[0].station_key) == ("g", "S1", "S1")
    assert (rows[1].grid, rows[1].station) == ("unknown", "S2")
    assert (rows[2].station, rows[2].station_key) == (None, "None")
    assert (rows[3].station, rows[3].station_key) == ("unknown", "unknown")
    assert rows[4].station == "7"
