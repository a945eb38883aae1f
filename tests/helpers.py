"""Builders of small made-up inputs shared by the tests."""

from __future__ import annotations

import datetime as dt
import json

from gridpulse.sources.topics import RECORD_SCHEMA

CLOCK = dt.datetime(2026, 3, 10, 12, 0, 0, tzinfo=dt.timezone.utc)


def iso(t: dt.datetime) -> str:
    return t.strftime("%Y-%m-%dT%H:%M:%S.") + f"{t.microsecond // 1000:03d}Z"


def records(spark, values, clock=CLOCK, topic="frequency.telemetry"):
    """Topic records: each value (dict -> JSON, str -> as is, None -> tombstone) at ``clock``."""
    rows = []
    for i, v in enumerate(values):
        if isinstance(v, dict):
            v = json.dumps(v)
        rows.append((None, None if v is None else v.encode("utf-8"), topic, 0, i, clock, 0))
    return spark.createDataFrame(rows, RECORD_SCHEMA)
