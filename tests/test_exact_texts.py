"""Texts that alerts quote: members as they were written, numbers in their shortest form."""

from __future__ import annotations

import random
import struct

import pytest

from gridpulse.functions.numbers import with_python_float_repr
from gridpulse.operators.events import event_decode, valid_events
from gridpulse.operators.rules import rule_detect, rule_inputs


def records(spark, *values: str):
    """Made-up topic records, one per value."""
    rows = [(0, i, v.encode()) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "partition int, offset bigint, value binary")
    return df.selectExpr("*", "timestamp'2026-03-01 00:00:00' AS timestamp")


@pytest.mark.parametrize(
    ("value", "text"),
    [("[50.0]", "[50.0]"), ('{ "b": 1,\n"a": [2.50, "x y"]}', '{"b":1,"a":[2.5,"x y"]}'), ('"49,9 Hz"', "49,9 Hz"), ("{}", "{}")],
)
def test_reason_quotes_the_value_as_written(spark, value, text):
    events = valid_events(event_decode(records(spark, f'{{"n": "A", "frequency_hz": {value}}}')))
    assert [r.reason for r in rule_detect(events).collect()] == [f"frequency_hz non numerico: {text}"]


def test_station_keeps_number_text(spark):
    values = ['{"n": 7.0}', '{"n": 7}', '{"n": "7"}', '{"n": null}', '{"n": {"z": 1, "a": 2}}', '{"station": true}', "{}"]
    inputs = rule_inputs(valid_events(event_decode(records(spark, *values)))).orderBy("offset")
    assert [r.station_key for r in inputs.collect()] == ["7.0", "7", "7", "None", '{"z":1,"a":2}', "true", "unknown"]


def test_numbers_equal_their_python_form(spark):
    chosen = random.Random(8)
    numbers = [2e23, 8.41e21, 1e16, 1e23, 1e22, 0.0, -0.0, 5e-05, 1e-4, 123456789012345680.0, float("inf"), 60.0, 2.0**-44]
    while len(numbers) < 20_000:
        number = struct.unpack("<d", struct.pack("<Q", chosen.getrandbits(64)))[0]
        if abs(number) > 1e-300:
            numbers.append(number)
    numbers += [chosen.choice([-1, 1]) * float(f"{chosen.randint(1, 99999)}e{chosen.randint(-30, 30)}") for _ in range(20_000)]
    df = spark.createDataFrame([(n,) for n in numbers], "x double")
    rows = with_python_float_repr(df, {"text": "x"}).collect()
    assert [(r.x, r.text) for r in rows if r.text != repr(r.x)] == []
