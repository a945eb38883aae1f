"""Schemaless telemetry events, as the rule detector and the index read them.

Each topic value is parsed as strict JSON into a VARIANT; only a single JSON
object is an event. Member access keeps the JSON kind, so an absent key, a
JSON null and a value of the wrong type stay distinguishable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridpulse.functions import json as J
from gridpulse.functions.numbers import python_float_text
from gridpulse.functions.times import iso_instant
from gridpulse.operators.telemetry import value_text

EVENT_CARRY = ("partition", "offset", "timestamp")
EVENT_MEMBERS = ("frequency_hz", "deviation_hz", "grid", "n", "station", "source", "@timestamp", "ts")


def event_decode(records: DataFrame, carry: tuple[str, ...] = EVENT_CARRY, keep_value: bool = False) -> DataFrame:
    """Adds ``ev``: the value as a VARIANT object, or null when it is not one JSON object.

    ``ev_texts`` holds the members that the detector reads as text (``member_texts``).
    """
    text = value_text(F.col("value"))
    cols = [*carry, F.try_parse_json(text).alias("ev_any"), J.member_texts(text, EVENT_MEMBERS).alias("ev_texts")]
    if keep_value:
        cols.append(text.alias("value_text"))
    parsed = records.select(*cols)
    is_object = F.schema_of_variant(F.col("ev_any")).startswith("OBJECT")
    return parsed.withColumn("ev", F.when(is_object, F.col("ev_any"))).drop("ev_any")


def valid_events(decoded: DataFrame) -> DataFrame:
    """Only records whose value is one JSON object."""
    return decoded.filter(F.col("ev").isNotNull())


def python_float(value: Column, k: Column | None = None) -> Column:
    """A member converted as Python's ``float()`` would, else null.

    Numbers convert, booleans give 1.0/0.0, strings convert when they are a
    decimal or exponent number or nan/inf/infinity; lists, objects, null and
    absent members do not.
    """
    k = J.kind(value) if k is None else k
    return (
        F.when(k == J.KIND_NUMBER, F.try_variant_get(value, "$", "double"))
        .when(
            k == J.KIND_BOOLEAN,
            F.when(F.try_variant_get(value, "$", "boolean"), F.lit(1.0)).otherwise(F.lit(0.0)),
        )
        .when(k == J.KIND_STRING, python_float_text(F.try_variant_get(value, "$", "string")))
    )


def with_event_members(events: DataFrame) -> DataFrame:
    """Adds the variant, kind and text columns of every member the detector reads."""
    return J.with_members(events, "ev", EVENT_MEMBERS, "ev_texts").drop("ev_texts")


def _m(name: str) -> Column:
    return F.col(J.member_column(name))


def _k(name: str) -> Column:
    return F.col(J.kind_column(name))


def _t(name: str) -> Column:
    return F.col(J.text_column(name))


def identity_columns() -> dict[str, Column]:
    """``grid``, ``station`` and the cooldown ``station_key`` (needs ``with_event_members``).

    A fallback applies only to an absent key; a key holding JSON null stays
    null. The cooldown key writes a null station as ``None``.
    """
    absent = J.KIND_ABSENT
    grid_out = F.when(_k("grid") == absent, F.lit("unknown")).otherwise(_t("grid"))
    station_out = (
        F.when(_k("n") != absent, _t("n"))
        .when(_k("station") != absent, _t("station"))
        .otherwise(F.lit("unknown"))
    )
    return {"grid": grid_out, "station": station_out}


def event_time_columns(clock: Column) -> dict[str, Column]:
    """``event_timestamp`` text and ``age_sec`` at ``clock`` (needs ``with_event_members``).

    ``@timestamp`` is used when it is truthy, else ``ts``. Only a string in
    ISO-8601 form gives a time; otherwise the age is null and ``ts`` is not
    tried in its place.
    """
    use_primary = J.is_truthy(_m("@timestamp"), _k("@timestamp"))
    text = F.when(use_primary, _t("@timestamp")).otherwise(_t("ts"))
    chosen_kind = F.when(use_primary, _k("@timestamp")).otherwise(_k("ts"))
    instant = F.when(chosen_kind == J.KIND_STRING, iso_instant(text))
    return {"event_timestamp": text, "event_instant": instant}


def timestamp_text() -> Column:
    """``@timestamp`` as written on an alert: the member when truthy, else null."""
    return F.when(J.is_truthy(_m("@timestamp"), _k("@timestamp")), _t("@timestamp"))


def source_text() -> Column:
    """The event's ``source`` member as text (needs ``with_event_members``)."""
    return _t("source")


def frequency_columns() -> dict[str, Column]:
    """Kind, text and Python-float value of ``frequency_hz``; converted ``deviation_hz``."""
    return {
        "f_kind": _k("frequency_hz"),
        "f_text": _t("frequency_hz"),
        "f": python_float(_m("frequency_hz"), _k("frequency_hz")),
        "dev_given": python_float(_m("deviation_hz"), _k("deviation_hz")),
    }
