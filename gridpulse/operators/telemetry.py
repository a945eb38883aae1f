"""Typed telemetry as the Spark detectors and the archive read it.

The topic value is decoded against the fixed fourteen-field schema with
``from_json``; unknown keys are dropped, a value of the wrong JSON type
becomes null, and an undecodable record gives all-null fields. Readings are
the decoded records of stream ``telemetry`` that carry a deviation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridpulse.config import ARCHIVE_COLUMNS, STREAM_TELEMETRY, TELEMETRY_FIELDS
from gridpulse.functions.times import iso_prefixed_instant

TELEMETRY_SCHEMA = ", ".join(f"`{name}` {kind}" for name, kind in TELEMETRY_FIELDS)


def value_text(value: Column) -> Column:
    """Topic value bytes as UTF-8 text."""
    return value.cast("string")


def telemetry_decode(records: DataFrame, carry: tuple[str, ...] = ("partition", "offset", "timestamp")) -> DataFrame:
    """Record value -> the fourteen typed telemetry fields, keeping ``carry`` columns."""
    decoded = F.from_json(value_text(F.col("value")), TELEMETRY_SCHEMA)
    return records.select(*carry, decoded.alias("j")).select(*carry, "j.*")


def telemetry_readings(decoded: DataFrame) -> DataFrame:
    """Telemetry with a deviation; adds ``event_ts``, ``event_date``, ``station``, ``dev_abs_hz``.

    NaN deviations are kept. A time that cannot be read leaves ``event_ts`` and
    ``event_date`` null; the row is kept.
    """
    return (
        decoded.filter((F.col("stream") == STREAM_TELEMETRY) & F.col("deviation_hz").isNotNull())
        .withColumn("event_ts", iso_prefixed_instant(F.col("`@timestamp`")))
        .withColumn("event_date", F.to_date("event_ts"))
        .withColumn("station", F.col("n"))
        .withColumn("dev_abs_hz", F.abs("deviation_hz"))
    )


def archive_rows(readings: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """The fourteen archive columns (plus ``carry``), no de-duplication."""
    return readings.select(*carry, *ARCHIVE_COLUMNS)


def json_value(df: DataFrame, keep_nulls: bool = False, rename: dict[str, str] | None = None) -> DataFrame:
    """Whole row -> ``(key, value)``: a null key and the row as one JSON object.

    ``keep_nulls=False`` leaves null fields out, as the Spark jobs write;
    ``rename`` maps column names to JSON member names (e.g. ``@timestamp``).
    """
    rename = rename or {}
    members = [F.col(c).alias(rename.get(c, c)) for c in df.columns]
    options = {"ignoreNullFields": "false" if keep_nulls else "true"}
    return df.select(
        F.lit(None).cast("string").alias("key"),
        F.to_json(F.struct(*members), options).alias("value"),
    )
