"""The telemetry archive: Parquet folders partitioned by ``event_date``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ARCHIVE_SCHEMA = (
    "event_ts timestamp, grid string, source string, station string, d string, "
    "frequency_hz double, deviation_hz double, dev_abs_hz double, "
    "abs_deviation_mhz double, phase_deg double, dt double, source_ts_raw string, "
    "ingest_ts string, event_date date"
)



def archive_scan(spark: SparkSession, path: str, extra_schema: str = "") -> DataFrame:
    """Read the archive back; ``event_date`` comes from the folder names.

    Rows in the default partition folder get a null date. A filter on
    ``event_date`` prunes folders before any file is opened.
    """
    schema = ARCHIVE_SCHEMA if not extra_schema else f"{extra_schema}, {ARCHIVE_SCHEMA}"
    return spark.read.schema(schema).parquet(path)
