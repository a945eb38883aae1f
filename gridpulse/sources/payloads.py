"""Landed payloads: one row per poll, the fetched document or the failure text.

In production the poller lands files of ``(payload_id, received_ts, message)``
rows in a folder; the batch reader scans it and the stream reader picks up new
files as they land, with progress kept in the query checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PAYLOAD_SCHEMA = "payload_id bigint, received_ts timestamp, message string"


def payload_batch(spark: SparkSession, path: str) -> DataFrame:
    """All payloads under ``path`` (a file or a folder of Parquet files)."""
    return spark.read.schema(PAYLOAD_SCHEMA).parquet(path)


def payload_stream(
    spark: SparkSession,
    folder: str,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Payload files landing in ``folder`` as a stream; each file is read once."""
    reader = spark.readStream.schema(PAYLOAD_SCHEMA).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)
