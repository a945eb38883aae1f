"""Queries over landed payloads: routing, parsing steps, dead letters, collector records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpulse.config import (
    DLQ_FETCH_FAIL,
    DLQ_MISSING_FREQUENCY,
    OUTCOME_OK,
    ThresholdConfig,
)
from gridpulse.operators.ingest import RECORD_COLUMNS, collector_records, ingest_records, parse_payloads
from gridpulse.operators.threshold import threshold_reason
from gridpulse.session import use_utc
from gridpulse.sources.payloads import payload_batch
from gridpulse.sources.tables import table_path

PAYLOADS = "payloads"


def parsed(spark: SparkSession, folder: str) -> DataFrame:
    """Every payload with its outcome and derived reading fields."""
    use_utc(spark)
    return parse_payloads(payload_batch(spark, table_path(folder, PAYLOADS)))


def payload_route(spark: SparkSession, folder: str) -> DataFrame:
    """The ingest outcome of each payload."""
    return parsed(spark, folder).select("payload_id", "outcome")


def dead_letters(spark: SparkSession, folder: str) -> DataFrame:
    """Payloads that failed ingest, with reason, text as received and as repaired."""
    p = parsed(spark, folder).filter(F.col("outcome") != OUTCOME_OK)
    return p.select(
        "payload_id", "received_ts", "dlq_reason", "message",
        F.when(F.col("outcome") != DLQ_FETCH_FAIL, F.col("repaired")).alias("original"),
    )


def xml_repair_query(spark: SparkSession, folder: str) -> DataFrame:
    """Each fetched payload's text after repairing broken dynamic tags."""
    return parsed(spark, folder).filter(~F.col("fetch_fail")).select("payload_id", "repaired")


def _fields_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Payloads that parsed as XML (outcome ok or missing_frequency)."""
    return parsed(spark, folder).filter(F.col("outcome").isin(OUTCOME_OK, DLQ_MISSING_FREQUENCY))


def xml_fields(spark: SparkSession, folder: str) -> DataFrame:
    """The reading's child texts of each parsed payload."""
    return _fields_rows(spark, folder).select(
        "payload_id", "z", "p", F.col("dt_text").alias("dt"), "n", "d", "f0", "f1", "f2"
    )


def dt_normalize(spark: SparkSession, folder: str) -> DataFrame:
    """The time offset of each parsed payload as ingest reads it."""
    return _fields_rows(spark, folder).select("payload_id", "dt")


def dynamic_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """The dynamic frequency tag's code and value in each fetched payload."""
    return parsed(spark, folder).filter(~F.col("fetch_fail")).select("payload_id", "f_dyn_code", "f_dyn")


def frequency_select(spark: SparkSession, folder: str) -> DataFrame:
    """Each parsed payload's frequency and its deviation from 50 Hz."""
    return _fields_rows(spark, folder).select("payload_id", "frequency_hz", "deviation_hz", "abs_deviation_mhz")


def source_time(spark: SparkSession, folder: str) -> DataFrame:
    """Each good payload's event time: the source clock, else the receipt time."""
    return parsed(spark, folder).filter(F.col("outcome") == OUTCOME_OK).select("payload_id", "source_ts_raw", "event_ts")


def collector_records_query(spark: SparkSession, folder: str) -> DataFrame:
    """The standalone collector's record of each fetched payload."""
    use_utc(spark)
    return collector_records(payload_batch(spark, table_path(folder, PAYLOADS)))


def dead_letter_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Dead letters per UTC day and reason, with the first and last receipt."""
    return (
        dead_letters(spark, folder)
        .groupBy(F.to_date("received_ts").alias("day"), "dlq_reason")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min("received_ts").alias("first_received"),
            F.max("received_ts").alias("last_received"),
        )
    )


def ingest_batch(spark: SparkSession, folder: str) -> DataFrame:
    """The ingest job's records computed as one batch (telemetry, raw and dlq kinds)."""
    return ingest_records(parsed(spark, folder)).select(*RECORD_COLUMNS)


def payload_threshold_alerts(spark: SparkSession, folder: str, cfg: ThresholdConfig = ThresholdConfig()) -> DataFrame:
    """Ingest then threshold detection, as one batch plan."""
    tel = ingest_records(parsed(spark, folder)).filter(F.col("kind") == "telemetry")
    dev_abs = F.abs(F.col("deviation_hz"))
    crit = dev_abs >= F.lit(cfg.crit_hz)
    return tel.filter(dev_abs >= F.lit(cfg.warn_hz)).select(
        "payload_id", "event_ts", "station", "frequency_hz", "deviation_hz",
        F.when(crit, F.lit("FREQ_DEVIATION_CRIT")).otherwise(F.lit("FREQ_DEVIATION_WARN")).alias("alert_type"),
        F.when(crit, F.lit(3)).otherwise(F.lit(2)).alias("severity"),
        threshold_reason(F.col("deviation_hz")).alias("reason"),
    )
