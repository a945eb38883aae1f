"""Queries over the alert topics and the model-alert index."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpulse.config import TOPIC_MODEL_ALERTS
from gridpulse.operators import alerts as A
from gridpulse.session import use_utc
from gridpulse.sinks.index import indexable_records, upsert
from gridpulse.sources.tables import read_table
from gridpulse.sources.topics import RECORD_ID, distinct_decoded, distinct_records

ALERT_FEED = "alert_feed"
ALERT_INDEX = "alert_index"

UTC = dt.timezone.utc
SEARCH_STATION = "HUB-0000"
SEARCH_MIN_SEVERITY = 3
SEARCH_START = dt.datetime(2026, 3, 10, tzinfo=UTC)
SEARCH_END = dt.datetime(2026, 3, 17, tzinfo=UTC)


def alert_records(spark: SparkSession, folder: str) -> DataFrame:
    """Alert topic records, each record once."""
    use_utc(spark)
    return distinct_records(read_table(spark, folder, ALERT_FEED))


def alert_fields(spark: SparkSession, folder: str, *fields: str) -> DataFrame:
    """Conformed alerts with these fields only, copies of records included.

    Views cut and filter them before they drop copies, so that no whole record is shuffled.
    """
    use_utc(spark)
    return A.alert_documents(read_table(spark, folder, ALERT_FEED)).select(*RECORD_ID, *fields)


def alert_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Alert records conformed to the alert index's field types."""
    return A.alert_documents(alert_records(spark, folder))


def alert_context(spark: SparkSession, folder: str) -> DataFrame:
    """What each alert's station measured in the ten minutes before and after, and when it recovered."""
    alerts = alert_fields(spark, folder, "station", "alert_ts").filter("station is not null and alert_ts is not null")
    return A.alert_context(distinct_decoded(alerts), read_table(spark, folder, "telemetry_archive"))


def alert_search(spark: SparkSession, folder: str) -> DataFrame:
    """HUB-0000's alerts of severity 3 or more in the week from 2026-03-10, newest first."""
    return A.alert_search(
        alert_documents(spark, folder), SEARCH_STATION, SEARCH_MIN_SEVERITY, SEARCH_START, SEARCH_END
    )


def alert_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts per UTC hour, detector and alert type."""
    return A.alert_counts(distinct_decoded(alert_fields(spark, folder, "alert_ts", "detector", "alert_type")))


def station_alert_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """The ten stations raising the most alerts, per detector."""
    return A.station_alert_ranking(distinct_decoded(alert_fields(spark, folder, "station", "detector")))


def alerting_stations_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day and detector: alert count and approximate distinct stations."""
    return A.alerting_stations_approx(distinct_decoded(alert_fields(spark, folder, "alert_ts", "detector", "station")))


def index_ml_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """The model-alert index after upserting the model-alert topic records by id."""
    incoming = indexable_records(
        alert_records(spark, folder).filter(F.col("topic") == TOPIC_MODEL_ALERTS)
    )
    index = read_table(spark, folder, ALERT_INDEX)
    return upsert(index, incoming).select("doc_id", "document", "origin")
