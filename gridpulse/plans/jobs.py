"""Queries that run a streaming job to completion and return what it wrote.

Each run gets a fresh work folder under the session's shared checkpoint
folder, holding the job's checkpoint and outputs. The job reads the input
table's files as a file stream (``<name>.parquet`` in ``folder``, a file or a
folder of files) with the
``availableNow`` trigger, so it processes everything landed and stops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpulse.config import ARCHIVE_COLUMNS, INDEX_RULE_ALERTS, TOPIC_RULE_ALERTS
from gridpulse.operators.alerts import alert_log_line
from gridpulse.operators.ingest import RECORD_COLUMNS
from gridpulse.plans import archive as archive_plans
from gridpulse.session import new_work_folder, use_utc
from gridpulse.sinks.index import append_documents, indexable_records
from gridpulse.sources.archive import archive_scan
from gridpulse.sources.payloads import PAYLOAD_SCHEMA
from gridpulse.sources.tables import read_table, table_path
from gridpulse.sources.topics import distinct_records
from gridpulse.streaming import jobs as J

RULE_ALERT_COLUMNS = (
    "partition", "offset", "seq", "timestamp_text", "alert_generated_at", "event_type", "detector",
    "alert_type", "reason", "severity", "grid", "station", "source", "raw", "frequency_hz",
    "deviation_hz", "abs_deviation_hz", "event_timestamp", "age_sec",
)
THRESHOLD_ALERT_COLUMNS = (
    "partition", "offset", "event_ts", "alert_generated_at", "event_type", "detector", "alert_type",
    "reason", "severity", "grid", "station", "source", "raw",
)
MODEL_ALERT_COLUMNS = (
    "partition", "offset", "event_ts", "event_type", "detector", "alert_type", "reason", "severity",
    "grid", "station", "source", "p_anom",
)


def table_input(folder: str, *names: str) -> J.StreamInput:
    """A stream over the files of the tables ``names`` in ``folder``, read together.

    A file source takes a single file only from a pattern, so the path is written as one.
    """
    return J.StreamInput(folder=table_path(folder, "{" + ",".join(names) + "}"))


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder of per-batch outputs; each record appears once."""
    return spark.read.parquet(path).drop("query", "batch_id")


def payload_read(spark: SparkSession, folder: str) -> DataFrame:
    """Land payloads through the file-stream job and read them back."""
    work = new_work_folder(spark, "payload-read")
    J.run_to_end(J.start_payload_read(spark, table_input(folder, "payloads"), f"{work}/out", f"{work}/chk"))
    return spark.read.schema(PAYLOAD_SCHEMA).parquet(f"{work}/out")


def ingest_output(spark: SparkSession, folder: str) -> DataFrame:
    """Run the ingest job; all records it wrote, with their documents."""
    work = new_work_folder(spark, "ingest")
    J.run_to_end(J.start_ingest(spark, table_input(folder, "payloads"), f"{work}/out", f"{work}/chk"))
    return read_batches(spark, f"{work}/out/records")


def ingest_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Run the ingest job; every record it wrote (telemetry, raw, dead letters)."""
    return ingest_output(spark, folder).select(*RECORD_COLUMNS)


def ingest_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The JSON document of every record that ingest publishes, with its topic."""
    return ingest_output(spark, folder).select("payload_id", "kind", "topic", "value")


def run_rule_alerts(spark: SparkSession, source: J.StreamInput, out: str, checkpoint: str) -> None:
    """Run the rule-alert job over landed files in any order, then judge all candidates by time."""
    for query in J.start_rule_alerts(spark, source, out, checkpoint, max_delay_sec=None):
        J.run_to_end(query)
    J.release_rule_alerts(spark, out, checkpoint)


def rule_alert_output(spark: SparkSession, folder: str, *tables: str) -> DataFrame:
    """Run the rule-alert job over ``tables``; all alert rows it wrote."""
    work = new_work_folder(spark, "rule-alerts")
    run_rule_alerts(spark, table_input(folder, *tables), f"{work}/out", f"{work}/chk")
    return read_batches(spark, f"{work}/out/alerts")


def rule_alert_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The JSON documents of all rule alerts, on telemetry from ingest and from field loggers."""
    alerts = rule_alert_output(spark, folder, "telemetry_feed", "telemetry_foreign")
    return alerts.select("topic", "partition", "offset", "seq", F.col("document").alias("value"))


def rule_dead_letters(spark: SparkSession, folder: str) -> DataFrame:
    """Telemetry records that the rule detector can't read, with the text as received."""
    work = new_work_folder(spark, "rule-dead-letters")
    source = table_input(folder, "telemetry_feed", "telemetry_foreign")
    J.run_to_end(J.start_rule_dead_letters(spark, source, f"{work}/dlq", f"{work}/chk"))
    return spark.read.parquet(f"{work}/dlq").select("topic", "partition", "offset", "timestamp", "dlq_reason", "message")


def rule_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Run the rule-alert job; the enveloped alerts it emitted."""
    return rule_alert_output(spark, folder, "telemetry_feed").select(*RULE_ALERT_COLUMNS)


def alert_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Run the rule-alert job; one log line per emitted alert."""
    alerts = rule_alert_output(spark, folder, "telemetry_feed")
    return alerts.select("partition", "offset", "seq", alert_log_line(alerts).alias("line"))


def threshold_alert_output(spark: SparkSession, folder: str) -> DataFrame:
    """Run the threshold job; all alert rows it wrote."""
    work = new_work_folder(spark, "threshold-alerts")
    J.run_to_end(J.start_threshold_alerts(spark, table_input(folder, "telemetry_feed"), f"{work}/out", f"{work}/chk"))
    return read_batches(spark, f"{work}/out/alerts")


def threshold_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Run the threshold job; the alerts it wrote."""
    return threshold_alert_output(spark, folder).select(*THRESHOLD_ALERT_COLUMNS)


def threshold_alert_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The JSON documents of all threshold alerts."""
    alerts = threshold_alert_output(spark, folder)
    return alerts.select("partition", "offset", F.lit(None).cast("string").alias("key"), F.col("document").alias("value"))


def archive_telemetry(spark: SparkSession, folder: str) -> DataFrame:
    """Run the archive job and read the partitioned archive back."""
    work = new_work_folder(spark, "archive-job")
    J.run_to_end(J.start_archive(spark, table_input(folder, "telemetry_feed"), f"{work}/archive", f"{work}/chk"))
    return archive_scan(spark, f"{work}/archive", extra_schema="partition int, offset bigint").select(
        "partition", "offset", *ARCHIVE_COLUMNS
    )


def ml_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Train on the archive, then run the scoring job over the telemetry topic."""
    trained = archive_plans.train(spark, folder)
    work = new_work_folder(spark, "model-alerts")
    J.run_to_end(
        J.start_model_alerts(spark, table_input(folder, "telemetry_feed"), trained.path, f"{work}/out", f"{work}/chk")
    )
    return read_batches(spark, f"{work}/out/alerts").select(*MODEL_ALERT_COLUMNS)


def alert_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """Run ingest and the rule detector, which send each record to its topic and its index.

    Returns, per output, how many records reached the topic and the index. The
    two sinks of a micro-batch are written one after the other from the same
    persisted frame, with no atomicity between them.
    """
    work = new_work_folder(spark, "fanout")
    J.run_to_end(J.start_ingest(spark, table_input(folder, "payloads"), f"{work}/ingest", f"{work}/chk-ingest"))
    run_rule_alerts(spark, table_input(folder, "telemetry_feed"), f"{work}/rules", f"{work}/chk-rules")

    def count(path: str, sink: str, name: str | None = None) -> DataFrame:
        rows = read_batches(spark, path)
        label = F.lit(name) if name else F.col(sink if sink == "topic" else "index")
        return rows.groupBy(label.alias("output")).agg(F.count(F.lit(1)).alias("n")).withColumn("sink", F.lit(sink))

    parts = [
        count(f"{work}/ingest/topics", "topic"),
        count(f"{work}/ingest/index", "index"),
        count(f"{work}/rules/topics/{TOPIC_RULE_ALERTS}", "topic", TOPIC_RULE_ALERTS),
        count(f"{work}/rules/index/{INDEX_RULE_ALERTS}", "index", INDEX_RULE_ALERTS),
    ]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result.select("output", "sink", "n")


def index_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append telemetry records to a document index with generated ids.

    Each record is appended as a new document; appending the same records
    again (a replay) would add copies, which is why the model-alert index
    writes by record id instead.
    """
    use_utc(spark)
    docs = indexable_records(distinct_records(read_table(spark, folder, "telemetry_feed")))
    work = new_work_folder(spark, "index-append")
    append_documents(docs.select("document")).write.mode("append").parquet(f"{work}/index")
    return spark.read.parquet(f"{work}/index")
