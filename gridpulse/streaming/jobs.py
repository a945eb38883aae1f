"""The long-running jobs, as Structured Streaming queries resumable from a checkpoint.

Every ``start_*`` function wires a source, the operators and the sinks into
one query and returns the started ``StreamingQuery``. Sources are landed
files (``pathGlobFilter`` selects the job's files in a folder) or Kafka.
``available_now=True`` processes what has landed and stops, which is how
backfills and replays run; otherwise the default trigger runs micro-batches
continuously.

Outputs written from ``foreachBatch`` go to one folder per query and batch id with
overwrite, so a batch retried after a failure (an executor lost, an index
write refused) replaces its own output; the archive uses the Parquet file
sink, whose commit log makes each batch visible exactly once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from gridpulse.config import (
    DETECTOR_RULES,
    EVENT_TYPE_ALERT,
    FREQ_DEVIATION_CRIT,
    FREQ_DEVIATION_WARN,
    FREQ_OUT_OF_BAND,
    FREQ_OUTLIER_HARD,
    INDEX_RULE_ALERTS,
    STALE_EVENT,
    TOPIC_MODEL_ALERTS,
    TOPIC_RULE_ALERTS,
    TOPIC_THRESHOLD_ALERTS,
    IngestConfig,
    RuleConfig,
    ScoreConfig,
    ThresholdConfig,
)
from gridpulse.functions import json
from gridpulse.functions.times import iso_millis_text, iso_offset_text
from gridpulse.operators import model as M
from gridpulse.operators.alerts import alert_log_line
from gridpulse.operators.cooldown import EMITTED_SCHEMA, continue_from, cooldown_batch, emitted_times
from gridpulse.operators.events import event_decode
from gridpulse.operators.ingest import ingest_records, parse_payloads, routed_documents
from gridpulse.operators.rules import rule_detect
from gridpulse.operators.telemetry import archive_rows, json_value, telemetry_decode, telemetry_readings
from gridpulse.operators.threshold import threshold_classify, threshold_envelope
from gridpulse.session import ensure_parallelism, use_stream_state, use_utc
from gridpulse.sinks.archive import archive_stream_writer
from gridpulse.sinks.index import (
    DocumentWriter,
    append_documents,
    ensure_index,
    indexable_records,
    unindexable_records,
    write_bulk,
    write_index_batch,
)
from gridpulse.sinks.topics import TopicSink, batch_folder, write_batch_folder
from gridpulse.sources.payloads import payload_stream
from gridpulse.sources.topics import RECORD_ID, distinct_records_stream, kafka_stream, record_stream
from gridpulse.streaming.ordering import WaitingRows

RULE_CARRY = (*RECORD_ID, "timestamp")
PAYLOADS_PER_TASK = 20_000  # with their records and documents about 1,500 bytes each
FREQ_TYPES = (FREQ_OUTLIER_HARD, FREQ_OUT_OF_BAND, FREQ_DEVIATION_CRIT, FREQ_DEVIATION_WARN)


@dataclass(frozen=True)
class StreamInput:
    """Where a job reads: landed files (``folder`` and a file-name glob) or a Kafka topic.

    With ``kafka_servers`` and ``topic`` set the job subscribes to the topic
    (``starting_offsets`` applies on the first start; later starts resume from
    the checkpoint) and ``max_per_trigger`` caps offsets per micro-batch;
    otherwise it caps files per micro-batch.
    """

    folder: str | None = None
    file_glob: str = "*.parquet"
    max_per_trigger: int | None = None
    kafka_servers: str | None = None
    topic: str | None = None
    starting_offsets: str = "latest"


def _triggered(writer: DataStreamWriter, available_now: bool) -> DataStreamWriter:
    return writer.trigger(availableNow=True) if available_now else writer


def run_to_end(query: StreamingQuery) -> None:
    """Block until an ``available_now`` query has drained its input; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _records(spark: SparkSession, source: StreamInput) -> DataFrame:
    """Topic records of the source, each ``(topic, partition, offset)`` once.

    A Kafka subscription delivers each offset once per query (progress is in
    the checkpoint), so it needs no de-duplication state. Landed record files
    can hold re-delivered copies, which are dropped however late they come.
    """
    use_stream_state(spark)
    if source.kafka_servers:
        return kafka_stream(spark, source.kafka_servers, source.topic, source.starting_offsets, source.max_per_trigger)
    return distinct_records_stream(record_stream(spark, source.folder, source.file_glob, source.max_per_trigger))


# ---------------------------------------------------------------- payloads


def start_payload_read(
    spark: SparkSession, source: StreamInput, out: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Land payloads unchanged as Parquet; the file sink commits each file exactly once."""
    use_utc(spark)
    payloads = payload_stream(spark, source.folder, source.file_glob, source.max_per_trigger)
    writer = payloads.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
    return _triggered(writer, available_now).start()


def start_ingest(
    spark: SparkSession,
    source: StreamInput,
    out: str,
    checkpoint: str,
    topics: TopicSink | None = None,
    available_now: bool = True,
    cfg: IngestConfig = IngestConfig(),
) -> StreamingQuery:
    """Validate, repair, parse and route payloads.

    Per micro-batch the parsed frame is persisted once and every output is a
    projection of it: typed records under ``out/records``, the telemetry, raw
    and dead-letter topics, and their indices under ``out/index``.
    """
    use_utc(spark)
    topics = topics or TopicSink(folder=f"{out}/topics")
    payloads = payload_stream(spark, source.folder, source.file_glob, source.max_per_trigger)

    def write(batch: DataFrame, batch_id: int) -> None:
        records = routed_documents(ingest_records(parse_payloads(ensure_parallelism(batch, PAYLOADS_PER_TASK), cfg))).persist()
        try:
            write_batch_folder(records, f"{out}/records", batch_id)
            topics.write_routed(records.select("topic", "key", "value"), batch_id)
            indexed = append_documents(records.select("index", F.col("value").alias("document")), extra=("index",))
            indexed.write.mode("overwrite").partitionBy("index").parquet(batch_folder(indexed, f"{out}/index", batch_id))
        finally:
            records.unpersist()

    writer = payloads.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _triggered(writer, available_now).start()


# ---------------------------------------------------------------- telemetry topic


def rule_alert_rows(events: DataFrame, cfg: RuleConfig = RuleConfig()) -> DataFrame:
    """Detected candidates with the envelope fields that need the parsed event.

    The clock is the record's broker timestamp, re-derived so that it does not
    carry the deduplication watermark (a stream may have one event-time column).
    """
    clock = F.timestamp_micros(F.unix_micros(F.col("timestamp")))
    return rule_detect(events, cfg, clock).drop("ev")


def rule_envelope(cooled: DataFrame) -> DataFrame:
    """Rule alert rows: the envelope, the whole input as ``raw``, per-type extras and the published document.

    An alert counts as generated at its clock, the record's broker time.
    """
    t = F.col("alert_type")
    is_freq = t.isin(*FREQ_TYPES)
    is_stale = t == STALE_EVENT
    rows = cooled.select(
        "topic", "partition", "offset", "seq", "timestamp_text",
        F.col("clock").alias("alert_generated_at"),
        F.lit(EVENT_TYPE_ALERT).alias("event_type"),
        F.lit(DETECTOR_RULES).alias("detector"),
        "alert_type", "reason", "severity", "grid", "station",
        F.col("source_text").alias("source"),
        F.col("value_text").alias("raw"),
        F.when(is_freq, F.col("f")).alias("frequency_hz"),
        F.when(is_freq, F.col("dev")).alias("deviation_hz"),
        F.when(is_freq, F.col("abs_dev")).alias("abs_deviation_hz"),
        F.when(is_stale, F.col("event_timestamp")).alias("event_timestamp"),
        F.when(is_stale, F.col("age_sec")).alias("age_sec"),
        "clock",
        "station_key",
    )
    return rows.withColumn("document", rule_alert_document())


def rule_alert_document() -> Column:
    """An alert row as one JSON object, with nulls and with the extras of its type only.

    ``grid``, ``station``, ``source`` and ``@timestamp`` keep the JSON kind that they have in
    the input, which follows as ``raw`` word for word. An event without a time of its own
    gets that of the alert. A frequency that isn't a number is a bare ``NaN``.
    """
    event = F.parse_json("raw")
    unknown = F.parse_json(F.lit('"unknown"'))
    generated = iso_offset_text(F.col("alert_generated_at"))
    stamp = json.member(event, "@timestamp")
    head = F.struct(
        F.when(json.is_truthy(stamp), stamp).otherwise(F.parse_json(F.concat(F.lit('"'), generated, F.lit('"')))).alias("@timestamp"),
        generated.alias("alert_generated_at"),
        "event_type", "detector", "alert_type", "reason", "severity",
        F.coalesce(json.member(event, "grid"), unknown).alias("grid"),
        F.coalesce(json.member(event, "n"), json.member(event, "station"), unknown).alias("station"),
        json.member(event, "source").alias("source"),
    )

    def members(fields: Column) -> Column:
        text = F.to_json(fields, {"ignoreNullFields": "false"})
        return F.substring(text, F.lit(2), F.length(text) - 2)

    numbers = members(F.struct("frequency_hz", "deviation_hz", "abs_deviation_hz"))
    numbers = F.regexp_replace(numbers, '"(NaN|-?Infinity)"', "$1")
    extras = F.when(F.col("alert_type").isin(*FREQ_TYPES), F.concat(F.lit(","), numbers)).when(
        F.col("alert_type") == STALE_EVENT, F.concat(F.lit(","), members(F.struct("event_timestamp", "age_sec")))
    )
    return F.concat(F.lit("{"), members(head), F.coalesce(extras, F.lit("")), F.lit(',"raw":'), F.col("raw"), F.lit("}"))


def _emit_rule_alerts(
    due: DataFrame, batch_id: int, at_end: bool, out: str, state: str, topics: TopicSink, cfg: RuleConfig
) -> None:
    """Judge candidates by the cooldown and write the alerts to all outputs.

    Alerts of earlier steps that can still suppress one of these are read from ``state``.
    """
    spark = due.sparkSession
    due = due.persist()
    first = due.agg(F.min(F.unix_micros("clock"))).first()[0]
    earlier = None
    if first is not None and (batch_id > 0 or at_end):
        stored = spark.read.schema(f"{EMITTED_SCHEMA}, batch_id bigint, at_end int").parquet(state)
        before = F.struct("batch_id", "at_end") < F.struct(F.lit(batch_id).cast("long"), F.lit(int(at_end)))
        recent = F.col("emitted_us") > first - cfg.cooldown_sec * 1_000_000
        earlier = stored.where(before & recent).select("station_key", "alert_type", "emitted_us")
    pending = continue_from(due, earlier, cfg.cooldown_sec)
    # Only ids, keys and clocks go through the cooldown; the alerts' other columns stay as they are.
    ids = [*RECORD_ID, "seq"]
    judged = pending.select(*ids, "clock", "station_key", "alert_type")
    chosen = cooldown_batch(judged, cfg.cooldown_sec, order_cols=ids, materialize=False).select(*ids)
    rows = rule_envelope(pending.join(chosen, ids, "left_semi")).persist()
    name = f"{batch_id}-end" if at_end else batch_id
    try:
        write_batch_folder(rows, f"{out}/alerts", name)
        docs = rows.select(F.lit(None).cast("string").alias("key"), F.col("document").alias("value"))
        topics.write(docs, TOPIC_RULE_ALERTS, name)
        write_batch_folder(append_documents(docs.select(F.col("value").alias("document"))), f"{out}/index/{INDEX_RULE_ALERTS}", name)
        rows.select(alert_log_line(rows).alias("value")).write.mode("overwrite").text(batch_folder(rows, f"{out}/log", name))
        emitted_times(rows).write.mode("overwrite").parquet(f"{state}/batch_id={batch_id}/at_end={int(at_end)}")
    finally:
        rows.unpersist()
        due.unpersist()


def start_rule_alerts(
    spark: SparkSession,
    source: StreamInput,
    out: str,
    checkpoint: str,
    topics: TopicSink | None = None,
    available_now: bool = True,
    cfg: RuleConfig = RuleConfig(),
    max_delay_sec: int | None = 0,
) -> list[StreamingQuery]:
    """Rule detector with a per-station cooldown that spans micro-batches and restarts, plus dead letters.

    Candidates wait until one that is ``max_delay_sec`` later has arrived and are then judged
    in time order, so records up to that late change nothing. Later ones are judged by the
    alerts of their own time. With ``None`` all wait until ``release_rule_alerts``: a backfill
    over files in any order then gives exactly the alerts of one ordered pass.

    Each micro-batch writes the alerts, the topic, the index and the log lines, and keeps
    the emitted times under the checkpoint. A retried batch overwrites its own outputs.
    """
    use_utc(spark)
    topics = topics or TopicSink(folder=f"{out}/topics")
    decoded = event_decode(_records(spark, source), RULE_CARRY, keep_value=True)
    candidates = rule_alert_rows(decoded.filter(F.col("ev").isNotNull()), cfg)
    waiting = WaitingRows(spark, f"{checkpoint}/waiting")

    def write(batch: DataFrame, batch_id: int) -> None:
        waiting.add(batch, batch_id)
        due, progress = waiting.due(batch_id, max_delay_sec)
        if due is not None:
            _emit_rule_alerts(due, batch_id, False, out, f"{checkpoint}/emitted", topics, cfg)
        elif batch_id == 0:
            spark.createDataFrame([], EMITTED_SCHEMA).write.mode("overwrite").parquet(f"{checkpoint}/emitted/batch_id=0/at_end=0")
        waiting.keep(progress, batch_id)

    alert_query = _triggered(
        candidates.writeStream.foreachBatch(write).option("checkpointLocation", f"{checkpoint}/alerts"), available_now
    ).start()
    return [alert_query, start_rule_dead_letters(spark, source, f"{out}/dlq", f"{checkpoint}/dlq", available_now)]


def release_rule_alerts(
    spark: SparkSession, out: str, checkpoint: str, topics: TopicSink | None = None, cfg: RuleConfig = RuleConfig()
) -> None:
    """Emit the alerts of all candidates that still wait, after a job with this checkpoint has ended.

    Does nothing if no batch has run since the last release.
    """
    waiting = WaitingRows(spark, f"{checkpoint}/waiting")
    held = waiting.rest()
    if held is None:
        return
    rows, progress, last = held
    _emit_rule_alerts(rows, last, True, out, f"{checkpoint}/emitted", topics or TopicSink(folder=f"{out}/topics"), cfg)
    waiting.keep(progress, last, at_end=True)


def start_rule_dead_letters(
    spark: SparkSession, source: StreamInput, out: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Write records whose value isn't one JSON object to ``out``, with the text as received."""
    use_utc(spark)
    decoded = event_decode(_records(spark, source), RULE_CARRY, keep_value=True)
    dead = decoded.filter(F.col("ev").isNull()).select(
        "topic", "partition", "offset", "timestamp", F.lit("json_parse_fail").alias("dlq_reason"), F.col("value_text").alias("message")
    )
    writer = dead.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
    return _triggered(writer, available_now).start()


def threshold_alert_document(alerts: DataFrame) -> Column:
    """A threshold alert as one JSON object without its null members; times have three fraction digits."""
    times = {"event_ts": "@timestamp", "alert_generated_at": "alert_generated_at"}
    others = [c for c in alerts.columns if c not in (*times, "partition", "offset")]
    members = [iso_millis_text(F.col(c)).alias(name) for c, name in times.items()]
    return F.to_json(F.struct(*members, *others), {"ignoreNullFields": "true"})


def start_threshold_alerts(
    spark: SparkSession,
    source: StreamInput,
    out: str,
    checkpoint: str,
    topics: TopicSink | None = None,
    available_now: bool = True,
    cfg: ThresholdConfig = ThresholdConfig(),
) -> StreamingQuery:
    """Stateless threshold detector: typed alerts under ``out/alerts`` and the spark-alerts topic."""
    use_utc(spark)
    topics = topics or TopicSink(folder=f"{out}/topics")
    found = threshold_classify(telemetry_readings(telemetry_decode(_records(spark, source))), cfg)
    alerts = threshold_envelope(found, F.col("timestamp"))

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("document", threshold_alert_document(batch)).persist()
        try:
            write_batch_folder(rows, f"{out}/alerts", batch_id)
            docs = rows.select(F.lit(None).cast("string").alias("key"), F.col("document").alias("value"))
            topics.write(docs, TOPIC_THRESHOLD_ALERTS, batch_id)
        finally:
            rows.unpersist()

    writer = alerts.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _triggered(writer, available_now).start()


def start_archive(
    spark: SparkSession, source: StreamInput, path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append telemetry readings to the date-partitioned Parquet archive.

    ``partition`` and ``offset`` are archived with each row to identify its
    record; late readings go under their own event date.
    """
    use_utc(spark)
    rows = archive_rows(telemetry_readings(telemetry_decode(_records(spark, source))), carry=("partition", "offset"))
    return _triggered(archive_stream_writer(rows, path, checkpoint), available_now).start()


def start_model_alerts(
    spark: SparkSession,
    source: StreamInput,
    model_path: str,
    out: str,
    checkpoint: str,
    topics: TopicSink | None = None,
    available_now: bool = True,
    cfg: ScoreConfig = ScoreConfig(),
) -> StreamingQuery:
    """Score readings with a saved model, loaded once at start (a new model needs a restart).

    Per micro-batch: complete readings are scored and predicted anomalies
    become alerts (``out/alerts`` and the ml-alerts topic); readings missing
    a feature are written to ``out/unscorable`` instead of failing the batch.
    """
    use_utc(spark)
    topics = topics or TopicSink(folder=f"{out}/topics")
    model = PipelineModel.load(model_path)
    readings = M.with_features(telemetry_readings(telemetry_decode(_records(spark, source))))

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.persist()
        try:
            alerts = M.model_envelope(M.model_alerts(M.score(model, M.scorable(rows)), cfg)).persist()
            write_batch_folder(alerts, f"{out}/alerts", batch_id)
            topics.write(
                json_value(alerts.drop("partition", "offset", "p_anom"), keep_nulls=False, rename={"event_ts": "@timestamp"}),
                TOPIC_MODEL_ALERTS,
                batch_id,
            )
            alerts.unpersist()
            write_batch_folder(M.unscorable(rows).select("partition", "offset", "missing"), f"{out}/unscorable", batch_id)
        finally:
            rows.unpersist()

    writer = readings.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _triggered(writer, available_now).start()


def start_index_upsert(
    spark: SparkSession,
    source: StreamInput,
    index_path: str,
    dead_letters: str,
    checkpoint: str,
    available_now: bool = True,
    writer: DocumentWriter | None = None,
    topic: str | None = None,
) -> StreamingQuery:
    """Index model-alert records under ``{topic}-{partition}-{offset}``, so replays overwrite.

    The index is created empty (with its declared types) if absent. Each
    micro-batch writes its documents by id; records whose value is not one
    JSON object go to ``dead_letters`` with reason ``json_parse_fail``. A failed
    write fails the batch, which is retried from the checkpoint.

    With a ``writer`` the documents go to the live index named ``index_path`` instead. It
    must raise when a write fails; documents stored before that are written again under
    the same id. ``topic`` picks the records of one topic where the input holds several.
    """
    use_utc(spark)
    if writer is None:
        ensure_index(spark, f"{index_path}/query=none/batch_id=-1")
    records = _records(spark, source)
    if topic is not None:
        records = records.filter(F.col("topic") == topic)

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.persist()
        try:
            if writer is None:
                write_index_batch(indexable_records(rows), index_path, batch_id)
            else:
                write_bulk(indexable_records(rows), index_path, writer)
            write_batch_folder(unindexable_records(rows), dead_letters, batch_id)
        finally:
            rows.unpersist()

    stream = records.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _triggered(stream, available_now).start()
