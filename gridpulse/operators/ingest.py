"""Payload ingest: validate, repair and parse polled XML, derive the reading, route it.

Outcomes, decided in this order:

- ``fetch_fail``: the message is null or empty, or one of its lines (split at
  line feeds) begins with the fetch-failure sentinel.
- ``xml_parse_fail``: the repaired text is not one well-formed XML document.
- ``missing_frequency``: no dynamic tag and no parsable ``f2``/``f1``/``f0``.
- ``ok``: a reading; it yields a telemetry record and a raw record.

All derivations are column expressions over one parsed frame; only the
well-formedness check and child extraction run in a vectorised UDF.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridpulse.config import (
    INDEX_DLQ,
    INDEX_RAW,
    INDEX_TELEMETRY,
    TOPIC_DLQ,
    TOPIC_RAW,
    TOPIC_TELEMETRY,
    DLQ_FETCH_FAIL,
    DLQ_MISSING_FREQUENCY,
    DLQ_XML_PARSE_FAIL,
    EVENT_TYPE_READING,
    GRID_NAME,
    OUTCOME_OK,
    SOURCE_NAME,
    IngestConfig,
)
from gridpulse.functions.numbers import decimal_number, leading_number, strict_number
from gridpulse.functions.times import iso_millis_text, pattern_instant
from gridpulse.functions.xml import read_reading_document

FETCH_FAIL_LINE = r"(?md)^__CURL_FAIL__"
BROKEN_DYNAMIC_TAG = r"<f<f_([0-9]+)>"
DYNAMIC_TAG = r"<f_([0-9]+)>\s*([0-9]+(?:\.[0-9]+)?)\s*</f_\1>"
COLLECTOR_BROKEN_TAG = "<f<f_864>"
COLLECTOR_TAG = "<f_864>"


def fetch_failed(message: Column) -> Column:
    """Null or empty message, or a line starting with the fetch-failure sentinel."""
    return message.isNull() | (message == "") | message.rlike(FETCH_FAIL_LINE)


def xml_repair(message: Column) -> Column:
    """Every ``<f<f_N>`` becomes ``<f_N>``; nothing else changes."""
    return F.regexp_replace(message, BROKEN_DYNAMIC_TAG, "<f_$1>")


def parse_payloads(payloads: DataFrame, cfg: IngestConfig = IngestConfig()) -> DataFrame:
    """Every payload with its outcome and all derived reading fields.

    Downstream outputs (routing, dead letters, telemetry) are projections of
    this frame; a job that writes several of them should persist it once.
    """
    fetch_fail = fetch_failed(F.col("message"))
    stage1 = payloads.select(
        "payload_id", "received_ts", "message",
        fetch_fail.alias("fetch_fail"),
        F.when(~fetch_fail, xml_repair(F.col("message"))).alias("repaired"),
    )
    stage2 = stage1.withColumn("doc", read_reading_document(F.col("repaired")))
    doc = F.col("doc")
    well_formed = F.coalesce(doc.well_formed, F.lit(False))
    dyn_code = F.regexp_extract(F.col("repaired"), DYNAMIC_TAG, 1)
    dyn_value = F.regexp_extract(F.col("repaired"), DYNAMIC_TAG, 2)
    fields = stage2.select(
        "payload_id", "received_ts", "message", "fetch_fail", "repaired",
        (~F.col("fetch_fail") & ~well_formed).alias("xml_fail"),
        *[doc[t].alias(t if t != "dt" else "dt_text") for t in ("z", "p", "dt", "n", "d", "f0", "f1", "f2")],
        F.when(~F.col("fetch_fail") & (dyn_code != ""), dyn_code).alias("f_dyn_code"),
        F.when(~F.col("fetch_fail") & (dyn_code != ""), dyn_value.try_cast("double")).alias("f_dyn"),
    )
    parsed_ok = ~F.col("fetch_fail") & ~F.col("xml_fail")
    derived = fields.select(
        "*",
        decimal_number(F.col("f0")).alias("f0_hz"),
        decimal_number(F.col("f1")).alias("f1_hz"),
        decimal_number(F.col("f2")).alias("f2_hz"),
        decimal_number(F.col("p")).alias("phase_deg"),
        leading_number(F.col("dt_text")).alias("dt"),
    )
    frequency = F.when(parsed_ok, F.coalesce("f_dyn", "f2_hz", "f1_hz", "f0_hz"))
    outcome = (
        F.when(F.col("fetch_fail"), F.lit(DLQ_FETCH_FAIL))
        .when(F.col("xml_fail"), F.lit(DLQ_XML_PARSE_FAIL))
        .when(frequency.isNull(), F.lit(DLQ_MISSING_FREQUENCY))
        .otherwise(F.lit(OUTCOME_OK))
    )
    deviation = F.col("frequency_hz") - F.lit(cfg.nominal_hz)
    source_ts = pattern_instant(F.col("z"), cfg.source_time_format)
    return (
        derived.withColumn("frequency_hz", frequency)
        .withColumn("outcome", outcome)
        .withColumn("dlq_reason", F.when(F.col("outcome") != OUTCOME_OK, F.col("outcome")))
        .withColumn("deviation_hz", deviation)
        .withColumn("abs_deviation_mhz", F.abs(deviation) * F.lit(1000.0))
        .withColumn("source_ts_raw", F.col("z"))
        .withColumn("event_ts", F.coalesce(source_ts, F.col("received_ts")))
    )


READING_MEMBERS = (
    "source_ts_raw", "n", "d", "phase_deg", "dt", "frequency_hz", "deviation_hz", "abs_deviation_mhz",
)
RAW_MEMBERS = ("z", "f0", "f1", "f2", "f_dyn_code", "f_dyn")
RECORD_COLUMNS = (
    "payload_id", "kind", "dlq_reason", "station", "d", "phase_deg", "dt", "f_dyn_code",
    "frequency_hz", "deviation_hz", "abs_deviation_mhz", "source_ts_raw", "event_ts",
    "ingest_ts", "event_type", "grid", "source",
)


def ingest_records(parsed: DataFrame) -> DataFrame:
    """Two records (telemetry, raw) per good payload and one dead letter per other.

    The record kinds are produced with a single ``explode`` over a literal
    array, so the parsed frame is read once.
    """
    ok = F.col("outcome") == OUTCOME_OK
    kinds = F.when(ok, F.array(F.lit("telemetry"), F.lit("raw"))).otherwise(F.array(F.lit("dlq")))
    reading = {
        "station": F.col("n"),
        "d": F.col("d"),
        "phase_deg": F.col("phase_deg"),
        "dt": F.col("dt"),
        "f_dyn_code": F.col("f_dyn_code"),
        "frequency_hz": F.col("frequency_hz"),
        "deviation_hz": F.col("deviation_hz"),
        "abs_deviation_mhz": F.col("abs_deviation_mhz"),
        "source_ts_raw": F.col("source_ts_raw"),
        "event_ts": F.col("event_ts"),
    }
    names = {"f0_hz": "f0", "f1_hz": "f1", "f2_hz": "f2"}
    texts = parsed.drop("f0", "f1", "f2").withColumnsRenamed(names)
    members = [*READING_MEMBERS, *RAW_MEMBERS]
    exploded = texts.select("*", F.explode(kinds).alias("kind"))
    return exploded.select(
        "payload_id",
        "kind",
        F.col("dlq_reason"),
        *[F.when(ok, c).alias(name) for name, c in reading.items()],
        F.col("received_ts").alias("ingest_ts"),
        F.lit(EVENT_TYPE_READING).alias("event_type"),
        F.lit(GRID_NAME).alias("grid"),
        F.lit(SOURCE_NAME).alias("source"),
        # kept for the dead-letter and raw outputs: the text as received and as repaired
        F.col("message"),
        F.col("repaired").alias("original"),
        F.when(F.col("outcome").isin(OUTCOME_OK, DLQ_MISSING_FREQUENCY), F.struct("event_ts", *members)).alias("reading"),
    )


def collector_records(payloads: DataFrame) -> DataFrame:
    """The standalone collector's record of each fetched payload.

    Only ``<f<f_864>`` is repaired. Fields are the first child's text ('' when
    absent, or for every field when the text is not a well-formed document
    with root ``r``); numbers must be ``-?digits(.digits)?`` after a
    comma-to-dot swap.
    """
    fetched = payloads.filter(~fetch_failed(F.col("message")))
    doc = read_reading_document(F.replace(F.col("message"), F.lit(COLLECTOR_BROKEN_TAG), F.lit(COLLECTOR_TAG)))
    with_doc = fetched.select("payload_id", "received_ts", doc.alias("doc"))
    usable = F.coalesce(F.col("doc.well_formed"), F.lit(False)) & (F.col("doc.root") == "r")

    def text(tag: str) -> Column:
        return F.when(usable, F.coalesce(F.col(f"doc.{tag}"), F.lit(""))).otherwise(F.lit(""))

    return with_doc.select(
        "payload_id",
        F.date_format("received_ts", "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("ts_utc"),
        text("z").alias("z"),
        text("n").alias("n"),
        text("d").alias("d"),
        strict_number(text("f1")).alias("f1"),
        strict_number(text("f2")).alias("f2"),
        strict_number(text("p")).alias("phase_deg"),
        strict_number(text("dt")).alias("dt"),
        strict_number(text("f_864")).alias("f_864"),
    )


def record_document() -> Column:
    """A record as ingest publishes it: one JSON object, nulls left out.

    Telemetry holds the reading. Raw records, and dead letters whose text could be parsed,
    add everything that was read from the text, and the repaired text itself. A failed
    fetch holds the text as received.
    """
    kind, reason = F.col("kind"), F.col("dlq_reason")
    is_telemetry, fetched = kind == "telemetry", ~F.coalesce(reason == DLQ_FETCH_FAIL, F.lit(False))
    tags = {
        DLQ_FETCH_FAIL: ["fetch_fail"],
        DLQ_XML_PARSE_FAIL: ["_xmlparsefailure", "parse_fail"],
        DLQ_MISSING_FREQUENCY: ["missing_frequency"],
    }
    text = F.when(~is_telemetry & fetched, F.col("original"))
    read = F.col("reading")
    doc = F.struct(
        iso_millis_text(F.coalesce(read.event_ts, F.col("ingest_ts"))).alias("@timestamp"),
        F.lit("1").alias("@version"),
        iso_millis_text(F.col("ingest_ts")).alias("ingest_ts"),
        "event_type", "grid", "source",
        F.when(is_telemetry, F.lit("telemetry")).alias("stream"),
        *[read[c].alias(c) for c in READING_MEMBERS],
        *[F.when(~is_telemetry, read[c]).alias(c) for c in RAW_MEMBERS],
        F.when(fetched, text).otherwise(F.col("message")).alias("message"),
        F.when(text.isNotNull(), F.struct(text.alias("original"))).alias("event"),
        reason.alias("dlq_reason"),
        F.coalesce(*[F.when(reason == r, F.array(*map(F.lit, t))) for r, t in tags.items()]).alias("tags"),
    )
    return F.to_json(doc, {"ignoreNullFields": "true"})


def routed_documents(records: DataFrame) -> DataFrame:
    """Every record with what is published (``key, value``) and the ``topic`` and ``index`` that it goes to.

    ``telemetry`` records go to the telemetry topic, ``raw`` to the raw topic
    and ``dlq`` to the dead-letter topic; each also goes to the index of the
    same name.
    """
    kind = F.col("kind")
    topic = (
        F.when(kind == "telemetry", F.lit(TOPIC_TELEMETRY)).when(kind == "raw", F.lit(TOPIC_RAW)).otherwise(F.lit(TOPIC_DLQ))
    )
    index = (
        F.when(kind == "telemetry", F.lit(INDEX_TELEMETRY)).when(kind == "raw", F.lit(INDEX_RAW)).otherwise(F.lit(INDEX_DLQ))
    )
    key = F.lit(None).cast("string").alias("key")
    published = records.select("*", topic.alias("topic"), index.alias("index"), key, record_document().alias("value"))
    return published.drop("reading")
