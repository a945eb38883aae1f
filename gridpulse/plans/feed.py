"""Queries over the telemetry topic records: decoding, rules, cooldown, thresholds.

Every function takes ``(spark, folder)``, reads table ``telemetry_feed`` from
the folder, counts each ``(topic, partition, offset)`` once and returns a
DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpulse.config import (
    DATA_BAD_TYPE,
    DATA_MISSING_FIELD,
    FREQ_DEVIATION_CRIT,
    FREQ_DEVIATION_WARN,
    FREQ_OUT_OF_BAND,
    FREQ_OUTLIER_HARD,
    STALE_EVENT,
    RuleConfig,
    ThresholdConfig,
)
from gridpulse.functions import json as J
from gridpulse.functions.json import parse_json_object
from gridpulse.functions.times import seconds_between
from gridpulse.operators.cooldown import cooldown_batch
from gridpulse.operators.disturbances import disturbances, off_nominal
from gridpulse.operators.events import EVENT_MEMBERS, event_decode, valid_events
from gridpulse.operators.rules import deviation_verdict_column, rule_detect, rule_inputs, with_conditions
from gridpulse.operators.telemetry import TELEMETRY_SCHEMA, telemetry_decode, telemetry_readings, value_text
from gridpulse.operators.threshold import threshold_classify, threshold_envelope
from gridpulse.session import use_utc
from gridpulse.sources.tables import read_table
from gridpulse.sources.topics import RECORD_ID, distinct_decoded, distinct_records

FEED = "telemetry_feed"
RULE_FIELDS = ("frequency_hz", "deviation_hz", "abs_deviation_hz")


def feed_records(spark: SparkSession, folder: str) -> DataFrame:
    """Telemetry topic records, each record once."""
    use_utc(spark)
    return distinct_records(read_table(spark, folder, FEED))


def all_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded telemetry readings with a deviation, copies of records included."""
    use_utc(spark)
    return telemetry_readings(telemetry_decode(read_table(spark, folder, FEED), (*RECORD_ID, "timestamp")))


def readings(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded telemetry readings with a deviation (the Spark detectors' view), each once.

    Copies of a record are equal, so they are dropped after decoding and filtering:
    the shuffle moves typed readings and not whole records.
    """
    return distinct_decoded(all_readings(spark, folder)).drop("topic")


def telemetry_readings_query(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded telemetry readings with a deviation, as the Spark detectors see them."""
    return readings(spark, folder).select(
        "partition", "offset", "event_ts", "event_date", "station", "grid", "source", "d",
        "frequency_hz", "deviation_hz", "dev_abs_hz", "abs_deviation_mhz", "phase_deg", "dt",
        "source_ts_raw", "ingest_ts",
    )


def threshold_alert_rows(spark: SparkSession, folder: str, cfg: ThresholdConfig = ThresholdConfig()) -> DataFrame:
    """Threshold alerts of the feed, computed as one batch."""
    return threshold_envelope(distinct_decoded(threshold_classify(all_readings(spark, folder), cfg)))


def frequency_disturbances(spark: SparkSession, folder: str) -> DataFrame:
    """Disturbances of each station: off-nominal readings less than two minutes apart."""
    found = off_nominal(all_readings(spark, folder)).select(*RECORD_ID, "station", "event_ts", "frequency_hz", "dev_abs_hz")
    return disturbances(distinct_decoded(found))


# ---------------------------------------------------------------- rule detector


def events(spark: SparkSession, folder: str) -> DataFrame:
    """Schemaless events: records whose value is one JSON object, copies of records included."""
    use_utc(spark)
    return valid_events(event_decode(read_table(spark, folder, FEED), (*RECORD_ID, "timestamp")))


def event_inputs(spark: SparkSession, folder: str, *columns: str, cfg: RuleConfig = RuleConfig()) -> DataFrame:
    """What the rules read of each event, each record once: ``columns`` of ``rule_inputs``.

    Copies are dropped after decoding, so that no whole record is shuffled.
    """
    return distinct_decoded(rule_inputs(events(spark, folder), cfg).select(*RECORD_ID, *columns)).drop("topic")


def telemetry_event_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Per record and key: whether the value is one JSON object, the key's JSON kind and text."""
    names = ["frequency_hz", "deviation_hz", "n", "station", "grid", "source", "@timestamp", "ts"]
    decoded = J.with_members(event_decode(feed_records(spark, folder)), "ev", names, "ev_texts")
    valid = F.col("ev").isNotNull()
    per_field = F.array(
        *[
            F.struct(
                F.lit(name).alias("field"),
                F.when(valid, F.col(J.kind_column(name))).alias("kind"),
                F.when(valid, F.col(J.text_column(name))).alias("text"),
            )
            for name in names
        ]
    )
    return decoded.select("partition", "offset", valid.alias("valid"), F.inline(per_field)).select(
        "partition", "offset", "field", "valid", "kind", "text"
    )


def station_identity(spark: SparkSession, folder: str) -> DataFrame:
    """Grid, station and cooldown key the rule detector reports per record."""
    return event_inputs(spark, folder, "grid", "station", "station_key")


def effective_deviation(spark: SparkSession, folder: str, cfg: RuleConfig = RuleConfig()) -> DataFrame:
    """The deviation the rule detector trusts and its severity level."""
    inputs = event_inputs(spark, folder, "f", "dev", "abs_dev", "level", cfg=cfg)
    return inputs.filter(F.col("f").isNotNull()).select(
        "partition", "offset",
        F.col("f").alias("frequency_hz"),
        F.col("dev").alias("deviation_hz"),
        F.col("abs_dev").alias("abs_deviation_hz"),
        "level",
    )


def event_age(spark: SparkSession, folder: str) -> DataFrame:
    """Event time text and age in seconds at the record's broker time."""
    return event_inputs(spark, folder, "event_timestamp", "age_sec")


CANDIDATE_COLUMNS = (
    "clock", "grid", "station", "station_key", "alert_type", "severity", "reason",
    "f", "dev", "abs_dev", "event_timestamp", "age_sec",
)


def candidates(
    spark: SparkSession, folder: str, columns: tuple[str, ...] = CANDIDATE_COLUMNS, cfg: RuleConfig = RuleConfig()
) -> DataFrame:
    """Rule alert candidates before cooldown: ``partition, offset, seq`` and ``columns``."""
    found = rule_detect(events(spark, folder), cfg).select(*RECORD_ID, "seq", *columns)
    return distinct_decoded(found, "seq").drop("topic")


def _typed(spark: SparkSession, folder: str, types: tuple[str, ...], extra: tuple[str, ...]) -> DataFrame:
    c = candidates(spark, folder).filter(F.col("alert_type").isin(*types))
    named = {
        "frequency_hz": F.col("f"),
        "deviation_hz": F.col("dev"),
        "abs_deviation_hz": F.col("abs_dev"),
        "event_timestamp": F.col("event_timestamp"),
        "age_sec": F.col("age_sec"),
    }
    return c.select("partition", "offset", "alert_type", "reason", "severity", *[named[e].alias(e) for e in extra])


def data_quality_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts for a missing or non-numeric frequency."""
    return _typed(spark, folder, (DATA_MISSING_FIELD, DATA_BAD_TYPE), ())


def hard_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts for frequencies below 45 Hz or above 55 Hz."""
    return _typed(spark, folder, (FREQ_OUTLIER_HARD,), RULE_FIELDS)


def out_of_band(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts for frequencies outside the 49.9-50.1 Hz band."""
    return _typed(spark, folder, (FREQ_OUT_OF_BAND,), RULE_FIELDS)


def deviation_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Warning and critical deviation alerts of the rule detector."""
    return _typed(spark, folder, (FREQ_DEVIATION_CRIT, FREQ_DEVIATION_WARN), RULE_FIELDS)


def stale_events(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts for records older than 60 s when processed."""
    return _typed(spark, folder, (STALE_EVENT,), ("event_timestamp", "age_sec"))


def rule_detect_query(spark: SparkSession, folder: str) -> DataFrame:
    """All rule alert candidates per record, before cooldown, in rule order."""
    return candidates(spark, folder).select(
        "partition", "offset", "seq", "clock", "grid", "station", "alert_type", "severity", "reason"
    )


def cooled(spark: SparkSession, folder: str, seconds: int) -> DataFrame:
    """Rule alerts that survive the cooldown of ``seconds``, all candidate columns kept."""
    return cooldown_batch(candidates(spark, folder), seconds)


COOLDOWN_COLUMNS = ("partition", "offset", "seq", "clock", "station_key", "alert_type")
COOLDOWN_KEYS = COOLDOWN_COLUMNS[3:]


def alert_cooldown(spark: SparkSession, folder: str) -> DataFrame:
    """Rule alerts emitted by the 120 s cooldown: their ids, key and clock."""
    emitted = cooldown_batch(candidates(spark, folder, COOLDOWN_KEYS), RuleConfig().cooldown_sec)
    return emitted.select(*COOLDOWN_COLUMNS)


def alert_cooldown_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """The same with a 3,600 s cooldown."""
    return cooldown_batch(candidates(spark, folder, COOLDOWN_KEYS), 3600).select(*COOLDOWN_COLUMNS)


# ---------------------------------------------------------------- cross checks


def detector_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Rule vs threshold deviation verdicts on the same readings, counted per pair.

    One scan of the records feeds both decoders: the typed one selects the
    readings and gives the threshold verdict, the schemaless one the rule
    verdict.
    """
    cfg, tcfg = RuleConfig(), ThresholdConfig()
    text = value_text(F.col("value"))
    both = feed_records(spark, folder).select(
        "partition", "offset", "timestamp",
        F.from_json(text, TELEMETRY_SCHEMA).alias("j"),
        parse_json_object(text).alias("ev"),
        J.member_texts(text, EVENT_MEMBERS).alias("ev_texts"),
    )
    typed = telemetry_readings(both.select("partition", "offset", "timestamp", "ev", "ev_texts", "j.*"))
    threshold_type = (
        F.when(F.col("dev_abs_hz") >= tcfg.crit_hz, F.lit(FREQ_DEVIATION_CRIT))
        .when(F.col("dev_abs_hz") >= tcfg.warn_hz, F.lit(FREQ_DEVIATION_WARN))
        .otherwise(F.lit("NONE"))
    )
    return (
        with_conditions(rule_inputs(typed.select("partition", "offset", "timestamp", "ev", "ev_texts", "dev_abs_hz"), cfg), cfg)
        .select(
            F.coalesce(deviation_verdict_column(), F.lit("NONE")).alias("rule_type"),
            threshold_type.alias("threshold_type"),
        )
        .groupBy("rule_type", "threshold_type")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def event_age_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Lateness per station at broker receipt: exact count and max, approximate quantiles.

    ``percentile_approx`` keeps a bounded sketch per group and merges partial
    sketches, so a hot station is aggregated map-side like any other.
    """
    age = seconds_between(F.col("timestamp"), F.col("event_ts"))
    return (
        readings(spark, folder)
        .filter(F.col("event_ts").isNotNull())
        .select("station", age.alias("age"))
        .groupBy("station")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.max("age").alias("max_age"),
            F.percentile_approx("age", [0.5, 0.95, 0.99], 10000).alias("q"),
        )
        .select(
            "station", "n", "max_age",
            F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"), F.col("q")[2].alias("p99"),
        )
    )
