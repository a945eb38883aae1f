"""Parameters of the jobs, as frozen dataclasses with the operating defaults."""

from __future__ import annotations

from dataclasses import dataclass


# Constants stamped on every ingested event.
EVENT_TYPE_READING = "grid_frequency"
GRID_NAME = "continental_europe"
SOURCE_NAME = "netzfrequenzmessung"
STREAM_TELEMETRY = "telemetry"

# Envelope constants of alerts.
EVENT_TYPE_ALERT = "grid_alert"
DETECTOR_RULES = "python_rules"
DETECTOR_THRESHOLD = "spark_rules"
DETECTOR_MODEL = "spark_ml"

# Topic names.
TOPIC_TELEMETRY = "frequency.telemetry"
TOPIC_DLQ = "frequency.dlq"
TOPIC_RAW = "frequency.raw"
TOPIC_RULE_ALERTS = "frequency.alerts"
TOPIC_THRESHOLD_ALERTS = "frequency.spark-alerts"
TOPIC_MODEL_ALERTS = "frequency.ml-alerts"

# Index names.
INDEX_TELEMETRY = "frequency-telemetry"
INDEX_DLQ = "frequency-dlq"
INDEX_RAW = "frequency-raw"
INDEX_RULE_ALERTS = "frequency-alerts"
INDEX_MODEL_ALERTS = "frequency-ml-alerts"

# Dead-letter reasons, in the order ingest checks them.
DLQ_FETCH_FAIL = "fetch_fail"
DLQ_XML_PARSE_FAIL = "xml_parse_fail"
DLQ_MISSING_FREQUENCY = "missing_frequency"
DLQ_JSON_PARSE_FAIL = "json_parse_fail"
OUTCOME_OK = "ok"

# Alert types.
DATA_MISSING_FIELD = "DATA_MISSING_FIELD"
DATA_BAD_TYPE = "DATA_BAD_TYPE"
FREQ_OUTLIER_HARD = "FREQ_OUTLIER_HARD"
FREQ_OUT_OF_BAND = "FREQ_OUT_OF_BAND"
FREQ_DEVIATION_CRIT = "FREQ_DEVIATION_CRIT"
FREQ_DEVIATION_WARN = "FREQ_DEVIATION_WARN"
STALE_EVENT = "STALE_EVENT"
FREQ_ANOMALY_ML = "FREQ_ANOMALY_ML"

# The fourteen telemetry fields the Spark detectors and the archive decode.
TELEMETRY_FIELDS = (
    ("@timestamp", "string"),
    ("ingest_ts", "string"),
    ("source_ts_raw", "string"),
    ("stream", "string"),
    ("event_type", "string"),
    ("grid", "string"),
    ("source", "string"),
    ("n", "string"),
    ("d", "string"),
    ("phase_deg", "double"),
    ("dt", "double"),
    ("frequency_hz", "double"),
    ("deviation_hz", "double"),
    ("abs_deviation_mhz", "double"),
)

# Columns of the Parquet archive, in order.
ARCHIVE_COLUMNS = (
    "event_ts",
    "event_date",
    "grid",
    "source",
    "station",
    "d",
    "frequency_hz",
    "deviation_hz",
    "dev_abs_hz",
    "abs_deviation_mhz",
    "phase_deg",
    "dt",
    "source_ts_raw",
    "ingest_ts",
)

# Model features, in the fixed order of the feature vector.
FEATURE_COLUMNS = (
    "frequency_hz",
    "deviation_hz",
    "phase_deg",
    "dt",
    "dev_abs_hz",
    "dt_abs",
    "hour",
    "station_idx",
)


@dataclass(frozen=True)
class IngestConfig:
    """Payload ingest: nominal frequency and the source clock layout."""

    nominal_hz: float = 50.0
    source_time_format: str = "dd.MM.yyyy HH:mm:ss"


@dataclass(frozen=True)
class RuleConfig:
    """Ordered rule detector thresholds; the cooldown is in seconds."""

    nominal_hz: float = 50.0
    freq_low: float = 49.90
    freq_high: float = 50.10
    dev_warn: float = 0.02
    dev_crit: float = 0.05
    hard_min: float = 45.0
    hard_max: float = 55.0
    stale_sec: int = 60
    cooldown_sec: int = 120


@dataclass(frozen=True)
class ThresholdConfig:
    """Deviation threshold detector (no outlier rule, no cooldown)."""

    warn_hz: float = 0.02
    crit_hz: float = 0.05


@dataclass(frozen=True)
class TrainConfig:
    """Weak labels, split and forest size of the anomaly model."""

    warn_hz: float = 0.02
    dt_abs_stale: float = 120.0
    test_fraction: float = 0.2
    seed: int = 42
    num_trees: int = 100
    # Memory for node statistics per pass; more lets each pass split more nodes.
    max_memory_mb: int = 1024


@dataclass(frozen=True)
class ScoreConfig:
    """Severity cut of model alerts on the class-1 probability."""

    prob_crit: float = 0.85
