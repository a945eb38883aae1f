"""Deviation threshold detector: warning and critical alerts, no cooldown.

Unlike the rule detector it has no outlier rule, its critical severity is 3
and both tiers share one reason text with the signed deviation rounded
half-even to six decimals (with thousands separators).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridpulse.config import (
    DETECTOR_THRESHOLD,
    EVENT_TYPE_ALERT,
    FREQ_DEVIATION_CRIT,
    FREQ_DEVIATION_WARN,
    ThresholdConfig,
)

THRESHOLD_RAW_FIELDS = (
    "frequency_hz", "deviation_hz", "abs_deviation_mhz", "phase_deg", "dt",
    "source_ts_raw", "ingest_ts", "d",
)


def threshold_classify(readings: DataFrame, cfg: ThresholdConfig = ThresholdConfig()) -> DataFrame:
    """Keep ``dev_abs_hz >= warn`` (NaN counts as above) and add type and severity."""
    crit = F.col("dev_abs_hz") >= F.lit(cfg.crit_hz)
    return (
        readings.filter(F.col("dev_abs_hz") >= F.lit(cfg.warn_hz))
        .withColumn("alert_type", F.when(crit, F.lit(FREQ_DEVIATION_CRIT)).otherwise(F.lit(FREQ_DEVIATION_WARN)))
        .withColumn("severity", F.when(crit, F.lit(3)).otherwise(F.lit(2)))
    )


def threshold_reason(deviation: Column) -> Column:
    """``Deviazione alta: {deviation, 6 decimals with separators} Hz``."""
    return F.concat(F.lit("Deviazione alta: "), F.format_number(deviation, 6), F.lit(" Hz"))


def threshold_envelope(
    classified: DataFrame, clock: Column | None = None, carry: tuple[str, ...] = ("partition", "offset")
) -> DataFrame:
    """The alert envelope with the eight-field ``raw`` struct."""
    clock = clock if clock is not None else F.current_timestamp()
    return classified.select(
        *carry,
        F.col("event_ts"),
        clock.alias("alert_generated_at"),
        F.lit(EVENT_TYPE_ALERT).alias("event_type"),
        F.lit(DETECTOR_THRESHOLD).alias("detector"),
        "alert_type",
        threshold_reason(F.col("deviation_hz")).alias("reason"),
        "severity",
        "grid",
        F.col("n").alias("station") if "n" in classified.columns else F.col("station"),
        "source",
        F.struct(*[F.col(c) for c in THRESHOLD_RAW_FIELDS]).alias("raw"),
    )
