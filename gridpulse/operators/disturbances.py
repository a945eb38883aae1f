"""Disturbances: stretches in which a station keeps measuring an off-nominal frequency.

A disturbance ends when no such reading follows within the gap. Readings are first joined
within blocks of time, so a station with most of the readings spreads over many tasks.
Only the first and the last stretch of a block can go on in another block; these few are
then joined along each station's timeline.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridpulse.config import RuleConfig, ThresholdConfig
from gridpulse.operators.grid import plausible_readings

GAP_SEC = 120
BLOCK_SEC = 3600


def off_nominal(readings: DataFrame, cfg: ThresholdConfig = ThresholdConfig(), limits: RuleConfig = RuleConfig()) -> DataFrame:
    """Readings with a time, a plausible frequency and a deviation of ``cfg.warn_hz`` or more."""
    deviates = ~F.isnan("dev_abs_hz") & (F.col("dev_abs_hz") >= cfg.warn_hz)
    plausible = F.col("frequency_hz").between(limits.hard_min, limits.hard_max)
    return readings.filter(F.col("event_ts").isNotNull() & deviates & plausible)


def _joined(rows: DataFrame, keys: list[str], gap_sec: int) -> DataFrame:
    """Stretches of ``rows`` (themselves stretches) with gaps below ``gap_sec``, within equal ``keys``."""
    timeline = Window.partitionBy(*keys).orderBy("start_ts", "end_ts")
    before = F.max("end_ts").over(timeline.rowsBetween(Window.unboundedPreceding, -1))
    apart: Column = F.unix_micros("start_ts") - F.unix_micros(before) >= gap_sec * 1_000_000
    opens = rows.withColumn("opens", F.coalesce(apart, F.lit(True)).cast("int"))
    numbered = opens.withColumn("stretch", F.sum("opens").over(timeline.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*keys, "stretch").agg(
        F.min("start_ts").alias("start_ts"),
        F.max("end_ts").alias("end_ts"),
        F.sum("n_readings").alias("n_readings"),
        F.min("min_hz").alias("min_hz"),
        F.max("max_hz").alias("max_hz"),
        F.max("max_dev_abs_hz").alias("max_dev_abs_hz"),
    )


def disturbances(readings: DataFrame, gap_sec: int = GAP_SEC, block_sec: int = BLOCK_SEC) -> DataFrame:
    """One row per disturbance of each station (null is a station of its own).

    ``readings`` have ``station, event_ts, frequency_hz, dev_abs_hz``; each row counts, and
    their order doesn't matter, so a late reading can join two disturbances.
    """
    single = readings.select(
        "station",
        F.floor(F.unix_seconds("event_ts") / block_sec).alias("block"),
        F.col("event_ts").alias("start_ts"),
        F.col("event_ts").alias("end_ts"),
        F.lit(1).cast("long").alias("n_readings"),
        F.col("frequency_hz").alias("min_hz"),
        F.col("frequency_hz").alias("max_hz"),
        F.col("dev_abs_hz").alias("max_dev_abs_hz"),
    )
    in_block = _joined(single, ["station", "block"], gap_sec)
    last = F.max("stretch").over(Window.partitionBy("station", "block"))
    marked = in_block.withColumn("at_border", (F.col("stretch") == 1) | (F.col("stretch") == last)).drop("stretch", "block")
    inner = marked.filter(~F.col("at_border")).drop("at_border")
    outer = _joined(marked.filter("at_border").drop("at_border"), ["station"], gap_sec).drop("stretch")
    return inner.unionByName(outer)


def witnesses(
    found: DataFrame, readings: DataFrame, margin_sec: int = 60, cfg: ThresholdConfig = ThresholdConfig()
) -> DataFrame:
    """What all other stations measured during each disturbance, ``margin_sec`` before and after included.

    ``found`` has ``station, start_ts, end_ts``. The others' readings are all readings less the
    station's own. Both are read off running totals within each minute, so no disturbance is
    paired with single readings, however many stations a disturbance hits at once. Frequencies
    are added as decimals, which makes the difference exact.
    """
    totals = ("n", "n_off", "hz")
    seen = plausible_readings(readings).select(
        "station", "minute",
        F.unix_micros("event_ts").alias("at"),
        F.lit(1).cast("long").alias("n"),
        (~F.isnan("dev_abs_hz") & (F.col("dev_abs_hz") >= cfg.warn_hz)).cast("long").alias("n_off"),
        F.col("frequency_hz").cast("decimal(18,15)").alias("hz"),
    )
    minute, margin = 60_000_000, margin_sec * 1_000_000
    start, end = F.unix_micros("start_ts") - margin, F.unix_micros("end_ts") + margin
    first, last = F.floor(start / minute), F.floor(end / minute)
    # All that each minute holds up to the end, less what its first minute holds before the start.
    up_to_end = F.transform(
        F.sequence(first, last),
        lambda m: F.struct(m.alias("minute"), F.least(end, (m + 1) * minute - 1).alias("at"), F.lit(1).alias("sign")),
    )
    before = F.array(F.struct(first.alias("minute"), (start - 1).alias("at"), F.lit(-1).alias("sign")))
    asked = found.select("station", "start_ts", "end_ts", F.inline(F.concat(up_to_end, before)))

    def measured(*keys: str, sign: int) -> DataFrame:
        so_far = Window.partitionBy(*keys, "minute").orderBy("at")
        rows = seen.unionByName(asked, allowMissingColumns=True)
        counted = rows.withColumns({c: F.coalesce(F.sum(c).over(so_far), F.lit(0)) for c in totals})
        signed = (F.when(F.col("sign") == sign, F.col(c)).otherwise(-F.col(c)).alias(c) for c in totals)
        return counted.filter("sign is not null").select("station", "start_ts", "end_ts", *signed)

    others = measured(sign=1).unionByName(measured("station", sign=-1))
    summed = others.groupBy("station", "start_ts", "end_ts").agg(*(F.sum(c).alias(c) for c in totals))
    return summed.select(
        "station", "start_ts", "end_ts",
        F.col("n").alias("n_others"),
        F.coalesce("n_off", F.lit(0)).alias("n_others_off"),
        F.when(F.col("n") > 0, F.col("hz").cast("double") / F.col("n")).alias("others_mean_hz"),
    )
