"""What the stations measure together: calibration of meters and the time error of mains clocks.

Readings have ``station, event_ts, frequency_hz``; each row counts, so copies are dropped before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridpulse.config import RuleConfig

MIN_STATIONS = 3
DAY_MINUTES = 1440


def plausible_readings(readings: DataFrame, limits: RuleConfig = RuleConfig()) -> DataFrame:
    """Readings with a time and a physically possible frequency, and their UTC ``minute`` (a number)."""
    possible = F.col("frequency_hz").between(limits.hard_min, limits.hard_max)
    minute = F.floor(F.unix_seconds("event_ts") / 60)
    return readings.filter(F.col("event_ts").isNotNull() & possible).withColumn("minute", minute)


def station_calibration(readings: DataFrame, min_stations: int = MIN_STATIONS) -> DataFrame:
    """Each station's mean frequency beside the grid's, over the minutes in which both are known.

    The grid's value for a minute is the median of its stations' means, so one wrong meter
    doesn't move it. Minutes with fewer than ``min_stations`` stations can't outvote a wrong
    meter and don't count. Only the means per station and minute are moved to their minute.
    """
    means = (
        plausible_readings(readings)
        .filter("station is not null")
        .groupBy("minute", "station")
        .agg(F.avg("frequency_hz").alias("hz"))
    )
    together = Window.partitionBy("minute")
    compared = means.withColumns(
        {"grid": F.median("hz").over(together), "n_stations": F.count("*").over(together)}
    ).filter(F.col("n_stations") >= min_stations)
    return compared.groupBy("station").agg(
        F.count("*").alias("n_minutes"), F.avg("hz").alias("mean_hz"), F.avg("grid").alias("grid_hz")
    )


def grid_time_error(readings: DataFrame, nominal_hz: float = 50.0) -> DataFrame:
    """Seconds that a clock driven by the mains gains, per UTC day and in total.

    A minute's frequency is the median of its readings. Minutes without readings take that
    of the last one with readings, over days if need be. Minutes are added up within their
    day; only one row per day goes through the windows over all days.
    """
    gain = 60 * (F.col("hz") - nominal_hz) / nominal_hz
    minutes = plausible_readings(readings).groupBy("minute").agg(F.median("frequency_hz").alias("hz"))
    minutes = minutes.select("minute", F.floor(F.col("minute") / DAY_MINUTES).alias("day"), gain.alias("gain"))
    following = F.lead("minute").over(Window.partitionBy("day").orderBy("minute"))
    minutes = minutes.withColumn("lasts", F.coalesce(following - F.col("minute"), F.lit(1)))
    measured = minutes.groupBy("day").agg(
        F.sum("lasts").alias("n_minutes"),
        F.sum(F.col("lasts") - 1).alias("n_filled"),
        F.sum(F.col("gain") * F.col("lasts")).alias("gained_sec"),
        F.min("minute").alias("first"),
        F.max("minute").alias("last"),
        F.max_by("gain", "minute").alias("last_gain"),
    )

    # From a day's last reading to the first one of the next day that has any.
    all_days = Window.orderBy("day")
    gaps = measured.select("last", "last_gain", F.lead("first").over(all_days).alias("until")).filter("until > last + 1")
    touched = F.sequence(F.floor((F.col("last") + 1) / DAY_MINUTES), F.floor((F.col("until") - 1) / DAY_MINUTES))
    filled = gaps.select("*", F.explode(touched).alias("day")).withColumn(
        "n_filled",
        F.least("until", (F.col("day") + 1) * DAY_MINUTES) - F.greatest(F.col("last") + 1, F.col("day") * DAY_MINUTES),
    )
    filled = filled.select(
        "day", F.col("n_filled").alias("n_minutes"), "n_filled", (F.col("last_gain") * F.col("n_filled")).alias("gained_sec")
    )
    days = (
        measured.select(filled.columns)
        .unionByName(filled)
        .groupBy("day")
        .agg(*(F.sum(c).alias(c) for c in ("n_minutes", "n_filled", "gained_sec")))
    )
    return days.select(
        F.date_from_unix_date(F.col("day").cast("int")).alias("day"),
        "n_minutes", "n_filled", "gained_sec",
        F.sum("gained_sec").over(all_days).alias("total_sec"),
    )
