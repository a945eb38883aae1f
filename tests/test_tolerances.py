"""Approximate views and model alerts against exact counts and the weak label."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from gridpulse.functions.times import seconds_between
from gridpulse.operators import model as M
from gridpulse.plans import alerts, archive, feed, jobs


def test_alerting_stations_within_five_percent(spark, data_dir):
    folder = str(data_dir / "sf0.1")
    docs = alerts.alert_documents(spark, folder).filter(
        F.col("alert_ts").isNotNull() & F.col("detector").isNotNull() & F.col("station").isNotNull()
    )
    exact = docs.groupBy(F.to_date("alert_ts").alias("day"), "detector").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("station").alias("stations")
    )
    approx = alerts.alerting_stations_approx(spark, folder)
    joined = approx.join(exact, ["day", "detector"], "full_outer").collect()
    assert joined
    for r in joined:
        assert r.n_alerts == r.n
        assert abs(r.approx_stations - r.stations) <= 0.05 * r.stations


def test_age_quantiles_within_rank_error(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    ages = (
        feed.readings(spark, folder)
        .filter(F.col("event_ts").isNotNull())
        .select("station", seconds_between(F.col("timestamp"), F.col("event_ts")).alias("age"))
        .collect()
    )
    by_station: dict = {}
    for r in ages:
        by_station.setdefault(r.station, []).append(r.age)
    for r in feed.event_age_quantiles(spark, folder).collect():
        values = sorted(by_station[r.station])
        n = len(values)
        assert r.n == n and r.max_age == values[-1]
        for q, got in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_split_share_per_label(spark, data_dir):
    rows = M.split_column(archive.training(spark, str(data_dir / "sf0.01")))
    for r in rows.groupBy("label").agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("split") == "test", F.lit(1))).alias("t")
    ).collect():
        assert abs(r.t / r.n - 0.2) <= 3 * math.sqrt(0.16 / r.n)


def test_model_alerts_cover_the_weak_label(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    scored = M.scorable(M.with_features(feed.readings(spark, folder))).withColumn("label", M.weak_label())
    alerted = jobs.ml_alerts(spark, folder).select("partition", "offset", F.lit(True).alias("alerted"))
    joined = scored.join(alerted, ["partition", "offset"], "left").fillna(False, ["alerted"])
    stats = {
        r.label: (r.n, r.hit)
        for r in joined.groupBy("label").agg(
            F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("alerted"), F.lit(1))).alias("hit")
        ).collect()
    }
    n1, hit1 = stats[1.0]
    n0, hit0 = stats[0.0]
    assert hit1 >= 0.98 * n1
    assert hit0 <= 0.02 * n0
