"""Weak labels, class guard, split, AUC and model quality."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from gridpulse.config import TrainConfig
from gridpulse.operators import model as M
from gridpulse.plans import archive, feed

T = dt.datetime(2026, 3, 3, 13, 30, tzinfo=dt.timezone.utc)
ARCHIVE_SCHEMA = (
    "event_ts timestamp, station string, frequency_hz double, deviation_hz double, phase_deg double, dt double"
)


def test_labels_and_completeness(spark):
    # made-up archive rows: a clean one, a stale one, a NaN one and an incomplete one
    rows = [
        (T, "S1", 50.0, 0.0, 1.0, -120.0),
        (T, "S1", 50.0, 0.0, 1.0, 3.0),
        (T, "S2", 50.03, 50.03 - 50.0, 1.0, 0.0),
        (T, "S2", float("nan"), 0.0, 1.0, 0.0),
        (T, None, 50.0, 0.0, 1.0, 0.0),
        (T, "S3", 50.0, 0.0, None, 0.0),
    ]
    out = M.training_rows(spark.createDataFrame(rows, ARCHIVE_SCHEMA)).collect()
    assert all(r.hour == 13 for r in out)
    labels = sorted((r.station, r.dt, r.label) for r in out)
    assert labels == [("S1", -120.0, 1.0), ("S1", 3.0, 0.0), ("S2", 0.0, 1.0)]


def test_single_class_is_refused(spark):
    rows = [(T, "S1", 50.0, 0.0, 1.0, 0.0)] * 3
    training = M.training_rows(spark.createDataFrame(rows, ARCHIVE_SCHEMA))
    assert M.class_guard(training).first()["refused"]
    with pytest.raises(M.TrainingRefused):
        M.check_classes(training)
    empty = training.filter(F.lit(False))
    assert M.class_guard(empty).first()["n_labels"] == 0


def test_split_is_complete_and_near_80_20(spark, data_dir):
    rows = archive.training(spark, str(data_dir / "sf0.01"))
    split = M.split_column(rows).persist()
    n = split.count()
    assert n == rows.count()
    n_test = split.filter(F.col("split") == "test").count()
    assert abs(n_test / n - 0.2) <= 3 * math.sqrt(0.16 / n)
    again = M.split_column(rows).filter(F.col("split") == "test").count()
    assert again == n_test
    split.unpersist()


def test_exact_auc_matches_pairwise_count(spark):
    scores = [(0.1, 0.0), (0.4, 1.0), (0.35, 0.0), (0.8, 1.0), (0.4, 0.0), (0.4, 1.0), (0.9, 0.0)]
    df = spark.createDataFrame(scores, "score double, label double")
    pos = [s for s, y in scores if y == 1.0]
    neg = [s for s, y in scores if y == 0.0]
    pairs = sum(1.0 if p > q else 0.5 if p == q else 0.0 for p in pos for q in neg)
    assert M.area_under_roc(df, score_col="score", exact=True) == pytest.approx(pairs / (len(pos) * len(neg)))


def test_model_quality_and_roundtrip(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    summary = archive.train_anomaly_model(spark, folder).first()
    assert summary.auc >= 0.99
    assert summary.n_rows == summary.n_label0 + summary.n_label1
    preview = archive.ml_prediction_preview(spark, folder).collect()
    assert len(preview) == 20
    assert sum(r.label == r.prediction for r in preview) >= 19
    for r in preview:
        assert abs(sum(r.probability) - 1.0) < 1e-9
    rt = archive.model_roundtrip(spark, folder)
    assert rt.filter((F.col("p_saved") != F.col("p_loaded")) | (F.col("prediction_saved") != F.col("prediction_loaded"))).count() == 0


def test_scoring_covers_readings_and_learns_the_rule(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    scored = archive.ml_score(spark, folder)
    unscorable = archive.ml_unscorable_readings(spark, folder)
    readings = feed.readings(spark, folder)
    assert scored.count() + unscorable.count() == readings.count()
    assert scored.join(unscorable, ["partition", "offset"]).count() == 0
    labelled = M.with_features(readings).withColumn("label", M.weak_label()).select("partition", "offset", "label")
    joined = scored.join(labelled, ["partition", "offset"])
    agree = joined.filter(F.col("prediction") == F.col("label")).count()
    assert agree >= 0.98 * joined.count()


def test_dense_index_numbers_rows_in_order(spark):
    from gridpulse.functions.frames import dense_index

    df = spark.range(0, 5000, numPartitions=7).withColumn("k", (F.col("id") * 7919) % 5003)
    got = dense_index(df.repartition(5), [F.desc("k"), F.asc("id")], "pos").orderBy("pos").collect()
    assert [r.pos for r in got] == list(range(5000))
    keys = [(r.k, -r.id) for r in got]
    assert keys == sorted(keys, reverse=True)


def test_dense_index_counts_the_partitions_that_it_numbers(spark):
    from gridpulse.functions.frames import dense_index

    merged = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(merged)
    spark.conf.set(merged, "false")
    try:
        # Enough rows for sampled partition bounds, and a column that counting doesn't need.
        df = spark.range(0, 20_000, 1, 4).select((F.col("id") * 7919 % 20_000).alias("k"), F.hex("id").alias("text"))
        got = dense_index(df, [F.col("k")], "pos").collect()
    finally:
        spark.conf.set(merged, before)
    assert len(got) == 20_000
    assert all(r.pos == r.k for r in got)


def test_row_json_encode_round_trips(spark, data_dir):
    from gridpulse.config import ARCHIVE_COLUMNS
    from gridpulse.sources.archive import ARCHIVE_SCHEMA

    folder = str(data_dir / "odd")
    encoded = archive.row_json_encode(spark, folder)
    assert encoded.filter(F.col("key").isNotNull()).count() == 0
    decoded = encoded.select(F.from_json("value", ARCHIVE_SCHEMA).alias("r")).select(
        *[F.col(f"r.{c}").alias(c) for c in ARCHIVE_COLUMNS]
    )
    original = archive.archive(spark, folder).select(*ARCHIVE_COLUMNS)
    assert decoded.count() == original.count()
    assert decoded.exceptAll(original).count() == 0


def test_a_thousand_stations_need_no_more_bins(spark):
    rows = spark.range(4000).selectExpr(
        "concat('S', id % 1000) AS station", "50 + (id % 7) / 100D AS frequency_hz", "(id % 7) / 100D AS deviation_hz",
        "1D AS phase_deg", "0D AS dt", "(id % 7) / 100D AS dev_abs_hz", "0D AS dt_abs", "CAST(id % 24 AS int) AS hour",
        "CAST(id % 7 > 3 AS double) AS label",
    )
    model = M.fit_model(rows, TrainConfig(num_trees=5))
    assert model.stages[-1].getMaxBins() == 32
    assert M.area_under_roc(model.transform(rows)) > 0.99
