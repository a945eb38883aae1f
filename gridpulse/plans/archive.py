"""Queries over the telemetry archive: scans, encodings, profiles and the anomaly model."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpulse.config import ARCHIVE_COLUMNS, RuleConfig, ScoreConfig, ThresholdConfig, TrainConfig
from gridpulse.operators import grid
from gridpulse.operators import model as M
from gridpulse.operators.disturbances import witnesses
from gridpulse.operators.telemetry import json_value
from gridpulse.plans.feed import frequency_disturbances, readings
from gridpulse.session import ensure_parallelism, new_work_folder, use_utc
from gridpulse.sinks.archive import compact_archive, distinct_rows, write_archive_batch
from gridpulse.sources.archive import archive_scan
from gridpulse.sources.tables import read_table

ARCHIVE = "telemetry_archive"


def archive(spark: SparkSession, folder: str) -> DataFrame:
    """The telemetry archive table."""
    use_utc(spark)
    return read_table(spark, folder, ARCHIVE)


def distinct_archive(spark: SparkSession, folder: str) -> DataFrame:
    """The archive without the copies that replays left: rows equal in all columns count once."""
    return distinct_rows(archive(spark, folder))


def archive_scan_query(spark: SparkSession, folder: str) -> DataFrame:
    """Write the archive table as date-partitioned folders, then read the folders back."""
    target = new_work_folder(spark, "archive")
    write_archive_batch(archive(spark, folder), target)
    return archive_scan(spark, target).select(*ARCHIVE_COLUMNS)


def archive_compact(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite the archive without the copies that replays left; each row with its number of copies."""
    target = new_work_folder(spark, "compact-archive")
    compact_archive(archive(spark, folder), target)
    return archive_scan(spark, target, extra_schema="copies bigint").select(*ARCHIVE_COLUMNS, "copies")


def row_json_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Archive rows as topic-ready JSON values, null fields left out."""
    return json_value(archive(spark, folder).select(*ARCHIVE_COLUMNS), keep_nulls=False)


def telemetry_hourly_profile(spark: SparkSession, folder: str, cfg: ThresholdConfig = ThresholdConfig()) -> DataFrame:
    """Per station and UTC hour: counts, frequency range and mean, warning count."""
    f = F.col("frequency_hz")
    valid = f.isNotNull() & ~F.isnan(f)
    return (
        archive(spark, folder)
        .filter(F.col("event_ts").isNotNull())
        .groupBy("station", F.date_trunc("hour", "event_ts").alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count(F.when(~valid, F.lit(1))).alias("n_nan"),
            F.min(F.when(valid, f)).alias("min_hz"),
            F.max(F.when(valid, f)).alias("max_hz"),
            F.avg(F.when(valid, f)).alias("mean_hz"),
            F.count(
                F.when(~F.isnan("dev_abs_hz") & (F.col("dev_abs_hz") >= F.lit(cfg.warn_hz)), F.lit(1))
            ).alias("n_warn"),
        )
    )


# ------------------------------------------------------------------ model


def training(spark: SparkSession, folder: str, cfg: TrainConfig = TrainConfig()) -> DataFrame:
    """Complete archived readings with features and the weak label."""
    return M.training_rows(archive(spark, folder), cfg)


def ml_training_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Training rows: complete readings, features and weak label."""
    return training(spark, folder)


def ml_label_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Training rows per weak label, in label order."""
    return M.label_counts(training(spark, folder))


def ml_class_guard(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct weak labels and whether training is refused."""
    return M.class_guard(training(spark, folder))


def ml_split(spark: SparkSession, folder: str) -> DataFrame:
    """Each training row with its seeded train or test draw."""
    return M.split_column(training(spark, folder)).select("event_ts", "station", "frequency_hz", "label", "split")


def ml_station_index(spark: SparkSession, folder: str) -> DataFrame:
    """Station codes and their model index, by falling row count."""
    return M.station_index(training(spark, folder))


def ml_feature_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Each training row's eight features in model order, with its label."""
    rows = training(spark, folder)
    return M.feature_vectors(rows, M.station_index(rows))


def score_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Exact AUC of ``dt_abs`` as a score against the weak label."""
    rows = training(spark, folder).select(F.col("dt_abs").alias("score"), "label").persist()
    counts = rows.agg(
        F.count(F.when(F.col("label") == 1.0, F.lit(1))).alias("n_pos"),
        F.count(F.when(F.col("label") == 0.0, F.lit(1))).alias("n_neg"),
    ).first()
    if counts["n_pos"] == 0 or counts["n_neg"] == 0:
        rows.unpersist()
        raise M.TrainingRefused("the AUC needs both labels")
    auc = M.area_under_roc(rows, score_col="score", exact=True)
    rows.unpersist()
    return spark.createDataFrame(
        [(auc, counts["n_pos"], counts["n_neg"])], "auc double, n_pos bigint, n_neg bigint"
    )


class TrainedModel:
    """A model fitted on an archive, with its split rows and held-out measures."""

    def __init__(self, model: PipelineModel, path: str, split: DataFrame, summary: dict):
        self.model = model
        self.path = path
        self.split = split
        self.summary = summary


_trained: dict[tuple, TrainedModel] = {}


def fit_archive(rows: DataFrame, path: str, cfg: TrainConfig = TrainConfig()) -> TrainedModel:
    """Label, check, split, fit and evaluate the archive ``rows``, and save the model to ``path``.

    The labelled, split rows are persisted, since they feed the counts, the fit and the
    evaluation. Raises ``TrainingRefused`` if only one label occurs.
    """
    split = ensure_parallelism(M.split_column(M.training_rows(rows, cfg), cfg)).persist()
    M.check_classes(split)
    counts = {r["label"]: r["n"] for r in M.label_counts(split).collect()}
    fitted = M.fit_model(split.filter(F.col("split") == "train"), cfg)
    held_out = split.filter(F.col("split") == "test")
    summary = {
        "n_rows": int(sum(counts.values())),
        "n_label0": int(counts.get(0.0, 0)),
        "n_label1": int(counts.get(1.0, 0)),
        "n_test": int(held_out.count()),
        "auc": M.area_under_roc(fitted.transform(held_out)),
    }
    fitted.write().overwrite().save(path)
    return TrainedModel(fitted, path, split, summary)


def train(spark: SparkSession, folder: str, cfg: TrainConfig = TrainConfig()) -> TrainedModel:
    """The model of the archive in ``folder``, fitted once per session and configuration."""
    key = (spark.sparkContext.applicationId, folder, cfg)
    if key not in _trained:
        _trained[key] = fit_archive(archive(spark, folder), new_work_folder(spark, "model"), cfg)
    return _trained[key]


def train_anomaly_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the model on the archive; row counts and held-out AUC."""
    s = train(spark, folder).summary
    return spark.createDataFrame(
        [(s["n_rows"], s["n_label0"], s["n_label1"], s["n_test"], s["auc"])],
        "n_rows bigint, n_label0 bigint, n_label1 bigint, n_test bigint, auc double",
    )


def ml_prediction_preview(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """Twenty held-out predictions with label and class probabilities."""
    t = train(spark, folder)
    test_rows = t.split.filter(F.col("split") == "test")
    return (
        t.model.transform(test_rows)
        .select("label", "prediction", vector_to_array("probability").alias("probability"))
        .limit(n)
    )


def model_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Score every training row with the fitted model and with a reloaded copy."""
    t = train(spark, folder)
    loaded = PipelineModel.load(t.path)
    rows = training(spark, folder)
    first = M.score(t.model, rows).select(
        *rows.columns, F.col("p_anom").alias("p_saved"), F.col("prediction").alias("prediction_saved")
    )
    second = M.score(loaded, first)
    return second.select("p_saved", F.col("p_anom").alias("p_loaded"), "prediction_saved", F.col("prediction").alias("prediction_loaded"))


def scoring_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Feed readings with the model's derived features."""
    return M.with_features(readings(spark, folder))


def ml_score(spark: SparkSession, folder: str) -> DataFrame:
    """Class-1 probability and prediction for each complete feed reading."""
    t = train(spark, folder)
    return M.score(t.model, M.scorable(scoring_readings(spark, folder))).select("partition", "offset", "p_anom", "prediction")


def ml_unscorable_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Feed readings missing a model input, with the names of the missing inputs."""
    return M.unscorable(readings(spark, folder)).select("partition", "offset", "missing")


def ml_alerts_fixed_score(spark: SparkSession, folder: str, cfg: ScoreConfig = ScoreConfig()) -> DataFrame:
    """Model alert rules on a stand-in score derived from the record offset."""
    p = ((F.col("offset") * 31) % 101) / F.lit(100.0)
    stand_in = M.scorable(scoring_readings(spark, folder)).withColumns(
        {"p_anom": p, "prediction": F.when(p > 0.5, F.lit(1.0)).otherwise(F.lit(0.0))}
    )
    return M.model_envelope(M.model_alerts(stand_in, cfg)).drop("alert_generated_at", "p_anom")


# ------------------------------------------------------------------ monitoring views


def _plausible(f, cfg: RuleConfig = RuleConfig()):
    """A frequency that is a number within the physically possible range."""
    return f.isNotNull() & ~F.isnan(f) & (f >= F.lit(cfg.hard_min)) & (f <= F.lit(cfg.hard_max))


def station_daily_health(spark: SparkSession, folder: str, cfg: RuleConfig = RuleConfig()) -> DataFrame:
    """Per station and UTC day: readings, implausible values, band and deviation counts.

    A partial aggregation per (station, day) runs before the shuffle, so a
    station holding a large share of the readings is reduced map-side.
    """
    f, dev = F.col("frequency_hz"), F.col("dev_abs_hz")
    ok = _plausible(f, cfg)
    dev_ok = ~F.isnan(dev)
    return (
        archive(spark, folder)
        .filter(F.col("event_ts").isNotNull())
        .groupBy("station", F.to_date("event_ts").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count(F.when(~ok, F.lit(1))).alias("n_implausible"),
            F.count(F.when(ok & ((f < F.lit(cfg.freq_low)) | (f > F.lit(cfg.freq_high))), F.lit(1))).alias("n_out_of_band"),
            F.count(F.when(dev_ok & (dev >= F.lit(cfg.dev_warn)) & (dev < F.lit(cfg.dev_crit)), F.lit(1))).alias("n_warn"),
            F.count(F.when(dev_ok & (dev >= F.lit(cfg.dev_crit)), F.lit(1))).alias("n_crit"),
            F.count(F.when(F.abs("dt") >= F.lit(TrainConfig().dt_abs_stale), F.lit(1))).alias("n_stale_offset"),
            F.max(F.when(ok, F.abs(f - F.lit(cfg.nominal_hz)) * F.lit(1000.0))).alias("max_abs_deviation_mhz"),
        )
    )


def grid_frequency_minutes(spark: SparkSession, folder: str, cfg: RuleConfig = RuleConfig()) -> DataFrame:
    """Grid-wide frequency per UTC minute from plausible readings of all stations."""
    f = F.col("frequency_hz")
    return (
        archive(spark, folder)
        .filter(F.col("event_ts").isNotNull() & _plausible(f, cfg))
        .groupBy(F.date_trunc("minute", "event_ts").alias("minute"))
        .agg(
            F.count(F.lit(1)).alias("n_readings"),
            F.count_distinct("station").alias("n_stations"),
            F.avg(f).alias("mean_hz"),
            F.min(f).alias("min_hz"),
            F.max(f).alias("max_hz"),
        )
    )


def station_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Which meters measure too high or too low: each station beside the median of all in the same minutes."""
    return grid.station_calibration(distinct_archive(spark, folder))


def grid_time_error(spark: SparkSession, folder: str) -> DataFrame:
    """How far clocks driven by the mains run fast or slow, per UTC day and in total."""
    return grid.grid_time_error(distinct_archive(spark, folder))


def disturbance_witnesses(spark: SparkSession, folder: str) -> DataFrame:
    """What all other stations measured during each disturbance: a grid event, or one faulty meter."""
    found = frequency_disturbances(spark, folder).select("station", "start_ts", "end_ts")
    return witnesses(found, distinct_archive(spark, folder))
