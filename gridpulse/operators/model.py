"""Anomaly model: weak labels over archived readings, a random forest, scoring.

The label is a rule over two of the features (``dev_abs_hz >= warn_hz`` or
``dt_abs >= dt_abs_stale``), so a high AUC shows that the forest learned the
rule, not that it finds faults the rule misses.

The pipeline is Spark ML's: a ``StringIndexer`` for the station (by falling
frequency, unseen and null stations sharing one extra index), a
``VectorAssembler`` of eight features in a fixed order and a
``RandomForestClassifier``. The indexer marks the station as categorical, so
the forest needs at least one bin per station; ``maxBins`` is raised to fit.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridpulse.config import (
    DETECTOR_MODEL,
    EVENT_TYPE_ALERT,
    FEATURE_COLUMNS,
    FREQ_ANOMALY_ML,
    ScoreConfig,
    TrainConfig,
)
from gridpulse.functions.frames import dense_index

SCORING_INPUTS = ("event_ts", "frequency_hz", "deviation_hz", "phase_deg", "dt")
MODEL_RAW_FIELDS = (
    "frequency_hz", "deviation_hz", "dev_abs_hz", "phase_deg", "dt", "p_anom",
    "source_ts_raw", "ingest_ts", "d",
)


class TrainingRefused(RuntimeError):
    """Fewer than two weak labels occur; the model cannot be trained."""

    exit_status = 2


def _present(name: str, numeric: bool) -> Column:
    c = F.col(name)
    return c.isNotNull() & ~F.isnan(c) if numeric else c.isNotNull()


def complete(df: DataFrame) -> DataFrame:
    """Rows with every training input present and no NaN among the doubles."""
    cond = _present("event_ts", False) & _present("station", False)
    for name in ("frequency_hz", "deviation_hz", "phase_deg", "dt"):
        cond = cond & _present(name, True)
    return df.filter(cond)


def with_features(df: DataFrame) -> DataFrame:
    """Adds ``hour`` (UTC), ``dev_abs_hz`` and ``dt_abs``."""
    return df.withColumns(
        {
            "hour": F.hour("event_ts"),
            "dev_abs_hz": F.abs("deviation_hz"),
            "dt_abs": F.abs("dt"),
        }
    )


def weak_label(cfg: TrainConfig = TrainConfig()) -> Column:
    """1.0 when the deviation or the time offset marks the reading anomalous, else 0.0."""
    anomalous = (F.col("dev_abs_hz") >= F.lit(cfg.warn_hz)) | (F.col("dt_abs") >= F.lit(cfg.dt_abs_stale))
    return F.when(anomalous, F.lit(1.0)).otherwise(F.lit(0.0))


def training_rows(archive: DataFrame, cfg: TrainConfig = TrainConfig()) -> DataFrame:
    """Complete archived readings with features and the weak label, copies included."""
    return (
        with_features(complete(archive))
        .withColumn("label", weak_label(cfg))
        .select(
            "event_ts", "station", "frequency_hz", "deviation_hz", "phase_deg", "dt",
            "hour", "dev_abs_hz", "dt_abs", "label",
        )
    )


def label_counts(rows: DataFrame) -> DataFrame:
    """Rows per weak label, in label order."""
    return rows.groupBy("label").agg(F.count(F.lit(1)).alias("n")).orderBy("label")


def class_guard(rows: DataFrame) -> DataFrame:
    """One row: the number of distinct labels and whether training is refused."""
    n = F.count_distinct("label").cast("int")
    return rows.agg(n.alias("n_labels")).withColumn("refused", F.col("n_labels") < 2)


def check_classes(rows: DataFrame) -> None:
    """Raise ``TrainingRefused`` when fewer than two labels occur."""
    if class_guard(rows).first()["refused"]:
        raise TrainingRefused("fewer than two weak labels in the history: training refused")


def split_column(rows: DataFrame, cfg: TrainConfig = TrainConfig()) -> DataFrame:
    """Adds ``split``: ``train`` or ``test`` by a seeded uniform draw per row.

    One pass over the rows: the draw depends only on the seed and the input
    layout, not on label or time.
    """
    draw = F.rand(cfg.seed)
    return rows.withColumn(
        "split", F.when(draw < F.lit(1.0 - cfg.test_fraction), F.lit("train")).otherwise(F.lit("test"))
    )


def station_index(rows: DataFrame) -> DataFrame:
    """Station -> index by falling row count, ties by code point order of the text.

    The ranking is a distributed sort and dense numbering (``dense_index``);
    one more row with a null station and the next index stands for null and
    unseen stations.
    """
    counts = rows.groupBy("station").agg(F.count(F.lit(1)).alias("n"))
    table = dense_index(counts, [F.desc("n"), F.asc("station")], "position").select(
        "station", "n", F.col("position").cast("double").alias("station_idx")
    )
    extra = counts.agg(
        F.lit(None).cast("string").alias("station"),
        F.lit(0).cast("long").alias("n"),
        F.count(F.lit(1)).cast("double").alias("station_idx"),
    )
    return table.unionByName(extra)


def feature_vectors(rows: DataFrame, index: DataFrame) -> DataFrame:
    """The eight features in their fixed order, as an array of doubles, with the label."""
    joined = rows.join(index.filter(F.col("station").isNotNull()).select("station", "station_idx"), "station", "left")
    return joined.select(
        F.array(*[F.col(c).cast("double") for c in FEATURE_COLUMNS]).alias("features"),
        "label",
    )


def fit_model(train: DataFrame, cfg: TrainConfig = TrainConfig()) -> PipelineModel:
    """Station indexer, feature assembler and random forest, fitted on training rows as one pipeline.

    The forest reads the station's index as a plain number. As a category it would need a
    bin for every station, in the statistics of every node.
    """
    indexer = StringIndexer(inputCol="station", outputCol="station_idx", handleInvalid="keep").fit(train)
    assembler = VectorAssembler(inputCols=list(FEATURE_COLUMNS), outputCol="features")
    forest = RandomForestClassifier(
        labelCol="label", featuresCol="features", numTrees=cfg.num_trees, seed=cfg.seed, maxMemoryInMB=cfg.max_memory_mb
    )
    plain = indexer.transform(train).withMetadata("station_idx", {})
    return PipelineModel([indexer, assembler, forest.fit(assembler.transform(plain))])


def area_under_roc(scored: DataFrame, score_col: str = "rawPrediction", label_col: str = "label", exact: bool = False) -> float:
    """Area under the ROC curve; ``exact`` uses every distinct score as a threshold."""
    evaluator = BinaryClassificationEvaluator(
        labelCol=label_col, rawPredictionCol=score_col, metricName="areaUnderROC", numBins=0 if exact else 1000
    )
    return float(evaluator.evaluate(scored))


def score(model: PipelineModel, readings: DataFrame) -> DataFrame:
    """Apply the model; adds ``p_anom`` (class-1 probability) and ``prediction``."""
    return model.transform(readings).withColumn("p_anom", vector_to_array(F.col("probability"))[1])


def scorable(readings: DataFrame) -> DataFrame:
    """Readings with every scoring input present (a null station is still scored)."""
    cond = F.lit(True)
    for name in SCORING_INPUTS:
        cond = cond & _present(name, name != "event_ts")
    return readings.filter(cond)


def unscorable(readings: DataFrame) -> DataFrame:
    """Readings the model cannot score, with the names of the missing inputs in order."""
    flags = [F.when(~_present(name, name != "event_ts"), F.lit(name)) for name in SCORING_INPUTS]
    missing = F.array_compact(F.array(*flags))
    return readings.withColumn("missing", missing).filter(F.size("missing") > 0)


def model_alerts(scored: DataFrame, cfg: ScoreConfig = ScoreConfig()) -> DataFrame:
    """Predicted-anomalous readings as alerts; severity 3 at or above ``prob_crit``."""
    return (
        scored.filter(F.col("prediction") == 1.0)
        .withColumn("alert_type", F.lit(FREQ_ANOMALY_ML))
        .withColumn("severity", F.when(F.col("p_anom") >= F.lit(cfg.prob_crit), F.lit(3)).otherwise(F.lit(2)))
        .withColumn("reason", F.concat(F.lit("ML anomaly p="), F.format_number("p_anom", 3)))
    )


def model_envelope(alerts: DataFrame, clock: Column | None = None, carry: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """The alert envelope with the nine-field ``raw`` struct."""
    clock = clock if clock is not None else F.current_timestamp()
    return alerts.select(
        *carry,
        "event_ts",
        clock.alias("alert_generated_at"),
        F.lit(EVENT_TYPE_ALERT).alias("event_type"),
        F.lit(DETECTOR_MODEL).alias("detector"),
        "alert_type",
        "reason",
        "severity",
        "grid",
        "station",
        "source",
        "p_anom",
        F.struct(*[F.col(c) for c in MODEL_RAW_FIELDS]).alias("raw"),
    )
