"""Session settings every job relies on, and the shared work folder.

All times are UTC: the source clock, the archive dates and the hour feature.
Jobs that write intermediate state (stream checkpoints, landed outputs, saved
models) put it under the cluster's shared checkpoint folder, read from the
session (``spark.checkpoint.dir`` or the context's checkpoint directory).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


JOB_SETTINGS = {
    # Every time in the pipeline is UTC.
    "spark.sql.session.timeZone": "UTC",
    # A JSON object with a repeated key keeps the last value, as Python's json
    # module reads it, instead of being rejected.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Settings for sessions the jobs create themselves (static: fixed at session start).
# The rule and formatting expressions are built from thousands of column calls;
# capturing each call site for error messages costs a driver round trip per call.
SESSION_SETTINGS = {"spark.python.sql.dataFrameDebugging.enabled": "false"}


# Settings of stateful streaming jobs, applied before a query first starts (the
# state store provider is then recorded in the checkpoint). De-duplication keeps
# one entry per record id for the redelivery window and the cooldown one per
# station and alert type; RocksDB keeps that state off the JVM heap, and
# changelog checkpointing uploads only what changed in each micro-batch.
STREAM_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


# A persisted row takes about 500 bytes in forest training, mostly for how often each tree draws it.
ROWS_PER_TASK = 100_000


def use_stream_state(spark: SparkSession) -> SparkSession:
    """Apply ``STREAM_SETTINGS`` (and the job settings); returns the session."""
    use_utc(spark)
    for key, value in STREAM_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def use_utc(spark: SparkSession) -> SparkSession:
    """Apply the settings every job relies on (see ``JOB_SETTINGS``); returns the session."""
    for key, value in JOB_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured on the session."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "no shared checkpoint folder: set spark.checkpoint.dir (or "
            "SparkContext.setCheckpointDir) to a folder every executor can reach"
        )
    return folder.rstrip("/")


def new_work_folder(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the shared folder for one run."""
    return f"{shared_folder(spark)}/gridpulse/{name}-{uuid.uuid4().hex[:12]}"


def partitions_for(rows: DataFrame, rows_per_task: int) -> int:
    """As many partitions as ``rows`` fill with ``rows_per_task`` each, and at least one per core."""
    return max(rows.sparkSession.sparkContext.defaultParallelism, -(-rows.count() // rows_per_task))


def ensure_parallelism(df: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Spread ``df`` over the cluster's cores, with about ``rows_per_task`` rows in a partition at most.

    Small inputs (one landed file, one micro-batch) arrive as one or two
    partitions; CPU-heavy steps after them (XML parsing, forest training) would
    otherwise run on one or two cores. Large ones arrive in partitions that grow
    with the input, and so would what a task holds of them once they are persisted.
    Inputs that already have enough partitions are left as they are, without a shuffle.
    """
    wanted = partitions_for(df, rows_per_task)
    if df.rdd.getNumPartitions() < wanted:
        return df.repartition(wanted)
    return df
