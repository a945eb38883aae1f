"""Topic records, in the columns a Kafka source returns.

Live jobs subscribe to Kafka (``kafka_stream``). Replays and backfills read
the same columns from landed Parquet files (``record_batch`` /
``record_stream``). A record is identified by ``(topic, partition, offset)``;
re-delivered copies of a record are dropped so each is processed once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

RECORD_SCHEMA = (
    "key binary, value binary, topic string, partition int, offset bigint, "
    "timestamp timestamp, timestampType int"
)
RECORD_ID = ["topic", "partition", "offset"]
OFFSET_BLOCK = 1 << 14


def record_batch(spark: SparkSession, path: str) -> DataFrame:
    """Landed topic records under ``path`` (file or folder)."""
    return spark.read.schema(RECORD_SCHEMA).parquet(path)


def record_stream(
    spark: SparkSession,
    folder: str,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Landed topic record files in ``folder`` as a stream."""
    reader = spark.readStream.schema(RECORD_SCHEMA).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def kafka_stream(
    spark: SparkSession,
    servers: str,
    topic: str,
    starting_offsets: str = "latest",
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Subscribe to one Kafka topic; lost offsets are tolerated, as in the live jobs."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("failOnDataLoss", "false")
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load()


def distinct_records(records: DataFrame) -> DataFrame:
    """Each ``(topic, partition, offset)`` once (batch form).

    Copies of a record are identical, so which copy survives does not matter.
    The shuffle is on the record id, which is unique, so it cannot skew.
    """
    return records.dropDuplicates(RECORD_ID)


def distinct_decoded(rows: DataFrame, *within: str) -> DataFrame:
    """``distinct_records`` for rows already decoded, filtered and cut to few columns.

    Columns ``within`` tell apart the rows that one record gives.

    The columns travel as one value, which gives the result attributes of its own.
    """
    ids = [*RECORD_ID, *within]
    held = [c for c in rows.columns if c not in ids]
    one = rows.groupBy(*ids).agg(F.first(F.struct(*[F.col(f"`{c}`") for c in held])).alias("held"))
    return one.select(*ids, "held.*")


def distinct_records_stream(records: DataFrame) -> DataFrame:
    """Each ``(topic, partition, offset)`` once in a stream, however late it comes.

    The state is a bitmap of the offsets seen, one for each block of a partition: a
    bit a record, kept for good, so no record is ever too late to be told from a copy.
    """
    schema = records.schema

    def unseen(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        seen = np.zeros(OFFSET_BLOCK, bool)
        if state.exists:
            seen = np.unpackbits(np.frombuffer(state.get[0], np.uint8)).astype(bool)
        for frame in frames:
            place = frame["offset"].to_numpy(np.int64) % OFFSET_BLOCK
            new = ~seen[place] & ~frame["offset"].duplicated().to_numpy()
            seen[place] = True
            yield frame.loc[new, schema.names]
        state.update((np.packbits(seen).tobytes(),))

    blocks = records.withColumn("offset_block", F.floor(F.col("offset") / OFFSET_BLOCK))
    return blocks.groupBy("topic", "partition", "offset_block").applyInPandasWithState(
        unseen, schema, "seen binary", "append", GroupStateTimeout.NoTimeout
    )
