"""Archive writers: Parquet folders partitioned by ``event_date``.

Rows whose time could not be read have a null date and land in the default
partition folder; readers get a null ``event_date`` back for them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from gridpulse.config import ARCHIVE_COLUMNS
from gridpulse.session import ROWS_PER_TASK, partitions_for
from gridpulse.sources.archive import archive_scan

ROWS_PER_FILE = 250_000
COPY_COLUMNS = ["station", "event_ts", "ingest_ts", "source_ts_raw"]


def write_archive_batch(rows: DataFrame, path: str, mode: str = "append") -> None:
    """Backfill: append rows under ``path``, one folder per event date.

    The ``rebalance`` hint clusters rows by date so each task writes few
    folders, while adaptive execution splits a large date over several tasks
    and merges small ones, so no single task writes a whole day.
    """
    rows.hint("rebalance", "event_date").write.mode(mode).partitionBy("event_date").parquet(path)


def archive_stream_writer(rows: DataFrame, path: str, checkpoint: str) -> DataStreamWriter:
    """Streaming append of archive rows; the file sink commits each batch exactly once."""
    return (
        rows.writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .partitionBy("event_date")
        .outputMode("append")
    )


def backfill_archive(readings: DataFrame, path: str, added_path: str) -> DataFrame:
    """Append the ``readings`` that the archive under ``path`` lacks, each distinct one once; returns them.

    A reading is archived if a row equals it in all archive columns (null equals null, NaN
    equals NaN), so the job needn't know where a gap is, and running it again adds nothing.
    The added rows are first written to the new folder ``added_path``: what is appended
    doesn't change if a lost executor makes Spark compute something again.
    """
    spark = readings.sparkSession
    archived = archive_scan(spark, path).select(*ARCHIVE_COLUMNS)
    write_archive_batch(readings.select(*ARCHIVE_COLUMNS).subtract(archived), added_path, mode="error")
    added = archive_scan(spark, added_path).select(*ARCHIVE_COLUMNS)
    write_archive_batch(added, path)
    return added


def distinct_rows(rows: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """The archive ``rows``, each distinct one once.

    Copies are rare, so looking for them before the shuffle would only hold whole input
    splits in memory. The rows are dealt out first, to as many tasks as they need.
    """
    dealt = rows.select(*ARCHIVE_COLUMNS).repartition(partitions_for(rows, rows_per_task), *COPY_COLUMNS)
    return dealt.distinct()


def compact_archive(rows: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Write the archive ``rows`` anew under ``path``: each distinct row once, in few files per date.

    Rows are copies if all archive columns are equal (null equals null, NaN equals NaN and
    0.0 equals -0.0). ``copies`` counts them. A date gets as many files as its rows fill;
    copies always meet in one of them, so one shuffle serves both ends. It has a task for
    each file, so a task holds the rows of one or two. Within a file rows
    are in order of station and time, which lets readers skip what they don't ask for.
    """
    file_counts = rows.groupBy("event_date").agg(F.ceil(F.count("*") / rows_per_file).alias("date_files"))
    n_files = file_counts.agg(F.sum("date_files")).first()[0] or 1
    content = F.pmod(F.xxhash64(*COPY_COLUMNS), F.col("date_files"))
    dealt = (
        rows.select(*ARCHIVE_COLUMNS)
        .join(file_counts.withColumnRenamed("event_date", "counted_date"), F.col("event_date").eqNullSafe(F.col("counted_date")))
        .select(*ARCHIVE_COLUMNS, content.alias("date_file"))
        .repartitionByRange(n_files, "event_date", "date_file")
    )
    distinct = dealt.groupBy("date_file", *ARCHIVE_COLUMNS).agg(F.count("*").alias("copies")).drop("date_file")
    distinct.sortWithinPartitions("event_date", "station", "event_ts").write.partitionBy("event_date").parquet(path)
