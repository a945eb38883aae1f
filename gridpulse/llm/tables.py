"""Reading tables and cutting plans with tables written to the shared folder."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from gridpulse.session import new_work_folder


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name``, a Parquet file or folder ``<name>.parquet`` in ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared folder and read it back.

    The result no longer depends on the steps before it, so a lost executor costs
    one stage and not the whole job, and later steps can read it several times.
    """
    path = new_work_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_batches(
    df: DataFrame, step: Callable[[pa.RecordBatch], Iterable[dict]], schema: str
) -> DataFrame:
    """Apply ``step`` to each Arrow batch; it returns dicts of column name to values."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                for columns in step(batch):
                    yield pa.RecordBatch.from_pydict(columns)

    return df.mapInArrow(run, schema)


def map_partitions(df: DataFrame, step: Callable[[pa.Table], Iterable[dict]], schema: str) -> DataFrame:
    """Apply ``step`` to each partition as one Arrow table.

    For input that a shuffle has dealt out by a key: partitions are then of the size
    that ``spark.sql.shuffle.partitions`` and adaptive execution give them.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if held:
            table = pa.Table.from_batches(held)
            held.clear()
            for columns in step(table):
                yield pa.RecordBatch.from_pydict(columns)

    return df.mapInArrow(run, schema)
