"""Adding dependent columns in one projection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridpulse.session import new_work_folder


def add_columns(df: DataFrame, *steps: dict[str, Column]) -> DataFrame:
    """Add columns in order; a later column may refer to an earlier one by name.

    One ``select`` with lateral column references: the plan is analysed once
    instead of once per step, and each column is still computed only once.
    New names must not already exist in ``df``.
    """
    added = [expr.alias(name) for step in steps for name, expr in step.items()]
    return df.select("*", *added)


def dense_index(df: DataFrame, order: list[Column], name: str = "index") -> DataFrame:
    """Number rows 0, 1, 2, ... in ``order``, without moving the data to one task.

    The rows are range-partitioned and sorted; ``monotonically_increasing_id``
    then carries each row's partition (upper bits) and position in it (lower
    bits). The per-partition row counts form a table of one row per partition,
    whose running sum gives each partition's first index.

    The sorted rows are written under the shared folder and counted there: a second
    sort samples anew and may cut the partitions elsewhere.
    """
    ordered = df.orderBy(*order).withColumn("_dense_id", F.monotonically_increasing_id())
    path = new_work_folder(df.sparkSession, "ordered")
    ordered.write.option("compression", "zstd").parquet(path)
    with_part = df.sparkSession.read.schema(ordered.schema).parquet(path).withColumns(
        {
            "_dense_part": F.shiftright(F.col("_dense_id"), 33),
            "_dense_pos": F.col("_dense_id").bitwiseAND(F.lit((1 << 33) - 1)),
        }
    )
    sizes = with_part.groupBy("_dense_part").agg(F.count(F.lit(1)).alias("_dense_size"))
    offsets = sizes.select(
        "_dense_part",
        (F.sum("_dense_size").over(Window.orderBy("_dense_part")) - F.col("_dense_size")).alias("_dense_offset"),
    )
    return (
        with_part.join(offsets, "_dense_part")
        .withColumn(name, F.col("_dense_offset") + F.col("_dense_pos"))
        .drop("_dense_id", "_dense_part", "_dense_pos", "_dense_offset")
    )
