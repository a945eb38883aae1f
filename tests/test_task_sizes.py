"""What one task holds doesn't grow with the input."""

from __future__ import annotations

import re
import tempfile
from pathlib import Path

from pyspark.sql import functions as F

from gridpulse.config import ARCHIVE_COLUMNS
from gridpulse.session import ensure_parallelism
from gridpulse.sinks.archive import compact_archive, distinct_rows
from gridpulse.sources.archive import ARCHIVE_SCHEMA


def made_up_archive(spark, n_rows: int, n_days: int):
    """``n_rows`` readings over ``n_days`` days, each of them twice."""
    made = {"station": F.concat(F.lit("S"), "id"), "event_date": F.date_add(F.lit("2026-03-01"), (F.col("id") % n_days).cast("int"))}
    once = spark.range(n_rows).withColumns(made)
    fields = [f.split() for f in ARCHIVE_SCHEMA.split(", ")]
    columns = [F.col(name) if name in made else F.lit(None).cast(kind).alias(name) for name, kind in fields]
    once = once.select(columns).select(*ARCHIVE_COLUMNS)
    return once.unionByName(once)


def partition_sizes(df) -> list[int]:
    return df.rdd.mapPartitions(lambda rows: [sum(1 for _ in rows)]).collect()


def test_large_inputs_get_more_partitions(spark):
    cores = spark.sparkContext.defaultParallelism
    spread = ensure_parallelism(spark.range(0, 10_000, 1, cores), rows_per_task=100)
    assert sorted(r.id for r in spread.collect()) == list(range(10_000))
    assert max(partition_sizes(spread)) <= 200


def test_distinct_rows_are_dealt_out_by_size(spark):
    found = distinct_rows(made_up_archive(spark, 2_000, 5), rows_per_task=100)
    sizes = partition_sizes(found)
    assert sum(sizes) == 2_000 and max(sizes) <= 200


def test_compaction_has_a_task_for_each_file(spark):
    target = f"{tempfile.mkdtemp(prefix='run-', dir='/tmp')}/archive"
    compact_archive(made_up_archive(spark, 2_000, 10), target, rows_per_file=100)
    files = [p.name for p in Path(target).rglob("part-*.parquet")]
    tasks = {re.match(r"part-(\d+)", name)[1] for name in files}
    # A task that gets two files of one day writes them as one.
    assert 20 <= len(tasks) <= len(files) <= 40
    assert spark.read.parquet(target).agg(F.sum("copies"), F.count("*")).first()[:] == (4_000, 2_000)
