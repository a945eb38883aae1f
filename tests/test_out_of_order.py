"""Jobs fed with several files, late records and new checkpoints."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from gridpulse.plans import feed, jobs
from gridpulse.streaming import jobs as J


@pytest.fixture(scope="module")
def scattered(spark, data_dir, tmp_path_factory):
    """A folder whose telemetry_feed and payloads are folders of four files each, in no order."""
    folder = tmp_path_factory.mktemp("scattered")
    for name, key in (("telemetry_feed", "offset"), ("payloads", "payload_id")):
        rows = spark.read.parquet(f"{data_dir}/sf0.01/{name}.parquet")
        rows.repartition(4, F.xxhash64(key)).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_archive_keeps_records_however_late(spark, scattered, tmp_path):
    source = J.StreamInput(folder=f"{scattered}/telemetry_feed.parquet", max_per_trigger=1)
    J.run_to_end(J.start_archive(spark, source, f"{tmp_path}/archive", f"{tmp_path}/chk"))
    ids = ["partition", "offset"]
    got = [tuple(r) for r in spark.read.parquet(f"{tmp_path}/archive").select(ids).collect()]
    want = {tuple(r) for r in feed.readings(spark, scattered).select(ids).collect()}
    assert len(got) == len(want) == 2959
    assert set(got) == want


def test_job_queries_read_folder_tables(spark, scattered, data_dir):
    for query in (jobs.payload_read, jobs.threshold_alerts):
        key = "payload_id" if query is jobs.payload_read else "offset"
        assert sorted(r[0] for r in query(spark, scattered).select(key).collect()) == sorted(
            r[0] for r in query(spark, f"{data_dir}/sf0.01").select(key).collect()
        )


def test_threshold_plan_shuffles_no_whole_records(spark, data_dir):
    plan = feed.threshold_alert_rows(spark, f"{data_dir}/sf0.01")._jdf.queryExecution().executedPlan().toString()
    below = plan.split("Exchange", 1)[1]
    assert "dev_abs_hz" in below.split("Scan", 1)[0]
    assert "Project" in below and "value#" not in plan.split("Exchange", 1)[0]
