"""The index job hands every document to the caller's writer, and fails with it."""

from __future__ import annotations

import json

import pytest
from helpers import records
from pyspark.errors import StreamingQueryException

from gridpulse.session import new_work_folder
from gridpulse.streaming import jobs


def test_failed_batch_is_written_again(spark, tmp_path):
    work = new_work_folder(spark, "live-index-test")
    values = [{"a": 1}, '{"b":\n2}', "no object", {"c": "x\ny"}]  # made-up alerts
    records(spark, values, topic="alerts").union(records(spark, [{"d": 4}], topic="other")).write.parquet(f"{work}/in")
    broken, stored = tmp_path / "broken", tmp_path / "stored"
    broken.touch()
    stored.mkdir()

    def write(lines):
        held = list(lines)
        if held and broken.exists():
            raise ConnectionError("made-up outage")
        for line in held:
            action, document = line.split("\n")
            (stored / json.loads(action)["index"]["_id"]).write_text(document)

    def run():
        source = jobs.StreamInput(folder=f"{work}/in")
        jobs.run_to_end(jobs.start_index_upsert(spark, source, "live", f"{work}/dlq", f"{work}/chk", writer=write, topic="alerts"))

    with pytest.raises(StreamingQueryException):
        run()
    assert not list(stored.iterdir())
    broken.unlink()
    run()
    assert {p.name: json.loads(p.read_text()) for p in stored.iterdir()} == {
        "alerts-0-0": {"a": 1}, "alerts-0-1": {"b": 2}, "alerts-0-3": {"c": "x\ny"}
    }
