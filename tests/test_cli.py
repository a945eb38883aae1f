"""The command-line training job: refusal status and a normal run."""

from __future__ import annotations

import datetime as dt

from gridpulse.__main__ import main
from gridpulse.session import new_work_folder
from gridpulse.sinks.archive import write_archive_batch
from gridpulse.sources.tables import read_table

T = dt.datetime(2026, 3, 4, 9, 0, tzinfo=dt.timezone.utc)
SCHEMA = (
    "event_ts timestamp, event_date date, grid string, source string, station string, d string, "
    "frequency_hz double, deviation_hz double, dev_abs_hz double, abs_deviation_mhz double, "
    "phase_deg double, dt double, source_ts_raw string, ingest_ts string"
)


def test_train_refuses_single_class_history(spark):
    # a made-up history where every reading is calm, so only one weak label occurs
    rows = [(T, T.date(), "g", "s", f"S{i % 3}", "D0", 50.0, 0.0, 0.0, 0.0, 1.0, 1.0, None, None) for i in range(30)]
    work = new_work_folder(spark, "cli-refuse")
    write_archive_batch(spark.createDataFrame(rows, SCHEMA), f"{work}/archive")
    assert main(["train", "--archive", f"{work}/archive", "--model", f"{work}/model"]) == 2


def test_train_saves_a_model(spark, data_dir):
    from pyspark.ml import PipelineModel

    work = new_work_folder(spark, "cli-train")
    write_archive_batch(read_table(spark, str(data_dir / "sf0.001"), "telemetry_archive"), f"{work}/archive")
    assert main(["train", "--archive", f"{work}/archive", "--model", f"{work}/model"]) == 0
    assert len(PipelineModel.load(f"{work}/model").stages) == 3
