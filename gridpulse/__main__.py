"""Command-line entry points for the jobs: ``python -m gridpulse <job> ...``."""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from gridpulse.operators import model as M
from gridpulse.plans.archive import fit_archive
from gridpulse.session import SESSION_SETTINGS, use_utc
from gridpulse.sinks.topics import TopicSink
from gridpulse.sources.archive import archive_scan
from gridpulse.streaming import jobs as J


def _session(name: str) -> SparkSession:
    builder = SparkSession.builder.appName(f"gridpulse-{name}")
    for key, value in SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    return use_utc(builder.getOrCreate())


def _stream_args(p: argparse.ArgumentParser) -> None:
    p.add_argument("--input", default=None, help="folder where input files land")
    p.add_argument("--kafka-input", default=None, help="bootstrap servers to subscribe to instead of a folder")
    p.add_argument("--topic", default="frequency.telemetry", help="topic to subscribe to")
    p.add_argument("--starting-offsets", default="latest")
    p.add_argument("--glob", default="*.parquet", help="file-name pattern of the input files")
    p.add_argument("--out", required=True)
    p.add_argument("--checkpoint", required=True)
    p.add_argument("--kafka", default=None, help="bootstrap servers; topic outputs go to Kafka")
    p.add_argument("--max-per-trigger", type=int, default=None, help="files or offsets per micro-batch")
    p.add_argument("--max-delay", type=int, default=0, help="rules: seconds that a record may be late and still be judged in order")
    p.add_argument("--once", action="store_true", help="process what has landed, then stop")


def _input(a) -> J.StreamInput:
    if a.kafka_input:
        return J.StreamInput(
            max_per_trigger=a.max_per_trigger, kafka_servers=a.kafka_input, topic=a.topic,
            starting_offsets=a.starting_offsets,
        )
    return J.StreamInput(a.input, a.glob, a.max_per_trigger)


def _topics(a) -> TopicSink:
    return TopicSink(servers=a.kafka) if a.kafka else TopicSink(folder=f"{a.out}/topics")


def _wait(queries) -> None:
    """Wait for all queries to end. If one fails, the job fails with it."""
    running = queries if isinstance(queries, list) else [queries]
    while running:
        for query in running:
            query.awaitTermination(5)  # raises the query's failure
        running = [q for q in running if q.isActive]


def train(a) -> int:
    """Train on an archive and report the held-out measures; status 2 if only one label occurs."""
    spark = _session("train")
    try:
        trained = fit_archive(archive_scan(spark, a.archive), a.model)
    except M.TrainingRefused as refused:
        print(f"training refused: {refused}", file=sys.stderr)
        return refused.exit_status
    measures = ", ".join(f"{name} {value:.4g}" if name == "auc" else f"{name} {value}" for name, value in trained.summary.items())
    print(f"{a.model}: {measures}")
    return 0


def main(argv: list[str] | None = None) -> int:
    """Parse the command line and run one job; returns the exit status."""
    parser = argparse.ArgumentParser(prog="gridpulse")
    sub = parser.add_subparsers(dest="job", required=True)
    for name in ("ingest", "rules", "thresholds", "archive", "index"):
        _stream_args(sub.add_parser(name))
    score = sub.add_parser("score")
    _stream_args(score)
    score.add_argument("--model", required=True)
    tr = sub.add_parser("train")
    tr.add_argument("--archive", required=True)
    tr.add_argument("--model", required=True)
    a = parser.parse_args(argv)

    if a.job == "train":
        return train(a)
    spark = _session(a.job)
    live = not a.once
    if a.job == "ingest":
        if a.kafka_input:
            parser.error("ingest reads payloads from a folder (--input), not from a topic")
        _wait(J.start_ingest(spark, _input(a), a.out, a.checkpoint, _topics(a), available_now=not live))
    elif a.job == "rules":
        delay = a.max_delay if live else None
        _wait(J.start_rule_alerts(spark, _input(a), a.out, a.checkpoint, _topics(a), not live, max_delay_sec=delay))
        if not live:
            J.release_rule_alerts(spark, a.out, a.checkpoint, _topics(a))
    elif a.job == "thresholds":
        _wait(J.start_threshold_alerts(spark, _input(a), a.out, a.checkpoint, _topics(a), available_now=not live))
    elif a.job == "archive":
        _wait(J.start_archive(spark, _input(a), a.out, a.checkpoint, available_now=not live))
    elif a.job == "index":
        _wait(J.start_index_upsert(spark, _input(a), f"{a.out}/index", f"{a.out}/dlq", a.checkpoint, available_now=not live))
    elif a.job == "score":
        _wait(J.start_model_alerts(spark, _input(a), a.model, a.out, a.checkpoint, _topics(a), available_now=not live))
    return 0


if __name__ == "__main__":
    sys.exit(main())
