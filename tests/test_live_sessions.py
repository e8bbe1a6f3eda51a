"""The live sessions table writes only what changes, and goes idle without messages."""

from __future__ import annotations

import json
import os
import subprocess
import sys
import textwrap
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import functions as F

from sessionflow.schemas import MESSAGE
from sessionflow.sources.messages import read_message_files_stream
from sessionflow.streaming.live import LiveSessionsJob
from tests.oracle import normalized

START = 1_772_409_600_000


def batch(spark, *sent):
    """Made-up messages: (ingest batch, session, activity type, seconds)."""
    rows = []
    for i, (at, session, kind, seconds) in enumerate(sent):
        value = json.dumps({"userId": "1", "sessionId": session, "activityType": kind, "timestamp": START + 1000 * seconds})
        ingest = datetime.fromtimestamp(START / 1000 + 5 * at + 1, UTC)
        rows.append(("user-activity", at, i, session, value, ingest))
    return spark.createDataFrame(rows, MESSAGE)


def files(root: str) -> dict[str, int]:
    return {str(p): p.stat().st_mtime_ns for p in Path(root, "sessions").rglob("*.parquet")}


def test_only_changed_parts_are_written_and_a_redo_changes_nothing(spark, tmp_path):
    root = str(tmp_path)
    job = LiveSessionsJob(root, buckets=64)
    job.seed(spark.createDataFrame([(START, "old", START - 9, "active", "9")], "startTime long, sessionId string, endTime long, status string, userId string"))
    job.process(batch(spark, *[(0, f"s{i}", "view", i % 3) for i in range(40)]), 0)
    before = files(root)
    second = batch(spark, (2, "s1", "view", 9), (2, "new", "end", 9))
    job.process(second, 1)
    after = files(root)
    kept = before.keys() & after.keys()
    assert len(after) - len(kept) <= 2 and len(kept) >= len(before) - 2
    table = normalized(map(tuple, job.sessions(spark).collect()))
    assert len(table) == 42 and (START - 9, "old", START, "active", "9") in table
    job.process(second, 1)
    assert normalized(map(tuple, job.sessions(spark).collect())) == table

    # A message of another kind moves the clock on: all idle sessions end, then nothing is due.
    quiet = batch(spark, (30, "x", "view", 0)).withColumn("topic", F.lit("ops-heartbeat"))
    job.process(quiet, 2)
    assert {r.status for r in job.sessions(spark).collect()} == {"end"}
    before = files(root)
    job.process(quiet, 3)
    assert files(root) == before
    open_versions = job.history(spark).where("toBatch IS NULL").drop("fromBatch", "toBatch").collect()
    seeded = [r for r in job.sessions(spark).collect() if r.sessionId != "old"]
    assert normalized(map(tuple, open_versions)) == normalized(map(tuple, seeded))


def test_a_stopped_stream_goes_on(spark, tmp_path):
    sent = [(i, f"s{i % 7}", "end" if i % 11 == 3 else "view", 5 * i - i % 4) for i in range(60)]
    for part in range(3):
        batch(spark, *sent[part * 20 : part * 20 + 20]).coalesce(1).write.mode("append").parquet(f"{tmp_path}/log")
        job = LiveSessionsJob(f"{tmp_path}/parts")
        job.run_available(read_message_files_stream(spark, f"{tmp_path}/log"))
    whole = LiveSessionsJob(f"{tmp_path}/whole")
    whole.run_available(read_message_files_stream(spark, f"{tmp_path}/log"))
    for found in (LiveSessionsJob.sessions, LiveSessionsJob.history):
        assert normalized(map(tuple, found(job, spark).collect())) == normalized(map(tuple, found(whole, spark).collect()))


def test_a_fresh_process_streams_messages_with_repeated_keys(spark, tmp_path):
    value = '{"userId":"1","sessionId":"a","activityType":"view","timestamp":5,"more":{"x":1,"x":2}}'
    row = ("user-activity", 0, 0, "a", value, datetime.fromtimestamp(START / 1000, UTC))
    spark.createDataFrame([row], MESSAGE).write.parquet(f"{tmp_path}/log")
    script = f"""
        from pyspark.sql import SparkSession
        from sessionflow.streaming.jobs import run_message_stream
        spark = (
            SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
            .config("spark.sql.shuffle.partitions", "2")
            .config("spark.sql.warehouse.dir", "{tmp_path}/warehouse").getOrCreate()
        )
        job = run_message_stream(spark, "{tmp_path}/log", 10, root="{tmp_path}/job")
        print("counts", *[job.published(spark, t).count() for t in ("sessions", "sessionevents")])
    """
    root = str(Path(__file__).parent.parent)
    environment = os.environ | {"PYTHONPATH": os.pathsep.join([root, os.environ.get("PYTHONPATH", "")])}
    run = subprocess.run([sys.executable, "-c", textwrap.dedent(script)], capture_output=True, text=True, env=environment, timeout=300)
    assert "counts 1 1" in run.stdout, run.stderr[-2000:]
