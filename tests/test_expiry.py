"""Idle sessions get one ended notice from the stream, without new input for them."""

from __future__ import annotations

import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from sessionflow.plans.backfill import idle_expiry_events
from sessionflow.sources.messages import read_message_files_stream
from sessionflow.streaming.expiry import IdleExpiryJob, with_ticks


T0 = 1_772_409_600_000  # 2026-03-02 00:00 UTC


def deliveries():
    # Made-up messages: 'idle' goes quiet, 'closed' ends with the marker,
    # 'back' goes quiet, expires, and comes back later.
    def msg(session, kind, ts):
        return f'{{"userId":"u","sessionId":"{session}","activityType":"{kind}","timestamp":{ts}}}'

    minute = 60_000
    return [
        [(msg("idle", "view", T0), T0), (msg("closed", "end", T0), T0), (msg("back", "view", T0), T0)],
        [(msg("back", "view", T0 + 3 * minute), T0 + 3 * minute)],
        [(msg("other", "view", T0 + 10 * minute), T0 + 10 * minute)],
    ]


def test_notices_fire_once_and_again_after_reopening(spark):
    scratch = tempfile.mkdtemp(prefix="expiry-test-")
    incoming = os.path.join(scratch, "incoming")
    offset = 0
    for i, batch in enumerate(deliveries()):
        rows = []
        for value, ingest_ms in batch:
            rows.append(("user-activity", 0, offset, None, value, ingest_ms * 1000))
            offset += 1
        df = spark.createDataFrame(
            rows, "topic string, kpartition int, koffset long, msg_key string, value string, us long"
        ).selectExpr("topic", "kpartition", "koffset", "msg_key", "value", "timestamp_micros(us) AS ingest_ts")
        df.coalesce(1).write.parquet(os.path.join(incoming, f"d{i}"))

    stream = read_message_files_stream(spark, os.path.join(incoming, "*"), max_files_per_trigger=1)
    job = IdleExpiryJob(os.path.join(scratch, "job"), timeout_ms=60_000)
    job.run_available(stream)
    got = sorted((r.sessionId, r.endTime, r.expiredAt) for r in job.notices(spark).collect())
    assert not [g for g in got if g[0] == "closed"]
    assert got.count(("idle", T0, T0 + 60_001)) == 1
    assert ("back", T0, T0 + 60_001) in got
    assert ("back", T0 + 180_000, T0 + 240_001) in got
    # 'other' is still within its timeout when the input ends: no notice
    assert len(got) == 3


def test_wall_clock_notices_come_without_new_input(spark):
    scratch = tempfile.mkdtemp(prefix="expiry-wall-")
    incoming = os.path.join(scratch, "incoming")
    # a made-up message of this moment: its session is active until it times out
    now = int(time.time() * 1000) + 20_000
    value = f'{{"userId":"u","sessionId":"quiet","activityType":"view","timestamp":{now}}}'
    rows = [("user-activity", 0, 0, None, value, now * 1000)]
    spark.createDataFrame(
        rows, "topic string, kpartition int, koffset long, msg_key string, value string, us long"
    ).selectExpr(
        "topic", "kpartition", "koffset", "msg_key", "value", "timestamp_micros(us) AS ingest_ts"
    ).coalesce(1).write.parquet(os.path.join(incoming, "d0"))
    stream = with_ticks(read_message_files_stream(spark, os.path.join(incoming, "*")))
    job = IdleExpiryJob(os.path.join(scratch, "job"), timeout_ms=6_000, wall_clock=True)
    query = job.start(stream, {"processingTime": "1 second"})
    counts, deadline = [], time.time() + 90
    try:
        while time.time() < deadline and (not counts or counts[-1] == 0):
            time.sleep(2)
            if query.recentProgress:
                counts.append(job.notices(spark).count())
    finally:
        query.stop()
    assert counts[0] == 0 and counts[-1] == 1


@pytest.mark.parametrize("deliveries_", [1, 3])
def test_notices_equal_the_batch_rule(spark, small_dir, deliveries_):
    messages = spark.read.parquet(os.path.join(small_dir, "event_messages.parquet"))
    job = IdleExpiryJob(tempfile.mkdtemp(prefix="expiry-batch-"))
    tick = F.floor(F.unix_millis("ingest_ts") / 5000)
    first, last = messages.agg(F.min(tick), F.max(tick)).first()
    part = F.floor((tick - first) * deliveries_ / (last - first + 1))
    for k in range(deliveries_):
        job.process(messages.where(part == k), k)
    got = sorted(map(tuple, job.notices(spark).collect()), key=str)
    assert got == sorted(map(tuple, idle_expiry_events(spark, small_dir).collect()), key=str)
