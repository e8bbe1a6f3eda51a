"""The streaming job over several deliveries and restarts equals the batch jobs."""

from __future__ import annotations

import os
import tempfile

from sessionflow.operators.activities import activity_intervals
from sessionflow.operators.events import parse_events
from sessionflow.operators.sessions import sessions_from_events
from sessionflow.sources.messages import read_message_files_stream
from sessionflow.streaming.pipeline import SessionTablesJob

AS_OF = 10_000


def batch_session_updates(events):
    """The change feed computed in one batch over all events."""
    from sessionflow.streaming.pipeline import session_changes

    return session_changes(events, None, ["timestamp", "ingest_ts", "topic", "kpartition", "koffset"], 60_000, 5_000)


def message_rows():
    # Made-up messages for the test: two sessions, a late event, a copy, junk.
    rows = []
    offset = 0

    def add(value, second):
        nonlocal offset
        rows.append(("user-activity", 0, offset, None, value, f"2026-03-02 00:00:{second:02d}"))
        offset += 1

    add('{"userId":"1","sessionId":"a","activityType":"view","timestamp":1000}', 1)
    add('{"userId":"1","sessionId":"a","activityType":"click","timestamp":3000}', 1)
    add('{"userId":"2","sessionId":"b","activityType":"view","timestamp":2000}', 6)
    add("not json", 6)
    add('{"userId":"1","sessionId":"a","activityType":"end","timestamp":9000}', 12)
    add('{"userId":"2","sessionId":"b","activityType":"view","timestamp":999000}', 12)
    add('{"userId":"3","sessionId":"a","activityType":"view","timestamp":2000}', 18)  # late
    add('{"activityType":"view","timestamp":5}', 18)  # no session id
    rows.append(rows[1])  # a redelivered copy
    return rows


def write_deliveries(spark, folder, rows, parts):
    cols = "topic string, kpartition int, koffset long, msg_key string, value string, ts string"
    df = spark.createDataFrame(rows, cols).selectExpr(
        "topic", "kpartition", "koffset", "msg_key", "value", "timestamp(ts) AS ingest_ts"
    )
    size = (len(rows) + parts - 1) // parts
    for i in range(parts):
        chunk = df.where(f"koffset >= {i * size} AND koffset < {(i + 1) * size}")
        chunk.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"delivery-{i}"))
    return df


def test_stream_with_restarts_equals_batch(spark):
    scratch = tempfile.mkdtemp(prefix="stream-test-")
    incoming = os.path.join(scratch, "incoming")
    rows = message_rows()
    all_messages = write_deliveries(spark, os.path.join(scratch, "staged"), rows, parts=3)
    root = os.path.join(scratch, "job")
    for i in range(3):
        staged = spark.read.parquet(os.path.join(scratch, "staged", f"delivery-{i}"))
        staged.write.parquet(os.path.join(incoming, f"delivery-{i}"))
        job = SessionTablesJob(
            root=root, as_of_ms=AS_OF, timelines_table="timelines", change_feed=True
        )
        job.run_available(read_message_files_stream(spark, os.path.join(incoming, "*")))

    events = parse_events(all_messages)
    want_sessions = sorted(sessions_from_events(events, AS_OF, 60_000).collect())
    want_intervals = sorted(activity_intervals(events).collect())
    assert sorted(job.published(spark, "sessions").collect()) == want_sessions
    assert sorted(job.published(spark, "sessionevents").collect()) == want_intervals

    feed = sorted(job.changes(spark).collect())
    want_feed = sorted(batch_session_updates(events).collect())
    assert feed == want_feed

    sessions = {r.sessionId: r for r in job.published(spark, "sessions").collect()}
    # the late event of a session reopened after its 'end' batch keeps it active
    assert sessions["a"].status == "active"
    assert sessions["a"].userId == "3"
    timelines = {r.sessionId: r for r in job.published(spark, "timelines").collect()}
    tl = timelines["a"].activityDurationList
    # view@1000, view@2000 (late), click@3000, end@9000
    assert [(i.activityType, i.startTime, i.endTime) for i in tl] == [
        ("view", 1000, 3000),
        ("click", 3000, 9000),
        ("end", 9000, 9000),
    ]
    assert tl[0].startTime == sessions["a"].startTime and tl[-1].endTime == sessions["a"].endTime


def test_redoing_an_epoch_is_idempotent(spark):
    scratch = tempfile.mkdtemp(prefix="stream-redo-")
    rows = message_rows()
    cols = "topic string, kpartition int, koffset long, msg_key string, value string, ts string"
    batch = spark.createDataFrame(rows, cols).selectExpr(
        "topic", "kpartition", "koffset", "msg_key", "value", "timestamp(ts) AS ingest_ts"
    )
    job = SessionTablesJob(root=os.path.join(scratch, "job"), as_of_ms=AS_OF)
    job.process(batch, 0)
    first = sorted(job.published(spark, "sessions").collect())
    job.process(batch, 0)  # the same epoch again, as after a crash before commit
    assert sorted(job.published(spark, "sessions").collect()) == first


def test_validity_counts_while_streaming_equal_batch(spark, data_dir):
    from pyspark.sql import functions as F

    from sessionflow.operators.quality import batch_validity_counts
    from sessionflow.sources.messages import read_message_log
    from sessionflow.streaming.feeds import batch_validity_stream, read_batch_validity

    log = read_message_log(spark, os.path.join(data_dir, "odd", "event_messages.parquet"))
    scratch = tempfile.mkdtemp(prefix="validity-")
    incoming, root = os.path.join(scratch, "incoming"), os.path.join(scratch, "job")
    middle = log.selectExpr("percentile(unix_millis(ingest_ts), 0.5)").first()[0]
    newer = F.unix_millis("ingest_ts") > F.lit(middle)
    # the older half arrives last, and then a part of the log once more
    for i, part in enumerate([log.where(newer), log.where(~newer), log.where("koffset % 3 = 0")]):
        part.coalesce(1).write.parquet(os.path.join(incoming, f"d{i}"))
        messages = read_message_files_stream(spark, os.path.join(incoming, "*"))
        query = batch_validity_stream(messages, root).trigger(availableNow=True).start()
        query.awaitTermination()
    want = batch_validity_counts(log).collect()
    assert sorted(read_batch_validity(spark, root).collect()) == sorted(want)


def test_incremental_intervals_equal_batch_on_odd_tables(spark, data_dir):
    from pyspark.sql import functions as F

    from sessionflow.operators.timelines import nest_timelines
    from sessionflow.sources.messages import read_message_log

    path = os.path.join(data_dir, "odd", "event_messages.parquet")
    msgs = read_message_log(spark, path)
    scratch = tempfile.mkdtemp(prefix="incremental-")
    incoming = os.path.join(scratch, "incoming")
    cuts = msgs.select(F.unix_micros("ingest_ts").alias("us")).approxQuantile("us", [0.2, 0.4, 0.6, 0.8], 0.0)
    bounds = [None, *cuts, None]
    root = os.path.join(scratch, "job")
    for i in range(5):
        part = msgs
        if bounds[i] is not None:
            part = part.where(F.unix_micros("ingest_ts") > F.lit(bounds[i]))
        if bounds[i + 1] is not None:
            part = part.where(F.unix_micros("ingest_ts") <= F.lit(bounds[i + 1]))
        part.coalesce(1).write.parquet(os.path.join(incoming, f"d{i}"))
        job = SessionTablesJob(root=root, as_of_ms=AS_OF, timelines_table="timelines")
        job.run_available(read_message_files_stream(spark, os.path.join(incoming, "*")))

    events = parse_events(msgs)
    want = activity_intervals(events)
    from sessionflow.operators.activities import event_runs
    from tests.oracle import normalized

    got_iv = normalized(job.published(spark, "sessionevents").collect())
    assert got_iv == normalized(want.collect())

    sessions = sessions_from_events(events, AS_OF, 60_000)
    want_tl = nest_timelines(sessions, event_runs(events))
    got_tl = normalized(job.published(spark, "timelines").collect())
    assert got_tl == normalized(want_tl.collect())


def test_epochs_without_valid_events(spark):
    scratch = tempfile.mkdtemp(prefix="stream-empty-")
    cols = "topic string, kpartition int, koffset long, msg_key string, value string, ts string"

    def batch(rows):
        return spark.createDataFrame(rows, cols).selectExpr(
            "topic", "kpartition", "koffset", "msg_key", "value", "timestamp(ts) AS ingest_ts"
        )

    job = SessionTablesJob(root=os.path.join(scratch, "job"), as_of_ms=10_000, timelines_table="tl")
    # made-up input: junk, then one event, then a tombstone
    job.process(batch([("user-activity", 0, 0, None, "junk", "2026-03-02 00:00:01")]), 0)
    assert job.published(spark, "sessions").count() == 0
    event = '{"sessionId":"a","activityType":"view","timestamp":5}'
    job.process(batch([("user-activity", 0, 1, None, event, "2026-03-02 00:00:06")]), 1)
    job.process(batch([("user-activity", 0, 2, None, None, "2026-03-02 00:00:11")]), 2)
    rows = job.published(spark, "sessions").collect()
    assert [(r.sessionId, r.startTime, r.endTime, r.status) for r in rows] == [("a", 5, 5, "active")]
    assert job.published(spark, "sessionevents").count() == 1
    assert job.published(spark, "tl").count() == 1


def test_old_versions_written_in_this_run_are_retired(spark):
    scratch = tempfile.mkdtemp(prefix="stream-retire-")
    cols = "topic string, kpartition int, koffset long, msg_key string, value string, ts string"
    job = SessionTablesJob(root=os.path.join(scratch, "job"), as_of_ms=10_000, keep_seconds=0)
    for epoch in range(4):
        # made-up events, one per epoch
        value = f'{{"sessionId":"s{epoch}","activityType":"view","timestamp":{epoch}}}'
        rows = [("user-activity", 0, epoch, None, value, f"2026-03-02 00:00:{epoch * 5:02d}")]
        batch = spark.createDataFrame(rows, cols).selectExpr(
            "topic", "kpartition", "koffset", "msg_key", "value", "timestamp(ts) AS ingest_ts"
        )
        job.process(batch, epoch)
    state_dir = os.path.join(scratch, "job", "state")
    assert sorted(os.listdir(state_dir)) == ["epoch=2", "epoch=3"]
    assert sorted(os.listdir(os.path.join(scratch, "job", "log"))) == [f"epoch={e}" for e in range(4)]
    versions = sorted(d for d in os.listdir(os.path.join(scratch, "job", "tables", "sessions")) if d.startswith("v="))
    assert versions == ["v=2", "v=3"]
    assert job.published(spark, "sessions").count() == 4


def test_deliveries_in_reverse_order_give_the_same_tables(spark, data_dir):
    from pyspark.sql import functions as F

    from sessionflow.sources.messages import read_message_log
    from tests.oracle import normalized

    path = os.path.join(data_dir, "odd", "event_messages.parquet")
    msgs = read_message_log(spark, path)
    scratch = tempfile.mkdtemp(prefix="reverse-")
    incoming = os.path.join(scratch, "incoming")
    cuts = msgs.select(F.unix_micros("ingest_ts").alias("us")).approxQuantile("us", [0.25, 0.5, 0.75], 0.0)
    bounds = [None, *cuts, None]
    root = os.path.join(scratch, "job")
    for n, i in enumerate(reversed(range(4))):
        part = msgs
        if bounds[i] is not None:
            part = part.where(F.unix_micros("ingest_ts") > F.lit(bounds[i]))
        if bounds[i + 1] is not None:
            part = part.where(F.unix_micros("ingest_ts") <= F.lit(bounds[i + 1]))
        part.coalesce(1).write.parquet(os.path.join(incoming, f"d{n}"))
        job = SessionTablesJob(root=root, as_of_ms=AS_OF)
        job.run_available(read_message_files_stream(spark, os.path.join(incoming, "*")))

    events = parse_events(msgs)
    got_sessions = normalized(job.published(spark, "sessions").collect())
    assert got_sessions == normalized(sessions_from_events(events, AS_OF, 60_000).collect())
    got_intervals = normalized(job.published(spark, "sessionevents").collect())
    assert got_intervals == normalized(activity_intervals(events).collect())


def test_a_micro_batch_interrupted_midway_is_redone_exactly(spark, monkeypatch):
    from sessionflow.sources import tables

    scratch = tempfile.mkdtemp(prefix="stream-crash-")
    incoming = os.path.join(scratch, "incoming")
    rows = message_rows()
    staged = os.path.join(scratch, "staged")
    all_messages = write_deliveries(spark, staged, rows, parts=2)
    root = os.path.join(scratch, "job")
    real_publish = tables.publish_activities
    calls = {"n": 0}

    def failing_publish(*args, **kwargs):
        calls["n"] += 1
        if calls["n"] == 2:  # second micro-batch: log and state written, tables not
            raise RuntimeError("made-up crash in the middle of a micro-batch")
        return real_publish(*args, **kwargs)

    monkeypatch.setattr(tables, "publish_activities", failing_publish)
    for i in range(2):
        spark.read.parquet(os.path.join(staged, f"delivery-{i}")).write.parquet(
            os.path.join(incoming, f"delivery-{i}")
        )
    job = SessionTablesJob(root=root, as_of_ms=AS_OF)
    stream = read_message_files_stream(spark, os.path.join(incoming, "*"), max_files_per_trigger=1)
    try:
        job.run_available(stream)
        crashed = False
    except Exception:
        crashed = True
    assert crashed
    monkeypatch.setattr(tables, "publish_activities", real_publish)
    job = SessionTablesJob(root=root, as_of_ms=AS_OF)
    job.run_available(read_message_files_stream(spark, os.path.join(incoming, "*"), max_files_per_trigger=1))

    events = parse_events(all_messages)
    assert sorted(job.published(spark, "sessions").collect()) == sorted(
        sessions_from_events(events, AS_OF, 60_000).collect()
    )
    assert sorted(job.published(spark, "sessionevents").collect()) == sorted(
        activity_intervals(events).collect()
    )


def test_live_clock_judges_idleness_by_the_wall_clock(spark, data_dir):
    import time

    from sessionflow.plans.backfill import backfill_sessions
    from sessionflow.streaming.jobs import live_clock_sessions

    folder = os.path.join(data_dir, "odd")
    started = int(time.time() * 1000)
    live = {r.sessionId: r for r in live_clock_sessions(spark, folder).collect()}
    fixed = {r.sessionId: r for r in backfill_sessions(spark, folder).collect()}
    assert set(live) == set(fixed)
    for sid, row in live.items():
        assert (row.startTime, row.endTime, row.userId) == (
            fixed[sid].startTime, fixed[sid].endTime, fixed[sid].userId
        )
        if started - row.endTime > 60_000:
            assert row.status == "end"


def test_only_sessions_seen_before_go_back_to_stored_events(spark):
    # Made-up messages: session a comes in both deliveries, the second time also with an
    # event as early as a stored one; b and c come in one delivery each.
    events = [("a", "view", 5), ("a", "click", 7), ("b", "view", 1), ("a", "view", 7), ("a", "end", 9), ("c", "view", 2)]
    rows = [
        ("user-activity", 0, 9 - i, None, f'{{"sessionId":"{s}","activityType":"{t}","timestamp":{at}}}', "2026-03-02 00:00:01")
        for i, (s, t, at) in enumerate(events)
    ]
    scratch = tempfile.mkdtemp(prefix="returning-test-")
    messages = write_deliveries(spark, scratch, rows, parts=1)
    job = SessionTablesJob(root=os.path.join(scratch, "job"), as_of_ms=AS_OF)
    job.process(messages.where("koffset > 6"), 0)
    job.process(messages.where("koffset <= 6"), 1)
    returning = spark.read.parquet(os.path.join(scratch, "job", "returning", "epoch=1")).collect()
    assert [tuple(r) for r in returning] == [("a", 7)]
    want = sorted(activity_intervals(parse_events(messages)).collect(), key=str)
    assert sorted(job.published(spark, "sessionevents").collect(), key=str) == want
