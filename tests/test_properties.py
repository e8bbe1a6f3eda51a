"""Laws of the interval rules, on generated sessions."""

from __future__ import annotations

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from sessionflow.operators.activities import activity_intervals
from sessionflow.operators.sessions import sessions_from_events
from sessionflow.sources.messages import kafka_stream_options

TYPES = ["view", "click", "end", "View", " end"]

event = st.tuples(st.sampled_from(["a", "b", None]), st.integers(0, 50), st.sampled_from(TYPES))


def frame(spark, rows):
    data = [(f"u{i % 2}", s, t, ts, i % 3, i) for i, (s, ts, t) in enumerate(rows)]
    return spark.createDataFrame(
        data,
        "userId string, sessionId string, activityType string, timestamp long, batchId long, seq long",
    )


@settings(max_examples=8, deadline=None)
@given(st.lists(event, min_size=1, max_size=40), st.integers(0, 10_000))
def test_intervals_tile_sessions_and_ignore_arrival_order(spark, rows, seed):
    order = ["timestamp", "seq"]
    df = frame(spark, rows)
    intervals = activity_intervals(df, order).collect()
    sessions = {r.sessionId: r for r in sessions_from_events(df, 100, 60_000, "batchId", order).collect()}
    by_session: dict = {}
    for r in intervals:
        by_session.setdefault(r.sessionId, []).append(r)
    assert set(by_session) == set(sessions)
    for sid, runs in by_session.items():
        runs.sort(key=lambda r: (r.startTime, r.endTime))
        assert runs[0].startTime == sessions[sid].startTime
        assert sum(r.endTime - r.startTime for r in runs) == sessions[sid].endTime - sessions[sid].startTime
        assert all(a.endTime == b.startTime for a, b in zip(runs, runs[1:]))
    shuffled = list(enumerate(rows))
    random.Random(seed).shuffle(shuffled)
    # same events (same seq), delivered in another order
    data = [(f"u{i % 2}", s, t, ts, i % 3, i) for i, (s, ts, t) in shuffled]
    again = spark.createDataFrame(data, df.schema)
    assert sorted(map(repr, activity_intervals(again, order).collect())) == sorted(map(repr, intervals))


def test_kafka_subscription_reads_from_the_earliest_offset():
    opts = kafka_stream_options("broker:9092", ["user-activity", "user-activity-eu"])
    assert opts["subscribe"] == "user-activity,user-activity-eu"
    assert opts["startingOffsets"] == "earliest"
    assert opts["kafka.bootstrap.servers"] == "broker:9092"


@settings(max_examples=6, deadline=None)
@given(
    st.lists(st.tuples(st.sampled_from(["a", "b"]), st.sampled_from(TYPES)), min_size=2, max_size=30),
    st.integers(1, 29),
)
def test_merging_in_order_batches_equals_one_pass(spark, rows, cut):
    from sessionflow.operators.activities import merge_intervals

    cut = min(cut, len(rows) - 1)
    # distinct, increasing times; the cut splits the events into two in-order batches
    data = [(f"u{i % 2}", s, t, 10 * i, 0, i) for i, (s, t) in enumerate(rows)]
    schema = "userId string, sessionId string, activityType string, timestamp long, batchId long, seq long"
    order = ["timestamp", "seq"]
    first = spark.createDataFrame(data[:cut], schema)
    second = spark.createDataFrame(data[cut:], schema)
    merged = merge_intervals(activity_intervals(first, order), activity_intervals(second, order))
    once = activity_intervals(spark.createDataFrame(data, schema), order)
    assert sorted(map(repr, merged.collect())) == sorted(map(repr, once.collect()))
