"""Jobs whose results are checked by a law rather than by reference SQL."""

from __future__ import annotations

import bisect
import json
import os

import pytest

from sessionflow.plans import backfill, messages, snapshots


@pytest.fixture(scope="module")
def odd(data_dir):
    return os.path.join(data_dir, "odd")


def rank_ok(values: list[int], q: float, got: int, tolerance: float) -> bool:
    """``got`` occurs in ``values`` and its rank is within tolerance * n of q * n."""
    values = sorted(values)
    n = len(values)
    if got not in values:
        return False
    lo = bisect.bisect_left(values, got) + 1
    hi = bisect.bisect_right(values, got)
    target = q * n
    return lo - tolerance * n - 1 <= target <= hi + tolerance * n


def test_ingest_lag_quantiles(spark, odd):
    got = {r.topic: r for r in messages.ingest_lag_quantiles_approx(spark, odd).collect()}
    events = messages.unique_events(spark, odd).selectExpr(
        "topic", "floor(unix_micros(ingest_ts) / 1000) - timestamp AS lag"
    ).collect()
    by_topic: dict = {}
    for r in events:
        by_topic.setdefault(r.topic, []).append(int(r.lag))
    assert set(got) == set(by_topic)
    for topic, lags in by_topic.items():
        row = got[topic]
        assert row.events == len(lags)
        for q, value in [(0.5, row.p50), (0.95, row.p95), (0.99, row.p99)]:
            assert rank_ok(lags, q, value, 0.005), (topic, q, value)


def test_session_length_quantiles(spark, odd):
    (row,) = backfill.session_length_quantiles_approx(spark, odd).collect()
    lengths = [r.endTime - r.startTime for r in backfill.backfill_sessions(spark, odd).collect()]
    for q, value in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
        assert rank_ok(lengths, q, value, 0.01), (q, value)


def test_distinct_users_estimate_within_five_percent(spark, odd):
    exact = {r.day: r.users for r in messages.distinct_users_by_day(spark, odd).collect()}
    approx = {r.day: r.users_approx for r in messages.distinct_users_by_day_approx(spark, odd).collect()}
    assert set(approx) == set(exact)
    for day, users in exact.items():
        assert abs(approx[day] - users) <= 0.05 * users


def test_session_json_keeps_nulls_and_values(spark, odd):
    rows = spark.read.parquet(
        os.path.join(odd, "session_snapshot.parquet")
    ).collect()
    rendered = snapshots.sessions_to_json(spark, odd).collect()
    assert len(rendered) == len(rows)
    want = sorted(json.dumps(r.asDict(), sort_keys=True) for r in rows)
    got = sorted(json.dumps(json.loads(r.value), sort_keys=True) for r in rendered)
    assert got == want


def test_timeline_json_nests_the_list(spark, odd):
    rows = spark.read.parquet(os.path.join(odd, "timeline_state.parquet")).collect()
    rendered = snapshots.timelines_to_json(spark, odd).collect()
    want = sorted(json.dumps(r.asDict(recursive=True), sort_keys=True) for r in rows)
    got = sorted(json.dumps(json.loads(r.value), sort_keys=True) for r in rendered)
    assert got == want


def test_event_json_round_trips_through_the_parser(spark, odd):
    from sessionflow.operators.events import parse_events

    rendered = messages.events_to_json(spark, odd)
    back = parse_events(
        rendered.selectExpr(
            "topic", "kpartition", "koffset", "CAST(NULL AS STRING) AS msg_key", "value",
            "TIMESTAMP '2026-03-02 00:00:00' AS ingest_ts",
        ),
        topics=None,
    ).select("topic", "kpartition", "koffset", "userId", "sessionId", "activityType", "timestamp")
    original = messages.parse_messages(spark, odd).select(
        "topic", "kpartition", "koffset", "userId", "sessionId", "activityType", "timestamp"
    )
    assert sorted(map(repr, back.collect())) == sorted(map(repr, original.collect()))
    for r in rendered.limit(50).collect():
        assert set(json.loads(r.value)) == {"userId", "sessionId", "activityType", "timestamp"}
