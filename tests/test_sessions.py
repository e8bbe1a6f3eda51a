"""Hand-traced session and interval cases (one session, 60 s timeout)."""

from __future__ import annotations

import pytest

from sessionflow.operators.activities import activity_intervals
from sessionflow.operators.sessions import sessions_from_events

TIMEOUT = 60_000


def parse_case(spec: str):
    """'view@0 view@10 / click@20:u2' -> events (type, ts, user, batch, seq)."""
    events = []
    seq = 0
    for batch, part in enumerate(spec.split("/")):
        for token in part.split():
            user = "u1"
            if ":" in token:
                token, user = token.split(":")
            kind, ts = token.split("@")
            events.append((kind, int(ts), user, batch, seq))
            seq += 1
    return events


def frame(spark, events, session="s1"):
    return spark.createDataFrame(
        [(user, session, kind, ts, batch, seq) for kind, ts, user, batch, seq in events],
        "userId string, sessionId string, activityType string, timestamp long, batchId long, seq long",
    )


CASES = [
    ("C1", "view@1000", 2000, (1000, 1000, "active", "u1"), [("view", 1000, 1000)]),
    ("C2", "view@0 view@10 click@20 view@30 end@40", 50, (0, 40, "end", "u1"),
     [("view", 0, 20), ("click", 20, 30), ("view", 30, 40), ("end", 40, 40)]),
    ("C3", "view@0", 60000, (0, 0, "active", "u1"), [("view", 0, 0)]),
    ("C4", "view@0", 60001, (0, 0, "end", "u1"), [("view", 0, 0)]),
    ("C5", "end@0 view@10", 20, (0, 10, "end", "u1"), [("end", 0, 10), ("view", 10, 10)]),
    ("C6", "end@0 / view@10", 20, (0, 10, "active", "u1"), [("end", 0, 10), ("view", 10, 10)]),
    ("C7", "view@0 / view@600000", 600000, (0, 600000, "active", "u1"), [("view", 0, 600000)]),
    ("C8", "view@20 / click@10", 30, (10, 20, "active", "u1"), [("click", 10, 20), ("view", 20, 20)]),
    ("C9", "view@0 view@20 / click@10", 30, (0, 20, "active", "u1"),
     [("view", 0, 10), ("click", 10, 20), ("view", 20, 20)]),
    ("C10", "view@0 view@20 / view@10", 30, (0, 20, "active", "u1"), [("view", 0, 20)]),
    ("C11", "view@0 / click@0 / buy@10", 20, (0, 10, "active", "u1"),
     [("view", 0, 0), ("click", 0, 10), ("buy", 10, 10)]),
    ("C12", "view@0 / view@10:u2", 20, (0, 10, "active", "u2"), [("view", 0, 10)]),
]


@pytest.mark.parametrize("name,spec,as_of,session,intervals", CASES, ids=[c[0] for c in CASES])
def test_case(spark, name, spec, as_of, session, intervals):
    events = frame(spark, parse_case(spec))
    order = ["timestamp", "seq"]
    (row,) = sessions_from_events(events, as_of, TIMEOUT, "batchId", order).collect()
    assert (row.startTime, row.endTime, row.status, row.userId) == session
    got = sorted(
        (r.activityType, r.startTime, r.endTime) for r in activity_intervals(events, order).collect()
    )
    assert got == sorted(intervals)


def test_user_of_interval_is_first_event_user(spark):
    events = frame(spark, parse_case("view@0 / view@10:u2"))
    (row,) = activity_intervals(events, ["timestamp", "seq"]).collect()
    assert row.userId == "u1"


def test_null_session_ids_pool_into_one_session(spark):
    events = spark.createDataFrame(
        [("a", None, "view", 5, 0, 1), ("b", None, "end", 9, 1, 2), ("c", "s", "view", 1, 0, 3)],
        "userId string, sessionId string, activityType string, timestamp long, batchId long, seq long",
    )
    rows = {r.sessionId: r for r in sessions_from_events(events, 10, TIMEOUT, "batchId", ["timestamp", "seq"]).collect()}
    assert (rows[None].startTime, rows[None].endTime, rows[None].status, rows[None].userId) == (5, 9, "end", "b")
    assert rows["s"].status == "active"


def test_copies_change_nothing(spark):
    events = parse_case("view@0 click@10 view@20 end@30")
    once = frame(spark, events)
    twice = frame(spark, events + events[1:3])
    order = ["timestamp", "seq"]
    assert sorted(sessions_from_events(once, 40, TIMEOUT, "batchId", order).collect()) == sorted(
        sessions_from_events(twice, 40, TIMEOUT, "batchId", order).collect()
    )
    assert sorted(activity_intervals(once, order).collect()) == sorted(
        activity_intervals(twice, order).collect()
    )


def test_seeds_are_one_event_sessions_and_zero_length_intervals(spark):
    from sessionflow.operators.activities import seed_activities
    from sessionflow.operators.sessions import seed_sessions, session_columns

    events = frame(spark, parse_case("view@5 end@7"))
    seeds = sorted(tuple(r) for r in session_columns(seed_sessions(events)).collect())
    assert seeds == [(5, "s1", 5, "active", "u1"), (7, "s1", 7, "end", "u1")]
    ivs = sorted(tuple(r) for r in seed_activities(events).collect())
    assert ivs == [("end", 7, "s1", 7, "u1"), ("view", 5, "s1", 5, "u1")]


def test_idle_gaps_match_brute_force(spark):
    import random

    from sessionflow.operators.reports import idle_gaps

    rnd = random.Random(3)
    rows = []
    for sid in ["a", "b", None]:
        t = 0
        for _ in range(60):
            t += rnd.choice([0, 1, 59_999, 60_000, 60_001, 200_000, 5])
            rows.append(("u", sid, "view", t, 0, len(rows)))
    events = spark.createDataFrame(
        rows, "userId string, sessionId string, activityType string, timestamp long, batchId long, seq long"
    )
    want = set()
    for sid in ["a", "b", None]:
        times = sorted({r[3] for r in rows if r[1] == sid})
        for a, b in zip(times, times[1:]):
            if b - a > TIMEOUT:
                want.add((sid, a, b, b - a))
    got = {(r.sessionId, r.gap_start, r.gap_end, r.gap_ms) for r in idle_gaps(events, TIMEOUT).collect()}
    assert got == want
