"""Jobs over users, histories and recovery equal plain loops over the parsed events."""

from __future__ import annotations

import json
import os
from collections import defaultdict
from datetime import UTC, date, datetime, timedelta

import pytest

from sessionflow.operators import funnel
from sessionflow.plans import loads, messages, upsert, users
from sessionflow.schemas import MESSAGE
from sessionflow.streaming import jobs
from tests.oracle import normalized

TIMEOUT = 60_000


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def events(spark, folder):
    """Parsed events in event order, each record once."""
    rows = messages.parse_messages(spark, folder).collect()
    return sorted(rows, key=lambda r: (r.timestamp, r.ingest_ts, r.topic, r.kpartition, r.koffset))


def same(found, expected) -> None:
    assert normalized(map(tuple, found)) == normalized(expected)


def test_missing_sessions(spark, folder, events):
    expected = []
    per_user = defaultdict(list)
    for e in events:
        per_user[e.userId].append(e)
    for e in events:
        if e.sessionId is None:
            near = [c for c in per_user[e.userId] if c.sessionId is not None and 0 <= e.timestamp - c.timestamp <= TIMEOUT]
            session = near[-1].sessionId if near and e.userId is not None else None
            expected.append((e.topic, e.kpartition, e.koffset, e.userId, e.activityType, e.timestamp, session))
    assert any(row[-1] for row in expected)
    same(users.assign_missing_sessions(spark, folder).collect(), expected)


@pytest.mark.parametrize("timeout", [TIMEOUT, 3_600_000, 5 * 86_400_000])
def test_visits(spark, folder, events, timeout):
    visits = defaultdict(list)
    for e in events:
        if e.userId is not None:
            mine = visits[e.userId]
            if not mine or e.timestamp - mine[-1][-1].timestamp > timeout:
                mine.append([])
            mine[-1].append(e)
    expected = [
        (user, v[0].timestamp, v[-1].timestamp, len(v), len({e.sessionId for e in v} - {None}))
        for user, mine in visits.items()
        for v in mine
    ]
    same(users.user_visits(spark, folder, timeout).collect(), expected)


def reached(types: list[str], steps) -> int:
    step = 0
    for t in types:
        step += step < len(steps) and t == steps[step]
    return step


def test_funnel(spark, folder, events):
    sessions = defaultdict(list)
    for e in events:
        sessions[e.sessionId].append(e)
    counts = defaultdict(lambda: [0] * 4)
    for mine in sessions.values():
        furthest = reached([e.activityType for e in mine], users.PURCHASE_STEPS)
        first = next((e.timestamp for e in mine if e.activityType == "view"), None)
        if first is not None:
            day = datetime.fromtimestamp(first // 1000, UTC).date() if abs(first) < 2**47 else None
            for i in range(furthest):
                counts[day][i] += 1
    expected = [(d, i + 1, users.PURCHASE_STEPS[i], n) for d, row in counts.items() for i, n in enumerate(row)]
    same(users.conversion_funnel(spark, folder).collect(), expected)


def test_funnel_of_one_session_over_many_partitions(spark):
    types = (["c"] * 5 + ["b"] * 7 + ["a"] * 300 + ["x"] * 50) * 3 + ["c"] * 20
    rows = [("one", i, t) for i, t in enumerate(types)] + [(None, i, t) for i, t in enumerate("bca")] + [("two", 5, "b")]
    table = spark.createDataFrame(rows, "sessionId string, timestamp long, activityType string").repartition(3)
    for steps in ("abc", "ca", "acb", "abcx"):
        found = {r.sessionId: r.reached for r in funnel.funnel_progress(table, steps, ["timestamp"]).collect()}
        expected = {"one": reached(types, steps), None: reached("bca", steps), "two": reached("b", steps)}
        assert found == {s: n for s, n in expected.items() if n}


def test_history_equals_the_table_at_every_tick(spark, tmp_path):
    # Made-up log: quiet stretches, a late batch, two users, a session without an id.
    start = 1_772_409_600_000
    sent = [(0, "a", "1", "view", 0), (1, "a", "2", "view", 2), (1, "b", "1", "end", 3), (4, "b", "1", "view", -30),
            (20, "a", "1", "view", 99), (21, None, None, "view", 100), (24, "a", "1", "view", 99), (40, "b", "1", "end", 190)]
    rows = []
    for i, (batch, session, user, kind, at) in enumerate(sent):
        value = json.dumps({"userId": user, "sessionId": session, "activityType": kind, "timestamp": start + 1000 * at})
        rows.append(("user-activity", 0, i, session, value, datetime.fromtimestamp(start / 1000 + 5 * batch + 1, UTC)))
    rows.append(("ops-heartbeat", 0, 0, None, "{}", datetime.fromtimestamp(start / 1000 + 5 * 60, UTC)))
    spark.createDataFrame(rows, MESSAGE).write.parquet(f"{tmp_path}/event_messages.parquet")
    history = jobs.sessions_history(spark, str(tmp_path)).collect()

    first = start // 5000
    for tick in range(first, first + 61):
        clock = (tick + 1) * 5000
        table = []
        for session in ("a", "b", None):
            mine = [(b, u, k, start + 1000 * at) for b, s, u, k, at in sent if s == session and first + b <= tick]
            if mine:
                newest = sorted((m for m in mine if m[0] == max(b for b, *_ in mine)), key=lambda m: m[3])
                times = [m[3] for m in mine]
                ended = any(m[2] == "end" for m in newest) or clock - max(times) > TIMEOUT
                table.append((min(times), session, max(times), "end" if ended else "active", newest[0][1]))
        held = [tuple(r)[:5] for r in history if r.fromBatch <= tick and (r.toBatch is None or tick <= r.toBatch)]
        same(held, table)
    rows = sorted(((r.sessionId or "", r.fromBatch, tuple(r)[:5]) for r in history), key=lambda r: r[:2])
    assert all(a[0] != b[0] or a[2] != b[2] for a, b in zip(rows, rows[1:]))


def test_daily_loads_end_with_one_upsert(spark, folder, tmp_path):
    root = str(tmp_path)
    first = loads.run_daily_loads(spark, folder, root).orderBy("day").collect()
    last = spark.read.parquet(first[-1].folder).collect()
    midnight = (first[-1].day - date(1970, 1, 1) + timedelta(days=1)) // timedelta(milliseconds=1)
    same(last, [tuple(r) for r in upsert.upsert_sessions(spark, folder, as_of_ms=midnight).collect()])
    for before, after in zip(first, first[1:]):
        assert after.total_sessions == before.total_sessions + after.new_sessions
    # A repeated run, and a call with nothing left to do, change nothing.
    again = loads.run_daily_loads(spark, folder, root, again=first[-1].day).orderBy("day").collect()
    assert [r.asDict() | {"folder": ""} for r in again] == [r.asDict() | {"folder": ""} for r in first]
    same(spark.read.parquet(again[-1].folder).collect(), [tuple(r) for r in last])


def test_daily_loads_parse_the_log_once(spark, folder, tmp_path, monkeypatch):
    parsed = []
    check = loads.with_validity
    monkeypatch.setattr(loads, "with_validity", lambda records: (parsed.append(1), check(records))[1])
    runs = loads.run_daily_loads(spark, folder, str(tmp_path / "loads")).collect()
    assert len(runs) > 1 and len(parsed) == 1
