"""Linked users, common routes, message fields and the growing archive equal plain loops."""

from __future__ import annotations

import os
import random
from collections import defaultdict
from itertools import combinations

import pytest

from sessionflow.operators import groups
from sessionflow.operators.fields import fields_of
from sessionflow.operators.runs import coalesce_runs, with_next_run
from sessionflow.operators.sequences import frequent_sequences, shortened
from sessionflow.plans import archive, messages, users
from sessionflow.sources.archive import append_events
from tests.oracle import normalized


def grouped(pairs) -> list[tuple]:
    """Users, their groups, and the sizes of these, by merging sets."""
    group, sessions = {}, defaultdict(set)
    for user, session in pairs:
        if user is not None:
            group.setdefault(user, {user})
            if session is not None:
                sessions[session].add(user)
    for members in sessions.values():
        merged = set().union(*(group[u] for u in members))
        group.update(dict.fromkeys(merged, merged))
    return [(u, min(g), len(g), sum(m <= g for m in sessions.values())) for u, g in group.items()]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_linked_users(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    rows = messages.parse_messages(spark, folder).select("userId", "sessionId").collect()
    rows += spark.read.parquet(f"{folder}/event_archive.parquet").select("userId", "sessionId").collect()
    assert normalized(map(tuple, users.linked_users(spark, folder).collect())) == normalized(grouped(map(tuple, rows)))


def test_long_chains_and_large_sessions_link_users(spark):
    chain = [(f"u{(i * 37) % 101 + d:03}", f"c{i}") for i in range(60) for d in (0, 1)]
    crowd = [(f"v{i:03}", "crowd") for i in range(300)] + [("v007", "other"), ("w", "other")]
    rows = chain + crowd * 2 + [("alone", None), (None, "crowd"), (None, "c1"), ("", "")]
    found = groups.linked_users(spark.createDataFrame(rows, "userId string, sessionId string")).collect()
    assert normalized(map(tuple, found)) == normalized(grouped(rows))


def test_frequent_sequences_and_shortened_paths(spark):
    rng = random.Random(4)
    paths = [[rng.choice("aabbcdé") for _ in range(rng.randrange(9))] for _ in range(40)]
    paths += [["a", "b"] * 60 + ["d"], []]
    inside = lambda path, n: {c for k in range(2, n + 1) for c in combinations(path, k)}
    counts = defaultdict(int)
    for path in paths:
        short = shortened(path, "abcdé", 4)
        assert len(short) < 25
        # A long path has too many combinations to list; its shortened form stands for it.
        assert len(path) > 20 or inside(short, 4) == inside(path, 4)
        for sequence in inside(short, 4):
            counts[sequence] += 1
    table = spark.createDataFrame([(p,) for p in paths], "path array<string>")
    found = {tuple(r.sequence): r.sessions for r in frequent_sequences(table, 1 / 6, 4).collect()}
    assert found == {s: n for s, n in counts.items() if n >= 7}
    assert frequent_sequences(table.limit(0), 0.05, 4).collect() == []


def test_fields_of_odd_values():
    value = ' {"a/b": {"~": 1, "x": [{"y": 2}]}, "n": 1.0, "e": 1e3, "big": ' + "9" * 5000 + ', "t": true, "z": null, "n": "s"}\n'
    assert dict(fields_of(value)) == {
        "/a~1b": "object", "/a~1b/~0": "integer", "/a~1b/x": "array", "/n": "string",
        "/e": "number", "/big": "integer", "/t": "boolean", "/z": "null",
    }
    assert fields_of('{"\\u00e9": {}, "": ""}') == [("/é", "object"), ("/", "string")]
    for other in (None, "", "{}", "[]", "null", '{"a": NaN}', "{'a': 1}", '{"a": 1} x', '{"a": 1}{"a": 1}', '{"a": 01}', "[" * 100_000):
        assert fields_of(other) == []


def test_message_fields(spark, small_dir):
    records = {(r.topic, r.kpartition, r.koffset): r for r in spark.read.parquet(f"{small_dir}/event_messages.parquet").collect()}
    seen = defaultdict(list)
    for r in records.values():
        for path, kind in fields_of(r.value):
            seen[r.topic, path, kind].append(r.ingest_ts)
    expected = [(*key, len(at), min(at), max(at)) for key, at in seen.items()]
    assert normalized(map(tuple, messages.message_fields(spark, small_dir).collect())) == normalized(expected)


def test_runs_of_one_session_over_many_partitions(spark):
    rng = random.Random(6)
    rows = [(s, i, rng.choice("ab")) for s, n in (("hot", 900), (None, 40), ("z", 1)) for i in range(n)]
    table = spark.createDataFrame(rows, "sessionId string, timestamp long, activityType string")
    runs = coalesce_runs(table, "sessionId", ["timestamp"], "activityType", "timestamp", "timestamp", partitions=7)
    found = with_next_run(runs, "sessionId", "activityType").collect()
    for session in ("hot", None, "z"):
        mine = sorted((r for r in found if r.sessionId == session), key=lambda r: r.startTime)
        assert [r.run for r in mine] == list(range(1, len(mine) + 1))
        assert [r.nextType for r in mine] == [r.activityType for r in mine[1:]] + [None]


def test_archive_takes_every_message_once(spark, small_dir, tmp_path):
    path, notes = f"{tmp_path}/event_archive", f"{tmp_path}/notes"
    stored = spark.read.parquet(f"{small_dir}/event_archive.parquet")
    stored.write.parquet(path)
    old = normalized(map(tuple, stored.collect()))
    events = messages.unique_events(spark, small_dir)
    early = events.where("koffset % 3 = 0")
    first = append_events(early, path, notes)
    added = archive.archive_messages(spark, small_dir, str(tmp_path)).count()
    assert archive.archive_messages(spark, small_dir, str(tmp_path)).count() == 0
    assert added == events.count() - early.count()
    rows = spark.read.parquet(path).select(stored.columns).collect()
    assert normalized(tuple(r) for r in rows if r.seq < first) == old
    assert sorted(r.seq for r in rows if r.seq >= first) == list(range(first, first + events.count()))

    # A call that broke off before all of its rows were appended is completed.
    broken = f"{tmp_path}/broken"
    spark.read.parquet(path).where(f"seq < {first} or seq % 2 = 0").write.parquet(broken)
    append_events(events, broken, notes)
    after = spark.read.parquet(broken).where(f"seq >= {first + early.count()}").count()
    assert after == added
