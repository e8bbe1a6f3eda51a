"""The skew-safe run sweep against a brute-force run cutter."""

from __future__ import annotations

import random

import pytest

from sessionflow.operators.runs import coalesce_runs


def brute_runs(items):
    """items: (key, order, type, start, end, carry); copies share (key, order)."""
    seen = set()
    by_key: dict = {}
    for it in items:
        if (it[0], it[1]) in seen:
            continue
        seen.add((it[0], it[1]))
        by_key.setdefault(it[0], []).append(it)
    out = []
    for key, rows in by_key.items():
        rows.sort(key=lambda r: r[1])
        runs = []
        for r in rows:
            if runs and runs[-1]["t"] == r[2]:
                runs[-1]["n"] += 1
                runs[-1]["run_end"] = r[4]
            else:
                runs.append({"t": r[2], "s": r[3], "n": 1, "run_end": r[4], "c": r[5]})
        for i, run in enumerate(runs):
            end = runs[i + 1]["s"] if i + 1 < len(runs) else run["run_end"]
            prev = runs[i - 1]["t"] if i > 0 else None
            out.append((key, run["t"], run["s"], end, run["run_end"], run["n"], prev, run["c"]))
    return sorted(out, key=repr)


def make_items(seed: int, n: int):
    rnd = random.Random(seed)
    keys = [None, "hot", "a", "b", "c"]
    weights = [1, 12, 2, 2, 1]
    items = []
    for i in range(n):
        k = rnd.choices(keys, weights)[0]
        ts = rnd.randrange(0, 60)
        t = rnd.choice(["view", "click", "end"] if k != "hot" else ["view", "view", "view", "ping"])
        items.append((k, (ts, i), t, ts, ts, f"u{rnd.randrange(3)}"))
    # exact copies of some rows
    items += [items[j] for j in rnd.sample(range(n), n // 10)]
    rnd.shuffle(items)
    return items


@pytest.mark.parametrize("seed,parts", [(1, 1), (2, 7), (3, 13), (4, 31)])
def test_runs_match_brute_force(spark, seed, parts):
    items = make_items(seed, 400)
    df = spark.createDataFrame(
        [(k, o[0], o[1], t, s, e, c) for k, o, t, s, e, c in items],
        "k string, ts long, seq long, t string, s long, e long, c string",
    )
    got = coalesce_runs(df, "k", ["ts", "seq"], "t", "s", "e", carry=["c"], partitions=parts)
    rows = sorted(
        (
            (r.k, r.t, r.startTime, r.endTime, r.runEnd, r.items, r.prevType, r.c)
            for r in got.collect()
        ),
        key=repr,
    )
    assert rows == brute_runs(items)


def test_run_positions_order_runs(spark):
    items = make_items(9, 300)
    df = spark.createDataFrame(
        [(k, o[0], o[1], t, s, e, c) for k, o, t, s, e, c in items],
        "k string, ts long, seq long, t string, s long, e long, c string",
    )
    got = coalesce_runs(df, "k", ["ts", "seq"], "t", "s", "e", partitions=11).collect()
    by_key: dict = {}
    for r in got:
        by_key.setdefault(r.k, []).append(r)
    for runs in by_key.values():
        runs.sort(key=lambda r: r.run_pos)
        for a, b in zip(runs, runs[1:]):
            assert a.endTime == b.startTime
            assert a.t != b.t
            assert b.prevType == a.t


def test_runs_with_adaptively_merged_ranges(spark):
    """Ranges merged by adaptive execution stay ordered; results are unchanged."""
    items = make_items(17, 600)
    df = spark.createDataFrame(
        [(k, o[0], o[1], t, s, e, c) for k, o, t, s, e, c in items],
        "k string, ts long, seq long, t string, s long, e long, c string",
    )
    conf = spark.conf
    saved = {
        k: conf.get(k, None)
        for k in ["spark.sql.shuffle.partitions", "spark.sql.adaptive.advisoryPartitionSizeInBytes"]
    }
    conf.set("spark.sql.shuffle.partitions", "40")
    conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "2k")
    try:
        got = coalesce_runs(df, "k", ["ts", "seq"], "t", "s", "e", carry=["c"])
        rows = sorted(
            (
                (r.k, r.t, r.startTime, r.endTime, r.runEnd, r.items, r.prevType, r.c)
                for r in got.collect()
            ),
            key=repr,
        )
    finally:
        for k, v in saved.items():
            if v is None:
                conf.unset(k)
            else:
                conf.set(k, v)
    assert rows == brute_runs(items)


def test_a_hot_key_is_spread_over_many_partitions(spark):
    """One key with over a third of the items is cut by several tasks."""
    rnd = random.Random(5)
    items = []
    for i in range(3000):
        hot = i % 5 < 2
        key = "hot" if hot else f"k{rnd.randrange(200)}"
        t = rnd.choice(["view", "click"])
        items.append((key, (i, i), t, i, i, "u"))
    df = spark.createDataFrame(
        [(k, o[0], o[1], t, s, e, c) for k, o, t, s, e, c in items],
        "k string, ts long, seq long, t string, s long, e long, c string",
    )
    runs = coalesce_runs(df, "k", ["ts", "seq"], "t", "s", "e", partitions=8).collect()
    hot_partitions = {r.run_pos >> 40 for r in runs if r.k == "hot"}
    assert len(hot_partitions) >= 3
    got = sorted(
        ((r.k, r.t, r.startTime, r.endTime, r.runEnd, r.items, r.prevType, "u") for r in runs),
        key=repr,
    )
    assert got == brute_runs(items)


def test_items_without_times_do_not_break_the_sweep(spark):
    # made-up intervals with missing times, as damaged stored lists may hold
    df = spark.createDataFrame(
        [("s", 1, "view", None, None), ("s", 2, "view", 5, 6), ("s", 3, "click", 7, None)],
        "k string, o long, t string, s long, e long",
    )
    rows = sorted(
        (r.t, r.startTime, r.endTime, r.items)
        for r in coalesce_runs(df, "k", ["o"], "t", "s", "e", partitions=2).collect()
    )
    assert rows == [("click", 7, None, 1), ("view", None, 7, 2)]
