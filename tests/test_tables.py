"""Publishing replaces tables by column name, atomically and idempotently."""

from __future__ import annotations

import tempfile

from sessionflow.sources import tables


def test_publish_matches_columns_by_name_and_repeats_cleanly(spark):
    root = tempfile.mkdtemp(prefix="tables-")
    rows = spark.createDataFrame(
        [("s1", 10, 5, "end", "u"), ("s2", 7, 3, "active", None)],
        "sessionId string, endTime long, startTime long, status string, userId string",
    )
    tables.publish_sessions(rows, root, "t_sessions", version=1)
    first = sorted(spark.table("t_sessions").collect())
    assert {r.sessionId: (r.startTime, r.endTime) for r in first} == {"s1": (5, 10), "s2": (3, 7)}
    assert spark.table("t_sessions").columns == ["startTime", "sessionId", "endTime", "status", "userId"]
    tables.publish_sessions(rows, root, "t_sessions", version=1)
    assert sorted(spark.table("t_sessions").collect()) == first


def test_publish_replaces_previous_rows(spark):
    root = tempfile.mkdtemp(prefix="tables-")
    a = spark.createDataFrame([("view", 2, "s", 1, "u")], "activityType string, endTime long, sessionId string, startTime long, userId string")
    b = spark.createDataFrame([("click", 4, "s", 3, "u")], "activityType string, endTime long, sessionId string, startTime long, userId string")
    tables.publish_activities(a, root, "t_events")
    tables.publish_activities(b, root, "t_events")
    assert [r.activityType for r in spark.table("t_events").collect()] == ["click"]


def test_tables_are_created_once_with_their_columns(spark):
    root = tempfile.mkdtemp(prefix="tables-")
    tables.ensure_tables(spark, root, sessions="t_new_sessions", activities="t_new_events")
    tables.ensure_tables(spark, root, sessions="t_new_sessions", activities="t_new_events")
    assert spark.table("t_new_sessions").columns == ["startTime", "sessionId", "endTime", "status", "userId"]
    assert spark.table("t_new_events").columns == ["activityType", "endTime", "sessionId", "startTime", "userId"]


def test_repaired_sessions_are_written_in_order(spark, data_dir):
    import os

    from sessionflow.plans.snapshots import publish_repaired_sessions

    root = tempfile.mkdtemp(prefix="tables-")
    folder = publish_repaired_sessions(spark, os.path.join(data_dir, "odd"), root)
    stored = spark.read.parquet(folder)
    assert stored.where("startTime > endTime").count() == 0
    assert stored.count() == spark.read.parquet(os.path.join(data_dir, "odd", "session_snapshot.parquet")).count()


def test_command_line_backfill_publishes_both_tables(spark, data_dir):
    import os

    from sessionflow.__main__ import main

    root = tempfile.mkdtemp(prefix="cli-")
    main(["backfill", "--data", os.path.join(data_dir, "sf0.001"), "--root", root])
    assert spark.table("sessions").count() > 0
    assert spark.table("sessionevents").count() > 0


def test_command_line_upsert_keeps_timeline_state(spark, data_dir):
    import os

    from sessionflow.__main__ import main

    root = tempfile.mkdtemp(prefix="cli-")
    main(["upsert", "--data", os.path.join(data_dir, "sf0.001"), "--root", root])
    assert spark.table("timelines").count() > 0
    assert "activityDurationList" in spark.table("timelines").columns
