"""Plan shape: pruned, filtered scans; one shuffle for sessions; no per-session window."""

from __future__ import annotations

import contextlib
import io
import os

from sessionflow.plans import backfill


def formatted_plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_session_backfill_reads_few_columns_and_shuffles_once_on_session(spark, data_dir):
    plan = formatted_plan(backfill.backfill_sessions(spark, os.path.join(data_dir, "sf0.01"), as_of_ms=0))
    scan = plan[plan.index("Scan parquet"):]
    read_schema = next(line for line in scan.splitlines() if line.startswith("ReadSchema"))
    assert "msg_key" not in read_schema
    assert "PushedFilters: [In(topic" in scan
    assert "hashpartitioning(sessionId" in plan
    assert plan.count("hashpartitioning(") == 1


def test_intervals_use_the_sweep_not_a_session_window(spark, data_dir):
    df = backfill.backfill_activities(spark, os.path.join(data_dir, "sf0.01"))
    plan = formatted_plan(df)
    assert "Window" not in plan
    # the sweep's fragments are read back from the checkpoint, joined with a small edge table
    assert "BroadcastHashJoin" in plan
