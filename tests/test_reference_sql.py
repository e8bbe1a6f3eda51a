"""Every job with reference SQL equals that SQL run by DuckDB.

Runs on the smallest scale and on the odd tables (nulls, copies, repeated
keys), both under TEST_DATA_DIR.
"""

from __future__ import annotations

import os

import pytest

from sessionflow.plans import archive, backfill, messages, published, snapshots, upsert, users
from sessionflow.plans.reference_sql import available, reference_sql
from sessionflow.streaming import jobs as stream_jobs
from tests.oracle import diff


def _jobs_of(module) -> dict:
    """Jobs defined in ``module`` (not names it imports) that have reference SQL."""
    return {
        name: fn
        for name, fn in vars(module).items()
        if name in available() and getattr(fn, "__module__", None) == module.__name__
    }


JOBS = {}
for _module in (messages, backfill, archive, snapshots, upsert, users):
    JOBS.update(_jobs_of(_module))
STREAMED = {
    "stream_sessions_table": stream_jobs.stream_sessions_table,
    "stream_activity_table": stream_jobs.stream_activity_table,
    "archive_stream_replay": stream_jobs.archive_stream_replay,
    "stream_session_updates": stream_jobs.stream_session_updates,
    "batch_validity_counts": stream_jobs.batch_validity_counts,
    "read_subscribed_messages": stream_jobs.read_subscribed_messages,
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference(spark, data_dir, scale, name):
    folder = os.path.join(data_dir, scale)
    problem = diff(JOBS[name](spark, folder), folder, reference_sql(name))
    assert problem is None, problem


@pytest.mark.parametrize("name", [n for n in vars(published) if n in available()])
def test_written_table_matches_reference(spark, data_dir, name):
    folder = os.path.join(data_dir, "odd")
    problem = diff(getattr(published, name)(spark, folder), folder, reference_sql(name))
    assert problem is None, problem


def test_stream_timelines_match_reference(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    got = stream_jobs.stream_timelines_state(spark, folder)
    problem = diff(got, folder, reference_sql("stream_timelines_state"))
    assert problem is None, problem
