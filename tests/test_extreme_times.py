"""Valid messages with far-off times fail no job over the message log."""

from __future__ import annotations

from datetime import datetime

import pytest

from sessionflow.plans import backfill, messages
from sessionflow.schemas import MESSAGE

# Made up for the test: the ends of the range, and times sent in micro- and nanoseconds.
TIMES = [-(2**63), 2**63 - 1, 1772409619520, 1772409619520_000, 1772409619520_000_000]

JOBS = [
    backfill.backfill_sessions,
    backfill.active_sessions_per_batch,
    backfill.idle_expiry_events,
    backfill.session_length_by_day,
    backfill.session_length_quantiles_approx,
    backfill.session_end_reasons,
    backfill.concurrent_sessions_by_minute,
    backfill.top_users_by_session_time,
    backfill.sessions_per_user,
    messages.distinct_users_by_day,
    messages.user_daily_activity,
    messages.ingest_lag_quantiles_approx,
    messages.late_events,
    messages.reopened_sessions,
    messages.idle_gaps,
    messages.batch_session_summary,
    messages.ordered_event_lists,
    backfill.backfill_activities,
    backfill.session_paths,
    backfill.activity_time_by_type,
    backfill.activity_transitions,
    backfill.stream_session_updates,
]


@pytest.fixture(scope="module")
def far_off(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("far-off"))
    value = '{{"userId":"u{0}","sessionId":"s{0}","activityType":"view","timestamp":{1}}}'
    rows = [
        ("user-activity", 0, i, f"s{i}", value.format(i, t), datetime(2026, 3, 2, 0, 0, i))
        for i, t in enumerate(TIMES)
    ]
    # One session that has the least, the greatest and two ordinary times.
    for i, t in enumerate([2**63 - 1, 1772409619520, -(2**63), 1772409619520 + 70_000]):
        text = value.format("m", t)
        rows.append(("user-activity", 1, i, "sm", text, datetime(2026, 3, 2, 0, 1, 10 * i)))
    spark.createDataFrame(rows, MESSAGE).write.parquet(f"{folder}/event_messages.parquet")
    return folder


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_far_off_times_fail_no_job(spark, far_off, job):
    # The minutes of a session of 8,000 years are billions of rows: look at some.
    job(spark, far_off).limit(1000).collect()


def test_gaps_of_a_session_with_far_off_times(spark, far_off):
    gaps = {r.gap_start: r.gap_ms for r in messages.idle_gaps(spark, far_off).collect()}
    assert gaps == {-(2**63): None, 1772409619520: 70_000, 1772409689520: 2**63 - 1 - 1772409689520}
    assert [r.lateness_ms for r in messages.late_events(spark, far_off).orderBy("koffset").collect()] == [
        2**63 - 1 - 1772409619520, None, 2**63 - 1 - 1772409689520,
    ]


def test_statuses_of_far_off_sessions(spark, far_off):
    status = {r.sessionId: r.status for r in backfill.backfill_sessions(spark, far_off).collect()}
    assert status["s0"] == "end"
    assert status["s1"] == "active"
