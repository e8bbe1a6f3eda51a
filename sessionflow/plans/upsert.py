"""Incremental upserts: merge new messages into previously published state.

Old rows become session state older than any new micro-batch, so one
``groupBy`` folds old and new together (no join, partial aggregation keeps a
hot session cheap).  Intervals are merged with the interval sweep of
:func:`~sessionflow.operators.activities.merge_intervals`.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionflow.operators.activities import event_runs, merge_intervals
from sessionflow.operators.sessions import (
    fold_states,
    finalize_sessions,
    published_as_state,
    session_state,
)
from sessionflow.operators.timelines import explode_timelines, nest_timelines
from sessionflow.plans.backfill import backfill_activities
from sessionflow.plans.common import (
    activity_snapshot,
    log_clock,
    messages,
    session_snapshot,
    timeline_state,
)
from sessionflow.plans.messages import events
from sessionflow.schemas import ACTIVITY_COLUMNS, SESSION_COLUMNS
from sessionflow.settings import DEFAULT_TOPICS, TIMEOUT_MS

EU_TOPICS = ("user-activity-eu",)


def merge_sessions(old_rows: DataFrame, new_events: DataFrame) -> DataFrame:
    """Session state of published rows folded with new events."""
    new_state = session_state(new_events)
    key_type = new_state.schema["firstKey"].dataType
    old_state = published_as_state(old_rows, key_type.simpleString())
    return fold_states(old_state.unionByName(new_state))


def upsert_sessions(
    spark: SparkSession,
    data_dir: str,
    as_of_ms: int | None = None,
    timeout_ms: int = TIMEOUT_MS,
    topics: Iterable[str] = DEFAULT_TOPICS,
) -> DataFrame:
    """Published sessions updated with the message log; untouched ones kept."""
    clock = as_of_ms if as_of_ms is not None else log_clock(messages(spark, data_dir))
    state = merge_sessions(session_snapshot(spark, data_dir), events(spark, data_dir, topics))
    return finalize_sessions(state, clock, timeout_ms)


def upsert_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published intervals re-coalesced with intervals of the message log."""
    return merge_intervals(activity_snapshot(spark, data_dir), backfill_activities(spark, data_dir))


def merge_timelines(old: DataFrame, new_events: DataFrame, clock: int, timeout_ms: int = TIMEOUT_MS) -> DataFrame:
    """Saved timelines carried on with new events: header and list together."""
    # The stored header may have lost its start: widen it by its own list.
    old_rows = old.select(
        F.least("startTime", F.array_min("activityDurationList.startTime")).alias("startTime"),
        "sessionId",
        F.greatest("endTime", F.array_max("activityDurationList.endTime")).alias("endTime"),
        "status",
        "userId",
    )
    sessions = finalize_sessions(merge_sessions(old_rows, new_events), clock, timeout_ms)
    merged = merge_intervals(
        explode_timelines(old), event_runs(new_events).select(*ACTIVITY_COLUMNS), keep_position=True
    )
    return nest_timelines(sessions.select(*SESSION_COLUMNS), merged)


def upsert_timelines(
    spark: SparkSession,
    data_dir: str,
    as_of_ms: int | None = None,
    timeout_ms: int = TIMEOUT_MS,
    topics: Iterable[str] = EU_TOPICS,
) -> DataFrame:
    """Saved timelines updated with new events."""
    clock = as_of_ms if as_of_ms is not None else log_clock(messages(spark, data_dir))
    return merge_timelines(timeline_state(spark, data_dir), events(spark, data_dir, topics), clock, timeout_ms)
