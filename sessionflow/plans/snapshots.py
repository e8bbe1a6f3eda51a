"""Jobs over the tables an earlier deployment published.

``session_snapshot`` is the last published sessions table (some rows have
start and end swapped by an older writer), ``activity_snapshot`` the last
sessionevents table, ``timeline_state`` the saved per-session timelines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionflow.functions.render import json_text
from sessionflow.functions.status import expire_status
from sessionflow.operators import reports, timelines
from sessionflow.operators.sessions import repair_swapped
from sessionflow.plans.common import (
    activity_snapshot,
    session_snapshot,
    snapshot_clock,
    timeline_state,
)
from sessionflow.schemas import SESSION_COLUMNS, TIMELINE_COLUMNS
from sessionflow.sources import tables
from sessionflow.settings import TIMEOUT_MS


def repair_swapped_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return repair_swapped(session_snapshot(spark, data_dir))


def read_sessions_view(
    spark: SparkSession, data_dir: str, as_of_ms: int | None = None, timeout_ms: int = TIMEOUT_MS
) -> DataFrame:
    """Published sessions with status brought up to date for the reader's clock."""
    snap = session_snapshot(spark, data_dir)
    clock = as_of_ms if as_of_ms is not None else snapshot_clock(snap)
    return snap.select(
        "startTime",
        "sessionId",
        "endTime",
        expire_status(
            F.col("status"), F.greatest("startTime", "endTime"), clock, timeout_ms
        ).alias("status"),
        "userId",
    )


def stale_status_report(
    spark: SparkSession, data_dir: str, as_of_ms: int | None = None, timeout_ms: int = TIMEOUT_MS
) -> DataFrame:
    """Published session rows whose stored status no longer holds at the clock.

    A stored 'active' goes stale once the session idles past the timeout;
    this lists those rows (stored 'active', now 'end') with how long they
    have been idle, so readers relying on stored statuses can be warned.
    """
    snap = session_snapshot(spark, data_dir)
    clock = as_of_ms if as_of_ms is not None else snapshot_clock(snap)
    last = F.greatest("startTime", "endTime")
    current = expire_status(F.col("status"), last, clock, timeout_ms)
    return snap.where(F.col("status") != current).select(
        "sessionId",
        F.col("status").alias("stored_status"),
        current.alias("current_status"),
        last.alias("lastEventTime"),
        (F.lit(clock) - last).alias("idle_ms"),
    )


def sessions_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    snap = session_snapshot(spark, data_dir)
    return snap.select("sessionId", json_text(*SESSION_COLUMNS).alias("value"))


def timelines_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    state = timeline_state(spark, data_dir)
    return state.select("sessionId", json_text(*TIMELINE_COLUMNS).alias("value"))


def preview_sessions(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first n published sessions by id (null first): a repeatable sample."""
    snap = session_snapshot(spark, data_dir)
    return snap.orderBy(F.col("sessionId").asc_nulls_first()).limit(n)


def preview_timelines(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    state = timeline_state(spark, data_dir)
    return state.orderBy(F.col("sessionId").asc_nulls_first()).limit(n)


def explode_timelines(spark: SparkSession, data_dir: str) -> DataFrame:
    return timelines.explode_timelines(timeline_state(spark, data_dir))


def timeline_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    return timelines.timeline_headers(timeline_state(spark, data_dir))


def expire_timelines(
    spark: SparkSession, data_dir: str, as_of_ms: int | None = None, timeout_ms: int = TIMEOUT_MS
) -> DataFrame:
    state = timeline_state(spark, data_dir)
    clock = as_of_ms if as_of_ms is not None else snapshot_clock(state)
    return timelines.expire_timelines(state, clock, timeout_ms)


def repair_timeline_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved timelines whose header covers its whole interval list again."""
    return timelines.repair_timeline_headers(timeline_state(spark, data_dir))


def snapshot_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.snapshot_consistency(
        session_snapshot(spark, data_dir), activity_snapshot(spark, data_dir)
    )


def publish_repaired_sessions(spark: SparkSession, data_dir: str, root: str) -> str:
    """Write the repaired snapshot as the sessions table (by column name)."""
    repaired = repair_swapped(session_snapshot(spark, data_dir)).select(*SESSION_COLUMNS)
    return tables.publish_sessions(repaired, root)
