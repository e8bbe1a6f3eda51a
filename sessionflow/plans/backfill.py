"""Batch recomputation of the tracker's tables from the stored message log.

The rules are exactly the streaming job's: a message's micro-batch comes from
its ingest time, so a backfill yields the rows a stream that replayed the log
would end with.  Reports built on those tables live here too.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionflow.functions.status import floor_div
from sessionflow.operators import reports
from sessionflow.operators.activities import event_runs, timeline_gaps
from sessionflow.operators.sequences import frequent_sequences
from sessionflow.operators.sessions import (
    batch_history,
    batch_summaries,
    end_reason,
    finalize_sessions,
    idle_notices,
    session_state,
)
from sessionflow.plans.common import log_clock, messages
from sessionflow.plans.messages import events
from sessionflow.schemas import ACTIVITY_COLUMNS
from sessionflow.settings import BATCH_MS, DEFAULT_TOPICS, TIMEOUT_MS, scratch_path
from sessionflow.sources import tables

Topics = Iterable[str]


def _clock(spark: SparkSession, data_dir: str, as_of_ms: int | None) -> int:
    return as_of_ms if as_of_ms is not None else log_clock(messages(spark, data_dir))


def backfill_state(spark: SparkSession, data_dir: str, topics: Topics = DEFAULT_TOPICS) -> DataFrame:
    return session_state(events(spark, data_dir, topics))


def backfill_sessions(
    spark: SparkSession,
    data_dir: str,
    as_of_ms: int | None = None,
    timeout_ms: int = TIMEOUT_MS,
    topics: Topics = DEFAULT_TOPICS,
) -> DataFrame:
    """The sessions table recomputed from the whole message log."""
    clock = _clock(spark, data_dir, as_of_ms)
    return finalize_sessions(backfill_state(spark, data_dir, topics), clock, timeout_ms)


def backfill_runs(spark: SparkSession, data_dir: str, topics: Topics = DEFAULT_TOPICS) -> DataFrame:
    """Activity runs with positions and previous types (see operators.runs)."""
    return event_runs(events(spark, data_dir, topics))


def backfill_activities(
    spark: SparkSession, data_dir: str, topics: Topics = DEFAULT_TOPICS
) -> DataFrame:
    """The sessionevents table recomputed from the whole message log."""
    return backfill_runs(spark, data_dir, topics).select(*ACTIVITY_COLUMNS)


def publish_sessions(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Backfill and replace the sessions table by column name; returns the table."""
    root = root or scratch_path(spark, "tables")
    rows = backfill_sessions(spark, data_dir)
    # Columns arrive in alphabetical order on purpose: the write matches names.
    folder = tables.publish_sessions(rows.select(*sorted(rows.columns)), root)
    return spark.read.parquet(folder)


def publish_activities(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Backfill and replace the sessionevents table by column name; returns it."""
    root = root or scratch_path(spark, "tables")
    rows = backfill_activities(spark, data_dir)
    folder = tables.publish_activities(rows.select(*sorted(rows.columns)), root)
    return spark.read.parquet(folder)


# ------------------------------------------------------ session reports ---


def session_end_reasons(
    spark: SparkSession, data_dir: str, as_of_ms: int | None = None, timeout_ms: int = TIMEOUT_MS
) -> DataFrame:
    clock = _clock(spark, data_dir, as_of_ms)
    return reports.session_end_reasons(end_reason(backfill_state(spark, data_dir), clock, timeout_ms))


def session_length_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.session_length_by_day(backfill_sessions(spark, data_dir, as_of_ms=0))


def session_length_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.session_length_quantiles(backfill_sessions(spark, data_dir, as_of_ms=0))


def concurrent_sessions_by_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.concurrent_sessions_by_minute(backfill_sessions(spark, data_dir, as_of_ms=0))


def top_users_by_session_time(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    return reports.top_users_by_session_time(backfill_sessions(spark, data_dir, as_of_ms=0), k)


def sessions_per_user(
    spark: SparkSession, data_dir: str, as_of_ms: int | None = None, timeout_ms: int = TIMEOUT_MS
) -> DataFrame:
    return reports.sessions_per_user(backfill_sessions(spark, data_dir, as_of_ms, timeout_ms))


# ----------------------------------------------------- activity reports ---


def session_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.session_paths(backfill_runs(spark, data_dir))


def top_session_paths(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    return reports.top_session_paths(session_paths(spark, data_dir), k)


def activity_time_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.activity_time_by_type(backfill_runs(spark, data_dir))


def activity_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.activity_transitions(backfill_runs(spark, data_dir))


# ------------------------------------------- micro-batch replay on history ---


def session_timeline_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Idle stretches between runs, with the activity that they are attributed to."""
    return timeline_gaps(backfill_runs(spark, data_dir))


def frequent_activity_sequences(
    spark: SparkSession, data_dir: str, min_share: float = 0.05, max_length: int = 5
) -> DataFrame:
    """Routes that many sessions take, whatever else they do in between."""
    return frequent_sequences(session_paths(spark, data_dir), min_share, max_length)


def _batch_history(spark: SparkSession, data_dir: str, timeout_ms: int, batch_ms: int) -> DataFrame:
    """Per (session, batch holding its events): the session as of that batch.

    See :func:`sessionflow.operators.sessions.batch_history`.
    """
    return batch_history(batch_summaries(events(spark, data_dir)), timeout_ms, batch_ms)


def stream_session_updates(
    spark: SparkSession,
    data_dir: str,
    timeout_ms: int = TIMEOUT_MS,
    batch_ms: int = BATCH_MS,
) -> DataFrame:
    """The change feed: per batch, the updated rows of the sessions it touched."""
    hist = _batch_history(spark, data_dir, timeout_ms, batch_ms)
    return hist.select(
        "batchId",
        "startTime",
        "sessionId",
        "endTime",
        F.when(F.col("active"), F.lit("active")).otherwise(F.lit("end")).alias("status"),
        "userId",
    )


def active_sessions_per_batch(
    spark: SparkSession,
    data_dir: str,
    timeout_ms: int = TIMEOUT_MS,
    batch_ms: int = BATCH_MS,
) -> DataFrame:
    """Per batch with events: sessions known so far and how many are active.

    A session stays active from its batch until the batch before its next
    one, or until its clock passes endTime + timeout.  Those stretches become
    +1/-1 deltas summed per batch, then a running total over batches (one row
    per 5-second tick, independent of data volume).
    """
    hist = _batch_history(spark, data_dir, timeout_ms, batch_ms)
    # Null where the sum leaves the range of times: such a session never expires.
    last_active = floor_div(F.try_add("endTime", F.lit(timeout_ms)), batch_ms) - 1
    hi = F.least(F.col("nextBatch") - 1, last_active)

    def delta(batch, active, known, seen):
        return F.struct(
            batch.alias("batchId"),
            F.lit(active).alias("d_active"),
            F.lit(known).alias("d_known"),
            F.lit(seen).alias("seen"),
        )

    # One pass over the history: every row marks its batch as seen (and as
    # the session's first if it is), and an active row opens a stretch that
    # closes after `hi`.
    marks = F.array(
        delta(F.col("batchId"), 0, 0, 1),
        F.when(F.col("_nth") == 1, delta(F.col("batchId"), 0, 1, 0)),
        F.when(F.col("active"), delta(F.col("batchId"), 1, 0, 0)),
        F.when(F.col("active") & hi.isNotNull(), delta(hi + 1, -1, 0, 0)),
    )
    deltas = hist.select(F.explode(F.filter(marks, lambda m: m.isNotNull())).alias("m")).select("m.*")
    per_batch = deltas.groupBy("batchId").agg(
        F.sum("d_active").alias("d_active"),
        F.sum("d_known").alias("d_known"),
        F.max("seen").alias("seen"),
    )
    running = Window.orderBy("batchId").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = per_batch.select(
        "batchId",
        "seen",
        F.sum("d_known").over(running).cast("long").alias("sessions"),
        F.sum("d_active").over(running).cast("long").alias("active"),
    )
    return totals.where(F.col("seen") == 1).select("batchId", "sessions", "active")


def idle_expiry_events(
    spark: SparkSession,
    data_dir: str,
    as_of_ms: int | None = None,
    timeout_ms: int = TIMEOUT_MS,
    batch_ms: int = BATCH_MS,
) -> DataFrame:
    """Session-ended notices a replay on ingest time pushes for idle sessions."""
    clock = _clock(spark, data_dir, as_of_ms)
    hist = _batch_history(spark, data_dir, timeout_ms, batch_ms)
    return idle_notices(hist, F.lit(clock), timeout_ms, batch_ms)
