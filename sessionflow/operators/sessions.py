"""Session rows: bounds, user and status per session id.

For one ``sessionId`` (events without one pool into a single null session),
let B be the newest micro-batch holding one of its events:

* ``startTime`` / ``endTime`` -- least and greatest event time;
* ``userId`` -- user of B's first event in event order;
* ``status`` -- 'end' when B holds an exact 'end' event, or when the clock is
  more than the timeout past ``endTime``; otherwise 'active'.

Everything is expressed through an associative *session state* so the same
rules fold events, per-batch summaries, earlier published rows and streaming
micro-batches:

``sessionId, startTime, endTime, lastBatch, lastEnded, firstKey, userId``

where ``lastBatch`` is B, ``lastEnded`` says whether B holds the marker, and
``firstKey``/``userId`` identify B's first event.  Folding is a plain
``groupBy(sessionId)`` of min/max aggregates, which Spark combines map-side,
so one very hot session never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionflow.functions.status import event_status, floor_div, is_end_marker, session_status, timed_out
from sessionflow.operators.events import EVENT_ORDER
from sessionflow.schemas import SESSION_COLUMNS

# Batch number given to rows of an earlier published table: older than any
# real micro-batch, and still safe to negate.
PUBLISHED_BATCH = -(2**62)


def _state_aggs(
    start: Column, end: Column, batch: Column, ended: Column, key: Column, user: Column
) -> list[Column]:
    return [
        F.min(start).alias("startTime"),
        F.max(end).alias("endTime"),
        F.max(F.struct(batch.alias("b"), ended.alias("e"))).alias("_last"),
        F.min(F.struct((-batch).alias("nb"), key.alias("k"), user.alias("u"))).alias("_first"),
    ]


def _flatten_state(df: DataFrame, *group: str) -> DataFrame:
    return df.select(
        *group,
        "startTime",
        "endTime",
        F.col("_last.b").alias("lastBatch"),
        F.col("_last.e").alias("lastEnded"),
        F.col("_first.k").alias("firstKey"),
        F.col("_first.u").alias("userId"),
    )


def seed_sessions(events: DataFrame) -> DataFrame:
    """Each event as a one-event session row: start = end = its time."""
    return events.select(
        F.col("timestamp").alias("startTime"),
        "sessionId",
        F.col("timestamp").alias("endTime"),
        event_status(F.col("activityType")).alias("status"),
        "userId",
    )


def session_state(
    events: DataFrame,
    batch_col: str = "batchId",
    order: Sequence[str] = EVENT_ORDER,
    group: Sequence[str] = ("sessionId",),
) -> DataFrame:
    """Session state of a set of events, grouped by ``group``.

    Duplicate-insensitive: redelivered copies change no aggregate, so the
    events need not be de-duplicated first.
    """
    aggs = _state_aggs(
        F.col("timestamp"),
        F.col("timestamp"),
        F.col(batch_col),
        is_end_marker(F.col("activityType")),
        F.struct(*[F.col(c) for c in order]),
        F.col("userId"),
    )
    return _flatten_state(events.groupBy(*group).agg(*aggs), *group)


def fold_states(states: DataFrame, group: Sequence[str] = ("sessionId",)) -> DataFrame:
    """Merge several state rows per ``group`` (any order, any grouping)."""
    aggs = _state_aggs(
        F.col("startTime"),
        F.col("endTime"),
        F.col("lastBatch"),
        F.col("lastEnded"),
        F.col("firstKey"),
        F.col("userId"),
    )
    return _flatten_state(states.groupBy(*group).agg(*aggs), *group)


def published_as_state(sessions: DataFrame, key_type: str) -> DataFrame:
    """Earlier published session rows as state older than any new batch.

    Stored bounds are re-ordered because an older writer swapped them; a
    stored 'end' counts as the marker of that oldest batch.
    """
    return sessions.select(
        "sessionId",
        F.least("startTime", "endTime").alias("startTime"),
        F.greatest("startTime", "endTime").alias("endTime"),
        F.lit(PUBLISHED_BATCH).cast("long").alias("lastBatch"),
        F.coalesce(F.col("status") == F.lit("end"), F.lit(False)).alias("lastEnded"),
        F.lit(None).cast(key_type).alias("firstKey"),
        "userId",
    )


def finalize_sessions(
    state: DataFrame, as_of_ms: int | Column, timeout_ms: int | Column
) -> DataFrame:
    """Session rows (table column order) from state, judged at ``as_of_ms``."""
    return state.select(
        "startTime",
        "sessionId",
        "endTime",
        session_status(F.col("lastEnded"), F.col("endTime"), as_of_ms, timeout_ms).alias(
            "status"
        ),
        "userId",
    )


def sessions_from_events(
    events: DataFrame,
    as_of_ms: int | Column,
    timeout_ms: int | Column,
    batch_col: str = "batchId",
    order: Sequence[str] = EVENT_ORDER,
) -> DataFrame:
    """The sessions table for a set of events."""
    return finalize_sessions(session_state(events, batch_col, order), as_of_ms, timeout_ms)


def end_reason(state: DataFrame, as_of_ms: int, timeout_ms: int) -> DataFrame:
    """Per session: 'marker', 'timeout' or 'active'."""
    return state.select(
        "sessionId",
        F.when(F.col("lastEnded"), F.lit("marker"))
        .when(timed_out(F.col("endTime"), as_of_ms, timeout_ms), F.lit("timeout"))
        .otherwise(F.lit("active"))
        .alias("reason"),
    )


def batch_summaries(
    events: DataFrame, batch_col: str = "batchId", order: Sequence[str] = EVENT_ORDER
) -> DataFrame:
    """Each session within each batch on its own: bounds, first user, marker seen."""
    state = session_state(events, batch_col, order, group=(batch_col, "sessionId"))
    return as_summaries(state.withColumnRenamed(batch_col, "batchId"))


def as_summaries(state: DataFrame) -> DataFrame:
    """State rows with a ``batchId`` as per-batch summaries."""
    return state.select(
        "batchId",
        "startTime",
        "sessionId",
        "endTime",
        F.when(F.col("lastEnded"), F.lit("end")).otherwise(F.lit("active")).alias("status"),
        "userId",
    )


def batch_history(summaries: DataFrame, timeout_ms: int, batch_ms: int) -> DataFrame:
    """Per (session, batch holding its events): the session as of that batch.

    Running bounds over the session's batches so far, the batch's own first
    user and marker, the clock at the batch's end and the session's next
    batch.  One row per session and batch: the window works on
    pre-aggregated rows, bounded by the number of 5-second ticks.
    """
    w = Window.partitionBy("sessionId").orderBy("batchId")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hist = summaries.select(
        "batchId",
        "sessionId",
        F.min("startTime").over(upto).alias("startTime"),
        F.max("endTime").over(upto).alias("endTime"),
        (F.col("status") == "end").alias("marker"),
        "userId",
        F.lead("batchId").over(w).alias("nextBatch"),
        F.row_number().over(w).alias("_nth"),
    )
    return hist.withColumn("clock", (F.col("batchId") + 1) * F.lit(batch_ms)).withColumn(
        "active", ~F.col("marker") & (F.col("endTime") >= F.col("clock") - F.lit(timeout_ms))
    )


def session_versions(history: DataFrame, last_batch: int, timeout_ms: int, batch_ms: int) -> DataFrame:
    """Every version of each session's row, with the first and last tick it held.

    ``history`` comes from :func:`batch_history`; a tick is the end of a micro-batch,
    with or without messages.  Between two of its batches a session changes once
    at most, when it goes idle.  ``toBatch`` is null for the version that still
    holds at ``last_batch``.  The windows run over one or two rows per session and
    batch, so their size is bounded by time and not by events.
    """
    stop = F.coalesce(F.col("nextBatch") - 1, F.lit(last_batch))
    # First tick at which the session is idle; null where it never is.
    idle = floor_div(F.try_add("endTime", F.lit(timeout_ms)), batch_ms)
    version = lambda since, status: F.struct(since.alias("fromBatch"), F.lit(status).alias("status"))
    versions = F.when(~F.col("active"), F.array(version(F.col("batchId"), "end")))
    versions = versions.when(idle <= stop, F.array(version(F.col("batchId"), "active"), version(idle, "end")))
    versions = versions.otherwise(F.array(version(F.col("batchId"), "active")))
    rows = history.select("startTime", "sessionId", "endTime", "userId", F.inline(versions))
    since = Window.partitionBy("sessionId").orderBy("fromBatch")
    row = F.struct("startTime", "endTime", "status", "userId")
    changed = rows.withColumn("_before", F.lag(row).over(since)).where(~row.eqNullSafe(F.col("_before")))
    return changed.select(*SESSION_COLUMNS, "fromBatch", (F.lead("fromBatch").over(since) - 1).alias("toBatch"))


def idle_notices(history: DataFrame, clock: Column, timeout_ms: int, batch_ms: int) -> DataFrame:
    """Notices for sessions that went idle, by ``clock``, before their next batch came."""
    due = history.where("active").withColumn("expiredAt", F.try_add("endTime", F.lit(timeout_ms + 1)))
    quiet = F.col("nextBatch").isNull() | (F.col("nextBatch") * F.lit(batch_ms) >= F.col("expiredAt"))
    return due.where((F.col("expiredAt") <= clock) & quiet).select("sessionId", "userId", "endTime", "expiredAt")


def repair_swapped(sessions: DataFrame) -> DataFrame:
    """Put start and end back in order where an older writer swapped them."""
    return sessions.select(
        F.least("startTime", "endTime").alias("startTime"),
        "sessionId",
        F.greatest("startTime", "endTime").alias("endTime"),
        "status",
        "userId",
        F.coalesce(F.col("startTime") > F.col("endTime"), F.lit(False)).alias("swapped"),
    )


def session_columns(df: DataFrame) -> DataFrame:
    """Select the sessions table's columns by name, in table order."""
    return df.select(*SESSION_COLUMNS)
